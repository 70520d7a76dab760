"""The whole pipeline over documents with odd rows."""

import os
import sys

from llm.conftest import prose

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))


def test_stages_follow_each_other(spark, odd_docs, tmp_path):
    import corpus_pipeline

    columns = odd_docs.select("doc_id", "text", "lang", "source", "n_chars")
    more = spark.createDataFrame([(100 + k, prose(100 + k, 90), "en", "s1", 0) for k in range(30)], columns.schema)
    columns.unionByName(more).write.parquet(str(tmp_path / "documents.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path))
    ids = {r["doc_id"] for r in packed.select("doc_id").distinct().collect()}
    assert 1 in ids and not {2, 3, 5, 6, 7, 8} & ids and len([i for i in ids if i and i >= 100]) >= 20


def test_empty_documents(spark, odd_docs, tmp_path):
    import corpus_pipeline

    odd_docs.limit(0).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
