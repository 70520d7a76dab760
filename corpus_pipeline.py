"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder) and returns a DataFrame; it is written as
Parquet and read again as the next stage's documents, so a stop costs one stage
at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from versionmart.llm.chunk_dedup import without_repeated_passages
from versionmart.llm.language_mixture import keep_identified
from versionmart.llm.packing import pack_documents
from versionmart.llm.simhash_groups import drop_near_duplicates
from versionmart.llm.source_mixing import mix_documents
from versionmart.sources.workdir import work_root


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents without a recognisable language and corrects lang."""
    return keep_identified(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def drop_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cuts passages that an earlier document has already."""
    return without_repeated_passages(docs)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Draws documents to the target weights; one read twice is there twice."""
    return mix_documents(docs).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Packs the documents' tokens into sequences.  The workers still hold memory of the
    stages before, so they keep fewer words."""
    return pack_documents(docs, known_words=75_000)


STAGES = [
    ("language", identify_language),
    ("near duplicates", drop_copies),
    ("repeated passages", drop_passages),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; intermediate tables go under the session's
    checkpoint folder."""
    folder = f"{work_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
