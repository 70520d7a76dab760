"""The operators over the tables of a data folder, each as (spark, folder)."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from versionmart.llm import (
    chunk_dedup, embedding_links, fertility_rules, language_mixture, packing, personal_data, phrases,
    simhash_groups, source_mixing, token_files, toxicity, warc, word_runs,
)
from versionmart.sources.workdir import work_root


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _held_out(folds: int, fold: int) -> Column:
    """Whether a document is kept from learning; rows without an id are not."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier one has, with the
    spans that were cut."""
    return chunk_dedup.drop_repeated_passages(_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a mix to target weights, as large as the corpus."""
    return source_mixing.mix_documents(_table(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash_groups.simhash_groups(_table(spark, folder, "documents"), shingle=4, max_bits=4)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Main language of every document, learned from three quarters of them."""
    docs = _table(spark, folder, "documents").withColumn("held_out", _held_out(4, 2))
    model = language_mixture.fit_languages(docs.where("not held_out"))
    found = language_mixture.identify_languages(docs.select("doc_id", "held_out", "text"), model)
    return found.select("doc_id", "held_out", "language.lang_pred", "language.score", "language.languages")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces in sequences of 2,048 tokens, with checksums."""
    pieces = packing.pack_documents(_table(spark, folder, "documents"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset",
        "sequence_length",
    )


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    found = embedding_links.link_embeddings(_table(spark, folder, "embeddings"), least=0.98)
    return found.select("vec_id", "n_links", "component_id", "kept")


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document and whether it passes the quality rules."""
    found = fertility_rules.judge_quality(_table(spark, folder, "documents"))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return found.select(*first, *(c for c in found.columns if c not in first))


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place and checksum in a token store written from all of
    them, as read back from it."""
    store = f"{work_root(spark)}/tokens-{uuid.uuid4().hex}"
    token_files.write_tokens(_table(spark, folder, "documents"), store)
    return token_files.read_tokens(spark, store).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones."""
    docs = _table(spark, folder, "documents").withColumn("held_out", _held_out(5, 0))
    labels = _table(spark, folder, "labels").where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    # The sample is bounded, so the labels go to the texts and no text is shuffled.
    labels = F.broadcast(toxicity.sample_labelled(labels.where(~_held_out(5, 0))))
    model = toxicity.fit_toxicity(docs.where("not held_out").select("doc_id", "text").join(labels, "doc_id"))
    found = toxicity.score_toxicity(docs.select("doc_id", "held_out", "text"), model)
    return found.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "terms")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's record in WARC archives written from all of them, as read back
    from these; a response's length and digest are those of the payload read."""
    archive = f"{work_root(spark)}/warc-{uuid.uuid4().hex}"
    warc.write_pages(_table(spark, folder, "pages"), archive)
    records = warc.read_records(spark, archive, record_type=["response", "revisit"])
    page = lambda c: F.regexp_extract(c, r"^urn:page:(-?\d+)$", 1).try_cast("long")
    return records.select(
        page("record_id").alias("page_id"),
        F.coalesce(F.octet_length("payload").cast("long"), "payload_length").alias("payload_bytes"),
        F.coalesce(F.sha2("payload", 256), "payload_digest").alias("payload_digest"),
        "record_type", page("refers_to").alias("refers_to"), F.col("target_uri").alias("url"),
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts of the kinds that need no context, and
    all spans as kind:start:end."""
    found = personal_data.find_personal_data(_table(spark, folder, "documents"), "spans")
    certain = F.filter("spans", lambda s: s["kind"].isin(*personal_data.CERTAIN))
    found = found.select("doc_id", "spans", certain.alias("certain"))

    def count(kind: str) -> Column:
        return F.size(F.filter("certain", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id", *map(count, personal_data.CERTAIN), F.sha2(listed("certain"), 256).alias("base_sha256"), listed("spans").alias("spans"),
        F.transform("spans", lambda s: s["score"]).alias("scores"),
    )


def repetition(docs: DataFrame) -> DataFrame:
    """How each document repeats itself: the number of its runs, the run with most
    repeats for its length, and digests of all runs and of the text without them."""
    found = word_runs.find_repetition(docs.select("doc_id", "text")).select("doc_id", "repetition.*")
    # The first of equals stays, which starts first and has the smallest period.
    most = F.reduce("runs", F.get("runs", F.lit(0)), lambda best, r: F.when(
        r["length"] * best["period"] > best["length"] * r["period"], r
    ).otherwise(best))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("most", most).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of every language whose words go together most."""
    return phrases.find_collocations(_table(spark, folder, "documents"))
