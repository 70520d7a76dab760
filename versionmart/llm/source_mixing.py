"""Draws a training mix whose domains, languages and sources have target weights.

A token budget runs down the tree domain > language > source.  At each node it is
dealt to the children by weight; a child that cannot supply its share, even when
its texts are repeated as often as allowed, gives what it lacks to its siblings,
and only what all siblings lack goes back to the level above.  Each leaf then
reads whole epochs in seeded orders, and of the last epoch the documents up to
its budget.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from versionmart.operators.skew import lookup_join

#: Slices of a leaf's seeded order that are summed before one is looked at closely.
SLICE_BITS = 12
LEVELS = ("domain", "lang", "source")
#: Weights of the levels' values; a value not named here has weight 1.
WEIGHTS: Mapping[str, Mapping[str, float]] = {
    "domain": {"note": 0.5, "article": 3.0, "book": 1.5},
    "lang": {"en": 5.0, "de": 2.0, "fr": 2.0, "es": 1.5},
}


def text_domain(text: Column) -> Column:
    """The kind of text by length: note, article or book."""
    size = F.length(F.coalesce(text, F.lit("")))
    return F.when(size < 600, "note").when(size < 12_000, "article").otherwise("book")


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def leaf_budgets(
    leaves: DataFrame, levels: Sequence[str], weights: Mapping[str, Mapping[str, float]], budget: float, epochs: float
) -> DataFrame:
    """``leaves`` (the levels' columns and ``available`` tokens) with the tokens to
    draw from each in ``budget``; the sum is ``budget``, or all that the leaves
    supply in ``epochs`` readings."""
    nodes = leaves.withColumns({"_given": F.lit(float(budget)), "_most": F.col("available") * float(epochs)})
    for depth, level in enumerate(levels):
        path = list(levels[: depth + 1])
        chosen = F.lit(1.0)
        for value, weight in weights.get(level, {}).items():
            chosen = F.when(F.col(level).eqNullSafe(F.lit(value)), F.lit(float(weight))).otherwise(chosen)
        children = nodes.groupBy(*path).agg(F.max("_given").alias("_given"), F.sum("_most").alias("_cap"))
        siblings = Window.partitionBy(*(path[:-1] or [F.lit(0)]))
        rising = siblings.orderBy(F.try_divide("_cap", "_weight").asc_nulls_last(), level)
        # In this order the children that run dry come first; the others share
        # what is left at one rate of tokens for each unit of weight.
        shared = (
            children.withColumn("_weight", chosen)
            .withColumn("_before", F.sum("_cap").over(rising) - F.col("_cap"))
            .withColumn("_weights", F.sum("_weight").over(rising.rowsBetween(0, Window.unboundedFollowing)))
            .withColumn("_rate", F.try_divide(F.col("_given") - F.col("_before"), F.col("_weights")))
            .withColumn("_dry", F.coalesce(F.col("_cap") <= F.col("_weight") * F.col("_rate"), F.lit(False)))
            .withColumn("_rate", F.max(F.when(~F.col("_dry"), F.col("_rate"))).over(siblings))
            .withColumn("_share", F.when(F.col("_dry"), F.col("_cap"))
                        .otherwise(F.greatest(F.lit(0.0), F.coalesce(F.col("_weight") * F.col("_rate"), F.lit(0.0)))))
        )
        same = [F.col(f"n.{c}").eqNullSafe(F.col(f"s.{c}")) for c in path]
        nodes = (
            nodes.alias("n").join(shared.alias("s"), same)
            .select(*(F.col(f"n.{c}") for c in leaves.columns), F.col("n._most"), F.col("s._share").alias("_given"))
        )
    return nodes.select(*leaves.columns, F.col("_given").alias("budget"))


def mix_sources(
    docs: DataFrame,
    levels: Sequence[str] = LEVELS,
    weights: Mapping[str, Mapping[str, float]] = WEIGHTS,
    budget: float | None = None,
    epochs: float = 2,
    seed: int = 1,
) -> DataFrame:
    """The rows of ``docs`` that the mix draws, once for each reading, with the
    columns n_tokens (words) and epoch (from 0).

    ``levels`` names the tree's columns from the top; NULL is a value like any
    other.  ``budget`` is in tokens, by default as many as ``docs`` has.  Documents
    are drawn whole: the last one of a leaf comes in if that brings the leaf
    nearer to its budget.  Texts without words (NULL, empty) hold no tokens and
    are drawn with their neighbours in the order.  Rows repeated exactly share
    their place in the order and are drawn together.  An empty table gives an
    empty mix.  Columns named like the added ones are replaced.
    """
    kept = [c for c in docs.columns if c not in ("n_tokens", "epoch")]
    leaf = F.to_json(F.struct(*(F.col(c).cast("string").alias(c) for c in levels)))
    sized = docs.select(*kept).withColumns({"n_tokens": word_count(F.col("text")), "_leaf": leaf})
    ids = sized.select("_leaf", *levels, "doc_id", F.xxhash64("text").alias("_text"), "n_tokens").checkpoint()

    leaves = ids.groupBy("_leaf", *levels).agg(F.sum("n_tokens").alias("available"), F.count("*").alias("_rows"))
    total = float(leaves.agg(F.sum("available")).first()[0] or 0) if budget is None else float(budget)
    plan = leaf_budgets(leaves, levels, weights, total, epochs).select(
        "_leaf", "_rows", F.least("budget", F.col("available") * float(epochs)).alias("budget"), "available",
    ).select(
        "_leaf", "_rows", F.coalesce(F.floor(F.try_divide("budget", "available")), F.lit(0)).cast("int").alias("_whole"),
        F.coalesce(F.col("budget") % F.nullif("available", F.lit(0)), F.lit(0.0)).alias("_part"),
    ).checkpoint()

    def place(text: Column) -> Column:
        """A document's place in its leaf's last, partly read epoch, from 0 to 2^62."""
        return F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("_whole"), F.col("doc_id"), text), 2)

    placed = (
        lookup_join(ids, plan, ["_leaf"], "inner", count="_rows", common_rows=1)
        .select("_leaf", "n_tokens", "_part", place(F.col("_text")).alias("_place"))
        .withColumn("_slice", F.shiftright("_place", 62 - SLICE_BITS))
    )
    slices = placed.groupBy("_leaf", "_slice").agg(F.sum("n_tokens").alias("_n"), F.first("_part").alias("_part"))
    so_far = F.sum("_n").over(Window.partitionBy("_leaf").orderBy("_slice"))
    last = (
        slices.withColumn("_before", so_far - F.col("_n")).where("_before < _part and _before + _n >= _part")
        .select("_leaf", "_slice", "_before")
    )
    order = Window.partitionBy("_leaf").orderBy("_place")
    edge = (
        placed.join(last, ["_leaf", "_slice"])
        .withColumn("_end", F.col("_before") + F.sum("n_tokens").over(order))
        .where(F.col("_end") - F.col("n_tokens") / 2 <= F.col("_part"))
        .groupBy("_leaf").agg(F.max("_place").alias("_edge"))
    )
    # Where no document of that slice fits, the slices before it are read.
    before = last.select("_leaf", (F.shiftleft("_slice", 62 - SLICE_BITS) - 1).alias("_below"))
    plan = (
        plan.join(before, "_leaf", "left").join(edge, "_leaf", "left")
        .withColumn("_edge", F.coalesce("_edge", "_below", F.lit(-1))).drop("_below").checkpoint()
    )
    readings = F.col("_whole") + (place(F.xxhash64("text")) <= F.col("_edge")).cast("int")
    return (
        lookup_join(sized, plan, ["_leaf"], "inner", count="_rows", common_rows=1)
        .withColumn("_readings", readings).where("_readings > 0")
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col("_readings") - 1)))
        .select(*kept, "n_tokens", "epoch")
    )


def mix_documents(docs: DataFrame, **settings) -> DataFrame:
    """mix_sources over domain (by text length), lang and source."""
    return mix_sources(docs.withColumn("domain", text_domain(F.col("text"))), **settings)
