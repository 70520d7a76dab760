"""Near-duplicate embeddings by an epsilon grid order join.

Vectors of unit length with a cosine of at least c lie within sqrt(2 - 2c) of
each other.  They are projected on their leading principal directions, cut into
a grid of that width, and sorted by grid cell.  The sorted sequence is cut into
intervals; two intervals meet only if their bounds in the projected space come
as near as that distance, and a task that joins two intervals halves them again
and again, skipping blocks that are provably distant.  What is left is compared
by the cosine itself, in double precision.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from versionmart.llm.groups import Links, connected_groups
from versionmart.operators.skew import lookup_join

#: Leading directions that make up the grid.
AXES = 4
#: Vectors that the directions are learned from.  They affect speed only.
SAMPLE = 4_096
#: Vectors in an interval, and in a block that is compared directly.
INTERVAL = 2_048
BLOCK = 128
#: Room for rounding in the projections; the cosine test itself has none.
SLACK = 1e-6


def _unit(vectors: np.ndarray) -> np.ndarray:
    """Rows at length one; scaled first, so that no square over- or underflows."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def principal_directions(vectors: DataFrame) -> dict[int, np.ndarray]:
    """For each number of components its leading directions, from a sample of
    bounded size.  Lengths not in the sample use their first components."""
    sample = vectors.select("embedding").orderBy(F.xxhash64("embedding")).limit(SAMPLE).toPandas()["embedding"]
    found = {}
    for size in {len(x) for x in sample}:
        rows = _unit(np.array([x for x in sample if len(x) == size], np.float64))
        found[size] = np.linalg.svd(rows - rows.mean(axis=0), full_matrices=False)[2][:AXES].T
    return found


def _link_intervals(a: np.ndarray, b: np.ndarray | None, least: float, axes: np.ndarray, copies: np.ndarray):
    """Links within interval a, or between a and b: the number of vectors linked
    to each (a's, then b's), and the groups the links form."""
    both = a if b is None else np.concatenate([a, b])
    unit = _unit(both)
    at = unit @ axes
    reach = max(0.0, 2 - 2 * least) + SLACK
    counts, links = np.zeros(len(both), np.int64), Links(len(both))
    todo = [((0, len(a)), (0, len(a)) if b is None else (len(a), len(both)))]
    while todo:
        x, y = todo.pop()
        p, q = at[slice(*x)], at[slice(*y)]
        gap = np.maximum(0, np.maximum(p.min(axis=0) - q.max(axis=0), q.min(axis=0) - p.max(axis=0)))
        if (gap * gap).sum() > reach:
            continue
        if x == y and x[1] - x[0] > BLOCK:
            middle = sum(x) // 2
            first, second = (x[0], middle), (middle, x[1])
            todo += [(first, first), (first, second), (second, second)]
        elif max(x[1] - x[0], y[1] - y[0]) > BLOCK:
            if x[1] - x[0] >= y[1] - y[0]:
                todo += [((x[0], sum(x) // 2), y), ((sum(x) // 2, x[1]), y)]
            else:
                todo += [(x, (y[0], sum(y) // 2)), (x, (sum(y) // 2, y[1]))]
        else:
            near = unit[slice(*x)] @ unit[slice(*y)].T >= least
            if x == y:
                np.fill_diagonal(near, False)
            if near.any():
                counts[slice(*x)] += near @ copies[slice(*y)]
                if x != y:
                    counts[slice(*y)] += copies[slice(*x)] @ near
                i, j = np.nonzero(near)
                links.add(i + x[0], j + y[0])
    return counts, links


def link_embeddings(vectors: DataFrame, least: float = 0.98) -> DataFrame:
    """Links of vectors with equal labels and a cosine of ``least`` or more: one
    row for each row of ``vectors`` with vec_id, label, n_links (other vectors
    linked directly), component_id (the smallest vec_id that links reach) and kept
    (whether it is that one).

    Reads vec_id, embedding and label.  A vector links with nothing if it or its
    label is NULL, if all its components are zero, or if one is NULL or not
    finite; so do vectors of different lengths.  Repeated rows are vectors of
    their own, linked as copies.  A vector without vec_id counts as a link of
    others but never names a component.  An empty table gives an empty result.
    """
    rows = vectors.select("vec_id", "embedding", "label")
    sound = (
        "label is not null and embedding is not null and exists(embedding, x -> x != 0) and "
        "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    )
    marked = rows.withColumn("_sound", F.coalesce(F.expr(sound), F.lit(False)))
    # Copies are one node; a table read back from the checkpoint keeps its numbers.
    nodes = (
        marked.where("_sound").groupBy("label", "embedding")
        .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies")).checkpoint()
        .withColumn("node", F.monotonically_increasing_id())
    )
    axes = principal_directions(nodes)
    width = math.sqrt(max(0.0, 2 - 2 * least)) + SLACK
    grid = ", ".join(f"c{k} int" for k in range(AXES))

    def axes_of(size: int) -> np.ndarray:
        found = axes.get(size, np.eye(size)[:, :AXES])
        return np.pad(found, ((0, 0), (0, AXES - found.shape[1])))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["size"] = batch["embedding"].map(len).astype("int32")
            cells = np.zeros((len(batch), AXES), np.int32)
            for size, at in batch.groupby("size").indices.items():
                unit = _unit(np.stack(batch["embedding"].to_numpy()[at]).astype(np.float64))
                cells[at] = np.floor(unit @ axes_of(size) / width)
            yield batch.assign(**{f"c{k}": cells[:, k] for k in range(AXES)})

    kind = nodes.schema["embedding"].dataType.simpleString()
    label = nodes.schema["label"].dataType.simpleString()
    cells = [f"c{k}" for k in range(AXES)]
    ordered = (
        nodes.select("label", "node", "copies", "embedding")
        .mapInPandas(place, f"label {label}, node long, copies long, embedding {kind}, size int, {grid}")
        .repartitionByRange("label", "size", *cells, "node").sortWithinPartitions("label", "size", *cells, "node")
    )

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Intervals of the sorted sequence, each with its vectors and bounds."""
        held: list[pd.DataFrame] = []

        def interval(part: pd.DataFrame) -> pd.DataFrame:
            data = np.stack(part["embedding"].to_numpy()).astype(np.float64)
            at = _unit(data) @ axes_of(data.shape[1])
            return pd.DataFrame({
                "label": part["label"].iloc[:1].to_numpy(), "size": [data.shape[1]],
                "interval": [int(part["node"].iloc[0])], "first": [int(part["c0"].iloc[0])],
                "last": [int(part["c0"].iloc[-1])], "low": [at.min(axis=0)], "high": [at.max(axis=0)],
                "nodes": [part["node"].to_numpy(np.int64).tobytes()],
                "copies": [part["copies"].to_numpy(np.int64).tobytes()], "data": [data.tobytes()],
            })

        for batch in batches:
            held.append(batch)
            rows = pd.concat(held, ignore_index=True)
            change = (rows["label"] != rows["label"].shift()) | (rows["size"] != rows["size"].shift())
            starts = [*np.flatnonzero(change), len(rows)]
            done = 0
            for a, b in zip(starts, starts[1:]):
                for at in range(a, b, INTERVAL):
                    # The last stretch may go on in the next batch.
                    if min(at + INTERVAL, b) < len(rows):
                        yield interval(rows.iloc[at : min(at + INTERVAL, b)])
                        done = min(at + INTERVAL, b)
            held = [rows.iloc[done:]]
        if held and len(held[0]):
            yield interval(held[0])

    intervals = ordered.mapInPandas(
        cut,
        f"label {label}, size int, interval long, first int, last int, low array<double>, high array<double>, "
        "nodes binary, copies binary, data binary",
    ).checkpoint()
    bounds = intervals.select("label", "size", "interval", "first", "last", "low", "high")
    wide = bounds.withColumn("cell", F.explode(F.expr("sequence(first - 1, last + 1)")))
    tight = bounds.withColumn("cell", F.explode(F.expr("sequence(first, last)")))
    gap = "greatest(0D, greatest(y.low[i] - x.high[i], x.low[i] - y.high[i]))"
    apart = F.expr(f"aggregate(transform(sequence(0, {AXES - 1}), i -> pow({gap}, 2)), 0D, (s, v) -> s + v)")
    pairs = (
        wide.alias("x").join(tight.alias("y"), ["label", "size", "cell"])
        .where("x.interval <= y.interval").where(apart <= width * width + SLACK)
        .select(F.col("x.interval").alias("left"), F.col("y.interval").alias("right")).distinct()
    )
    sides = pairs.withColumn("interval", F.explode(F.array_distinct(F.array("left", "right"))))

    def compare(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("interval")
        size = int(group["size"].iloc[0])
        data = [np.frombuffer(x).reshape(-1, size) for x in group["data"]]
        node = np.concatenate([np.frombuffer(x, np.int64) for x in group["nodes"]])
        copies = np.concatenate([np.frombuffer(x, np.int64) for x in group["copies"]])
        counts, links = _link_intervals(data[0], data[1] if len(data) > 1 else None, least, axes_of(size), copies)
        at = np.flatnonzero(counts)
        return pd.DataFrame({"a": node[at], "b": node[links.label[at]], "n": counts[at]})

    found = (
        sides.join(intervals.select("interval", "size", "nodes", "copies", "data"), "interval")
        .groupBy("left", "right").applyInPandas(compare, "a long, b long, n long").checkpoint()
    )
    groups = connected_groups(found.select("a", "b"))
    rooted = (
        nodes.join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
        .join(found.groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("n")), "node", "left")
        .withColumn("n_links", F.coalesce("n", F.lit(0)) + F.col("copies") - 1)
    )
    lowest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    answers = lookup_join(rooted, lowest, ["root"]).select("label", "embedding", "copies", "n_links", "component_id").checkpoint()
    linked = lookup_join(marked.where("_sound"), answers, ["label", "embedding"], count="copies")
    alone = marked.where("not _sound").withColumns({"n_links": F.lit(0).cast("long"), "component_id": F.col("vec_id")})
    out = ("vec_id", "label", "n_links", "component_id")
    return (
        linked.select(*out).unionByName(alone.select(*out))
        .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))
    )
