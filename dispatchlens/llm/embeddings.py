"""Near-duplicate embeddings by epsilon grid order.

Unit vectors are projected on their leading principal directions, cut into a grid whose cells are as wide as the
largest distance a link may have, and sorted by cell. The sorted sequence is halved again and again; two intervals
are compared only if the boxes around their projections come close enough, down to blocks that one task multiplies.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispatchlens.llm.components import components, runs
from dispatchlens.operators.ranking import number_rows
from dispatchlens.session import checkpointed

COSINE = 0.95
DIRECTIONS = 6
#: About so many vectors, drawn by a hash, set the principal directions. They only affect how much is skipped.
SAMPLE = 4_000
BLOCK = 4_096


def _units(vectors: list, size: int) -> np.ndarray:
    """Rows of length 1 in double precision; NaN for vectors that can't link with anything."""
    out = np.full((len(vectors), size), np.nan)
    for row, v in zip(out, vectors, strict=True):
        if v is not None and len(v) == size and None not in v:
            row[:] = v
    with np.errstate(all="ignore"):
        out /= np.abs(out).max(1, keepdims=True)
        out /= np.sqrt((out * out).sum(1, keepdims=True))
    out[~np.isfinite(out).all(1)] = np.nan
    return out


def unit_vectors(rows: DataFrame, key: str, vector: str) -> DataFrame:
    """``id`` and ``unit`` (the bytes of a double-precision vector of length 1), without vectors that link with nothing."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_size: dict[int, list[int]] = {}
            vectors = batch.column("v").to_pylist()
            for i, v in enumerate(vectors):
                by_size.setdefault(len(v or ()), []).append(i)
            for size, at in by_size.items():
                if size:
                    units = _units([vectors[i] for i in at], size)
                    fit = np.flatnonzero(~np.isnan(units[:, 0]))
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("id").take(pa.array(np.array(at)[fit])), pa.array([units[i].tobytes() for i in fit], pa.binary())], names=["id", "unit"]
                    )

    named = rows.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("v"))
    return named.where("id is not null and v is not null").mapInArrow(run, "id long, unit binary")


def _directions(units: DataFrame) -> dict[int, np.ndarray]:
    """Leading principal directions of a sample of the vectors, by the vectors' size in bytes."""
    n = max(1, units.count())
    drawn = units.where(F.pmod(F.xxhash64("rep"), F.lit(1 << 30)) <= F.lit(min(1.0, SAMPLE / n) * (1 << 30))).select("unit").collect()
    found = {}
    for size in {len(r.unit) for r in drawn}:
        x = np.array([np.frombuffer(r.unit) for r in drawn if len(r.unit) == size])
        found[size] = np.linalg.eigh(x.T @ x)[1][:, ::-1][:, :DIRECTIONS]
    return found


def interval_pairs(boxes: DataFrame, blocks: int, reach: float) -> DataFrame:
    """Pairs ``low`` <= ``high`` of blocks whose boxes come within ``reach`` of each other.

    ``boxes`` has ``block`` and the arrays ``least`` and ``most``. Starting from the whole sequence, each pair of intervals is
    split into the pairs of their halves, and pairs that are too far apart are dropped with all that is in them.
    """
    levels = max(0, math.ceil(math.log2(max(1, blocks))))
    spark = boxes.sparkSession
    pairs = spark.createDataFrame([(0, 0)], "low long, high long")
    for level in range(levels - 1, -1, -1):
        wide = boxes.select(F.shiftright("block", level).alias("i"), F.posexplode(F.arrays_zip("least", "most")).alias("d", "b"))
        wide = wide.groupBy("i", "d").agg(F.min("b.least").alias("least"), F.max("b.most").alias("most"))
        wide = wide.groupBy("i").agg(F.sort_array(F.collect_list(F.struct("d", "least", "most"))).alias("box"))
        halves = pairs.select(
            F.explode(F.array(F.col("low") * 2, F.col("low") * 2 + 1)).alias("low"), "high"
        ).select("low", F.explode(F.array(F.col("high") * 2, F.col("high") * 2 + 1)).alias("high")).where("low <= high")
        a, b = (wide.select(F.col("i").alias(n), F.col("box").alias(f"{n}_box")) for n in ("low", "high"))
        gap = lambda x, y: F.greatest(x["least"] - y["most"], y["least"] - x["most"], F.lit(0.0))
        apart = F.aggregate(F.zip_with("low_box", "high_box", lambda x, y: gap(x, y) * gap(x, y)), F.lit(0.0), lambda s, v: s + v)
        pairs = checkpointed(halves.join(a, "low").join(b, "high").where(apart <= reach * reach).select("low", "high"))
    return pairs


def _links(x: np.ndarray, y: np.ndarray, cosine: float) -> np.ndarray:
    """Which rows of x and y link: single precision first, double precision where that is too close to tell."""
    near = x.astype(np.float32) @ y.astype(np.float32).T
    linked = near >= cosine
    i, j = np.nonzero(np.abs(near - cosine) < 1e-4)
    linked[i, j] = np.einsum("ij,ij->i", x[i], y[j]) >= cosine
    return linked


def _counts(linked: np.ndarray, copies: np.ndarray) -> np.ndarray:
    """For each row the copies of the columns it links to, as whole numbers."""
    more = np.flatnonzero(copies > 1)
    return np.count_nonzero(linked, 1) + (linked[:, more] @ (copies[more] - 1).astype(np.int64) if len(more) else 0)


def _roots(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix the first row that it is connected to."""
    root = np.full(len(linked), -1)
    for i in range(len(linked)):
        if root[i] < 0:
            new = np.array([i])
            while len(new):
                root[new] = i
                left = np.flatnonzero(root < 0)
                new = left[linked[np.ix_(new, left)].any(0)]
    return root


def near_duplicate_vectors(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", cosine: float = COSINE) -> DataFrame:
    """One row per row of ``rows``: ``key``, ``n_links``, ``component_id`` and ``kept``.

    Two vectors link if their cosine, in double precision, is at least ``cosine``. Vectors that are NULL, empty or zero, or hold NULL or
    non-finite components, have no links and stand alone; vectors of different lengths don't link. Equal vectors are compared once and
    counted as often as they occur.
    """
    units = checkpointed(unit_vectors(rows, key, vector))
    distinct = checkpointed(units.groupBy("unit").agg(F.min("id").alias("rep"), F.count(F.lit(1)).alias("copies")))
    axes = rows.sparkSession.sparkContext.broadcast(_directions(distinct))
    reach = math.sqrt(2 - 2 * cosine) + 1e-6

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spots = []
            for unit in batch.column("unit").to_pylist():
                v = np.frombuffer(unit)
                spot = np.zeros(DIRECTIONS)
                if len(unit) in axes.value:
                    own = v @ axes.value[len(unit)]
                    spot[: len(own)] = own
                spots.append(spot)
            cells = [np.floor(s / reach).astype(np.int64) for s in spots]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(spots, pa.list_(pa.float64())), pa.array(cells, pa.list_(pa.int64()))], names=[*batch.schema.names, "spot", "cell"])

    placed = distinct.mapInArrow(project, "unit binary, rep long, copies long, spot array<double>, cell array<long>")
    ordered = checkpointed(number_rows(placed, ["cell", "rep"], "at").withColumn("block", F.floor(F.col("at") / BLOCK)))
    edge = lambda f: F.array(*(f(F.get("spot", F.lit(i))) for i in range(DIRECTIONS)))
    boxes = checkpointed(ordered.groupBy("block").agg(edge(F.min).alias("least"), edge(F.max).alias("most")))
    pairs = interval_pairs(boxes, boxes.count(), reach)
    takes = pairs.select("low", "high", F.explode(F.array_distinct(F.array("low", "high"))).alias("block"))
    members = ordered.select("block", "rep", "copies", "unit").join(takes, "block")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in runs(batches, ["low", "high"]):
            reps, copies, block = (table.column(n).to_numpy() for n in ("rep", "copies", "block"))
            units = table.column("unit").to_pylist()
            same, first = table.column("low")[0] == table.column("high")[0], block == table.column("low")[0].as_py()
            for size in {len(u) for u in units}:
                fit = np.array([len(u) == size for u in units])
                a = np.flatnonzero(fit & first)
                b = a if same else np.flatnonzero(fit & ~first)
                if not len(a) or not len(b):
                    continue
                x, y = (np.array([np.frombuffer(units[i]) for i in part]) for part in (a, b))
                linked = _links(x, y, cosine)
                if same:
                    np.fill_diagonal(linked, True)
                    counts, ids, root = _counts(linked, copies[a]), reps[a], reps[a][_roots(linked)]
                else:
                    counts = np.concatenate([_counts(linked, copies[b]), _counts(linked.T, copies[a])])
                    ids, rows_a, rows_b = np.concatenate([reps[a], reps[b]]), linked.any(1), linked.any(0)
                    root = ids.copy()
                    if rows_a.any():
                        sub = linked[np.ix_(rows_a, rows_b)]
                        both = np.block([[np.zeros((len(sub),) * 2, bool), sub], [sub.T, np.zeros((sub.shape[1],) * 2, bool)]])
                        at = np.flatnonzero(np.concatenate([rows_a, rows_b]))
                        root[at] = ids[at][_roots(both)]
                    keep = counts > 0
                    counts, ids, root = counts[keep], ids[keep], root[keep]
                yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(root, pa.int64()), pa.array(counts, pa.int64())], names=["a", "b", "n"])

    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    together = members.repartition(partitions, "low", "high").sortWithinPartitions("low", "high")
    found = checkpointed(together.mapInArrow(compare, "a long, b long, n long"))
    # a vector's own copies are linked too, but not the vector itself
    counts = found.groupBy(F.col("a").alias("rep")).agg((F.sum("n") - 1).alias("n_links"))
    classes = components(found)
    of_unit = distinct.join(counts, "rep").join(classes, F.col("rep") == F.col("node"))
    linked = units.join(of_unit, "unit").select(F.col("id").alias("_id"), "n_links", "component")
    all_rows = rows.select(F.col(key).alias("_key"))
    return all_rows.join(linked, F.col("_key") == F.col("_id"), "left").select(
        F.col("_key").alias(key),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "_key").cast("long").alias("component_id"),
        F.coalesce(F.coalesce("component", "_key") == F.col("_key"), F.lit(True)).alias("kept"),
    )


def embedding_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Which embeddings are near copies of one another, and which one of each class to keep."""
    return near_duplicate_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
