"""Near-duplicate texts by the Jaccard similarity of their word shingles, through a token-group matrix.

Similar documents fall into one group, named by their smallest shingle hash. Of each group only the union of its
shingles is compared: a document can be similar to a member only if the union holds enough of its own.
Groups that pass for some document are opened, and their texts compared exactly.

The matrix holds the SKETCH smallest shingle hashes of each document, so that a pair can miss the bound by chance. For a
pair at the threshold that is most likely where one half to four fifths of the smaller text is a passage which many others
hold; drawn at random, 1 in 360,000 such pairs was lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dispatchlens.llm.components import components, runs
from dispatchlens.llm.words import mix, shingle_sets
from dispatchlens.session import checkpointed

SHINGLE_WORDS = 5
PERCENT = 75
SKETCH = 48
#: A document opens a group whose union holds one in so many of its sketch.
BOUND = 6
#: A shingle in more groups than this is left out of the bound. Documents made up of such shingles to one in COMMON_PART or more
#: are compared with all others of that kind that share one.
COMMON_GROUPS = 8
#: Of two similar texts one can hold a quarter less of such shingles than the other. With one third, either both are compared
#: for them, or the shingles that are left reach the bound.
COMMON_PART = 3
#: Shingles that one task compares at a time; larger families are compared block by block.
BLOCK_SHINGLES = 3_000_000
#: So many new members of a class are compared with all that may join it, before those are looked up one by one.
CENTRES = 16


def sketches(docs: DataFrame, key: str, text: str, size: int = SHINGLE_WORDS) -> DataFrame:
    """``id``, ``n`` (distinct shingles), ``set_a`` and ``set_b`` (equal for equal sets only) and ``sketch`` of each row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [
                (len(s), s.sum().astype(np.int64), mix(s ^ np.uint64(0x5BD1E995)).sum().astype(np.int64), s[:SKETCH].astype(np.int64))
                for s in shingle_sets(batch.column("text"), size)
            ]
            n, a, b, sketch = zip(*made, strict=True) if made else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(n, pa.int64()), pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(sketch, pa.list_(pa.int64()))],
                names=["id", "n", "set_a", "set_b", "sketch"],
            )

    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    return rows.mapInArrow(run, "id long, n long, set_a long, set_b long, sketch array<long>")


def _spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions of several runs, one after the other."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())


def similar_classes(sets: list[np.ndarray], percent: int = PERCENT) -> np.ndarray:
    """For each set the index of the first set in its class, where links join sets of at least ``percent`` Jaccard similarity.

    No set is empty. Two similar sets share one of the rarest tokens of both, so that passages which many sets hold
    don't bring them together.
    """
    m, n = len(sets), np.array([len(s) for s in sets])
    starts = np.cumsum(n) - n
    _, tokens, df = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owners = np.repeat(np.arange(m), n)
    rarity = np.empty(len(df), np.int64)
    rarity[np.argsort(df, kind="stable")] = np.arange(len(df))
    tokens = rarity[tokens]
    tokens = tokens[np.lexsort((tokens, owners))]
    rare = n - (percent * n + 99) // 100 + 1
    at = _spans(starts, rare)
    at = at[np.argsort(tokens[at], kind="stable")]
    posted, first = owners[at], np.searchsorted(tokens[at], np.arange(len(df) + 1))
    usual = np.add.reduceat(np.sort(df)[tokens], starts) / n
    root, inside, fresh = np.full(m, -1), np.zeros(len(df), bool), np.zeros(m, bool)

    def near(some: np.ndarray) -> np.ndarray:
        """All sets that share a rare token with one of ``some``."""
        own = np.unique(tokens[_spans(starts[some], rare[some])])
        return np.unique(posted[_spans(first[own], first[own + 1] - first[own])])

    def linked(i: int, others: np.ndarray) -> np.ndarray:
        """Which of ``others`` are similar to set ``i``."""
        if not len(others):
            return np.zeros(0, bool)
        own, sizes = tokens[starts[i] : starts[i] + n[i]], n[others]
        inside[own] = True
        both = np.add.reduceat(inside[tokens[_spans(starts[others], sizes)]], np.cumsum(sizes) - sizes, dtype=np.int64)
        inside[own] = False
        return 100 * both >= percent * (n[i] + sizes - both)

    for leader in range(m):
        if root[leader] >= 0:
            continue
        new = np.array([leader])
        while len(new):
            root[new] = leader
            left, found = near(new), []
            left = left[root[left] < 0]
            # the members most like the others find most of the class; what they leave is looked up one by one
            for x in new[np.argsort(-usual[new], kind="stable")][:CENTRES]:
                hit = linked(x, left)
                found.append(left[hit])
                left = left[~hit]
            if len(new) > CENTRES:
                fresh[new] = True
                found.append(np.array([y for y in left if linked(y, (z := near(np.array([y])))[fresh[z]]).any()], np.int64))
                fresh[new] = False
            new = np.concatenate(found)
    return root


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = PERCENT) -> DataFrame:
    """One row per row of ``docs``: ``key`` (an integer), ``n_shingles`` and ``component_id``.

    ``component_id`` is the smallest key reachable over links between texts whose sets of distinct five-word shingles have a
    Jaccard similarity of at least ``percent`` hundredths. A shorter text is one shingle. NULL texts and
    texts without words have no shingles and stand alone, as do rows without a key. Rows that share a key count as linked.
    """
    found = checkpointed(sketches(docs, key, text))
    sets = found.where("n > 0 and id is not null").groupBy("set_a", "set_b").agg(F.min("id").alias("rep"), F.any_value("n").alias("n"), F.any_value("sketch").alias("sketch"))
    sets = checkpointed(sets)
    tokens = sets.select("rep", F.size("sketch").alias("s"), F.get("sketch", F.lit(0)).alias("group"), F.explode("sketch").alias("token"))
    matrix = tokens.select("token", "group").distinct()
    shared = matrix.groupBy("token").agg(F.count(F.lit(1)).alias("groups")).where("groups > 1")
    rows = checkpointed(tokens.join(shared, "token"))
    few, many = rows.where(F.col("groups") <= COMMON_GROUPS), rows.where(F.col("groups") > COMMON_GROUPS)
    opened = (
        few.select("token", "rep", "s", F.col("group").alias("own"))
        .join(few.select("token", "group").distinct(), "token")
        .where("own != group")
        .groupBy("rep", "s", "group")
        .agg(F.count(F.lit(1)).alias("held"))
        .where(F.col("held") * BOUND >= F.col("s"))
        .select("rep", "group")
    )
    # at most SKETCH rows for each text
    held = F.count(F.lit(1)).over(Window.partitionBy("rep"))
    usual = many.withColumn("held", held).where(F.col("held") * COMMON_PART >= F.col("s")).select("token", "rep")
    gathered = usual.join(usual.groupBy("token").agg(F.min("rep").alias("leader")), "token").select("rep", "leader")
    own = sets.select("rep", F.get("sketch", F.lit(0)).alias("group"))
    leaders = own.groupBy("group").agg(F.min("rep").alias("leader"))
    links = own.union(opened).join(leaders, "group").select("rep", "leader").union(gathered).where("rep != leader")
    family = checkpointed(components(links.select(F.col("rep").alias("a"), F.col("leader").alias("b"))))
    sizes = family.join(sets, F.col("node") == F.col("rep")).groupBy("component").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    places = (
        family.join(sizes, "component")
        .select("node", F.col("component").alias("family"), block.alias("block"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
        .select("node", "family", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in runs(batches, ["family", "low", "high"]):
            ids = table.column("node").to_numpy()
            order = np.argsort(ids)
            texts = table.column("text").combine_chunks()
            every = list(shingle_sets(texts, SHINGLE_WORDS))
            roots = similar_classes([every[i] for i in order], percent)
            yield pa.RecordBatch.from_arrays([pa.array(ids[order]), pa.array(ids[order][roots])], names=["a", "b"])

    texts = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    members = texts.join(places, F.col("id") == F.col("node")).select("node", "family", "low", "high", "text")
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    together = members.repartition(partitions, "family", "low", "high").sortWithinPartitions("family", "low", "high")
    classes = components(together.mapInArrow(compare, "a long, b long"))
    of_set = sets.join(classes, F.col("rep") == F.col("node"), "left").select("set_a", "set_b", F.coalesce("component", "rep").alias("component"))
    alone = (F.col("n") == 0) | F.col("id").isNull()
    return (
        found.drop("sketch").join(of_set, ["set_a", "set_b"], "left")
        .select(F.col("id").alias(key), F.col("n").alias("n_shingles"), F.when(alone, F.col("id")).otherwise(F.col("component")).alias("component_id"))
    )


def duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are near copies of one another, over the whole corpus."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
