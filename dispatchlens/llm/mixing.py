"""Mix sources to target weights: each source contributes an exact number of words.

Every document gets a hash-random key. Equal ranges of keys are even shares of a source, so the
running word count over a source is the sum of its earlier key ranges plus a short sort inside the
one range where the budget ends. A source smaller than its budget is repeated in whole epochs first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dispatchlens.session import checkpointed

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
TOTAL_SHARE = 1.5
MOST_EPOCHS = 2.0
#: The leading bits of a key name its range.
RANGE_BITS = 12
#: Above this number of sources their budgets are joined by a shuffle, not sent to every executor.
BROADCAST_SOURCES = 10_000


def n_words(text: Column) -> Column:
    """Number of words in a text; NULL has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(
    totals: DataFrame, weights: tuple[float, ...] = WEIGHTS, total_share: float = TOTAL_SHARE, most_epochs: float = MOST_EPOCHS
) -> DataFrame:
    """Add ``_target`` to one row per source (``_source``, ``_source_size``).

    Sources in order of their name (NULL last) take the weights in turn. A target stops at
    ``most_epochs`` times its source's size, and what is left is shared again by weight. That ends
    at one level: sources sorted by limit per unit of weight are at their limit as long as the level
    they would set does not exceed what is to be shared.
    """
    by_name = Window.orderBy(F.col("_source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))
    by_ratio = Window.orderBy("_ratio", F.col("_source").asc_nulls_last())
    earlier, later = by_ratio.rowsBetween(Window.unboundedPreceding, -1), by_ratio.rowsBetween(0, Window.unboundedFollowing)
    whole = Window.partitionBy()
    return (
        totals.withColumn("_weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")))
        .withColumn("_limit", F.lit(most_epochs) * F.col("_source_size"))
        .withColumn("_ratio", F.col("_limit") / F.col("_weight"))
        .withColumn("_all", F.lit(total_share) * F.sum("_source_size").over(whole))
        .withColumn("_full", F.coalesce(F.sum("_limit").over(earlier), F.lit(0.0)))
        .withColumn("_open", F.sum("_weight").over(later))
        .withColumn("_level", (F.col("_all") - F.col("_full")) / F.col("_open"))
        .withColumn("_level", F.min(F.when(F.col("_ratio") > F.col("_level"), F.struct("_ratio", "_level"))).over(whole)["_level"])
        .withColumn("_target", F.least("_limit", F.coalesce(F.col("_level") * F.col("_weight"), F.col("_limit"))))
        .select("_source", "_source_size", "_target")
    )


def mix_sources(
    docs: DataFrame,
    source: str = "source",
    text: str = "text",
    key: str = "doc_id",
    weights: tuple[float, ...] = WEIGHTS,
    total_share: float = TOTAL_SHARE,
    most_epochs: float = MOST_EPOCHS,
) -> DataFrame:
    """All rows and columns of ``docs`` plus ``mix``, a struct of what the mix takes of each row.

    ``mix`` holds ``size`` (words of the text), ``source_size``, ``target`` (both of the row's source)
    and ``taken``: its size times the whole epochs of its source, plus its words inside the rest of the budget, where
    the last document may count in part. The words taken from a source add up to its target, rounded.

    NULL sources form one source. Rows without words take nothing. Equal rows share one key and
    split what falls to it evenly, each share rounded down. An empty table gives an empty result.
    """
    size = n_words(F.col(text))
    draw = F.xxhash64(F.col(key), F.col(text))
    sized = checkpointed(
        docs.select(F.col(source).alias("_source"), draw.alias("_draw"), size.alias("_size"))
        .groupBy("_source", "_draw")
        .agg(F.sum("_size").alias("_size"))
    ).withColumn("_range", F.shiftrightunsigned("_draw", 64 - RANGE_BITS).bitwiseXOR(F.lit(1 << (RANGE_BITS - 1))))
    ranges = sized.groupBy("_source", "_range").agg(F.sum("_size").alias("_size"))
    totals = ranges.groupBy("_source").agg(F.sum("_size").alias("_source_size"))
    targets = (
        source_targets(totals, weights, total_share, most_epochs)
        .withColumn("_budget", F.round("_target").cast("long"))
        .withColumn("_epochs", F.coalesce(F.expr("try_divide(_budget - pmod(_budget, _source_size), _source_size)"), F.lit(0)).cast("long"))
        .withColumn("_rest", F.col("_budget") - F.col("_epochs") * F.col("_source_size"))
    )
    running = Window.partitionBy("_source").orderBy("_range")
    ends = ranges.withColumn("_end", F.sum("_size").over(running)).alias("r")
    goals = targets.alias("t")
    last_range = (
        ends.join(goals, F.col("r._source").eqNullSafe(F.col("t._source")))
        .where((F.col("_end") - F.col("_size") < F.col("_rest")) & (F.col("_end") >= F.col("_rest")))
        .select(F.col("r._source").alias("_s"), F.col("_range").alias("_r"), (F.col("_rest") - F.col("_end") + F.col("_size")).alias("_left"))
    )
    inside = Window.partitionBy("_s").orderBy("_draw")
    cuts = (
        sized.join(last_range, F.col("_source").eqNullSafe(F.col("_s")) & (F.col("_range") == F.col("_r")))
        .withColumn("_end", F.sum("_size").over(inside))
        .where((F.col("_end") - F.col("_size") < F.col("_left")) & (F.col("_end") >= F.col("_left")))
        .select("_s", F.col("_draw").alias("_cut"), ((F.col("_left") - F.col("_end") + F.col("_size")) / F.col("_size")).alias("_part"))
    )
    plan = checkpointed(
        targets.join(cuts, F.col("_source").eqNullSafe(F.col("_s")), "left").select(
            F.struct("_source_size", "_target", "_epochs", "_cut", "_part").alias("_plan"), F.col("_source").alias("_s")
        )
    )
    if plan.count() <= BROADCAST_SOURCES:
        plan = F.broadcast(plan)
    rest = (
        F.when(F.col("_plan._cut").isNull() | (draw > F.col("_plan._cut")), F.lit(0))
        .when(draw < F.col("_plan._cut"), size)
        .otherwise(F.floor(size * F.col("_plan._part") + F.lit(1e-6)))
    )
    mixed = docs.join(plan, docs[source].eqNullSafe(F.col("_s")), "left").withColumn(
        "mix",
        F.struct(
            size.alias("size"),
            F.col("_plan._source_size").alias("source_size"),
            F.col("_plan._target").alias("target"),
            (size * F.col("_plan._epochs") + rest).cast("long").alias("taken"),
        ),
    )
    return mixed.select(*[docs[c] for c in docs.columns if c != "mix"], "mix")


def repeated(docs: DataFrame, **options: object) -> DataFrame:
    """The mixed corpus itself: each document as often as the mix takes it, whole.

    The last document of a budget stands in the result if at least half of its words fall inside.
    """
    mixed = mix_sources(docs, **options)
    copies = F.coalesce(F.round(F.expr("try_divide(mix.taken, mix.size)")).cast("int"), F.lit(0))
    return mixed.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), copies))).select(*docs.columns)


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document go into a training mix with weighted sources."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source", "text")
    return mix_sources(docs).select("doc_id", "mix.*")
