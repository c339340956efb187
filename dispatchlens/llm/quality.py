"""Quality rules whose cutoffs carry a guarantee on how many good documents they reject.

Fixed rules drop very short and very repetitive texts. The further signals get a cutoff per stratum
(language), chosen on labelled documents: the strictest one for which an exact binomial test shows
that at most a set share of good documents lies beyond it, at an error rate shared between all strata
and signals.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dispatchlens.session import checkpointed

SPACE = " \t\n\x0b\f\r"
LEAST_WORDS = 50
#: At most this share of a stratum's good documents may be rejected, over all signals ...
FALSE_REJECTION = 0.02
#: ... except with this probability, over all strata.
ERROR_RATE = 0.05
#: Signals and the cutoffs to try, from the mildest to the strictest.
CUTOFFS = {
    "marks_per_word": (4.0, 3.0, 2.5, 2.0, 1.75, 1.5, 1.25, 1.0, 0.9, 0.8, 0.7, 0.6, 0.5),
    "repeat_share": (0.45, 0.4, 0.35, 0.3, 0.25, 0.2, 0.15, 0.1),
}


def _bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` reads it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _covered(order: Column) -> Column:
    """Of the windows (hash, first word), sorted: how many words lie in those that occur twice or more."""
    twice = F.array_sort(
        F.filter(
            F.transform(order, lambda x, k: F.when((F.get(order, k - 1)["h"] == x["h"]) | (F.get(order, k + 1)["h"] == x["h"]), x["i"])),
            lambda i: i.isNotNull(),
        )
    )
    return F.aggregate(
        twice,
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda a, i: F.struct((a["n"] + i + 3 - F.greatest(a["end"], i)).alias("n"), (i + 3).alias("end")),
        lambda a: a["n"],
    )


def _repeat_words(words: Column) -> Column:
    """Number of words that lie in a window of three words found twice or more in the text."""
    windows = F.transform(
        F.sequence(F.lit(0), F.size(words) - 3),
        lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)),
    )
    # many texts repeat nothing; telling so is much cheaper than sorting
    counted = _bound(
        windows,
        lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(
            _bound(F.array_sort(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i")))), _covered)
        ),
    )
    return F.when(F.size(words) < 4, 0).otherwise(counted)


def with_signals(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts and shares that the rules look at; a NULL text counts as empty."""
    t = F.coalesce(F.col(text), F.lit(""))
    inner = F.btrim(t, F.lit(SPACE))
    return (
        docs.withColumn("_words", F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, r"[\x20\x09-\x0D]+")))
        .withColumn("_lines", F.filter(F.split(t, "\n"), lambda x: F.btrim(x, F.lit(SPACE)) != ""))
        .withColumn("n_words", F.size("_words").cast("long"))
        .withColumn("word_chars", F.char_length(F.array_join("_words", "")).cast("long"))
        .withColumn("n_symbols", F.char_length(F.regexp_replace(t, r"[^#*$%&|<>]+", "")).cast("long"))
        .withColumn("n_marks", F.char_length(F.regexp_replace(t, r"[\p{L}\p{M}\p{N}\x09-\x0D ]+", "")).cast("long"))
        .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))
        .withColumn("n_repeat_words", _bound(F.col("_words"), _repeat_words).cast("long"))
        .withColumn("marks_per_word", F.coalesce(F.expr("try_divide(n_marks, n_words)"), F.lit(0.0)))
        .withColumn("repeat_share", F.coalesce(F.expr("try_divide(n_repeat_words, n_words)"), F.lit(0.0)))
        .withColumn("base_failed", (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))
        .drop("_words", "_lines")
    )


def _log_factorial(n: Column) -> Column:
    """ln n! by Stirling's series at n + 9, exact to about 1e-13."""
    x = n.cast("double") + 9
    series = (x + 0.5) * F.log(x) - x + math.log(2 * math.pi) / 2 + 1 / (12 * x) - 1 / (360 * x**3) + 1 / (1260 * x**5)
    return series - sum((F.log(n + j) for j in range(2, 10)), F.log(n + 1))


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """P(X <= k) of a binomial X with n trials of probability p.

    Summed down from k to where, for k below the mean, what is left out is under 1e-15 of the sum.
    """
    term = lambda i: F.exp(_log_factorial(n) - _log_factorial(i) - _log_factorial(n - i) + i * math.log(p) + (n - i) * math.log1p(-p))
    depth = (50 + 10 * F.sqrt(n * p)).cast("long")
    steps = F.sequence(F.greatest(F.lit(0).cast("long"), k - depth), k)
    return F.aggregate(steps, F.lit(0.0), lambda total, i: total + term(i))


def fit_cutoffs(
    signals: DataFrame, labels: DataFrame, stratum: str = "lang", key: str = "doc_id",
    false_rejection: float = FALSE_REJECTION, error_rate: float = ERROR_RATE,
) -> DataFrame:
    """One row per stratum with a ``<signal>_cut`` for each signal; NULL where none can be certified.

    ``labels`` holds ``key`` and ``quality`` (1: good). Good documents that pass the fixed rules count. The cutoffs
    of a signal are tested from mild to strict up to the first that fails, which needs no correction within
    a signal; between signals and strata the error rate is shared out evenly.
    """
    good = labels.where("quality = 1").select(F.col(key).alias("_key")).distinct()
    held = signals.where(~F.col("base_failed")).join(good, F.col(key) == F.col("_key"))
    tried = [(signal, i, cut) for signal, cuts in CUTOFFS.items() for i, cut in enumerate(cuts)]
    counts = (
        held.groupBy(F.col(stratum).alias("_stratum"))
        .agg(F.count(F.lit(1)).alias("_n"), F.array(*(F.count_if(F.col(signal) > cut) for signal, _, cut in tried)).alias("_beyond"))
        .withColumn("_strata", F.count(F.lit(1)).over(Window.partitionBy()))
    )
    names = F.array(*(F.struct(F.lit(signal).alias("signal"), F.lit(i).alias("step")) for signal, i, _ in tried))
    tests = counts.select("_stratum", "_n", "_strata", F.explode(F.arrays_zip(names.alias("test"), F.col("_beyond").alias("k"))).alias("_t"))
    share, k, n = false_rejection / len(CUTOFFS), F.col("_t.k"), F.col("_n")
    unsound = (k >= n * share) | (binomial_tail(F.least(k, (n * share).cast("long")), n, share) > error_rate / len(CUTOFFS) / F.col("_strata"))
    failed = tests.where(unsound)
    first = lambda signal: F.coalesce(F.min(F.when(F.col("_t.test.signal") == signal, F.col("_t.test.step"))), F.lit(len(CUTOFFS[signal])))
    chosen = failed.groupBy("_stratum").agg(
        *(F.get(F.array(*map(F.lit, cuts)), first(signal) - 1).alias(f"{signal}_cut") for signal, cuts in CUTOFFS.items())
    )
    strictest = [F.coalesce(f"{signal}_cut", F.when(F.col("_none").isNull(), cuts[-1])).alias(f"{signal}_cut") for signal, cuts in CUTOFFS.items()]
    everyone = counts.select(F.col("_stratum").alias("_s")).join(chosen.withColumn("_none", F.lit(1)), F.col("_s").eqNullSafe(F.col("_stratum")), "left")
    return checkpointed(everyone.select(F.col("_s").alias("_stratum"), *strictest))


def judge(signals: DataFrame, cutoffs: DataFrame, stratum: str = "lang") -> DataFrame:
    """Add ``kept``: false where a fixed rule fails or a signal lies beyond its stratum's cutoff.

    Strata without a certified cutoff, among them those without labels, keep all that the fixed rules keep.
    """
    strata = F.broadcast(cutoffs) if cutoffs.count() <= 10_000 else cutoffs
    beyond = F.lit(False)
    for signal in CUTOFFS:
        beyond = beyond | F.coalesce(F.col(signal) > F.col(f"{signal}_cut"), F.lit(False))
    joined = signals.join(strata, F.col(stratum).eqNullSafe(F.col("_stratum")), "left")
    return joined.withColumn("kept", ~F.col("base_failed") & ~beyond).drop("_stratum")


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are good enough to train on, with the counts behind each verdict."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang", "text")
    signals = checkpointed(with_signals(docs).drop("text"))
    cutoffs = fit_cutoffs(signals, spark.read.parquet(f"{folder}/labels.parquet"))
    return judge(signals, cutoffs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "n_marks", *(f"{signal}_cut" for signal in CUTOFFS),
    )
