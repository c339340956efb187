"""Find stretches of words that repeat with a fixed period, and drop the repetitions.

Words equal to those one period earlier lie on a diagonal: matches of one lag, one after the other. The diagonals are extended
word by word. Each word looks up its earlier occurrences and lengthens the diagonals of their lags; those that it doesn't
lengthen end there, and the long ones are runs. Every run has six matches in a row, so only occurrences with the same five words
after them count, which leaves few for ordinary text.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: A run has at least so many words, and two periods.
SHORTEST = 12
#: Matches that the diagonal of any run has in a row.
WINDOW = SHORTEST // 2
#: Texts whose words have more earlier occurrences than this on average are searched lag by lag, in time that doesn't depend on them.
CROWDED = 50

Run = tuple[int, int, int]


def _named(*keys: np.ndarray) -> np.ndarray:
    """A number for each place, equal where all keys are equal."""
    name = keys[0]
    for key in keys[1:]:
        name = np.unique(name.astype(np.int64) * (int(key.max()) + 1) + key, return_inverse=True)[1]
    return name


def _least_periods(found: Iterator[Run]) -> list[Run]:
    """Of runs over the same words the one with the smallest period, in order."""
    least: dict[tuple[int, int], int] = {}
    for start, length, period in found:
        least[start, length] = min(period, least.get((start, length), period))
    return sorted((start, length, period) for (start, length), period in least.items())


def _diagonals(windows: np.ndarray) -> Iterator[Run]:
    """Runs among windows that are numbered alike where their words are equal."""
    earlier: dict[int, list[int]] = defaultdict(list)
    active: dict[int, int] = {}  # lag: where its diagonal began
    repeated = np.flatnonzero(np.bincount(windows)[windows] > 1).tolist()
    last = -1
    for i in [*repeated, len(windows) + 1]:
        places = earlier[windows[i]] if i < len(windows) else []
        longer = {i - j: active.pop(i - j, i) for j in places} if i == last + 1 else dict.fromkeys((i - j for j in places), i)
        for lag, start in active.items():
            matches = last - start + WINDOW
            if matches >= max(lag, SHORTEST - lag):
                yield start - lag, matches + lag, lag
        active, last = longer, i
        places.append(i)


def _by_lag(words: np.ndarray) -> Iterator[Run]:
    """The same runs, by how far the words around each multiple of a lag agree with those one lag later."""
    n = len(words)
    ranks = [words]  # ranks[k][i] names the 2**k words from i on
    while 2 ** len(ranks) <= n:
        half = 2 ** (len(ranks) - 1)
        ranks.append(_named(ranks[-1][:-half], ranks[-1][half:]))
    lag = 1
    while 2 * lag <= n:
        most = max(lag + 1, min(lag * 2, n // 2 + 1))
        lags = np.arange(lag, most)
        counts = -(-(n - lags) // lags)
        q = np.repeat(lags, counts)
        i = (np.arange(len(q)) - np.repeat(np.cumsum(counts) - counts, counts)) * q
        after, before = np.zeros(len(q), np.int64), np.zeros(len(q), np.int64)
        for k in range(len(ranks) - 1, -1, -1):
            step, rank = 1 << k, ranks[k]
            for reach, first in ((after, i + after), (before, i - before - step)):
                fit = np.flatnonzero((first >= 0) & (first + q + step <= n))
                reach[fit[rank[first[fit]] == rank[first[fit] + q[fit]]]] += step
        hit = np.flatnonzero(after + before >= np.maximum(q, SHORTEST - q))
        yield from set(zip((i - before)[hit].tolist(), (after + before + q)[hit].tolist(), q[hit].tolist(), strict=True))
        lag = most


def periodic_runs(words: list[str]) -> list[Run]:
    """``(start, length, period)`` of every run, by start.

    A run is a stretch of at least 12 words and two periods in which words one period apart are equal, and which no neighbouring
    word extends. Its period is the smallest that it has.
    """
    if len(words) < SHORTEST:
        return []
    numbers = {w: i for i, w in enumerate(dict.fromkeys(words))}
    if len(numbers) > len(words) - WINDOW:
        return []
    ids = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
    pairs = _named(ids[:-1], ids[1:])
    windows = _named(pairs[:-4], pairs[2:-2], pairs[4:])
    times = np.bincount(windows)
    if times.max() == 1:
        return []
    crowded = (times * (times - 1) // 2).sum() > CROWDED * len(words)
    return _least_periods(_by_lag(ids) if crowded else _diagonals(windows))


def without_repetitions(words: list[str], runs: list[Run]) -> list[str]:
    """The words that no run holds after its first period."""
    if not runs:
        return words
    edges = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        edges[start + period] += 1
        edges[start + length] -= 1
    return [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0).tolist()]


def collapse_repetitions(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace ``text`` by ``runs``, an array of start, length and period, and ``collapsed``, the text without the repetitions.

    Words stand between white space and are numbered from 0; ``collapsed`` joins the kept ones with single spaces. A NULL text
    has no words. Extra columns stay, but for those names.
    """
    rows = docs.withColumn("_text", F.col(text)).drop(text, "runs", "collapsed")
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name != "_text")
    fields = ["start", "length", "period"]
    kind = pa.list_(pa.struct([(name, pa.int64()) for name in fields]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, texts = [], []
            for value in batch.column("_text"):
                words = WORD.findall(value.as_py() or "")
                runs = periodic_runs(words)
                found.append([dict(zip(fields, r, strict=True)) for r in runs])
                texts.append(" ".join(without_repetitions(words, runs)))
            old = batch.drop_columns("_text")
            yield pa.RecordBatch.from_arrays([*old.columns, pa.array(found, kind), pa.array(texts, pa.string())], names=[*old.schema.names, "runs", "collapsed"])

    made = "runs array<struct<start:long,length:long,period:long>>, collapsed string"
    return rows.mapInArrow(run, ", ".join(x for x in (kept, made) if x))


def repetition_digests(collapsed: DataFrame) -> DataFrame:
    """Replace ``runs`` and ``collapsed`` by the number of runs, the longest one and digests of both.

    The longest run is the first of those with the most words; without runs its columns are NULL.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"], r["start"].alias("start"), r["period"].alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return (
        collapsed.withColumn("_longest", longest)
        .withColumns(
            {
                "n_runs": F.size("runs").cast("long"),
                "start": F.col("_longest.start"),
                "length": F.col("_longest.length"),
                "period": F.col("_longest.period"),
                "exponent_milli": F.expr("1000 * _longest.length div _longest.period"),
                "runs_sha256": F.sha2(F.array_join(lines, ""), 256),
                "collapsed_sha256": F.sha2("collapsed", 256),
            }
        )
        .drop("_longest", "runs", "collapsed")
    )
