"""Score texts with an interpolated modified Kneser-Ney bigram model of the corpus.

Spark counts words and word pairs by hash range. Each range is stored as sorted arrays in the shared folder, and
workers map these files into memory to look counts up, so that a model larger than memory works as well.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dispatchlens.llm.arrays import Arrays, by_part, gathered, located, new_arrays, parcels, range_of, row, summed
from dispatchlens.llm.words import mix, sweeps, word_hashes
from dispatchlens.session import checkpointed

_U = np.uint64
#: Every text is read as a start mark, its words and an end mark; the end mark counts as a token.
START, END = _U(1), _U(2)
#: A task hands on its counts after so many tokens.
HELD_TOKENS = 4_000_000


def _sequences(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of start mark, words and end mark for a run of texts, and where each text starts (and the end)."""
    for _, _, data, offsets in sweeps(texts):
        words, bounds = word_hashes(data, offsets)
        marks = 2 * np.arange(len(bounds))
        out = np.empty(len(words) + 2 * (len(bounds) - 1), _U)
        inside = np.ones(len(out), bool)
        starts, ends = (bounds + marks)[:-1], (bounds + marks)[1:] - 1
        inside[starts] = inside[ends] = False
        out[starts], out[ends], out[inside] = START, END, words
        yield out, bounds + marks


def _discounts(counts: list[int]) -> list[float]:
    """The three discounts of modified Kneser-Ney from how many n-grams occur once to four times."""
    n1, n2, n3, n4 = (max(1, n) for n in counts)
    y = n1 / (n1 + 2 * n2)
    return [min(max(k - (k + 1) * y * more / n, 0.1), k - 0.1) for k, n, more in ((1, n1, n2), (2, n2, n3), (3, n3, n4))]


class Model:
    """Lookups in the stored arrays, for words by their position in the sorted vocabulary."""

    def __init__(self, folder: str, parts: int, sizes: list[int], tokens: int, pair_discounts: list[float] = (), word_discounts: list[float] = (), rest: float = 1.0, pairs: int = 0) -> None:
        self.folder, self.parts, self.tokens = folder, parts, tokens
        self.offsets = np.concatenate([[0], np.cumsum(sizes)])
        self.pair_discounts, self.word_discounts, self.rest, self.pairs = pair_discounts, word_discounts, rest, pairs
        self.open: dict[str, np.ndarray] = {}

    def __getstate__(self) -> dict:
        return self.__dict__ | {"open": {}}

    def array(self, name: str, part: int, kind: str) -> np.ndarray:
        name = f"{name}-{part}"
        if name not in self.open:
            self.open[name] = Arrays(self.folder).read(name, kind)
        return self.open[name]

    def ids(self, hashes: np.ndarray) -> np.ndarray:
        """The position of each (distinct) hash in the vocabulary, -1 if it isn't there."""
        out = np.full(len(hashes), -1)
        for part, at in by_part(range_of(hashes, self.parts)):
            known = self.array("words", part, "u8") if self.offsets[part + 1] > self.offsets[part] else np.zeros(0, _U)
            hit, spot = located(known, hashes[at])
            out[at[hit]] = self.offsets[part] + spot
        return out

    def of_words(self, name: str, ids: np.ndarray, kind: str, width: int = 1) -> np.ndarray:
        """Stored values of each word; zeros for unknown ones."""
        out = np.zeros((len(ids), width), np.int64)
        for part, at in by_part(np.searchsorted(self.offsets, ids, "right") - 1):
            if part >= 0:
                out[at] = self.array(name, part, kind).reshape(-1, width)[ids[at] - self.offsets[part]]
        return out

    def pair_parts(self, first: np.ndarray, second: np.ndarray, first_counts: np.ndarray) -> np.ndarray:
        """Where a pair is stored: with its first word, but pairs of very common first words spread over all parts."""
        common = first_counts * 8 * self.parts > self.tokens
        return range_of(mix(np.where(common, (first << _U(32)) | second, first) + _U(1)), self.parts)

    def pair_counts(self, first: np.ndarray, second: np.ndarray, first_counts: np.ndarray) -> np.ndarray:
        keys, out = (first << _U(32)) | second, np.zeros(len(first), np.int64)
        for part, at in by_part(self.pair_parts(first, second, first_counts)):
            at = at[np.argsort(keys[at])]
            hit, spot = located(self.array("pairs", part, "u8"), keys[at])
            out[at[hit]] = self.array("counts", part, "u4")[spot]
        return out

    def logs(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each position of a sequence after the first: log10 probability after the word before, add-one log10 probability, and count."""
        distinct, at = np.unique(hashes, return_inverse=True)
        ids = self.ids(distinct)
        counts = self.of_words("totals", ids, "i8")[:, 0]
        stats = self.of_words("stats", ids, "i8", 5)
        vocabulary = max(0, self.offsets[-1] - 1)  # without the start mark
        before = stats[:, 4]
        lower = np.maximum(before - _discount(self.word_discounts, before), 0) / max(1, self.pairs) + self.rest / (vocabulary + 1)
        context = stats[:, 0]
        freed = stats[:, 1:4] @ np.array(self.pair_discounts)
        v, w = at[:-1], at[1:]
        pair = np.zeros(len(v), np.int64)
        known = np.flatnonzero((ids[v] >= 0) & (ids[w] >= 0))
        pair[known] = self.pair_counts(ids[v[known]].astype(_U), ids[w[known]].astype(_U), counts[v[known]])
        total = np.maximum(context[v], 1)
        p = np.where(context[v] > 0, np.maximum(pair - _discount(self.pair_discounts, pair), 0) / total + freed[v] / total * lower[w], lower[w])
        return np.log10(p), np.log10((counts[w] + 1) / (self.tokens + vocabulary + 1)), counts[w]


def _discount(discounts: list[float], counts: np.ndarray) -> np.ndarray:
    return np.array([0.0, *discounts])[np.minimum(counts, 3)]


def fit_ngrams(docs: DataFrame, text: str = "text") -> Model:
    """Count the words and word pairs of all texts and store them in a new folder below the shared one.

    A vocabulary may have up to 2**32 words. NULL and empty texts consist of an end mark. A model of no texts knows no word and
    gives each one the probability 1.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    store = new_arrays(spark, "ngrams")
    folder, texts = store.folder, docs.select(F.col(text).alias("text"))

    def held(batches: Iterator[pa.RecordBatch], of: Callable) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Distinct values of ``of`` with their counts, for every HELD_TOKENS tokens."""
        waiting, n = [], 0
        for batch in batches:
            for hashes, bounds in _sequences(batch.column("text")):
                waiting.append(of(hashes, bounds))
                n += len(waiting[-1])
                if n >= HELD_TOKENS:
                    yield np.unique(np.concatenate(waiting), return_counts=True)
                    waiting, n = [], 0
        if waiting:
            yield np.unique(np.concatenate(waiting), return_counts=True)

    def send_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, counts in held(batches, lambda hashes, _: hashes):
            yield parcels(range_of(keys, parts), keys, counts.astype("u4"))

    def keep_words(part: int, keys: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
        keys, counts = summed(keys, counts.astype("i8"))
        store.write(f"words-{part}", keys)
        store.write(f"totals-{part}", counts)
        yield row(part=part, size=len(keys), tokens=int(counts[keys != START].sum()))

    sent = texts.mapInArrow(send_words, "part long, c0 binary, c1 binary")
    found = gathered(sent, ["u8", "u4"], keep_words, "part long, size long, tokens long").collect()
    sizes = {r.part: r.size for r in found}
    model = Model(folder, parts, [sizes.get(i, 0) for i in range(parts)], sum(r.tokens for r in found))

    def send_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pairs(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
            distinct, at = np.unique(hashes, return_inverse=True)
            ids = model.ids(distinct).astype(_U)[at]
            keys = (ids[:-1] << _U(32)) | ids[1:]
            return np.delete(keys, bounds[1:-1] - 1)  # from one text to the next

        for keys, counts in held(batches, pairs):
            first, second = keys >> _U(32), keys & _U(0xFFFFFFFF)
            heads, at = np.unique(first, return_inverse=True)
            first_counts = model.of_words("totals", heads.astype(np.int64), "i8")[at, 0]
            yield parcels(model.pair_parts(first, second, first_counts), keys, counts.astype("u4"))

    def keep_pairs(part: int, keys: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
        keys, counts = summed(keys, counts.astype("i8"))
        store.write(f"pairs-{part}", keys)
        store.write(f"counts-{part}", np.minimum(counts, 0xFFFFFFFF).astype("u4"))
        first, second = (keys >> _U(32)).astype("i8"), (keys & _U(0xFFFFFFFF)).astype("i8")
        words, *sums = summed(first, counts, *((counts == k).astype("i8") for k in (1, 2)), (counts > 2).astype("i8"))
        after, before = np.unique(second, return_counts=True)
        times = np.array([(counts == k).sum() for k in (1, 2, 3, 4)], "i8").tobytes()
        for ids, columns, own in ((words, sums, times), (after, [before], b"")):
            columns = [*(np.zeros(len(ids), "i8") for _ in range(5 - len(columns))), *columns] if len(columns) == 1 else [*columns, np.zeros(len(ids), "i8")]
            batch = parcels(np.searchsorted(model.offsets, ids, "right") - 1, ids.astype("u4"), np.stack(columns, 1).astype("u4"))
            yield batch.append_column("times", pa.array([own, *[b""] * (len(batch) - 1)][: len(batch)], pa.binary()))

    def keep_stats(part: int, ids: np.ndarray, values: np.ndarray) -> Iterator[pa.RecordBatch]:
        stats = np.zeros((model.offsets[part + 1] - model.offsets[part], 5), "i8")
        at = ids.astype("i8") - model.offsets[part]
        for column, value in zip(stats.T, values.reshape(-1, 5).T, strict=True):
            column += np.bincount(at, value, len(stats)).astype("i8")
        store.write(f"stats-{part}", stats)
        before = stats[:, 4]
        yield row(pairs=int(before.sum()), **{f"n{k}": int((before == k).sum()) for k in (1, 2, 3, 4)}, more=int((before > 2).sum()))

    sent = texts.mapInArrow(send_pairs, "part long, c0 binary, c1 binary")
    counted = checkpointed(gathered(sent, ["u8", "u4"], keep_pairs, "part long, c0 binary, c1 binary, times binary"))
    times = [np.frombuffer(r.times, "i8") for r in counted.where(F.octet_length("times") > 0).select("times").collect()]
    found = gathered(counted.drop("times"), ["u4", "u4"], keep_stats, "pairs long, n1 long, n2 long, n3 long, n4 long, more long").collect()
    total = {k: sum(r[k] for r in found) for k in ("pairs", "n1", "n2", "n3", "n4", "more")}
    words = _discounts([total[f"n{k}"] for k in (1, 2, 3, 4)])
    freed = words[0] * total["n1"] + words[1] * total["n2"] + words[2] * total["more"]
    rest = freed / total["pairs"] if total["pairs"] else 1.0
    return Model(folder, parts, [sizes.get(i, 0) for i in range(parts)], model.tokens, _discounts(list(sum(times, np.zeros(4, "i8")))), words, rest, total["pairs"])


def score_texts(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """Add ``n_tokens``, ``n_known``, ``base_score`` and ``score`` (log10 probabilities of the whole text) and ``perplexity``.

    A NULL text counts as empty, and an empty one is scored as its end mark. Extra columns stay, but for those names and the text.
    """
    made = ["n_tokens", "n_known", "base_score", "score", "perplexity"]
    rows = docs.withColumn("_text", F.col(text)).drop(text, *made)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name != "_text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for hashes, bounds in _sequences(batch.column("_text")):
                score, base, counts = model.logs(hashes)
                score, base, known = (np.concatenate([[0.0], x]) for x in (score, base, counts > 0))
                starts = bounds[:-1]
                for x in (score, base, known):
                    x[starts] = 0
                parts.append((np.diff(bounds) - 1, *(np.add.reduceat(x, starts) for x in (known, base, score))))
            n, known, base, score = (np.concatenate(x) for x in zip(*parts, strict=True)) if parts else np.zeros((4, 0))
            kept = [(c, batch.column(c)) for c in batch.schema.names if c != "_text"]
            values = [pa.array(n.astype("i8")), pa.array(known.astype("i8")), *(pa.array(x, pa.float64()) for x in (base, score, 10 ** (-score / np.maximum(n, 1))))]
            yield pa.RecordBatch.from_arrays([*(c for _, c in kept), *values], names=[*(c for c, _ in kept), *made])

    return rows.mapInArrow(run, f"{schema}, n_tokens long, n_known long, base_score double, score double, perplexity double")


def held_out(key: Column) -> Column:
    """The seventh of the documents that the model doesn't learn from."""
    return F.pmod(F.crc32(key.cast("string")), F.lit(7)) == 2


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How probable each document is under a model of the corpus, to tell fluent text from noise."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    model = fit_ngrams(docs.where(~held_out(F.col("doc_id"))))
    scored = score_texts(docs.withColumn("held_out", held_out(F.col("doc_id"))), model)
    return scored.withColumn("train_tokens", F.lit(model.tokens).cast("long")).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score", "perplexity"
    )
