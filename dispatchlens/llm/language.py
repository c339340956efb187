"""Language identification in two steps: the family first, then the language within it.

Both steps vote between linear support vector machines, one for each pair of classes, over the
frequencies of byte triples and pairs in the lower-cased text.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dispatchlens.llm.words import sweeps

#: Closely related languages by family; a language in none of them is a family of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "la", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "ky", "tr", "uz"),
    "uralic": ("et", "fi", "hu"),
    "indic": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
}
#: About so many distinct texts of each language are drawn by a hash to train on; the drawn feature rows go to the driver.
TRAINING_TEXTS = 600
BUCKETS = 1 << 12
UNKNOWN = "und"
LETTER = regex.compile(r"\p{L}")


def features(texts: pa.Array) -> Iterator[np.ndarray]:
    """Per run of texts a matrix with a row for each: square roots of the shares of byte pairs and triples, by hash."""
    for _, end, data, offsets in sweeps(texts):
        low = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint32)
        pairs = low[:-1] * 769 + low[1:]
        triples = pairs[:-1] * 7919 + low[2:]
        pairs, triples = ((x * np.uint32(2654435761)) >> np.uint32(20) for x in (pairs, triples))
        out = np.zeros((len(offsets) - 1, BUCKETS), np.float32)
        for row, a, b in zip(out, offsets[:-1], offsets[1:], strict=True):
            if b - a > 2:
                row += np.sqrt(np.bincount(np.concatenate([pairs[a : b - 1], triples[a : b - 2]]), minlength=BUCKETS) / (2 * (b - a) - 3))
        yield out


def fit_svm(x: np.ndarray, y: np.ndarray, cost: float = 10.0, epochs: int = 12) -> np.ndarray:
    """Weights of a linear support vector machine for y in {-1, 1}, by dual coordinate descent."""
    w, alpha, order = np.zeros(x.shape[1]), np.zeros(len(x)), np.random.default_rng(7)
    norms = np.einsum("ij,ij->i", x, x) + 1 / (2 * cost)
    for _ in range(epochs):
        for i in order.permutation(len(x)):
            step = (1 - y[i] * (x[i] @ w) - alpha[i] / (2 * cost)) / norms[i]
            new = max(0.0, alpha[i] + step)
            w += (new - alpha[i]) * y[i] * x[i]
            alpha[i] = new
    return w


class Voters:
    """One-versus-one machines between classes; the class that wins most votes is chosen, larger margins decide ties."""

    def __init__(self, x: np.ndarray, y: np.ndarray) -> None:
        self.classes = sorted(set(y))
        self.pairs = list(itertools.combinations(range(len(self.classes)), 2))
        machines = []
        for a, b in self.pairs:
            rows = np.isin(y, [self.classes[a], self.classes[b]])
            machines.append(fit_svm(x[rows], np.where(y[rows] == self.classes[a], 1.0, -1.0)))
        self.weights = np.array(machines, np.float32).reshape(len(machines), x.shape[1]).T

    def __call__(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The index of each row's class, and how sure it is, from 0 to 1."""
        votes = np.zeros((len(x), len(self.classes)))
        margins = x @ self.weights
        for (a, b), m in zip(self.pairs, margins.T, strict=True):
            p = 1 / (1 + np.exp(-4 * np.clip(m, -20, 20)))
            votes[:, a] += (m >= 0) + p / 1000
            votes[:, b] += (m < 0) + (1 - p) / 1000
        best = votes.argmax(1)
        sure = np.ones(len(x))
        for (a, b), m in zip(self.pairs, margins.T, strict=True):
            won = np.where(best == a, m, np.where(best == b, -m, np.inf))
            sure = np.minimum(sure, 1 / (1 + np.exp(-4 * np.clip(won, -20, 20))))
        return best, sure


class LanguageModel:
    """Voters between families, and in each family voters between its languages."""

    def __init__(self, x: np.ndarray, langs: np.ndarray, families: dict[str, tuple[str, ...]] = FAMILIES) -> None:
        family_of = {lang: family for family, members in families.items() for lang in members}
        family = np.array([family_of.get(lang, lang) for lang in langs], object)
        self.family = Voters(x, family) if len(x) else None
        self.within = {f: Voters(x[family == f], langs[family == f]) for f in sorted(set(family))}

    def __call__(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        names, scores = np.full(len(x), UNKNOWN, object), np.zeros(len(x))
        if self.family is None:
            return names, scores
        which, scores = self.family(x)
        for i, family in enumerate(self.family.classes):
            rows = which == i
            if rows.any():
                best, sure = self.within[family](x[rows])
                names[rows] = np.array(self.within[family].classes, object)[best]
                scores[rows] *= sure
        return names, scores


def fit_languages(docs: DataFrame, lang: str = "lang", text: str = "text", per_language: int = TRAINING_TEXTS) -> LanguageModel:
    """Learn from about ``per_language`` distinct texts of each language, drawn evenly by a hash of the text.

    Rows without a language or a letter in their text teach nothing; without any others, the model calls every text ``und``.
    """
    known = docs.where(F.col(lang).isNotNull() & F.col(text).rlike(r"\p{L}")).select(
        F.col(lang).alias("lang"), F.col(text).alias("text"), F.xxhash64(F.col(text), F.lit(11)).alias("hash")
    )
    counts = known.select("lang", "hash").distinct().groupBy(F.col("lang").alias("_lang")).agg(F.count(F.lit(1)).alias("_n"))
    # one row per language of the corpus
    drawn = (
        known.join(F.broadcast(counts), F.col("lang") == F.col("_lang"))
        .where(F.pmod("hash", F.lit(1 << 30)) < F.lit(per_language * (1 << 30)) / F.col("_n"))
        .groupBy("lang", "hash")
        .agg(F.any_value("text").alias("text"))
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for rows in features(batch.column("text")):
                yield pa.RecordBatch.from_arrays([batch.column("lang").slice(at, len(rows)), pa.array([r.tobytes() for r in rows], pa.binary())], names=["lang", "x"])
                at += len(rows)

    rows = sorted((r.lang, bytes(r.x)) for r in drawn.select("lang", "text").mapInArrow(run, "lang string, x binary").collect())
    x = np.array([np.frombuffer(v, np.float32) for _, v in rows], np.float32).reshape(len(rows), BUCKETS)
    return LanguageModel(x, np.array([name for name, _ in rows], object))


def predict_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) from the text alone.

    A text that is NULL or has no letter is ``und`` with score 0. Extra columns stay, but for those two names.
    """
    rows = docs.drop("lang_pred", "score")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(text)
            found = [shared.value(x) for x in features(texts)]
            names, scores = (np.concatenate(part) for part in zip(*found, strict=True)) if found else (np.zeros(0, object), np.zeros(0))
            blank = np.array([not (t and LETTER.search(t)) for t in texts.to_pylist()], bool)
            names, scores = np.where(blank, UNKNOWN, names), np.where(blank, 0.0, scores)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64())], names=[*batch.schema.names, "lang_pred", "score"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    return rows.mapInArrow(run, f"{schema}, lang_pred string, score double")


def held_out(key: Column) -> Column:
    """The quarter of the documents that no model learns from."""
    return F.pmod(F.crc32(key.cast("string")), F.lit(4)) == 2


def identified_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from three quarters of the labelled ones."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang", "text")
    model = fit_languages(docs.where(~held_out(F.col("doc_id"))))
    asked = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text")
    return predict_languages(asked, model).select("doc_id", "held_out", "lang_pred", "score")
