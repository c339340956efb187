"""Align the tokens that two tokenizers make of the same texts, by sparse matrices over the bytes that tokens cover.

Each tokenizer has an incidence matrix of its tokens and the bytes of the text. The product of one with the transpose of the
other links the tokens that overlap. Where tokens of both end at the same byte, the text falls into groups; the product of
the groups' incidence matrix with the links gives the tokens of the other tokenizer in each group.

No token of either tokenizer crosses the place before a single space between two other characters, so texts fall into
words there, and a portion of texts aligns each distinct word once.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import cached_property
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispatchlens.llm.arrays import Arrays, by_part, gathered, located, new_arrays, parcels, range_of, row, spans, summed
from dispatchlens.llm.encoding import VOCABULARY, WORD_END, Codec
from dispatchlens.llm.words import mix
from dispatchlens.session import new_work_dir

PIECES = "piece_bpe_32k.model"
#: Characters that every Unicode version puts in the same class; the faster of two equal encoders can take words of them.
PLAIN = re.compile("[\t\n\r -~¡-ɏ]*")
#: Where a text has this, its words don't simply end before each space.
ODD_SPACE = re.compile(r"^\s|\s\s|\s$|\0")
#: Texts are aligned together up to so many characters; a longer text is a portion of its own.
PORTION = 1 << 22
#: Bytes of words that are multiplied at a time.
SLICE = 1 << 19
#: A task hands on its counts after so many pairs.
HELD_PAIRS = 4_000_000
_U = np.uint64


class Matrix(NamedTuple):
    """A matrix in compressed sparse rows: row i has ``values[starts[i]:starts[i + 1]]`` in the ``columns`` there."""

    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int


def covering(ends: np.ndarray, width: int) -> Matrix:
    """Rows that cover the columns one after the other, each up to its end."""
    return Matrix(np.concatenate([[0], ends]), np.arange(width), np.ones(width, np.int64), width)


def transposed(m: Matrix) -> Matrix:
    order = np.argsort(m.columns, kind="stable")
    rows = np.repeat(np.arange(len(m.starts) - 1), np.diff(m.starts))
    return Matrix(np.concatenate([[0], np.cumsum(np.bincount(m.columns, minlength=m.width))]), rows[order], m.values[order], len(m.starts) - 1)


def product(a: Matrix, b: Matrix) -> Matrix:
    """Row by row: the rows of ``b`` that a row of ``a`` names, times its values, added up by column."""
    lengths = np.diff(b.starts)[a.columns]
    at = spans(b.starts[a.columns], lengths)
    rows = np.repeat(np.repeat(np.arange(len(a.starts) - 1), np.diff(a.starts)), lengths)
    keys, values = summed(rows * b.width + b.columns[at], np.repeat(a.values, lengths) * b.values[at])
    rows, columns = np.divmod(keys, max(1, b.width))
    return Matrix(np.searchsorted(rows, np.arange(len(a.starts))), columns, values, b.width)


class Aligned(NamedTuple):
    """Alignments of words. The ``*_starts`` say where the part of each word begins, and where the last one ends."""

    fit: np.ndarray
    a: np.ndarray
    a_starts: np.ndarray
    b: np.ndarray
    b_starts: np.ndarray
    #: Positions of overlapping tokens in ``a`` and ``b``, and the bytes they share.
    links: np.ndarray
    link_starts: np.ndarray
    #: Where each group ends in ``a`` and ``b``.
    groups: np.ndarray
    group_starts: np.ndarray


class Tokenizers:
    """The byte-level and the piece vocabulary, opened where they are used."""

    def __init__(self, bytes_file: str, pieces_file: str) -> None:
        with open(bytes_file, "rb") as a, open(pieces_file, "rb") as b:
            self.files = a.read(), b.read()

    def __getstate__(self) -> dict:
        return {"files": self.files}

    @cached_property
    def codec(self) -> Codec:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        codec = Codec(self.files[0])
        codec.tokenizer.encode_special_tokens = True
        return codec

    @cached_property
    def processor(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.files[1])

    @cached_property
    def pieces(self) -> list[bytes]:
        names = map(self.processor.id_to_piece, range(self.processor.get_piece_size()))
        return [bytes([int(p[3:5], 16)]) if self.processor.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(names)]

    @cached_property
    def lengths(self) -> tuple[np.ndarray, np.ndarray]:
        return self.codec.lengths, np.array([len(p) for p in self.pieces])

    def encode(self, words: list[str]) -> tuple[list[list[int]], list[list[int]], np.ndarray]:
        """The token ids of words that start with a space, by both vocabularies; none where the tokens' bytes aren't the word's."""
        plain, other = self.codec.merges.encode_ordinary, self.codec.tokenizer.encode
        a = [plain(w) if PLAIN.fullmatch(w) else other(w, add_special_tokens=False).ids for w in words]
        b = self.processor.encode([w[1:] for w in words], num_threads=1)
        of_a, of_b, fit = self.codec.pieces.__getitem__, self.pieces.__getitem__, np.ones(len(words), bool)
        for i, word in enumerate(words):  # both spell plain words right
            if not PLAIN.fullmatch(word) and not b"".join(map(of_a, a[i])) == word.encode() == b"".join(map(of_b, b[i])):
                fit[i], a[i], b[i] = False, [], []
        return a, b, fit

    def align(self, words: list[str]) -> Aligned:
        a_ids, b_ids, fit = self.encode(words)
        (a, a_starts), (b, b_starts) = (_joined(ids) for ids in (a_ids, b_ids))
        a_ends, b_ends = (np.cumsum(lengths[ids]) for lengths, ids in zip(self.lengths, (a, b), strict=True))
        ends = np.intersect1d(a_ends, b_ends, assume_unique=True)
        groups = np.stack([np.searchsorted(x, ends, "right") for x in (a_ends, b_ends)], 1)
        links = []
        at = 0
        while at < len(ends):  # slices of whole groups
            end = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + SLICE, "right")))
            (a0, b0), (a1, b1) = groups[at - 1] if at else (0, 0), groups[end - 1]
            first, last = ends[at - 1] if at else 0, ends[end - 1]
            found = product(covering(a_ends[a0:a1] - first, last - first), transposed(covering(b_ends[b0:b1] - first, last - first)))
            of_groups = product(covering(groups[at:end, 0] - a0, a1 - a0), found)
            groups[at:end, 1] = b0 + of_groups.columns[of_groups.starts[1:] - 1] + 1
            links.append(np.stack([a0 + np.repeat(np.arange(a1 - a0), np.diff(found.starts)), b0 + found.columns, found.values], 1))
            at = end
        links = np.concatenate(links) if links else np.zeros((0, 3), np.int64)
        return Aligned(fit, a, a_starts, b, b_starts, links, np.searchsorted(links[:, 0], a_starts), groups, np.searchsorted(groups[:, 0], a_starts, "right"))

    @cached_property
    def names(self) -> list[str]:
        """The ids of the first vocabulary ended by a comma, then by a bar, and those of the second by a comma and a semicolon."""
        return [f"{i}{mark}" for marks, lengths in zip((",|", ",;"), self.lengths, strict=True) for mark in marks for i in range(len(lengths))]

    def group_names(self, words: Aligned) -> list[str]:
        """The ids of each word's groups, as ``a1,a2|b1;``."""
        a_size, b_size = map(len, self.lengths)
        before = np.concatenate([[[0, 0]], words.groups[:-1]])[: len(words.groups)]
        codes = np.empty(len(words.a) + len(words.b), np.int64)
        # the second tokenizer's part of a group follows the first one's
        codes[np.arange(len(words.a)) + np.repeat(before[:, 1], words.groups[:, 0] - before[:, 0])] = words.a
        codes[np.arange(len(words.b)) + np.repeat(words.groups[:, 0], words.groups[:, 1] - before[:, 1])] = words.b + 2 * a_size
        codes[words.groups[:, 0] + before[:, 1] - 1] += a_size
        codes[words.groups.sum(1) - 1] += b_size
        spelt = list(map(self.names.__getitem__, codes.tolist()))
        starts = (words.a_starts + words.b_starts).tolist()
        return ["".join(spelt[i:j]) for i, j in zip(starts, starts[1:], strict=False)]


def _joined(ids: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    starts = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int64)
    return np.fromiter(chain.from_iterable(ids), np.int64, starts[-1]), starts


def shared_group_links(groups: np.ndarray) -> Matrix:
    """For each token of the first tokenizer all tokens of the second in its group, overlapping or not.

    ``groups`` has the ends of each group in both; the product of their incidence matrices can be long where a group is.
    """
    of_a, of_b = (covering(ends, int(ends[-1]) if len(ends) else 0) for ends in groups.T)
    return product(transposed(of_a), of_b)


def _split(text: str) -> list[str]:
    """The words of a space and the text."""
    if not text:
        return []
    if ODD_SPACE.search(text):
        return WORD_END.split(" " + text)
    return (" " + text.replace(" ", "\0 ")).split("\0")


def _portions(texts: pa.Array) -> Iterator[tuple[list[str], np.ndarray, np.ndarray]]:
    """Distinct words of a portion of texts, the words of its texts by their place there, and where each text starts (and the end)."""
    place: dict[str, int] = {}
    held, size = [], 0
    for i in range(len(texts)):
        text = texts[i].as_py() or ""
        own = _split(text)
        new = [w for w in dict.fromkeys(own) if w not in place]
        place.update(zip(new, range(len(place), len(place) + len(new)), strict=True))
        held.append(np.fromiter(map(place.__getitem__, own), np.int32, len(own)))
        size += len(text)
        if size >= PORTION or i == len(texts) - 1:
            yield list(place), np.concatenate(held), np.concatenate([[0], np.cumsum([len(x) for x in held])]).astype(np.int64)
            place, held, size = {}, [], 0


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums over runs of values that may be empty."""
    return np.diff(np.concatenate([[0], np.cumsum(values)])[bounds])


def _fitting(words: Aligned, at: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts' words without those of texts that have a word which doesn't fit."""
    kept = _sums(~words.fit[at], bounds) == 0
    lengths = np.diff(bounds) * kept
    return at[spans(bounds[:-1], lengths)], np.concatenate([[0], np.cumsum(lengths)])


def _mapped(docs: DataFrame, text: str, tokenizers: Tokenizers, work, made: str) -> DataFrame:
    """Add the columns that ``work`` makes of the aligned words of each portion; extra columns stay, but for those names and the text."""
    names = [field.split()[0] for field in made.split(", ")]
    rows = docs.withColumn("_text", F.col(text)).drop(text, *names)
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name != "_text")
    shared = docs.sparkSession.sparkContext.broadcast(tokenizers)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            old, start = batch.drop_columns("_text"), 0
            for words, at, bounds in _portions(batch.column("_text")):
                aligned = shared.value.align(words)
                columns = work(shared.value, aligned, *_fitting(aligned, at, bounds))
                part = old.slice(start, len(bounds) - 1)
                start += len(part)
                yield pa.RecordBatch.from_arrays([*part.columns, *columns], names=[*part.schema.names, *names])

    return rows.mapInArrow(run, ", ".join(x for x in (kept, made) if x))


def aligned_tokens(docs: DataFrame, tokenizers: Tokenizers, text: str = "text") -> DataFrame:
    """Replace ``text`` by ``a_ids`` and ``b_ids``, the tokens of a space and the text, by ``links`` and by ``groups``.

    A link has the positions ``a`` and ``b`` of two tokens that overlap and the ``bytes`` they share; a group has the positions
    after its last tokens. Texts that are NULL or empty, or that a vocabulary can't spell byte for byte, have no tokens.
    """

    def work(opened: Tokenizers, words: Aligned, at: np.ndarray, bounds: np.ndarray) -> list[pa.Array]:
        def lists(starts: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            lengths = np.diff(starts)[at]
            return rows[spans(starts[:-1][at], lengths)], lengths

        def moved(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
            """From positions among the distinct words' tokens to positions in the text."""
            sizes = np.diff(starts)[at]
            before = np.cumsum(sizes) - sizes
            of_text = np.concatenate([before, [sizes.sum()]])[bounds[:-1]]
            return np.repeat(before - np.repeat(of_text, np.diff(bounds)) - starts[:-1][at], lengths)

        offset = lambda lengths: pa.array(np.concatenate([[0], np.cumsum(lengths)])[bounds], pa.int32())
        (a, in_a), (b, in_b) = lists(words.a_starts, words.a), lists(words.b_starts, words.b)
        (links, in_links), (groups, in_groups) = lists(words.link_starts, words.links), lists(words.group_starts, words.groups)
        struct = lambda names, *columns: pa.StructArray.from_arrays([pa.array(c, pa.int32()) for c in columns], names)
        linked = struct(["a", "b", "bytes"], links[:, 0] + moved(words.a_starts, in_links), links[:, 1] + moved(words.b_starts, in_links), links[:, 2])
        ends = struct(["a", "b"], groups[:, 0] + moved(words.a_starts, in_groups), groups[:, 1] + moved(words.b_starts, in_groups))
        return [pa.ListArray.from_arrays(offset(n), x if isinstance(x, pa.Array) else pa.array(x, pa.int32())) for n, x in ((in_a, a), (in_b, b), (in_links, linked), (in_groups, ends))]

    return _mapped(docs, text, tokenizers, work, "a_ids array<int>, b_ids array<int>, links array<struct<a:int,b:int,bytes:int>>, groups array<struct<a:int,b:int>>")


def linked_pairs(docs: DataFrame, tokenizers: Tokenizers, text: str = "text") -> DataFrame:
    """Replace ``text`` by the numbers of its tokens, groups and links, a digest of the groups, and the id pairs that its links join.

    ``pairs`` holds each pair once, the first id times 2**32 plus the second, and ``times`` says how many links join it. The digest
    is the SHA-256 of the groups' ids, written as ``a1,a2|b1;a3|b2,b3``. Texts without tokens have zeros and empty values.
    """

    def work(opened: Tokenizers, words: Aligned, at: np.ndarray, bounds: np.ndarray) -> list[pa.Array]:
        totals = [_sums(np.diff(x)[at], bounds) for x in (words.a_starts, words.b_starts, words.group_starts, words.link_starts)]
        names = opened.group_names(words)
        joined = ["".join(map(names.__getitem__, at[i:j].tolist()))[:-1] for i, j in zip(bounds, bounds[1:], strict=False)]
        digests = [hashlib.sha256(x.encode()).hexdigest() if x else "" for x in joined]
        pairs, place = np.unique((words.a[words.links[:, 0]] << 32) | words.b[words.links[:, 1]], return_inverse=True)
        seen, times = np.unique(np.repeat(np.arange(len(bounds) - 1), np.diff(bounds)) * max(1, len(words.fit)) + at, return_counts=True)
        doc, word = np.divmod(seen, max(1, len(words.fit)))
        lengths = np.diff(words.link_starts)[word]
        keys, times = summed(np.repeat(doc, lengths) * max(1, len(pairs)) + place[spans(words.link_starts[word], lengths)], np.repeat(times, lengths))
        doc, pair = np.divmod(keys, max(1, len(pairs)))
        offsets = pa.array(np.searchsorted(doc, np.arange(len(bounds))), pa.int32())
        lists = [pa.ListArray.from_arrays(offsets, pa.array(x, kind)) for x, kind in ((pairs[pair], pa.int64()), (times, pa.int32()))]
        return [*(pa.array(x, pa.int64()) for x in totals), pa.array(digests, pa.string()), *lists]

    return _mapped(docs, text, tokenizers, work, "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>, times array<int>")


class PairCounts:
    """In how many texts each pair of token ids is linked, and whether that is the most for its first id; stored by first id."""

    def __init__(self, store: Arrays, parts: int) -> None:
        self.store, self.parts = store, parts

    def part_of(self, pairs: np.ndarray) -> np.ndarray:
        return range_of(mix((pairs >> 32).astype(_U) + _U(1)), self.parts)

    def keep(self, part: int, pairs: np.ndarray, texts: np.ndarray) -> Iterator[pa.RecordBatch]:
        pairs, texts = summed(pairs, texts)
        first = pairs >> 32
        starts = np.flatnonzero(np.concatenate([[True], first[1:] != first[:-1]]))
        most = np.repeat(np.maximum.reduceat(texts, starts), np.diff(np.append(starts, len(pairs))))
        for name, array in (("pairs", pairs), ("texts", texts), ("best", texts == most)):
            self.store.write(f"{name}-{part}", array)
        yield row(pairs=len(pairs))

    def of(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Texts and whether those are the most, for pairs that were counted."""
        texts, best = np.zeros(len(pairs), np.int64), np.zeros(len(pairs), bool)
        for part, at in by_part(self.part_of(pairs)):
            hit, spot = located(self.store.read(f"pairs-{part}", "i8"), pairs[at])
            texts[at[hit]] = self.store.read(f"texts-{part}", "i8")[spot]
            best[at[hit]] = self.store.read(f"best-{part}", "?")[spot]
        return texts, best


def count_pairs(linked: DataFrame) -> PairCounts:
    """Count, over all texts of ``linked_pairs``, how many link each pair of token ids."""
    spark = linked.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    counts = PairCounts(new_arrays(spark, "token-pairs"), parts)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            held = summed(*map(np.concatenate, zip(held, np.unique(batch.column("pairs").flatten().to_numpy(), return_counts=True), strict=True)))
            if len(held[0]) >= HELD_PAIRS:
                yield parcels(counts.part_of(held[0]), *held)
                held = held[0][:0], held[1][:0]
        if len(held[0]):
            yield parcels(counts.part_of(held[0]), *held)

    sent = linked.select("pairs").mapInArrow(send, "part long, c0 binary, c1 binary")
    gathered(sent, ["i8", "i8"], counts.keep, "pairs long").agg(F.sum("pairs")).collect()
    return counts


def with_pair_counts(linked: DataFrame, counts: PairCounts) -> DataFrame:
    """Replace ``pairs`` and ``times`` by ``n_best`` and ``count_sum``.

    ``count_sum`` adds up, over all links of a text, how many texts link the same two ids; ``n_best`` are the links whose ids are
    linked in the most texts for the first of them, ties included.
    """
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in linked.schema if f.name not in ("pairs", "times"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bounds = np.concatenate([[0], np.cumsum(batch.column("pairs").value_lengths().to_numpy())]).astype(np.int64)
            pairs, place = np.unique(batch.column("pairs").flatten().to_numpy(), return_inverse=True)
            texts, best = counts.of(pairs)
            times = batch.column("times").flatten().to_numpy().astype(np.int64)
            sums = [pa.array(_sums(times * x[place], bounds), pa.int64()) for x in (best, texts)]
            old = batch.drop_columns(["pairs", "times"])
            yield pa.RecordBatch.from_arrays([*old.columns, *sums], names=[*old.schema.names, "n_best", "count_sum"])

    return linked.mapInArrow(run, f"{kept}, n_best long, count_sum long")


def alignment_digests(docs: DataFrame, tokenizers: Tokenizers, text: str = "text") -> DataFrame:
    """``linked_pairs`` of all texts, stored in the shared folder, with their counts over the whole corpus."""
    path = f"{new_work_dir(docs.sparkSession, 'linked-tokens')}/pairs"
    linked_pairs(docs, tokenizers, text).write.option("compression", "zstd").parquet(path)
    linked = docs.sparkSession.read.parquet(path)
    return with_pair_counts(linked, count_pairs(linked))


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies correspond in every document, to carry labels from one to the other.

    The vocabularies lie in the folder that TOKENIZER_DIR names.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    tokenizers = Tokenizers(*(os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (VOCABULARY, PIECES)))
    return alignment_digests(docs, tokenizers).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
