"""Byte-pair encoding through a table of distinct words.

Texts repeat their words, so a word is encoded once and its ids are joined back at each position
where it stands. The table lives in the task that needs it: sending every position of every word
through a shuffle would move several times the size of the texts.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

VOCABULARY = "byte_bpe_50k.json"
#: A word ends before a single space between two other characters: no token crosses that place.
WORD_END = re.compile(r"(?<=\S)(?= \S)")
#: A space and a word of letters that every Unicode version knows. Such words keep their ids when they stand side by side
#: in one text, and the faster of two equal encoders can take them.
PLAIN_WORD = re.compile(r" [^\s\u0250-\U0010ffff](?:[^ \u0250-\U0010ffff]*[^\s\u0250-\U0010ffff])?")
#: How byte-level vocabularies split a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
TEXTS = 256
#: The table of a task starts anew at this many words, which bounds its memory.
TABLE_WORDS = 400_000


class Codec:
    """A tokenizer with its distinct-word table and its id-to-piece table."""

    def __init__(self, vocabulary: bytes) -> None:
        self.tokenizer = Tokenizer.from_buffer(vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.table: dict[str, bytes] = {}
        self.pieces = self._pieces()
        self.lengths = np.array([len(piece) for piece in self.pieces])
        added = self.tokenizer.get_added_tokens_decoder()
        self.special = re.compile("|".join(re.escape(t.content) for t in added.values()) or r"(?!)")
        ranks = {piece: i for i, piece in enumerate(self.pieces) if i not in added}
        self.merges = tiktoken.Encoding("words", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})

    def _pieces(self) -> list[bytes]:
        """The bytes of each id. Printable bytes stand for themselves in the vocabulary, the others for 256 and up."""
        plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        others = [b for b in range(256) if b not in set(plain)]
        byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
        added = self.tokenizer.get_added_tokens_decoder()
        size = self.tokenizer.get_vocab_size(with_added_tokens=True)
        return [
            added[i].content.encode() if i in added else bytes(byte_of[c] for c in self.tokenizer.id_to_token(i) or "") for i in range(size)
        ]

    def _learn(self, words: list[str]) -> None:
        """Encode ``words`` as one text and cut its ids where the words end, by the length of their pieces."""
        text = "".join(words)
        ids = np.array(self.merges.encode_ordinary(text), "<u4")
        starts = np.flatnonzero(np.frombuffer(text.encode(), np.uint8) == ord(" "))
        cuts = np.searchsorted(np.cumsum(self.lengths[ids]), starts, "right") * 4
        data, cuts = ids.tobytes(), [*cuts.tolist(), 4 * len(ids)]
        self.table.update(zip(words, map(data.__getitem__, map(slice, cuts, cuts[1:])), strict=False))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        if len(self.table) > TABLE_WORDS:
            self.table.clear()
        split = [text.replace(" ", "\0 ").split("\0") for text in texts]
        new = set().union(*split).difference(self.table)
        plain = [w for w in new if PLAIN_WORD.fullmatch(w)]
        self._learn([w for w in plain if not self.special.search(w)] if self.special.search("".join(plain)) else plain)
        return [self._joined(text, words) for text, words in zip(texts, split, strict=True)]

    def _joined(self, text: str, words: list[str]) -> bytes:
        """The ids of a text's words by position; where the table lacks a word, the text is split with more care."""
        first, *rest = words
        if self.table.keys() >= set(rest) and not first[-1:].isspace() and "\0" not in text:
            return self._alone(first) + b"".join(map(self.table.__getitem__, rest))
        return b"".join(self.table[w] if w in self.table else self._alone(w) for w in WORD_END.split(text))

    def _alone(self, word: str) -> bytes:
        return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()

    def decode(self, ids: bytes) -> str:
        return b"".join(map(self.pieces.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


def _mapped(docs: DataFrame, source: str, kind: pa.DataType, vocabulary: str, work, fields: list[tuple[str, str, pa.DataType]]) -> DataFrame:
    with open(vocabulary, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())
    names = {name for name, _, _ in fields}
    kept = docs.drop(*(n for n in names if n != source))
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema if f.name not in names), *(f"{n} {sql}" for n, sql, _ in fields)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        codec = Codec(model.value)
        for batch in batches:
            values = batch.column(source).cast(kind)
            rows = [row for at in range(0, len(values), TEXTS) for row in work(codec, values.slice(at, TEXTS).to_pylist())]
            made = [pa.array([row[i] for row in rows], arrow) for i, (_, _, arrow) in enumerate(fields)]
            old = [(n, batch.column(n)) for n in batch.schema.names if n not in names]
            yield pa.RecordBatch.from_arrays([*(c for _, c in old), *made], names=[*(n for n, _ in old), *(n for n, _, _ in fields)])

    return kept.mapInArrow(run, schema)


def encode(docs: DataFrame, vocabulary: str, text: str = "text") -> DataFrame:
    """Add ``ids``, the token ids of a text as little-endian unsigned 32-bit integers; ``text`` stays.

    A NULL text counts as empty, and an empty one has no ids. The string of a special token in a text is encoded as that token.
    """
    held = docs.withColumn("ids", F.col(text))
    return _mapped(held, "ids", pa.string(), vocabulary, lambda codec, texts: [(ids,) for ids in codec.encode([t or "" for t in texts])], [("ids", "binary", pa.binary())])


def decode(encoded: DataFrame, vocabulary: str, ids: str = "ids", out: str = "decoded") -> DataFrame:
    """Add ``out``, the text that ``ids`` stand for; bytes that aren't UTF-8 become U+FFFD, and NULL an empty text."""
    held = encoded.withColumn(out, F.col(ids))
    return _mapped(held, out, pa.binary(), vocabulary, lambda codec, rows: [(codec.decode(i or b""),) for i in rows], [(out, "string", pa.string())])


def encoding_digests(docs: DataFrame, vocabulary: str, text: str = "text") -> DataFrame:
    """Encode and decode in one pass; add ``n_tokens`` and the SHA-256 of the ids and of the decoded text."""

    def work(codec: Codec, texts: list[str | None]) -> Iterator[tuple[int, str, str]]:
        for ids in codec.encode([t or "" for t in texts]):
            yield len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(codec.decode(ids).encode()).hexdigest()

    fields = [("n_tokens", "long", pa.int64()), ("ids_sha256", "string", pa.string()), ("decoded_sha256", "string", pa.string())]
    held = docs.withColumn("n_tokens", F.col(text)).drop(text)
    return _mapped(held, "n_tokens", pa.string(), vocabulary, work, fields)


def vocabulary_path() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and round-trip digests of every document, to verify a tokenised corpus."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return encoding_digests(docs, vocabulary_path())
