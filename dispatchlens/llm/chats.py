"""Format conversations for training, with marks around what the model is to learn, and read them back.

Strings that steer a chat format can also stand in what people write. They get a backslash after their first character,
and those that have backslashes there get one more, so that texts come back unchanged.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispatchlens.llm.templates import compile_template

CHAT = """
{%- for message in messages -%}
  <|turn|>{{ message.role | escape }}<|text|>
  {%- if message.role == "assistant" -%}
    {% generation %}{{ message.text | escape }}{% endgeneration %}
  {%- else -%}
    {{ message.text | escape }}
  {%- endif -%}
  <|end|>
{%- endfor -%}
"""
#: Control strings of this and other chat formats. All start with a bracket and have no further opening one.
CONTROLS = ("<|turn|>", "<|text|>", "<|end|>", "<|endoftext|>", "<|im_start|>", "<|im_end|>", "<s>", "</s>", "[INST]", "[/INST]")
_RESTS = "|".join(sorted({re.escape(c[1:]) for c in CONTROLS}))
_CONTROL = re.compile(rf"([<\[])(\\*)(?={_RESTS})")
_ESCAPED = re.compile(rf"([<\[])\\(\\*)(?={_RESTS})")
_TURN = re.compile(r"<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>", re.DOTALL)
#: The text of a conversation is cut into parts of at least so many characters, between two pieces.
PART = 1 << 20


def escape(text: str) -> str:
    return _CONTROL.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


def _parts(pieces: Iterable[tuple[str, bool]], size: int) -> Iterator[tuple[str, list[dict[str, int]]]]:
    """Pieces of output joined to parts, each with where its learnt pieces start and end."""
    held, marks, at = [], [], 0
    for text, learnt in pieces:
        held.append(text)
        if learnt and text:
            marks.append({"start": at, "end": at + len(text)})
        at += len(text)
        if at >= size:
            yield "".join(held), marks
            held, marks, at = [], [], 0
    yield "".join(held), marks


def format_conversations(turns: DataFrame, template: str = CHAT, key: str = "conv_id", part_size: int = PART) -> DataFrame:
    """``key``, ``part``, ``formatted`` and ``learnt`` for each conversation in ``turns`` (``key``, ``turn``, ``role``, ``text``).

    Turns follow ``turn``, those without one last, and ties follow role and text; repeated rows are repeated turns. NULL roles and texts
    count as empty, and a NULL key is a conversation of its own. ``learnt`` has where the parts between generation marks start and end.

    A task reads its conversations turn by turn and hands on long ones in parts, numbered from 0, so that
    one of any length takes little memory. The parts of one conversation stay together and in order.
    """
    named = turns.select(F.col(key).alias("key"), "turn", "role", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        write = compile_template(template, {"escape": escape})
        rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in ("key", "role", "text")), strict=True))
        out: list[dict] = []
        size = 0
        for conversation, own in groupby(rows, lambda row: row[0]):
            messages = ({"role": role or "", "text": text or ""} for _, role, text in own)
            for i, (text, marks) in enumerate(_parts(write(messages=messages), part_size)):
                out.append({"key": conversation, "part": i, "formatted": text, "learnt": marks})
                size += len(text)
                if size >= part_size:
                    yield pa.RecordBatch.from_pylist(out, schema)
                    out, size = [], 0
        yield pa.RecordBatch.from_pylist(out, schema)

    kind = named.schema["key"].dataType.simpleString()
    marks = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    schema = pa.schema([("key", pa.string() if kind == "string" else pa.int64()), ("part", pa.int64()), ("formatted", pa.string()), ("learnt", marks)])
    typed = named.withColumn("key", F.col("key").cast("string" if kind == "string" else "long"))
    partitions = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = typed.repartition(partitions, "key").sortWithinPartitions("key", F.col("turn").asc_nulls_last(), "role", "text")
    found = ordered.mapInArrow(run, f"key {'string' if kind == 'string' else 'long'}, part long, formatted string, learnt array<struct<start:long,end:long>>")
    return found.select(F.col("key").cast(kind).alias(key), "part", "formatted", "learnt")


def read_turns(parts: Iterable[str]) -> Iterator[tuple[str, str]]:
    """Role and text of each turn, from the parts of a formatted conversation."""
    left = ""
    for part in parts:
        left, at = left + part, 0
        for turn in _TURN.finditer(left):
            yield unescape(turn[1]), unescape(turn[2])
            at = turn.end()
        left = left[at:]
    if left:
        raise ValueError(f"not a whole turn: {left[:80]!r}")


def conversation_digests(formatted: DataFrame, key: str = "conv_id") -> DataFrame:
    """What the output of ``format_conversations`` holds, one row for each conversation, to show that nothing was lost or mixed up.

    ``turns_sha256`` covers role and text of every turn, each followed by a line end; ``loss_sha256`` covers what the marks
    select. Both are digests of the texts as they were written, and all numbers but ``n_turns`` count characters.
    """
    fields = ["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in ("key", "formatted", "learnt")), strict=True))
        out = []
        for conversation, own in groupby(rows, lambda row: row[0]):
            sizes, learnt = [0, 0], hashlib.sha256()

            def parts(own=own, sizes=sizes, learnt=learnt) -> Iterator[str]:
                for _, text, marks in own:
                    sizes[0] += len(text)
                    for mark in marks:
                        written = unescape(text[mark["start"] : mark["end"]])
                        sizes[1] += len(written)
                        learnt.update(written.encode())
                    yield text

            turns, n = hashlib.sha256(), 0
            for role, text in read_turns(parts()):
                turns.update(f"{role}\n{text}\n".encode())
                n += 1
            out.append((conversation, n, turns.hexdigest(), sizes[1], learnt.hexdigest(), sizes[0]))
            if len(out) == 10_000:
                yield _batch(out)
                out = []
        if out:
            yield _batch(out)

    def _batch(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.string() if kind == "string" else pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names=["key", *fields])

    kind = "string" if formatted.schema[key].dataType.simpleString() == "string" else "long"
    rows = formatted.select(F.col(key).cast(kind).alias("key"), "formatted", "learnt")
    found = rows.mapInArrow(run, f"key {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
    return found.select(F.col("key").cast(formatted.schema[key].dataType).alias(key), *fields)
