"""Records of large CSV files whose quoted fields hold line breaks, found by many tasks.

A task that starts in the middle of a file can't tell whether its first line lies inside a quoted
field. So each part of a file is first read to see how it ends for either start. From the first part
on, that settles the start of every other one. Then each task gives the records that begin in its part.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

from pyspark import RDD
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

#: Size from which a file is split between tasks, and the most that one of them reads.
SPLIT_BYTES = 64 * 1024 * 1024

# A quoted field with all that follows it up to the next comma, and the start of one that doesn't end.
QUOTED = r'(^|,)"[^"]*+(?:""[^"]*+)*+"(?!")[^,]*+'
OPENED = r'(?:^|,)"'
_QUOTED, _OPENED = re.compile(QUOTED), re.compile(OPENED)

Line = tuple[int, str]


def has_broken_lines(spark: SparkSession, path: str) -> bool:
    """Whether a line of the files ends inside a quoted field, or holds a carriage return."""
    line = F.col("value")
    opened = line.contains('"') & F.regexp_replace(line, QUOTED, "$1").rlike(OPENED)
    lines = spark.read.option("lineSep", "\n").text(path)
    return lines.where(opened | line.contains("\r")).limit(1).count() > 0


def ends_inside(line: str, inside: bool) -> bool:
    """Whether ``line`` ends inside a quoted field, if it starts inside one or at a record's start."""
    if '"' not in line:
        return inside
    return _OPENED.search(_QUOTED.sub(r"\1", f'"{line}' if inside else line)) is not None


def part_ends(lines: Iterable[Line]) -> Iterator[tuple[bool, bool]]:
    """Whether a part of a file ends inside a quoted field, if it starts outside, and if it starts inside one."""
    outside, inside = False, True
    for offset, line in lines:
        if offset == 0:
            inside = False
        if '"' in line:
            outside, inside = ends_inside(line, outside), ends_inside(line, inside)
    yield outside, inside


def begun_before(lines: Iterable[Line]) -> Iterator[tuple[list[str], bool]]:
    """The lines that end the record that a part starts in, and whether the record ends in this part."""
    found: list[str] = []
    inside = True
    for _, line in lines:
        found.append(line)
        inside = ends_inside(line, inside)
        if not inside:
            break
    yield found, not inside


def records_begun(lines: Iterator[Line], inside: bool, rest: list[str]) -> Iterator[str]:
    """The records that begin in a part, but for a file's header; ``rest`` completes the last one."""
    if inside:
        next(begun_before(lines))
    record: list[str] = []
    header = inside = False
    for offset, line in lines:
        header = header if record else offset == 0
        record.append(line)
        inside = ends_inside(line, inside)
        if not inside:
            if not header:
                yield "\n".join(record)
            record = []
    if record and not header:
        yield "\n".join(record + rest)


def split_records(spark: SparkSession, path: str, split_bytes: int = SPLIT_BYTES) -> RDD[str]:
    """The records of the CSV files at ``path`` without their headers, line breaks in quoted fields kept."""
    context = spark.sparkContext
    lines = context.newAPIHadoopFile(
        path,
        "org.apache.hadoop.mapreduce.lib.input.TextInputFormat",
        "org.apache.hadoop.io.LongWritable",
        "org.apache.hadoop.io.Text",
        conf={"textinputformat.record.delimiter": "\n", "mapreduce.input.fileinputformat.split.maxsize": str(split_bytes)},
    )
    starts = [False]
    for ends in lines.mapPartitions(part_ends).collect():
        starts.append(ends[starts[-1]])
    # one piece of a record for each part that starts inside one
    inside = [i for i, start in enumerate(starts[:-1]) if start]
    pieces = dict(zip(inside, context.runJob(lines, begun_before, inside), strict=True)) if inside else {}
    rests: dict[int, list[str]] = {}
    for i in reversed(inside):
        piece, complete = pieces[i]
        rests[i - 1] = piece if complete else piece + rests.get(i, [])
    windows = lines.first()[1].endswith("\r")

    def records(index: int, part: Iterable[Line]) -> Iterator[str]:
        found = records_begun(iter(part), starts[index], rests.get(index, []))
        return (r.removesuffix("\r").replace("\r\n", "\n") for r in found) if windows else found

    return lines.mapPartitionsWithIndex(records)
