"""CSV exports in large single files: read by many tasks, with every value as it was."""

from __future__ import annotations

import pytest

from dispatchlens.sources.exports import read_csv
from tests.compare import assert_same_rows

# made-up review texts, several of them longer than a part of the file
TEXTS = [
    "two\nlines",
    'a "quoted" word, and more',
    None,
    " ",
    '\n\n"\n,"\n',
    "a line\n" * 60,
    'ends with a quote"',
    "x" * 500,
    "é 😀",
]


def _field(text: str | None) -> str:
    if text is None:
        return ""
    return '"' + text.replace('"', '""') + '"' if any(c in text for c in ',"\n') else text


def _export(path, rows, end="\n"):
    lines = ["review_id,title,message", *(",".join(map(_field, r)) for r in rows)]
    path.write_text("".join(line.replace("\n", end) + end for line in lines), newline="")
    return str(path)


@pytest.mark.parametrize("split_bytes", [40, 333, 2000])
@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_large_file_with_line_breaks_is_split(spark, tmp_path, split_bytes, end):
    rows = [(f"r{i}", TEXTS[i % 9], TEXTS[i * 5 % 7]) for i in range(70)]
    path = _export(tmp_path / "reviews.csv", rows, end)
    read = read_csv(spark, path, split_bytes=split_bytes)
    assert read.rdd.getNumPartitions() > 3
    assert_same_rows(read.collect(), rows)
    assert read.schema == read_csv(spark, path).schema


def test_every_file_of_a_folder_is_split(spark, tmp_path):
    rows = [(f"r{i}", TEXTS[i % 9], "b") for i in range(60)]
    for i in range(3):
        _export(tmp_path / f"part-{i}.csv", rows[i * 20 : i * 20 + 20])
    assert_same_rows(read_csv(spark, str(tmp_path), split_bytes=100).collect(), rows)


def test_large_file_without_line_breaks_is_split(spark, tmp_path):
    rows = [(f"r{i}", 'x, "y"', '5" pipe') for i in range(200)]
    path = _export(tmp_path / "reviews.csv", rows)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "500b")
    try:
        read = read_csv(spark, path, split_bytes=500)
        assert read.rdd.getNumPartitions() > 3
        assert_same_rows(read.collect(), rows)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
