"""Text lines come back byte for byte, however many tasks read a file."""

from __future__ import annotations

from collections import Counter

from tessera.session import settings
from tessera.sources.delimited import read_lines

# Made-up files with marks, carriage returns, empty lines and none at all.
FILES = {
    "plain": "a\nb\r\n\n c \n",
    "marked": "\ufeffone\ntwo\r\n" + "long line \ufeff\n" * 40 + "end",
    "marked and closed": "\ufeff\nx\n",
    "open": "no end",
    "empty": "",
}


def test_lines_are_exact_when_files_are_read_in_parts(spark, tmp_path):
    for name, text in FILES.items():
        (tmp_path / f"{name}.txt").write_bytes(text.encode())
    want = Counter(line for text in FILES.values() for line in text.removesuffix("\n").split("\n") if text)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "64", "spark.sql.files.openCostInBytes": "0"}):
        lines = read_lines(spark, str(tmp_path))
        assert Counter(r.line for r in lines.collect()) == want
        assert lines.rdd.getNumPartitions() > len(FILES)


def test_files_without_marks_need_no_shuffle(spark, tmp_path):
    (tmp_path / "a.txt").write_text("x\ny\n")
    lines = read_lines(spark, str(tmp_path))
    assert "Exchange" not in lines._jdf.queryExecution().executedPlan().toString()
    assert sorted(r.line for r in lines.collect()) == ["x", "y"]
