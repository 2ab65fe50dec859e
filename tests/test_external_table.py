"""External tables over landed text: exact fields, large files in parts, files left in place."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql.types import LongType, StringType, StructType

from tessera.plans.landing import external_delimited_table, read_external
from tessera.session import job_database, settings

SCHEMA = StructType().add("n", LongType()).add("word", StringType())
# Made-up files: a mark before a number makes the field no number.
FILES = {
    "plain": "1\ta\n2\tb\r\n\n\\N\t\\N\textra\n",
    "marked": "\ufeff3\tc\n" + "4\tlong line \ufeff\n" * 40 + "5",
    "marked word": "\ufeff\n7\tx\n",
    "day/open": "6\t",
    "empty": "",
}


def expected(files: dict[str, str]) -> Counter:
    def typed(line: str) -> tuple:
        fields = [None if f == "\\N" else f for f in line.split("\t")] + [None]
        number = fields[0]
        return int(number) if number and number.isdigit() else None, fields[1]

    return Counter(typed(line) for text in files.values() for line in text.removesuffix("\n").split("\n") if text)


@pytest.mark.parametrize("part_bytes", ["64", "128m"])
def test_external_table_types_every_line_of_files_in_place(spark, tmp_path, part_bytes):
    for name, text in FILES.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(text.encode())
    table = f"{job_database(spark, 'external')}.words"
    with settings(spark, {"spark.sql.files.maxPartitionBytes": part_bytes, "spark.sql.files.openCostInBytes": "0"}):
        rows = external_delimited_table(spark, table, str(tmp_path), SCHEMA)
        assert Counter(map(tuple, rows.collect())) == expected(FILES)
        if part_bytes == "64":
            assert spark.table(f"{table}_lines").rdd.getNumPartitions() > 2 * len(FILES)

        (tmp_path / "later").write_text("8\tnew\n")
        assert Counter(map(tuple, read_external(spark, table).collect())) == expected(FILES | {"later": "8\tnew\n"})
        spark.sql(f"DROP VIEW {table}")
        spark.sql(f"DROP TABLE {table}_lines")
    assert (tmp_path / "later").exists() and (tmp_path / "marked").read_bytes() == FILES["marked"].encode()
