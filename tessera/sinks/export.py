"""``INSERT OVERWRITE [LOCAL] DIRECTORY ... FIELDS TERMINATED BY``: delimited export.

Each row becomes one line: values as text in column order, joined by the
separator, NULL written as the null marker and '' as nothing, no quoting and
no header. The folder's earlier contents are replaced and the writer names
the files. Because nothing is quoted, a value holding the separator or a
line break would corrupt the output; such input fails before anything is
written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.sources.delimited import NULL_MARKER


class UnsafeValueError(ValueError):
    """A value contains the separator or a line break."""


def delimited_line(df: DataFrame, sep: str = ",", null_marker: str = NULL_MARKER) -> Column:
    """The row as one delimited line (NULLs spelled out: ``concat_ws`` would skip them)."""
    parts = [F.coalesce(F.col(f"`{c}`").cast("string"), F.lit(null_marker)) for c in df.columns]
    return F.concat_ws(sep, *parts)


def unsafe_values(df: DataFrame, sep: str = ",") -> Column:
    """True for a row with a value holding ``sep``, '\\n' or '\\r'."""
    bad = F.lit(False)
    for c in df.columns:
        text = F.col(f"`{c}`").cast("string")
        bad = bad | text.contains(sep) | text.contains("\n") | text.contains("\r")
    return F.coalesce(bad, F.lit(False))


def export_delimited(df: DataFrame, path: str, sep: str = ",", null_marker: str = NULL_MARKER) -> None:
    """Replace the folder ``path`` with delimited text files of ``df``'s rows."""
    offending = df.where(unsafe_values(df, sep)).limit(1).count()
    if offending:
        raise UnsafeValueError(f"a value contains {sep!r} or a line break; nothing was written")
    lines = df.select(delimited_line(df, sep, null_marker).alias("value"))
    lines.write.mode("overwrite").option("lineSep", "\n").text(path)
