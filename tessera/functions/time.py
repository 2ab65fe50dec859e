"""Epoch and wall-clock conversions that do not depend on the session time zone.

Warehouse days and hours are local wall-clock text while event times are epoch
seconds. Every conversion here takes the zone as an argument and works on
``TIMESTAMP_NTZ`` values, so the answers are the same whatever
``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_PATTERN = "yyyy-MM-dd HH:mm:ss"
# The warehouse's local zone: UTC+8 with no daylight saving.
LOCAL_ZONE = "Asia/Shanghai"



def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _local_seconds(seconds: Column | str, zone: str) -> Column:
    """Epoch seconds shifted by the zone's offset at that instant.

    ``from_utc_timestamp`` adds the offset to the internal microseconds using
    cached zone rules; reading the result back with ``unix_seconds`` is plain
    arithmetic, so no session-zone conversion is involved.
    """
    return F.unix_seconds(F.from_utc_timestamp(F.timestamp_seconds(_col(seconds)), zone))


def epoch_to_wallclock(seconds: Column | str, zone: str = LOCAL_ZONE) -> Column:
    """Epoch seconds to the zone's wall-clock time as ``TIMESTAMP_NTZ``."""
    return F.timestamp_add("SECOND", _local_seconds(seconds, zone), _epoch_ntz())


def epoch_to_text(
    seconds: Column | str, zone: str = LOCAL_ZONE, pattern: str = DEFAULT_PATTERN
) -> Column:
    """Epoch seconds to wall-clock text in ``zone`` (Hive's ``from_unixtime``)."""
    local = epoch_to_wallclock(seconds, zone)
    if pattern == DEFAULT_PATTERN:
        return local.cast("string")
    # date_format would shift values that fall into a daylight-saving gap of the
    # session zone; JSON formatting of an NTZ value does not look at any zone.
    as_json = F.to_json(F.struct(local.alias("t")), {"timestampNTZFormat": pattern})
    return F.get_json_object(as_json, "$.t")


def epoch_to_day(seconds: Column | str, zone: str = LOCAL_ZONE) -> Column:
    """Epoch seconds to the zone's 'yyyy-MM-dd' day text."""
    days = F.floor(_local_seconds(seconds, zone) / F.lit(86400)).cast("int")
    return F.date_add(F.lit("1970-01-01").cast("date"), days).cast("string")


def text_to_epoch(
    text: Column | str, zone: str = LOCAL_ZONE, pattern: str = DEFAULT_PATTERN
) -> Column:
    """Wall-clock text read in ``zone`` to epoch seconds (Hive's ``unix_timestamp``).

    NULL when the text does not follow the pattern or names no real time. The
    zone id is appended to the text and parsed with it, so the instant is fixed
    without consulting the session zone.
    """
    with_zone = F.concat(_col(text), F.lit(" " + zone))
    parsed = F.try_to_timestamp(with_zone, F.lit(pattern + " VV"))
    return F.unix_seconds(parsed)


def parse_wallclock(text: Column | str, pattern: str = DEFAULT_PATTERN) -> Column:
    """Text in exactly ``pattern`` to ``TIMESTAMP_NTZ``; NULL for anything else.

    The text is read as UTC wall-clock time and turned back into wall-clock
    time, which keeps it clear of the session zone's daylight-saving gaps.
    """
    return F.timestamp_add("SECOND", text_to_epoch(text, "UTC", pattern), _epoch_ntz())
