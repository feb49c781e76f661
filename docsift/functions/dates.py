"""Date values: the accepted text shapes, parsed to a UTC+8 wall time and epoch millis.

All arithmetic is on TIMESTAMP_NTZ with a fixed +08:00 offset, so results do not
depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from docsift.functions.values import computed_once

# Offset of the service's local time (UTC+8) in milliseconds.
LOCAL_OFFSET_MS = 8 * 3600 * 1000

# Accepted shapes after the epoch-millis rule and the fraction cut; each must
# match the whole text:
#   yyyy-MM-dd HH:mm:ss, yyyy-MM-dd'T'HH:mm:ss, yyyyMMddHHmmss  (date and time)
#   yyyy-MM-dd, yyyyMMdd, yyyy/MM/dd, yyyy.MM.dd                  (date only)
DATE_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}\z|^[0-9]{14}\z"
DATE_ONLY_SHAPE = r"^[0-9]{4}([-/.]?)[0-9]{2}\1[0-9]{2}\z"


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _from_digits(digits: Column) -> Column:
    """TIMESTAMP_NTZ of 14 digits yyyyMMddHHmmss with in-range parts, else null."""
    def part(start: int, n: int) -> Column:
        return F.substring(digits, start, n).cast("int")

    h, mi, s = part(9, 2), part(11, 2), part(13, 2)
    made = F.try_make_timestamp_ntz(part(1, 4), part(5, 2), part(7, 2), h, mi, s)
    return F.when((h < 24) & (mi < 60) & (s < 60), made)


def epoch_ms_to_local(ms: Column) -> Column:
    """Wall time in UTC+8 of epoch milliseconds."""
    return F.timestamp_add("MILLISECOND", ms + F.lit(LOCAL_OFFSET_MS), _epoch())


def local_to_epoch_ms(ts: Column) -> Column:
    """Epoch milliseconds of a UTC+8 wall time."""
    return F.timestamp_diff("MILLISECOND", _epoch(), ts) - F.lit(LOCAL_OFFSET_MS)


def parse_local_ts(raw: Column) -> Column:
    """TIMESTAMP_NTZ (UTC+8 wall time) of a date text, null when it is not valid.

    Rules in order: exactly 13 digits are epoch millis; a text longer than 19
    characters is cut at a '.' at index 19 (otherwise invalid); the length must
    then be 6 to 19 and one shape must match the whole text with in-range parts.
    Every shape is brought to 14 digits (yyyyMMddHHmmss) and parsed once.
    """
    is_epoch = raw.rlike(r"^[0-9]{13}\z")
    cut = F.when(F.length(raw) <= 19, raw).when(F.substring(raw, 20, 1) == ".", F.substring(raw, 1, 19))
    digits = F.regexp_replace(cut, "[^0-9]", "")
    canonical = F.when(cut.rlike(DATE_TIME_SHAPE), digits).when(
        cut.rlike(DATE_ONLY_SHAPE), F.concat(digits, F.lit("000000"))
    )
    shaped = F.when(F.length(cut).between(6, 19), computed_once(canonical, _from_digits))
    return F.when(is_epoch, epoch_ms_to_local(raw.cast("bigint"))).otherwise(shaped)


def parse_epoch_ms(raw: Column) -> Column:
    """Epoch milliseconds of a date text (UTC+8 shapes), null when not valid."""
    is_epoch = raw.rlike(r"^[0-9]{13}\z")
    return F.when(is_epoch, raw.cast("bigint")).otherwise(local_to_epoch_ms(parse_local_ts(raw)))
