"""Moments from API payloads as zone-less UTC timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
# ISO 8601 date and time, with or without a fraction and a UTC offset.
TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:?\d{2})?$"


def from_iso_text(text: Column) -> Column:
    """ISO-8601 text in UTC: an offset counts, text without a zone is UTC, and text
    that is no timestamp gives NULL."""
    has_zone = text.rlike(r"(Z|[+-]\d{2}:?\d{2})$")
    moment = F.when(has_zone, text).otherwise(F.concat(text, F.lit("Z"))).try_cast("timestamp")
    local = moment.cast("timestamp_ntz")
    return F.when(text.rlike(TIMESTAMP_PATTERN), F.convert_timezone(F.current_timezone(), F.lit("UTC"), local))


def from_epoch_seconds(seconds: Column) -> Column:
    """Seconds since 1970, fractions to the microsecond."""
    micros = (seconds.cast("decimal(38,6)") * F.lit(1000000)).try_cast("bigint")
    return F.timestamp_add("MICROSECOND", micros, F.expr(EPOCH))
