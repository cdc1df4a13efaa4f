"""Typed readings of row-image text.

Row images carry every value as text (the JSON text form).  Each declared
encoding has one reading here; a value that does not follow its encoding
becomes NULL instead of failing the query.  All readings are built-in Spark
expressions, so they run inside whole-stage code generation.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

#: ISO-8601 date-time with a ``Z`` or numeric zone offset; text without a
#: zone is not an instant and is rejected rather than read in a local zone.
ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})$"
#: A whole number: digits with an optional minus sign.
EPOCH_NUMBER = r"^-?\d+$"
#: Canonical base64 (RFC 4648 alphabet, padded, non-empty).
BASE64_TEXT = r"^(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{4}|[A-Za-z0-9+/]{3}=|[A-Za-z0-9+/]{2}==)$"


#: Epoch seconds of years 1 to 9999, the range of SQL timestamps.
FIRST_SECOND, LAST_SECOND = -62_135_596_800, 253_402_300_799


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def iso_timestamp(text: Column | str) -> Column:
    """ISO-8601 text with a zone, as that instant; anything else is NULL."""
    t = _c(text)
    return F.when(t.rlike(ISO_INSTANT), F.try_to_timestamp(t))


def epoch_millis_timestamp(text: Column | str) -> Column:
    """Whole-number text as milliseconds since 1970-01-01 UTC."""
    t = _c(text)
    return F.when(t.rlike(EPOCH_NUMBER), millis_to_timestamp(t))


def epoch_micros_timestamp(text: Column | str) -> Column:
    """Whole-number text as microseconds since 1970-01-01 UTC."""
    t = _c(text)
    micros = t.try_cast("bigint")
    known = micros.between(FIRST_SECOND * 10**6, LAST_SECOND * 10**6 + 999_999)
    return F.when(t.rlike(EPOCH_NUMBER) & known, F.timestamp_micros(micros))


def epoch_days_date(text: Column | str) -> Column:
    """Whole-number text as days since 1970-01-01."""
    t = _c(text)
    days = t.try_cast("int")
    known = days.between(FIRST_SECOND // 86_400, LAST_SECOND // 86_400)
    return F.when(t.rlike(EPOCH_NUMBER) & known, F.date_from_unix_date(days))


def millis_to_timestamp(ms: Column | str) -> Column:
    """Epoch milliseconds (a number or its text) as a timestamp; NULL outside years 1 to 9999."""
    millis = _c(ms).try_cast("bigint")
    return F.when(millis.between(FIRST_SECOND * 1000, LAST_SECOND * 1000 + 999), F.timestamp_millis(millis))


def int_value(text: Column | str, data_type: str = "int") -> Column:
    """Integer text in range of ``data_type``; fractions and overflow are NULL."""
    return _c(text).try_cast(data_type)


def base64_decimal(text: Column | str, precision: int = 10, scale: int = 2) -> Column:
    """Base64 of a big-endian two's-complement unscaled integer, as a decimal.

    Bytes that only extend the sign are removed; what is left of a
    ``decimal(38, s)`` fits in sixteen bytes.  ``conv`` reads them as two halves,
    and arithmetic stays in whole decimals, so no digit passes through floating
    point.  Text that is not base64, or a number outside ``decimal(precision,
    scale)``, is NULL.
    """
    t = _c(text)
    whole = F.hex(F.unbase64(t))
    short = F.regexp_replace(whole, "^(?:(?:FF)+(?=[89A-F])|(?:00)+(?=[0-7]))", "")
    negative = F.substring(short, 1, 1).isin("8", "9", "A", "B", "C", "D", "E", "F")
    filled = F.when(negative, F.lpad(short, 32, "F")).otherwise(F.lpad(short, 32, "0"))
    half = lambda start: F.conv(F.substring(filled, start, 16), 16, 10).try_cast("decimal(20,0)")
    two_64 = F.lit(Decimal(2**64))
    high = F.when(negative, half(1) - two_64).otherwise(half(1))
    number = F.try_add(F.try_multiply(high, two_64), half(17))
    scaled = F.concat(number.cast("string"), F.lit(f"E-{scale}")).try_cast(f"decimal({precision},{scale})")
    return F.when(t.rlike(BASE64_TEXT) & (F.length(short) <= 32), scaled)


def decode_declared(text: Column | str, data_type: str, encoding: str | None) -> Column:
    """Read text by a declared Spark SQL type and encoding."""
    t = _c(text)
    dt = data_type.strip().lower()
    if encoding == "iso":
        out = iso_timestamp(t)
        return out if dt == "timestamp" else out.try_cast(dt)
    if encoding == "epoch_days":
        out = epoch_days_date(t)
        return out if dt == "date" else out.try_cast(dt)
    if encoding == "base64_decimal":
        if dt.startswith("decimal"):
            p, s = dt[dt.index("(") + 1 : dt.index(")")].split(",")
            return base64_decimal(t, int(p), int(s))
        return base64_decimal(t, 38, 2).try_cast(dt)
    if dt == "string":
        return t
    if dt in ("int", "integer", "bigint", "smallint", "tinyint", "long", "short", "byte"):
        return int_value(t, dt)
    if dt == "timestamp":
        return iso_timestamp(t)
    if dt == "boolean":
        return F.when(t.isin("true", "false", "1", "0"), t.isin("true", "1"))
    return t.try_cast(dt)


def expected_label(data_type: str, encoding: str | None) -> str:
    """How a declared column is described in reports: type, then encoding."""
    return f"{data_type} {encoding}" if encoding else data_type


def utc_literal(moment) -> Column:
    """A timestamp literal for a ``datetime``; naive values are taken as UTC.

    (A naive ``datetime`` literal would otherwise be read in the Python
    process's local zone.)
    """
    from datetime import timezone

    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=timezone.utc)
    return F.lit(moment)
