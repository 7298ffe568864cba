"""Scalar column functions: parsing, keys, thresholds and rates.

All of them are built from Spark's own expressions, so they stay inside
whole-stage code generation and never run Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A day/month/year date: 1-2 digit day, 1-2 digit month, 4-digit year.
_DAY_FIRST_DATE = r"^\d{1,2}/\d{1,2}/\d{4}$"
# An ISO-style instant: a date, optionally 'T' or a space and a time of day with
# an optional fraction, optionally 'Z' or a +hh:mm / -hh:mm offset.
_ISO_INSTANT = r"^\d{4}-\d{1,2}-\d{1,2}([T ]\d{1,2}:\d{1,2}(:\d{1,2}(\.\d+)?)?)?(Z|[+-]\d{2}:\d{2})?$"
_ZONE = r"(Z|[+-]\d{2}:\d{2})$"
# A date, a time to the second or finer, and a zone: what Spark reads as it stands.
_COMPLETE_INSTANT = r"^\d{4}-\d{1,2}-\d{1,2}[T ]\d{1,2}:\d{1,2}:\d{1,2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})$"
_OUTER_SPACE = r"^\s+|\s+$"
_MICROS_PER_HOUR = 3_600_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_day_first_date(c: Column | str) -> Column:
    """Day/month/year text to a date; anything else, or an impossible date, is NULL."""
    text = F.regexp_replace(_col(c), _OUTER_SPACE, "")
    return F.when(text.rlike(_DAY_FIRST_DATE), F.try_to_date(text, "d/M/yyyy"))


def safe_timestamp(c: Column | str) -> Column:
    """Event-time text to an instant; text without a zone is UTC; bad text is NULL.

    Only ISO-style text is accepted, so epoch numbers, bare times of day and
    junk give NULL instead of depending on the run date. A missing time of
    day or zone is written out (midnight, full minutes, ``Z``), which makes the
    result independent of the session time zone; digits beyond microseconds
    are dropped.
    """
    text = _col(c)
    zone = F.regexp_extract(text, _ZONE, 1)
    local = F.regexp_replace(F.regexp_replace(text, _ZONE, ""), r"(\.\d{6})\d+$", "$1")
    full = (
        F.when(~local.contains(":"), F.concat(local, F.lit("T00:00:00")))
        .when(local.rlike(r"^[^:]+:\d+$"), F.concat(local, F.lit(":00")))
        .otherwise(local)
    )
    zoned = F.concat(full, F.when(zone == "", F.lit("Z")).otherwise(zone))
    return F.when(text.rlike(_COMPLETE_INSTANT), text.try_cast("timestamp")).when(
        text.rlike(_ISO_INSTANT), zoned.try_cast("timestamp"))


def _strict(c: Column | str, to: str, what: str) -> Column:
    text = _col(c)
    # Spark also reads a type letter after the digits, as in 12d.
    parsed = F.when(~text.rlike(r"(?i)[\d.][df]\s*$"), text.try_cast(to))
    return F.when(
        text.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit(f"not {what}: '"), text, F.lit("'"))),
    ).otherwise(parsed)


def strict_long(c: Column | str) -> Column:
    """Text to a long; NULL stays NULL and any other text fails the job."""
    return _strict(c, "long", "an integer")


def strict_double(c: Column | str) -> Column:
    """Text to a double; NULL stays NULL and any other text fails the job."""
    return _strict(c, "double", "a number")


def surrogate_key(*cols: Column | str) -> Column:
    """Lower-case hex MD5 of the columns joined with no separator; NULL if any part is."""
    return F.md5(F.concat(*[_col(c) for c in cols]))


def elapsed_hours(start: Column | str, end: Column | str) -> Column:
    """Whole hours from ``start`` to ``end``, truncated toward zero, on absolute instants."""
    micros = F.unix_micros(_col(end)) - F.unix_micros(_col(start))
    return F.when(micros >= 0, F.floor(micros / _MICROS_PER_HOUR)).otherwise(
        -F.floor(-micros / _MICROS_PER_HOUR)
    ).cast("long")


def safe_percent(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator * 100 / denominator`` in double arithmetic, NULL for a zero divisor."""
    num = _col(numerator).cast("double") * F.lit(100.0)
    den = _col(denominator).cast("double")
    return F.when(den != 0, num / den)


def drop_off_threshold(duration: Column | str, fraction: float = 0.01) -> Column:
    """A fraction (1% by default) of a video's length, in double arithmetic."""
    return _col(duration).cast("double") * F.lit(float(fraction))


def is_drop_off(watch: Column | str, threshold: Column | str) -> Column:
    """Watch time strictly below the threshold; false when either side is NULL."""
    return F.coalesce(_col(watch) < _col(threshold), F.lit(False))


def reached_watch_time(watch: Column | str, seconds: float = 30.0) -> Column:
    """Whether watch time reaches ``seconds`` (inclusive); NULL and NaN never do."""
    w = _col(watch)
    return F.coalesce(~F.isnan(w) & (w >= F.lit(float(seconds))), F.lit(False))


def watch_seconds(name: Column | str, value: Column | str) -> Column:
    """The value of a ``watch_time`` event (case-sensitive), else 0."""
    return F.when(_col(name) == F.lit("watch_time"), _col(value)).otherwise(F.lit(0.0))


def present(c: Column | str) -> Column:
    """Not NULL and not the empty string (a value of only spaces is present)."""
    v = _col(c)
    return v.isNotNull() & (v != F.lit(""))


def trim_blank_to_null(c: Column | str) -> Column:
    """Remove outer spaces, tabs, CR and LF; text that is then empty becomes NULL."""
    return F.nullif(F.btrim(_col(c), F.lit(" \t\r\n")), F.lit(""))


def last_watched_payload(user: Column | str, video: Column | str) -> Column:
    """JSON body ``{"user_id": U, "last_watched_video_id": V}``.

    Separators are ``": "`` and ``", "``, strings are escaped for quotes,
    backslashes and control characters, and non-ASCII characters are
    written as ``\\uXXXX`` escapes (UTF-16 code units).
    """
    return F.concat(
        F.lit('{"user_id": '), _json_string(_col(user)),
        F.lit(', "last_watched_video_id": '), _json_string(_col(video)),
        F.lit("}"),
    )


def _json_string(c: Column) -> Column:
    """A JSON string literal of ``c`` with ASCII-only output (``null`` for NULL)."""
    # to_json escapes quotes, backslashes and control characters; the array
    # wrapper is removed afterwards. Non-ASCII code units are then escaped.
    wrapped = F.to_json(F.array(c))
    quoted = F.substring(wrapped, F.lit(2), F.length(wrapped) - 2)
    return F.when(c.isNull(), F.lit("null")).otherwise(_escape_non_ascii(quoted))


def _escape_non_ascii(c: Column) -> Column:
    # Encode to UTF-16BE, walk the 2-byte code units and rebuild the text,
    # turning every unit above 0x7F into a \uXXXX escape.
    hexed = F.hex(F.encode(c, "UTF-16BE"))
    n_units = F.length(hexed) / 4
    idx = F.sequence(F.lit(0), (n_units - 1).cast("int"))
    pieces = F.transform(
        idx,
        lambda i: F.substring(hexed, i * 4 + 1, 4),
    )
    rendered = F.transform(
        pieces,
        lambda u: F.when(
            F.conv(u, 16, 10).cast("int") < 128,
            F.decode(F.unhex(u), "UTF-16BE"),
        ).otherwise(F.concat(F.lit("\\u"), F.lower(u))),
    )
    return F.when(c.rlike(r"^[\x00-\x7F]*$"), c).otherwise(F.array_join(rendered, ""))
