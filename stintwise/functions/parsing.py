"""Column expressions that turn raw text fields into typed values.

All parsing is done with built-in expressions (regular expressions and
``try_cast``), so it runs inside whole-stage code generation. Arithmetic on
parsed times goes through decimals, so ``'1:39.019'`` becomes exactly
99019 ms and ``'0 days 00:01:39.019000'`` exactly 99.019 s.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DEC = "decimal(30,9)"

# Plain seconds such as '97.284'.
SECONDS_RE = r"^[+]?([0-9]+[.]?[0-9]*|[.][0-9]+)$"
# Minutes and seconds with one colon, such as '1:37.284'.
MIN_SEC_RE = r"^([0-9]+):([0-9]+[.]?[0-9]*)$"
# Timedelta text such as '0 days 00:01:39.019000' or '-1 days +23:58:20'.
TIMEDELTA_RE = r"^(-?[0-9]+) days? [+-]?([0-9]+):([0-9]{1,2}):([0-9]{1,2}([.][0-9]*)?)$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip(col: Column | str) -> Column:
    """Remove leading and trailing white space, tabs and newlines included."""
    return F.regexp_replace(_c(col), r"^\s+|\s+$", "")


def blank_to_null(col: Column | str) -> Column:
    """Strip a text value and turn an empty result into null."""
    s = strip(col)
    return F.when(s != "", s)


def clock_seconds_decimal(col: Column | str) -> Column:
    """Seconds as a decimal from ``'97.284'`` or ``'1:37.284'`` text, else null.

    Surrounding white space is ignored. Any other shape, including
    ``'H:MM:SS.fff'``, ``'nan'`` and the empty string, gives null.
    """
    t = strip(col)
    plain = F.when(t.rlike(SECONDS_RE), t.try_cast(_DEC))
    minutes = F.regexp_extract(t, MIN_SEC_RE, 1).try_cast(_DEC)
    seconds = F.regexp_extract(t, MIN_SEC_RE, 2).try_cast(_DEC)
    clock = F.when(t.rlike(MIN_SEC_RE), minutes * 60 + seconds)
    return F.coalesce(plain, clock)


def lap_time_ms(col: Column | str) -> Column:
    """Lap-time text to integer milliseconds, rounded half up; null if unparseable."""
    return F.round(clock_seconds_decimal(col) * 1000, 0).cast("bigint")


def clock_seconds(col: Column | str) -> Column:
    """Lap or stop duration text to seconds as a double (see ``clock_seconds_decimal``)."""
    return clock_seconds_decimal(col).cast("double")


def timedelta_seconds(col: Column | str) -> Column:
    """Timedelta text to seconds; only the day count carries a sign.

    ``'-1 days +23:58:20'`` is -100.0 and ``'0 days 00:01:39.019000'`` 99.019.
    Empty or non-matching text gives null.
    """
    t = _c(col)

    def part(i: int) -> Column:
        return F.regexp_extract(t, TIMEDELTA_RE, i).try_cast(_DEC)

    total = part(1) * 86400 + part(2) * 3600 + part(3) * 60 + part(4)
    return F.when(t.rlike(TIMEDELTA_RE), total).cast("double")


def is_timedelta_text(col: Column | str) -> Column:
    """True where a value has the timedelta text shape."""
    return _c(col).rlike(TIMEDELTA_RE)


def rain_flag(col: Column | str) -> Column:
    """True when a rainfall text reads true, 1 or 1.0 (any case, outer spaces ignored)."""
    return F.coalesce(F.lower(strip(_c(col).cast("string"))).isin("true", "1", "1.0"),
                      F.lit(False))


def race_key(season: Column | str, round_: Column | str) -> Column:
    """Text race key ``'<season>_<round>'``, e.g. ``'2024_1'``."""
    return F.concat_ws("_", _c(season).cast("string"), _c(round_).cast("string"))


def parse_race_key(key: Column | str) -> tuple[Column, Column]:
    """(season, round) from a race key; both null unless it is two digit-only parts."""
    parts = F.split(_c(key), "_")
    ok = (F.size(parts) == 2) & parts[0].rlike(r"^[0-9]+$") & parts[1].rlike(r"^[0-9]+$")
    return (F.when(ok, parts[0].try_cast("int")), F.when(ok, parts[1].try_cast("int")))


def dict_text_entry(col: Column | str, key: str) -> Column:
    """Value of a single-quoted entry in Python-dict text, e.g. ``'code': 'ABC'``.

    Null when the text is null, the entry is absent or reads ``None``.
    """
    pattern = r"'" + key + r"'\s*:\s*'([^']*)'"
    t = _c(col)
    return F.when(t.rlike(pattern), F.regexp_extract(t, pattern, 1))


def date_or_null(col: Column | str) -> Column:
    """An ISO ``YYYY-MM-DD`` text (outer spaces ignored) as a date, else null."""
    t = strip(col)
    return F.when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
                  F.try_to_timestamp(t, F.lit("yyyy-MM-dd")).cast("date"))
