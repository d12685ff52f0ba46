"""Parsing of the clock texts found in sales lines and log lines.

All parsers are regular-expression validated and built from ``try_*``
functions, so a malformed text yields null instead of failing the job under
ANSI mode.  Results are instants independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]
WEEKDAYS = ["Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat"]

# Store clock zone abbreviations and their UTC offsets in hours.
ZONE_OFFSET_HOURS = {
    "EST": -5,
    "EDT": -4,
    "CST": -6,
    "CDT": -5,
    "MST": -7,
    "MDT": -6,
    "PST": -8,
    "PDT": -7,
    "AKST": -9,
    "AKDT": -8,
    "HST": -10,
    "UTC": 0,
}

# 'EEE MMM dd HH:mm:ss zzz yyyy', the clock text of the sales lines.
STORE_CLOCK_PATTERN = (
    r"^(" + "|".join(WEEKDAYS) + r") (" + "|".join(MONTHS) + r") ([0-9]{2}) ([01][0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9]) ("
    + "|".join(ZONE_OFFSET_HOURS) + r") ([0-9]{4})\z"
)


def month_number(name: Column) -> Column:
    """1-based month number of a three-letter English month name, null if unknown."""
    idx = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), name)
    return F.when(idx > 0, idx.cast("int"))


def _zone_offset(zone: Column) -> Column:
    m = F.create_map(*[x for k, v in ZONE_OFFSET_HOURS.items() for x in (F.lit(k), F.lit(v))])
    return F.element_at(m, zone)


def _days_from_civil(y: Column, m: Column, d: Column) -> Column:
    """Days since 1970-01-01 of a proleptic Gregorian date (integer arithmetic only)."""
    yy = y - F.when(m <= 2, 1).otherwise(0)
    era = F.floor(yy / 400)
    yoe = yy - era * 400
    mp = F.when(m > 2, m - 3).otherwise(m + 9)
    doy = F.floor((mp * 153 + 2) / 5) + d - 1
    doe = yoe * 365 + F.floor(yoe / 4) - F.floor(yoe / 100) + doy
    return era * 146097 + doe - 719468


def _days_in_month(y: Column, m: Column) -> Column:
    leap = ((y % 4 == 0) & (y % 100 != 0)) | (y % 400 == 0)
    return (
        F.when(m == 2, F.when(leap, 29).otherwise(28))
        .when(m.isin(4, 6, 9, 11), 30)
        .otherwise(31)
    )


def with_utc_instant(df: DataFrame, out: str, year, month, day, hour, minute, second,
                     valid: Column | None = None) -> DataFrame:
    """Add column ``out``: the instant of a UTC wall-clock time, or null.

    Null unless month is 1-12, the day exists in that month, hour < 24 and
    minute and second < 60 (and ``valid`` holds, when given).  The fields are
    first materialized as integer columns so that each text piece is
    converted once; the instant is then integer arithmetic on them.
    """
    t = f"_{out}_t"
    df = df.withColumn(t, F.struct(
        year.try_cast("int").alias("y"), month.try_cast("int").alias("m"), day.try_cast("int").alias("d"),
        hour.try_cast("int").alias("h"), minute.try_cast("int").alias("mi"), second.try_cast("int").alias("s"),
    ))
    y, mo, d = F.col(f"{t}.y"), F.col(f"{t}.m"), F.col(f"{t}.d")
    h, mi, sec = F.col(f"{t}.h"), F.col(f"{t}.mi"), F.col(f"{t}.s")
    ok = (
        mo.between(1, 12) & (d >= 1) & (d <= _days_in_month(y, mo))
        & h.between(0, 23) & mi.between(0, 59) & sec.between(0, 59)
    )
    if valid is not None:
        ok = valid & ok
    secs = _days_from_civil(y, mo, d) * 86400 + h * 3600 + mi * 60 + sec
    return df.withColumn(out, F.when(ok, F.timestamp_seconds(secs))).drop(t)


def with_store_clock(df: DataFrame, text_col: str, out: str) -> DataFrame:
    """Add ``out``: the instant of a 'EEE MMM dd HH:mm:ss zzz yyyy' text with a known zone, or null.

    One validating regular expression, then fixed-position fields of the
    space-split text.
    """
    text = F.col(text_col)
    p = f"_{out}_p"
    df = df.withColumn(p, F.when(text.rlike(STORE_CLOCK_PATTERN), F.split(text, " ")))
    hms = F.get(F.col(p), 3)
    df = with_utc_instant(
        df, f"_{out}_w", F.get(F.col(p), 5), month_number(F.get(F.col(p), 1)), F.get(F.col(p), 2),
        F.substring(hms, 1, 2), F.substring(hms, 4, 2), F.substring(hms, 7, 2),
    )
    shift = _zone_offset(F.get(F.col(p), 4)).cast("bigint") * 3600
    return df.withColumn(out, F.timestamp_seconds(F.unix_seconds(F.col(f"_{out}_w")) - shift)).drop(p, f"_{out}_w")


def epoch_millis(ts: Column) -> Column:
    """Milliseconds since the epoch of an instant (floor)."""
    return F.floor(F.unix_micros(ts) / 1000).cast("bigint")


def millis_between(later: Column, earlier: Column) -> Column:
    """Whole milliseconds from ``earlier`` to ``later`` (floor of the microsecond difference)."""
    return F.floor((F.unix_micros(later) - F.unix_micros(earlier)) / 1000).cast("bigint")
