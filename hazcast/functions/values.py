"""Column expressions for cleaning and typing raw values.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; none of them calls Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Rain value the grid files write for "no data".
RAIN_FILL_VALUE = -999.0

# A text number: optional sign, digits, optional decimal point and digits.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"

# A fix time: date, a space or 'T', then time of day to the second (00-59).
FIX_TIME = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})[ T]([0-9]{2}):([0-9]{2}):([0-5][0-9])$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes null, so that sums, means and comparisons skip it."""
    c = _col(c)
    return F.nanvl(c, F.lit(None).cast("double"))


def missing_rain(c: Column | str, fill_value: float = RAIN_FILL_VALUE) -> Column:
    """Grid rain with null, NaN and the fill value all made null."""
    c = nan_to_null(c)
    return F.when(c == F.lit(fill_value), F.lit(None).cast("double")).otherwise(c)


def is_missing_rain(c: Column | str, fill_value: float = RAIN_FILL_VALUE) -> Column:
    return missing_rain(c, fill_value).isNull()


def parse_number_lenient(c: Column | str) -> Column:
    """Text to double; anything but a plain decimal becomes null.

    ``try_cast`` alone would accept ``1d``, ``NaN`` or ``Infinity``; the
    pattern guard rejects them.
    """
    t = F.trim(_col(c))
    return F.when(t.rlike(PLAIN_DECIMAL), t.cast("double"))


def parse_time_lenient(c: Column | str) -> Column:
    """Text ``yyyy-MM-dd HH:mm:ss`` (or with ``T``) to a zone-less timestamp.

    Malformed text and impossible dates (30 February) become null.
    """
    t = F.trim(_col(c))
    parts = [F.regexp_extract(t, FIX_TIME, i).cast("int") for i in range(1, 7)]
    ts = F.try_make_timestamp_ntz(*parts[:5], parts[5].cast("decimal(16,6)"))
    return F.when(t.rlike(FIX_TIME), ts)


def parse_time_strict(c: Column | str, what: str = "time") -> Column:
    """As :func:`parse_time_lenient`, but bad non-null text fails the job."""
    raw = _col(c)
    parsed = parse_time_lenient(raw)
    return F.when(raw.isNotNull() & parsed.isNull(),
                  F.raise_error(F.concat(F.lit(f"unparseable {what}: "), raw))
                  ).otherwise(parsed)


def parse_date_strict(c: Column | str) -> Column:
    """Text ``yyyy-MM-dd`` to a date; anything else fails the job, missing text included."""
    raw = _col(c)
    return parse_time_strict(F.concat(F.coalesce(raw, F.lit("missing date")), F.lit(" 00:00:00")), "date").cast("date")


def as_flag(cond: Column) -> Column:
    """Boolean to 0/1; null counts as false."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def decide(prob: Column | str, threshold: float = 0.5) -> Column:
    """Class 1 when the probability is at or above the threshold; null gives 0."""
    return as_flag(_col(prob) >= F.lit(threshold))


def above(prob: Column | str, threshold: float = 0.7) -> Column:
    """Strictly above the threshold; null is never above."""
    return F.coalesce(_col(prob) > F.lit(threshold), F.lit(False))


def season_features(date_col: Column | str) -> tuple[Column, Column]:
    """Day of year (1-366) and month (1-12)."""
    d = _col(date_col)
    return F.dayofyear(d), F.month(d)


def month_start(date_col: Column | str) -> Column:
    return F.trunc(_col(date_col), "month")


def day_of(ts_col: Column | str) -> Column:
    """Drop the time of day."""
    return F.to_date(_col(ts_col))


def in_box(lat: Column, lon: Column, prefix: str = "") -> Column:
    """Inclusive box test against ``lat_min``..``lon_max`` columns."""
    return ((lat >= F.col(prefix + "lat_min")) & (lat <= F.col(prefix + "lat_max"))
            & (lon >= F.col(prefix + "lon_min")) & (lon <= F.col(prefix + "lon_max")))
