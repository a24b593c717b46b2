"""Column expressions shared by the reports.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and push down to Parquet where a bare column meets a literal.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_or(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_false(c: str | Column) -> Column:
    """SQL ``IS FALSE``: true only for a stored false, so NULL fails."""
    return col_or(c).eqNullSafe(F.lit(False))


def all_false(cols: Iterable[str | Column]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & is_false(c)
    return cond


def date_lit(day: dt.date) -> Column:
    return F.lit(day.isoformat()).cast("date")


def ts_lit(when: dt.datetime) -> Column:
    """A zone-less timestamp literal, independent of the session time zone."""
    return F.lit(when.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def in_date_range(c: str | Column, start: dt.date, end: dt.date) -> Column:
    """Inclusive range on a bare date column, so Parquet can prune row groups."""
    c = col_or(c)
    return (c >= date_lit(start)) & (c <= date_lit(end))


def zip_key(c: str | Column, trim: bool = False) -> Column:
    """Five-character ZIP key: left-pad with '0', or cut to five characters.

    Only the market map is trimmed of blanks; order and store ZIPs are padded as
    stored, so a leading blank keeps them from matching.
    """
    c = col_or(c)
    if trim:
        c = F.trim(c)
    return F.lpad(c, 5, "0")


def day_of_week(c: str | Column) -> Column:
    """0 for Sunday through 6 for Saturday."""
    return F.dayofweek(col_or(c)) - 1


def yoy_flag(fiscal_year: str | Column, current_year: int) -> Column:
    return F.when(col_or(fiscal_year) == current_year, "current").otherwise("yoy")


def date_label(day: str | Column, fiscal_year: str | Column, current_year: int, shift_days: int) -> Column:
    """ISO label that moves other years ``shift_days`` forward onto the same weekday."""
    day = col_or(day)
    shifted = F.when(col_or(fiscal_year) == current_year, day).otherwise(F.date_add(day, shift_days))
    return F.date_format(shifted, "yyyy-MM-dd")


def line_revenue(gross: str = "gross_sales_usd", discounts: str = "total_discounts_usd",
                 duties: str = "line_item_duties_usd") -> Column:
    """Gross less discounts and duties; NULL when any part is NULL."""
    return F.col(gross) - F.col(discounts) - F.col(duties)


def usd(amount: str | Column, rate: str | Column) -> Column:
    """Shop-currency amount in USD: a missing amount counts 0, a missing rate 1."""
    return F.coalesce(col_or(amount), F.lit(0)) * F.coalesce(col_or(rate), F.lit(1))


def half_up_div(num: str | Column, den: str | Column, places: int) -> Column:
    """``num / den`` rounded half away from zero to ``places``, exactly.

    ``num`` must be a whole number of units of ``10**-places`` after scaling, as
    with money in cents divided by a count.  Integer arithmetic avoids the double
    rounding a decimal quotient would add.  NULL when ``den`` is 0 or NULL.
    """
    scale = F.lit(10**places).cast("decimal(38,0)")
    n = (col_or(num).cast("decimal(38,10)") * scale).cast("decimal(38,0)")
    d = col_or(den).cast("decimal(38,0)")
    two_d = d * 2
    mag = (F.abs(n) * 2 + d).cast("decimal(38,0)")
    # Exact floor division of whole numbers: the remainder is taken off first.
    q = ((mag - F.pmod(mag, two_d)) / two_d).cast("decimal(38,0)")
    whole = F.when(n < 0, -q).otherwise(q)
    result = whole.cast("decimal(38,0)") / scale
    return F.when(d.isNull() | (d == 0), F.lit(None)).otherwise(result)


def round_half_up(c: str | Column, places: int) -> Column:
    """Spark's ``round`` rounds decimals half away from zero."""
    return F.round(col_or(c), places)


def contains_any(text: str | Column, needles: Sequence[str]) -> Column:
    """Case-insensitive plain substring test against any needle; NULL text fails."""
    low = F.lower(col_or(text))
    cond = F.lit(False)
    for needle in needles:
        cond = cond | F.coalesce(low.contains(needle.lower()), F.lit(False))
    return cond


def first_contained(text: str | Column, needles: Sequence[str]) -> Column:
    """The first needle, in list order, that the lower-cased text contains."""
    low = F.lower(col_or(text))
    out = None
    for needle in needles:
        hit = low.contains(needle.lower())
        out = F.when(hit, F.lit(needle)) if out is None else out.when(hit, F.lit(needle))
    return out


def local_midnight(ts_utc: str | Column, tz: str) -> Column:
    """Midnight of the local calendar date of a UTC instant, as ``timestamp_ntz``."""
    local = F.convert_timezone(F.lit("UTC"), F.lit(tz), col_or(ts_utc))
    return F.to_date(local).cast("timestamp_ntz")


def fiscal_week(day: str | Column) -> Column:
    """Week of the calendar year: (day of year - 1) div 7 + 1."""
    return (F.floor((F.dayofyear(col_or(day)) - 1) / 7) + 1).cast("int")


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """Double ratio, NULL on a zero or NULL denominator."""
    return F.try_divide(col_or(num).cast("double"), col_or(den).cast("double"))
