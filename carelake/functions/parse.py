"""Column expressions for parsing raw text, pseudonymizing and rounding.

Everything here is a built-in Spark expression, so it stays inside whole-stage code generation.
Raw extracts are dirty; every parser returns NULL instead of raising under ANSI mode.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Money and stay lengths are summed as decimals so totals do not depend on row order and
# rounding half up is exact.
MONEY = "decimal(38,6)"


DAY = r"\A\d{4}-\d{2}-\d{2}\z"
INSTANT = r"\A\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}([.]\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)?\z"


def utc_timestamp(at: dt.datetime | dt.date | str | Column) -> Column:
    """A moment as a timestamp; without a zone it is UTC, whatever zone the host is in."""
    if isinstance(at, Column):
        return at.cast("timestamp")
    if isinstance(at, dt.datetime):
        at = at if at.tzinfo else at.replace(tzinfo=dt.timezone.utc)
    elif isinstance(at, dt.date):
        at = dt.datetime.combine(at, dt.time(), dt.timezone.utc)
    return F.lit(at if isinstance(at, str) else at.isoformat(sep=" ")).cast("timestamp")


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_instant(c: str | Column) -> Column:
    """ISO-8601 instant text (``2019-02-03T10:22:00Z``) to a timestamp; NULL when invalid.

    The pattern comes first because a cast also takes a time alone and gives it today's date.
    """
    return F.when(col(c).rlike(INSTANT), col(c).try_cast("timestamp"))


def parse_date(c: str | Column) -> Column:
    """``yyyy-MM-dd`` text to a date; impossible dates such as ``1984-13-40`` give NULL."""
    return F.when(col(c).rlike(DAY), col(c).try_cast("date"))


def parse_double(c: str | Column) -> Column:
    """Plain numeric text to a double; ``N/A``, ``1,204.10``, ``$88.00`` and empty give NULL."""
    return col(c).try_cast("double")


def title_words(c: str | Column) -> Column:
    """Upper-case the first letter of each space-separated word and lower-case the rest."""
    return F.initcap(col(c))


def name_hash(*names: str | Column, salt: str | None = None) -> Column:
    """Lower-case hex SHA-256 of the salt and the names joined by a space, NULL parts skipped.

    This pseudonymizes (the hash is stable, so records still link); it does not anonymize.
    """
    text = F.concat_ws(" ", *[col(name) for name in names])
    if salt:
        text = F.concat(F.lit(salt), text)
    return F.sha2(text, 256)


def tracked_hash(*cols: str | Column) -> Column:
    """Row hash of tracked columns joined by ``||`` with NULL parts skipped (kept for lineage)."""
    return F.sha2(F.concat_ws("||", *[col(c) for c in cols]), 256)


def money(c: str | Column) -> Column:
    return col(c).try_cast(MONEY)


def round_half_up(c: str | Column, places: int) -> Column:
    """Round a decimal expression half up and return a double."""
    return F.round(col(c), places).cast("double")


def money_sum(c: str | Column, places: int = 2) -> Column:
    """Exact decimal sum rounded half up; NULL when every value is NULL."""
    return round_half_up(F.sum(money(c)), places)


def money_avg(c: str | Column, places: int = 2) -> Column:
    """Exact decimal mean of the non-NULL values rounded half up; NULL when none."""
    return round_half_up(F.avg(money(c)), places)


def ratio_half_up(num: str | Column, den: str | Column, places: int = 4) -> Column:
    """``num / den`` for counts, rounded half up exactly; NULL when ``den`` is 0 or NULL."""
    n = col(num).cast("decimal(20,0)")
    d = col(den).cast("decimal(20,0)")
    return F.round(F.try_divide(n, d), places).cast("double")


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """Unrounded double ratio; NULL when the divisor is NULL or zero."""
    return F.try_divide(col(num).cast("double"), F.nullif(col(den).cast("double"), F.lit(0.0)))


def nonzero(c: str | Column) -> Column:
    """A count as a dashboard shows it: NULL (blank) instead of 0."""
    return F.nullif(col(c), F.lit(0))


def year_month(ts: str | Column) -> Column:
    """``yyyy-MM`` label of a timestamp in the session time zone (UTC for the lake)."""
    return F.date_format(col(ts), "yyyy-MM")


def date_key(ts: str | Column) -> Column:
    """Integer ``yyyyMMdd`` key of a timestamp's date."""
    d = F.to_date(col(ts))
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")
