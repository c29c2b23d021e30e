"""Date rules: strict ``yyyyMMdd`` parsing, birth-date reordering, ages."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


#: Eight digits that form a real date; the second line is for leap days.
_REAL_DATE = (
    r"^(?!0000)(?:[0-9]{4}(?:(?:0[13578]|1[02])(?:0[1-9]|[12][0-9]|3[01])|(?:0[469]|11)(?:0[1-9]|[12][0-9]|30)|02(?:0[1-9]|1[0-9]|2[0-8]))"
    r"|(?:[0-9]{2}(?:0[48]|[2468][048]|[13579][26])|(?:[02468][048]|[13579][26])00)0229)\z"
)


def is_yyyymmdd(c: str | Column) -> Column:
    """True when the text is exactly eight ASCII digits forming a real date; NULL for NULL."""
    return _col(c).rlike(_REAL_DATE)


def parse_yyyymmdd(c: str | Column) -> Column:
    """A date when the text is exactly eight ASCII digits forming a real date, else NULL.

    One pattern decides before ``make_date`` builds the value, so invalid input never
    raises, no date formatter runs per row and the generated code stays short.
    """
    c = _col(c)
    parts = [F.substring(c, start, n).try_cast("int") for start, n in ((1, 4), (5, 2), (7, 2))]
    return F.when(is_yyyymmdd(c), F.make_date(*parts))


def dob_as_yyyymmdd(c: str | Column) -> Column:
    """Rearrange a ``ddMMyyyy`` text by position (characters 5-8, 3-4, 1-2).

    Anything after the eighth character is ignored, as the feed's birth dates
    sometimes carry junk there.
    """
    c = _col(c)
    return F.concat(F.substring(c, 5, 4), F.substring(c, 3, 2), F.substring(c, 1, 2))


def as_of_date(as_of) -> Column:
    """A literal date column from a ``date`` or an ISO text."""
    if isinstance(as_of, str):
        as_of = _dt.date.fromisoformat(as_of)
    return F.lit(as_of).cast("date")


def days_since(c: str | Column, as_of) -> Column:
    """Days from the date to ``as_of`` (negative for later dates); NULL for NULL."""
    return F.datediff(as_of_date(as_of), _col(c))


def age_years(dob: str | Column, as_of) -> Column:
    """floor(days lived / 365): leap days ignored, future births negative."""
    return F.floor(F.datediff(as_of_date(as_of), _col(dob)) / F.lit(365)).cast("int")


def utc_date(ts: str | Column, spark: SparkSession | None = None) -> Column:
    """Calendar date of a timestamp read in UTC, whatever the session time zone."""
    spark = spark or SparkSession.getActiveSession()
    tz = spark.conf.get("spark.sql.session.timeZone") if spark else "UTC"
    return F.to_date(F.to_utc_timestamp(_col(ts), tz))
