"""Day-first match dates as season files write them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# d/m/yyyy or d/m/yy, one or two digits for day and month.
DAY_FIRST_PATTERN = r"^(\d{1,2})/(\d{1,2})/(\d{4}|\d{2})$"


def trimmed(col: Column) -> Column:
    """Strip surrounding white space, Unicode white space included."""
    return F.regexp_replace(col, r"(?U)^\s+|\s+$", "")


def parse_trimmed_day_first(text: Column) -> Column:
    """Parse already-trimmed text as a day-first date; null unless it names a real day."""
    parts = F.split(text, "/")
    year = parts[2].cast("int")
    year = F.when(F.length(parts[2]) == 2, year + 2000).otherwise(year)
    stamp = F.try_make_timestamp_ntz(year, parts[1].cast("int"), parts[0].cast("int"), F.lit(0), F.lit(0), F.lit(0))
    return F.when(text.rlike(DAY_FIRST_PATTERN), stamp.cast("date"))


def parse_day_first(col: Column) -> Column:
    """Parse a raw date as day-first; two-digit years are 20yy.

    Returns null for null, empty and malformed text alike; use
    :func:`date_status` to tell those apart.  Impossible days such as 31/02
    are malformed, not rolled over.
    """
    return parse_trimmed_day_first(trimmed(col))


def status_of(raw: Column, text: Column, parsed: Column) -> Column:
    """'empty', 'ok' or 'malformed' from the raw value, its trimmed text and its parsed date."""
    return (
        F.when(raw.isNull() | (text == ""), F.lit("empty"))
        .when(parsed.isNotNull(), F.lit("ok"))
        .otherwise(F.lit("malformed"))
    )


def date_status(col: Column) -> Column:
    """'empty' for null or blank text, 'ok' for a real day-first date, else 'malformed'."""
    return status_of(col, trimmed(col), parse_day_first(col))


def season_start_year(match_date: Column, start_month: int = 8) -> Column:
    """Year in which the season holding ``match_date`` started (seasons start on 1 August)."""
    return (F.year(match_date) - F.when(F.month(match_date) < start_month, 1).otherwise(0)).cast("int")
