"""Parsing of landed date text and the weekly calendar."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from mixcast.schema import CALENDAR_START

# Date layouts accepted on landing: ISO first, then the two regional forms.
DATE_LAYOUTS: tuple[tuple[str, str], ...] = (
    (r"^\d{4}-\d{2}-\d{2}$", "yyyy-MM-dd"),
    (r"^\d{4}/\d{2}/\d{2}$", "yyyy/MM/dd"),
    (r"^\d{2}\.\d{2}\.\d{4}$", "dd.MM.yyyy"),
)


def parse_iso_date(text: Column) -> Column:
    """A valid calendar date written exactly as yyyy-MM-dd, else NULL."""
    pattern, layout = DATE_LAYOUTS[0]
    return F.when(text.rlike(pattern), F.try_to_date(text, layout))


def parse_landed_date(text: Column) -> Column:
    """Date from any accepted layout; other text (``n/a``, junk) gives NULL."""
    return F.coalesce(
        *(F.when(text.rlike(p), F.try_to_date(text, fmt)) for p, fmt in DATE_LAYOUTS)
    )


def week_monday(week: Column) -> Column:
    """The Monday of running week ``week`` (1-based) of the panel calendar."""
    return F.date_add(F.lit(CALENDAR_START), (week - 1) * 7)


def normalise_code(code: Column) -> Column:
    """Market codes compare trimmed and upper-cased."""
    return F.upper(F.trim(code))
