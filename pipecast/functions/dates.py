"""Date expressions of the planning model."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month names in calendar order; the seasonality sheet must spell them exactly so.
MONTH_NAMES = (
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
)


def _month_numbers() -> Column:
    """Map from month name to its two-digit number."""
    return F.create_map(
        *[x for i, name in enumerate(MONTH_NAMES, start=1) for x in (F.lit(name), F.lit(f"{i:02d}"))]
    )


def derive_close_date(created: Column, age: Column) -> Column:
    """Close date: creation date plus ``age`` days; NULL if either is NULL."""
    return F.date_add(created, age.cast("int"))


def months_to_close(created: Column, closed: Column) -> Column:
    """Calendar-month boundaries crossed from ``created`` to ``closed``.

    31 January to 1 February is 1 and 1 to 31 January is 0; negative when ``closed``
    lies in an earlier month. Spark's ``months_between`` measures elapsed fractions of
    months instead, so it is not used.
    """
    return (
        (F.year(closed) - F.year(created)) * 12 + F.month(closed) - F.month(created)
    ).cast("int")


def cohort_month(created: Column) -> Column:
    """Month number 1..12 of the creation date."""
    return F.month(created).cast("int")


def cohort_year(created: Column) -> Column:
    """Calendar year of the creation date."""
    return F.year(created).cast("int")


def month_name_to_date_string(year: Column, month_name: Column) -> Column:
    """'YYYY-MM-01' from a year and an exact English month name, else NULL.

    Only the title-case names in ``MONTH_NAMES`` match: 'march', 'Sept' or 'June '
    give NULL, as does a NULL year.
    """
    number = F.try_element_at(_month_numbers(), month_name)
    return F.concat(year.cast("string"), F.lit("-"), number, F.lit("-01"))


def cast_to_date(value: Column) -> Column:
    """An ISO 'YYYY-MM-DD' string (or a timestamp) as a calendar date."""
    return value.cast("date")


def shift_month_back(month: Column, months: int | Column) -> Column:
    """The date ``months`` calendar months earlier; first days stay first days."""
    offset = F.lit(-months) if isinstance(months, int) else -months
    return F.add_months(month, offset)


def month_start(value: Column) -> Column:
    """First day of the value's calendar month."""
    return F.trunc(value, "month")
