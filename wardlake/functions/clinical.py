"""Clinical constants and column expressions shared across jobs."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    coalesce,
    concat,
    least,
    lit,
    octet_length,
    regexp_extract,
    substring,
    substring_index,
    when,
    year,
)

# FHIR administrative gender codes.
GENDERS = ("male", "female", "other", "unknown")

# Default as-of date for calculating ages and capping open-ended prescriptions.
REPORT_DATE = date(2026, 1, 1)


def load_date(path: Column | str = "file_source") -> Column:
    """The date in a path like ``landing/2026-01-09/bundle.json``: its folder's name, or else the first one in it."""
    parent_dir = substring_index(substring_index(path, "/", -2), "/", 1)
    # Extracting the directory name is several times faster than the regex, which is only a fallback for other layouts.
    dir_date = when(
        octet_length(parent_dir) == len("YYYY-MM-DD"), parent_dir.try_cast("date")
    )
    return coalesce(
        dir_date, regexp_extract(path, r"\d{4}-\d\d-\d\d", 0).try_cast("date")
    )


def linked_id(link: Column) -> Column:
    """Extract the ID after the first ``urn:uuid:`` in a FHIR reference. Other formats yield an empty string."""
    return regexp_extract(link, "(?s)urn:uuid:(.*)", 1)


def age_in_years(
    birth_date: Column, death_date: Column, as_of: date | Column = REPORT_DATE
) -> Column:
    """Return the age in completed years at ``as_of`` or at death, whichever is earlier, or null if before birth.

    A 29 February birthday is treated as 28 February in non-leap years.
    """
    end_date = least(death_date, lit(as_of))
    years = year(end_date) - year(birth_date)
    return when(
        birth_date <= end_date,
        years - (add_months(birth_date, years * 12) > end_date).cast("int"),
    )


def age_group(age: Column) -> Column:
    """Return the ten-year age band, such as ``40-49``."""
    decade = age - age % 10
    return concat(decade.cast("string"), lit("-"), (decade + 9).cast("string"))


def code_category(code: Column | str) -> Column:
    """Return the diagnosis category or drug class of a code, such as ``DX-C`` for ``DX-C01.3``."""
    return substring(code, 1, 4)
