"""Date expressions. None of them depends on the session time zone or fails on an invalid date."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_format,
    dayofmonth,
    expr,
    floor,
    make_date,
    pmod,
    rtrim,
    to_date,
    upper,
    when,
)

from martwright.functions import ColumnOrName, as_column

# By default, fiscal year N runs from July of N - 1 to June of N.
FISCAL_YEAR_FIRST_MONTH = 7

# mmdd values with a day up to 31 that are invalid in every year.
_INVALID_MONTH_DAYS = (230, 231, 431, 631, 931, 1131)


def is_valid_day_sql(key: str) -> str:
    """Return a SQL predicate that checks whether a positive yyyymmdd key is a valid date.

    Plain arithmetic is far cheaper than parsing, and cheaper than joining a calendar table.
    """
    month_day = f"{key} % 10000"
    day = f"{key} % 100"
    year = f"({key} div 10000)"
    is_leap_year = f"{year} % IF({year} % 100 = 0, 400, 4) = 0"
    return (
        f"({month_day} >= 101 AND {month_day} <= 1231 AND {day} >= 1 AND {day} <= 31 "
        f"AND {month_day} NOT IN {_INVALID_MONTH_DAYS} AND ({month_day} <> 229 OR {is_leap_year}))"
    )


class DateKey:
    """Calendar attributes of an integer column in yyyymmdd format.

    Date parts are extracted from the key's digits and are only meaningful where ``is_real`` is true.
    A fiscal year starts in ``first_month`` and is named after the calendar year in which it ends.
    """

    def __init__(self, column: str, first_month: int = FISCAL_YEAR_FIRST_MONTH) -> None:
        if first_month not in range(1, 13):
            raise ValueError("a fiscal year must start in a month from 1 to 12")
        # Month in which dates roll over to the next fiscal year; 13 means no rollover.
        self._turn = first_month if first_month > 1 else 13
        self._key = f"`{column}`"
        self._year = f"int({self._key} div 10000)"
        self._month = f"int({self._key} div 100 % 100)"
        self._day = f"int({self._key} % 100)"

    @property
    def year(self) -> Column:
        return expr(self._year)

    @property
    def month(self) -> Column:
        return expr(self._month)

    @property
    def day(self) -> Column:
        return expr(self._day)

    @property
    def year_month(self) -> Column:
        return expr(f"int({self._key} div 100)")

    @property
    def fiscal_year(self) -> Column:
        return expr(f"{self._year} + int({self._month} >= {self._turn})")

    @property
    def has_eight_digits(self) -> Column:
        return expr(f"{self._key} >= 10000000 AND {self._key} <= 99999999")

    @property
    def is_real(self) -> Column:
        return self.has_eight_digits & expr(is_valid_day_sql(self._key))

    @property
    def date(self) -> Column:
        """The key as a date, or null if it is invalid."""
        return when(self.is_real, make_date(self.year, self.month, self.day))

    def in_fiscal_year(self, fiscal_year: int | str) -> Column:
        """Return a range predicate on the raw key, which allows Parquet predicate pushdown."""
        end = int(fiscal_year) * 10000 + self._turn * 100
        return expr(f"{self._key} >= {end - 10000} AND {self._key} < {end}")


def as_date(day: date | str) -> date:
    """Convert a parameter given as a date or an ISO string to a date."""
    return date.fromisoformat(day) if isinstance(day, str) else day


def age_in_years(birth_date: ColumnOrName, as_of: date | str) -> Column:
    """Return the age in completed years on ``as_of``.

    In non-leap years, a 29 February birthday falls on 1 March.
    """
    as_of = as_date(as_of)
    birth_month_day = F.month(birth_date) * 100 + dayofmonth(birth_date)
    is_before_birthday = birth_month_day > as_of.month * 100 + as_of.day
    return as_of.year - F.year(birth_date) - is_before_birthday.cast("int")


def year_month(date_col: ColumnOrName) -> Column:
    """Return the year and month of a date or timestamp as a yyyymm integer."""
    return F.year(date_col) * 100 + F.month(date_col)


def month_ordinal(yyyymm: ColumnOrName) -> Column:
    """Convert yyyymm to months since year 0, so that consecutive months are consecutive integers."""
    yyyymm = as_column(yyyymm)
    return floor(yyyymm / 100).cast("int") * 12 + pmod(yyyymm, 100) - 1


def ordinal_to_year_month(ordinal: ColumnOrName) -> Column:
    """Convert a ``month_ordinal`` value back to yyyymm."""
    ordinal = as_column(ordinal)
    return floor(ordinal / 12).cast("int") * 100 + pmod(ordinal, 12) + 1


def parse_iso_date(text: ColumnOrName) -> Column:
    """Parse a strict yyyy-mm-dd date, ignoring trailing spaces. Return null for invalid input."""
    is_iso_format = as_column(text).rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} *\z")
    return when(is_iso_format, rtrim(text).try_cast("date"))


def format_card_date(date_col: ColumnOrName) -> Column:
    """Format a date as uppercase dd-MMM-yyyy, e.g. 05-FEB-2018."""
    return upper(date_format(to_date(date_col), "dd-MMM-yyyy"))


def format_day_first_date(date_col: ColumnOrName) -> Column:
    """Format a date as dd-MM-yyyy, e.g. 05-02-2018."""
    return date_format(to_date(date_col), "dd-MM-yyyy")
