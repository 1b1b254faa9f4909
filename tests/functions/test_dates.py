from datetime import date, datetime

import pytest

from martwright.functions import dates
from martwright.functions.sql import register_sql_functions
from tests.support import evaluate

DATE_KEY = dates.DateKey("v")


def parse_date_key(key):
    try:
        return (
            date(key // 10000, key // 100 % 100, key % 100)
            if key >= 10_000_000
            else None
        )
    except ValueError:
        return None


def test_date_key_parsing_matches_reference(spark):
    years = (-2008, 0, 999, 1000, 1582, 1900, 2000, 2007, 2008, 9999, 12008)
    keys = [
        year * 10000 + month * 100 + day
        for year in years
        for month in range(14)
        for day in range(33)
    ]
    assert evaluate(spark, "v int", keys, DATE_KEY.date) == [
        parse_date_key(key) for key in keys
    ]


def test_fiscal_year_starts_in_july(spark):
    keys = [20070630, 20070701, 20080630, 20080701]
    assert evaluate(spark, "v int", keys, DATE_KEY.fiscal_year) == [
        2007,
        2008,
        2008,
        2009,
    ]
    assert evaluate(spark, "v int", keys, DATE_KEY.in_fiscal_year("2008")) == [
        False,
        True,
        True,
        False,
    ]


@pytest.mark.parametrize(
    ("born", "as_of", "age"),
    [
        (date(2000, 2, 29), "2001-02-28", 0),
        (date(2000, 2, 29), "2001-03-01", 1),
        (date(2000, 2, 29), "2004-02-29", 4),
        (date(2000, 12, 31), "2001-01-01", 0),
        (None, "2001-01-01", None),
    ],
)
def test_age_counts_completed_years(spark, born, as_of, age):
    assert evaluate(spark, "v date", [born], dates.age_in_years("v", as_of)) == [age]


def test_month_ordinals_are_consecutive_across_years(spark):
    next_month = dates.ordinal_to_year_month(dates.month_ordinal("v") + 1)
    assert evaluate(spark, "v int", [200711, 200712], next_month) == [200712, 200801]


def test_parse_iso_date_rejects_invalid_dates_and_formats(spark):
    texts = [
        "2016-02-29  ",
        "2017-02-29",
        "2017-2-01",
        " 2017-02-01",
        "2017-02-01\n",
        "0000-01-01",
    ]
    assert (
        evaluate(spark, "v string", texts, dates.parse_iso_date("v"))
        == [date(2016, 2, 29)] + [None] * 5
    )


@pytest.mark.parametrize("zone", ["UTC", "America/Sao_Paulo", "Pacific/Kiritimati"])
def test_date_formatting_ignores_session_time_zone(spark, settings, zone):
    settings({"spark.sql.session.timeZone": zone})
    timestamps = [datetime(2018, 2, 5, 23, 59), datetime(2017, 10, 15), None]
    formatted = evaluate(
        spark, "v timestamp_ntz", timestamps, dates.format_card_date("v")
    )
    assert formatted == ["05-FEB-2018", "15-OCT-2017", None]
    assert evaluate(
        spark, "v timestamp_ntz", timestamps[:1], dates.format_day_first_date("v")
    ) == ["05-02-2018"]


@pytest.mark.parametrize(
    ("call", "result"),
    [
        ("two_digits(0)", "00"),
        ("two_digits(10)", "10"),
        ("two_digits(100)", None),
        ("build_date(2008, 2, 29)", datetime(2008, 2, 29)),
        ("build_date(2008, 2, 30)", None),
        ("build_date(2008, 1, 101)", None),
        ("build_date(1900, 2, 29)", None),
        ("build_date(2008, NULL, 25)", None),
        ("minimum_date(TIMESTAMP_NTZ '2008-01-01', NULL)", None),
        ("minimum_date(NULL, TIMESTAMP_NTZ '2008-01-01')", datetime(2008, 1, 1)),
    ],
)
def test_date_helpers_are_callable_from_sql(spark, call, result):
    register_sql_functions(spark)
    assert spark.sql(f"SELECT {call}").first()[0] == result
