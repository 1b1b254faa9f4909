import random
from collections import Counter
from datetime import date, datetime, timedelta

from pyspark.sql.functions import coalesce, col, lit

from martwright.operators.census import monthly_census
from martwright.operators.validity import point_in_time_join, started_or_open
from martwright.sources.tables import create_local_df
from tests.support import assert_rows, evaluate


def is_valid(as_of, start, end):
    if as_of is None:
        return start is None and end is None
    return (start is None or start <= as_of) and (end is None or as_of < end)


def test_point_in_time_join_matches_brute_force(spark):
    rng = random.Random(2)
    timestamps = [None, None, *range(8)]
    history = [
        (rng.randrange(12), rng.choice(timestamps), rng.choice(timestamps), n)
        for n in range(50)
    ]
    lookups = [(key, ts) for key in [None, *range(13)] for ts in [-1, *timestamps]]
    expected = [
        (
            key,
            ts,
            min(
                (n for k, *bounds, n in history if k == key and is_valid(ts, *bounds)),
                default=None,
            ),
        )
        for key, ts in lookups
    ]
    joined_df = point_in_time_join(
        create_local_df(spark, lookups, "k int, at int"),
        create_local_df(spark, history, "k int, start int, end int, n int"),
        *("k", "at", "start", "end", "n"),
    )
    assert_rows(joined_df, expected)


def test_started_or_open_accepts_expired_and_future_open_ended_records(spark):
    predicate = coalesce(started_or_open(lit(5), col("start"), col("end")), lit(False))
    intervals = [(1, 2), (9, None), (9, 10), (None, 10)]
    assert evaluate(spark, "start int, end int", intervals, predicate) == [
        True,
        True,
        False,
        False,
    ]


def test_monthly_census_spanning_multiple_bitmasks_matches_brute_force(spark):
    rng = random.Random(3)

    def random_bound():
        month_start = datetime(rng.randint(1999, 2013), rng.randint(1, 12), 1)
        return rng.choice(
            [
                None,
                month_start,
                month_start,
                month_start + timedelta(seconds=rng.choice([-1, 1])),
            ]
        )

    periods = [
        (rng.choice(["a", None]), rng.randrange(25), random_bound(), random_bound())
        for _ in range(80)
    ]
    months = [
        datetime(year, month, 1) for year in range(2000, 2013) for month in range(1, 13)
    ]
    active = {
        (g, ts.date(), member)
        for ts in months
        for g, member, *bounds in periods
        if is_valid(ts, *bounds)
    }
    periods_df = create_local_df(
        spark, periods, "g string, who int, start timestamp_ntz, end timestamp_ntz"
    )
    census_df = monthly_census(
        periods_df, ["g"], "who", "start", "end", date(2000, 1, 1), date(2012, 12, 1)
    )
    assert_rows(
        census_df,
        [(*key, count) for key, count in Counter(row[:2] for row in active).items()],
    )
