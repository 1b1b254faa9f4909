import re

from hypothesis import given, settings
from hypothesis import strategies as st

from martwright.functions import lists
from martwright.functions.sql import register_sql_functions
from tests.support import assert_rows, evaluate


def reference_split(text):
    items = [item.strip(" ") or "0" for item in text.split(",")]
    is_valid = all(re.fullmatch("[+-]?[0-9]{1,18}", item) for item in items)
    return [int(item) for item in items] if is_valid else None


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.text("0019,, +-.\n\t٣", max_size=8), min_size=50, max_size=200))
def test_parse_integer_list_matches_reference(spark, texts):
    actual = evaluate(spark, "v string", texts, lists.parse_integer_list("v"))
    assert actual == [reference_split(text) for text in texts]


def test_long_integer_list_is_fully_validated(spark):
    long_list = ",".join(["123456"] * 200_000)
    texts = [long_list, f"{long_list},x", "9" * 19, None]
    assert evaluate(spark, "v string", texts, lists.is_invalid_integer_list("v")) == [
        False,
        True,
        True,
        False,
    ]


def test_split_integers_is_callable_from_sql(spark):
    register_sql_functions(spark)
    items_df = spark.sql(
        "SELECT s.* FROM VALUES ('1,,2'), ('x'), (NULL) AS t(v), LATERAL split_integers(v) s"
    )
    assert_rows(items_df, [(1, 1), (2, 0), (3, 2)])


def test_min_by_where_orders_nulls_first_and_breaks_ties_by_value(spark):
    records = [
        [{"rank": 1, "text": "a"}, {"rank": None, "text": "z"}],
        [{"rank": 1, "text": None}, {"rank": 1, "text": "b"}, None],
        [{"rank": 1, "text": None}, {"rank": 2, "text": "b"}],
        [],
        None,
    ]
    min_by_expr = lists.min_by_where(
        "v", "text", lambda record: record.isNotNull(), lambda record: record.rank
    )
    ddl = "v array<struct<rank: int, text: string>>"
    assert evaluate(spark, ddl, records, min_by_expr) == ["z", "b", None, None, None]
