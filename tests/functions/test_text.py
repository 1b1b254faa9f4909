from pyspark.sql.functions import col

from martwright.functions import text
from tests.support import evaluate


def test_matches_code_ignores_only_case_and_trailing_spaces(spark):
    variants = ["café", "CAFÉ  ", "cafe", " café", "café\t", None]
    matches = evaluate(spark, "v string", variants, text.matches_code("v", "Café "))
    assert matches == [True, True, False, False, False, None]


def test_recode_returns_default_for_null_and_unknown_codes(spark):
    recoded = text.recode("v", {"Trip": "single"}, default="")
    assert evaluate(spark, "v string", ["TRIP ", "other", None], recoded) == [
        "single",
        "",
        "",
    ]


def test_fixed_width_id_keeps_trailing_digits(spark):
    ids = evaluate(
        spark, "v bigint", [42, 123456789012, None], text.fixed_width_id("v", 11)
    )
    assert ids == ["00000000042", "23456789012", "00000000000"]


def test_truncate_text_counts_code_points_and_blank_becomes_null(spark):
    truncated = text.null_if_blank(text.truncate_text("v", 2))
    assert evaluate(spark, "v string", ["😀😀😀", "  x", " x", ""], truncated) == [
        "😀😀",
        None,
        " x",
        None,
    ]


def test_list_line_does_not_escape_and_propagates_nulls(spark):
    rows = [("o'k", "b"), ("a", None)]
    assert evaluate(spark, "a string, b string", rows, text.list_line("a")) == [
        ",'o'k'",
        ",'a'",
    ]
    pairs = evaluate(spark, "a string, b string", rows, text.list_line("a", "b"))
    assert pairs == [",('o'k','b')", None]


def test_null_conditions_are_treated_as_false(spark):
    conditions = {"positive": col("v") > 0, "even": col("v") % 2 == 0}
    first_match = text.first_matching_name(conditions, otherwise="neither")
    assert evaluate(spark, "v int", [2, -2, None], first_match) == [
        "positive",
        "even",
        "neither",
    ]
    assert evaluate(
        spark, "v int", [2, None], text.concat_matching_names(conditions)
    ) == ["positive,even", ""]
