"""String comparison and formatting expressions that follow the source systems' rules."""

from __future__ import annotations

import unicodedata
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    collate,
    concat,
    concat_ws,
    left,
    lit,
    right,
    rtrim,
    substring,
    upper,
    when,
)

from martwright.functions import ColumnOrName, as_column

# Collation per description language. All are case-insensitive; Chinese is also accent-insensitive.
COLLATIONS = {
    "french": "fr_CI",
    "chinese": "zh_CI_AI",
    "arabic": "ar_CI",
    "hebrew": "he_CI",
    "thai": "th_CI",
    "german": "de_CI",
    "japanese": "ja_CI",
    "turkish": "tr_CI",
}

# Maps each Arabic diacritic to a private-use placeholder code point.
_ARABIC_MARKS = {mark: 0xF0000 + mark for mark in (*range(0x064B, 0x0660), 0x0670)}


def normalize_text(text: ColumnOrName) -> Column:
    """Normalize text for matching by uppercasing it and trimming trailing spaces.

    Accents and leading spaces are significant. Unlike a collated value, the result is a plain string,
    so it adds no overhead to hashing, sorting or joins.
    """
    return upper(rtrim(text))


def normalize_literal(text: str) -> str:
    """Apply the same normalization as ``normalize_text`` to a Python string."""
    return text.rstrip(" ").upper()


def matches_code(text: ColumnOrName, *codes: str) -> Column:
    """Check whether the text is in ``codes``, ignoring case and trailing spaces. Null gives null."""
    return normalize_text(text).isin([normalize_literal(code) for code in codes])


def collate_by_language(text: ColumnOrName, language: str) -> Column:
    """Trim trailing spaces and apply the collation for ``language``."""
    return collate(rtrim(text), COLLATIONS[language])


def encode_arabic_diacritics(text: ColumnOrName) -> Column:
    """Normalize text to NFD and replace Arabic diacritics with characters that no collation ignores.

    The Arabic collation compares diacritics at the same strength as case, so a case-insensitive
    comparison would ignore them too. A UDF is needed because Spark has no Unicode normalization.
    """

    @arrow_udf("string")
    def encode_diacritics(texts: pa.Array) -> pa.Array:
        decomposed = (
            text and unicodedata.normalize("NFD", text) for text in texts.to_pylist()
        )
        return pa.array(
            [text and text.translate(_ARABIC_MARKS) for text in decomposed], pa.string()
        )

    return encode_diacritics(text)


def truncate_text(text: ColumnOrName, width: int) -> Column:
    """Truncate the text to fit a column of ``width`` characters."""
    return substring(text, 1, width)


def null_if_blank(text: ColumnOrName) -> Column:
    """Replace empty or space-only text with null."""
    return when(rtrim(text) != "", as_column(text))


def recode(
    text: ColumnOrName, mapping: Mapping[str, str | None], default: str | None = None
) -> Column:
    """Map codes, ignoring case and trailing spaces. Null and unmapped values become ``default``."""
    code = normalize_text(text)
    cases = [
        when(code == normalize_literal(source), target)
        for source, target in mapping.items()
    ]
    return coalesce(*cases, lit(default).cast("string"))


def abbreviate(text: ColumnOrName, prefix_length: int, suffix_length: int) -> Column:
    """Concatenate the first ``prefix_length`` and last ``suffix_length`` characters of the text."""
    return concat(left(text, lit(prefix_length)), right(text, lit(suffix_length)))


def fixed_width_id(number: ColumnOrName, width: int) -> Column:
    """Zero-pad a number and keep the last ``width`` characters. Null becomes all zeros."""
    padded = concat_ws("", lit("0" * width), as_column(number).cast("string"))
    return right(padded, lit(width))


def list_line(*values: ColumnOrName) -> Column:
    """Format values as ``,'a'`` or ``,('a','b')`` for a change ticket; null if any value is null.

    Quotes in the values are not escaped, so the result is for display and must not be run as SQL.
    """
    prefix, suffix = (",'", "'") if len(values) == 1 else (",('", "')")
    parts = [lit(prefix), values[0]]
    for value in values[1:]:
        parts += [lit("','"), value]
    return concat(*parts, lit(suffix))


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names whose condition is true, in order; empty if none matches."""
    return concat_ws(
        ",", *(when(condition, name) for name, condition in conditions.items())
    )


def first_matching_name(
    conditions: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the first name whose condition is true. A null condition is treated as false."""
    (name, condition), *remaining = conditions.items()
    case_expr = when(condition, name)
    for name, condition in remaining:
        case_expr = case_expr.when(condition, name)
    return case_expr.otherwise(otherwise)
