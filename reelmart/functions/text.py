"""Parsers for numbers and lists that the catalog stores as loosely formatted strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    expr,
    from_json,
    lit,
    split,
    split_part,
    substring_index,
    when,
)

_NUMERIC_TEXT = r"\A *[+-]?[0-9]{1,9}(?:\.[0-9]+)? *\z"

_SINGLE_NAME_ARRAY = r'\A\["[^"\\\x00-\x1f]*+"\]\z'
_EMPTY_ARRAY = r"\A[ \t\r\n]*+\[[ \t\r\n]*+\][ \t\r\n]*+\z"

# from_json also accepts numbers, nested arrays and trailing text, so validate the format first.
# Possessive quantifiers keep matching linear-time and avoid recursion on long strings.
_ELEMENT = r"""\s*+(?:"(?:[^"\\]++|\\.)*+"|'(?:[^'\\]++|\\.)*+'|null)\s*+"""
_STRING_ARRAY = rf"\A\s*+\[{_ELEMENT}(?:,{_ELEMENT})*+\][ \t\r\n]*+\z"


def _to_column(text: Column | str) -> Column:
    return col(text) if isinstance(text, str) else text


def parse_numeric_text(text: Column | str) -> Column:
    """Parse ``07``, `` 7`` or ``7.5`` as the integer 7, and text such as ``tba`` as null."""
    text = _to_column(text)
    return when(
        text.rlike(_NUMERIC_TEXT), substring_index(text, ".", 1).try_cast("int")
    )


def split_distinct_items(text: Column | str) -> Column:
    """Split a comma-separated string and deduplicate items without trimming; null stays null."""
    return array_distinct(split(text, ","))


def parse_character_names(text: Column | str) -> Column:
    """Parse a credit's character names into a non-empty array.

    A JSON array of single- or double-quoted strings is parsed into its elements. Any other text
    is treated as a single name. A null or empty array returns ``[null]`` so that the credit is
    still counted. About 90% of lists contain one plain name, so a fast path skips the JSON parser.
    """
    text = _to_column(text)
    parsed = coalesce(from_json(text, "array<string>"), array(text))
    return (
        when(text.rlike(_SINGLE_NAME_ARRAY), array(split_part(text, lit('"'), lit(2))))
        .when(text.rlike(_STRING_ARRAY), parsed)
        .when(text.rlike(_EMPTY_ARRAY), expr("array(string(NULL))"))
        .otherwise(array(text))
    )
