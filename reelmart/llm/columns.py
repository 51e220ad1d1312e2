"""Text and array column expressions shared by several operators."""

from __future__ import annotations

import json
import string
import zlib
from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    ceil,
    coalesce,
    crc32,
    from_json,
    get,
    ifnull,
    length,
    lit,
    log2,
    lower,
    make_valid_utf8,
    octet_length,
    regexp_count,
    regexp_extract_all,
    replace,
    sequence,
    size,
    transform,
    translate,
    when,
)

WHITE_SPACE = " \t\n\x0b\x0c\r"


def sanitize_text(name: str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 with the replacement character."""
    return coalesce(make_valid_utf8(name), lit(""))


def word_count(text: Column) -> Column:
    """Count the words delimited by ASCII whitespace."""
    return regexp_count(text, lit(r"[^\x20\x09-\x0D]+")).cast("long")


def normalized_words(
    text: Column, replacements: Mapping[str, str] | None = None
) -> Column:
    """Lowercase the text, apply spelling replacements and extract alphanumeric words in order."""
    lowered = lower(text)
    for variant, canonical in (replacements or {}).items():
        lowered = replace(lowered, lit(variant), lit(canonical))
    return regexp_extract_all(lowered, lit(r"[\p{L}\p{N}]+"), 0)


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(length(text) == octet_length(text), lower(text)).otherwise(translated)


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once instead of at every reference."""
    return transform(array(value), lambda bound: body(bound))[0]


def prefix_sums(numbers: Column) -> Column:
    """Compute the prefix sums of a non-empty array in O(log n) passes."""

    def add_shifted(acc: Column, step: Column) -> Column:
        stride = call_function("shiftleft", lit(1), step)
        return transform(acc, lambda x, i: x + ifnull(get(acc, i - stride), lit(0)))

    def scan(values: Column) -> Column:
        steps = sequence(lit(0), ceil(log2(size(values))).cast("int"))
        return aggregate(steps, values, add_shifted)

    return bind(numbers, scan)


def constant_lookup(
    values: Mapping[str, object], value_type: str
) -> Callable[[Column], Column]:
    """Build a string lookup that works inside Spark lambdas and returns null for unknown keys.

    A hash set filters out unknown keys and is sufficient if every value is true. Spark map lookups
    are linear scans, so other mappings are split into many small buckets by the CRC32 of the key.
    """

    def is_known(key: Column) -> Column:
        # Equivalent to ``isin``, but avoids several JVM calls per key.
        return Column(key._jc.isInCollection(list(values)))

    if value_type == "boolean" and all(values.values()):
        return lambda key: when(is_known(key), True)
    buckets: list[dict[str, object]] = [{} for _ in range(len(values) + 1)]
    for key, value in values.items():
        buckets[zlib.crc32(key.encode()) % len(buckets)][key] = value
    table = from_json(lit(json.dumps(buckets)), f"array<map<string, {value_type}>>")
    return lambda key: when(
        is_known(key), table[(crc32(key) % len(buckets)).cast("int")][key]
    )
