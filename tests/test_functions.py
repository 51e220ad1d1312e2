"""Test column expressions on edge cases. The malformed strings are synthetic."""

from __future__ import annotations

import statistics
from decimal import ROUND_HALF_UP, Decimal
from random import Random

from pyspark.sql.functions import col, lit, size

from reelmart.functions.bands import LONGEVITIES, SEASON_LENGTHS, band
from reelmart.functions.measures import (
    rounded_quotient,
    rounded_ratio,
    stddev_hundredths,
)
from reelmart.functions.text import (
    parse_character_names,
    split_distinct_items,
    parse_numeric_text,
)
from reelmart.operators.frames import create_literal_df
from reelmart.warehouse.dimensions import dim_time
from tests.support import assert_matches_sql


def evaluate(spark, expression, values, dtype="string"):
    df = create_literal_df(spark, [(value,) for value in values], f"value {dtype}")
    return dict(df.select("value", expression).collect())


def round_half_up(value: Decimal) -> int:
    return int(value.quantize(1, ROUND_HALF_UP))


def test_parse_numeric_text(spark):
    valid = {
        "07": 7,
        " 7 ": 7,
        "7.9": 7,
        "+7": 7,
        "-7.9": -7,
        "-0.5": 0,
        "999999999": 999999999,
    }
    invalid = [
        "",
        " ",
        "7.",
        ".5",
        "1e3",
        "7\n",
        "\t7",
        "4b",
        "٧",
        "1234567890",
        "- 7",
        None,
    ]
    expected = valid | dict.fromkeys(invalid)
    assert evaluate(spark, parse_numeric_text("value"), expected) == expected


def test_split_distinct_items_deduplicates_without_normalizing(spark):
    expected = {
        "a,b,a": ["a", "b"],
        "a, a,A": ["a", " a", "A"],
        "a,": ["a", ""],
        "": [""],
    }
    assert evaluate(
        spark, split_distinct_items("value"), [*expected, None]
    ) == expected | {None: None}


def test_parse_character_names(spark):
    valid = {
        '["A","B","A"]': ["A", "B", "A"],
        """ ['A "B"', "C's"] """: ['A "B"', "C's"],
        r'["Zoë, \"Z\""]': ['Zoë, "Z"'],
        '["A",null]': ["A", None],
        '[""]': [""],
        "[]": [None],
        None: [None],
    }
    invalid = [
        '["A',
        '["A"] B',
        '["A",]',
        "[1]",
        '[["A"]]',
        '{"A":1}',
        r'["\x"]',
        "null",
        "5",
        "",
    ]
    expected = valid | {text: [text] for text in invalid}
    assert evaluate(spark, parse_character_names("value"), expected) == expected


def test_parse_character_names_handles_large_inputs(spark):
    many = "[" + ",".join(['"A"'] * 50_000) + "]"
    long_name = '["' + r"a\"" * 50_000 + '","B"]'
    sizes = evaluate(
        spark, size(parse_character_names("value")), [many, long_name, many[:-1]]
    )
    assert sizes == {many: 50_000, long_name: 2, many[:-1]: 1}


def test_rounds_half_away_from_zero(spark):
    halved = evaluate(
        spark, rounded_quotient(col("value"), lit(2)), [145, -145, 0], "bigint"
    )
    assert halved == {145: 73, -145: -73, 0: 0}
    ratios = evaluate(
        spark, rounded_ratio(col("value"), lit(200), 2), [201, 29], "bigint"
    )
    assert ratios == {201: 1.01, 29: 0.15}


def test_standard_deviation_matches_decimal_arithmetic(spark):
    rng = Random(1)
    samples = [
        [rng.randint(-10, 110) for _ in range(rng.randint(2, 9))] for _ in range(500)
    ]
    rounding_tie_sample = [70] * 15 + [71]
    rows = [
        (
            len(tenths),
            sum(tenths),
            sum(value * value for value in tenths),
            round_half_up(statistics.stdev(map(Decimal, tenths)) * 10),
        )
        for tenths in [*samples, rounding_tie_sample, [5, 5]]
    ]
    trillion = 10**12
    rows += [
        (1, 70, 4900, None),
        (0, None, None, None),
        (2 * trillion, 10**14, 10**16, 500),
    ]
    df = create_literal_df(
        spark, rows, "n bigint, total bigint, squares bigint, expected bigint"
    )
    actual = stddev_hundredths(col("n"), col("total"), col("squares"))
    assert df.filter(~actual.eqNullSafe(col("expected"))).collect() == []


def test_band_upper_bounds_are_inclusive(spark):
    lengths = {
        5: "very short",
        6: "short",
        10: "short",
        11: "medium",
        19: "medium",
        20: "long",
    }
    assert evaluate(spark, band("value", SEASON_LENGTHS), lengths, "int") == lengths
    longevities = {
        1: "mini",
        2: "short",
        3: "short",
        4: "medium",
        7: "long",
        None: None,
    }
    assert (
        evaluate(spark, band("value", LONGEVITIES), longevities, "int") == longevities
    )


def test_dim_time_matches_reference_sql(spark, empty):
    assert_matches_sql(dim_time(spark), "dim_time", empty)
