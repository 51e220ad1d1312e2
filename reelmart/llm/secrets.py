"""Secret scanning: detect known credential patterns and high-entropy strings.

Everything is a column expression, so a scan is one pass over the texts with no shuffle.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_max,
    char,
    coalesce,
    concat,
    get,
    instr,
    least,
    length,
    lit,
    overlay,
    regexp_extract,
    regexp_extract_all,
    repeat,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from reelmart.llm.columns import bind, prefix_sums, sanitize_text


@dataclass(frozen=True)
class Rule:
    """A credential regex. A match counts if its ``group`` has at least ``min_length`` characters."""

    kind: str
    pattern: str
    min_length: int
    group: int = 0


@dataclass(frozen=True)
class CharacterClass:
    """An alphabet and the entropy threshold, in bits, for flagging a window of its characters."""

    kind: str
    alphabet: str
    min_bits: float


RULES = (
    Rule(
        "assign",
        r"(?i)(password|passwd|secret|token|api_?key)"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=12,
        group=2,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", min_length=18),
    Rule("hex", r"[0-9a-f]{16,}", min_length=16),
)

# Ordered from narrowest to widest alphabet. For each, 95% of random windows reach the threshold.
WINDOW = 20
CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, 3.0),
    CharacterClass("entropy_upper", string.ascii_uppercase + string.digits, 3.5),
    CharacterClass("entropy_lower", string.ascii_lowercase + string.digits, 3.5),
    CharacterClass(
        "entropy_base64", string.ascii_letters + string.digits + "+/_-", 3.75
    ),
)

# Known false positives of the entropy check. A pattern must match the whole candidate.
ALLOW_LIST = (
    r"[A-Z_/-]++",  # constants
    r"(?:[_/-]*+[A-Z]?[a-z]{2,}+)++[0-9]{0,4}",  # words and identifiers
    r"(?:[A-Z]?+[a-z]*+[0-9]*+(?:[_/+-]|\z))++",  # paths, slugs, dates and numbers
    r"\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}",  # UUIDs
    r"sha(?:256|384|512)-.*",  # integrity digests
    r"(?i).*(?:example|placeholder|dummy|changeme|xxxxx|abcdefgh|01234567).*",  # placeholders
)

# Entropy terms use fixed-point integers so rounding error does not accumulate over long strings.
_FIXED_POINT = 2**40


def _regex_char_class(characters: str) -> str:
    return (
        "["
        + "".join(c if c.isalnum() else f"\\{c}" for c in sorted(set(characters)))
        + "]"
    )


def _find_matches(text: Column, pattern: str) -> Column:
    """Return the ``start``, ``end`` and ``value`` of the leftmost non-overlapping matches."""

    def build_match(value: Column, end: Column) -> Column:
        start = end - length(value)
        return struct(start.alias("start"), end.alias("end"), value.alias("value"))

    def add_offsets(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        segment_lengths = zip_with(
            gaps, matches, lambda gap, value: length(gap) + length(value)
        )
        with_offsets = zip_with(matches, prefix_sums(segment_lengths), build_match)
        return when(size(matches) > 0, with_offsets).otherwise(array())

    return bind(regexp_extract_all(text, lit(pattern), 0), add_offsets)


def _build_span(match: Column, order: int, kind: str, bits: Column) -> Column:
    return struct(
        match.start.alias("start"),
        lit(order).alias("order"),
        match.end.alias("end"),
        lit(kind).alias("kind"),
        bits.cast("double").alias("bits"),
    )


def _rule_spans(text: Column, rule: Rule, order: int) -> Column:
    def is_long_enough(match: Column) -> Column:
        return (
            length(regexp_extract(match.value, rule.pattern, rule.group))
            >= rule.min_length
        )

    valid_matches = F.filter(_find_matches(text, rule.pattern), is_long_enough)
    return transform(
        valid_matches, lambda match: _build_span(match, order, rule.kind, lit(None))
    )


def peak_entropy(value: Column, alphabet: str, window: int = WINDOW) -> Column:
    """Return the maximum Shannon entropy, in bits, over sliding windows of ``window`` characters.

    A window's entropy is ``log2(w) - sum(c * log2(c)) / w`` over its character counts ``c``. The
    counts and that sum (``mass``) are updated incrementally for the characters entering and leaving
    the window. All characters must be in the alphabet. Values shorter than the window return null.
    """
    if not 0 < window < 256:
        raise ValueError("a window must have 1 to 255 characters")
    mass_terms = [
        round(c * math.log2(max(c, 1)) * _FIXED_POINT) for c in range(window + 1)
    ]
    mass_deltas = array(
        *(
            lit(curr - prev).cast("long")
            for prev, curr in zip(mass_terms, mass_terms[1:])
        )
    )

    def build_state(counts: Column, mass: Column, min_mass: Column) -> Column:
        return struct(
            counts.alias("counts"), mass.alias("mass"), min_mass.alias("least")
        )

    # Counts are stored as the code points of a short string, so updating a single count is cheap.
    def get_count(counts: Column, symbol: Column) -> Column:
        return F.ascii(substr(counts, symbol, lit(1)))

    def find_min_mass(symbols: Column) -> Column:
        def slide_window(acc: Column, index: Column) -> Column:
            entering = symbols[index]
            leaving = get(symbols, index - window)
            is_full = index >= window
            leaving_count = get_count(acc.counts, leaving) - 1
            entering_count = get_count(acc.counts, entering) - entering.eqNullSafe(
                leaving
            ).cast("int")
            mass = (
                acc.mass
                + mass_deltas[entering_count]
                - when(is_full, mass_deltas[leaving_count]).otherwise(0)
            )
            decremented = when(
                is_full, overlay(acc.counts, char(leaving_count), leaving)
            )
            counts = overlay(
                decremented.otherwise(acc.counts), char(entering_count + 1), entering
            )
            return build_state(
                counts, mass, when(index >= window - 1, least(acc.least, mass))
            )

        zero_counts = repeat(char(lit(0)), len(alphabet))
        initial_state = build_state(
            zero_counts, lit(0).cast("long"), lit(None).cast("long")
        )
        return aggregate(
            transform(symbols, lambda _, index: index), initial_state, slide_window
        ).least

    characters = regexp_extract_all(value, lit("."), 0)
    symbol_ids = transform(
        characters, lambda character: instr(lit(alphabet), character)
    )
    return math.log2(window) - bind(symbol_ids, find_min_mass) / (window * _FIXED_POINT)


def _entropy_spans(
    text: Column,
    classes: Sequence[CharacterClass],
    window: int,
    allow_list: Sequence[str],
    order: int,
) -> Column:
    def build_run_pattern(alphabet: str) -> str:
        return f"{_regex_char_class(alphabet)}{{{window},}}"

    def detect_high_entropy(match: Column, char_class: CharacterClass) -> Column:
        runs = regexp_extract_all(
            match.value, lit(build_run_pattern(char_class.alphabet)), 0
        )
        return bind(
            array_max(
                transform(
                    runs, lambda run: peak_entropy(run, char_class.alphabet, window)
                )
            ),
            lambda bits: when(
                bits >= char_class.min_bits,
                _build_span(match, order, char_class.kind, bits),
            ),
        )

    def classify_candidate(match: Column) -> Column:
        span = lit(None)
        for char_class in reversed(classes):
            has_other_chars = ~match.value.rlike(
                rf"\A{_regex_char_class(char_class.alphabet)}++\z"
            )
            span = coalesce(
                detect_high_entropy(match, char_class), when(has_other_chars, span)
            )
        allow_pattern = "|".join(f"(?:{pattern})" for pattern in allow_list)
        return when(~match.value.rlike(rf"\A(?:{allow_pattern})\z"), span)

    candidates = _find_matches(
        text, build_run_pattern("".join(char_class.alphabet for char_class in classes))
    )
    return array_compact(transform(candidates, classify_candidate))


def scan_secrets(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    classes: Sequence[CharacterClass] = CLASSES,
    window: int = WINDOW,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Return each row's ``doc_id`` and the ``spans`` of its text that contain a secret.

    A span has a ``start`` and an exclusive ``end`` as 0-based code point offsets, a ``kind`` and,
    for entropy matches, its ``bits``. Spans are sorted by start and then by rule order, with entropy
    matches last. Spans of different kinds may overlap.

    Every rule match is a span. In addition, each run of at least ``window`` characters from the
    classes is a candidate. Unless the allow-list matches it, each class in turn scores the windows
    of its own characters, stopping at the first class that covers the whole candidate. The whole
    candidate is reported if any window reaches its class's threshold, so neither a prefix nor
    padding hides a secret.

    Null and empty texts have no spans, and texts are never truncated. The output has exactly one
    row per input row, including duplicates and rows with a null id.
    """

    def find_spans(text: Column) -> Column:
        span_arrays = [
            _rule_spans(text, rule, order) for order, rule in enumerate(rules)
        ]
        span_arrays.append(
            _entropy_spans(text, classes, window, allow_list, len(rules))
        )
        return transform(
            sort_array(concat(*span_arrays)), lambda span: span.dropFields("order")
        )

    return docs.select("doc_id", bind(sanitize_text(), find_spans).alias("spans"))
