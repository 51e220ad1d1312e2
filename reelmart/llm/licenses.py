"""Detect licenses by matching passages to templates with the Dice coefficient of word bigrams.

Texts and templates are both normalized to lowercase alphanumeric tokens, which removes
punctuation, comment markers and line wrapping. The intersection of two bigram sets is no larger
than the smaller set, so a size filter prunes templates before any intersection is computed. The
templates are embedded in the query plan as a literal, so a scan is a single pass over the texts
with no join or shuffle.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from itertools import pairwise, starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_max,
    array_union,
    concat,
    forall,
    from_json,
    get,
    ifnull,
    least,
    lit,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from reelmart.llm.columns import bind, constant_lookup, normalized_words, sanitize_text
from reelmart.llm.license_texts import Template, common_templates

# Approximate maximum of consecutive unmatched bigrams caused by a name, year or address in a license.
MAX_GAP = 8

_CATALOG_SCHEMA = """array<struct<
    license string, terms string, precedence int, bigrams array<string>, required array<string>
>>"""


def _template_bigrams(text: str) -> list[str]:
    words = re.findall(r"[^\W_]+", text.lower().replace("licence", "license"))
    return sorted({" ".join(pair) for pair in pairwise(words)})


def _catalog_entry(index: int, template: Template) -> dict[str, object]:
    return {
        "license": template.license,
        "terms": template.terms,
        "precedence": -index,
        "bigrams": _template_bigrams(template.text),
        "required": _template_bigrams(template.required),
    }


def _has_required_bigrams(bigrams: Column, template: Column) -> Column:
    return forall(template.required, lambda bigram: array_contains(bigrams, bigram))


def _bigrams(text: Column) -> Column:
    """Return the text's word bigrams in order, including duplicates."""

    def pair_adjacent_words(words: Column) -> Column:
        next_words = F.slice(words, 2, F.size(words))
        return transform(next_words, lambda word, i: concat(words[i], lit(" "), word))

    return bind(normalized_words(text, {"licence": "license"}), pair_adjacent_words)


def _dice_coefficient(overlap: Column, left_size: Column, right_size: Column) -> Column:
    return 2 * overlap / (left_size + right_size)


def _find_bigram_spans(bigrams: Column, positions: Column) -> Column:
    """Return the bigram spans covering ``positions``, split at gaps longer than ``MAX_GAP``."""

    def is_boundary(pos: Column, neighbor: Column) -> Column:
        return ifnull(F.abs(pos - neighbor) > MAX_GAP + 1, lit(True))

    starts = F.filter(positions, lambda pos, i: is_boundary(pos, get(positions, i - 1)))
    ends = F.filter(positions, lambda pos, i: is_boundary(pos, get(positions, i + 1)))
    spans = zip_with(starts, ends, lambda start, end: sequence(start, end))
    return transform(spans, lambda span: transform(span, lambda pos: bigrams[pos]))


def _best_match(passage: Column, templates: Column, threshold: float) -> Column:
    size = F.size(passage)

    def is_candidate(template: Column) -> Column:
        template_size = F.size(template.bigrams)
        passes_size_filter = (
            _dice_coefficient(least(size, template_size), size, template_size)
            >= threshold
        )
        return passes_size_filter & _has_required_bigrams(passage, template)

    def score_template(template: Column) -> Column:
        overlap = F.size(array_intersect(passage, template.bigrams))
        dice = _dice_coefficient(overlap, size, F.size(template.bigrams)).alias("dice")
        return struct(
            dice, *(template[x].alias(x) for x in ("precedence", "license", "terms"))
        )

    return array_max(transform(F.filter(templates, is_candidate), score_template))


def _best_per_license(matches: Column) -> Column:
    names = array_distinct(transform(matches, lambda match: match.license))
    best = transform(
        names, lambda x: array_max(F.filter(matches, lambda m: m.license == x))
    )
    return transform(
        sort_array(best, asc=False), lambda match: match.dropFields("precedence")
    )


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] | None = None, threshold: float = 0.8
) -> DataFrame:
    """Return each row's ``doc_id`` and detected ``licenses`` (``dice``, ``license``, ``terms``).

    Each text is split into passages: lines, sentences, and spans of license wording in which at
    most ``MAX_GAP`` consecutive bigrams appear in no template. A passage matches the most similar
    template whose required words it contains, provided the Dice coefficient meets the threshold.
    Each license is listed once with its highest score, in descending order of score. Ties go to
    the earlier template.

    A text is only split into passages if its full bigram set overlaps enough with some template.
    Neither this prefilter nor the size filter changes the result. Null and empty texts have no
    licenses, and long texts are not truncated. The output has one row per input row, including
    duplicates and rows with a null id. Empty input produces empty output.
    """
    entries = list(starmap(_catalog_entry, enumerate(templates or common_templates())))
    if not all(entry["bigrams"] for entry in entries):
        raise ValueError("a template needs at least two words")
    catalog = from_json(lit(json.dumps(entries)), _CATALOG_SCHEMA)
    vocabulary = {bigram: True for entry in entries for bigram in entry["bigrams"]}
    in_vocabulary = constant_lookup(vocabulary, "boolean")
    text = sanitize_text()

    def prefilter_templates(known_bigrams: Column) -> Column:
        """Return the templates whose best possible score against the text meets the threshold."""

        def can_match(template: Column) -> Column:
            def meets_threshold(overlap: Column) -> Column:
                return (
                    _dice_coefficient(overlap, overlap, F.size(template.bigrams))
                    >= threshold
                )

            overlap = F.size(array_intersect(template.bigrams, known_bigrams))
            return (
                meets_threshold(F.size(known_bigrams))
                & _has_required_bigrams(known_bigrams, template)
                & bind(overlap, meets_threshold)
            )

        return F.filter(catalog, can_match)

    def match_passages(
        bigrams: Column, positions: Column, candidates: Column
    ) -> Column:
        segments = array_union(split(text, "\n"), split(text, r"[.!?]\s"))
        passages = concat(
            transform(segments, _bigrams), _find_bigram_spans(bigrams, positions)
        )
        bigram_sets = transform(passages, lambda passage: array_distinct(passage))
        matches = transform(
            bigram_sets, lambda passage: _best_match(passage, candidates, threshold)
        )
        licenses = bind(
            F.filter(matches, lambda match: match.dice >= threshold), _best_per_license
        )
        return when(F.size(candidates) > 0, licenses).otherwise(array())

    def scan(bigrams: Column) -> Column:
        def scan_positions(positions: Column) -> Column:
            known_bigrams = array_distinct(
                transform(positions, lambda pos: bigrams[pos])
            )
            return bind(
                bind(known_bigrams, prefilter_templates),
                lambda x: match_passages(bigrams, positions, x),
            )

        positions = transform(bigrams, lambda bigram, i: when(in_vocabulary(bigram), i))
        return bind(array_compact(positions), scan_positions)

    return docs.select("doc_id", bind(_bigrams(text), scan).alias("licenses"))
