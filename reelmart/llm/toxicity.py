"""A toxicity classifier trained to be invariant to the identity group a sentence mentions.

Abusive text often mentions a group, so a plain classifier learns to flag the identity term itself.
To counter this, each labelled sentence with an identity term is paired with *counterfactuals* that
substitute another term, and the squared logit difference is added to the loss (counterfactual logit
pairing, Garg et al. 2019).

The model is a logistic regression over a text's *terms*: its words and their stems (fixed-length
prefixes), which generalize to unseen word forms. Long texts match weakly toxic terms by chance, so
a length correction lowers their score unless they contain a high-confidence insult. The model is
fitted on a bounded sample and applied as a column expression.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    exp,
    explode,
    explode_outer,
    expr,
    get,
    lit,
    log,
    log1p,
    nvl,
    regexp_replace,
    size,
    sort_array,
    split,
    substring,
    transform,
    when,
    xxhash64,
)

from reelmart.llm import logistic
from reelmart.llm.columns import bind, constant_lookup, normalized_words, sanitize_text
from reelmart.operators.frames import repartition_for_fanout
from reelmart.sources.scratch import materialize, short_lived_intermediates

# Each line lists interchangeable identity terms and ends with a neutral replacement.
IDENTITY_TERMS = (
    "gay lesbian bisexual transgender trans queer homosexual heterosexual straight local",
    "christian muslim jewish hindu buddhist sikh catholic protestant atheist local",
    "black white asian african european american arab mexican indian chinese latino local",
    "female male nonbinary young elderly disabled blind deaf immigrant local",
    "christians muslims jews hindus buddhists sikhs catholics atheists people",
    "asians africans europeans americans arabs mexicans immigrants refugees people",
    "women men girls boys gays lesbians people",
    "woman man girl boy person",
)

STEM_LENGTHS = (4, 5)
# Suffixes marking a stem found in at least one, two, three or four distinct words of a text.
STEM_MARKERS = ("-", "+", "++", "+++")
# A term is a high-confidence signal if at least this fraction of the texts containing it are toxic.
HIGH_CONFIDENCE_RATIO = 0.95
MAX_TRAINING_ROWS = 30_000


class TermCounts(NamedTuple):
    """A term's document frequency in all labelled texts (``texts``) and in toxic ones (``hits``)."""

    hits: int
    texts: int


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model whose logit is ``bias`` plus the ``weights`` of the terms in a text.

    A length feature scaled by ``length_weight`` is added unless the text has a word in ``insults``.
    """

    weights: Mapping[str, float]
    bias: float
    length_weight: float = 0.0
    insults: Collection[str] = ()

    def score(self, text_column: str = "text") -> Column:
        """Return the probability that a text is toxic. Null and empty texts use only the bias."""
        weight_lookup = constant_lookup(self.weights, "double")
        # A word only yields terms that share its prefix, so a prefix filter skips most words.
        prefix_length = min(STEM_LENGTHS)
        is_known_prefix = constant_lookup(
            {term[:prefix_length]: True for term in self.weights}, "boolean"
        )
        known_stems = _extract_stems([*self.weights, *self.insults])

        def compute_logit(words: Column, terms: Column) -> Column:
            base_logit = self.bias + self.length_weight * _length_feature(
                size(words), terms, self.insults
            )
            return aggregate(
                terms,
                base_logit,
                lambda acc, term: acc + nvl(weight_lookup(term), lit(0.0)),
            )

        def score_words(words: Column) -> Column:
            candidates = F.filter(
                words, lambda word: is_known_prefix(substring(word, 1, prefix_length))
            )
            return bind(
                _extract_terms(candidates, known_stems),
                lambda terms: compute_logit(words, terms),
            )

        return 1 / (
            1 + exp(-bind(_distinct_words(sanitize_text(text_column)), score_words))
        )


def _distinct_words(text: Column) -> Column:
    return array_distinct(normalized_words(text))


def _filter_terms(terms: Column, allowed_terms: Collection[str]) -> Column:
    return F.filter(
        terms, constant_lookup(dict.fromkeys(allowed_terms, True), "boolean")
    )


def _has_any(terms: Column, target_terms: Collection[str]) -> Column:
    return size(_filter_terms(terms, target_terms)) > 0


def _length_feature(
    distinct_word_count: Column, terms: Column, insults: Collection[str]
) -> Column:
    """Return the log-scaled length used to offset chance matches, or 0 if there is an insult."""
    return when(_has_any(terms, insults), 0.0).otherwise(
        log1p(distinct_word_count / 100)
    )


def _extract_stems(terms: Collection[str]) -> set[str]:
    return {
        term.rstrip("".join(STEM_MARKERS))
        for term in terms
        if term.endswith(STEM_MARKERS)
    }


def _extract_terms(
    words: Column, allowed_stems: Collection[str] | None = None
) -> Column:
    """Return the already deduplicated ``words`` plus their stems, marked by occurrence number.

    If ``allowed_stems`` is given, all other stems are dropped.
    """

    def get_stems(sorted_words: Column, length: int) -> Column:
        longer_words = F.filter(sorted_words, lambda word: F.length(word) > length)
        stems = transform(longer_words, lambda word: substring(word, 1, length))
        return stems if allowed_stems is None else _filter_terms(stems, allowed_stems)

    def add_markers(stems: Column) -> Column:
        def add_marker(stem: Column, index: Column) -> Column:
            marker_cases = [
                when(~get(stems, index - offset).eqNullSafe(stem), marker)
                for offset, marker in enumerate(STEM_MARKERS, start=1)
            ]
            return concat(stem, coalesce(*marker_cases))

        # Occurrences of a stem beyond the last marker become null and are dropped.
        return array_compact(transform(stems, add_marker))

    def append_stems(sorted_words: Column) -> Column:
        stems = concat(*(get_stems(sorted_words, length) for length in STEM_LENGTHS))
        return concat(sorted_words, bind(stems, add_markers))

    return bind(sort_array(words), append_stems)


def _sample_examples(docs: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` distinct labelled texts deterministically by ``doc_id`` hash."""
    valid_labels = labels.filter("doc_id IS NOT NULL AND toxic IN (0, 1)")
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max("toxic").cast("int").alias("toxic")
    )
    sampled_labels = doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_rows)
    texts = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    sample = materialize(
        texts.groupBy(sanitize_text().alias("text")).agg(expr("max(toxic) toxic"))
    )
    # The sample can only exceed max_rows if an id has multiple distinct texts.
    text_hashes = (
        sample.select(xxhash64("text").alias("draw")).orderBy("draw").limit(max_rows)
    )
    return sample.filter(
        xxhash64("text") <= lit(text_hashes.agg(F.max("draw")).first()[0])
    )


def _select_informative_terms(
    examples: DataFrame, max_terms: int
) -> dict[str, TermCounts]:
    """Select the terms most strongly associated with the label, using the G-test.

    With ``n`` term occurrences in total, a statistic of ``2 log n`` is unlikely by chance. Terms
    below that threshold are dropped because their combined noise would dominate in long texts.
    Statistics are summed per stem, so a few texts with many words sharing a stem can qualify it.
    """
    total_count, toxic_count, occurrence_count = examples.selectExpr(
        "count(*)", "count_if(toxic = 1)", "sum(size(terms))"
    ).first()
    if not 0 < toxic_count < total_count or not occurrence_count:
        return {}
    occurrences = examples.select(explode("terms").alias("term"), "toxic")
    counts = occurrences.groupBy("term").agg(
        count("*").alias("texts"), F.sum("toxic").alias("hits")
    )

    def deviance(hits: Column, texts: Column) -> Column:
        cells = (
            (hits, toxic_count / total_count),
            (texts - hits, 1 - toxic_count / total_count),
        )
        return sum(
            when(n > 0, 2 * n * log(n / (texts * p))).otherwise(0) for n, p in cells
        )

    hits, texts = col("hits"), col("texts")
    g_statistic = deviance(hits, texts) + deviance(
        toxic_count - hits, total_count - texts
    )
    stem_window = Window.partitionBy(regexp_replace("term", r"\++$", STEM_MARKERS[0]))
    scored_terms = counts.withColumn("evidence", F.sum(g_statistic).over(stem_window))
    significant_terms = scored_terms.filter(
        col("evidence") >= 2 * math.log(occurrence_count)
    )
    # Round so that floating-point summation order does not affect tie-breaking.
    top_terms = significant_terms.orderBy(F.round("evidence", 6).desc(), "term").take(
        max_terms
    )
    return {row.term: TermCounts(row.hits, row.texts) for row in top_terms}


def _build_vocabulary(examples: DataFrame, max_terms: int) -> dict[str, TermCounts]:
    """Select informative terms from all examples, then from those with no high-confidence term.

    The second pass finds rarer abuse masked in the first, such as in an underrepresented language.
    """
    common_terms = _select_informative_terms(examples, max_terms // 2)
    high_confidence = [
        term
        for term, counts in common_terms.items()
        if counts.hits >= HIGH_CONFIDENCE_RATIO * counts.texts
    ]
    remaining_examples = examples.filter(~_has_any(col("terms"), high_confidence))
    return _select_informative_terms(remaining_examples, max_terms // 2) | common_terms


def _select_insults(
    vocabulary: Mapping[str, TermCounts], identity_terms: Sequence[str]
) -> list[str]:
    """Return non-identity words that stay high-confidence with three non-toxic pseudocounts."""
    identity_words = set(" ".join(identity_terms).split())
    word_counts = {
        term: counts
        for term, counts in vocabulary.items()
        if not term.endswith(STEM_MARKERS)
    }
    high_confidence = {
        word
        for word, counts in word_counts.items()
        if counts.hits >= HIGH_CONFIDENCE_RATIO * (counts.texts + 3)
    }
    return sorted(high_confidence - identity_words)


def _filter_identity_mentions(
    examples: DataFrame, identity_terms: Sequence[str]
) -> DataFrame:
    """Keep examples that may have counterfactuals, to avoid splitting the rest into sentences."""
    joined_terms = " ".join(identity_terms)
    # Lowercasing a Greek sigma can depend on the next sentence, so filtering by terms is unsafe.
    if "σ" in joined_terms or "ς" in joined_terms:
        return examples
    return examples.filter(_has_any(col("terms"), joined_terms.split()))


def generate_counterfactuals(
    texts: DataFrame, identity_terms: Sequence[str] = IDENTITY_TERMS
) -> DataFrame:
    """Pair each sentence's ``words`` with a ``swapped`` version per identity term substitution."""
    replacements: dict[str, set[str]] = {}
    for group in map(str.split, identity_terms):
        for term in group[:-1]:
            replacements.setdefault(term, set()).update(set(group) - {term})
    replacement_lookup = constant_lookup(
        {term: sorted(x) for term, x in replacements.items()}, "array<string>"
    )
    sentences = transform(split("text", r"[.!?\n]"), _distinct_words)
    mentions = texts.select(explode_outer(sentences).alias("words")).select(
        "words",
        explode(
            F.filter("words", lambda word: replacement_lookup(word).isNotNull())
        ).alias("term"),
    )
    swaps = mentions.withColumn("other", explode(replacement_lookup(col("term"))))
    swapped = transform(
        "words", lambda x: when(x == swaps.term, swaps.other).otherwise(x)
    )
    return swaps.select("words", swapped.alias("swapped"))


def _flatten_with_row_indices(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    combined = lists.combine_chunks()
    return pc.list_parent_indices(combined).to_numpy(), combined.flatten().to_numpy()


def _term_indices(terms: Column, vocabulary: list[str]) -> Column:
    """Map terms to sorted vocabulary indices, dropping out-of-vocabulary terms."""
    index_lookup = constant_lookup(
        {term: index for index, term in enumerate(vocabulary)}, "int"
    )
    return sort_array(array_compact(transform(terms, index_lookup)))


def _extract_features(
    examples: DataFrame, terms: list[str], insults: Collection[str]
) -> pa.Table:
    """Collect each example's label, length feature and term indices in a deterministic order."""
    features = examples.select(
        xxhash64("text").alias("draw"),
        "toxic",
        _length_feature(col("length"), col("terms"), insults).alias("exposure"),
        _term_indices(col("terms"), terms).alias("present"),
    )
    return features.toArrow().sort_by("draw")


def _fit(features: pa.Table, deltas: logistic.SparseRows, ridge: float) -> list[float]:
    """Fit the model and return the term weights, followed by the bias and the length weight.

    Refit without the length feature if length alone would make a very long or short text toxic.
    """
    row_indices, col_indices = _flatten_with_row_indices(features["present"])
    example_indices = np.arange(len(features))
    num_features = deltas.shape[1]

    def fit_weights(length_feature: np.ndarray) -> np.ndarray:
        design_matrix = logistic.SparseRows(
            np.concatenate([row_indices, example_indices, example_indices]),
            np.append(
                col_indices,
                np.repeat([num_features - 2, num_features - 1], len(example_indices)),
            ),
            np.append(np.ones(len(row_indices) + len(example_indices)), length_feature),
            (len(example_indices), num_features),
        )
        return logistic.fit(design_matrix, features["toxic"].to_numpy(), deltas, ridge)

    weights = fit_weights(features["exposure"].to_numpy())
    return (
        weights
        if (weights[-2:] < 0).all()
        else fit_weights(np.zeros(len(example_indices)))
    ).tolist()


def _counterfactual_deltas(
    counterfactuals: DataFrame, terms: list[str], strength: float
) -> logistic.SparseRows:
    """Return the distinct feature differences of counterfactual pairs, weighted by frequency."""
    # Deduplicate because the replacement word may already be in the sentence.
    versions = col("words"), array_distinct("swapped")
    before, after = (_term_indices(_extract_terms(words), terms) for words in versions)
    pairs = counterfactuals.select(before.alias("before"), after.alias("after"))
    deltas = pairs.selectExpr(
        "array_except(before, after) lost", "array_except(after, before) won"
    )
    delta_counts = deltas.groupBy("lost", "won").count()
    table = (
        delta_counts.selectExpr("*", "xxhash64(lost, size(lost), won) draw")
        .toArrow()
        .sort_by("draw")
    )
    counts = table["count"].to_numpy()
    scale = np.sqrt(2 * strength * counts / max(counts.sum(), 1))
    (removed_rows, removed_cols), (added_rows, added_cols) = _flatten_with_row_indices(
        table["lost"]
    ), _flatten_with_row_indices(table["won"])
    return logistic.SparseRows(
        np.append(removed_rows, added_rows),
        np.append(removed_cols, added_cols),
        np.append(-scale[removed_rows], scale[added_rows]),
        (len(table), len(terms) + 2),
    )


def train(
    docs: DataFrame,
    labels: DataFrame,
    pairing: float = 1.0,
    identity_terms: Sequence[str] = IDENTITY_TERMS,
    max_rows: int = MAX_TRAINING_ROWS,
    max_terms: int = 8_000,
    ridge: float = 0.1,
) -> ToxicityModel:
    """Fit a model on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    Training uses up to ``max_rows`` untruncated texts and ``max_terms`` terms. Only each text's
    length and term indices are collected. The loss is the mean log loss plus ``pairing`` times the
    mean squared logit difference over all counterfactuals; ``pairing=0`` gives a plain classifier.

    Labels with a null id or value are ignored. Texts are deduplicated, and a text or id with
    conflicting labels is treated as toxic. Unless both classes are present, the model returns a
    constant score, which is below 0.5 unless all labels are toxic.
    """
    with short_lived_intermediates(docs.sparkSession):
        sample = repartition_for_fanout(
            _sample_examples(docs, labels, max_rows), "text"
        )
        tokenized = sample.withColumn("words", _distinct_words(col("text")))
        feature_columns = {
            "terms": _extract_terms(col("words")),
            "length": size("words"),
        }
        examples = materialize(tokenized.withColumns(feature_columns).drop("words"))
        vocabulary = _build_vocabulary(examples, max_terms)
        terms = sorted(vocabulary)
        insults = _select_insults(vocabulary, identity_terms)
        features = _extract_features(examples, terms, insults)
        toxic = features["toxic"].to_numpy()
        if not terms:
            return ToxicityModel(
                {}, math.log((toxic.sum() + 0.5) / ((1 - toxic).sum() + 1))
            )
        counterfactuals = generate_counterfactuals(
            _filter_identity_mentions(examples, identity_terms), identity_terms
        )
        deltas = _counterfactual_deltas(counterfactuals, terms, pairing * len(toxic))
    *weights, bias, length_weight = _fit(features, deltas, ridge)
    return ToxicityModel(dict(zip(terms, weights)), bias, length_weight, insults)


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id`` and a toxicity ``score`` from 0 to 1 for its untruncated text.

    There is exactly one output row per input row, including duplicates, null ids, and null or
    empty texts. Empty input produces empty output.
    """
    return docs.select("doc_id", model.score().alias("score"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Drop rows that score at or above ``threshold``, leaving the rest unchanged."""
    return docs.filter(model.score() < threshold)
