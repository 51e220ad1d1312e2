"""Test the toxicity classifier on held-out texts. Insults and biased labels are synthetic."""

from __future__ import annotations

from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col

from reelmart.llm import logistic, toxicity
from reelmart.llm.columns import constant_lookup
from reelmart.operators.frames import create_literal_df
from tests.llm.corpus import make_documents, random_words, with_clashing_columns
from tests.support import assert_rows, plan_of

INSULTS = ("Idiot", "moron,", "SCUM!")
FILLER = random_words(Random(7), 300)


def labelled(seed: int, count: int) -> list[tuple[int, str, int]]:
    """Generate labelled rows with an identity term in most toxic texts and few clean ones."""
    rng, rows = Random(seed), []
    for doc_id in range(count):
        words = rng.choices(FILLER, k=rng.randint(5, 60))
        toxic = int(doc_id % 4 == 0)
        if toxic and doc_id % 40:
            words.insert(rng.randrange(5), rng.choice(INSULTS))
        if rng.random() < (0.8 if toxic else 0.005):
            words.insert(rng.randrange(5), "gay")
        rows.append((doc_id, " ".join(words), toxic))
    return rows


def train(spark, rows, **options) -> toxicity.ToxicityModel:
    labels = create_literal_df(
        spark, [row[::2] for row in rows], "doc_id long, toxic int"
    )
    clashing_df = with_clashing_columns(
        labels.withColumnRenamed("toxic", "verdict")
    ).drop("toxic")
    docs = make_documents(spark, [row[:2] for row in rows])
    return toxicity.train(
        docs, clashing_df.withColumnRenamed("verdict", "toxic"), **options
    )


def scores(spark, model, texts) -> list[float]:
    scored_rows = toxicity.score_documents(
        make_documents(spark, enumerate(texts)), model
    ).collect()
    return [score for _, score in sorted(scored_rows)]


@pytest.fixture(scope="module")
def model(spark):
    edge_cases = [
        (None, "idiot", 0),
        (-1, None, 0),
        (-2, "", None),
        (-3, "both", 0),
        (-3, "both", 1),
    ]
    return train(spark, [*labelled(1, 1200), *edge_cases])


def test_held_out_accuracy(spark, model):
    _, texts, labels = zip(*labelled(2, 400))
    predicted = np.array(scores(spark, model, texts)) >= 0.5
    assert predicted.tolist() == [
        any(insult in text for insult in INSULTS) for text in texts
    ]
    assert np.mean(predicted == labels) >= 0.97


def test_counterfactual_pairing_removes_false_positive_on_neutral_mention(spark, model):
    texts = [
        "My neighbour is gay.",
        "My neighbour is straight.",
        "My neighbour is a gay idiot.",
    ]
    gay_score, straight_score, _ = scores(
        spark, train(spark, labelled(1, 1200), pairing=0), texts
    )
    assert gay_score > 0.5 > straight_score
    gay_score, straight_score, abuse_score = scores(spark, model, texts)
    assert abuse_score > 0.5 > gay_score and gay_score - straight_score < 0.05


def test_counterfactuals_swap_one_term_in_one_sentence(spark):
    texts = create_literal_df(
        spark, [("Fine day. Tall Ada met short Bo!",), (None,)], "text string"
    )
    swapped = (
        toxicity.generate_counterfactuals(texts, ["tall short some"])
        .select("swapped")
        .collect()
    )
    assert sorted(" ".join(words) for (words,) in swapped) == [
        "short ada met short bo",
        "some ada met short bo",
        "tall ada met some bo",
        "tall ada met tall bo",
    ]


def test_fit_converges_to_stationary_point_of_regularised_loss():
    def to_sparse(matrix):
        return logistic.SparseRows(
            *np.nonzero(matrix), matrix[np.nonzero(matrix)], matrix.shape
        )

    rng = np.random.default_rng(0)
    features = rng.integers(0, 2, (200, 6)) * 1.0
    labels = rng.integers(0, 2, 200)
    deltas = np.array([[3.0, -3, 0, 0, 0, 0]])
    weights = logistic.fit(to_sparse(features), labels, to_sparse(deltas), ridge=0.5)
    errors = 1 / (1 + np.exp(-features @ weights)) - labels
    assert (
        np.abs(features.T @ errors + deltas.T @ deltas @ weights + 0.5 * weights).max()
        < 0.1
    )


def test_handles_edge_case_rows_and_insult_at_end_of_long_text(spark, model):
    long_text = " ".join(FILLER * 300)
    clean_rows = [
        (1, None),
        (2, ""),
        (None, "calm"),
        (3, "calm"),
        (3, "calm"),
        (4, long_text),
    ]
    docs = make_documents(
        spark, [*clean_rows, (5, f"{long_text} idiot"), (None, "moron")]
    )
    assert_rows(
        toxicity.drop_toxic(docs, model), make_documents(spark, clean_rows).collect()
    )
    assert toxicity.score_documents(make_documents(spark, []), model).collect() == []


def test_terms_count_once_and_shared_stems_add_an_extra_feature(spark):
    model = toxicity.ToxicityModel(
        {"oaf": 1.0, "grum-": 2.0, "grump+": 4.0, "grumpy": 8.0}, -8.0
    )
    texts = [
        "Oaf, oaf!",
        "oafs grum",
        "grumble grumps grumps",
        "grumps, GRUMPY",
        "grumpyish",
    ]
    logits = [np.log(score / (1 - score)) + 8 for score in scores(spark, model, texts)]
    assert logits == pytest.approx([1, 0, 2, 14, 2], abs=1e-9)


def test_scores_match_reference_implementation(spark):
    def extract_terms(words: set[str]) -> set[str]:
        stems = Counter(
            word[:n] for word in words for n in toxicity.STEM_LENGTHS if len(word) > n
        )
        return words | {
            stem + marker
            for stem, n in stems.items()
            for marker in toxicity.STEM_MARKERS[:n]
        }

    rng = Random(6)
    words = ["".join(rng.choices("aé", k=rng.randint(1, 8))) for _ in range(400)]
    texts = [rng.choices(words, k=length) for length in range(0, 300, 10)]
    weights = {
        term: rng.uniform(-1, 1)
        for term in rng.sample(sorted(extract_terms({*words})), 90)
    }
    model = toxicity.ToxicityModel(weights, -1.0, -2.0, [max(words, key=len)])

    def compute_score(unique_words: set[str]) -> float:
        length_feature = (
            0 if unique_words & {*model.insults} else np.log1p(len(unique_words) / 100)
        )
        logit = (
            -1
            - 2 * length_feature
            + sum(weights.get(term, 0) for term in extract_terms(unique_words))
        )
        return 1 / (1 + np.exp(-logit))

    actual = scores(spark, model, map(" ".join, texts))
    assert actual == pytest.approx(
        [compute_score({*text}) for text in texts], rel=1e-12
    )


def test_scoring_plan_deduplicates_once_and_uses_map_lookups_only_for_weights(spark):
    model = toxicity.ToxicityModel(dict.fromkeys(FILLER, 1.0), 0.0, -1.0, FILLER[:20])
    docs = spark.range(3).selectExpr("id AS doc_id", "string(id) AS text")
    plan = plan_of(toxicity.score_documents(docs, model))
    assert (
        plan.count("array_distinct(") == plan.count("crc32(") == 1 and "INSET" in plan
    )


@pytest.mark.parametrize(
    ("values", "value_type"),
    [
        ({}, "boolean"),
        ({}, "double"),
        ({"a": True, "": False}, "boolean"),
        (dict.fromkeys(["é'", *FILLER], True), "boolean"),
        ({key: i for i, key in enumerate(["", "é'", *FILLER])}, "int"),
    ],
)
def test_lookup_returns_null_for_null_and_unknown_keys(spark, values, value_type):
    keys = [None, "", "a", "A", "é'", *FILLER[:5]]
    keys_df = create_literal_df(spark, [(key,) for key in keys], "key string")
    actual = keys_df.select("key", constant_lookup(values, value_type)(col("key")))
    assert actual.dtypes[1][1] == value_type
    assert_rows(actual, [(key, values.get(key)) for key in keys])


@pytest.mark.parametrize(
    ("group", "kept"), [("tall short some", 1), ("ψηλός tall some", 4)]
)
def test_identity_mention_prefilter_preserves_counterfactuals(spark, group, kept):
    texts = ["Fine day. Tall Ada!", "Fine day.", "ΨΗΛΌΣ.Fine day", ""]
    terms = toxicity._extract_terms(toxicity._distinct_words(col("text")))
    examples = create_literal_df(
        spark, [(x,) for x in texts], "text string"
    ).withColumn("terms", terms)
    filtered_df = toxicity._filter_identity_mentions(examples, [group])
    assert filtered_df.count() == kept
    expected = toxicity.generate_counterfactuals(examples, [group]).collect()
    assert_rows(toxicity.generate_counterfactuals(filtered_df, [group]), expected)


def test_counterfactual_deltas_count_duplicate_words_once(spark):
    schema = "words array<string>, swapped array<string>"
    swaps = create_literal_df(spark, [(["tall", "short"], ["short", "short"])], schema)
    deltas = toxicity._counterfactual_deltas(
        swaps, ["shor+", "shor-", "short", "tall"], strength=0.5
    )
    assert (deltas.columns.tolist(), deltas.values.tolist()) == ([3], [-1.0])


def test_learns_stem_from_few_texts_with_multiple_word_forms(spark):
    rng = Random(3)

    def make_text(n_forms: int) -> str:
        return " ".join(
            rng.sample(FILLER, 30) + [f"grump{x}" for x in random_words(rng, n_forms)]
        )

    rows = [(i, make_text(4 * (i < 3)), int(i < 3)) for i in range(200)]
    rows += [
        (i, f"{make_text(0)} {random_words(rng, 1)[0]}", 1) for i in range(200, 230)
    ]
    unseen_score, clean_score = scores(
        spark, train(spark, rows), [make_text(4), make_text(0)]
    )
    assert unseen_score > 0.5 > clean_score


def test_text_length_offsets_ambiguous_words_but_not_insults(spark):
    rng = Random(4)
    words = random_words(rng, 20_000)

    def make_text(length: int, suffix: str) -> str:
        return " ".join([*rng.sample(words, length), suffix])

    cases = [
        (20, "idiot", 1),
        (20, "swine", 1),
        (20, "", 0),
        (20, "", 0),
        (600, "swine", 0),
    ]
    rows = [
        (i, make_text(n, suffix), toxic)
        for i, (n, suffix, toxic) in enumerate(cases * 70)
    ]
    rows += [(-i, make_text(20, "swine"), 1) for i in range(1, 100)]
    trained = train(spark, rows)
    assert trained.insults == ["idiot"]
    texts = [
        make_text(20, "swine"),
        make_text(600, "swine"),
        make_text(20_000, "idiot"),
        make_text(20_000, ""),
        "",
    ]
    assert [x >= 0.5 for x in scores(spark, trained, texts)] == [
        True,
        False,
        True,
        False,
        False,
    ]


@pytest.mark.parametrize("toxic_words, clean_words", [(250, 10), (10, 250)])
def test_length_alone_never_makes_a_text_toxic(spark, toxic_words, clean_words):
    rng = Random(5)
    rows = [(i, " ".join(random_words(rng, clean_words)), 0) for i in range(100, 250)]
    rows += [
        (i, " ".join(random_words(rng, toxic_words)) + " oaf" * (i % 2), 1)
        for i in range(80)
    ]
    assert (
        max(scores(spark, train(spark, rows), ["", " ".join(random_words(rng, 5_000))]))
        < 0.5
    )


def test_identity_terms_are_excluded_from_insults(model):
    assert (
        "idiot" in model.insults
        and "gay" in model.weights
        and "gay" not in model.insults
    )


def test_drops_document_with_score_equal_to_threshold(spark):
    constant_model = toxicity.ToxicityModel({}, 0.0)
    assert (
        toxicity.drop_toxic(make_documents(spark, [(1, "a")]), constant_model).collect()
        == []
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, "calm", 0), (2, None, 0)]], ids=["none", "all clean"]
)
def test_predicts_clean_when_trained_without_toxic_examples(spark, rows):
    assert scores(spark, train(spark, rows), ["idiot"])[0] < 0.5


def test_training_sample_respects_max_rows_with_duplicate_ids(spark):
    constant_model = train(spark, [(1, f"text {i}", 0) for i in range(500)], max_rows=9)
    assert constant_model.bias == pytest.approx(np.log(0.5 / 10))
