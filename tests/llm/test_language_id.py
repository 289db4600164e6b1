"""Tests for the conditional random field (CRF) and language identification."""

import random
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from stockcast.llm.crf import (
    Crf,
    _forward_backward_by_block,
    _forward_backward_by_chain,
)
from stockcast.llm.language_id import (
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from stockcast.llm.words import split_words
from tests.compare import index_by_key, collect_records
from tests.llm.samples import make_documents_df, has_extra_columns

# Three synthetic languages.
SYLLABLES = {"aa": "ka ti mo ru a", "bb": "sch ei un ge a", "cc": "жа ли но ве a"}


def generate_text(lang, num_words, seed=0):
    rng = random.Random(f"{lang}{seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang].split(), k=3)) for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def lessons():
    rows = [
        (n, generate_text(lang, 150, n), lang)
        for lang in SYLLABLES
        for n in range(1, 30)
    ]
    return [
        *rows,
        (None, generate_text("aa", 50), None),
        (0, None, "dd"),
        (0, "12 34", "ee"),
    ]


@pytest.fixture(scope="module")
def model(spark, lessons):
    return fit_language_model(make_documents_df(spark, lessons), texts_per_language=20)


@pytest.mark.parametrize(
    "forward_backward", [_forward_backward_by_block, _forward_backward_by_chain]
)
def test_marginals_match_sum_over_all_label_sequences(forward_backward):
    rng = np.random.default_rng(1)
    offsets = np.array([0, 0, 7, 8, 14, 14])
    potentials = rng.random((14, 3))
    transitions = rng.random((3, 3))
    expected = np.zeros_like(potentials)
    for start, end in pairwise(offsets):
        for labels in product(range(3), repeat=end - start):
            indices = (np.arange(start, end), np.array(labels, int))
            transition_scores = [
                transitions[label_pair] for label_pair in pairwise(labels)
            ]
            expected[indices] += potentials[indices].prod() * np.prod(transition_scores)
    actual = np.prod(forward_backward(potentials, offsets, transitions), axis=0)
    assert actual / actual.sum(1)[:, None] == pytest.approx(
        expected / expected.sum(1)[:, None]
    )


def test_gradients_match_finite_differences():
    crf = Crf.untrained(["x", "y"], pa.array(["ab"]), np.array([[True, False]]))
    weight_groups = [crf.feature_weights, crf.lexicon_weights, crf.transitions]
    for weights in weight_groups:
        weights += np.random.default_rng(2).normal(0, 0.3, weights.shape)
    words = split_words(pa.array(["ab abcd c ab"]))
    true_labels = (0, 1, 1, 0)

    def log_likelihood():
        potentials = crf._potentials(crf._features(words.vocabulary))[words.codes]
        scores = {
            labels: potentials[range(4), labels].prod()
            * np.exp(
                sum(crf.transitions[label_pair] for label_pair in pairwise(labels))
            )
            for labels in product((0, 1), repeat=4)
        }
        return np.log(scores[true_labels] / sum(scores.values()))

    for weights, (row_indices, row_gradients) in zip(
        weight_groups, crf.gradients(words, np.array(true_labels)), strict=True
    ):
        gradient = np.zeros(weights.shape)
        gradient[row_indices] = row_gradients
        index = np.unravel_index(np.abs(gradient).argmax(), weights.shape)
        baseline = log_likelihood()
        weights[index] += 1e-3
        assert (log_likelihood() - baseline) / 1e-3 == pytest.approx(
            gradient[index], rel=0.02
        )
        weights[index] -= 1e-3


def test_detects_language_switches_at_word_level(spark, model):
    first = generate_text("bb", 10)
    middle = generate_text("aa", 15)
    last = generate_text("cc", 10).upper()
    mixed_text = f"{first} {middle} 42 {middle}\n{last}"
    long_text = f"{generate_text('aa', 20_000)} {generate_text('cc', 180_000)}"
    results_by_doc = index_by_key(
        collect_records(
            identify_languages(
                make_documents_df(spark, [(1, mixed_text), (2, long_text)]), model
            )
        ),
        "doc_id",
    )
    segments = [tuple(segment.values()) for segment in results_by_doc[1]["segments"]]
    assert segments == [("bb", 0, 10), ("aa", 10, 41), ("cc", 41, 51)]
    assert [
        (results_by_doc[n]["lang_pred"], round(results_by_doc[n]["score"], 1))
        for n in results_by_doc
        if n == 1
    ] == [("aa", 0.6)]
    assert (results_by_doc[2]["lang_pred"], round(results_by_doc[2]["score"], 1)) == (
        "cc",
        0.9,
    )
    assert (model.transitions.argmax(1) == range(3)).all()


def test_model_is_independent_of_row_order_and_duplicates(spark, lessons, model):
    retrained_model = fit_language_model(
        make_documents_df(spark, lessons[::-1] * 2, 7), texts_per_language=20
    )
    assert retrained_model.labels == model.labels == list(SYLLABLES)
    assert np.array_equal(retrained_model.feature_weights, model.feature_weights)


def test_texts_without_letters_are_undetermined(spark, model):
    docs_df = make_documents_df(
        spark, [(None, text) for text in (None, "", " \n", "12 ... 😀", None)], 5
    )
    rows = collect_records(
        identify_languages(docs_df.withColumnRenamed("key", "score"), model)
    )
    assert [(r["lang_pred"], r["score"], r["segments"]) for r in rows] == [
        ("und", 0.0, [])
    ] * 5
    assert identify_languages(make_documents_df(spark, []), model).collect() == []


def test_fits_300_languages_and_drops_rare_labels(spark):
    def generate_cjk_text(lang_index, seed):
        rng = random.Random(seed)
        letters = [chr(0x4E00 + 2 * lang_index + n) for n in range(2)]
        return " ".join("".join(rng.choices(letters, k=2)) for _ in range(4))

    rows = [(n, generate_cjk_text(n % 300, n), f"l{n % 300}") for n in range(1500)]
    rows += [(n, generate_cjk_text(n, n), f"stray{n}") for n in range(300, 350)]
    model = fit_language_model(
        make_documents_df(spark, rows), sample_texts=600, sample_languages=300
    )
    holdout_df = make_documents_df(
        spark, [(n, generate_cjk_text(n, -n), f"l{n}") for n in range(300)]
    )
    is_correct = [
        row["lang_pred"] == row["lang"]
        for row in collect_records(identify_languages(holdout_df, model))
    ]
    assert len(model.labels) == 300 and np.mean(is_correct) >= 0.98


def test_tied_scores_resolve_to_first_language(spark):
    untrained_model = Crf.untrained(
        ["aa", "bb"], pa.array([], pa.string()), np.zeros((0, 2), bool)
    )
    [row] = identify_languages(
        make_documents_df(spark, [(1, "any words")]), untrained_model
    ).collect()
    assert (row.lang_pred, row.score) == ("aa", 0.5)


def test_filters_documents_by_language(spark, model):
    multilingual_text = " ".join(generate_text(lang, 20) for lang in SYLLABLES)
    docs_df = make_documents_df(
        spark,
        list(
            enumerate(
                [
                    generate_text("aa", 9),
                    generate_text("bb", 9),
                    multilingual_text,
                    "1",
                    None,
                ]
            )
        ),
    )

    def get_retained_ids(*args):
        rows = collect_records(filter_by_language(docs_df, *args))
        return sorted(row["doc_id"] for row in rows if has_extra_columns(row))

    untrained_model = fit_language_model(docs_df)
    assert (
        get_retained_ids(model),
        get_retained_ids(model, ["bb"]),
        get_retained_ids(untrained_model),
    ) == ([0, 1], [1], [0, 1, 2])
    assert {
        row.lang_pred for row in identify_languages(docs_df, untrained_model).collect()
    } == {"und"}
