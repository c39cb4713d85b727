"""Test cross-parsing against a naive substring search, and predictions on synthetic languages."""

from __future__ import annotations

import math

import pytest
from hypothesis import given
from hypothesis import strategies as st

from loglens.llm.language_id import (
    SEGMENT_BYTES,
    LanguageModel,
    identify_languages,
    train_language_models,
    build_suffix_automaton,
)
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    column,
    documents,
    make_edge_case_documents,
    make_edge_case_rows,
    generate_text,
)
from tests.support import make_df

# Alphabets of three synthetic languages.
ALPHABETS = {"one": "aeinst", "two": "aeinsk", "three": "äeinrß"}


def count_phrases(text, reference_text):
    num_phrases = start = 0
    while start < len(text):
        end = start + 1
        while (
            end < len(text)
            and end % SEGMENT_BYTES
            and text[start : end + 1] in reference_text
        ):
            end += 1
        num_phrases, start = num_phrases + 1, end
    return num_phrases


@given(st.text("abc", min_size=1, max_size=40), st.text("abc", max_size=6))
def test_suffix_automaton_accepts_exactly_the_substrings(reference_text, query):
    transitions = {
        (state, byte): target
        for state, byte, target in build_suffix_automaton(reference_text.encode())
    }
    state = 0
    for byte in query.encode():
        state = transitions.get((state, byte))
    assert (state is not None) == (query in reference_text)
    assert len(transitions) <= 3 * len(reference_text)


def test_cross_parsing_uses_longest_matches(spark):
    reference_text = generate_text(300, letters="abcd")
    model = LanguageModel(
        "own", len(reference_text), build_suffix_automaton(reference_text.encode())
    )
    texts = [
        reference_text,
        *[
            generate_text(num_words, num_words, "abcde")
            for num_words in (1, 2, 50, 90, 3000)
        ],
    ]
    bits_per_byte = column(
        identify_languages(documents(spark, texts), [model]), "bits_per_byte"
    )
    bits_per_phrase = math.log2(len(reference_text)) + 8
    assert bits_per_byte == pytest.approx(
        [count_phrases(t, reference_text) * bits_per_phrase / len(t) for t in texts]
    )


def test_classifies_unseen_texts_despite_class_imbalance(spark):
    labels = ["one"] * 900 + ["two"] * 20 + ["three"]
    rows = [
        (n, generate_text(60, n, ALPHABETS[name]), name, None, None)
        for n, name in enumerate(labels)
    ]
    train_df = make_df(spark, rows, DOCUMENTS_SCHEMA)
    models = train_language_models(train_df, sample_rows=50)
    assert max(model.specimen_bytes for model in models) < 50 * 60 * 7
    retrained_models = train_language_models(train_df.repartition(5), sample_rows=50)
    assert [model.moves.tolist() for model in retrained_models] == [
        model.moves.tolist() for model in models
    ]

    texts = [
        generate_text(40, 5000, letters).upper().replace(" ", "!! ")
        for letters in ALPHABETS.values()
    ]
    mixed_text = f"{generate_text(2000, 5001, ALPHABETS['one'])} {generate_text(20_000, 5002, ALPHABETS['two'])}"
    predictions_df = identify_languages(documents(spark, [*texts, mixed_text]), models)
    assert column(predictions_df, "lang_pred") == [*ALPHABETS, "two"]


def test_breaks_ties_by_model_order(spark):
    identical_models = [
        LanguageModel(name, 3, build_suffix_automaton(b"abc"))
        for name in ("first", "second")
    ]
    row = identify_languages(documents(spark, ["abab"]), identical_models).first()
    assert (row.lang_pred, row.score) == ("first", 0.5)


def test_handles_edge_case_rows(spark):
    docs_df = make_edge_case_documents(spark)
    rows = identify_languages(docs_df, train_language_models(docs_df)).collect()
    has_letter = [any(map(str.isalpha, row[1] or "")) for row in make_edge_case_rows()]
    assert (
        [row.lang_pred != "und" for row in rows]
        == [row.score > 0 for row in rows]
        == has_letter
    )


def test_predicts_undetermined_without_training_data(spark):
    predictions_df = identify_languages(
        documents(spark, ["text"]), train_language_models(documents(spark, []))
    )
    assert column(predictions_df, "lang_pred") == ["und"]
