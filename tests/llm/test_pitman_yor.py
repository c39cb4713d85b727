"""Test the table count sampler against exact distributions and the model against raw counts."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from loglens.llm.pitman_yor import PitmanYor
from loglens.llm.seating import sample_table_counts, log_stirling
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    make_edge_case_rows,
    split_words,
)
from tests.support import assert_same_rows

WORDS = [f"w{i}" for i in range(12)]


def generate_markov_texts(count, seed):
    """Generate texts where each word usually has one of two successors, plus a few rare words."""
    rng, texts = random.Random(seed), []
    for _ in range(count):
        state, words = 0, []
        for _ in range(rng.randrange(40)):
            state = (state + rng.choice([1, 1, 1, 5, rng.randrange(12)])) % 12
            words.append(
                WORDS[state] if rng.random() > 0.01 else f"rare{rng.randrange(25)}"
            )
        texts.append(" ".join(words))
    return texts


def compute_unigram_metrics(texts, train_texts):
    counts = Counter(
        token for text in train_texts for token in [*split_words(text), None]
    )
    total = counts.total() + 0.5 * (len(counts) + 1)
    for tokens in ([*split_words(text), None] for text in texts):
        score = sum(math.log10((counts[token] + 0.5) / total) for token in tokens)
        yield len(tokens), sum(
            token in counts for token in tokens
        ), counts.total(), score


def score_with_reference_sampler(train_texts, texts, strength=10.0, sweeps=8):
    """Return the log10 probability of ``texts`` using the standard per-customer Gibbs sampler."""
    rng = random.Random(0)
    bigrams = [bigram for text in train_texts for bigram in get_bigrams(text)]
    word_counts = Counter(word for _, word in bigrams)
    counts_of_counts = [
        Counter(counts.values()) for counts in (word_counts, Counter(bigrams))
    ]
    discounts = [
        (freq[1] + 1) / (freq[1] + 2 * freq[2] + 2) for freq in counts_of_counts
    ]
    tables = {}
    n_tables = Counter()
    n_customers = Counter()

    def get_table_weights(context, word):
        discount = discounts[len(context)]
        backoff_prob = (
            get_probability((), word) if context else 1 / (len(word_counts) + 1)
        )
        occupied_weights = [
            size - discount for size in tables.setdefault((context, word), [])
        ]
        return [
            *occupied_weights,
            (strength + discount * n_tables[context]) * backoff_prob,
        ]

    def get_probability(context, word):
        return sum(get_table_weights(context, word)) / (strength + n_customers[context])

    def update_seating(context, word, delta):
        weights = (
            get_table_weights(context, word) if delta > 0 else tables[context, word]
        )
        sizes = [*tables[context, word], 0]
        sizes[rng.choices(range(len(weights)), weights)[0]] += delta
        tables[context, word] = [size for size in sizes if size]
        n_customers[context] += delta
        if len(tables[context, word]) != len(sizes) - 1:
            n_tables[context] += delta
            if context:
                update_seating((), word, delta)

    for sweep in range(sweeps):
        for bigram in bigrams:
            for delta in (-1, 1) if sweep else (1,):
                update_seating(*bigram, delta)
    return sum(
        math.log10(get_probability(*bigram))
        for text in texts
        for bigram in get_bigrams(text)
    )


def get_bigrams(text):
    words = split_words(text)
    return [
        ((prev_word,), word) for prev_word, word in zip([None, *words], [*words, None])
    ]


def test_stirling_numbers_sum_over_seating_arrangements():
    # Four customers at two tables: four ways as 3 + 1, and three ways as 2 + 2.
    assert math.exp(log_stirling(4, 0.3)[4, 2]) == pytest.approx(
        4 * 0.7 * 1.7 + 3 * 0.7**2
    )


@pytest.mark.parametrize("customers", [2, 7, 256, 257, 1500])
@pytest.mark.parametrize("odds", [0.01, 1.0, 8.0, 300.0])
@pytest.mark.parametrize("discount", [0.3, 0.85])
def test_sampled_table_counts_match_exact_distribution(customers, odds, discount):
    table_counts = np.arange(customers + 1)
    log_weights = log_stirling(customers, discount)[
        customers
    ] + table_counts * math.log(odds)
    exact_probs = np.exp(log_weights - np.logaddexp.reduce(log_weights))
    mean = exact_probs @ table_counts
    stddev = math.sqrt(exact_probs @ (table_counts - mean) ** 2)
    sampler_inputs = np.full(5000, customers), np.full(5000, odds)
    samples = sample_table_counts(*sampler_inputs, discount, np.random.default_rng(0))
    assert samples.mean() == pytest.approx(mean, rel=0.05)
    assert samples.std() == pytest.approx(stddev, rel=0.1, abs=0.2)


def test_scores_match_unigram_counts_and_reference_sampler(spark):
    texts = generate_markov_texts(200, 0)
    docs = documents(spark, texts)
    is_train = F.col("doc_id") < 100
    rows = sorted(PitmanYor(chunk_bytes=2000).score(docs, is_train).collect())
    metrics = [
        (r.doc_id, r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in rows
    ]
    expected = enumerate(compute_unigram_metrics(texts, texts[:100]))
    assert_same_rows(metrics, [(doc_id, *values) for doc_id, values in expected])

    held_out_score = sum(row.score for row in rows[100:])
    assert held_out_score > 0.7 * sum(row.base_score for row in rows[100:])
    assert held_out_score == pytest.approx(
        score_with_reference_sampler(texts[:100], texts[100:]), rel=0.01
    )

    rescored_df = PitmanYor(chunk_bytes=2000, fan_out=2).score(
        docs.repartition(5), is_train
    )
    assert_same_rows(rescored_df.collect(), rows)


def test_probabilities_of_all_texts_sum_to_one(spark):
    train_texts = [
        " ".join(filter(WORDS.__contains__, text.split()))
        for text in generate_markov_texts(80, 1)
    ]
    words = [*WORDS, "unknown"]
    eval_texts = [
        "",
        *words,
        *[f"{first} {second}" for first in words for second in words],
    ]
    docs = documents(spark, eval_texts + train_texts)
    scores_df = PitmanYor(chunk_bytes=500).score(
        docs, F.col("doc_id") >= len(eval_texts)
    )
    probs = np.array(
        [10**row.score for row in sorted(scores_df.collect())][: len(eval_texts)]
    )
    p_empty, p_one_word, p_two_words = np.split(probs, [1, 1 + len(words)])
    # Appending a word multiplies a text's probability by a factor that depends on its last word.
    factors = p_two_words.reshape(len(words), -1) / p_one_word[:, None]
    p_nonempty = p_one_word @ np.linalg.inv(np.eye(len(words)) - factors)
    assert p_empty.sum() + p_nonempty.sum() == pytest.approx(1, abs=1e-9)


def test_handles_edge_case_rows(spark):
    scores_df = PitmanYor().score(make_edge_case_documents(spark), F.col("doc_id") != 9)
    texts = [row[1] for row in make_edge_case_rows()]
    train_texts = [row[1] for row in make_edge_case_rows() if row[0] not in (9, None)]
    expected = [
        (row[0], *values)
        for row, values in zip(
            make_edge_case_rows(), compute_unigram_metrics(texts, train_texts)
        )
    ]
    metrics_df = scores_df.select(
        "doc_id", "n_tokens", "n_known", "train_tokens", "base_score"
    )
    assert_same_rows(metrics_df.collect(), expected)
    assert all(-math.inf < row.score < 0 for row in scores_df.collect())


def test_scores_are_zero_without_training_data(spark):
    scores_df = PitmanYor(burn_in=0, samples=1).score(
        documents(spark, ["a b", None]), F.lit(False)
    )
    assert {
        (row.n_known, row.base_score, row.score) for row in scores_df.collect()
    } == {(0, 0, 0)}
