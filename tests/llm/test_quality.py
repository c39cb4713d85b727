"""Test quality metrics against a Python reference, plus rule ordering and short-circuiting."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from loglens.llm import quality
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    column,
    documents,
    make_edge_case_documents,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import get_physical_plan, collect_sorted_rows

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def compute_reference_metrics(text):
    words = split_words(text, lower=False)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeat_starts = [i for i, ngram in enumerate(ngrams) if counts[ngram] > 1]
    repeat_positions = {i + offset for i in repeat_starts for offset in range(5)}
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeat_positions),
    )


def test_metrics_match_reference(spark):
    rng = random.Random(0)
    fragments = ["a ", "a ", "b ", "b\n", "A\t", "\n", " \n", "é#\r\n", "😀<>"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(90))) for _ in range(400)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a " * 5,
        "a " * 6,
        f"{generate_text(20_000)} {generate_text(3000)}",
    ]
    result_df = quality.apply_rules(documents(spark, texts), measures=METRIC_COLUMNS)
    assert collect_sorted_rows(result_df.select("doc_id", *METRIC_COLUMNS)) == [
        (doc_id, *compute_reference_metrics(text)) for doc_id, text in enumerate(texts)
    ]
    assert not re.search("Python|Arrow|Pandas|Exchange", get_physical_plan(result_df))


def test_each_rule_rejects_matching_low_quality_text(spark):
    cases = [
        (generate_text(10), None),
        (generate_text(9), "too_short"),
        (f"{generate_text(45)} {generate_text(5)}", None),
        (f"{generate_text(44)} {generate_text(5)}", "repeated_words"),
        (
            "".join(f"{generate_text(20, n)}\nmenu\nhome\n" for n in range(9)),
            "repeated_lines",
        ),
        (generate_text(50).replace(" ", "# "), "symbols"),
        (generate_text(50).upper(), "shouting"),
        (generate_text(50, letters="0123456789"), "few_letters"),
        (
            " ".join(generate_text(6, n).replace(" ", "") for n in range(20)),
            "word_length",
        ),
    ]
    result_df = quality.apply_rules(documents(spark, [text for text, _ in cases]))
    assert column(result_df, "rejected_by") == [reason for _, reason in cases]


def test_rules_are_ordered_by_marginal_rejections_per_cost(spark):
    docs = documents(spark, [f"{n % 10} {generate_text(1500, n)}" for n in range(200)])
    rules = {
        "dear": lambda m: (m["n_repeat_words"] >= 0) & (m["text"] < "6"),
        "redundant": lambda m: (m["n_repeat_words"] >= 0) & (m["text"] < "1"),
        "cheap": lambda m: m["text"] < "5",
    }
    cascade = quality.plan_cascade(docs, rules)
    assert [(step.rule, step.rejected) for step in cascade] == [
        ("cheap", 0.5),
        ("dear", 0.2),
        ("redundant", 0.0),
    ]


def test_rules_short_circuit_after_first_rejection(spark):
    rules = {
        "first": lambda m: m["n_words"] > 0,
        "second": lambda m: F.raise_error(m["text"]).isNull(),
    }
    result_df = quality.apply_rules(documents(spark, ["word"]), rules, sample_rows=0)
    assert column(result_df, "rejected_by") == ["first"]


def test_handles_edge_case_rows(spark):
    kept_flags = [
        row.kept
        for row in quality.apply_rules(make_edge_case_documents(spark)).collect()
    ]
    assert kept_flags == [
        len(split_words(row[1])) >= 10 for row in make_edge_case_rows()
    ]
