"""Test license name matching against a naive search, and detection of exact and edited notices."""

from __future__ import annotations

import random
import re

import pytest

from loglens.llm.license_templates import FAMILY_NAMES, TEMPLATES, LicenseTemplate
from loglens.llm.licenses import find_licenses
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    column,
    documents,
    make_edge_case_documents,
    make_edge_case_rows,
    generate_text,
)

MIT_NOTICE = next(
    template.text for template in TEMPLATES if template.text.startswith("Permission is")
)


def split(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def test_license_name_matches_equal_naive_search(spark):
    rng = random.Random(0)
    fragments = (
        "GNU general/public|gnu|License|license|apache|CC|cc|by|MIT|mité|2|x".split("|")
    )
    texts = EDGE_CASE_TEXTS + [
        "".join(
            rng.choice(fragments) + rng.choice(" _-\n.")
            for _ in range(rng.randrange(25))
        )
        for _ in range(600)
    ]
    tokenized_names = [split(name.text) for name in FAMILY_NAMES]
    rows = sorted(find_licenses(documents(spark, texts), FAMILY_NAMES).collect())
    for row, words in zip(rows, map(split, texts), strict=True):
        assert row.n_words == len(words)
        assert [(match.start, match.end, match.template) for match in row.licenses] == [
            (start, start + len(name), template_index)
            for start in range(len(words))
            for template_index, name in enumerate(tokenized_names)
            if words[start : start + len(name)] == name
        ]


def test_detects_every_template_at_end_of_long_text(spark):
    docs_df = documents(
        spark, [f"{generate_text(5000)}\n{template.text}" for template in TEMPLATES]
    )
    for template_index, matches in enumerate(
        column(find_licenses(docs_df), "licenses")
    ):
        assert (template_index, 5000, 1.0) in [
            (m.template, m.start, m.score) for m in matches
        ]


def test_notice_matching_tolerates_edits_but_requires_key_phrases(spark):
    texts = [
        MIT_NOTICE.replace("a copy", "a printed or digital copy").replace(
            "associated", "its"
        ),
        MIT_NOTICE.removeprefix("Permission "),
        MIT_NOTICE.replace("is hereby", "is not hereby"),
        " ".join(sorted(MIT_NOTICE.split())),
        MIT_NOTICE[:100],
        MIT_NOTICE[100:],
    ]
    matches_by_doc = column(find_licenses(documents(spark, texts)), "licenses")
    assert [
        [(m.label, m.start) for m in matches] for matches in matches_by_doc[:2]
    ] == [[("mit", 0)]] * 2
    assert not any(matches_by_doc[2:])
    assert all(0.75 <= matches[0].score < 1 for matches in matches_by_doc[:2])


def test_key_phrases_distinguish_license_versions(spark):
    notice = next(
        template.text for template in TEMPLATES if "either version 3" in template.text
    )
    [matches] = column(find_licenses(documents(spark, [notice])), "licenses")
    assert {match.label for match in matches} == {"gpl", "gpl-3.0"}


def test_rejects_key_phrase_missing_from_template(spark):
    with pytest.raises(ValueError, match="key phrase"):
        find_licenses(
            documents(spark, []),
            [LicenseTemplate("own", "free to use", ("at a price",))],
        )


def test_handles_edge_case_rows(spark):
    rows = find_licenses(make_edge_case_documents(spark)).collect()
    assert [(r.n_words, r.licenses) for r in rows] == [
        (len(split(r[1])), []) for r in make_edge_case_rows()
    ]
