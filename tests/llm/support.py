"""Small corpora and helpers for testing the corpus operators. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Hashable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = """
    id key node size count group kept copies target shard slot score secrets licenses token_ids
    decoded n_words rejected_by component lot name weight part learned held_out lang_pred vector
""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "x",
    "\0",
    "İ K ß Σ",
    "a\xa0b\x85c\u2028d\x1ce",
    "😀 😀\n😀",
]


def generate_text(
    num_words: int, seed: int = 0, letters: str = "abcdefghijklmnoprstu"
) -> str:
    """Generate ``num_words`` random words of two to eight characters from ``letters``."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a DataFrame of ``texts`` with IDs starting at 0, coalesced to three partitions."""
    rows = [
        (doc_id, text, "en", "web", len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    return make_df(spark, rows, DOCUMENTS_SCHEMA).coalesce(3)


def make_edge_case_rows() -> list[tuple]:
    """Build rows with nulls in every column, a long text, duplicates and one ID with two texts."""
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(30_000),
        generate_text(40, 1),
        generate_text(40, 1),
        generate_text(40, 2),
    ]
    rows = [
        (doc_id, text, "en", "web", len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    null_id_rows = [(None,) * 5, (None, generate_text(40, 1), None, None, None)]
    return [*rows, rows[-1], *null_id_rows, (0, generate_text(40, 3), "", "", 0)]


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Build a DataFrame from :func:`make_edge_case_rows`, adding columns with conflicting names."""
    docs_df = make_df(spark, make_edge_case_rows(), DOCUMENTS_SCHEMA).coalesce(3)
    return docs_df.withColumns(
        {name: F.lit("extra") for name in [*CONFLICTING_COLUMNS, "with.dot"]}
    )


def column(df: DataFrame, name: str, order_by: str = "doc_id") -> list:
    """Collect one column's values, sorted by the ``order_by`` column."""
    return [
        value
        for _, value in sorted(df.select(order_by, name).collect(), key=lambda r: r[0])
    ]


def split_words(text: str | None, lower: bool = True) -> list[str]:
    """Split text on ASCII whitespace, optionally lowercasing ASCII letters."""
    text = text or ""
    return re.findall(r"[^ \t-\r]+", text.encode().lower().decode() if lower else text)


def label_connected_components(
    nodes: Sequence[Hashable], edges: Iterable[tuple]
) -> list:
    """Label each node with the smallest node in its connected component."""
    labels = {node: node for node in nodes}
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        if low != high:
            labels = {
                node: low if label == high else label for node, label in labels.items()
            }
    return [labels[node] for node in nodes]
