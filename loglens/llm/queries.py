"""Report queries that run each operator on a data directory's ``documents`` or ``embeddings``.

Each report has one row per input row. Large results are replaced with digests so that runs are
easy to compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm import (
    bpe,
    language_id,
    licenses,
    mixing,
    quality,
    secret_scan,
    sharding,
)
from loglens.llm.embedding_dedup import EmbeddingDedup
from loglens.llm.jaccard import JaccardJoin
from loglens.llm.license_templates import FAMILY_NAMES
from loglens.llm.pitman_yor import PitmanYor

SHARDS = 16
SOURCE_WEIGHTS = (5, 2, 1)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus: ``doc_id``, ``text``, ``lang``, ``source``, ``n_chars`` and other columns."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def with_token_digests(docs: DataFrame) -> DataFrame:
    """Encode and decode each text. Add ``token_ids``, a token count and digests of both results."""
    return bpe.round_trip(docs).withColumns(
        {
            "n_tokens": F.size("token_ids").cast("long"),
            "ids_sha256": F.sha2(
                F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256
            ),
            "decoded_sha256": F.sha2("decoded", 256),
        }
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    encoded = with_token_digests(read_documents(spark, data_dir))
    return encoded.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate embeddings within each label and flag each group's representative."""
    return EmbeddingDedup().groups(spark.read.parquet(f"{data_dir}/embeddings.parquet"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a language model trained on all but the held-out fold."""
    scores = PitmanYor().score(
        read_documents(spark, data_dir), learn=~_is_held_out(folds=5)
    )
    metric_cols = [
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "perplexity",
    ]
    return scores.select("doc_id", (~F.col("learned")).alias("held_out"), *metric_cols)


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's licenses. The base columns cover only license family name matches."""

    def join_labels(matches: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(matches["label"])), ",")

    all_matches = F.col("licenses")
    name_matches = F.filter(
        all_matches, lambda match: match["template"] < len(FAMILY_NAMES)
    )
    return licenses.find_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size(name_matches).cast("long").alias("n_base"),
        F.array_min(name_matches["start"]).alias("first_word"),
        F.array_max(name_matches["start"]).alias("last_word"),
        join_labels(name_matches).alias("base_labels"),
        join_labels(all_matches).alias("labels"),
        F.coalesce(F.array_max(all_matches["score"]), F.lit(0.0)).alias("score"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main quality measures and whether it passes the quality rules."""
    measures = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    evaluated = quality.apply_rules(read_documents(spark, data_dir), measures=measures)
    columns = {name: F.col(name) for name in measures}
    base_failed = quality.RULES["too_short"](columns) | quality.RULES["repeated_words"](
        columns
    )
    return evaluated.select(
        "doc_id", *measures, base_failed.alias("base_failed"), "kept"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents connected by a Jaccard similarity of at least 0.8 on five-word shingles."""
    return JaccardJoin().classes(read_documents(spark, data_dir))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with models trained on all but the held-out fold."""
    docs = read_documents(spark, data_dir).withColumn("held_out", _is_held_out(folds=3))
    models = language_id.train_language_models(docs.filter(~F.col("held_out")))
    predictions = language_id.identify_languages(docs, models)
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", "bits_per_byte"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate secrets in each document. The counts and the digest cover only the fixed patterns."""

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(parts, ",")

    def count_spans(kind: str) -> Column:
        spans = F.filter("secrets", lambda span: span["kind"] == kind)
        return F.size(spans).cast("long").alias(f"n_{kind}")

    pattern_spans = F.filter("secrets", lambda span: span["kind"] != "random")
    return secret_scan.find_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *map(count_spans, ("assign", "access", "hex")),
        F.sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to shards of nearly equal byte size, co-locating identical texts."""
    checksum = F.crc32(F.coalesce(F.col("text").cast("binary"), F.lit(b"")))
    docs = read_documents(spark, data_dir).withColumn("text_crc32", checksum)
    return sharding.assign_shards(docs, SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to a corpus-sized weighted source mix."""
    plan = mixing.plan_mix(read_documents(spark, data_dir), SOURCE_WEIGHTS)
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def _is_held_out(folds: int) -> Column:
    """Return whether a document is in the fold excluded from training. False for a null id."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds).eqNullSafe(
        1
    )
