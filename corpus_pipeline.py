"""Corpus pipeline from raw documents to token ids: filter, deduplicate, redact, mix and encode.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages
except the last preserve their input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm import mixing, quality, secret_scan
from loglens.llm.columns import apply_preserving_columns
from loglens.llm.jaccard import JaccardJoin
from loglens.llm.queries import SOURCE_WEIGHTS, read_documents, with_token_digests
from loglens.session import new_work_dir


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the rows that pass the quality rules.

    Null and empty texts are dropped, and long texts are not truncated. Nulls in other columns, ties
    and duplicate rows do not affect the filter. Empty input returns an empty DataFrame.
    """
    return apply_preserving_columns(
        docs, ["text"], lambda df: quality.apply_rules(df).filter("kept")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id (nulls last) in each cluster of near-duplicate texts.

    Duplicate rows are reduced to one. Null and empty texts never match and are kept, and long texts
    are not truncated. Empty input returns an empty DataFrame.
    """
    return JaccardJoin().keep_one(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets in the full text of each document and update ``n_chars``.

    All rows are kept, including duplicates. Rows without secrets, such as those with null or empty
    text, are unchanged. Empty input returns an empty DataFrame.
    """

    def redact(df: DataFrame) -> DataFrame:
        masked_df = secret_scan.mask_secrets(df)
        length = F.when(F.col("n_secrets") > 0, F.length("text")).otherwise(
            F.col("n_chars")
        )
        return masked_df.withColumn("n_chars", length)

    return apply_preserving_columns(docs, ["text", "n_chars"], redact)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample rows (up to three times) to match the source weights by word count.

    Replicated rows keep their id, and a null source is treated as its own source. Null and empty
    texts count as zero words, long texts are not truncated, and duplicate rows count separately.
    Empty input returns an empty DataFrame.
    """

    def mix(df: DataFrame) -> DataFrame:
        return mixing.replicate_rows(mixing.plan_mix(df, SOURCE_WEIGHTS))

    return apply_preserving_columns(docs, ["doc_id", "text", "source"], mix)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's id, ``token_ids``, token count, and digests of the ids and decoded text.

    Null and empty texts produce no tokens, and long texts are not truncated. Duplicate rows and
    null ids are kept; other columns are dropped. Empty input returns an empty DataFrame.
    """
    encoded_df = with_token_digests(docs.select("doc_id", "text"))
    return encoded_df.select(
        "doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "token_ids"
    )


STAGES = [
    ("quality_rules", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("secret_scans", redact_secrets),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``sf_dir``, writing intermediate results to the shared work directory."""
    docs = read_documents(spark, sf_dir)
    work_dir = new_work_dir(spark, "corpus")
    *intermediate_stages, (_, final_stage) = STAGES
    for name, stage in intermediate_stages:
        stage(spark, docs, sf_dir).write.parquet(f"{work_dir}/{name}")
        docs = spark.read.parquet(f"{work_dir}/{name}")
    return final_stage(spark, docs, sf_dir)
