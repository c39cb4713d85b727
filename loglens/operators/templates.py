"""Log template mining: summarize large numbers of rejected lines as a few error patterns."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WILDCARD = "<*>"
NULL_LINE = "<null>"

# (pattern, placeholder) pairs for fields that vary between lines regardless of the parse error.
# They are applied in this order.
_MASKS = (
    (r"\[\d\d/[A-Z][a-z]{2}/\d{4}(?::\d\d){3} [+-]\d{4}\]", "[<time>]"),
    (r'(?<=[\d"-] )"[^"]*', '"<text>'),
    (r'(?<=[ "])/[^\s"]*', "<url>"),
    (
        r"\b\d{1,3}(?:\.\d{1,3}){3}\b|(?<!\S)[0-9a-f]{0,4}(?::[0-9a-f]{0,4}){2,7}(?=\s-)",
        "<host>",
    ),
    (r"(?<!\S)[a-z][\w-]*+\.[\w.-]++(?=\s)", "<host>"),
    (r"HTTP/\d(?:\.\d)?", "<protocol>"),
    (r'(?<=" )\d{3}(?= )', "<status>"),
)
# Well-formed fields with invalid values get an error-specific placeholder instead.
_FAULT_MASKS = {
    "bad_time": (_MASKS[0][0], "[<impossible_time>]"),
    "bad_size": (r'(?<=" \d{3} )\d{19,}', "<oversized>"),
}
_WORD = r"[\p{L}\p{N}<>_.-]+"


def mask_line(line: Column, error: Column) -> Column:
    """Replace addresses, timestamps, URLs and quoted text in ``line`` with placeholders."""
    error_cases = [
        F.when(error == error_type, F.regexp_replace(line, *mask))
        for error_type, mask in _FAULT_MASKS.items()
    ]
    text = F.coalesce(*error_cases, line, F.lit(NULL_LINE))
    return reduce(lambda acc, mask: F.regexp_replace(acc, *mask), _MASKS, text)


def learn_templates(rejected: DataFrame) -> DataFrame:
    """Group rejected lines by their ``template``, with counts and an example of each.

    Lines with the same parse error and separators are aligned by token position. Tokens that
    match across all of them stay in the template; the rest become wildcards. This uses only
    aggregations, with no pairwise comparison of lines.
    """
    text = F.col("text")
    masked = rejected.withColumn(
        "text", mask_line(F.col("raw_line"), F.col("parse_error"))
    )
    tokenized = masked.withColumns(
        {
            "separators": F.split(text, _WORD),
            "words": F.regexp_extract_all(text, F.lit(_WORD), 0),
        }
    )
    keyed = tokenized.withColumn(
        "shape", F.md5(F.concat_ws("_", "parse_error", "separators"))
    )
    template_token = F.when(F.min("word") == F.max("word"), F.min("word")).otherwise(
        WILDCARD
    )
    tokens_by_shape = (
        keyed.select("shape", F.posexplode("words").alias("place", "word"))
        .distinct()
        .groupBy("shape", "place")
        .agg(template_token.alias("word"))
        .groupBy("shape")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "word")))["word"].alias(
                "words"
            )
        )
    )
    shape_stats = keyed.groupBy("shape", "parse_error", "separators").agg(
        F.count("*").alias("lines"),
        F.min(F.struct("line_id", "file_name", "raw_line")).alias("first"),
    )
    template_parts = F.zip_with(
        "separators",
        F.coalesce("words", F.array()),
        lambda sep, token: F.concat_ws("", sep, token),
    )
    return shape_stats.join(tokens_by_shape, "shape", "left").select(
        "parse_error",
        F.array_join(template_parts, "").alias("template"),
        "lines",
        F.col("first.line_id").alias("first_line_id"),
        F.col("first.file_name").alias("first_file"),
        F.col("first.raw_line").alias("example"),
    )
