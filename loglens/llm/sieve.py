"""A Bloom filter that avoids shuffling large rows for a join in which they have no match.

The filter is a table of bitmap pages, and each key sets a few bits in one page. Its size is capped
so it can always be broadcast. Exceeding its capacity only raises the false positive rate; it never
produces false negatives.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.llm.columns import temp_column_names

# Pages are 4 KB, capping the filter at 32 MB. False positives stay under 1% up to 22 million keys.
MAX_PAGES = 8192

_POSITION_BITS = 15
_BITS_PER_KEY = 12
_PROBES = 4


def split_by_bloom_filter(
    df: DataFrame, lookup: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches and definite non-matches with ``lookup`` on ``key``.

    ``lookup`` is read twice, so it should be materialized. Key matching is null-safe. Rows in
    ``df`` are not shuffled, and their columns and duplicates are preserved.
    """
    page_col, bitmap_col = temp_column_names(2)
    num_pages = min((lookup.count() * _BITS_PER_KEY >> _POSITION_BITS) + 1, MAX_PAGES)
    page_index = F.pmod(F.xxhash64(key, F.lit(-1)), num_pages)
    positions = [
        F.pmod(F.xxhash64(key, F.lit(n)), 1 << _POSITION_BITS) for n in range(_PROBES)
    ]
    # Repartition by page first, or every task would shuffle a nearly empty copy of each page.
    bitmaps = (
        lookup.select(key, page_index.alias(page_col))
        .repartition(page_col)
        .select(page_col, F.explode(F.array(*positions)).alias("position"))
        .groupBy(page_col)
        .agg(F.bitmap_construct_agg("position").alias(bitmap_col))
    )
    joined = df.join(F.broadcast(bitmaps), page_index == F.col(page_col), "left")
    may_match = reduce(
        operator.and_, [_is_bit_set(F.col(bitmap_col), pos) for pos in positions]
    ).eqNullSafe(True)
    return joined.filter(may_match).drop(page_col, bitmap_col), joined.filter(
        ~may_match
    ).drop(page_col, bitmap_col)


def _is_bit_set(bitmap: Column, position: Column) -> Column:
    byte = F.substring(bitmap, F.shiftright(position, 3).cast("int") + 1, 1)
    return F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), position % 8) == 1
