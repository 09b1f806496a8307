"""Bloom filter joins that select documents by key without shuffling the text of all the other rows.

Keys are hashed into a fixed-size bitmap, and only the bitmap is broadcast. Beyond a few tens of millions of keys, the
filter saturates and passes every row to the downstream exact join, which is slower but still correct.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITMAP_WORDS = 2**20


def bloom_semi_join(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """Return all rows whose ``key`` is in ``wanted``, plus false positives. Equal keys always get the same result."""
    return _bloom_join(rows, wanted, key, "left_semi")


def bloom_anti_join(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """Return the rows that ``bloom_semi_join`` filters out."""
    return _bloom_join(rows, wanted, key, "left_anti")


def without(rows: DataFrame, excluded: DataFrame, key: str) -> DataFrame:
    """Perform an exact anti join, returning the rows whose ``key`` is null or not in ``excluded``."""
    false_positives = bloom_semi_join(rows, excluded, key).join(
        excluded, key, "left_anti"
    )
    return bloom_anti_join(rows, excluded, key).unionByName(false_positives)


def _bloom_join(
    rows: DataFrame, filter_keys: DataFrame, key: str, how: str
) -> DataFrame:
    word_index = F.pmod(F.shiftright(F.xxhash64(key), 6), F.lit(BITMAP_WORDS))
    mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.xxhash64(key).bitwiseAND(63).cast("int")
    )
    bitmap = filter_keys.groupBy(word_index.alias("word")).agg(
        F.bit_or(mask).alias("bits")
    )
    return rows.join(
        F.broadcast(bitmap),
        (bitmap["word"] == word_index) & (bitmap["bits"].bitwiseAND(mask) != 0),
        how,
    )
