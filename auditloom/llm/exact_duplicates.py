"""Exact deduplication by 128-bit content hash, verified by byte comparison. Uses no Python UDFs.

Only hashes are shuffled to find duplicate candidates, and only the candidates have their content shuffled and compared.
Duplicates are partially aggregated within each task first, so even a text that makes up a third of the corpus causes
no skew.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditloom.llm.sieve import bloom_semi_join, bloom_anti_join
from auditloom.llm.staging import staging
from auditloom.llm.words import WHITE_SPACE, text_or_empty
from auditloom.operators.skew import salted_join
from auditloom.sources.workspace import materialize

ColumnFunction = Callable[[Column], Column]


def without_white_space(text: Column) -> Column:
    """Remove all ASCII whitespace from ``text``."""
    for char in WHITE_SPACE:
        text = F.replace(text, F.lit(char))
    return text


def md5_bytes(content: Column) -> Column:
    """Return the binary MD5 digest, used as the default content hash.

    Crafted collisions are harmless because the content is also compared byte for byte.
    """
    return F.unhex(F.md5(content))


def find_exact_duplicates(
    docs: DataFrame,
    normalize: ColumnFunction = without_white_space,
    content_hash: ColumnFunction = md5_bytes,
) -> DataFrame:
    """Group documents whose texts are identical after normalisation.

    Each group keeps the document with the most code points in its original text, breaking ties by smallest id with
    null ids last. Null and empty texts form one group. Duplicate rows each count towards the group size and get the
    same result. Other columns are ignored, and empty input returns an empty result.

    Returns:
        One row per input row: ``doc_id``, ``keep_id`` (the id of the group's retained document), ``group_size``,
        whether this document is ``kept``, and ``text_sha256`` of the normalised text.
    """
    content = F.col("content")
    rows = docs.select(
        "doc_id",
        normalize(text_or_empty()).alias("content"),
        _dedup_sort_key().alias("precedence"),
    )
    rows = rows.withColumn("hash", content_hash(content))
    sha256 = F.sha2(content, 256).alias("text_sha256")
    with staging(docs.sparkSession, "exact-duplicates") as scratch:
        doc_hashes = scratch.materialize(
            rows.select("doc_id", "precedence", "hash", sha256)
        )
        groups = (
            bloom_semi_join(rows, _find_duplicate_candidates(doc_hashes), "doc_id")
            .groupBy("hash", content)
            .agg(F.min("precedence").alias("best"), F.count("*").alias("group_size"))
            .select("hash", sha256, "best", "group_size")
        )
        joined = salted_join(
            doc_hashes, groups, ["hash", "text_sha256"], "left", salt_by=["doc_id"]
        )
        min_sort_key = F.coalesce("best", "precedence")
        result = joined.select(
            "doc_id",
            min_sort_key["doc_id"].alias("keep_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
            (min_sort_key == F.col("precedence")).alias("kept"),
            "text_sha256",
        )
        return materialize(result, "exact-duplicates")


def drop_exact_duplicates(
    docs: DataFrame,
    normalize: ColumnFunction = without_white_space,
    content_hash: ColumnFunction = md5_bytes,
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` keeps, with all columns. Duplicate rows are reduced to one."""
    content = normalize(text_or_empty())
    with staging(docs.sparkSession, "exact-duplicates") as scratch:
        doc_hashes = scratch.materialize(
            docs.select("doc_id", content_hash(content).alias("hash"))
        )
        candidate_ids = materialize(
            _find_duplicate_candidates(doc_hashes), "suspected-copies"
        )
    rows = docs.select("doc_id", "text", F.struct("*").alias("row"))
    deduplicated_candidates = (
        bloom_semi_join(rows, candidate_ids, "doc_id")
        .select("row", content.alias("content"), _dedup_sort_key().alias("precedence"))
        .groupBy(content_hash(F.col("content")), "content")
        .agg(F.min_by("row", "precedence").alias("row"))
    )
    return bloom_anti_join(docs, candidate_ids, "doc_id").unionByName(
        deduplicated_candidates.select("row.*")
    )


def _find_duplicate_candidates(doc_hashes: DataFrame) -> DataFrame:
    """Return the ids of all documents whose hash occurs more than once, plus a few Bloom filter false positives."""
    duplicate_hashes = doc_hashes.groupBy("hash").count().filter(F.col("count") > 1)
    return bloom_semi_join(doc_hashes, duplicate_hashes, "hash").select("doc_id")


def _dedup_sort_key() -> Column:
    """Build a sort key that ranks the document to keep first: longest text, then smallest id, with null ids last."""
    return F.struct(
        (-F.length(text_or_empty())).alias("shortness"),
        F.isnull("doc_id").alias("unnamed"),
        "doc_id",
    )
