"""Near-duplicate detection using similarity sketches, LSH banding, exact verification and connected components.

Documents with identical shingle sets collapse into one *node*, identified by their smallest id. Nodes whose sketches
match in a band share a bucket, and each is compared with one representative of the bucket rather than with all members.
This is exhaustive for buckets of two. In larger buckets, two members can match each other but not the representative;
``prefix_filter`` recovers all such missing edges. Bucket size is not capped, and every edge is verified against the full
shingle sets.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditloom.llm.batches import MEGABYTE, list_array, apply_text_udf, struct_array
from auditloom.llm.prefix_filter import (
    find_candidate_pairs,
    pairs_with_centres,
    build_prefix_index,
)
from auditloom.llm.sieve import bloom_semi_join, without
from auditloom.llm.sketches import (
    band_keys,
    shingle_hashes,
    shingles,
    similarity_sketches,
)
from auditloom.llm.staging import staging
from auditloom.operators.graphs import connected_components
from auditloom.operators.skew import null_safe_join, salted_join
from auditloom.sources.workspace import Scratch, materialize

_EDGE_COLUMNS = ["source", "target"]


@dataclass(frozen=True)
class Similarity:
    """Similarity settings: documents match if the Jaccard similarity of their word shingles is at least ``min_percent``.

    LSH misses a pair with similarity ``j`` with probability about ``(1 - j ** band_size) ** bands``. With the
    defaults, that is 5 in a million at the threshold and 5 in 100 million at 80 percent.
    """

    shingle_words: int = 5
    min_percent: int = 75
    bands: int = 32
    band_size: int = 4

    def __post_init__(self):
        if (
            not 0 < self.min_percent <= 100
            or min(self.shingle_words, self.bands, self.band_size) < 1
        ):
            raise ValueError(
                "min_percent must be from 1 to 100, and the other parameters positive"
            )


def find_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Matching ignores ASCII case. A text shorter than the shingle width has one shingle. Null texts and texts without
    words have no shingles and never match; rows with a null id never match either. Texts are not truncated. Duplicate
    rows get the same result, and different texts that share an id can cause their components to merge. Other columns
    are ignored, and empty input produces empty output.

    Returns:
        One row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the component) and
        ``kept`` (whether ``doc_id`` equals ``component_id``).
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    sketch = apply_text_udf(
        partial(_compute_signatures, similarity),
        "size long, digest binary, bands array<long>",
        2 * MEGABYTE,
    )
    can_match = (F.col("size") > 0) & F.isnotnull("doc_id")
    with staging(docs.sparkSession, "near-duplicates") as scratch:
        signatures = scratch.materialize(
            docs.select("doc_id", sketch.alias("sketch")).select("doc_id", "sketch.*")
        )
        by_digest = signatures.filter(can_match).groupBy("digest")
        nodes = scratch.materialize(
            by_digest.agg(
                F.min("doc_id").alias("node"), F.first("bands").alias("bands")
            )
        )
        labels = _label_components(
            docs.select(F.col("doc_id").alias("node"), "text"),
            nodes,
            similarity,
            scratch,
        )
        min_ids = labels.groupBy("label").agg(F.min("node").alias("smallest"))
        components = nodes.join(
            salted_join(labels, min_ids, ["label"], salt_by=["node"]), "node", "left"
        )
        component_id = F.when(can_match, F.coalesce("smallest", "node")).otherwise(
            F.col("doc_id")
        )
        result = salted_join(
            signatures.drop("bands"), components, ["digest"], "left", salt_by=["doc_id"]
        ).select(
            "doc_id",
            F.col("size").alias("n_shingles"),
            component_id.alias("component_id"),
            component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        )
        return materialize(result, "near-duplicates")


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Drop every row whose id ``find_near_duplicates`` flags as a duplicate, preserving all columns."""
    duplicates = find_near_duplicates(docs, similarity).filter("not kept")
    return without(
        docs,
        duplicates.select(F.col("doc_id").cast(docs.schema["doc_id"].dataType)),
        "doc_id",
    )


def _label_components(
    texts: DataFrame, nodes: DataFrame, similarity: Similarity, scratch: Scratch
) -> DataFrame:
    """Assign a component ``label`` to each ``node`` that matches at least one other."""
    members = scratch.materialize(_bucket_members(nodes))
    texts = scratch.materialize(bloom_semi_join(texts, members, "node"))
    large_bucket_texts = bloom_semi_join(texts, members.filter("is_crowded"), "node")
    postings = build_prefix_index(
        large_bucket_texts, similarity.shingle_words, similarity.min_percent, scratch
    )

    candidates = members.select("node", "partner").unionByName(
        pairs_with_centres(postings)
    )
    labels = connected_components(
        _verify_candidate_pairs(candidates, texts, similarity)
    )
    new_edges = scratch.materialize(
        _verify_candidate_pairs(
            find_candidate_pairs(postings, labels, scratch), texts, similarity
        )
    )
    return (
        labels
        if new_edges.isEmpty()
        else connected_components(new_edges.unionByName(labels.toDF(*_EDGE_COLUMNS)))
    )


def _bucket_members(nodes: DataFrame) -> DataFrame:
    """Pair each ``node`` in a shared bucket with the smallest one (``partner``), flagging buckets larger than two."""
    entries = nodes.select("node", F.explode("bands").alias("band"))
    buckets = entries.groupBy("band").agg(
        F.count("*").alias("members"), F.min("node").alias("partner")
    )
    members = salted_join(
        entries, buckets.filter(F.col("members") > 1), ["band"], salt_by=["node"]
    )
    return members.select("node", "partner", (F.col("members") > 2).alias("is_crowded"))


def _verify_candidate_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Keep the pairs that meet the Jaccard threshold, computed on the actual shingles rather than their hashes.

    Both joins read from plain shuffles, so adaptive query execution can split the partitions of skewed nodes.
    """

    def filter_similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_shingles = lru_cache(4)(partial(shingles, width=similarity.shingle_words))
        for batch in batches:
            mask = []
            for source, target in zip(batch["source_text"], batch["target_text"]):
                source_set = get_shingles(source.as_py())
                target_set = get_shingles(target.as_py())
                overlap = len(source_set & target_set)
                mask.append(
                    100 * overlap
                    >= similarity.min_percent
                    * (len(source_set) + len(target_set) - overlap)
                )
            yield batch.select(_EDGE_COLUMNS).filter(pa.array(mask, pa.bool_()))

    pairs = pairs.select(F.greatest(*pairs.columns), F.least(*pairs.columns)).toDF(
        *_EDGE_COLUMNS
    )
    pairs = pairs.filter(F.col("source") != F.col("target")).distinct()
    for join_key in _EDGE_COLUMNS:
        pairs = null_safe_join(
            pairs,
            texts.select("node", F.col("text").cast("binary")).toDF(
                join_key, f"{join_key}_text"
            ),
            [join_key],
        )
    return pairs.mapInArrow(filter_similar, "source long, target long")


def _compute_signatures(similarity: Similarity, texts: pa.Array) -> pa.StructArray:
    hashes, offsets = shingle_hashes(texts, similarity.shingle_words)
    keys = band_keys(
        similarity_sketches(hashes, offsets, similarity.bands * similarity.band_size),
        similarity.bands,
    )
    return struct_array(
        size=np.diff(offsets),
        digest=pa.array(
            [
                xxhash.xxh3_128_digest(doc_hashes.tobytes())
                for doc_hashes in np.split(hashes, offsets[1:-1])
            ]
        ),
        bands=list_array(keys.ravel(), np.arange(len(texts) + 1) * similarity.bands),
    )
