"""Candidate generation by prefix and positional filtering (Xiao, Wang, Lin and Yu, 2008), with no false negatives.

Each set's shingles are sorted by ascending frequency. The overlap of two sets is bounded by the shingles remaining in
either from their first common one onward, so similar sets must share a shingle in their prefixes. Common boilerplate
sorts last and generates no candidates. The cost is still quadratic for a large cluster of texts whose pairwise
similarities all fall just below the threshold.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditloom.llm.arrays import concat_ranges, offsets_to_row_indices
from auditloom.llm.batches import MEGABYTE
from auditloom.llm.blocks import Payload, Inbox, map_blocks, make_blocks, total_by_key
from auditloom.llm.sketches import shingle_hashes
from auditloom.operators.skew import salted_join
from auditloom.sources.workspace import Scratch


def build_prefix_index(
    texts: DataFrame, shingle_words: int, min_percent: int, scratch: Scratch
) -> DataFrame:
    """Build an inverted index of prefix shingles from ``node`` and ``text`` rows.

    There is one posting for each ``shingle`` that could be the first a node shares with a similar set. ``size`` is the
    size of the node's set, and ``reach`` is the maximum size of a similar set whose first common shingle is this one.
    """

    def build_block(batch: pa.RecordBatch) -> Payload:
        hashes, offsets = shingle_hashes(batch["text"], shingle_words)
        keys, shingle_ids = np.unique(hashes, return_inverse=True)
        return {
            "nodes": batch["node"].to_numpy(),
            "keys": keys,
            "numbers": shingle_ids,
            "offsets": offsets,
        }

    def count_shingles(inbox: Inbox) -> tuple[np.ndarray, np.ndarray]:
        block = inbox.block()
        return block["keys"], np.bincount(block["numbers"])

    blocks = scratch.materialize(make_blocks(texts, build_block, 2 * MEGABYTE))
    schema = "node long, shingle long, size long, reach long"
    postings = map_blocks(
        partial(_build_postings, min_percent),
        schema,
        blocks,
        counts=total_by_key(count_shingles, blocks),
    )
    return scratch.materialize(postings)


def pairs_with_centres(postings: DataFrame) -> DataFrame:
    """Pair each node with its posting list's centre: the node with the least unique content, such as a copied original.

    This emits at most one pair per posting and connects most of a cluster, leaving few cross-component pairs to check.
    """
    centrality = F.struct(
        (F.col("reach") / F.col("size")).alias("centrality"), "node", "size", "reach"
    )
    centres = postings.groupBy("shingle").agg(F.max(centrality).alias("other"))
    return (
        salted_join(postings, centres, ["shingle"], salt_by=["node"])
        .filter(_passes_length_filter())
        .select(_pair_columns())
    )


def find_candidate_pairs(
    postings: DataFrame, labels: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return all candidate pairs whose nodes do not yet share a component ``label``.

    Within a posting list, members of the largest component are joined only to other components, never to each other.
    """
    labelled = postings.join(labels, "node", "left").withColumn(
        "label", F.coalesce("label", "node")
    )
    shingle_stats = (
        labelled.groupBy("shingle", "label")
        .agg(
            F.count("*").alias("members"),
            F.min("size").alias("size"),
            F.max("reach").alias("reach"),
        )
        .groupBy("shingle")
        .agg(
            F.count("*").alias("components"),
            F.max(F.struct("members", "label"))["label"].alias("largest"),
            F.struct(F.min("size").alias("size"), F.max("reach").alias("reach")).alias(
                "other"
            ),
        )
        .filter(F.col("components") > 1)
    )
    candidates = salted_join(
        labelled, shingle_stats, ["shingle"], salt_by=["node"], hot=postings
    )
    candidates = scratch.materialize(
        candidates.filter(_passes_length_filter()).drop("other", "components")
    )
    minority_postings = candidates.filter(F.col("label") != F.col("largest"))
    minority_postings = minority_postings.select(
        "shingle", F.struct("node", "label", "size", "reach").alias("other")
    )
    pairs = salted_join(candidates, minority_postings, ["shingle"], salt_by=["node"])
    return pairs.filter(
        (F.col("label") != F.col("other.label")) & _passes_length_filter()
    ).select(_pair_columns())


def _build_postings(min_percent: int, inbox: Inbox) -> pa.Table:
    block = inbox.block()
    lengths = np.diff(block["offsets"])
    row_indices = offsets_to_row_indices(block["offsets"])
    frequencies = inbox.totals("counts")[0][block["numbers"]]
    # Each set is already sorted by hash and lexsort is stable, so frequency ties break the same way in every set.
    order = np.lexsort((frequencies, row_indices))
    sizes = lengths[row_indices]
    remaining = sizes - concat_ranges(0, lengths)
    is_indexed = (frequencies[order] > 1) & (100 * remaining >= min_percent * sizes)
    return pa.table(
        {
            "node": block["nodes"][row_indices[is_indexed]],
            "shingle": block["keys"][block["numbers"][order[is_indexed]]].view(
                np.int64
            ),
            "size": sizes[is_indexed],
            "reach": remaining[is_indexed] * (100 + min_percent) // min_percent
            - sizes[is_indexed],
        }
    )


def _passes_length_filter() -> Column:
    return (F.col("size") <= F.col("other.reach")) & (
        F.col("other.size") <= F.col("reach")
    )


def _pair_columns() -> list[Column]:
    return [F.col("node"), F.col("other.node").alias("partner")]
