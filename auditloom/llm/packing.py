"""Best-fit decreasing bin packing of documents into training sequences of several allowed lengths.

Pieces are placed longest first, each in the open sequence with the tightest fit. If none has room, a new sequence is
opened with the lowest cost per token among the lengths that fit the piece. Finally, every sequence is downsized to the
cheapest length that holds its contents (Crainic, Perboli, Rei and Tadei, 2011).
"""

import bisect
import math
from collections.abc import Mapping, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditloom.llm.words import text_or_empty, word_count
from auditloom.sources.workspace import materialize

# Cost by sequence length: fixed overhead, a linear per-token term and a quadratic attention term.
DEFAULT_COSTS = {
    length: 256 + length + length**2 / 16_384
    for length in (512, 1024, 2048, 4096, 8192)
}

_PLACEMENTS_SCHEMA = "doc_id long, piece int, start long, n_tokens int, sequence_id long, offset int, capacity int"


def pack_documents(
    docs: DataFrame,
    length: Column | None = None,
    costs: Mapping[int, float] = DEFAULT_COSTS,
    pieces_per_shard: int = 4096,
) -> DataFrame:
    """Pack documents into sequences without dropping any tokens.

    Only documents over the maximum length are split, into pieces of that length plus a remainder. Pieces are
    hash-partitioned into shards that are packed independently, which costs about one partly filled sequence per shard.
    Ties are broken by the smaller id, so the result does not depend on input partitioning.

    A document whose length is null or not positive gets one row with no tokens and no sequence. Null ids and duplicate
    rows are packed normally. Other columns are ignored, and empty input produces empty output.

    Args:
        length: token count per document. Defaults to the word count plus one separator, so an empty text takes one token.
        costs: the cost of one sequence for each allowed length.
        pieces_per_shard: average number of pieces per shard.

    Returns:
        One row per piece: ``doc_id``, ``piece`` (index in the document), ``start`` (token offset in the document),
        ``n_tokens``, ``sequence_id``, ``offset`` (token offset in the sequence) and ``capacity`` (sequence length).
    """
    if not costs or min(costs) < 1:
        raise ValueError("give at least one permitted length, and only positive ones")
    max_length = max(costs)
    length = word_count(text_or_empty()) + 1 if length is None else length
    lengths = docs.select(
        F.col("doc_id").cast("long"),
        F.greatest(length.cast("long"), F.lit(0)).alias("length"),
    )
    last_piece = F.greatest(F.ceil(F.col("length") / max_length) - 1, F.lit(0)).cast(
        "int"
    )
    start = F.col("piece").cast("long") * max_length
    pieces = lengths.withColumn(
        "piece", F.explode(F.sequence(F.lit(0), last_piece))
    ).select(
        "doc_id",
        "piece",
        start.alias("start"),
        F.least(F.col("length") - start, F.lit(max_length))
        .cast("int")
        .alias("n_tokens"),
    )
    pieces = materialize(pieces, "pieces")
    n_shards = max(1, math.ceil(pieces.count() / pieces_per_shard))
    sharded_pieces = pieces.withColumn(
        "shard", F.pmod(F.xxhash64("doc_id", "piece", "n_tokens"), F.lit(n_shards))
    )
    pack_shard = partial(_pack_shard, dict(costs))
    return sharded_pieces.groupBy("shard").applyInArrow(
        lambda shard: pack_shard(shard), _PLACEMENTS_SCHEMA
    )


def pack_best_fit(
    sizes: Sequence[int], costs: Mapping[int, float]
) -> tuple[list[tuple[int, int]], list[int]]:
    """Pack pieces in the given order. Return each piece's sequence and offset, and each sequence's final capacity."""
    by_unit_cost = sorted(costs, key=lambda length: (costs[length] / length, -length))
    by_cost = sorted(costs, key=lambda length: (costs[length], length))
    placements, used_tokens = [], []
    open_sequences: list[tuple[int, int]] = []
    for size in sizes:
        best_fit_idx = bisect.bisect_left(open_sequences, (size, 0))
        if best_fit_idx < len(open_sequences):
            free_tokens, sequence_idx = open_sequences.pop(best_fit_idx)
        else:
            free_tokens = next(length for length in by_unit_cost if length >= size)
            sequence_idx = len(used_tokens)
            used_tokens.append(0)
        placements.append((sequence_idx, used_tokens[sequence_idx]))
        used_tokens[sequence_idx] += size
        if free_tokens > size:
            bisect.insort(open_sequences, (free_tokens - size, sequence_idx))
    return placements, [
        next(length for length in by_cost if length >= n_tokens)
        for n_tokens in used_tokens
    ]


def _pack_shard(costs: Mapping[int, float], pieces: pa.Table) -> pa.Table:
    base_id = pieces["shard"][0].as_py() << 32
    pieces = pieces.sort_by(
        [("n_tokens", "descending"), ("doc_id", "ascending"), ("piece", "ascending")]
    )
    placements, capacities = pack_best_fit(
        [size for size in pieces["n_tokens"].to_pylist() if size], costs
    )
    null_padding = [None] * (len(pieces) - len(placements))
    return (
        pieces.drop_columns("shard")
        .append_column(
            "sequence_id",
            pa.array(
                [base_id + idx for idx, _ in placements] + null_padding, pa.int64()
            ),
        )
        .append_column(
            "offset",
            pa.array([offset for _, offset in placements] + null_padding, pa.int32()),
        )
        .append_column(
            "capacity",
            pa.array(
                [capacities[idx] for idx, _ in placements] + null_padding, pa.int32()
            ),
        )
    )
