import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from auditloom.llm.packing import DEFAULT_COSTS, pack_best_fit, pack_documents
from tests.support import make_df, values


def test_assigns_each_piece_to_best_fit_sequence():
    assert pack_best_fit([7, 4, 4, 2, 3], {10: 1}) == (
        [(0, 0), (1, 0), (1, 4), (1, 8), (0, 7)],
        [10, 10],
    )


def test_new_sequences_use_lowest_cost_per_token_and_are_downsized_after_packing():
    placements, capacities = pack_best_fit([11, 7, 6, 3, 3, 3], {4: 6, 8: 8, 16: 20})
    assert placements == [(0, 0), (1, 0), (2, 0), (0, 11), (3, 0), (3, 3)]
    assert capacities == [16, 8, 8, 8]
    assert pack_best_fit([7, 3], {4: 6, 8: 8, 16: 20})[1] == [8, 4]
    assert pack_best_fit([3], {4: 9, 8: 8})[1] == [8]


def test_packs_each_token_exactly_once_with_high_utilization(spark):
    rng = random.Random(1)
    lengths = [
        1 + int(rng.lognormvariate(6, 1.2)) if doc_id % 3 else 100
        for doc_id in range(6_000)
    ] + [16_384]
    docs = make_df(
        spark,
        "doc_id long, n long",
        [{"doc_id": doc_id, "n": n} for doc_id, n in enumerate(lengths)],
    )
    placements = values(pack_documents(docs, F.col("n"), pieces_per_shard=1_500))
    assert (
        values(pack_documents(docs.repartition(5), F.col("n"), pieces_per_shard=1_500))
        == placements
    )

    packed_lengths = [0] * len(lengths)
    sequences = defaultdict(list)
    for doc_id, piece, start, num_tokens, sequence_id, offset, capacity in placements:
        assert start == packed_lengths[doc_id] == piece * 8_192 and num_tokens > 0
        packed_lengths[doc_id] += num_tokens
        sequences[sequence_id, capacity].append((offset, offset + num_tokens))
    assert packed_lengths == lengths and len(dict(list(sequences))) == len(sequences)
    for (_, capacity), spans in sequences.items():
        starts, stops = zip(*sorted(spans))
        assert starts == (0, *stops[:-1])
        assert capacity == min(
            length for length in DEFAULT_COSTS if length >= stops[-1]
        )
    assert sum(lengths) / sum(capacity for _, capacity in sequences) > 0.99


def test_handles_edge_cases(odd_docs, no_docs):
    token_counts = [
        row[-1]
        for row in values(pack_documents(odd_docs), "doc_id", "piece", "n_tokens")
    ]
    assert token_counts == [6, 5, 1, 1, 1, 5, 5, 3, 3, *[8_192] * 7, 60_001 - 7 * 8_192]
    unassigned = pack_documents(odd_docs, F.length("text") - 3).filter(
        "sequence_id is null"
    )
    assert values(unassigned, "doc_id", "n_tokens") == [(1, 0), (2, 0), (3, 0)]
    assert pack_documents(no_docs).isEmpty()
    with pytest.raises(ValueError):
        pack_documents(no_docs, costs={})
