"""Corpus-wide counts of words, word pairs and windows, shuffled as arrays.

A corpus has about as many distinct word windows as words, so one Spark row per window would be several times the size
of the text. Instead, documents are grouped into *blocks* of a few megabytes, and each block pre-aggregates its counts
by key. The unit of shuffling is a *message*: one row of compressed arrays for one destination ``address``. Each key
appears at most once per block, regardless of its frequency.
"""

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import count, pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from auditloom.llm.arrays import differs_from_previous, mix64, lengths_to_offsets
from auditloom.llm.batches import split_by_bytes

MESSAGE_SCHEMA = "address long, sender long, payload binary, tally array<long>"
_ARROW_MESSAGE_SCHEMA = pa.schema(
    {
        "address": pa.int64(),
        "sender": pa.int64(),
        "payload": pa.binary(),
        "tally": pa.list_(pa.int64()),
    }
)

# Maximum number of messages a block's keys are partitioned into. With more blocks than this, aggregation takes several
# shuffles, so that messages stay large and no address receives more than about one block's worth of keys.
MAX_FAN_OUT = 512

Payload = dict[str, Any]
TallyFunction = Callable[[np.ndarray, np.ndarray], Sequence[int]]


class Inbox:
    """The messages sent to one address, indexed by kind (the name of the input they came from)."""

    def __init__(self, messages: pa.Table | pa.RecordBatch):
        self.address: int = messages["address"][0].as_py()
        self._payloads = messages["payload"]
        self._tallies = messages["tally"]
        self._index = sorted(
            zip(messages["kind"].to_pylist(), messages["sender"].to_pylist(), count())
        )

    def block(self) -> Payload:
        """Return the deserialised payload of the block at this address."""
        return next(self.open("block"))

    def senders(self, kind: str) -> list[int]:
        """Return the sender addresses for messages of the given kind, in ascending order."""
        return [sender for name, sender, _ in self._index if name == kind]

    def payloads(self, kind: str) -> pa.Array | pa.ChunkedArray:
        """Return the raw payloads of the given kind, ordered by sender."""
        return self._payloads.take(
            pa.array([row for name, _, row in self._index if name == kind], pa.int64())
        )

    def open(self, kind: str) -> Iterator[Payload]:
        """Iterate over the deserialised payloads of the given kind, ordered by sender."""
        return (
            _deserialize_payload(self._payloads[row].as_buffer())
            for name, _, row in self._index
            if name == kind
        )

    def tally(self) -> list[int] | None:
        """Return the element-wise sum of the messages' ``tally`` arrays, or None if there are none."""
        return [
            sum(values) for values in zip(*self._tallies.drop_null().to_pylist())
        ] or None

    def totals(self, kind: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the totals from ``total_by_key`` and a mask of the keys this address owns, in request order."""
        responses = list(self.open(kind)) or [
            {"totals": np.zeros(0, np.int64), "owned": np.zeros(0, bool)}
        ]
        return tuple(
            np.concatenate([response[name] for response in responses])
            for name in ("totals", "owned")
        )


def make_blocks(
    rows: DataFrame, build_payload: Callable[[pa.RecordBatch], Payload], max_bytes: int
) -> DataFrame:
    """Group rows into blocks by the byte size of ``text``, calling ``build_payload`` on each block's rows.

    Addresses depend on how the input is partitioned and batched. Materialise the blocks to a table before referencing
    them, so that a retried or recomputed task cannot assign different addresses.
    """

    def build_partition_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[row_slice]
            for batch in batches
            for row_slice in split_by_bytes(batch["text"], max_bytes)
        )
        for address, chunk in enumerate(chunks, TaskContext.get().partitionId() << 32):
            yield from _messages_to_table(
                [_build_message(address, address, build_payload(chunk))]
            ).to_batches()

    return rows.mapInArrow(build_partition_blocks, MESSAGE_SCHEMA)


def map_blocks(
    handler: Callable[[Inbox], pa.Table],
    schema: StructType | str,
    blocks: DataFrame,
    **messages: DataFrame,
) -> DataFrame:
    """Apply ``handler`` to each block and the messages addressed to it. Shuffles only if ``messages`` are given."""
    if messages:
        return _apply_by_address(handler, schema, {"block": blocks, **messages})

    def handle_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                yield from handler(Inbox(batch.slice(row, 1))).to_batches()

    return blocks.withColumn("kind", F.lit("block")).mapInArrow(
        handle_partition, schema
    )


def derive_blocks(
    build_payload: Callable[[Inbox], Payload], blocks: DataFrame, **messages: DataFrame
) -> DataFrame:
    """Build new blocks at the same addresses by applying ``build_payload`` to each block and its messages."""

    def rebuild_block(inbox: Inbox) -> pa.Table:
        return _messages_to_table(
            [_build_message(inbox.address, inbox.address, build_payload(inbox))]
        )

    return map_blocks(rebuild_block, MESSAGE_SCHEMA, blocks, **messages)


def total_by_key(
    get_key_counts: Callable[[Inbox], tuple[np.ndarray, np.ndarray]],
    blocks: DataFrame,
    tally: TallyFunction | None = None,
    **messages: DataFrame,
) -> DataFrame:
    """Sum counts by key across all blocks, and send each block the global totals for its own keys.

    Args:
        get_key_counts: returns a block's keys (distinct 64-bit hashes in ascending order) and, for each key, a
            non-negative count or a row of such counts.
        tally: computes a few integer statistics from any subset of the keys and their totals, for ``sum_tallies`` to
            aggregate.

    Returns:
        Response messages to pass to the blocks and read with ``Inbox.totals``. Each key is owned by exactly one of the
        blocks that contain it.
    """
    routes = _Routes.between(blocks.count())

    def build_requests(inbox: Inbox) -> pa.Table:
        route_address = (
            int(mix64(np.array([inbox.address], np.uint64))[0]) % routes.addresses
        )
        return _messages_to_table(
            routes.split(inbox.address, route_address, 0, *get_key_counts(inbox))
        )

    def forward_requests(level: int, inbox: Inbox) -> pa.Table:
        merged = _MergedCounts(inbox)
        return _messages_to_table(
            routes.split(
                inbox.address, inbox.address, level, merged.keys, merged.totals
            )
        )

    def build_responses(inbox: Inbox) -> pa.Table:
        merged = _MergedCounts(inbox)
        responses = merged.answers(merged.totals, np.ones(len(merged.keys), bool))
        responses[0]["tally"] = (
            [int(value) for value in tally(merged.keys, merged.totals)]
            if tally
            else None
        )
        return _messages_to_table(responses)

    def forward_responses(inbox: Inbox) -> pa.Table:
        responses = _MergedCounts(inbox).answers(*inbox.totals("answers"))
        responses[0]["tally"] = inbox.tally()
        return _messages_to_table(responses)

    requests = [map_blocks(build_requests, MESSAGE_SCHEMA, blocks, **messages)]
    for level in range(1, routes.levels):
        requests.append(
            _apply_by_address(
                partial(forward_requests, level),
                MESSAGE_SCHEMA,
                {"questions": requests[-1]},
            )
        )
    responses = _apply_by_address(
        build_responses, MESSAGE_SCHEMA, {"questions": requests.pop()}
    )
    while requests:
        responses = _apply_by_address(
            forward_responses,
            MESSAGE_SCHEMA,
            {"questions": requests.pop(), "answers": responses},
        )
    return responses


def sum_tallies(answers: DataFrame, length: int) -> list[int]:
    """Return the global sum of each of the ``length`` statistics from the ``tally`` function of ``total_by_key``."""
    return [
        total or 0
        for total in answers.agg(
            *(F.sum(F.col("tally")[index]) for index in range(length))
        ).first()
    ]


@dataclass(frozen=True)
class _Routes:
    """Routing for a multi-level shuffle.

    Addresses have ``levels`` digits in base ``fan_out``. Each shuffle replaces one address digit with the corresponding
    digit of the key.
    """

    levels: int
    fan_out: int

    @classmethod
    def between(cls, num_blocks: int) -> "_Routes":
        levels = next(
            levels for levels in count(1) if MAX_FAN_OUT**levels >= num_blocks
        )
        return cls(levels, max(1, math.ceil(num_blocks ** (1 / levels))))

    @property
    def addresses(self) -> int:
        return self.fan_out**self.levels

    def split(
        self,
        sender: int,
        route_address: int,
        level: int,
        keys: np.ndarray,
        counts: np.ndarray,
    ) -> Iterator[dict]:
        stride = self.fan_out ** (self.levels - 1 - level)
        digits = (
            ((keys >> 32) * self.addresses >> 32).astype(np.uint32)
            // stride
            % self.fan_out
        )
        base_address = route_address - route_address // stride % self.fan_out * stride
        boundaries = np.searchsorted(
            digits, np.arange(self.fan_out + 1, dtype=np.uint32)
        )
        for digit, (start, stop) in enumerate(pairwise(boundaries)):
            if start < stop:
                yield _build_message(
                    base_address + digit * stride,
                    sender,
                    {"keys": keys[start:stop], "counts": counts[start:stop]},
                )


class _MergedCounts:
    """The requests at one address, aggregated into distinct ``keys`` and their ``totals``."""

    def __init__(self, inbox: Inbox):
        requests = list(inbox.open("questions"))
        keys, counts = (
            np.concatenate([request[name] for request in requests])
            for name in ("keys", "counts")
        )
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        is_first = differs_from_previous(keys)
        self.keys = keys[is_first]
        self.totals = np.add.reduceat(
            counts.take(order, axis=0), np.flatnonzero(is_first)
        )
        self._inbox = inbox
        self._offsets = lengths_to_offsets(
            [len(request["keys"]) for request in requests]
        )
        self._key_numbers = np.empty_like(order)
        self._is_first = np.empty_like(is_first)
        self._key_numbers[order], self._is_first[order] = (
            np.cumsum(is_first) - 1,
            is_first,
        )

    def answers(self, totals: np.ndarray, owned: np.ndarray) -> list[dict]:
        totals, owned = (
            totals.take(self._key_numbers, axis=0),
            owned[self._key_numbers] & self._is_first,
        )
        return [
            _build_message(
                requester,
                self._inbox.address,
                {"totals": totals[start:stop], "owned": owned[start:stop]},
            )
            for requester, (start, stop) in zip(
                self._inbox.senders("questions"), pairwise(self._offsets)
            )
        ]


def _apply_by_address(
    handler: Callable[[Inbox], pa.Table],
    schema: StructType | str,
    messages: Mapping[str, DataFrame],
) -> DataFrame:
    def handle_group(group: pa.Table) -> pa.Table:
        return handler(Inbox(group))

    tagged_dfs = (df.withColumn("kind", F.lit(kind)) for kind, df in messages.items())
    all_messages = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
    )
    return all_messages.groupBy("address").applyInArrow(handle_group, schema)


def _build_message(address: int, sender: int, payload: Payload) -> dict:
    return {
        "address": address,
        "sender": sender,
        "payload": _serialize_payload(payload),
    }


def _messages_to_table(messages: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(messages), _ARROW_MESSAGE_SCHEMA)


def _serialize_payload(payload: Payload) -> bytes:
    """Serialise and compress a payload of bytes and non-negative integer arrays.

    Arrays are split into byte planes, which compress better.
    """
    fields = dict(payload)
    for name, values in payload.items():
        if isinstance(values, np.ndarray):
            used_bytes = (int(values.max(initial=0)).bit_length() + 7) // 8
            planes = (
                values.ravel()
                .view(np.uint8)
                .reshape(-1, values.itemsize)[:, :used_bytes]
                .T
            )
            fields[name] = (
                values.dtype.str,
                values.shape,
                np.ascontiguousarray(planes),
            )
    return zstandard.compress(pickle.dumps(fields, protocol=5), 1)


def _deserialize_payload(payload: pa.Buffer) -> Payload:
    fields = pickle.loads(zstandard.decompress(payload))
    for name, field in fields.items():
        if isinstance(field, tuple):
            dtype, shape, planes = field
            fields[name] = values = np.zeros(shape, dtype)
            for byte_index, plane in enumerate(planes):
                values.ravel().view(np.uint8)[byte_index :: values.itemsize] = plane
    return fields


def rows_to_bytes(rows: pa.RecordBatch) -> bytes:
    """Serialise a record batch of any schema to Arrow IPC bytes for storage in a block."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema) as writer:
        writer.write_batch(rows)
    return sink.getvalue().to_pybytes()


def rows_from_bytes(
    serialized: bytes, **new_columns: pa.Array | np.ndarray
) -> pa.Table:
    """Deserialise the output of ``rows_to_bytes``, adding or replacing the given columns."""
    rows = pa.ipc.open_stream(serialized).read_next_batch()
    return pa.table({**dict(zip(rows.schema.names, rows.columns)), **new_columns})
