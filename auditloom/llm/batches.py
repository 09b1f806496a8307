"""Helpers for applying a vectorised function to a text column in size-limited batches."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from auditloom.llm.words import text_or_empty

MEGABYTE = 2**20


def split_by_bytes(texts: pa.Array | pa.ChunkedArray, max_bytes: int) -> list[slice]:
    """Split a batch into slices of roughly equal byte size.

    Individual texts are never split, so a slice may exceed ``max_bytes`` by at most one text.
    """
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy() + 1, dtype=np.int64
    )
    total_bytes = int(end_offsets[-1]) if len(end_offsets) else 0
    targets = np.linspace(0, total_bytes, -(-total_bytes // max_bytes) + 1)
    return [
        slice(*bounds)
        for bounds in pairwise(
            np.unique(np.searchsorted(end_offsets, targets, side="right")).tolist()
        )
    ]


def apply_text_udf(
    function: Callable[[pa.Array], pa.Array], result_type: str, max_bytes: int
) -> Column:
    """Apply ``function`` to ``text`` as an Arrow UDF, passing nulls as empty strings and invalid UTF-8 as U+FFFD."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in split_by_bytes(texts, max_bytes):
                yield function(texts[row_slice].cast(pa.string()))

    return F.arrow_udf(apply, result_type)(F.make_valid_utf8(text_or_empty()))


def struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Build an Arrow struct array from equal-length field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and row offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
