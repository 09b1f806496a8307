"""Document fingerprinting with closed syncmers (Edgar, 2021), using native column expressions and no Python UDFs.

A text is tokenized into symbols, and the substrings of ``s`` symbols in each k-mer are ranked by hash. If the first or
last ranks lowest, the k-mer is a *closed syncmer* and becomes an anchor. Selection depends only on the k-mer, so a
passage has the same anchors at any position, and any passage of ``2k - s - 1`` symbols has at least one.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Unicode blocks from CJK radicals to the unified ideographs, including kana. These scripts are written without spaces.
_CJK_RANGE = r"\x{2E80}-\x{9FFF}"
WORDS = rf"[^\x20\x09-\x0D{_CJK_RANGE}]+|[{_CJK_RANGE}]"
CHARACTERS = r"(?s)."

# Ranks are limited to 32 bits so that multiplying by this odd constant cannot overflow a long.
_RANK_MULTIPLIER = 1_540_483_477
_RANK_MASK = 2**32 - 1

_TAGGED_ANCHORS_TYPE = "array<struct<hash: long, side: int, position: int>>"


@dataclass(frozen=True)
class Syncmers:
    """Closed syncmer scheme that selects about 2 in every ``k - s + 1`` k-mers as anchors.

    Attributes:
        symbol_pattern: Regular expression that matches one symbol, such as ``WORDS`` or ``CHARACTERS``.
    """

    k: int = 6
    s: int = 2
    symbol_pattern: str = WORDS

    def __post_init__(self):
        if not 1 <= self.s <= self.k - 2:
            raise ValueError("s must be at least 1 and at most k - 2")

    def anchors(self, text: Column) -> Column:
        """Return a text's anchors in order, each with the zero-based ``position`` of its first symbol and a ``hash``.

        If substrings tie for the lowest rank, the k-mer qualifies when any of them is first or last. A text too short
        to have a closed syncmer gets one anchor covering all its symbols. Nulls and texts without symbols have none.
        """
        symbols = F.regexp_extract_all(
            F.coalesce(text, F.lit("")), F.lit(self.symbol_pattern), 0
        )
        return _let(
            F.transform(symbols, lambda symbol: F.crc32(symbol)), self._anchors_of_codes
        )

    def _anchors_of_codes(self, codes: Column) -> Column:
        fallback = F.array(_anchor_struct(F.lit(0), F.xxhash64(codes)))
        anchors = _let(self._ranks(codes), self._closed_syncmers)
        return _let(
            anchors,
            lambda arr: F.when((F.size(arr) > 0) | (F.size(codes) == 0), arr).otherwise(
                fallback
            ),
        )

    def _ranks(self, codes: Column) -> Column:
        """Hash the ``s`` symbols starting at each position."""

        def update_hash(acc: Column, code: Column) -> Column:
            return (acc * _RANK_MULTIPLIER).bitwiseXOR(code).bitwiseAND(_RANK_MASK)

        return F.transform(
            _starts(codes, self.s),
            lambda start: reduce(update_hash, _window(codes, start, self.s)),
        )

    def _closed_syncmers(self, ranks: Column) -> Column:
        width = self.k - self.s + 1

        def is_closed(start: Column) -> Column:
            first, *inner, last = _window(ranks, start, width)
            return F.least(first, last) <= (
                F.least(*inner) if len(inner) > 1 else inner[0]
            )

        def build_anchor(start: Column) -> Column:
            *leading, last = _window(ranks, start, width)
            covering_ranks = [*leading[:: self.s], last]
            shifted = (
                F.shiftleft(rank, 31 * i // (len(covering_ranks) - 1))
                for i, rank in enumerate(covering_ranks)
            )
            return _anchor_struct(
                start, reduce(lambda acc, x: acc.bitwiseXOR(x), shifted)
            )

        return F.transform(F.filter(_starts(ranks, width), is_closed), build_anchor)


def fingerprint_documents(
    docs: DataFrame, syncmers: Syncmers = Syncmers()
) -> DataFrame:
    """Add ``anchors`` and ``fingerprint`` columns for each text, replacing any existing columns with those names.

    Rows are processed independently: null IDs and duplicate rows are preserved, texts are never truncated, and empty
    input produces empty output. A null or empty text has no anchors and an empty fingerprint.
    """
    with_anchors = docs.withColumn("anchors", syncmers.anchors(F.col("text")))
    return with_anchors.withColumn("fingerprint", format_fingerprint(F.col("anchors")))


def format_fingerprint(anchors: Column) -> Column:
    """Format anchors as space-separated ``position:hash`` pairs, with the hash in hexadecimal."""
    formatted = F.transform(
        anchors,
        lambda anchor: F.concat(anchor["position"], F.lit(":"), F.hex(anchor["hash"])),
    )
    return F.array_join(formatted, " ")


def jaccard_similarity(anchors: Column, other: Column) -> Column:
    """Estimate the k-mer Jaccard similarity of two texts from their distinct anchors. Return 1 if neither has any."""
    hashes = anchors["hash"], other["hash"]
    return F.coalesce(
        F.try_divide(
            F.size(F.array_intersect(*hashes)), F.size(F.array_union(*hashes))
        ),
        F.lit(1.0),
    )


def matching_positions(anchors: Column, other: Column) -> Column:
    """Return the ``position`` and ``other_position`` of anchors that occur exactly once in each of two texts.

    Matches are sorted by ``position``. Those with the same offset between positions belong to one copied passage.
    """

    def tag_anchors(arr: Column, side: int) -> Column:
        return F.transform(
            arr, lambda x: F.struct(x["hash"], F.lit(side), x["position"])
        ).cast(_TAGGED_ANCHORS_TYPE)

    def find_matches(merged: Column) -> Column:
        def is_match(index: Column) -> Column:
            before, first, second, after = (
                F.get(merged, index + step) for step in range(-1, 3)
            )
            is_unique = ~before["hash"].eqNullSafe(first["hash"]) & ~after[
                "hash"
            ].eqNullSafe(first["hash"])
            return (
                (first["hash"] == second["hash"])
                & (first["side"] < second["side"])
                & is_unique
            )

        def get_positions(index: Column) -> Column:
            first, second = (entry["position"] for entry in _window(merged, index, 2))
            return F.struct(first.alias("position"), second.alias("other_position"))

        return F.sort_array(
            F.transform(F.filter(_starts(merged, 2), is_match), get_positions)
        )

    return _let(
        F.sort_array(F.concat(tag_anchors(anchors, 0), tag_anchors(other, 1))),
        find_matches,
    )


def _anchor_struct(position: Column, hash_value: Column) -> Column:
    return F.struct(position.alias("position"), hash_value.alias("hash"))


def _starts(values: Column, width: int) -> Column:
    """Return the start index of each sliding window of ``width`` values."""
    last_start = F.size(values) - width
    return F.when(last_start >= 0, F.sequence(F.lit(0), last_start)).otherwise(
        F.array()
    )


def _window(values: Column, start: Column, width: int) -> list[Column]:
    return [values[start + step if step else start] for step in range(width)]


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Inlined in a lambda, it would be evaluated per element."""
    return F.transform(F.array(value), lambda x: func(x))[0]
