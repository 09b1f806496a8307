"""Fallback parsing for the rare JSON objects that Spark's parsers would alter or reject.

Spark rounds numbers with more than 38 digits or an exponent, and limits nesting to 1,000 levels, numbers to 1,000
digits and keys to 50,000 characters. A cheap pre-filter sends only potentially affected documents to a Python UDF.
"""

import json
import re
import sys
from collections.abc import Collection

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pickle this module by value so the library does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SAFE_BRACKETS, SAFE_KEY_LENGTH = 900, 10_000
MAX_NESTING_DEPTH = 100

_INEXACT_NUMBER = r"[:,\[]\s*+-?\d(?:[\d.]{38}|[\d.]*+[eE][+-]?\d++\s*+[,}\]])"
_STRING_OR_PUNCTUATION = re.compile(r'"(?:[^"\\]++|\\.)*+"?|[][{}:,]')
_RESULT_TYPE = pa.struct(
    {"tamed": pa.string(), "sources": pa.map_(pa.string(), pa.string())}
)


def parse_extreme_json(text: Column, keys: Collection[str]) -> Column:
    """Parse JSON that may exceed Spark's parser limits into a struct of ``tamed`` and ``sources``.

    ``tamed`` is the object sanitised for Spark: numbers become strings, and deeply nested values and oversized keys are
    dropped. ``sources`` maps each of ``keys`` with a non-null value to that value's raw JSON text. The result is null
    for ordinary documents and for text that is not exactly one JSON object.
    """
    size_bytes = F.octet_length(text)
    requested_keys = frozenset(keys)
    may_exceed_depth = F.when(
        size_bytes > 2 * SAFE_BRACKETS,
        F.regexp_count(text, F.lit(r"[\[{]")) > SAFE_BRACKETS,
    )

    def parse_batch(batch: pa.Array) -> pa.Array:
        if batch.null_count == len(batch):
            return pa.nulls(len(batch), _RESULT_TYPE)
        return pa.array(
            [
                text and _parse_object(text, requested_keys)
                for text in batch.to_pylist()
            ],
            _RESULT_TYPE,
        )

    candidate_text = F.when(
        (size_bytes > SAFE_KEY_LENGTH) | may_exceed_depth | text.rlike(_INEXACT_NUMBER),
        F.make_valid_utf8(text),
    )
    return F.arrow_udf(parse_batch, "tamed string, sources map<string, string>")(
        candidate_text
    )


def _parse_object(text: str, keys: Collection[str]) -> dict | None:
    try:
        parsed, raw_values = _parse_in_depth_chunks(text)
    except ValueError:
        return None
    if not isinstance(parsed, dict):
        return None
    selected_entries = [
        (key, raw_value)
        for key, raw_value in raw_values.items()
        if key in keys and raw_value != "null"
    ]
    return {"tamed": json.dumps(parsed), "sources": selected_entries}


def _parse_in_depth_chunks(text: str) -> tuple[object, dict[str, str]]:
    """Return the parsed document, truncated in depth, and the raw JSON value of each top-level key.

    Python's parser also has a depth limit, so each nested chunk of ``MAX_NESTING_DEPTH`` levels is validated
    separately and replaced with null.
    """
    chunk_stack, offset, depth = [[]], 0, 0
    raw_values = {}
    previous_token = ""
    current_member = None
    for match in _STRING_OR_PUNCTUATION.finditer(text):
        token = match[0]
        if depth == 1 and token == ":":
            current_member = json.loads(previous_token), match.end()
        elif depth == 1 and token in (",", "}") and current_member:
            raw_values[current_member[0]] = text[
                current_member[1] : match.start()
            ].strip()
        if token in ("[", "{"):
            depth += 1
            if depth % MAX_NESTING_DEPTH == 0:
                chunk_stack[-1].append(text[offset : match.start()] + " null ")
                chunk_stack.append([])
                offset = match.start()
        elif token in ("]", "}"):
            if depth == 0:
                raise ValueError("a bracket closes that was never opened")
            if depth % MAX_NESTING_DEPTH == 0:
                _parse("".join([*chunk_stack.pop(), text[offset : match.end()]]))
                offset = match.end()
            depth -= 1
        previous_token = token
    if depth:
        raise ValueError("a bracket is never closed")
    return _parse("".join([*chunk_stack[0], text[offset:]])), raw_values


def _parse(text: str) -> object:
    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    def drop_oversized_keys(pairs: list[tuple[str, object]]) -> dict:
        return {key: value for key, value in pairs if len(key) < SAFE_KEY_LENGTH}

    return json.loads(
        text,
        parse_int=str,
        parse_float=str,
        parse_constant=reject_constant,
        object_pairs_hook=drop_oversized_keys,
    )
