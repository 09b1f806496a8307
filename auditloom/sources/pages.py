"""Readers for event lookup API exports: JSON pages of envelopes, or JSON Lines files with one envelope per line."""

from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from auditloom.functions.json_fields import json_value, with_json, with_json_object
from auditloom.functions.times import parse_epoch, parse_iso_timestamp
from auditloom.sources.store import Store
from auditloom.sources.tables import (
    ENVELOPES,
    LOOKUP_PAGES,
    UNREADABLE_PAGES,
    to_ddl_schema,
    columns_of_type,
)

# ``spark.read`` for batch reads, or ``spark.readStream`` for streaming reads.
Reader = DataFrameReader | DataStreamReader

PAYLOAD_KEY = "Payload"

# Maps each envelope column to the entry's JSON field that is copied into it as a string.
ENTRY_STRING_FIELDS = {
    "event_id": "EventId",
    "event_name": "EventName",
    "event_source": "EventSource",
    "user_name": "Username",
    "access_key_id": "AccessKeyId",
    "read_only": "ReadOnly",
}

SEQUENCE_NUMBERS_PER_PAGE = 100_000_000


def read_page_files(reader: Reader, input_dir: str) -> DataFrame:
    """Read a directory with one page per file as ``lookup_pages`` rows. ``page_id`` is a hash of the file path."""
    return reader.text(input_dir, wholetext=True, recursiveFileLookup=True).select(
        F.xxhash64("_metadata.file_path").alias("page_id"),
        F.col("_metadata.file_modification_time").alias("fetched_at"),
        F.col("value").alias("body"),
    )


def read_envelope_lines(
    reader: Reader, input_dir: str, payload_key: str = PAYLOAD_KEY
) -> DataFrame:
    """Read a directory of JSON Lines files as envelopes, one per line.

    These files have no delivery order, so ``fetch_seq`` is a hash of the line, which keeps deduplication of conflicting
    copies of an event deterministic. A line that is not a JSON object becomes the payload of an otherwise empty
    envelope, so that it can be quarantined like any other invalid record.
    """
    lines = reader.text(input_dir, recursiveFileLookup=True).filter(
        F.trim("value") != ""
    )
    lines = lines.withColumn("fetched_at", F.col("_metadata.file_modification_time"))
    columns = _envelope_columns(payload_key)
    columns["payload"] = F.when(F.isnull("entry"), F.col("value")).otherwise(
        columns["payload"]
    )
    return (
        with_json_object(lines, "entry", "value", _entry_fields(payload_key))
        .withColumns({**columns, "fetch_seq": F.xxhash64("value")})
        .select(*ENVELOPES.columns)
    )


def extract_envelopes(pages: DataFrame, payload_key: str = PAYLOAD_KEY) -> DataFrame:
    """Explode each parseable page into one envelope per entry, with its ``page_id`` and ``entry_index``.

    Nothing is validated or deduplicated here. ``fetch_seq`` follows page and entry order, and falls back to a hash when
    the calculation overflows, as it does for hashed page IDs.
    """
    ordered_seq = F.try_add(
        F.try_multiply("page_id", F.lit(SEQUENCE_NUMBERS_PER_PAGE)), "entry_index"
    )
    fetch_seq = F.coalesce(ordered_seq, F.xxhash64("page_id", "entry_index"))
    return (
        with_json(
            pages,
            "body",
            entries=json_value(
                "Events", f"array<struct<{_entry_fields(payload_key)}>>"
            ),
        )
        .select(
            "page_id",
            "fetched_at",
            F.posexplode_outer("entries").alias("entry_index", "entry"),
        )
        .filter(F.col("entry_index") >= 0)
        .withColumns({**_envelope_columns(payload_key), "fetch_seq": fetch_seq})
        .select("page_id", "entry_index", *ENVELOPES.columns)
    )


def unreadable_pages(pages: DataFrame) -> DataFrame:
    """Return the pages whose body is null, is malformed JSON or has no ``Events`` array."""
    parsed = with_json(
        pages, "body", entries=json_value("Events", "array<struct<EventId: string>>")
    )
    return parsed.filter(F.isnull("entries")).select(*LOOKUP_PAGES.columns)


def quarantine_unreadable_pages(pages: DataFrame, store: Store) -> None:
    """Quarantine unreadable pages in the store so that they can be refetched."""
    with store.load() as load:
        load.append(UNREADABLE_PAGES, unreadable_pages(pages))


def _entry_fields(payload_key: str) -> str:
    return to_ddl_schema(
        {
            **columns_of_type(
                "string", *ENTRY_STRING_FIELDS.values(), "EventTime", payload_key
            ),
            "Resources": "variant",
        }
    )


def _envelope_columns(payload_key: str) -> dict[str, Column]:
    entry = F.col("entry")
    resources = entry["Resources"].try_cast(
        "array<struct<ResourceType string, ResourceName string>>"
    )
    return {
        **{name: entry[key] for name, key in ENTRY_STRING_FIELDS.items()},
        "envelope_time": F.coalesce(
            parse_iso_timestamp(entry["EventTime"]), parse_epoch(entry["EventTime"])
        ),
        "resources": resources.cast(ENVELOPES.columns["resources"]),
        "payload": entry[payload_key],
    }
