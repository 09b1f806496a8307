"""Train classifiers on size-limited, deterministic samples of labelled texts."""

import pickle
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditloom.llm.staging import staging

Learned = TypeVar("Learned")

_HASH_BUCKETS = 2**40


def learn_from_sample(
    learn: Callable[[dict[object, list[str]]], Learned],
    docs: DataFrame,
    labels: DataFrame,
    max_texts: int,
    max_bytes: int,
) -> Learned:
    """Train a model with ``learn`` on a stratified sample of untruncated texts, selected by a hash of ``doc_id``.

    Training runs in a single task, which keeps both the texts and the computation off the driver.

    Args:
        learn: Training function that takes texts grouped by label and returns plain values and arrays.
        labels: ``doc_id`` and a low-cardinality ``label``. Rows with a null in either column are excluded.
        max_texts: Maximum number of texts to sample, split evenly across labels.
        max_bytes: Maximum sample size in bytes, also split evenly. Texts that would exceed their label's budget are
            skipped.

    Empty texts are excluded, and texts are deduplicated within each label. Labels with no texts are omitted.
    """
    spark = docs.sparkSession
    candidates = _sample_ids_by_label(
        labels.select(F.col("doc_id").cast("long"), "label").dropna(), max_texts
    )
    if not candidates:
        return learn({})
    n_labels = len({label for _, label in candidates})
    sampled_ids = _create_int_df(
        spark, draw=range(len(candidates)), doc_id=[doc_id for doc_id, _ in candidates]
    )
    texts = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_ids), "doc_id")
        .filter(F.col("text") != "")
    )

    def train_on_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        texts_by_label = defaultdict(list)
        for index, text in sorted(
            row for batch in batches for row in zip(*batch.to_pydict().values())
        ):
            texts_by_label[candidates[index][1]].append(text)
        yield pa.record_batch({"learned": [pickle.dumps(learn(dict(texts_by_label)))]})

    with staging(spark, "sample") as scratch:
        texts = scratch.materialize(
            texts.groupBy("draw").agg(F.make_valid_utf8(F.min("text")).alias("text"))
        )
        remaining_bytes = defaultdict(lambda: max_bytes // n_labels)
        seen = set()
        selected_indices = []
        for index, size, digest in sorted(
            texts.select("draw", F.octet_length("text"), F.md5("text")).collect()
        ):
            label = candidates[index][1]
            if size <= remaining_bytes[label] and (label, digest) not in seen:
                remaining_bytes[label] -= size
                seen.add((label, digest))
                selected_indices.append(index)
        if not selected_indices:
            return learn({})
        texts = texts.join(
            F.broadcast(_create_int_df(spark, draw=selected_indices)), "draw"
        ).coalesce(1)
        return pickle.loads(
            texts.mapInArrow(train_on_partition, "learned binary").collect()[0].learned
        )


def _create_int_df(spark: SparkSession, **columns: Sequence[int]) -> DataFrame:
    return spark.createDataFrame(
        pa.table(
            {name: pa.array(values, pa.int64()) for name, values in columns.items()}
        )
    )


def _sample_ids_by_label(labels: DataFrame, max_texts: int) -> list[tuple[int, object]]:
    """Sample the IDs with the lowest hashes per label. Only a slight oversample is collected to the driver."""
    counts = dict(labels.groupBy("label").count().collect())
    if not counts:
        return []
    quota = max_texts // len(counts)
    fractions = F.map_from_arrays(
        F.lit(list(counts)),
        F.lit([(1.2 * quota + 30) / count for count in counts.values()]),
    )
    scaled_hash = F.pmod(F.xxhash64("doc_id"), F.lit(_HASH_BUCKETS)) / _HASH_BUCKETS
    candidates = (
        labels.filter(scaled_hash < fractions[F.col("label")])
        .select(scaled_hash, "doc_id", "label")
        .distinct()
    )
    by_label = defaultdict(list)
    for _, doc_id, label in sorted(candidates.collect()):
        by_label[label].append((doc_id, label))
    return [pair for label in sorted(by_label) for pair in by_label[label][:quota]]
