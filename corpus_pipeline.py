"""Clean raw documents and pack them into training sequences: ``python corpus_pipeline.py CORPUS_DIR OUTPUT_DIR``.

Each stage takes the Spark session, the previous stage's output and the corpus directory. All but the last preserve
their input columns. Every stage accepts nulls, duplicate rows and empty input; see the underlying operator for how
they are handled.
"""

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditloom import build_session
from auditloom.llm.exact_duplicates import drop_exact_duplicates
from auditloom.llm.jobs import train_corpus_toxicity_model, read_corpus_table
from auditloom.llm.near_duplicates import drop_near_duplicates
from auditloom.llm.packing import pack_documents
from auditloom.llm.repeated_passages import remove_repeated_passages
from auditloom.llm.toxicity import drop_toxic
from auditloom.sources.workspace import materialize


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the corpus's labelled documents. Null and empty texts are kept."""
    return drop_toxic(docs, train_corpus_toxicity_model(spark, sf_dir))


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace. Null and empty texts are treated as equal."""
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group. Texts without words are kept."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages of 35 or more words and update ``n_chars`` for the modified texts.

    Documents with all their words removed are dropped. Unmodified documents are kept, even if they have no words.
    """
    metadata = F.struct(
        F.lit(True).alias("text"),
        *(docs[name] for name in docs.columns if name != "text")
    )
    cleaned = remove_repeated_passages(docs.select("text", metadata.alias("others")))
    is_modified = F.col("n_removed") > 0
    columns = {name: F.col("others")[name] for name in docs.columns} | {
        "text": F.col("text")
    }
    if "n_chars" in columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = F.when(is_modified, length).otherwise(columns["n_chars"])
    filtered = cleaned.filter(~is_modified | (F.col("n_removed") < F.col("n_words")))
    return filtered.select(*(column.alias(name) for name, column in columns.items()))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document, or each chunk of an oversized one, to a position in a training sequence."""
    return pack_documents(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", reject_toxic),
    ("exact_dedup", keep_one_copy),
    ("near_dedup", keep_one_near_copy),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, materializing each stage's output as Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it into training sequences."
    )
    parser.add_argument(
        "corpus_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="a new folder for the placements")
    arguments = parser.parse_args()
    run(build_session(), arguments.corpus_dir).write.parquet(arguments.output_dir)
