"""Ready-to-run jobs that each apply one operator, with default parameters, to the full tables in a corpus directory.

The directory contains ``documents.parquet`` (``doc_id``, ``text``, ``lang``), ``labels.parquet`` (``doc_id``, and
``quality`` and ``toxic`` as 0 or 1) and ``pages.parquet`` (``page_id``, ``url``). Jobs that train a model hold out one
fold of the documents and flag it, so that accuracy can be evaluated from the output.
"""

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from auditloom.llm.byte_bpe import ByteBpe, decode_documents, encode_documents
from auditloom.llm.exact_duplicates import find_exact_duplicates
from auditloom.llm.language_id import identify_languages, train_language_tagger
from auditloom.llm.language_model import score_documents
from auditloom.llm.near_duplicates import find_near_duplicates
from auditloom.llm.packing import pack_documents
from auditloom.llm.repeated_passages import remove_repeated_passages
from auditloom.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from auditloom.llm.url_reputation import classify_urls, url_path

URL_RULES = {
    "net/": "block",
    "example.net/en/": "allow",
    "example.com/de/": "block",
    "org/fr/": "allow",
}


def read_corpus_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, is ``fold``. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def packed_sequences(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Assign each document's words and separator to positions in training sequences of 512 to 8,192 tokens."""
    return pack_documents(read_corpus_table(spark, corpus_dir, "documents"))


def url_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked using ``URL_RULES`` and host reputation.

    A page whose path ends in the id of a labelled document inherits that document's outcome: bad if it is toxic or low
    quality. Other pages are unlabelled and are classified by the reputation of their host, domain and suffix.
    """
    pages = read_corpus_table(spark, corpus_dir, "pages").select("page_id", "url")
    url_doc_id = F.regexp_extract(
        url_path(F.col("url")), r"/(\d+)(?:/|\.\w+)?\z", 1
    ).try_cast("long")
    is_bad = (F.col("quality") == 0) | (F.col("toxic") == 1)
    labels = (
        read_corpus_table(spark, corpus_dir, "labels")
        .groupBy("doc_id")
        .agg(F.bool_or(is_bad).alias("bad"))
    )
    outcomes = (
        pages.select("url", url_doc_id.alias("doc_id"))
        .distinct()
        .join(labels, "doc_id")
    )
    return classify_urls(pages, outcomes, URL_RULES).drop("url")


def train_corpus_toxicity_model(
    spark: SparkSession, corpus_dir: str, held_out: Column | None = None
) -> ToxicityModel:
    """Train a toxicity model on the corpus's labelled documents, excluding those that match ``held_out``."""
    labels = read_corpus_table(spark, corpus_dir, "labels")
    labels = labels if held_out is None else labels.filter(~held_out)
    return train_toxicity_model(
        read_corpus_table(spark, corpus_dir, "documents"), labels
    )


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score each document's toxicity from 0 to 1, using a model trained on four of five folds."""
    held_out = in_fold(0, 5)
    docs = read_corpus_table(spark, corpus_dir, "documents")
    return score_toxicity(
        docs, train_corpus_toxicity_model(spark, corpus_dir, held_out)
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def language_model_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Compute each document's log probability and perplexity under a model trained on six of seven folds."""
    held_out = in_fold(2, 7)
    scores = score_documents(
        read_corpus_table(spark, corpus_dir, "documents"), learn_from=~held_out
    )
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def token_round_trip(
    spark: SparkSession, corpus_dir: str, rank_file: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and SHA-256 digests of the ids and decoded bytes."""
    tokenizer = ByteBpe.from_rank_file(rank_file)
    encoded = encode_documents(
        read_corpus_table(spark, corpus_dir, "documents"), tokenizer
    )
    return decode_documents(encoded, tokenizer).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.arrow_udf(_digest_ids, "string")("token_ids").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_passage_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Count the words removed from each document as repeated passages, and hash the rest joined by single spaces."""
    cleaned = remove_repeated_passages(
        read_corpus_table(spark, corpus_dir, "documents").select("doc_id", "text")
    )
    remaining_text = F.trim(
        F.regexp_replace(
            F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "
        )
    )
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(remaining_text, 256).alias("kept_sha256"),
    )


def language_predictions(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's main language and count its language switches, training on two of three folds."""
    held_out = in_fold(1, 3)
    docs = read_corpus_table(spark, corpus_dir, "documents")
    tagged = identify_languages(docs, train_language_tagger(docs.filter(~held_out)))
    switches = F.greatest(F.size("spans") - 1, F.lit(0))
    return tagged.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        switches.alias("n_switches"),
    )


def near_duplicate_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Group near-duplicates, linking documents whose five-word shingles have a Jaccard similarity of at least 0.75."""
    return find_near_duplicates(read_corpus_table(spark, corpus_dir, "documents"))


def exact_duplicate_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Group documents whose texts are identical ignoring whitespace, and mark the one to keep in each group."""
    return find_exact_duplicates(read_corpus_table(spark, corpus_dir, "documents"))


def _digest_ids(ids: pa.Array) -> pa.Array:
    """Return the SHA-256 digest of each list of ids, encoded as little-endian unsigned 32-bit integers."""
    return pa.array(
        [
            hashlib.sha256(row.values.to_numpy().astype("<u4")).hexdigest()
            for row in ids
        ],
        pa.string(),
    )
