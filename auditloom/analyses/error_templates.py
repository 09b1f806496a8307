"""Extract templates from error messages to group errors of the same kind.

Tokens that look like identifiers are masked first. The remaining variables are inferred: if messages with the same
error code differ in only one token, and that token takes several values, it is masked too. These messages are found by
grouping on a hash of all the other tokens, which avoids pairwise comparisons.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditloom.functions.columns import evaluate_once, all_not_null
from auditloom.functions.measures import (
    count_as,
    merge_first_last_seen,
    first_last_seen,
)
from auditloom.operators.skew import salted_join
from auditloom.sources.workspace import Scratch, materialize

MASK = "<*>"

# An identifier is a run of word characters and separators that contains a digit, a separator between two words or a
# camelCase boundary: "i-0abc", "arn:aws:iam::1:role/x", "s3:GetObject", "10.0.0.1", "CreateBucket".
_TOKEN_CHAR_CLASS = r"[\w:/.@=+*-]"
IDENTIFIER_PATTERN = rf"(?U)(?<!{_TOKEN_CHAR_CLASS})(?={_TOKEN_CHAR_CLASS}*?(?:\d|\w[:/.@=_]++[\w*]|\p{{Ll}}\p{{Lu}})){_TOKEN_CHAR_CLASS}*[\w*]"

# Messages that share fewer unmasked tokens than this have too little context to be merged into one template.
MIN_FIXED_WORDS = 2


def error_message_templates(events: DataFrame, min_variants: int = 3) -> DataFrame:
    """Return one row per error code and template, most frequent first, with the shortest message as an example.

    Error codes are grouped case-insensitively, and errors without a message get a null template, so every failed call
    is counted exactly once.

    Args:
        min_variants: minimum number of distinct tokens at a position for it to be treated as a variable.
    """
    messages = (
        events.filter(all_not_null("error_code") | all_not_null("error_message"))
        .groupBy(
            F.lower("error_code").alias("family"),
            F.col("error_message").alias("example"),
        )
        .agg(
            F.min("error_code").alias("error_code"),
            count_as("occurrences"),
            *first_last_seen(),
        )
        .withColumn("template", _mask_identifiers(F.col("example")))
        .withColumn("distinct_messages", all_not_null("example").cast("int"))
    )
    with Scratch(events.sparkSession, "templates") as scratch:
        while True:
            templates = scratch.materialize(_aggregate_by_template(messages))
            variables = scratch.materialize(_find_variables(templates, min_variants))
            if variables.isEmpty():
                break
            messages = templates.join(
                variables, _template_id() == F.col("template_id"), "left"
            )
            messages = messages.withColumn(
                "template", _mask_word(F.col("template"), F.col("position"))
            )
        templates = materialize(templates, "templates")
    return templates.select(
        "error_code",
        "template",
        "occurrences",
        "distinct_messages",
        "example",
        "first_seen",
        "last_seen",
    ).orderBy(F.desc("occurrences"), "error_code", "template")


def _mask_identifiers(message: Column) -> Column:
    """Mask identifiers, deduplicate the masked lines (e.g. stack trace frames) and join them into a single line."""
    lines = F.split(F.regexp_replace(message, IDENTIFIER_PATTERN, MASK), r"\R")
    normalized_lines = F.transform(
        lines, lambda line: F.trim(F.regexp_replace(line, r"\s+", " "))
    )
    return F.array_join(F.array_remove(F.array_distinct(normalized_lines), ""), " ")


def _aggregate_by_template(messages: DataFrame) -> DataFrame:
    return messages.groupBy("family", "template").agg(
        F.min("error_code").alias("error_code"),
        F.sum("occurrences").alias("occurrences"),
        F.sum("distinct_messages").alias("distinct_messages"),
        F.min(F.struct(F.length("example"), "example"))["example"].alias("example"),
        *merge_first_last_seen(),
    )


def _template_id() -> Column:
    return F.xxhash64("family", "template")


def _find_variables(templates: DataFrame, min_variants: int) -> DataFrame:
    """For each template with unmasked variable tokens, return the ``position`` of the one with the most variants."""
    token_hashes = F.transform(
        "words", lambda token, position: F.xxhash64(position, token)
    )
    combined_hash = F.aggregate(
        token_hashes,
        F.xxhash64("family"),
        lambda acc, token_hash: acc.bitwiseXOR(token_hash),
    )
    summary = F.struct(
        combined_hash.alias("whole"),
        F.size(F.array_remove("words", MASK)).alias("fixed_words"),
    )
    # XOR a token's hash out of the combined hash to get its context hash in constant time per token.
    context_hash = F.xxhash64(
        "position", F.col("whole").bitwiseXOR(F.xxhash64("position", "word"))
    )
    is_mask = F.col("word") == MASK
    tokenized = templates.select(
        _template_id().alias("template_id"),
        "family",
        F.split("template", " ").alias("words"),
    )
    token_contexts = (
        evaluate_once(tokenized, "summary", summary)
        .select(
            "template_id", "summary.*", F.posexplode("words").alias("position", "word")
        )
        .filter(F.col("fixed_words") - (~is_mask).cast("int") >= MIN_FIXED_WORDS)
        .select(
            "template_id",
            "position",
            is_mask.alias("is_mask"),
            context_hash.alias("context"),
        )
    )
    variable_contexts = (
        token_contexts.groupBy("context")
        .agg(count_as("variants"), F.bool_or("is_mask").alias("known_to_vary"))
        .filter((F.col("variants") >= min_variants) | F.col("known_to_vary"))
    )
    return (
        salted_join(
            token_contexts.filter(~F.col("is_mask")),
            variable_contexts,
            ["context"],
            salt_by=["template_id"],
        )
        .groupBy("template_id")
        .agg(F.max(F.struct("variants", "position"))["position"].alias("position"))
    )


def _mask_word(template: Column, position: Column) -> Column:
    tokens = F.transform(
        F.split(template, " "),
        lambda token, index: F.when(index == position, MASK).otherwise(token),
    )
    return F.array_join(tokens, " ")
