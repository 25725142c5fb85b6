"""Heuristic document filters and the document-level metrics they use."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.sources.scratch import stage

_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"
_SYMBOL_PATTERN = r"[#$%&*|]"


def compute_document_metrics(
    docs: DataFrame,
    part_col: str = "lang",
    *,
    id_col: str = "doc_id",
    text_col: str = "text"
) -> DataFrame:
    """Return one row per document with its ``doc_id``, ``part`` and text metrics.

    The metrics are ``n_words``, ``n_distinct_words``, ``n_capitals`` (A to Z), ``n_chars``,
    ``has_symbol`` and ``is_copy``, which is true if a document with a smaller id has the same text.
    Words are split on ASCII whitespace and are case-sensitive. Texts are read once and never
    shuffled. They are compared by SHA-256, and partial aggregation reduces each duplicate group to
    its smallest id within each task, so large groups do not cause skew.

    Null text is treated as empty, so it duplicates any earlier empty text. Identical rows are not
    flagged as duplicates of each other. A row with a null id is never flagged and never causes
    another row to be. Other columns are ignored.
    """
    words = F.array_remove(F.split("text", _WHITESPACE_PATTERN), "").alias("words")
    texts = docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        F.col(part_col).alias("part"),
        F.coalesce(text_col, F.lit("")).alias("text"),
    )
    metrics = stage(
        texts.select("*", words).select(
            "doc_id",
            "part",
            F.size("words").cast("long").alias("n_words"),
            F.size(F.array_distinct("words")).cast("long").alias("n_distinct_words"),
            F.regexp_count("text", F.lit("[A-Z]")).cast("long").alias("n_capitals"),
            F.length("text").cast("long").alias("n_chars"),
            F.col("text").rlike(_SYMBOL_PATTERN).alias("has_symbol"),
            F.unhex(F.sha2("text", 256)).alias("digest"),
        )
    )
    first_ids = metrics.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    is_duplicate = F.col("doc_id").isNotNull() & F.col("is_first").isNull()
    return (
        metrics.join(
            first_ids.withColumn("is_first", F.lit(True)), ["doc_id", "digest"], "left"
        )
        .withColumn("is_copy", is_duplicate)
        .drop("digest", "is_first")
    )


def rule_failure_conditions() -> dict[str, Column]:
    """Return each rule's failure condition over the output of :func:`compute_document_metrics`."""
    return {
        "short": F.col("n_words") < 100,
        "repetitive": 100 * F.col("n_distinct_words") < 80 * F.col("n_words"),
        "capitals": 100 * F.col("n_capitals") > 10 * F.col("n_chars"),
        "symbols": F.col("has_symbol"),
        "copy": F.col("is_copy"),
    }


def with_labels(metrics: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``is_good`` and ``is_toxic`` flags: true if any label is positive, null if unlabeled."""
    doc_labels = labels.groupBy("doc_id").agg(
        F.bool_or(F.col("quality") == 1).alias("is_good"),
        F.bool_or(F.col("toxic") == 1).alias("is_toxic"),
    )
    return metrics.join(doc_labels, "doc_id", "left")
