"""Turn raw documents into training tokens: filter, deduplicate, decontaminate, pseudonymize, encode.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve the ``documents`` schema. Every stage handles texts of any length without
truncation, passes extra columns through regardless of name, and returns no rows for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.llm.bpe import bpe_decode, bpe_encode
from wattledger.llm.decontamination import drop_contaminated, split_benchmark_items
from wattledger.llm.inputs import (
    BYTE_BPE_FILE,
    get_pseudonym_key,
    read_table,
    get_tokenizer_path,
)
from wattledger.llm.jaccard_join import drop_near_duplicates
from wattledger.llm.pii import pseudonymize_text
from wattledger.llm.quality import drop_low_quality, train_quality_model
from wattledger.llm.tasks import limit_arrow_batches
from wattledger.sources.scratch import new_scratch_path, temporary_scratch
from wattledger.sources.writes import MARK_SUCCESS, REPLACE, WriteLog


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality model on the documents and drop those it classifies as low quality.

    Null and blank texts are dropped. Other rows, including duplicates, are scored on text alone.
    """
    return drop_low_quality(docs, train_quality_model(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates.

    Identical rows are kept once. Rows with a null id or no words are not clustered and are kept.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents contaminated by an item from the ``benchmark`` table.

    Each row is checked independently, even if its id is null or duplicated. Null texts are kept.
    """
    return drop_contaminated(
        docs, split_benchmark_items(read_table(spark, sf_dir, "benchmark"))
    )


def protect_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pseudonymize PII and recompute ``n_chars``.

    No rows are dropped. A null text remains null and gets a null ``n_chars``.
    """
    text = pseudonymize_text(F.col("text"), get_pseudonym_key(spark))["text"]
    return docs.withColumn("text", text).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token ids and flag whether they decode back to the original.

    No rows are dropped, and a null text has no ids. Added columns overwrite any of the same name.
    """
    limit_arrow_batches(spark)
    tokenizer_path = get_tokenizer_path(BYTE_BPE_FILE)
    temp_col = "_" * (1 + max(map(len, docs.columns)))
    decoded_df = bpe_decode(
        bpe_encode(docs, tokenizer_path), tokenizer_path, text_col=temp_col
    )
    audit_columns = {
        "n_tokens": F.size("token_ids").cast("long"),
        "decodes_to_text": F.col(temp_col) == F.coalesce("text", F.lit("")),
    }
    return decoded_df.withColumns(audit_columns).drop("text", temp_col)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("pii", protect_personal_data),
    ("bpe", encode),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each output to shared storage as Parquet.

    Each stage's scratch data is deleted when it ends. Passing the ``work_dir`` of an earlier run
    on the same input resumes after that run's last completed stage.
    """
    write_log = WriteLog(spark, work_dir or new_scratch_path(spark, "pipeline"))
    stage_paths = {write.tag: write.path for write in write_log.finished()}
    docs = read_table(spark, sf_dir, "documents")
    for name, transform in STAGES:
        if name not in stage_paths:
            stage_paths[name] = write_log.begin(REPLACE, name).path
            with temporary_scratch(spark):
                transform(spark, docs, sf_dir).write.options(**MARK_SUCCESS).parquet(
                    stage_paths[name]
                )
        docs = spark.read.parquet(stage_paths[name])
    return docs
