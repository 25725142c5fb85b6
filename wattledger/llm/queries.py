"""Named queries that run each operator on a full table from a directory of Parquet tables."""

import hashlib
import zlib
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.llm.arrays import Ragged
from wattledger.llm.bpe import bpe_decode, bpe_encode
from wattledger.llm.decontamination import find_contamination, split_benchmark_items
from wattledger.llm.document_rules import (
    compute_document_metrics,
    rule_failure_conditions,
    with_labels,
)
from wattledger.llm.filter_audit import audit_filters
from wattledger.llm.inputs import (
    BYTE_BPE_FILE,
    WORD_BPE_FILE,
    get_pseudonym_key,
    read_table,
    get_tokenizer_path,
)
from wattledger.llm.jaccard_join import jaccard_join
from wattledger.llm.packing import pack_documents, unpack_pieces
from wattledger.llm.pii import pseudonymize
from wattledger.llm.quality import score_quality, train_quality_model
from wattledger.llm.tasks import limit_arrow_batches
from wattledger.llm.token_counts import count_tokens
from wattledger.llm.token_files import read_token_files, write_token_files
from wattledger.llm.top_k import top_k_search
from wattledger.llm.warc import read_warc, write_warc
from wattledger.sources.scratch import new_scratch_path


def _ids_crc32(ids_col: str) -> Column:
    @F.arrow_udf("long")
    def crc32(id_lists: pa.Array) -> pa.Array:
        rows = Ragged.of_lists(id_lists)
        return pa.array([zlib.crc32(row.astype("<u4")) for row in rows], pa.int64())

    return crc32(ids_col)


def _ids_sha256(ids_col: str) -> Column:
    @F.arrow_udf("string")
    def sha256(id_lists: pa.Array) -> pa.Array:
        digests = (
            hashlib.sha256(row.astype("<u4")) for row in Ragged.of_lists(id_lists)
        )
        return pa.array([digest.hexdigest() for digest in digests], pa.string())

    return sha256(ids_col)


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and link count, using five-word shingles."""
    return jaccard_join(read_table(spark, sf_dir, "documents"))


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check each document for benchmark contamination and report the strongest evidence."""
    items = split_benchmark_items(read_table(spark, sf_dir, "benchmark"))
    return find_contamination(read_table(spark, sf_dir, "documents"), items)


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top five other vectors by inner product for every 50th vector."""
    vectors = read_table(spark, sf_dir, "embeddings")
    return top_k_search(
        vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5, scale=256
    )


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a quality model on the corpus and return each document's score and keep flag."""
    docs = read_table(spark, sf_dir, "documents")
    return score_quality(docs, train_quality_model(docs)).select(
        "doc_id", "quality_score", "keep"
    )


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and return each record's metadata."""
    output_dir = new_scratch_path(spark, "warc")
    write_warc(read_table(spark, sf_dir, "pages"), output_dir, datetime.now(UTC))
    records = read_warc(spark, output_dir)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def stored_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents to entropy-coded token files, then read back and summarize each one."""
    output_dir = new_scratch_path(spark, "token-files")
    docs = read_table(spark, sf_dir, "documents")
    write_token_files(docs, output_dir, get_tokenizer_path(WORD_BPE_FILE), end_id=1)
    return read_token_files(spark, output_dir).select(
        "doc_id",
        "start",
        F.size("token_ids").cast("long").alias("n_tokens"),
        _ids_crc32("token_ids").alias("ids_crc32"),
    )


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those over a 512-token context limit."""
    counts_df = count_tokens(
        read_table(spark, sf_dir, "documents"), get_tokenizer_path(BYTE_BPE_FILE), 512
    )
    return counts_df.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def pseudonymized_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's text with PII replaced by format-preserving pseudonyms."""
    docs = pseudonymize(
        read_table(spark, sf_dir, "documents"), get_pseudonym_key(spark)
    )
    return docs.select("doc_id", "text", "n_pii", "pii_kinds")


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode every document, returning digests of the token ids and decoded text."""
    limit_arrow_batches(spark)
    tokenizer_path = get_tokenizer_path(BYTE_BPE_FILE)
    encoded_df = bpe_encode(read_table(spark, sf_dir, "documents"), tokenizer_path)
    return bpe_decode(encoded_df, tokenizer_path).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        _ids_sha256("token_ids").alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def filter_interactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report, per language, what five filters (A to E) remove at each step of every ordering."""
    metrics_df = compute_document_metrics(
        read_table(spark, sf_dir, "documents"), "lang"
    )
    audit = audit_filters(
        with_labels(metrics_df, read_table(spark, sf_dir, "labels")),
        dict(zip("ABCDE", rule_failure_conditions().values(), strict=True)),
        part="part",
        kinds={"good": F.col("is_good"), "toxic": F.col("is_toxic")},
    )
    return audit.steps(separator="").drop("filter")


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into 2048-token sequences, then unpack and summarize each piece."""
    docs = read_table(spark, sf_dir, "documents")
    sequences = pack_documents(
        docs, get_tokenizer_path(WORD_BPE_FILE), 0, 2048, as_bytes=True
    )
    pieces = unpack_pieces(sequences)
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset"
    )
