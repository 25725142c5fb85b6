"""Read and write a tokenized corpus as entropy-coded files, in parallel across tasks.

Directory layout:

    frequencies/    Parquet: the corpus-wide token frequency table used to encode every block
    blocks/         files of independent blocks (:mod:`wattledger.llm.rans`), in name order
    checkpoints/    Parquet: each block's file, byte range and offset in the token stream

The checkpoints are committed last, and only the blocks they reference are ever read.
"""

from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wattledger.llm.arrays import (
    Ragged,
    balanced_slices,
    lengths_to_offsets,
    text_slices,
)
from wattledger.llm.pieces import (
    PIECE_BATCH_BYTES,
    library_encoder,
    read_tokenizer_definition,
)
from wattledger.llm.rans import BlockCoder, scale_counts
from wattledger.llm.tasks import (
    WorkerSingleton,
    new_file,
    open_file,
    choose_partition_count,
    repartition_manifest,
)
from wattledger.sources.paths import make_folder, qualify_path
from wattledger.sources.scratch import new_scratch_path, stage, temporary_scratch

_FREQUENCY_SCHEMA = "id bigint, frequency bigint"
_CHECKPOINT_SCHEMA = (
    "part long, file string, offset long, n_bytes long, n_tokens long, start long"
)


def _id_type(vocab_size: int) -> np.dtype:
    return np.min_scalar_type(vocab_size - 1)


def _stage_tokens(
    docs: DataFrame, definition: str, end_id: int, id_type: np.dtype
) -> DataFrame:
    """Tokenize ``(doc_id, text)`` rows once and stage the ``ids``, packed as ``id_type``."""
    spark = docs.sparkSession
    encoder = WorkerSingleton(spark, library_encoder, definition)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch["text"], PIECE_BATCH_BYTES):
                ids = encoder.get().encode(batch["text"][rows])
                terminated = np.insert(
                    ids.values.astype(id_type), ids.offsets[1:], end_id
                )
                packed = Ragged(
                    terminated, lengths_to_offsets(ids.lengths + 1)
                ).to_bytes()
                yield pa.record_batch({"doc_id": batch["doc_id"][rows], "ids": packed})

    staging_path = new_scratch_path(spark, "tokens")
    schema = "doc_id bigint, ids binary"
    docs.mapInArrow(encode, schema).write.parquet(staging_path, compression="zstd")
    return spark.read.schema(schema).parquet(staging_path)


def _count_ids(tokens: DataFrame, id_type: np.dtype, vocab_size: int) -> pa.Table:
    """Count the occurrences of each token id, collecting at most ``vocab_size`` rows."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in batches:
            for rows in text_slices(batch["ids"]):
                ids = Ragged.of_bytes(batch["ids"][rows], id_type).values
                counts += np.bincount(ids, minlength=vocab_size)
        yield pa.record_batch({"id": np.flatnonzero(counts), "n": counts[counts > 0]})

    partial_counts = tokens.select("ids").mapInArrow(
        count_partition, "id bigint, n bigint"
    )
    return (
        partial_counts.groupBy("id").agg(F.sum("n").alias("n")).toArrow().sort_by("id")
    )


def _write_blocks(
    uri: str,
    coder: WorkerSingleton,
    id_type: np.dtype,
    size: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Write a partition's sorted documents to one file and yield a checkpoint row per block."""
    first_batch = next(batches, None)
    if first_batch is None:
        return
    checkpoints, byte_offset, token_offset = [], 0, 0
    with new_file(uri, ".rans") as (file_name, stream):
        file_info = {"part": TaskContext.get().partitionId(), "file": file_name}
        for batch in chain([first_batch], batches):
            for rows in balanced_slices(
                Ragged.of_bytes(batch["ids"], id_type).offsets, size
            ):
                tokens = Ragged.of_bytes(batch["ids"][rows], id_type)
                n_bytes = stream.write(
                    coder.get().encode(batch["doc_id"][rows], tokens)
                )
                block_info = {
                    "offset": byte_offset,
                    "n_bytes": n_bytes,
                    "n_tokens": len(tokens.values),
                }
                checkpoints.append({**file_info, **block_info, "start": token_offset})
                byte_offset, token_offset = byte_offset + n_bytes, token_offset + len(
                    tokens.values
                )
    yield pa.RecordBatch.from_pylist(checkpoints)


def _with_global_offsets(checkpoints: DataFrame) -> DataFrame:
    """Convert per-file token offsets to global offsets, using a window over one row per file."""
    preceding = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    base_offset = F.coalesce(F.sum(F.sum("n_tokens")).over(preceding), F.lit(0))
    offsets = checkpoints.groupBy("part").agg(base_offset.alias("before"))
    shifted = checkpoints.join(offsets, "part").withColumn(
        "start", F.col("start") + F.col("before")
    )
    return shifted.drop("before")


def _write_staged(
    tokens: DataFrame, folder: str, vocab_size: int, block_tokens: int, file_tokens: int
) -> None:
    spark = tokens.sparkSession
    id_type = _id_type(vocab_size)
    ids, counts = (
        column.to_numpy() for column in _count_ids(tokens, id_type, vocab_size).columns
    )
    frequencies = scale_counts(counts)
    frequency_df = spark.createDataFrame(
        pa.table({"id": ids, "frequency": frequencies})
    )
    frequency_df.coalesce(1).write.parquet(f"{folder}/frequencies")

    uri = qualify_path(spark, f"{folder}/blocks")
    make_folder(spark, uri)
    coder = WorkerSingleton(spark, BlockCoder, ids, frequencies)
    sort_keys = (F.asc_nulls_last("doc_id"), F.xxhash64("ids"))
    checkpoints = (
        tokens.repartitionByRange(
            choose_partition_count(spark, int(counts.sum()), file_tokens), *sort_keys
        )
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(
            partial(_write_blocks, uri, coder, id_type, block_tokens),
            _CHECKPOINT_SCHEMA,
        )
    )
    _with_global_offsets(stage(checkpoints)).write.parquet(f"{folder}/checkpoints")


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_tokens: int = 1 << 21,
    file_tokens: int = 1 << 24,
) -> None:
    """Tokenize each text in full, append ``end_id``, and write in ascending document id order.

    Texts are encoded by the ``tokenizers`` library without added tokens. Documents are never split
    across blocks. A block holds up to roughly ``block_tokens`` tokens, and a file roughly
    ``file_tokens``. The write fails if ``folder`` already contains token files.

    A null text is treated as empty and written as just ``end_id``. Null ids sort last. Rows with
    duplicate ids are all written, in an order that depends only on their tokens. Empty input
    produces a folder with no blocks. Other columns are ignored.
    """
    spark = docs.sparkSession
    definition = read_tokenizer_definition(tokenizer_path)
    vocab_size = 1 + max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
    texts = docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")
    )
    with temporary_scratch(spark):
        tokens = _stage_tokens(texts, definition, end_id, _id_type(vocab_size))
        _write_staged(tokens, folder, vocab_size, block_tokens, file_tokens)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per document: ``doc_id``, ``start`` (global token offset) and ``token_ids``.

    Blocks are distributed across tasks individually, using their checkpoints. A checksum mismatch
    in any block fails the job.
    """
    table = (
        spark.read.schema(_FREQUENCY_SCHEMA)
        .parquet(f"{folder}/frequencies")
        .toArrow()
        .sort_by("id")
    )
    coder = WorkerSingleton(
        spark, BlockCoder, *(column.to_numpy() for column in table.columns)
    )
    uri = qualify_path(spark, f"{folder}/blocks")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for checkpoint in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_file(uri, checkpoint["file"]) as file:
                block = file.read_at(checkpoint["n_bytes"], checkpoint["offset"])
            doc_ids, tokens = coder.get().decode(block)
            token_ids = Ragged(tokens.values.view(np.int32), tokens.offsets).to_lists()
            starts = checkpoint["start"] + tokens.offsets[:-1]
            yield pa.record_batch(
                {"doc_id": doc_ids, "start": starts, "token_ids": token_ids}
            )

    checkpoints = repartition_manifest(
        spark.read.schema(_CHECKPOINT_SCHEMA).parquet(f"{folder}/checkpoints")
    )
    return checkpoints.mapInArrow(
        decode, "doc_id bigint, start bigint, token_ids array<int>"
    )
