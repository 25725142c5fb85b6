"""Pack documents into fixed-capacity training sequences, splitting only oversized documents.

Pieces are hash-partitioned into pools of bounded size, and each pool is bin-packed within a task
using :mod:`wattledger.llm.bin_search`. This concentrates a pool's free space in a few sequences.
Only those move to the next round, where they are repacked with other pools' underfull sequences.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wattledger.llm.arrays import Ragged, lengths_to_offsets, concat_ranges, text_slices
from wattledger.llm.bin_search import best_fit_decreasing, exchange_items
from wattledger.llm.pieces import (
    PIECE_BATCH_BYTES,
    library_encoder,
    read_tokenizer_definition,
)
from wattledger.llm.tasks import WorkerSingleton
from wattledger.operators.joins import get_shuffle_partitions
from wattledger.sources.scratch import new_scratch_path

_PIECES_FIELD = (
    "pieces array<struct<doc_id: bigint, piece: int, start: bigint, length: bigint>>"
)
# Between rounds, token ids are stored in the smallest integer type that fits the vocabulary.
_SEQUENCE_SCHEMA = f"n_tokens bigint, {_PIECES_FIELD}, ids binary"
_POOLS_PER_TASK = 16
_MAX_ROUNDS = 15
# Run another round only if it could eliminate a sequence and the previous round eliminated at
# least this fraction of its input sequences.
_MIN_ROUND_GAIN = 1e-4


def _cut(doc_ids: pa.Array, tokens: Ragged, capacity: int) -> pa.RecordBatch:
    """Split documents into pieces of at most ``capacity`` tokens, one sequence per piece."""
    piece_counts = -(-tokens.lengths // capacity)
    doc_idx = np.repeat(np.arange(len(tokens)), piece_counts)
    piece_idx = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    lengths = np.minimum(tokens.lengths[doc_idx] - piece_idx * capacity, capacity)
    pieces = pa.StructArray.from_arrays(
        [
            doc_ids.take(doc_idx),
            piece_idx.astype(np.int32),
            piece_idx * capacity,
            lengths,
        ],
        ["doc_id", "piece", "start", "length"],
    )
    piece_lists = pa.ListArray.from_arrays(
        np.arange(len(pieces) + 1, dtype=np.int32), pieces
    )
    ids = Ragged(tokens.values, lengths_to_offsets(lengths)).to_bytes()
    return pa.record_batch({"n_tokens": lengths, "pieces": piece_lists, "ids": ids})


def _encode_documents(
    docs_df: DataFrame,
    tokenizer_json: str,
    end_id: int,
    capacity: int,
    id_type: np.dtype,
) -> DataFrame:
    encoder = WorkerSingleton(docs_df.sparkSession, library_encoder, tokenizer_json)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in text_slices(batch["text"], PIECE_BATCH_BYTES):
                ids = encoder.get().encode(batch["text"][row_slice])
                ids_with_eos = np.insert(
                    ids.values.astype(id_type), ids.offsets[1:], end_id
                )
                tokens = Ragged(ids_with_eos, lengths_to_offsets(ids.lengths + 1))
                yield _cut(batch["doc_id"][row_slice], tokens, capacity)

    return docs_df.mapInArrow(encode, _SEQUENCE_SCHEMA)


def _repack(pool: pa.Table, capacity: int, id_type: np.dtype) -> pa.Table:
    """Repack a pool's pieces into the fewest sequences found, never more than in the input."""
    pool = pool.sort_by("sequence_id")
    piece_lists = pool["pieces"].combine_chunks()
    pieces = piece_lists.flatten()
    lengths = pieces.field("length").to_numpy()
    sizes = lengths.tolist()
    offsets = lengths_to_offsets(piece_lists.value_lengths().to_numpy()).tolist()

    bins = exchange_items(best_fit_decreasing(sizes, capacity), sizes, capacity)
    if len(pool) < len(pieces):
        warm_start_bins = exchange_items(
            list(map(range, offsets, offsets[1:])), sizes, capacity
        )
        bins = min(warm_start_bins, bins, key=len)

    bin_items = Ragged(np.concatenate(bins), lengths_to_offsets(list(map(len, bins))))
    ids = Ragged(
        Ragged.of_bytes(pool["ids"], id_type).values, lengths_to_offsets(lengths)
    ).to_bytes()
    reordered_ids = Ragged.of_bytes(ids.take(bin_items.values), id_type)
    packed_ids = Ragged(reordered_ids.values, reordered_ids.offsets[bin_items.offsets])
    packed_pieces = pa.ListArray.from_arrays(
        bin_items.offsets.astype(np.int32), pieces.take(bin_items.values)
    )
    return pa.table(
        {
            "n_tokens": packed_ids.lengths,
            "pieces": packed_pieces,
            "ids": packed_ids.to_bytes(),
        }
    )


def _stage_round(sequences_df: DataFrame, round_num: int) -> DataFrame:
    """Stage a round's sequences in shared storage, assigning ids that are unique across rounds."""
    spark = sequences_df.sparkSession
    sequence_id = F.monotonically_increasing_id() * (_MAX_ROUNDS + 1) + round_num
    keyed_df = sequences_df.withColumn("sequence_id", sequence_id)
    path = new_scratch_path(spark, "packed")
    keyed_df.write.parquet(path, compression="zstd")
    return spark.read.schema(keyed_df.schema).parquet(path)


def _pack_pieces(
    pieces: DataFrame,
    capacity: int,
    id_type: np.dtype,
    pool_tokens: int,
    pool_pieces: int,
) -> DataFrame:
    """Repack in rounds until one pool covers all underfull sequences or the gain is too small."""

    def repack(pool: pa.Table) -> pa.Table:
        return _repack(pool, capacity, id_type)

    is_full = F.col("n_tokens") == capacity
    underfull_totals = [
        F.coalesce(F.sum(F.when(~is_full, value)), F.lit(0))
        for value in (1, F.col("n_tokens"), F.size("pieces.length"))
    ]
    sequences_df = _stage_round(pieces, 0)
    full_dfs = []
    n_input = None
    for round_num in range(1, _MAX_ROUNDS + 1):
        n_output, n_underfull, n_tokens, n_pieces = sequences_df.agg(
            F.count("*"), *underfull_totals
        ).first()
        has_stalled = n_input and n_input - n_output < _MIN_ROUND_GAIN * n_input
        if n_underfull * capacity - n_tokens < capacity or has_stalled:
            break
        n_pools = max(-(-n_tokens // pool_tokens), -(-n_pieces // pool_pieces))
        n_input = n_underfull
        pool_id = F.pmod(F.xxhash64("sequence_id"), F.lit(n_pools)).cast("int")
        n_partitions = min(
            n_pools,
            max(
                get_shuffle_partitions(pieces.sparkSession), n_pools // _POOLS_PER_TASK
            ),
        )
        underfull_df = (
            sequences_df.filter(~is_full)
            .withColumn("pool", pool_id)
            .repartitionById(n_partitions, "pool")
        )
        full_dfs.append(sequences_df.filter(is_full))
        sequences_df = _stage_round(
            underfull_df.groupBy("pool").applyInArrow(repack, _SEQUENCE_SCHEMA),
            round_num,
        )
        if n_pools == 1:
            break
    return reduce(DataFrame.union, full_dfs, sequences_df)


def _with_token_ids(
    sequences_df: DataFrame, id_type: np.dtype, as_bytes: bool
) -> DataFrame:
    def upcast_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in text_slices(batch["ids"]):
                ids = Ragged.of_bytes(batch["ids"][row_slice], id_type)
                int32_ids = Ragged(ids.values.astype("<i4"), ids.offsets)
                token_ids = int32_ids.to_bytes() if as_bytes else int32_ids.to_lists()
                yield batch[row_slice].drop_columns("ids").append_column(
                    "token_ids", token_ids
                )

    output_type = "binary" if as_bytes else "array<int>"
    schema = (
        f"sequence_id bigint, n_tokens bigint, {_PIECES_FIELD}, token_ids {output_type}"
    )
    return sequences_df.select("sequence_id", "n_tokens", "pieces", "ids").mapInArrow(
        upcast_ids, schema
    )


def pack_documents(
    docs_df: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 2048,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    pool_tokens: int = 1 << 23,
    pool_pieces: int = 1 << 18,
    as_bytes: bool = False,
) -> DataFrame:
    """Pack all documents into as few sequences of at most ``capacity`` tokens as the search finds.

    Each document is encoded with the ``tokenizers`` library, without added tokens, and terminated
    with ``end_id``. Only documents longer than ``capacity`` are split, into full-capacity pieces
    and a remainder.

    Returns one row per sequence: ``sequence_id``, ``n_tokens``, the unpadded ``token_ids``, and its
    ``pieces`` in order. Each piece has a ``doc_id``, its index as ``piece``, its ``start`` offset
    in the document and its ``length``. With ``as_bytes``, token ids are returned as a binary value
    of little-endian 32-bit integers, which Spark transfers faster.

    A task packs about ``pool_tokens`` tokens at a time, or ``pool_pieces`` pieces if documents are
    short enough to hit that limit first. Duplicate documents are spread across all pools.

    Null text is treated as empty, so it is packed as just ``end_id``. Every row is packed,
    including duplicates and rows with a null id. Empty input produces no sequences. Other columns
    are ignored.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token")
    tokenizer_json = read_tokenizer_definition(tokenizer_path)
    id_type = np.min_scalar_type(
        max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
    )
    texts_df = docs_df.select(
        F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")
    )
    pieces_df = _encode_documents(texts_df, tokenizer_json, end_id, capacity, id_type)
    sequences_df = _pack_pieces(pieces_df, capacity, id_type, pool_tokens, pool_pieces)
    return _with_token_ids(sequences_df, id_type, as_bytes)


def unpack_pieces(sequences_df: DataFrame) -> DataFrame:
    """Explode sequences into one row per piece, with its sequence ``offset`` and ``token_ids``."""
    is_binary = dict(sequences_df.dtypes)["token_ids"] == "binary"
    slice_fn, width = (F.substring, 4) if is_binary else (F.slice, 1)
    offsets = F.aggregate(
        "pieces.length",
        F.array(F.lit(0).cast("long")),
        lambda acc, length: F.array_append(acc, F.element_at(acc, -1) + length),
    )

    def extract_piece(piece: Column, index: Column) -> Column:
        offset = F.get("offsets", index)
        ids = slice_fn(
            "token_ids",
            width * offset.cast("int") + 1,
            width * piece["length"].cast("int"),
        )
        return piece.withField("offset", offset).withField("token_ids", ids)

    with_offsets_df = sequences_df.withColumn("offsets", offsets)
    return with_offsets_df.select(
        "sequence_id", F.inline_outer(F.transform("pieces", extract_piece))
    )
