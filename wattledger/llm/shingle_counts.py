"""Shingle document frequencies: the two counting passes of the Jaccard join.

Shingles are shuffled in packets, with one row per batch of texts and hash bucket. They are
deduplicated within each batch before the shuffle, so no shingle can become a hot key.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.llm.arrays import Ragged, find_sorted, run_offsets, split_text_batches
from wattledger.llm.tasks import NODE_TYPE, choose_partition_count
from wattledger.llm.words import mix64, shingle_sets

HASH_BITS = 57

_TEXT_BYTES_PER_GROUP = 8 * 1024 * 1024
_NO_ROW_SENTINEL = (1 << 16) - 1
_SCREENED_SCHEMA = f"node {NODE_TYPE}, digest struct<high: bigint, low: bigint>, size bigint, shared bigint"


def _group_count(df: DataFrame) -> int:
    total_bytes = df.agg(
        F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 16)
    ).first()[0]
    return choose_partition_count(df.sparkSession, total_bytes, _TEXT_BYTES_PER_GROUP)


def _assign_buckets(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Range-partition hashes on their upper 32 bits, so sorted hashes are also sorted by bucket."""
    return ((hashes >> np.uint64(32)) * np.uint64(n_buckets) >> np.uint64(32)).view(
        np.int64
    )


def _build_screening_packets(
    texts: pa.RecordBatch, batch: int, shingle_size: int, n_buckets: int
) -> pa.Table:
    """Build one row per text, with its in-batch shared shingle count, and one packet per bucket.

    Each shingle is sent as the lower 32 bits of its hash plus the ``row`` of its text. Collisions
    can only overestimate sharing. A shingle shared within the batch is already counted, so it is
    sent once with a sentinel row, only so that other batches can match it.
    """
    sets = shingle_sets(texts["text"], shingle_size)
    order = np.argsort(sets.values)
    duplicate_idx = np.flatnonzero(np.diff(sets.values[order]) == 0)
    is_shared = np.zeros(len(order), bool)
    is_sent = np.ones(len(order), bool)
    is_shared[order[duplicate_idx]] = is_shared[order[duplicate_idx + 1]] = True
    is_sent[order[duplicate_idx + 1]] = False

    hashes = sets.values[is_sent]
    source_rows = np.where(is_shared, _NO_ROW_SENTINEL, sets.rows())[is_sent]
    bucket = _assign_buckets(hashes, n_buckets)
    order = np.argsort(bucket.astype(np.min_scalar_type(n_buckets)), kind="stable")
    packet_offsets = run_offsets(bucket[order])
    digest_halves = (
        sets.sums(values, np.uint64).view(np.int64)
        for values in (sets.values, mix64(sets.values))
    )
    text_columns = {
        "bucket": (batch + np.arange(len(texts))) % n_buckets,
        "row": np.arange(len(texts)),
        "node": texts["node"],
        "digest": pa.StructArray.from_arrays(list(digest_halves), ["high", "low"]),
        "size": sets.lengths,
        "shared": sets.sums(is_shared),
    }
    packet_columns = {
        "bucket": bucket[order[packet_offsets[:-1]]],
        "senders": Ragged(
            source_rows.astype(np.uint16)[order], packet_offsets
        ).to_bytes(),
        "hashes": Ragged(hashes.astype(np.uint32)[order], packet_offsets).to_bytes(),
    }
    combined = pa.concat_tables(
        [pa.table(text_columns), pa.table(packet_columns)], promote_options="default"
    )
    return combined.add_column(0, "batch", pa.repeat(batch, len(combined)))


def _screen_bucket(bucket: pa.Table) -> pa.Table:
    """Filter each packet's ``senders`` to those with a duplicated hash. Text rows pass through."""
    hashes = Ragged.of_bytes(bucket["hashes"], np.uint32).values.astype(np.uint64)
    entries = np.sort(hashes << 32 | np.arange(len(hashes), dtype=np.uint64))
    duplicate_idx = np.flatnonzero(np.diff(entries >> 32) == 0)
    is_shared = np.zeros(len(entries), bool)
    is_shared[
        entries[np.concatenate([duplicate_idx, duplicate_idx + 1])].astype(np.uint32)
    ] = True

    source_rows = Ragged.of_bytes(bucket["senders"], np.uint16)
    source_rows = source_rows.keep(is_shared & (source_rows.values != _NO_ROW_SENTINEL))
    result = bucket.drop_columns(["bucket", "senders", "hashes"])
    result = result.append_column("senders", source_rows.to_bytes())
    return result.filter(pc.or_(pc.is_valid(bucket["row"]), source_rows.lengths > 0))


def _add_shared_counts(batch: pa.Table) -> pa.Table:
    texts = batch.filter(pc.is_valid(batch["row"])).sort_by("row")
    match_counts = np.bincount(
        Ragged.of_bytes(batch["senders"], np.uint16).values, minlength=len(texts)
    )
    shared_counts = pc.add(texts["shared"], match_counts)
    return texts.select(["node", "digest", "size"]).append_column(
        "shared", shared_counts
    )


def screen_texts(df: DataFrame, shingle_size: int) -> DataFrame:
    """Return each ``(node, text)`` row's ``node`` and its shingle set's ``digest`` and ``size``.

    The ``shared`` column is an upper bound on how many of those shingles also occur in other rows.
    """
    n_buckets = _group_count(df)

    def emit_packets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_batch_id = TaskContext.get().partitionId() << 32
        for batch_id, texts in enumerate(
            split_text_batches(batches, most_rows=_NO_ROW_SENTINEL), first_batch_id
        ):
            yield from _build_screening_packets(
                texts, batch_id, shingle_size, n_buckets
            ).to_batches()

    result_fields = f"row bigint, {_SCREENED_SCHEMA}, senders binary"
    # Sort so that a retried task produces the same batches regardless of input order.
    return (
        df.sortWithinPartitions("node.text_hash", "node.id")
        .mapInArrow(
            emit_packets, f"batch bigint, bucket bigint, {result_fields}, hashes binary"
        )
        .groupBy("bucket")
        .applyInArrow(_screen_bucket, f"batch bigint, {result_fields}")
        .groupBy("batch")
        .applyInArrow(_add_shared_counts, _SCREENED_SCHEMA)
    )


def _rank_shared_shingles(bucket: pa.Table) -> pa.Table:
    """Return, per block, the hash and frequency rank of each shingle found in two or more sets."""
    hashes = Ragged.of_bytes(bucket["hashes"], np.uint64)
    _, shingle_idx = np.unique(hashes.values, return_inverse=True)
    doc_freqs = np.bincount(shingle_idx, Ragged.of_lists(bucket["counts"]).values)[
        shingle_idx
    ]
    shared_hashes = hashes.keep(doc_freqs > 1)
    ranks = np.minimum(2 * np.log2(doc_freqs[doc_freqs > 1]), 63).astype(np.uint8)
    ranks = Ragged(ranks, shared_hashes.offsets).to_bytes()
    return pa.table(
        {"block": bucket["block"], "hashes": shared_hashes.to_bytes(), "ranks": ranks}
    )


def order_by_rarity(df: DataFrame, shingle_size: int) -> DataFrame:
    """Replace each row's ``text`` with the ``tokens`` it shares with other rows, rarest first.

    A token packs the shingle's rank, ``2 * log2(document frequency)``, above ``HASH_BITS`` bits of
    its hash. ``node`` must be unique per row. All other columns are preserved.
    """
    n_groups = _group_count(df)

    def count_shingles(block: pa.Table) -> pa.Table:
        hashes, counts = np.unique(
            shingle_sets(block["text"], shingle_size).values, return_counts=True
        )
        bucket = _assign_buckets(hashes, n_groups)
        packet_offsets = run_offsets(bucket)
        return pa.table(
            {
                "bucket": bucket[packet_offsets[:-1]],
                "block": pa.repeat(block["block"][0], len(packet_offsets) - 1),
                "hashes": Ragged(hashes, packet_offsets).to_bytes(),
                "counts": Ragged(counts.astype(np.int32), packet_offsets).to_lists(),
            }
        )

    def build_sorted_tokens(block: pa.Table, block_ranks: pa.Table) -> pa.Table:
        shared_hashes = Ragged.of_bytes(block_ranks["hashes"], np.uint64).values
        ranks = Ragged.of_bytes(block_ranks["ranks"]).values.astype(np.int64)
        shared_tokens = ranks << HASH_BITS | (
            shared_hashes >> np.uint64(64 - HASH_BITS)
        ).view(np.int64)
        order = np.argsort(shared_hashes)
        sets = shingle_sets(block["text"], shingle_size)
        positions, found = find_sorted(shared_hashes[order], sets.values)
        tokens = Ragged(
            shared_tokens[order][positions[found]], sets.keep(found).offsets
        )
        for row in tokens:
            row.sort()
        return block.drop_columns(["text", "block"]).append_column(
            "tokens", tokens.to_lists()
        )

    blocks = df.withColumn("block", F.pmod(F.xxhash64("node"), F.lit(n_groups)))
    packet_schema = "bucket bigint, block bigint, hashes binary, counts array<int>"
    shingle_ranks = (
        blocks.groupBy("block")
        .applyInArrow(count_shingles, packet_schema)
        .groupBy("bucket")
        .applyInArrow(
            _rank_shared_shingles, "block bigint, hashes binary, ranks binary"
        )
    )
    output_schema = f"{df.drop('text').schema.toDDL()}, tokens array<bigint>"
    cogrouped = blocks.groupBy("block").cogroup(shingle_ranks.groupBy("block"))
    return cogrouped.applyInArrow(build_sorted_tokens, output_schema)
