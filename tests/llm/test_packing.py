"""Tests for sequence packing: exhaustive checks of the local search, and exact round trips."""

import random
import uuid
import zlib
from itertools import accumulate, chain, combinations, groupby, permutations, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    create_documents_df,
    sort_rows,
    generate_words,
    sample_folder,
    read_sample_rows,
)
from tests.llm.test_tokens import reference_token_ids, edge_case_documents, packed
from tests.support import rows
from wattledger.llm import packing
from wattledger.llm.bin_search import best_fit_decreasing, exchange_items
from wattledger.llm.inputs import WORD_BPE_FILE, get_tokenizer_path
from wattledger.llm.packing import pack_documents, unpack_pieces
from wattledger.llm.queries import packed_pieces

SIZES = st.lists(st.integers(1, 50), max_size=40)


def sorted_bin_totals(bins, sizes) -> list[int]:
    return sorted(sum(sizes[item] for item in items) for items in bins)


def split_into_pieces(docs: list[tuple], eos_id: int, capacity: int) -> list[tuple]:
    """Return the document id, piece index, start offset, length and token ids of each piece."""
    pieces = []
    for (doc_id, _), ids in zip(
        docs, reference_token_ids(WORD_BPE_FILE, [text for _, text in docs])
    ):
        ids.append(eos_id)
        for index, start in enumerate(range(0, len(ids), capacity)):
            piece_tokens = ids[start : start + capacity]
            pieces.append((doc_id, index, start, len(piece_tokens), piece_tokens))
    return sort_rows(pieces)


def sequence_lengths(placements: list[tuple]) -> list[int]:
    """Return the length of each sequence, asserting that its pieces are contiguous.

    Expects sorted ``(sequence_id, offset, length)`` rows.
    """
    totals = []
    for _, group in groupby(placements, key=lambda row: row[0]):
        _, offsets, lengths = zip(*group)
        *starts, total = accumulate(lengths, initial=0)
        assert list(offsets) == starts
        totals.append(total)
    return totals


@given(SIZES)
def test_best_fit_selects_fullest_bin_that_fits(sizes):
    expected = []
    for size in sorted(sizes, reverse=True):
        fullest = max((load for load in expected if load + size <= 50), default=0)
        if fullest:
            expected.remove(fullest)
        expected.append(fullest + size)
    assert sorted_bin_totals(best_fit_decreasing(sizes, 50), sizes) == sorted(expected)


@settings(deadline=None, max_examples=300)
@given(SIZES, st.booleans())
def test_search_reaches_local_maximum_of_squared_bin_loads(sizes, from_best_fit):
    initial = (
        best_fit_decreasing(sizes, 50)
        if from_best_fit
        else [[i] for i in range(len(sizes))]
    )
    bins = exchange_items(initial, sizes, 50)
    assert sorted(chain(*bins)) == list(range(len(sizes)))
    assert all(0 < load <= 50 for load in sorted_bin_totals(bins, sizes))
    assert sum(x * x for x in sorted_bin_totals(bins, sizes)) >= sum(
        x * x for x in sorted_bin_totals(initial, sizes)
    )

    sizes_by_bin = ([sizes[item] for item in items] for items in bins)
    for target, source in permutations([b for b in sizes_by_bin if sum(b) < 50], 2):
        for n_out, n_in in ((0, 1), (1, 1), (2, 1), (1, 2)):
            for removed, added in product(
                combinations(target, n_out), combinations(source, n_in)
            ):
                gain = sum(added) - sum(removed)
                assert not (gain > 0 and sum(source) < sum(target) + gain <= 50)


def test_local_search_uses_fewer_bins_than_best_fit():
    sizes = [5, 4, 3, 3, 3, 2]
    initial = best_fit_decreasing(sizes, 10)
    assert sorted_bin_totals(initial, sizes) == [2, 9, 9]
    assert sorted_bin_totals(exchange_items(initial, sizes, 10), sizes) == [10, 10]

    sizes = random.Random(1).choices(range(100, 300), k=20_000)
    initial = best_fit_decreasing(sizes, 2048)
    min_bins = -(-sum(sizes) // 2048)
    assert (
        len(initial) > min_bins + 20
        and len(exchange_items(initial, sizes, 2048)) <= min_bins + 1
    )


def test_edge_case_documents_round_trip_exactly(spark):
    docs = edge_case_documents()
    df = create_documents_df(spark, docs, "ids", "pieces", "n_tokens", "sequence_id")
    sequences = pack_documents(
        df, get_tokenizer_path(WORD_BPE_FILE), 70_000, 64, pool_tokens=1000
    )
    pieces = unpack_pieces(sequences)
    assert rows(
        pieces, "doc_id", "piece", "start", "length", "token_ids"
    ) == split_into_pieces(docs, 70_000, 64)
    lengths = sequence_lengths(rows(pieces, "sequence_id", "offset", "length"))
    reported = rows(sequences.selectExpr("sequence_id", "n_tokens", "size(token_ids)"))
    assert [row[1:] for row in reported] == list(zip(lengths, lengths)) and max(
        lengths
    ) == 64


def test_repacking_reclaims_unused_capacity_from_small_pools(spark):
    rng = random.Random(2)
    texts = [" ".join(generate_words(rng, rng.randrange(25))) for _ in range(2000)]
    docs = [*enumerate(texts), *[(7, "the " * 30)] * 1000]
    df = create_documents_df(spark, docs)
    sequences = pack_documents(
        df, get_tokenizer_path(WORD_BPE_FILE), 0, 128, pool_tokens=4000
    )
    sizes = [length for *_, length, _ in split_into_pieces(docs, 0, 128)]
    single_pool_bins = exchange_items(best_fit_decreasing(sizes, 128), sizes, 128)
    count, total = sequences.selectExpr(
        "count(DISTINCT sequence_id)", "sum(n_tokens)"
    ).first()
    assert total == sum(sizes) > 20 * 4000 and count <= len(single_pool_bins) + 2


def test_pieces_per_pool_stay_bounded_for_empty_texts(spark, tmp_path, monkeypatch):
    original_repack = packing._repack

    def repack_spy(pool, *args):
        n_pieces = len(pool["pieces"].combine_chunks().flatten())
        (tmp_path / f"{uuid.uuid4().hex}.pool").write_text(str(n_pieces))
        return original_repack(pool, *args)

    monkeypatch.setattr(packing, "_repack", repack_spy)
    df = create_documents_df(
        spark, [(doc_id, "" if doc_id % 2 else None) for doc_id in range(6000)]
    )
    sequences = pack_documents(
        df, get_tokenizer_path(WORD_BPE_FILE), 0, 64, pool_pieces=500
    )
    assert rows(sequences, "n_tokens") == [(48,), *[(64,)] * 93]
    assert rows(unpack_pieces(sequences), "doc_id") == [
        (doc_id,) for doc_id in range(6000)
    ]
    assert 400 < max(int(path.read_text()) for path in tmp_path.glob("*.pool")) < 600


def test_document_at_exact_capacity_is_not_split(spark):
    df = create_documents_df(spark, [(1, "a b c"), (2, "a b c d")])
    pieces = unpack_pieces(pack_documents(df, get_tokenizer_path(WORD_BPE_FILE), 0, 4))
    assert rows(pieces, "doc_id", "start", "length") == [
        (1, 0, 4),
        (2, 0, 4),
        (2, 4, 1),
    ]


def test_handles_empty_input_and_rejects_zero_capacity(spark):
    empty_df = create_documents_df(spark, [])
    path = get_tokenizer_path(WORD_BPE_FILE)
    assert rows(unpack_pieces(pack_documents(empty_df, path, 0))) == []
    with pytest.raises(ValueError, match="one token"):
        pack_documents(empty_df, path, 0, 0)


def test_sample_packs_into_minimum_number_of_sequences(spark):
    expected = split_into_pieces(
        read_sample_rows("sf0.01", "documents", "doc_id", "text"), 0, 2048
    )
    result = rows(packed_pieces(spark, sample_folder("sf0.01")))
    assert [row[:5] for row in result] == [
        (*row, zlib.crc32(packed(x))) for *row, x in expected
    ]
    lengths = sequence_lengths(sorted((row[5], row[6], row[3]) for row in result))
    assert max(lengths) <= 2048 and len(lengths) == -(-sum(lengths) // 2048)
