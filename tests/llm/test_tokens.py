"""Tests for token counts, BPE and token files, using round trips and the ``tokenizers`` library."""

import hashlib
import json
import random
import string
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, normalizers

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    sort_rows,
    generate_words,
    sample_folder,
    read_sample_rows,
)
from tests.support import get_physical_plan, rows
from wattledger.llm import queries
from wattledger.llm.arrays import Ragged, balanced_slices, lengths_to_offsets
from wattledger.llm.bpe import bpe_decode, bpe_encode
from wattledger.llm.inputs import BYTE_BPE_FILE, WORD_BPE_FILE, get_tokenizer_path
from wattledger.llm.pieces import (
    PieceEncoder,
    library_encoder,
    read_tokenizer_definition,
)
from wattledger.llm.rans import BlockCoder, CorruptBlockError, scale_counts
from wattledger.llm.token_counts import count_tokens
from wattledger.llm.token_files import read_token_files, write_token_files


def reference_token_ids(name: str, texts) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    encoded = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encoded]


def packed(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def edge_case_documents() -> list[tuple]:
    """Generate documents that exercise tokenizer edge cases.

    Includes edge-case texts, random combinations of their fragments, a very long word,
    a long text, and null and duplicate ids.
    """
    rng = random.Random(3)
    parts = [
        *" \n\t  '.1aé́Σ",
        "  ",
        "'s",
        "'ll",
        "the",
        "<|endoftext|>",
        "<|",
        "\0x",
        "!",
    ]
    fuzz_texts = ["".join(rng.choices(parts, k=30)) for _ in range(300)]
    random_unicode = "".join(chr(rng.randrange(0xD800)) for _ in range(3000))
    long_word = "".join(rng.choices(string.ascii_letters, k=100_000))
    texts = [
        *EDGE_CASE_TEXTS,
        *fuzz_texts,
        random_unicode,
        long_word,
        " ".join(generate_words(rng, 20_000)),
    ]
    return [*enumerate(texts), (None, "no id"), (4, "a"), (4, "same id")]


@pytest.mark.parametrize("name", [BYTE_BPE_FILE, WORD_BPE_FILE])
def test_encoding_in_small_batches_matches_reference(name):
    texts = [text for _, text in edge_case_documents()]
    encoder = library_encoder(
        read_tokenizer_definition(get_tokenizer_path(name)), batch_bytes=2000
    )
    assert encoder.encode(
        pa.array(texts)
    ).to_lists().to_pylist() == reference_token_ids(name, texts)
    assert encoder.count(pa.array([None, ""], pa.string())).tolist() == [0, 0]


@pytest.mark.parametrize("name", [BYTE_BPE_FILE, WORD_BPE_FILE])
def test_encoding_extended_latin_text_matches_reference(name):
    rng = random.Random(7)
    characters = [*map(chr, range(0x41, 0x250)), *"the " * 80, *"\ṅ̌" * 10]
    texts = ["".join(rng.choices(characters, k=100)) for _ in range(2000)]
    encoder = library_encoder(Path(get_tokenizer_path(name)).read_text("utf-8"))
    assert encoder.encode(
        pa.array(texts)
    ).to_lists().to_pylist() == reference_token_ids(name, texts)


def unspaced_texts() -> list[str]:
    """Generate texts without ASCII spaces from characters whose character class is ambiguous."""
    rng = random.Random(8)
    parts = [
        *"漢字かな、。１२İΣक़é́≠'aZ9-　",
        "\u0958",
        "\u1100\u1161",
        "'ll",
        "<|endoftext|>",
    ]
    fuzz_texts = ["".join(rng.choices(parts, k=3000)) for _ in range(100)]
    return [
        *fuzz_texts,
        "".join(chr(rng.randrange(0x21, 0xD800)) for _ in range(300_000)),
    ]


@pytest.mark.parametrize("name", [BYTE_BPE_FILE, WORD_BPE_FILE])
def test_splitting_at_character_class_boundaries_preserves_tokens(name):
    texts = unspaced_texts()
    encoder = library_encoder(read_tokenizer_definition(get_tokenizer_path(name)))
    assert encoder.encode(
        pa.array(texts)
    ).to_lists().to_pylist() == reference_token_ids(name, texts)


def test_large_text_without_spaces_is_counted_exactly_in_small_batches():
    rng = random.Random(9)
    tokenizer = Tokenizer.from_file(get_tokenizer_path(BYTE_BPE_FILE))
    characters = list(map(chr, range(0x4E00, 0x5E00)))
    clauses = ["".join(rng.choices(characters, k=13)) + "。" for _ in range(5000)]
    lengths = dict(zip(clauses, map(len, reference_token_ids(BYTE_BPE_FILE, clauses))))
    sampled_clauses = rng.choices(clauses, k=200_000)
    batch_sizes = []

    def encode_pieces(pieces: list[str]) -> Ragged:
        batch_sizes.append(len("".join(pieces).encode()))
        ids = [encoding.ids for encoding in tokenizer.encode_batch_fast(pieces)]
        return Ragged.of_lists(pa.array(ids, pa.list_(pa.int32())))

    counts = PieceEncoder(encode_pieces, 1 << 18, []).count(
        pa.array(["".join(sampled_clauses)])
    )
    assert counts.tolist() == [sum(map(lengths.get, sampled_clauses))]
    assert sum(batch_sizes) > 8_000_000 and max(batch_sizes) < (1 << 18) + 1000


def test_added_tokens_and_normalizer_replacements_apply_within_words():
    with_added_token, with_normalizer = (
        Tokenizer.from_file(get_tokenizer_path(BYTE_BPE_FILE)) for _ in range(2)
    )
    with_added_token.add_tokens(["otog"])
    with_normalizer.normalizer = normalizers.Replace("ph", "f")
    for tokenizer in (with_added_token, with_normalizer):
        ids = library_encoder(tokenizer.to_str()).encode(pa.array(["a photograph"]))
        assert ids[0].tolist() == tokenizer.encode("a photograph").ids


def test_rejects_tokenizer_without_safe_split_boundaries():
    spec = json.loads(Path(get_tokenizer_path(BYTE_BPE_FILE)).read_text("utf-8"))
    spec["pre_tokenizer"]["add_prefix_space"] = True
    with pytest.raises(ValueError, match="cut between words"):
        library_encoder(json.dumps(spec))


@given(st.lists(st.integers(0, 50), max_size=40), st.integers(1, 100))
def test_batches_cover_every_row_once_with_bounded_size(sizes, limit):
    batches = [
        sizes[span]
        for span in balanced_slices(lengths_to_offsets(np.array(sizes, int)), limit)
    ]
    assert sum(batches, []) == sizes
    assert all(batch and sum(batch) <= limit + max(batch) for batch in batches)


def test_token_counts_match_reference(spark):
    docs = edge_case_documents()
    df = create_documents_df(spark, docs, "n_tokens", "over_limit")
    counts_df = count_tokens(df, get_tokenizer_path(BYTE_BPE_FILE), limit=30)
    expected = [
        (doc_id, len((text or "").encode()), len(ids), len(ids) > 30)
        for (doc_id, text), ids in zip(
            docs, reference_token_ids(BYTE_BPE_FILE, [text for _, text in docs])
        )
    ]
    assert rows(counts_df, "doc_id", "n_bytes", "n_tokens", "over_limit") == sort_rows(
        expected
    )


def test_token_counts_match_sentencepiece_for_model_file(spark):
    path = get_tokenizer_path("piece_bpe_32k.model")
    rng = random.Random(6)
    fuzz_text = "".join(rng.choices([*"  \n▁_1é漢.", "the", "<s>", "</s>"], k=200_000))
    docs = [*edge_case_documents(), (-1, fuzz_text), *enumerate(unspaced_texts())]
    counts_df = count_tokens(
        create_documents_df(spark, docs, "n_tokens"), path, batch_bytes=5000
    )
    encode = SentencePieceProcessor(model_file=path).encode
    expected = [(doc_id, len(encode(text or ""))) for doc_id, text in docs]
    assert rows(counts_df, "doc_id", "n_tokens") == sort_rows(expected)


def test_bpe_encode_matches_reference_and_round_trips(spark):
    docs = [*edge_case_documents(), *enumerate(unspaced_texts())]
    path = get_tokenizer_path(BYTE_BPE_FILE)
    decoded = bpe_decode(
        bpe_encode(create_documents_df(spark, docs, "token_ids"), path), path
    )
    ids = reference_token_ids(BYTE_BPE_FILE, [text for _, text in docs])
    expected = [
        (doc_id, text or "", token_ids) for (doc_id, text), token_ids in zip(docs, ids)
    ]
    assert rows(decoded) == sort_rows(expected)


def test_bpe_decode_matches_reference_for_arbitrary_ids(spark):
    rng = random.Random(4)
    path = get_tokenizer_path(BYTE_BPE_FILE)
    id_lists = [rng.choices([*range(256), 50_256, 60_000], k=12) for _ in range(200)]
    df = spark.createDataFrame(
        pa.table({"token_ids": [*id_lists, None, [None, -1, 64]]})
    )
    expected = Tokenizer.from_file(path).decode_batch(
        id_lists, skip_special_tokens=False
    )
    assert rows(bpe_decode(df, path), "text") == sort_rows(zip([*expected, "", "a"]))


def test_bpe_encode_requires_byte_level_vocabulary(spark):
    with pytest.raises(ValueError, match="byte-level"):
        bpe_encode(create_documents_df(spark, []), get_tokenizer_path(WORD_BPE_FILE))


@settings(deadline=None, max_examples=30)
@given(st.lists(st.integers(0, 2000), min_size=1, max_size=5), st.integers(1, 70_000))
def test_block_coder_round_trips(lengths, vocab_size):
    ids = np.random.default_rng(vocab_size).zipf(1.3, sum(lengths)) % vocab_size
    distinct, counts = np.unique(ids, return_counts=True)
    coder = BlockCoder(distinct, scale_counts(counts))
    doc_ids = pa.array([None, *range(1, len(lengths))], pa.int64())
    tokens = Ragged(ids, lengths_to_offsets(np.array(lengths)))
    decoded_doc_ids, decoded_tokens = coder.decode(coder.encode(doc_ids, tokens))
    assert decoded_doc_ids == doc_ids
    assert decoded_tokens.to_lists().to_pylist() == tokens.to_lists().to_pylist()


def test_block_coder_compresses_near_entropy_and_detects_corruption():
    ids = np.random.default_rng(5).geometric(0.01, 200_000)
    distinct, counts = np.unique(ids, return_counts=True)
    coder = BlockCoder(distinct, scale_counts(counts))
    block = coder.encode(pa.array([1]), Ragged(ids, np.array([0, len(ids)])))
    assert 8 * len(block) < 1.02 * -(counts @ np.log2(counts / len(ids)))

    # Deliberate corruption: a flipped bit, a truncated block, and the wrong frequency table.
    for corrupted in (block[:900] + bytes([block[900] ^ 1]) + block[901:], block[:-9]):
        with pytest.raises(CorruptBlockError):
            coder.decode(corrupted)
    with pytest.raises(CorruptBlockError, match="another frequency table"):
        BlockCoder(distinct, scale_counts(counts[::-1])).decode(block)


def test_token_files_contain_all_documents_sorted_by_id(spark, tmp_path):
    docs = edge_case_documents()
    df = create_documents_df(spark, docs, "ids", "start")
    write_token_files(
        df, str(tmp_path), get_tokenizer_path(WORD_BPE_FILE), 1, block_tokens=300
    )
    (tmp_path / "blocks" / "part-000000-lost-attempt.rans").write_bytes(
        b"never committed"
    )
    actual = rows(
        read_token_files(spark, str(tmp_path)), "start", "doc_id", "token_ids"
    )

    ids = reference_token_ids(WORD_BPE_FILE, [text for _, text in docs])
    expected = [(doc_id, [*token_ids, 1]) for (doc_id, _), token_ids in zip(docs, ids)]
    starts, doc_ids, tokens = zip(*actual)
    assert sort_rows(zip(doc_ids, tokens)) == sort_rows(expected)
    assert list(doc_ids) == [*sorted(doc_ids[:-1]), None]
    assert list(starts) == list(accumulate(map(len, tokens[:-1]), initial=0))
    n_files = len(list(tmp_path.glob("blocks/*.rans")))
    assert spark.read.parquet(str(tmp_path / "checkpoints")).count() > n_files > 2


def test_empty_input_returns_empty_results(spark, tmp_path):
    empty_df = create_documents_df(spark, [])
    path = get_tokenizer_path(BYTE_BPE_FILE)
    write_token_files(empty_df, str(tmp_path), path, 1)
    assert rows(read_token_files(spark, str(tmp_path))) == []
    assert rows(bpe_decode(bpe_encode(count_tokens(empty_df, path), path), path)) == []


def test_named_queries_match_reference_digests(spark):
    folder = sample_folder("sf0.001")
    doc_ids, texts = zip(
        *sorted(read_sample_rows("sf0.001", "documents", "doc_id", "text"))
    )
    id_lists = [[*ids, 1] for ids in reference_token_ids(WORD_BPE_FILE, texts)]
    starts = accumulate(map(len, id_lists), initial=0)
    stored = zip(
        doc_ids,
        starts,
        map(len, id_lists),
        (zlib.crc32(packed(ids)) for ids in id_lists),
    )
    assert rows(queries.stored_tokens(spark, folder)) == list(stored)

    encoded = list(
        zip(doc_ids, map(str.encode, texts), reference_token_ids(BYTE_BPE_FILE, texts))
    )
    counts = queries.document_token_counts(spark, folder)
    round_trip = queries.bpe_round_trip(spark, folder)
    assert "Exchange" not in get_physical_plan(counts) + get_physical_plan(round_trip)
    assert rows(counts) == [
        (i, len(data), len(ids), len(ids) > 512) for i, data, ids in encoded
    ]
    assert rows(round_trip) == [
        (
            i,
            len(ids),
            hashlib.sha256(packed(ids)).hexdigest(),
            hashlib.sha256(data).hexdigest(),
        )
        for i, data, ids in encoded
    ]
