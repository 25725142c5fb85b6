"""Test that every corpus pipeline stage takes effect and that clean documents are preserved."""

import random
import shutil

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import sample_folder, read_sample_rows
from tests.llm.test_jaccard_join import brute_force
from tests.support import arrow_table, create_df, rows
from wattledger.llm.inputs import BYTE_BPE_FILE, get_tokenizer_path

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def clean_sample_texts() -> list[str]:
    """Return high-quality sample texts with no digits, benchmark items or near duplicates."""
    high_quality_ids = {
        i
        for i, quality in read_sample_rows("sf0.001", "labels", "doc_id", "quality")
        if quality
    }
    items = [text for (text,) in read_sample_rows("sf0.001", "benchmark", "text")]
    docs = read_sample_rows("sf0.001", "documents", "doc_id", "text")
    singleton_ids = {
        doc_id
        for doc_id, size, _, links in brute_force(docs)
        if size > 100 and not links
    }
    blocklist = [*items, *"0123456789", "AKIA"]
    return [
        text
        for i, text in docs
        if i in high_quality_ids & singleton_ids
        and not any(s in text for s in blocklist)
    ]


def test_pipeline_removes_injected_bad_data_and_keeps_clean_documents(spark, tmp_path):
    leak_prefix, pii_prefix, null_id_text, *clean_texts = clean_sample_texts()
    (item,) = read_sample_rows("sf0.001", "benchmark", "text")[0]
    # The card number and spam text are synthetic.
    card_number = "4111111111111111"
    injected_docs = [
        (0, clean_texts[0]),
        (1000, clean_texts[0]),
        (1001, clean_texts[1] + " One more line."),
        (1002, "BUY$$$ NOW!! " * 100),
        (1003, None),
        (1004, ""),
        (1005, f"{leak_prefix} {item}"),
        (1006, f"{pii_prefix} {card_number}"),
        (None, null_id_text),
    ]
    docs = [
        (doc_id, text, None, "web", None)
        for doc_id, text in [*enumerate(clean_texts), *injected_docs]
    ]
    pq.write_table(arrow_table(DOCUMENT_SCHEMA, docs), tmp_path / "documents.parquet")
    shutil.copyfile(
        f"{sample_folder('sf0.001')}/benchmark.parquet", tmp_path / "benchmark.parquet"
    )

    corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/work")
    next(tmp_path.glob("work/*-bpe/_SUCCESS")).unlink()
    result_df = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/work")
    assert len(list(tmp_path.glob("work/*"))) == len(corpus_pipeline.STAGES) + 1
    decode = Tokenizer.from_file(get_tokenizer_path(BYTE_BPE_FILE)).decode
    *other_docs, (last_id, last_text) = [
        (i, decode(ids)) for i, ids in rows(result_df, "doc_id", "token_ids")
    ]
    assert other_docs == [(None, null_id_text), *enumerate(clean_texts)]
    assert (
        (last_id, last_text[:-17]) == (1006, pii_prefix)
        and last_text[-16:].isdigit()
        and card_number not in last_text
    )
    assert result_df.filter("NOT decodes_to_text").isEmpty()


def test_stages_handle_very_long_text_and_column_name_collisions(spark):
    clean_texts = clean_sample_texts()
    rng = random.Random(1)
    sentences = " ".join(clean_texts).split(". ")
    shuffled = (
        rng.sample(words, len(words)) for words in map(str.split, sentences * 20)
    )
    long_text = ". ".join(map(" ".join, shuffled))
    texts = [*clean_texts, long_text]
    extra_names = [
        "decoded",
        "node",
        "row",
        "keep",
        "quality_score",
        "lot",
        "is_root",
        "n_items",
    ]
    doc_rows = [
        (doc_id, text, "en", "web", len(text)) for doc_id, text in enumerate(texts)
    ]
    docs_df = create_df(spark, DOCUMENT_SCHEMA, doc_rows).withColumns(
        {name: F.lit(name) for name in extra_names}
    )
    assert len(long_text) > 1_000_000

    *cleaning_stages, (_, encode) = corpus_pipeline.STAGES
    for name, transform in cleaning_stages:
        assert rows(transform(spark, docs_df, sample_folder("sf0.001"))) == rows(
            docs_df
        ), name
    encoded_df = encode(spark, docs_df, sample_folder("sf0.001"))
    assert rows(encoded_df, *extra_names, "decodes_to_text") == [
        (*extra_names, True)
    ] * len(texts)


def test_stages_preserve_schema_on_empty_input(spark):
    docs_df = create_df(spark, f"{DOCUMENT_SCHEMA}, node string, keep int", [])
    *cleaning_stages, (_, encode) = corpus_pipeline.STAGES
    for name, transform in cleaning_stages:
        result_df = transform(spark, docs_df, sample_folder("sf0.001"))
        assert result_df.dtypes == docs_df.dtypes and result_df.isEmpty(), name
    assert encode(spark, docs_df, sample_folder("sf0.001")).isEmpty()
