"""Round-trip and binary format tests for WARC archives."""

import hashlib
import io
import struct
from datetime import UTC, datetime

import pytest
import zstandard
from pyspark.sql import functions as F

from tests.llm.corpus import sort_rows, run_sql, sample_folder, read_sample_rows
from tests.support import assert_same_table, create_df, rows
from wattledger.llm.queries import archived_pages
from wattledger.llm.queries_sql import ARCHIVED_PAGES
from wattledger.llm.warc import read_warc, write_warc
from wattledger.llm.warc_format import parse_record, read_records

PAGE_SCHEMA = "page_id bigint, url string, html string"
CAPTURED_AT = datetime(2024, 5, 6, 7, 8, 9, tzinfo=UTC)


def test_edge_case_pages_round_trip(unbroadcast, tmp_path):
    # Synthetic pages. One payload looks like a WARC record, and one URL attempts header injection.
    min_dedup_html = "é" * 50
    short_html = "x" * 99
    long_html = "".join(map(str, range(200_000)))
    fake_record = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    pages = [
        (9, "http://a.test/é", min_dedup_html, 0),
        (0, "http://a.test/\r\nWARC-Type: revisit", min_dedup_html, None),
        (0, None, min_dedup_html, None),
        (None, "", min_dedup_html, 0),
        (None, "http://a.test/", "y" * 100, None),
        (None, "http://a.test/", "y" * 100, None),
        *((page_id, "http://b.test/", short_html, None) for page_id in (3, 4)),
        *((5, None, None, None), (6, None, "", None), (7, None, fake_record, None)),
        *((8, None, long_html, None), (10, None, long_html, 8)),
    ]
    pages_df = create_df(
        unbroadcast, PAGE_SCHEMA, [page[:3] for page in pages]
    ).withColumn("digest", F.lit(1))
    write_warc(pages_df.repartition(2), str(tmp_path), CAPTURED_AT, file_bytes=2000)

    expected = []
    for page_id, _, html, refers_to in pages:
        data = (html or "").encode()
        stored = ("response", data) if refers_to is None else ("revisit", None)
        expected.append(
            (page_id, refers_to, *stored, len(data), hashlib.sha256(data).hexdigest())
        )
    columns = (
        "page_id",
        "refers_to",
        "record_type",
        "payload",
        "payload_bytes",
        "payload_digest",
    )
    assert rows(read_warc(unbroadcast, str(tmp_path)), *columns) == sort_rows(expected)


def test_each_record_is_a_zstd_frame_decodable_with_embedded_dictionary(
    spark, tmp_path
):
    pages = read_sample_rows("sf0.01", "pages", "page_id", "url", "html")
    pages.append((9999, "http://copy.test/", pages[0][2]))
    write_warc(
        create_df(spark, PAGE_SCHEMA, pages).coalesce(1),
        str(tmp_path),
        CAPTURED_AT,
        sample_records=100,
    )
    [archive] = (path.read_bytes() for path in tmp_path.glob("archives/*.warc.zst"))
    offsets = [offset for (offset,) in rows(read_warc(spark, str(tmp_path)), "offset")]

    magic, dict_size = struct.unpack_from("<II", archive)
    assert magic == 0x184D2A5D
    decompressor = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(archive[8 : 8 + dict_size])
    )
    records = [
        decompressor.decompress(archive[a:b])
        for a, b in zip(offsets, [*offsets[1:], None])
    ]
    headers = {h["WARC-Page-ID"]: h for h, _ in map(parse_record, records)}
    assert (
        len(headers)
        == len({h["WARC-Record-ID"] for h in headers.values()})
        == len(pages)
    )
    assert (
        headers["9999"]["WARC-Refers-To"] == headers[str(pages[0][0])]["WARC-Record-ID"]
    )
    assert headers["9999"]["WARC-Date"] == "2024-05-06T07:08:09Z"
    assert len(archive) - offsets[0] < 0.8 * sum(
        len(zstandard.compress(r)) for r in records
    )

    with pytest.raises(ValueError, match="ends inside"):
        list(read_records(io.BytesIO(archive[:-5])))


def test_round_trip_with_duplicates_matches_python_reference(spark, tmp_path):
    pages = read_sample_rows("sf0.01", "pages", "page_id", "url", "html")
    pages += [(-1 - page_id, url, html) for page_id, url, html in pages[::3]]
    write_warc(
        create_df(spark, PAGE_SCHEMA, pages).repartition(4), str(tmp_path), CAPTURED_AT
    )
    first_id_by_payload, expected = {}, []
    for page_id, _, html in sorted(pages):
        data = (html or "").encode()
        is_revisit = (
            first_id_by_payload.setdefault(data, page_id) < page_id and len(data) >= 100
        )
        expected.append(
            (page_id, first_id_by_payload[data], None)
            if is_revisit
            else (page_id, None, data)
        )
    assert (
        rows(read_warc(spark, str(tmp_path)), "page_id", "refers_to", "payload")
        == expected
    )


def test_empty_input_produces_no_records(spark, tmp_path):
    write_warc(create_df(spark, PAGE_SCHEMA, []), str(tmp_path), CAPTURED_AT)
    assert rows(read_warc(spark, str(tmp_path))) == []


def test_sample_matches_reference_sql(spark):
    folder = sample_folder("sf0.01")
    assert_same_table(
        archived_pages(spark, folder).toArrow(), run_sql(folder, ARCHIVED_PAGES)
    )
