"""Read and write web pages as dictionary-compressed WARC archives with deduplicated payloads.

An archive folder contains ``archives/*.warc.zst`` and ``manifest/``, a Parquet table that lists
those files and is committed last. Only files in the manifest belong to the collection.
"""

import hashlib
import string
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wattledger.llm import warc_format
from wattledger.llm.arrays import BATCH_BYTES, text_slices
from wattledger.llm.tasks import new_file, open_file, repartition_manifest
from wattledger.operators.joins import join_dimension
from wattledger.sources.paths import make_folder, qualify_path
from wattledger.sources.scratch import materialize

_SAMPLE_RECORD_BYTES = 32 * 1024
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_MANIFEST_SCHEMA = "file string, n_records bigint, n_bytes bigint"
_RECORD_SCHEMA = (
    "page_id bigint, url string, record_type string, refers_to bigint, payload binary, "
    "payload_bytes bigint, payload_digest string, file string, offset bigint"
)


def _deduplicate_payloads(pages: DataFrame, revisit_bytes: int) -> DataFrame:
    """Replace each duplicate payload with a reference to the original page's id and URL."""
    pages = pages.withColumns(
        {"digest": F.sha2("payload", 256), "size": F.length("payload")}
    )
    duplicates = (
        pages.where(F.col("size") >= revisit_bytes)
        .select(
            "digest",
            F.when(F.isnotnull("page_id"), F.struct("page_id", "url")).alias("page"),
        )
        .groupBy("digest")
        .agg(F.min("page").alias("first"), F.count("*").alias("n"))
        .where("n > 1")
    )
    joined = join_dimension(
        pages, materialize(duplicates.drop("n")), "digest", "left", salt_by="page_id"
    )
    original_id = F.col("first.page_id")
    is_revisit = original_id.isNotNull() & ~original_id.eqNullSafe(F.col("page_id"))
    return joined.withColumns(
        {
            "refers_to": F.when(is_revisit, original_id),
            "refers_to_url": F.when(is_revisit, F.col("first.url")),
            "payload": F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload")),
        }
    ).drop("first")


def _target_uri(url: str | None) -> str:
    return quote(url or "about:blank", safe=string.punctuation)


def _record_id(*key_parts) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def _build_page_record(page: dict, date: str) -> bytes:
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(
            page["page_id"], page["url"], page["digest"], date
        ),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "WARC-Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if page["refers_to"] is not None:
        original = (page["refers_to"], page["refers_to_url"])
        headers |= {
            "WARC-Type": "revisit",
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(*original, page["digest"], date),
            "WARC-Refers-To-Target-URI": _target_uri(page["refers_to_url"]),
            "WARC-Refers-To-Date": date,
            "WARC-Refers-To-Page-ID": page["refers_to"],
            "WARC-Truncated": "length",
        }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": page["size"],
    }
    block = warc_format.format_message("HTTP/1.1 200 OK", http_headers, page["payload"])
    return warc_format.format_record(headers, block)


def _build_warcinfo_record(file_name: str, date: str) -> bytes:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(file_name, date),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    fields = b"software: wattledger\r\nformat: WARC File Format 1.1\r\n"
    return warc_format.format_record(headers, fields)


def _sample_records(
    pages: DataFrame, n_pages: int, sample_size: int, date: str
) -> list[bytes]:
    """Return a warcinfo record and up to ``sample_size`` hash-sampled, truncated page records."""
    bucket = F.pmod(F.xxhash64("page_id", "url"), F.lit(max(n_pages, 1)))
    sampled = pages.where(bucket < sample_size)
    sampled = sampled.withColumn(
        "payload", F.substring("payload", 1, _SAMPLE_RECORD_BYTES)
    )
    rows = sampled.orderBy(bucket, "page_id").limit(sample_size).toArrow().to_pylist()
    return [
        _build_warcinfo_record("", date),
        *(_build_page_record(page, date) for page in rows),
    ]


def _write_archives(
    uri: str,
    dictionary: bytes,
    level: int,
    date: str,
    file_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Stream a partition to files, rolling over at ``file_bytes``, and yield the manifest rows."""
    compress = warc_format.build_record_compressor(dictionary, level).compress
    chunks = (
        batch[rows] for batch in batches for rows in text_slices(batch["payload"])
    )
    pages = chain.from_iterable(chunk.to_pylist() for chunk in chunks)
    for first_page in pages:
        with new_file(uri, ".warc.zst") as (file_name, stream):
            n_bytes = stream.write(warc_format.build_dictionary_frame(dictionary))
            n_bytes += stream.write(compress(_build_warcinfo_record(file_name, date)))
            n_records = 0
            for page in chain([first_page], pages):
                n_bytes += stream.write(compress(_build_page_record(page, date)))
                n_records += 1
                if n_bytes >= file_bytes:
                    break
        yield pa.record_batch(
            {"file": [file_name], "n_records": [n_records], "n_bytes": [n_bytes]}
        )


def write_warc(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    *,
    revisit_bytes: int = 100,
    sample_records: int = 1000,
    dictionary_bytes: int = 110 * 1024,
    level: int = 3,
    file_bytes: int = 128 * 1024 * 1024,
) -> None:
    """Write one WARC record per ``(page_id, url, html)`` row, with the UTF-8 HTML as its payload.

    Identical payloads of at least ``revisit_bytes`` are deduplicated: the smallest ``page_id`` gets
    a response record and the others get revisit records. The dictionary is trained on up to
    ``sample_records`` records, using 32 KB of each; archived records are not subject to this limit.
    The write fails if ``folder`` already has a manifest.

    Null HTML becomes an empty payload, and a null or empty URL becomes ``about:blank``. Spaces,
    line breaks and non-ASCII characters in URLs are percent-encoded. A page with a null id is never
    the target of a revisit, and rows tied for the smallest id are all written as responses. Empty
    input produces an empty manifest. Other columns are ignored.
    """
    spark = pages.sparkSession
    date = f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload")
    pages = pages.select(F.col("page_id").cast("long"), "url", payload)
    deduplicated = _deduplicate_payloads(pages, revisit_bytes)
    sample = _sample_records(deduplicated, pages.count(), sample_records, date)
    dictionary = warc_format.train_dictionary(sample, dictionary_bytes, level)

    uri = qualify_path(spark, f"{folder}/archives")
    make_folder(spark, uri)
    write_partition = partial(_write_archives, uri, dictionary, level, date, file_bytes)
    deduplicated.mapInArrow(write_partition, _MANIFEST_SCHEMA).write.parquet(
        f"{folder}/manifest"
    )


def _parse_page_record(headers: dict[str, str], block: bytes) -> dict:
    http_headers, payload = warc_format.split_headers(block)
    digest = headers["WARC-Payload-Digest"].removeprefix("sha256:")
    is_response = headers["WARC-Type"] == "response"
    if is_response and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(
            f"The payload of {headers['WARC-Record-ID']} does not match its digest"
        )
    page_id, refers_to = map(headers.get, ("WARC-Page-ID", "WARC-Refers-To-Page-ID"))
    return {
        "page_id": page_id and int(page_id),
        "url": headers["WARC-Target-URI"],
        "record_type": headers["WARC-Type"],
        "refers_to": refers_to and int(refers_to),
        "payload": payload if is_response else None,
        "payload_bytes": int(http_headers["Content-Length"]),
        "payload_digest": digest,
    }


def _read_archive(uri: str, name: str, n_records: int) -> Iterator[list[dict]]:
    """Yield the pages of one archive file in batches of roughly ``BATCH_BYTES``."""
    pages, buffered_bytes = [], 0
    with open_file(uri, name) as file:
        for offset, record in warc_format.read_records(file):
            headers, block = warc_format.parse_record(record)
            if headers["WARC-Type"] != "warcinfo":
                pages.append(
                    _parse_page_record(headers, block)
                    | {"file": name, "offset": offset}
                )
                buffered_bytes, n_records = buffered_bytes + len(record), n_records - 1
            if buffered_bytes >= BATCH_BYTES:
                yield pages
                pages, buffered_bytes = [], 0
    if n_records:
        raise ValueError(
            f"{name} does not hold the number of records that the manifest gives"
        )
    yield pages


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per archived page, with the ``file`` and ``offset`` of its record.

    The other columns are ``page_id``, ``url``, ``record_type``, ``refers_to``, ``payload``,
    ``payload_bytes`` and ``payload_digest``. A revisit record has a null payload but keeps the size
    and SHA-256 of the original. A corrupt or truncated file fails the job.
    """
    uri = qualify_path(spark, f"{folder}/archives")
    schema = to_arrow_schema(StructType.fromDDL(_RECORD_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            for pages in _read_archive(uri, entry["file"], entry["n_records"]):
                yield pa.RecordBatch.from_pylist(pages, schema)

    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    return repartition_manifest(manifest).mapInArrow(read_partition, _RECORD_SCHEMA)
