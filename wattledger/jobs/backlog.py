"""Find extracts that were saved but not loaded, and process them in size-bounded batches."""

from collections.abc import Iterator
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.jobs.load import CLEANING, LOAD, load_parsed
from wattledger.operators.cleaning import merged_lines
from wattledger.operators.extracts import (
    FILE_ORDER,
    FILTERED,
    RAW,
    Layout,
    file_statuses,
    is_valid,
    parse_extracts,
)
from wattledger.operators.numbering import with_exclusive_prefix_sum
from wattledger.operators.wide import (
    render_filtered_extract_lines,
    build_filtered_file_name,
)
from wattledger.sources.archive import Archive
from wattledger.sources.files import (
    list_folder,
    read_file_contents,
    read_cost_bytes,
    write_files,
)
from wattledger.sources.scratch import materialize, stage, temporary_scratch
from wattledger.sources.store import Store

BATCH_BYTES = 16 * 1024**3

# Layout for a filtered extract identified by the name and modification time of its raw source file.
_FILTERED_AS_RAW = replace(FILTERED, suffix=RAW.suffix)


def _get_consumed_files(store: Store, layout: Layout, *jobs: str) -> DataFrame:
    is_consumed = (F.col("layout") == layout.name) & F.col("consumed_by").isin(*jobs)
    return store.file_statuses.read().filter(is_consumed).select(*FILE_ORDER)


def filter_unconsumed(store: Store, listing: DataFrame, layout: Layout) -> DataFrame:
    """Return the listed extracts that the next stage has not consumed yet.

    A raw extract is consumed by a load, or by cleaning, after which its filtered file is pending.
    An extract stays pending if it was only validated, was loaded by wall clock or was unreadable.
    """
    return listing.join(
        _get_consumed_files(store, layout, CLEANING, LOAD), FILE_ORDER, "left_anti"
    )


def filter_unloaded(store: Store, listing: DataFrame) -> DataFrame:
    """Return the listed raw extracts not yet loaded, either directly or via their filtered file."""
    filtered = _get_consumed_files(store, FILTERED, LOAD).toDF(
        "cleaned_at", "cleaned_name"
    )
    is_origin = (
        build_filtered_file_name(F.col("file_name")) == F.col("cleaned_name")
    ) & (F.col("modified_at") <= F.col("cleaned_at"))
    loaded_via_filtered = _get_consumed_files(store, RAW, CLEANING).join(
        filtered, is_origin, "left_semi"
    )
    loaded = _get_consumed_files(store, RAW, LOAD).union(loaded_via_filtered)
    return listing.join(loaded, FILE_ORDER, "left_anti")


def read_pending_files(store: Store, folder: str, layout: Layout) -> DataFrame:
    """Read a folder's pending extracts (see :func:`filter_unconsumed`) without opening other files."""
    listing = list_folder(store.spark, folder, layout.suffix)
    return read_file_contents(
        folder, materialize(filter_unconsumed(store, listing, layout))
    )


def iter_file_batches(listing: DataFrame, batch_bytes: int) -> Iterator[DataFrame]:
    """Yield batches of about ``batch_bytes`` in file order, without collecting names to the driver."""
    listing = materialize(listing)
    total_bytes = listing.agg(F.sum(read_cost_bytes())).first()[0]
    if total_bytes and total_bytes <= batch_bytes:
        yield listing
    elif total_bytes:
        with_offsets = with_exclusive_prefix_sum(
            listing, "batch", read_cost_bytes(), FILE_ORDER
        )
        batched = stage(
            with_offsets.withColumn("batch", F.floor(F.col("batch") / batch_bytes))
        )
        for (batch_no,) in sorted(batched.select("batch").distinct().collect()):
            yield batched.filter(F.col("batch") == batch_no).drop("batch")


def _clean_and_load_batch(
    store: Store, files: DataFrame, folder: str, tag: str
) -> None:
    """Clean a batch of raw extracts, write the filtered files to a folder, and load them from there.

    The filtered files are all written at once, so the raw file order determines which value takes
    precedence. Each is recorded as loaded under both its raw and filtered names, so that no other
    job reprocesses it.
    """
    raw = stage(parse_extracts(files, RAW))
    lines = render_filtered_extract_lines(
        raw, merged_lines(raw, store.rules), store.rules
    )
    origin = F.struct(*FILE_ORDER).alias("origin")
    origins = raw.select(
        build_filtered_file_name(F.col("file_name")).alias("file_name"), origin
    )
    written = write_files(lines, folder).join(origins, "file_name")
    contents = read_file_contents(folder, written).select("origin.*", "content")
    filtered = stage(parse_extracts(contents, _FILTERED_AS_RAW))
    digest_expr = F.hex(F.bit_xor(F.xxhash64(*FILE_ORDER)))
    if batch_digest := filtered.filter(is_valid()).agg(digest_expr).first()[0]:
        load_parsed(store, filtered, f"{tag}.{batch_digest}")

    load_statuses = file_statuses(filtered, LOAD)
    filtered_statuses = (
        load_statuses.withColumn("origin", origin)
        .drop(*FILE_ORDER)
        .join(written, "origin")
    )
    statuses = (
        file_statuses(raw.filter(~is_valid()), LOAD)
        .unionByName(load_statuses.withColumn("layout", F.lit(RAW.name)))
        .unionByName(filtered_statuses.select(*load_statuses.columns))
    )
    store.file_statuses.append_missing(statuses)


def clean_and_load(
    store: Store,
    archive: Archive,
    listing: DataFrame,
    tag: str,
    batch_bytes: int = BATCH_BYTES,
) -> None:
    """Clean the listed raw extracts into the archive's folder and load them, oldest first.

    Invalid files are skipped and their status is recorded. A file is marked as loaded only after
    its readings are stored. Each batch's writes are tagged for ``Table.read_run`` with a digest of
    its valid files, so a restart repeats no write unless it finds a different set of files to load.
    """
    is_packed = F.col("is_packed")
    sources = [(replace(archive, packed=None), ~is_packed)]
    if archive.packed is not None:
        sources.insert(0, (replace(archive, folder=None), is_packed))
    for source, source_filter in sources:
        for batch in iter_file_batches(listing.filter(source_filter), batch_bytes):
            with temporary_scratch(store.spark):
                _clean_and_load_batch(store, source.open(batch), archive.folder, tag)
