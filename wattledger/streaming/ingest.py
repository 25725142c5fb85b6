"""Streaming ingestion into the store from a landing folder or an arrivals log."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wattledger.jobs.backlog import BATCH_BYTES, iter_file_batches, filter_unconsumed
from wattledger.jobs.load import load_extracts
from wattledger.jobs.report import ReportSubscription, publish_report
from wattledger.jobs.storing import append_arrivals
from wattledger.operators.extracts import RAW
from wattledger.sources.files import read_file_contents
from wattledger.sources.scratch import temporary_scratch
from wattledger.sources.store import Store
from wattledger.streaming.batches import (
    StreamConfig,
    for_each_batch,
    read_listing_stream,
)


def ingest_stream(
    store: Store, files: DataFrame, progress: StreamConfig
) -> StreamingQuery:
    """Clean and load a stream of raw extracts. Reprocessing a file or batch is idempotent."""
    return for_each_batch(
        files, progress, lambda batch_df, _: load_extracts(store, batch_df, RAW)
    )


def ingest_folder(
    store: Store, folder: str, progress: StreamConfig, batch_bytes: int = BATCH_BYTES
) -> StreamingQuery:
    """Watch a folder for raw CSV extracts and load them. Files must land atomically.

    Each trigger lists only the folders that received files since the saved offset and loads their
    pending files, including empty files, late files and names starting with ``_``. Files are loaded
    in order, ``batch_bytes`` at a time, so a restart mid-backlog reprocesses only one such batch.
    """

    def load_pending_files(listing_df: DataFrame, _: str) -> None:
        with store.listed_once():
            for file_batch in iter_file_batches(
                filter_unconsumed(store, listing_df, RAW), batch_bytes
            ):
                with temporary_scratch(store.spark):
                    load_extracts(store, read_file_contents(folder, file_batch), RAW)

    listing_stream_df = read_listing_stream(store.spark, folder, RAW.suffix, progress)
    if not progress.every and progress.has_open_batch(store.spark):
        # Finish the uncommitted batch in a separate run. Spark stops after retrying it and would
        # miss files that have since landed in other folders.
        for_each_batch(
            listing_stream_df, progress, load_pending_files
        ).awaitTermination()
    return for_each_batch(listing_stream_df, progress, load_pending_files)


def arrivals_stream(
    store: Store, arrivals: DataFrame, progress: StreamConfig
) -> StreamingQuery:
    """Append each batch of arrivals to the store, ignoring duplicate rows and batches."""
    return for_each_batch(
        arrivals, progress, lambda batch_df, _: append_arrivals(store, batch_df)
    )


def report_stream(
    store: Store,
    arrivals: DataFrame,
    progress: StreamConfig,
    audience: ReportSubscription,
    as_of: datetime | None = None,
) -> StreamingQuery:
    """Append each batch of arrivals to the store, then publish a report on the result.

    Ages are computed relative to ``as_of``, which defaults to the batch's processing time.
    """

    def load_and_report(batch_df: DataFrame, _: str) -> None:
        append_arrivals(store, batch_df)
        publish_report(store, audience, as_of or datetime.now(UTC))

    return for_each_batch(arrivals, progress, load_and_report)
