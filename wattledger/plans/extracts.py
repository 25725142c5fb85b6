"""Named queries that read, validate, clean and write extract files."""

from datetime import UTC, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.functions.times import timestamp_literal
from wattledger.jobs import files, load
from wattledger.jobs.archive_catalog import refresh_catalog
from wattledger.jobs.fetch import scan_timestamps
from wattledger.operators import cleaning, coverage, extracts, loading
from wattledger.operators.extracts import FILTERED, RAW, Layout
from wattledger.plans.common import AS_OF, create_scratch_store
from wattledger.sources.archive import Archive
from wattledger.sources.inputs import read_archive, read_inputs
from wattledger.sources.scratch import new_scratch_path, stage


def _read_extract_files(
    spark: SparkSession, data_dir: str, layout: Layout
) -> DataFrame:
    return read_archive(spark, data_dir, f"{layout.name}_extracts")


def _read_parsed_extracts(
    spark: SparkSession, data_dir: str, layout: Layout
) -> DataFrame:
    return extracts.parse_extracts(_read_extract_files(spark, data_dir, layout), layout)


def _read_all_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_parsed_extracts(spark, data_dir, RAW).unionByName(
        _read_parsed_extracts(spark, data_dir, FILTERED)
    )


def raw_extract_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot all raw extracts to one row per cell, regardless of their columns."""
    return extracts.extract_cells(_read_parsed_extracts(spark, data_dir, RAW))


def filtered_extract_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot all filtered extracts to one row per cell, with its parsed numeric value."""
    cells = cleaning.clean_cells(_read_parsed_extracts(spark, data_dir, FILTERED))
    return cells.select("file_name", "line_no", "unit_name", "ts", "cell", "value")


def validate_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record each file's validation status so that malformed files have a rejection reason."""
    statuses = load.record_statuses(
        create_scratch_store(spark), _read_all_extracts(spark, data_dir)
    )
    return statuses.drop("modified_at", "consumed_by")


def rejected_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record every cell that a load rejects as non-numeric."""
    cells = cleaning.clean_cells(_read_all_extracts(spark, data_dir))
    return load.record_rejects(create_scratch_store(spark), cells)


def newest_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest raw extract and the latest filtered extract."""
    raw, filtered = read_inputs(spark, data_dir, "raw_extracts", "filtered_extracts")
    return extracts.get_latest_file(raw, RAW).unionByName(
        extracts.get_latest_file(filtered, FILTERED)
    )


def archive_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each timestamp in the download archive with the number of files containing it."""
    return coverage.build_archive_timeline(
        scan_timestamps(_read_extract_files(spark, data_dir, RAW))
    )


def refresh_archive_catalog(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Refresh the catalog as of midnight UTC, then in full; return each download's time ranges."""
    store = create_scratch_store(spark)
    raw_files = _read_extract_files(spark, data_dir, RAW)
    midnight = datetime.combine(as_of.astimezone(UTC), time(), UTC)
    for snapshot in (
        raw_files.filter(F.col("modified_at") < timestamp_literal(midnight)),
        raw_files,
    ):
        refresh_catalog(store, Archive(spark, RAW.suffix, packed=snapshot))
    return store.archive_catalog.read().drop("size", "read_by")


def localize_naive_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each timezone-naive timestamp with its localized value and resolution rule."""
    return extracts.find_naive_timestamps(_read_all_extracts(spark, data_dir))


def extract_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new, duplicate, revised, blank and rejected cells in each download."""
    parsed = stage(_read_parsed_extracts(spark, data_dir, RAW))
    return loading.build_load_audit(parsed, cleaning.clean_cells(parsed))


def clean_extracts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a filtered extract for each valid raw extract and return the cells written."""
    output_dir = new_scratch_path(spark, "filtered")
    return files.clean_extracts(
        create_scratch_store(spark),
        _read_extract_files(spark, data_dir, RAW),
        output_dir,
    ).cells


def export_wide_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the history as one wide CSV file per site, and read the files back."""
    production, units = read_inputs(spark, data_dir, "production", "units")
    output_dir = new_scratch_path(spark, "export")
    return files.read_site_exports(
        files.export_sites(production, units, output_dir), output_dir
    )
