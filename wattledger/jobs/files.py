"""Jobs that read or write folders of wide-format CSV files."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.functions.text import parse_number
from wattledger.jobs.load import CLEANING, record_statuses
from wattledger.operators import cleaning, wide
from wattledger.operators.extracts import (
    FILTERED,
    RAW,
    extract_cells,
    file_statuses,
    parse_extracts,
)
from wattledger.rules import DEFAULT_RULES, Rules
from wattledger.sources.files import (
    read_folder,
    read_lines,
    write_files,
    write_large_files,
)
from wattledger.sources.scratch import materialize, stage
from wattledger.sources.store import Store


def read_generation_csv(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Read the cells of all valid raw extracts in a folder into one long-format table."""
    return extract_cells(
        parse_extracts(read_folder(spark, folder, RAW.suffix), RAW), rules
    )


def read_wide_csv(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Read a folder's valid filtered extracts into one long-format table with a numeric ``value``."""
    extracts = parse_extracts(read_folder(spark, folder, FILTERED.suffix), FILTERED)
    cells = extract_cells(extracts, rules).drop("production_type", "metric")
    return cells.withColumn("value", parse_number(F.trim("raw")))


def write_raw_csv(
    extract: DataFrame, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Write a saved download to an archive folder as raw extracts, and return their listing.

    The file with the latest timestamp is written last, since the next download resumes from the
    newest file.
    """
    lines = stage(wide.render_raw_extract_lines(extract, rules))
    first_file_name, last_file_name = lines.agg(
        F.min("file_name"), F.max("file_name")
    ).first()
    if first_file_name == last_file_name:
        return write_files(lines, folder)
    is_last = F.col("file_name") == last_file_name
    earlier_files = write_files(lines.filter(~is_last), folder)
    return earlier_files.union(write_files(lines.filter(is_last), folder))


class CleanResult(NamedTuple):
    """The result of cleaning: the status of every file, and every cell written."""

    statuses: DataFrame
    cells: DataFrame


def clean_extracts(store: Store, archive: DataFrame, folder: str) -> CleanResult:
    """Write ``<stem>_filtered.csv`` into a folder for each valid raw extract of an archive.

    The store then records each file's status, which says why others were left out. Each line is
    split and cleaned once, for both the files and the result.
    """
    extracts = stage(parse_extracts(archive, RAW))
    lines = stage(cleaning.merged_lines(extracts, store.rules))
    write_files(
        wide.render_filtered_extract_lines(extracts, lines, store.rules), folder
    )
    record_statuses(store, extracts, CLEANING)
    return CleanResult(
        file_statuses(extracts, CLEANING), cleaning.explode_line_cells(lines)
    )


def export_sites(
    production: DataFrame, units: DataFrame, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Write each site's history into a folder as a filtered extract.

    Returns the ``location`` and ``file_name`` of the exported sites.
    """
    headers = materialize(wide.build_site_headers(production, units))
    write_large_files(
        wide.render_site_extract_lines(production, headers, rules), folder
    )
    return headers.select("location", "file_name")


def read_site_exports(sites: DataFrame, folder: str) -> DataFrame:
    """Read the cells of the files written by :func:`export_sites`. Supports files of any size."""
    return wide.parse_site_cells(read_lines(sites.sparkSession, folder), sites)
