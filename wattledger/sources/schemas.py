"""Explicit schemas. Nothing is inferred, so a missing or empty table still has its columns."""

UNITS_SCHEMA = (
    "unit_id bigint, name string, location string, production_type string, "
    "installation_date date, characteristics string, nominal double"
)
PRODUCTION_SCHEMA = "reading_id bigint, unit_id bigint, ts timestamp, value double"
FEED_SCHEMA = (
    "unit_name string, country string, production_type string, metric string, "
    "ts timestamp, value double, published_at timestamp"
)
ARRIVALS_SCHEMA = (
    "seq bigint, unit_id bigint, ts timestamp, value double, received_at timestamp"
)
FILES_SCHEMA = "file_name string, modified_at timestamp, content string"
UNIT_UPDATES_SCHEMA = (
    "update_id bigint, name string, effective_at timestamp, location string, "
    "production_type string, installation_date date, nominal double"
)
FETCH_REQUESTS_SCHEMA = "request_id bigint, country string, fetch_mode string, start_ts timestamp, end_ts timestamp"

# A stored reading records its source file or arrival, if any.
STORED_READINGS_SCHEMA = (
    f"{PRODUCTION_SCHEMA}, file_name string, seq bigint, ts_date date"
)
EXTRACT_SCHEMA = (
    "label string, unit_name string, production_type string, metric string, "
    "ts timestamp, value double, published_at timestamp"
)
FILE_LISTING_SCHEMA = "file_name string, modified_at timestamp, size bigint"
ARCHIVE_CATALOG_SCHEMA = (
    "file_name string, stretch_no int, modified_at timestamp, status string, first_ts timestamp, "
    "last_ts timestamp, instants bigint, refresh_no int, size bigint, read_by string"
)
GAPS_SCHEMA = "gap_start timestamp, gap_end timestamp"
DOWNLOAD_WINDOW_SCHEMA = (
    f"fetch_mode string, start_ts timestamp, end_ts timestamp, {GAPS_SCHEMA}, run_ts timestamp, "
    "published_by timestamp"
)
DOWNLOAD_SCHEMA = (
    f"{DOWNLOAD_WINDOW_SCHEMA}, label string, rows_fetched bigint, files bigint"
)
FOLDER_RUN_SCHEMA = (
    "run_ts timestamp, start_ts timestamp, end_ts timestamp, rows_fetched bigint, "
    "units_added bigint, readings_added bigint, added_value_sum double, report_ts timestamp, "
    "total_production double, load_factor double, low_count bigint, missing_count bigint, "
    "message string"
)
REQUESTED_EXTRACT_SCHEMA = f"request_id bigint, {EXTRACT_SCHEMA}"
UNIT_STATUS_SCHEMA = (
    "unit_id bigint, readings bigint, added bigint, first_ts timestamp, last_ts timestamp, "
    "last_value double, last_above_ts timestamp, last_reading_id bigint, nominal double"
)
FILE_STATUSES_SCHEMA = (
    "layout string, file_name string, status string, data_lines bigint, bad_times bigint, "
    "first_bad_line int, modified_at timestamp, consumed_by string"
)
REJECTED_CELLS_SCHEMA = "layout string, file_name string, line_no int, unit_name string, ts timestamp, cell string"
REJECTED_FEED_SCHEMA = "name string, ts timestamp, published_value double"
WALL_CLOCK_READINGS_SCHEMA = (
    "unit_name string, wall_time string, value double, ignored bigint, instants bigint, "
    "ts_date date"
)
BACKFILL_ATTEMPTS_SCHEMA = (
    "label string, gap_start timestamp, gap_end timestamp, start_ts timestamp, end_ts timestamp, "
    "rows_fetched bigint, times_added bigint, unfillable boolean"
)
COVERAGE_SKETCHES_SCHEMA = (
    "country string, ts_date date, row_count bigint, units binary, readings binary"
)
IMPLAUSIBLE_READINGS_SCHEMA = f"{PRODUCTION_SCHEMA}, reason string"
LOW_CHANGES_SCHEMA = "name string, change string"
OUTBOX_SCHEMA = "report_ts timestamp, channel string, message string"
CHANGE_OUTBOX_SCHEMA = (
    f"run_ts timestamp, {LOW_CHANGES_SCHEMA}, last_ts timestamp, value double, message string, "
    "channel string"
)
RETENTION_PLAN_SCHEMA = (
    "table_name string, folder string, reason string, files bigint, bytes bigint"
)

LOW_ALERTS_SCHEMA = (
    "unit_id bigint, ts timestamp, name string, change string, value double, seq bigint"
)
LOW_ALERT_STATE_SCHEMA = "unit_id bigint, ts timestamp, is_low boolean"
COUNTED_READINGS_SCHEMA = "unit_id bigint, ts timestamp, value double, ts_date date"
SILENT_UNITS_SCHEMA = (
    "unit_id bigint, name string, last_ts timestamp, silent_seconds bigint"
)
HOURLY_OUTPUT_SCHEMA = (
    "hour_ts timestamp, readings bigint, unit_count bigint, total_mw double"
)
READING_SESSIONS_SCHEMA = (
    "unit_id bigint, start_ts timestamp, end_ts timestamp, times bigint"
)
FEED_LATENESS_SCHEMA = (
    "country string, hour_ts timestamp, row_count bigint, null_values bigint, late_rows bigint, "
    "max_delay_seconds double, newest_ts timestamp"
)

INPUT_TABLE_SCHEMAS = {
    "units": UNITS_SCHEMA,
    "production": PRODUCTION_SCHEMA,
    "feed": FEED_SCHEMA,
    "arrivals": ARRIVALS_SCHEMA,
    "raw_extracts": FILES_SCHEMA,
    "filtered_extracts": FILES_SCHEMA,
    "low_state_files": FILES_SCHEMA,
    "unit_updates": UNIT_UPDATES_SCHEMA,
    "fetch_requests": FETCH_REQUESTS_SCHEMA,
}
