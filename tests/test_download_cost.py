"""Query plan test for rendering a download as CSV, using a synthetic feed."""

import re

from tests.support import feed_row, create_df, get_physical_plan, rows
from wattledger.operators.wide import render_raw_extract_lines
from wattledger.sources import schemas


def test_rendering_download_as_csv_shuffles_once(spark):
    values = [
        ("B 1", 2.0),
        ("A 1", 1.0),
        ("A 1", 3.0),
        ("A 1", None),
        ("", 9.0),
        ("C 1", None),
    ]
    feed_rows = [
        feed_row(name, "2024-01-01 11:00", value) for name, value in values * 2
    ]
    extract_df = create_df(spark, schemas.FEED_SCHEMA, feed_rows).withColumnRenamed(
        "country", "label"
    )
    lines_df = render_raw_extract_lines(extract_df).filter("line_no IS NOT NULL")
    assert rows(lines_df, "line") == [("2024-01-01 12:00:00+01:00,3.0,2.0,",)]
    assert set(re.findall(r"hashpartitioning\((\w+)", get_physical_plan(lines_df))) == {
        "file_name"
    }
