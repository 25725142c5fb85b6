"""Check the shuffle cost of the daily generation mix, using a synthetic feed."""

import re
from datetime import date

from tests.support import parse_ts, feed_row, create_df, get_physical_plan, rows
from wattledger.operators.feed_audit import compute_generation_mix
from wattledger.sources import schemas


def test_generation_mix_shuffles_feed_once(spark):
    stale_row = feed_row("A 1", "2024-01-01 10:00", 900.0)
    revised_row = (*stale_row[:-2], 100.0, parse_ts("2024-01-03"))
    later_rows = [
        feed_row("A 1", "2024-01-01 10:30", 300.0),
        feed_row("A 1", "2024-01-01 11:00", 50.0),
    ]
    consumption_row = feed_row("A 1", "2024-01-01 10:00", -7.0, "Actual Consumption")
    mix_df = compute_generation_mix(
        create_df(
            spark,
            schemas.FEED_SCHEMA,
            [revised_row, stale_row, revised_row, *later_rows, consumption_row],
        )
    )
    assert (
        len(re.findall(r"hashpartitioning\([^)]*unit_name", get_physical_plan(mix_df)))
        == 1
    )
    assert rows(mix_df) == [("FR", "nuclear", date(2024, 1, 1), 1, 250.0, 7.0, 100.0)]
