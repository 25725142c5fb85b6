"""Query plan test for the archive load audit, using synthetic extracts."""

import re

from tests.support import parse_ts, get_physical_plan, rows, write_input_tables
from wattledger.plans.extracts import extract_load_audit


def test_audit_shuffles_readings_once(unbroadcast, tmp_path):
    template = ",A 1\n,Nuclear\n,Actual Aggregated\n2024-01-01 12:00:00Z,{}\n"
    archive = [
        (f"{index}_output.csv", parse_ts("2024-01-02"), template.format(cell))
        for index, cell in enumerate(["junk", "5", "5.0", "4"])
    ]
    audit_df = extract_load_audit(
        unbroadcast, write_input_tables(tmp_path, {"raw_extracts": archive})
    )
    assert (
        len(
            re.findall(r"hashpartitioning\([^)]*unit_name", get_physical_plan(audit_df))
        )
        == 1
    )
    assert rows(audit_df) == [
        ("0_output.csv", 1, 0, 1, 0, 0, 0),
        ("1_output.csv", 1, 0, 0, 1, 0, 0),
        ("2_output.csv", 1, 0, 0, 0, 1, 0),
        ("3_output.csv", 1, 0, 0, 0, 0, 1),
    ]
