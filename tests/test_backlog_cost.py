"""Performance tests for cleaning and loading a backlog, using synthetic extracts."""

import re

import pyarrow as pa

from tests.support import parse_ts, create_df, get_physical_plan, rows
from wattledger.operators import cleaning, loading
from wattledger.operators.extracts import RAW, parse_extracts
from wattledger.sources import file_tasks
from wattledger.sources.schemas import INPUT_TABLE_SCHEMAS

NOON = "2024-01-01 12:00:00Z"


def parse_generated_extracts(spark, names: str, metrics: str, *files: list[str]):
    header = f",{names}\n{',Nuclear' * len(names.split(','))}\n,{metrics}\n"
    texts = [header + "".join(f"{NOON},{line}\n" for line in lines) for lines in files]
    archive = [
        (f"{index}_output.csv", parse_ts(NOON), text)
        for index, text in enumerate(texts)
    ]
    return parse_extracts(
        create_df(spark, INPUT_TABLE_SCHEMAS["raw_extracts"], archive), RAW
    )


def test_first_write_deduplication_uses_single_sort(spark):
    extracts = parse_generated_extracts(
        spark, "A,B", ",", ["junk,", "5,", "1,"], ["2,7"]
    )
    deduplicated_df = loading.drop_later_writes(cleaning.clean_cells(extracts))
    assert len(re.findall(r"\) Sort\b", get_physical_plan(deduplicated_df))) == 1
    assert rows(deduplicated_df, "unit_name", "value", "file_name") == [
        ("A", 5.0, "0_output.csv"),
        ("B", 7.0, "1_output.csv"),
    ]


def test_well_formed_and_irregular_lines_are_cleaned_consistently(spark):
    def get_cleaned_cells(*extract_args) -> list:
        lines_df = cleaning.merged_lines(parse_generated_extracts(spark, *extract_args))
        return [row[-1] for row in rows(cleaning.explode_line_cells(lines_df))]

    lines = ["1,", " 1 ,", "1,NaN", "1,-nan", '"1",""', "1", "1,,9"]
    assert get_cleaned_cells("A,B", ",", lines) == ["1", None] * len(lines)
    assert get_cleaned_cells("B,A", "Actual Consumption,", lines) == [None, "-1"] * len(
        lines
    )
    duplicate_column_lines = ["1,2,3,4", ",2,3,4", ",,3,4", ",,,4", ",,,"]
    assert get_cleaned_cells("A,A,A,A", ",,,", duplicate_column_lines) == [
        "1",
        "2",
        "3",
        "4",
        None,
    ]


def test_written_files_are_listed_in_single_record_batch(tmp_path):
    names = [f"{index:02d}.csv" for index in range(50)]
    lines = pa.record_batch({"file_name": names, "line": ["text"] * 50})
    [listing] = file_tasks.write_lines(tmp_path.as_uri(), iter([lines]))
    assert listing["file_name"].to_pylist() == names
    assert set(listing["size"].to_pylist()) == {len("text\n")}
