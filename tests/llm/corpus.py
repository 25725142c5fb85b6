"""Synthetic texts and small tables for testing the corpus operators."""

import os
import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

TEXT_SCHEMA = "doc_id bigint, text string"

# Synthetic edge cases for splitting, normalization and decoding.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n ",
    "a",
    "It's 12,345.6  o'clock;   they'LL  go \n\n\n on .  ",
    "x <|endoftext|>  <|endoftext|>y<|endoftext|> <|startoftext|> <|ENDOFTEXT|> <|endoftext",
    "wide  spaces　　 and\u0085   marks\x1c \x00 é ́ à Ġ",
    "ΟΔΥΣΣΕΥΣ İstanbul 漢字かな 😀👩‍👩‍👧 � \U00011de0՘a",
    "a" * 1001 + " " + "ab" * 500 + "=" * 777,
]


def generate_words(rng: random.Random, n_words: int) -> list[str]:
    """Generate random words from a vocabulary large enough that calls share no word sequences."""
    syllables = [consonant + vowel for consonant in "bdfgklmnprst" for vowel in "aeiou"]
    return ["".join(rng.choices(syllables, k=3)) for _ in range(n_words)]


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple], *extra_names: str
) -> DataFrame:
    """Create a three-partition ``(doc_id, text)`` DataFrame with the named extra columns."""
    extra_columns = {name: F.lit("extra") for name in extra_names}
    return create_df(spark, TEXT_SCHEMA, rows).repartition(3).withColumns(extra_columns)


def sample_folder(scale: str) -> str:
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def read_sample_rows(scale: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(
        f"{sample_folder(scale)}/{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*table.to_pydict().values()))


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a DuckDB statement with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return connection.sql(statement).to_arrow_table()


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Tuples in the order of :func:`tests.support.rows`."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
