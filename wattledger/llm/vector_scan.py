"""Block nested-loop scan of query vectors against a table, with exact integer scores.

Queries are staged on shared storage. Each task loads one bounded shard of candidates at a time
and streams the queries against it, so neither side is broadcast, collected, or replicated through
a shuffle.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.llm.arrays import (
    Ragged,
    balanced_slices,
    lengths_to_offsets,
    run_offsets,
)
from wattledger.sources.file_tasks import resolve_filesystem
from wattledger.sources.paths import qualify_path
from wattledger.sources.scratch import new_scratch_path

SHARD_COMPONENTS = 1 << 22
# Scores that overflow a long are clamped to these sentinel values.
LOWEST, HIGHEST = -(2**63 - 1), 2**63 - 1

_ROWS_PER_READ = 1024
_NON_FINITE_VALUES = (math.nan, math.inf, -math.inf)


def select_valid_vectors(
    df: DataFrame, id_col: str, vector_col: str, *extra_cols: Column
) -> DataFrame:
    """Select ``id``, ``vector`` and ``extra_cols`` from rows with an id and a finite vector."""
    row_id = F.col(id_col).cast("long").alias("id")
    vector = F.col(vector_col).alias("vector")
    # arrays_overlap returns null, not false, for a null vector or component, so those rows drop too.
    is_invalid = F.arrays_overlap(
        F.col("vector").cast("array<double>"), F.lit(list(_NON_FINITE_VALUES))
    )
    return df.select(row_id, vector, *extra_cols).filter(
        F.col("id").isNotNull() & ~is_invalid
    )


def check_score_overflow(score: Column) -> Column:
    """Return ``score`` for output, failing the job if it is an overflow sentinel."""
    overflow_error = F.raise_error(
        "A score of the result does not fit 64 bits; use a smaller scale"
    )
    return F.when(F.abs(score) == HIGHEST, overflow_error).otherwise(score)


@dataclass(frozen=True)
class Vectors:
    """Rows and their quantized vectors, stored as a zero-padded, integer-valued ``matrix``.

    The matrix uses doubles if every inner product with another such matrix is exact in double
    precision, and Python ints otherwise.
    """

    rows: pa.Table
    matrix: np.ndarray

    def __len__(self) -> int:
        return len(self.rows)

    def __getitem__(self, part: slice) -> "Vectors":
        return type(self)(self.rows[part], self.matrix[part])

    def column(self, name: str) -> np.ndarray:
        return self.rows[name].to_numpy()

    def chunks(self, size: int) -> list["Vectors"]:
        return [self[start : start + size] for start in range(0, len(self), size)]


def quantize(table: pa.Table, scale: int) -> Iterator[Vectors]:
    """Quantize each component ``x`` to ``floor(scale * x)``, yielding groups that keep row order.

    Very long vectors and those with very large components are grouped separately, so they neither
    add padding to the others nor force them from doubles to Python ints.
    """
    vectors = Ragged.of_lists(table["vector"])
    metadata = table.drop_columns("vector")
    vectors = Ragged(vectors.values.astype(np.float64), vectors.offsets)
    limits = 2.0**25 / scale / np.sqrt(vectors.lengths.clip(1))
    exceeds_limit = (
        vectors.sums(np.abs(vectors.values) > np.repeat(limits, vectors.lengths)) > 0
    )
    group_keys = 2 * np.frexp(vectors.lengths)[1] + exceeds_limit
    for group_key in np.unique(group_keys):
        row_idx = np.flatnonzero(group_keys == group_key)
        group = vectors.take(row_idx)
        matrix = np.zeros((len(group), group.lengths.max()))
        matrix[np.arange(matrix.shape[1]) < group.lengths[:, None]] = group.values
        if group_key % 2:
            matrix = np.frompyfunc(lambda x: math.floor(Fraction(x) * scale), 1, 1)(
                matrix
            )
        else:
            matrix = np.floor(matrix * scale)
        yield Vectors(metadata.take(row_idx), matrix)


def to_python_ints(values: np.ndarray) -> np.ndarray:
    """Convert an integer-valued array to an object array of Python ints."""
    return values if values.dtype == object else values.astype(np.int64).astype(object)


def clamp_to_int64(values: np.ndarray) -> np.ndarray:
    """Convert an integer-valued array to int64, clamping to ``LOWEST`` and ``HIGHEST``."""
    return (values.clip(LOWEST, HIGHEST) if values.dtype == object else values).astype(
        np.int64
    )


def inner_products(left: Vectors, right: Vectors) -> np.ndarray:
    """Compute the pairwise inner products between the rows of ``left`` and ``right``."""
    width = min(left.matrix.shape[1], right.matrix.shape[1])
    left_matrix = left.matrix[:, :width]
    right_matrix = right.matrix[:, :width]
    if left_matrix.dtype != right_matrix.dtype:
        left_matrix = to_python_ints(left_matrix)
        right_matrix = to_python_ints(right_matrix)
    return clamp_to_int64(left_matrix @ right_matrix.T)


def top_k_per_group(matches: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each group's top ``k`` matches in order, with their 0-based ranks.

    Each column of ``matches`` is ``(group, id, score)``. Higher scores rank first, and ties go to
    the smaller id.
    """
    matches = matches[:, np.lexsort((matches[1], -matches[2], matches[0]))]
    offsets = run_offsets(matches[0])
    ranks = np.arange(matches.shape[1]) - np.repeat(offsets[:-1], np.diff(offsets))
    return matches[:, ranks < k], ranks[ranks < k]


def _rebatch_by_components(
    batches: Iterable[pa.RecordBatch], components: int
) -> Iterator[pa.Table]:
    """Regroup batches of any size into tables of roughly ``components`` vector components."""
    buffer, buffer_size = [], 0
    for batch in batches:
        offsets = lengths_to_offsets(batch["vector"].value_lengths().to_numpy() + 1)
        for rows in balanced_slices(offsets, components):
            buffer.append(batch[rows])
            buffer_size += offsets[rows.stop] - offsets[rows.start]
            if 2 * buffer_size >= components:
                yield pa.Table.from_batches(buffer).combine_chunks()
                buffer, buffer_size = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer).combine_chunks()


def _read_batches(uri: str) -> Iterator[pa.RecordBatch]:
    filesystem, folder = resolve_filesystem(uri)
    for entry in filesystem.get_file_info(fs.FileSelector(folder)):
        if entry.extension == "parquet":
            with pq.ParquetFile(entry.path, filesystem=filesystem) as file:
                yield from file.iter_batches(_ROWS_PER_READ, use_threads=False)


class QuerySet:
    """Queries with a ``vector`` column, staged once on shared storage. ``rows`` reads them back."""

    def __init__(self, df: DataFrame):
        spark = df.sparkSession
        self._uri = qualify_path(spark, new_scratch_path(spark, "queries"))
        df.write.parquet(self._uri)
        self.rows = spark.read.schema(df.schema).parquet(self._uri)

    @classmethod
    def keyed(cls, df: DataFrame) -> "QuerySet":
        """Deduplicate the rows and add a surrogate ``key`` to distinguish those sharing an id.

        No shuffle follows key assignment, so a task retry cannot produce duplicate keys.
        """
        return cls(df.distinct().withColumn("key", F.monotonically_increasing_id()))

    def scan(
        self,
        candidates: DataFrame,
        search: Callable[[pa.Table, Iterator[pa.Table]], Iterator[pa.Table]],
        schema: str,
        components: int = SHARD_COMPONENTS,
    ) -> DataFrame:
        """Run ``search(shard, blocks)`` on each candidate shard and return the combined results.

        Each shard and each query block holds roughly ``components`` vector components.
        """
        uri = self._uri

        def scan_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for shard in _rebatch_by_components(batches, components):
                for result in search(
                    shard, _rebatch_by_components(_read_batches(uri), components)
                ):
                    yield from result.to_batches()

        return candidates.mapInArrow(scan_shards, schema)
