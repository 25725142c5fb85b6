"""The persisted set of low-output units, stored in files that each hold a JSON array of names."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.functions.json_text import parse_json_strict
from wattledger.sources.files import read_folder
from wattledger.sources.writes import MARK_SUCCESS, REPLACE, WriteLog

_NAMES_PER_FILE = 10_000


def read_distinct_names(files: DataFrame) -> DataFrame:
    """Return the distinct names in state files, skipping files that are not valid JSON arrays."""
    name_col = F.explode(parse_json_strict("content", "array<string>")).alias("name")
    return files.select(name_col).dropna().distinct()


class LowStateStore:
    """A versioned set of low units in a folder. Each save supersedes the last once committed."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self.folder = WriteLog(spark, folder)

    def version(self) -> int:
        """Return the latest committed version number, or 0 if there is none."""
        return next((write.number for write in self.folder.finished()), 0)

    def read(self) -> DataFrame:
        """Read the names from the latest version, or from any files in the folder if none exists."""
        if latest_write := next(self.folder.finished(), None):
            return read_distinct_names(
                self._spark.read.text(latest_write.path).toDF("content")
            )
        return read_distinct_names(read_folder(self._spark, self.folder.path))

    def save(self, names: DataFrame) -> None:
        num_buckets = max(1, math.ceil(names.count() / _NAMES_PER_FILE))
        content = F.to_json(F.sort_array(F.collect_list("name"))).alias("content")
        json_arrays = names.groupBy(F.pmod(F.xxhash64("name"), F.lit(num_buckets))).agg(
            content
        )
        writer = json_arrays.select("content").write.options(
            **MARK_SUCCESS, maxRecordsPerFile=1
        )
        writer.text(self.folder.begin(REPLACE).path)

    def superseded(self) -> list[str]:
        """Return the paths of all committed versions except the latest."""
        return [write.path for write in self.folder.finished()][1:]


def read_low_state(spark: SparkSession, folder: str) -> DataFrame:
    """Read the names from a folder's :class:`LowStateStore`. A missing folder returns no rows."""
    return LowStateStore(spark, folder).read()
