"""The download archive: a folder of files, a table of older files packed as rows, or both."""

from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.sources.files import list_folder, read_file_contents
from wattledger.sources.scratch import materialize

_FILE_VERSION_KEY = ["file_name", "modified_at"]


@dataclass(frozen=True, eq=False)
class Archive:
    """A per-run snapshot of the files ending in ``suffix``. The folder is listed once, lazily.

    ``packed`` has the columns of :func:`wattledger.sources.files.read_folder`. All packed files
    are treated as older than those in the folder.
    """

    spark: SparkSession
    suffix: str
    folder: str | None = None
    packed: DataFrame | None = None

    @cached_property
    def listing(self) -> DataFrame:
        """The combined listing of the folder and the packed files, flagged by ``is_packed``.

        Packed files have size 0, because computing the real size would require reading them.
        """
        dfs = []
        if self.folder is not None:
            folder_files = list_folder(self.spark, self.folder, self.suffix)
            dfs.append(folder_files.withColumn("is_packed", F.lit(False)))
        if self.packed is not None:
            metadata_cols = {"size": F.lit(0).cast("long"), "is_packed": F.lit(True)}
            dfs.append(
                self._packed_files()
                .select(*_FILE_VERSION_KEY)
                .withColumns(metadata_cols)
            )
        return reduce(DataFrame.unionByName, dfs)

    def open(self, subset: DataFrame | None = None) -> DataFrame:
        """Read the ``content`` of all files, or open only those in a ``subset`` of the listing.

        The subset's modification time range is pushed down to the scan of the packed files.
        """
        dfs = []
        if self.folder is not None:
            folder_files = (self.listing if subset is None else subset).filter(
                ~F.col("is_packed")
            )
            dfs.append(
                read_file_contents(
                    self.folder, folder_files.select(*_FILE_VERSION_KEY, "size")
                )
            )
        if self.packed is not None and subset is None:
            dfs.append(self._packed_files())
        elif self.packed is not None:
            keys = subset.filter("is_packed").select(*_FILE_VERSION_KEY)
            mtime = F.unix_micros("modified_at")
            mtime_range = keys.agg(F.min(mtime), F.max(mtime)).first()
            bounds = (
                F.timestamp_micros(F.lit(bound).cast("long")) for bound in mtime_range
            )
            files_in_range = self._packed_files().filter(
                F.col("modified_at").between(*bounds)
            )
            dfs.append(files_in_range.join(keys, _FILE_VERSION_KEY, "left_semi"))
        return reduce(DataFrame.unionByName, dfs)

    def open_newest(self) -> DataFrame:
        """Read the latest file by modification time, then name. Each task emits only its top row."""
        sort_cols = ("is_packed", F.desc("modified_at"), F.desc("file_name"))
        return self.open(materialize(self.listing.orderBy(*sort_cols).limit(1)))

    def _packed_files(self) -> DataFrame:
        has_suffix = F.col("file_name").endswith(self.suffix)
        return self.packed.filter(has_suffix).select(*_FILE_VERSION_KEY, "content")
