"""Partitioning of readings by UTC date, with pruning to the dates that a batch touches."""

from dataclasses import dataclass
from datetime import date, timedelta
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.functions.columns import ColumnOrName
from wattledger.functions.times import DAY, slot, utc_date
from wattledger.sources.table import Table

_EPOCH = date(1970, 1, 1)


def with_partition_date(df: DataFrame, ts: ColumnOrName = "ts") -> DataFrame:
    """Add ``ts_date``, the partition column for stored readings."""
    return df.withColumn("ts_date", utc_date(ts))


def clustered(df: DataFrame) -> DataFrame:
    """Rebalance by ``ts_date`` to write few files per date while splitting large partitions."""
    return df.hint("rebalance", "ts_date")


@dataclass(frozen=True)
class BatchExtent:
    """A batch's time range and daily row counts, small enough to embed in a plan as literals.

    Days and seconds are counted from the Unix epoch.
    """

    rows_per_day: dict[int, int]
    first_second: int
    last_second: int

    @classmethod
    def of(cls, batch: DataFrame, ts: ColumnOrName = "ts") -> Self:
        """Compute the time range and daily row counts of a batch."""
        epoch_seconds = F.unix_seconds(ts)
        daily_stats = batch.groupBy(slot(ts, DAY).alias("day")).agg(
            F.count("*").alias("rows"),
            F.min(epoch_seconds).alias("low"),
            F.max(epoch_seconds).alias("high"),
        )
        daily_rows = sorted(daily_stats.collect())
        bounds = (daily_rows[0].low, daily_rows[-1].high) if daily_rows else (0, 0)
        return cls({row.day: row.rows for row in daily_rows}, *bounds)

    @property
    def dates(self) -> list[date]:
        """The ``ts_date`` partitions that the batch touches."""
        return [_EPOCH + timedelta(days=day) for day in self.rows_per_day]

    def date_before(self, lookback: timedelta) -> date:
        """Return the date of the batch's earliest ``ts`` minus ``lookback``."""
        return _EPOCH + max(
            timedelta(seconds=self.first_second) - lookback, date.min - _EPOCH
        )

    def same_period(self, table: Table) -> DataFrame:
        """Read the batch's date partitions from ``table``, filtered to the batch's ``ts`` range."""
        bounds = (
            F.timestamp_seconds(F.lit(bound))
            for bound in (self.first_second, self.last_second)
        )
        return table.read(self.dates).filter(F.col("ts").between(*bounds))
