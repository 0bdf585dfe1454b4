"""Streaming state persisted in the lake: running totals and their underlying history.

Spark's state store routes all rows for a key through one task and cannot retract values from
an aggregate. Streams that need skew handling or retractions keep their state in these tables
instead, and query it with regular joins and aggregations that tolerate hot keys.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from innledger.operators.keys import join_dimension, union_all
from innledger.sources import clustered
from innledger.sources.lake import Lake
from innledger.sources.tables import BatchFolders

BATCHES_PER_SNAPSHOT = 100


def added_up(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by ``keys`` and sum every other column, preserving its data type."""
    metric_fields = [field for field in rows.schema if field.name not in keys]
    return rows.groupBy(*keys).agg(
        *(F.sum(f.name).cast(f.dataType).alias(f.name) for f in metric_fields)
    )


def running_totals(
    table: BatchFolders, batch_id: int, deltas_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add ``deltas_df`` to the last totals in ``table`` before ``batch_id``, grouped by ``keys``."""
    return added_up(table.latest(batch_id, like=deltas_df).unionByName(deltas_df), keys)


@dataclass(frozen=True)
class KeyedHistory:
    """A projection of each micro-batch, persisted so that later batches can look it up by ``key``.

    Rows are clustered by that key, so a batch scans little more than the rows it matches. Every
    ``BATCHES_PER_SNAPSHOT`` batches, ``fold`` compacts the history into a snapshot, bounding the
    number of folders read. With ``keeps_order``, snapshots preserve the sort order of ``fold``.
    """

    lake: Lake
    name: str
    key: str
    fold: Callable[[DataFrame], DataFrame]
    keeps_order: bool = False

    @property
    def _batches(self) -> BatchFolders:
        return self.lake.live("state", self.name)

    @property
    def _snapshots(self) -> BatchFolders:
        return self.lake.live("state", f"{self.name}_snapshots")

    def record(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch and return its rows, flagged ``is_new``, plus prior rows for its keys."""
        new_df = self._write(self._batches, rows, batch_id)
        history_df = self._before(batch_id, new_df)
        if not self.keeps_order:
            history_df = history_df.filter(
                clustered.build_bucket_filter(new_df, self.key)
            )
        history_df = join_dimension(
            history_df, new_df.select(self.key).distinct(), self.key, "semi"
        )
        flagged_dfs = history_df.withColumn("is_new", lit(False)), new_df.withColumn(
            "is_new", lit(True)
        )
        return union_all(flagged_dfs).drop(clustered.BUCKET_COLUMN)

    def _write(self, table: BatchFolders, rows: DataFrame, batch_id: int) -> DataFrame:
        if self.keeps_order:
            return table.write(rows, batch_id)
        return table.write(
            clustered.cluster_by_key(rows, self.key),
            batch_id,
            **clustered.WRITE_OPTIONS,
        )

    def _before(self, batch_id: int, template_df: DataFrame) -> DataFrame:
        """Read prior batches, compacting them when due. Snapshot N covers batch IDs below N."""
        snapshot_id = self._snapshots.newest_id(before=batch_id + 1)
        start_id = snapshot_id or 0
        history_df = self._batches.read(
            self._batches.ids(start_id, before=batch_id), template_df
        )
        if snapshot_id is not None:
            history_df = history_df.unionByName(
                self._snapshots.read([snapshot_id], template_df)
            )
        if batch_id - start_id >= BATCHES_PER_SNAPSHOT:
            return self._write(
                self._snapshots,
                self.fold(history_df.drop(clustered.BUCKET_COLUMN)),
                batch_id,
            )
        return history_df
