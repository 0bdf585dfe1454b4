"""Folder-backed tables that Spark writes and marks with ``_SUCCESS`` on commit."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit
from pyspark.sql.types import StructType

from innledger.operators.keys import join_dimension, union_all
from innledger.sources import clustered
from innledger.storage import COMPACT_PARQUET, Location

log = logging.getLogger(__name__)

# Match the upstream CSV dialect: a header, doubled quotes, and no trimming or other escaping.
_CSV = {"header": "true", "escape": '"', "encoding": "UTF-8", "lineSep": "\n"}
_READ_OPTIONS = {"csv": _CSV | {"multiLine": "true", "mode": "FAILFAST"}}
_MICROSECONDS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
_WRITE_OPTIONS = {
    "parquet": COMPACT_PARQUET,
    "json": _MICROSECONDS,
    "csv": {
        **_CSV,
        **_MICROSECONDS,
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        # Multiline CSV is not splittable, so each file is read by a single task.
        "maxRecordsPerFile": "100000",
    },
}

# Compact the change log every N upserts to bound the number of folders a read opens.
UPSERTS_PER_FOLD = 20


class MissingTableError(FileNotFoundError):
    """Raised when a required table is missing or its last write did not complete."""


def _is_complete(folder: Location) -> bool:
    return (folder / "_SUCCESS").exists()


@dataclass(frozen=True)
class Table:
    """A table stored in one folder, as Parquet or any other file format Spark can write.

    Upserts are merge-on-read: ``upsert`` appends to a change log without rewriting the base
    files, so its cost scales with the change and a failed attempt leaves the table intact.
    ``read`` applies the change log; ``replace`` overwrites the table and discards the log.
    """

    folder: Location
    file_format: str = "parquet"

    @property
    def _schema_file(self) -> Location:
        return self.folder / "_schema.json"

    def exists(self) -> bool:
        """Return whether the table has been fully written."""
        return _is_complete(self.folder) and self._schema_file.exists()

    def replace(self, df: DataFrame) -> int:
        """Overwrite the table with ``df`` and return the number of rows written."""
        observation = Observation()
        writer = df.observe(observation, count("*").alias("rows")).write
        writer.options(**_WRITE_OPTIONS.get(self.file_format, {})).save(
            self.folder.uri, self.file_format, "overwrite"
        )
        self._schema_file.write_text(df.schema.json())
        log.info("Wrote %d rows to %s", observation.get["rows"], self.folder)
        return observation.get["rows"]

    def upsert(self, df: DataFrame, key: str, delete: DataFrame | None = None) -> None:
        """Upsert ``df``, replacing all existing rows that match on ``key``.

        Existing rows whose key is in ``delete`` are removed. Null keys never match.
        """
        merge_keys = (self.folder / "_changes").names()
        if merge_keys not in ([], [key]):
            raise ValueError(
                f"{self.folder} is merged by {merge_keys[0]}, not by {key}"
            )
        base_df = self.read_base()
        dfs = [base_df.limit(0), df.withColumn("_deleted", lit(False))]
        if delete is not None:
            dfs.append(delete.select(key, lit(True).alias("_deleted")))
        change_log = BatchFolders(self.folder / "_changes" / key)
        batch_df = union_all(dfs)
        batch_id = change_log.next_id()
        if (
            batch_id % UPSERTS_PER_FOLD == 0
            and (previous_df := _read_uncompacted_changes(change_log)) is not None
        ):
            versioned_df = batch_df.withColumn("_batch", lit(batch_id))
            batch_df = _get_latest_per_key(union_all([previous_df, versioned_df]), key)
        change_log.write(batch_df, batch_id)

    def read_base(self) -> DataFrame:
        """Read the rows written by the last ``replace``, ignoring the change log."""
        if not self.exists():
            raise MissingTableError(f"No complete table at {self.folder}")
        schema = StructType.fromJson(self._schema_file.read_json())
        reader = self.folder.spark.read.options(
            **_READ_OPTIONS.get(self.file_format, {})
        )
        return reader.load(self.folder.uri, self.file_format, schema)

    def read(self) -> DataFrame:
        """Read the current snapshot. Later upserts do not affect the returned DataFrame."""
        return self._with_changes(self.read_base())

    def rows_with(self, keys: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
        """Look up ``columns`` for current rows whose ``key`` is in ``keys``, using a pruned scan.

        The first such call after a ``replace`` writes a copy of those columns clustered by
        ``key``. ``columns`` must include the table's merge key.
        """
        digest = hashlib.sha256(" ".join(columns).encode()).hexdigest()[:12]
        copy_folder = self.folder / "_clustered" / f"{key}-{digest}"
        clustered_df = clustered.cluster_by_key(self.read_base().select(*columns), key)
        if not _is_complete(copy_folder):
            clustered_df.write.options(**clustered.WRITE_OPTIONS).parquet(
                copy_folder.uri, mode="overwrite"
            )
        stored_df = self.folder.spark.read.schema(clustered_df.schema).parquet(
            copy_folder.uri
        )
        candidates_df = self._with_changes(
            stored_df.filter(clustered.build_bucket_filter(keys, key))
        )
        lookup_keys_df = keys.select(_key_as_string(key)).distinct()
        return join_dimension(
            candidates_df.select(*columns, _key_as_string(key)),
            lookup_keys_df,
            "_key",
            "semi",
        ).drop("_key")

    def _with_changes(self, df: DataFrame) -> DataFrame:
        for key in (self.folder / "_changes").names():
            if (
                changes := _read_uncompacted_changes(
                    BatchFolders(self.folder / "_changes" / key)
                )
            ) is not None:
                changed_keys_df = changes.select(_key_as_string(key)).distinct()
                unchanged_df = join_dimension(
                    df.select("*", _key_as_string(key)),
                    changed_keys_df,
                    "_key",
                    "left_anti",
                )
                upserted_df = _get_latest_per_key(changes, key).filter(~col("_deleted"))
                df = union_all([unchanged_df, upserted_df]).drop("_key", "_deleted")
        return df


def _key_as_string(key: str) -> Column:
    return col(key).cast("string").alias("_key")


def _read_uncompacted_changes(changes: BatchFolders) -> DataFrame | None:
    """Read the change log from its last compaction onward, with ``_batch``; ``None`` if empty."""
    batch_ids = changes.ids()
    last_compaction_id = max(
        (n for n in batch_ids if n % UPSERTS_PER_FOLD == 0), default=0
    )
    return (
        changes.read([n for n in batch_ids if n >= last_compaction_id], numbered=True)
        if batch_ids
        else None
    )


def _get_latest_per_key(changes: DataFrame, key: str) -> DataFrame:
    """Return each key's rows from the latest batch containing it, plus all null-key rows."""
    latest_batches_df = changes.groupBy(_key_as_string(key)).agg(
        F.max("_batch").alias("_newest")
    )
    return (
        join_dimension(
            changes.select("*", _key_as_string(key)), latest_batches_df, "_key", "left"
        )
        .filter(col("_batch") == coalesce("_newest", "_batch"))
        .drop("_key", "_batch", "_newest")
    )


@dataclass(frozen=True)
class BatchFolders:
    """A Parquet table partitioned by batch ID, with one folder per batch.

    Incomplete batches are never read and rewriting a batch overwrites it, so a stream that
    replays a batch after a crash still stores its rows exactly once.
    """

    folder: Location

    def _batch(self, batch_id: int) -> Location:
        return self.folder / f"_batch={batch_id}"

    def _started_ids(self, before: int | None = None) -> list[int]:
        names = [name for name in self.folder.names() if name.startswith("_batch=")]
        batch_ids = sorted(int(name.removeprefix("_batch=")) for name in names)
        return [n for n in batch_ids if before is None or n < before]

    def ids(self, since: int = 0, before: int | None = None) -> list[int]:
        """Return the committed batch IDs in ``[since, before)``, in ascending order."""
        return [
            n
            for n in self._started_ids(before)
            if n >= since and _is_complete(self._batch(n))
        ]

    def newest_id(self, before: int | None = None) -> int | None:
        """Return the last entry of ``ids`` without checking older batches' commit markers."""
        descending_ids = reversed(self._started_ids(before))
        return next((n for n in descending_ids if _is_complete(self._batch(n))), None)

    def next_id(self) -> int:
        return max(self._started_ids(), default=-1) + 1

    def write(self, df: DataFrame, batch_id: int, **options: str) -> DataFrame:
        """Write one batch and return a DataFrame backed by the written files."""
        batch_folder = self._batch(batch_id)
        df.write.options(**options).parquet(batch_folder.uri, mode="overwrite")
        return self.folder.spark.read.schema(df.schema).parquet(batch_folder.uri)

    def read(
        self,
        ids: list[int] | None = None,
        like: DataFrame | None = None,
        numbered: bool = False,
    ) -> DataFrame:
        """Read the batches in ``ids``, or all committed batches by default.

        If ``like`` is given, its schema is used and reading no batches returns an empty
        DataFrame. Otherwise the batch schemas are merged. ``numbered`` includes each row's
        batch ID as ``_batch``.
        """
        ids = self.ids() if ids is None else ids
        reader = self.folder.spark.read.option("basePath", self.folder.uri)
        if like is None and not ids:
            raise MissingTableError(f"No complete batch in {self.folder}")
        if not ids:
            return like.limit(0)
        reader = (
            reader.option("mergeSchema", True)
            if like is None
            else reader.schema(like.schema)
        )
        df = reader.parquet(*(self._batch(batch_id).uri for batch_id in ids))
        return df if numbered else df.drop("_batch")

    def latest(
        self, before: int | None = None, like: DataFrame | None = None
    ) -> DataFrame:
        """Read the latest batch, for tables where every batch is a full snapshot."""
        latest_id = self.newest_id(before)
        return self.read([] if latest_id is None else [latest_id], like)
