"""Data lake directory layout: ``<root>/<layer>/<table>``."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from innledger.operators.records import to_storage_name
from innledger.scratch import create_scratch_folder
from innledger.session import map_concurrently
from innledger.sources.tables import BatchFolders, Table
from innledger.storage import Location


@dataclass(frozen=True)
class Lake:
    """A medallion data lake with raw data in Bronze, cleaned tables in Silver and KPIs in Gold.

    Streams write under ``live/`` so that a batch refresh never overwrites their output.
    """

    root: Location
    file_format: str = "parquet"

    @classmethod
    def at(cls, spark: SparkSession, uri: str, file_format: str = "parquet") -> Lake:
        return cls(Location(spark, str(uri)), file_format)

    @classmethod
    def temporary(cls, spark: SparkSession, file_format: str = "parquet") -> Lake:
        """Create an empty lake on shared storage that is deleted when the application exits."""
        return cls(create_scratch_folder(spark, "lake"), file_format)

    @property
    def spark(self) -> SparkSession:
        return self.root.spark

    @property
    def leases(self) -> Location:
        """Location of the leases held by jobs that are rewriting the layers."""
        return self.root / "_leases"

    def table(self, layer: str, name: str) -> Table:
        return Table(self.root / layer / to_storage_name(name), self.file_format)

    def bronze(self, name: str) -> Table:
        return self.table("bronze", name)

    def silver(self, name: str) -> Table:
        return self.table("silver", name)

    def gold(self, name: str) -> Table:
        return self.table("gold", name)

    def read(self, layer: str, *names: str) -> dict[str, DataFrame]:
        """Read tables from a layer into a dict keyed by name, raising if any is missing."""
        return {name: self.table(layer, name).read() for name in names}

    def publish(
        self, layer: str, builders: Mapping[str, Callable[[], DataFrame]]
    ) -> None:
        """Build tables concurrently, overwriting the tables of the same name in ``layer``."""
        map_concurrently(
            self.spark,
            lambda name: self.table(layer, name).replace(builders[name]()),
            builders,
        )

    def quarantine(self, name: str) -> Table:
        """Return a table of records rejected on load. Always Parquet, as it has array columns."""
        return Table(self.root / "quarantine" / name)

    def models(self, name: str) -> Location:
        """Return the location of a model's published versions."""
        return self.root / "models" / name

    def live(self, layer: str, name: str) -> BatchFolders:
        """Return a streaming output table, written one micro-batch at a time."""
        return BatchFolders(self.root / "live" / layer / to_storage_name(name))

    def live_tables(self, layer: str) -> list[BatchFolders]:
        """List the layer's streaming tables that have at least one completed batch."""
        folder = self.root / "live" / layer
        tables = [BatchFolders(folder / name) for name in folder.names()]
        return [table for table in tables if table.newest_id() is not None]

    def progress(self, stream: str) -> Location:
        """Return the checkpoint location that stores a stream's offsets and state between runs."""
        return self.root / "live" / "progress" / stream
