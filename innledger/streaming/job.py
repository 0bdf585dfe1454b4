"""Checkpointing and on-disk state store configuration shared by all streaming jobs."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from innledger.scratch import scratch_scope
from innledger.session import session_defaults
from innledger.storage import Location

# Messages can be redelivered at any time, so deduplication state never expires. Keep it off the
# heap in RocksDB, and use changelog checkpointing so each batch saves only its state changes.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_start_lock = Lock()


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame with its checkpoint location and micro-batch handler.

    ``handle`` writes only to its own batch's folders and reads only earlier ones, so replaying
    a batch after a crash is idempotent. ``gather`` stages input that the source cannot discover
    on its own. It runs at startup and, unless the trigger is ``availableNow``, after each
    batch. ``backlog_defaults`` holds the Spark config defaults used by ``drain``.
    """

    rows: DataFrame
    progress: Location
    handle: Callable[[DataFrame, int], object]
    gather: Callable[[], object] = lambda: None
    backlog_defaults: Mapping[str, str] = field(default_factory=dict)

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start or resume the query with a Spark trigger, such as ``processingTime="1 minute"``.

        A query copies the session config when it starts. The state store defaults are set
        only during startup, and only for keys the session has not already set.
        """
        self.gather()
        run_batch = partial(
            self._run_batch, keeps_watch=not trigger.get("availableNow")
        )
        writer = self.rows.writeStream.foreachBatch(run_batch).trigger(**trigger)
        with _start_lock, session_defaults(
            self.rows.sparkSession, _STATE_STORE_DEFAULTS
        ):
            return writer.start(checkpointLocation=self.progress.uri)

    def drain(self) -> None:
        """Process everything that has arrived since the last run, then stop."""
        with session_defaults(self.rows.sparkSession, self.backlog_defaults):
            self.start(availableNow=True).awaitTermination()

    def _run_batch(self, batch_df: DataFrame, batch_id: int, keeps_watch: bool) -> None:
        with scratch_scope(self.rows.sparkSession):
            self.handle(batch_df, batch_id)
        if keeps_watch:
            self.gather()


def deduplicate_messages(changes: DataFrame) -> DataFrame:
    """Deduplicate the booking change feed on ``change_id``, however late duplicates arrive."""
    return changes.dropDuplicates(["change_id"])
