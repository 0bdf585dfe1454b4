"""Backfill a streaming job's tables by replaying historical data.

The data is replayed in order in three batches. The job stops after the first and resumes from
its checkpoint for the others, just as it does between scheduled runs.
"""

import math
from collections.abc import Callable, Mapping
from functools import partial, reduce
from operator import or_

from pyspark.sql import DataFrame

from innledger.scratch import create_scratch_folder
from innledger.session import map_concurrently
from innledger.sources import archive
from innledger.sources.feeds import build_batch_filters, read_feed
from innledger.sources.landing import LandingFolder
from innledger.streaming.job import StreamJob

_BATCH_IDS_BY_RUN = ((0,), (1, 2))
_NUM_BATCHES = sum(map(len, _BATCH_IDS_BY_RUN))


def replay_tables(
    tables: Mapping[str, DataFrame], job_factory: Callable[..., StreamJob]
) -> None:
    """Replay raw ``tables`` through a job. ``job_factory`` takes one stream per table."""
    spark = next(iter(tables.values())).sparkSession
    feed_folder = create_scratch_folder(spark, "feed")
    batch_filters = {
        table: build_batch_filters(df, table, _NUM_BATCHES)
        for table, df in tables.items()
    }

    def stage_batches(batch_ids: tuple[int, ...], table: str) -> DataFrame:
        file_count = 0
        for batch_id in batch_ids:
            batch_folder = feed_folder / table / f"delivery-{batch_id}"
            tables[table].filter(batch_filters[table][batch_id]).write.parquet(
                batch_folder.uri
            )
            file_count += sum(
                name.endswith(".parquet") for name in batch_folder.names()
            )
        return read_feed(
            feed_folder / table,
            table,
            maxFilesPerTrigger=_files_per_batch(file_count, batch_ids),
        )

    for batch_ids in _BATCH_IDS_BY_RUN:
        job_factory(
            *map_concurrently(spark, partial(stage_batches, batch_ids), tables)
        ).drain()


def replay_files(
    files_df: DataFrame, job_factory: Callable[[LandingFolder, int], StreamJob]
) -> None:
    """Replay archived files. ``job_factory`` takes the landing folder and the files per batch."""
    landing = LandingFolder(create_scratch_folder(files_df.sparkSession, "landing"))
    batch_filters = build_batch_filters(files_df, "landing_files", _NUM_BATCHES)
    for batch_ids in _BATCH_IDS_BY_RUN:
        run_files_df = files_df.filter(
            reduce(or_, (batch_filters[batch_id] for batch_id in batch_ids))
        )
        landing = archive.restore(run_files_df, landing)
        job_factory(landing, _files_per_batch(run_files_df.count(), batch_ids)).drain()


def _files_per_batch(file_count: int, batch_ids: tuple[int, ...]) -> int:
    return max(1, math.ceil(file_count / len(batch_ids)))
