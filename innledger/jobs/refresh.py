"""Run the full pipeline in one Spark application: landing to Bronze to Silver to Gold."""

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from innledger.jobs import bronze, gold, silver
from innledger.jobs.journal import RunJournal, exclusive_lease
from innledger.operators.cleaning import DEFAULT_SOURCE_FORMAT, SourceFormat
from innledger.schemas import LANDING_ORDER, TABLES
from innledger.sources.lake import Lake
from innledger.sources.landing import LandingFolder


def full_refresh(
    landing: LandingFolder,
    lake: Lake,
    run_time: datetime,
    *,
    order: Sequence[str] = LANDING_ORDER,
    spelling: SourceFormat = DEFAULT_SOURCE_FORMAT,
    resume: bool = True,
    should_stop: Callable[[str], bool] = lambda stage: False,
) -> dict[str, int]:
    """Rebuild all three layers, each from its persisted upstream, and return row counts per KPI.

    If any of the five source tables is missing, no table is written, so old and new data never mix.
    If a stage fails twice, its error is raised and downstream layers are left unchanged.
    The next call resumes an incomplete run at its first incomplete stage, with the original
    ingestion date. Pass ``resume=False`` to start over, e.g. after correcting the source files.
    ``should_stop`` is called before each stage; if it returns true, ``RunStoppedError`` is raised.
    """
    with exclusive_lease(lake.leases):
        journal = RunJournal.open(
            lake.root / "_runs", run_time, resume=resume, should_stop=should_stop
        )
        ingest = partial(
            bronze.ingest, landing, lake, journal.run_time, required=TABLES
        )
        journal.run(lake.spark, {"bronze": ingest})
        silver.refresh(lake, order, spelling, run=journal.run)
        kpi_row_counts = gold.publish(lake, run=journal.run)
        journal.finish()
    return kpi_row_counts
