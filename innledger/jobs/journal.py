"""File-based run journal and lease that make a refresh resumable and prevent concurrent runs."""

import json
import logging
import threading
import time
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import SparkSession

from innledger.jobs.stages import run_directly
from innledger.storage import Location

log = logging.getLogger(__name__)

LEASE_SECONDS = 300.0


class LakeBusyError(RuntimeError):
    """Raised when another run holds the lease on the lake."""


class RunStoppedError(Exception):
    """Raised when a run is asked to stop. Restarting the run resumes it."""


@contextmanager
def exclusive_lease(folder: Location, seconds: float = LEASE_SECONDS) -> Iterator[None]:
    """Acquire an exclusive lease on a lake, or raise ``LakeBusyError``.

    Leases are numbered files, and only one competing run can create the next one. A heartbeat
    thread renews the lease, so the lease of a killed run expires after ``seconds``.
    """
    last_lease_id = max(
        (int(name) for name in folder.names() if name.isdigit()), default=0
    )
    if last_lease_id and not (folder / f"{last_lease_id}.released").exists():
        if time.time() - (folder / str(last_lease_id)).modified_at() < seconds:
            raise LakeBusyError(
                f"Another run holds the lease {folder / str(last_lease_id)}"
            )
        log.warning("Taking over from a run whose lease has lapsed")
    lease = folder / str(last_lease_id + 1)
    try:
        lease.write_text(exclusive=True)
    except FileExistsError:
        raise LakeBusyError(f"Another run has just taken the lease {lease}") from None

    released = threading.Event()

    def renew_lease() -> None:
        while not released.wait(seconds / 5):
            lease.write_text()

    heartbeat_thread = threading.Thread(target=renew_lease, daemon=True)
    heartbeat_thread.start()
    try:
        yield
    finally:
        released.set()
        heartbeat_thread.join()
        (folder / f"{last_lease_id + 1}.released").write_text()


@dataclass(frozen=True)
class RunJournal:
    """Persisted state of a run: its start time and the result of each completed stage."""

    folder: Location
    run_time: datetime
    should_stop: Callable[[str], bool]
    retries: int

    @classmethod
    def open(
        cls,
        runs_folder: Location,
        run_time: datetime,
        *,
        resume: bool = True,
        should_stop: Callable[[str], bool] = lambda stage: False,
        retries: int = 1,
    ) -> "RunJournal":
        """Resume the last run with its original run time if unfinished, or start a new run."""
        last_run_id = max(map(int, runs_folder.names()), default=0)
        folder = runs_folder / str(last_run_id)
        run_time_entry = _read_entry(folder / "run_time")
        if resume and run_time_entry is not None and not (folder / "finished").exists():
            log.info("Resuming the run of %s", run_time_entry["result"])
            run_time = datetime.fromisoformat(run_time_entry["result"])
        else:
            folder = runs_folder / str(last_run_id + 1)
            _write_entry(folder / "run_time", run_time.isoformat())
        return cls(folder, run_time, should_stop, retries)

    def run(
        self, spark: SparkSession, stages: Mapping[str, Callable]
    ) -> dict[str, object]:
        """Run the unfinished ``stages`` concurrently and return the results of all stages."""
        return run_directly(
            spark,
            {
                name: partial(self._run_stage, name, stage_fn)
                for name, stage_fn in stages.items()
            },
        )

    def finish(self) -> None:
        (self.folder / "finished").write_text()

    def _run_stage(self, name: str, stage_fn: Callable) -> object:
        if (entry := _read_entry(self.folder / name)) is not None:
            log.info("Stage %s is already finished", name)
            return entry["result"]
        if self.should_stop(name):
            raise RunStoppedError(f"Stopped before stage {name}")
        for retries_left in range(self.retries, -1, -1):
            try:
                result = stage_fn()
                break
            except Exception as error:
                if not retries_left:
                    error.add_note(f"Stage {name} of the refresh failed")
                    raise
                log.warning("Stage %s failed and is tried again: %s", name, error)
        _write_entry(self.folder / name, result)
        return result


def _write_entry(entry: Location, result: object) -> None:
    entry.write_json({"result": result})


def _read_entry(entry: Location) -> dict | None:
    """Read a journal entry, or return ``None`` if it is missing or was truncated by a crash."""
    try:
        return entry.read_json() if entry.exists() else None
    except json.JSONDecodeError:
        return None
