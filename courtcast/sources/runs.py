"""A folder of numbered runs, each committed atomically."""

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import SparkSession

from courtcast.sources import files

_COMMITS_FOLDER = "_commits"
_RUN_NAME_PATTERN = re.compile(r"r(\d+)-(\d+)-?(.*)")


@dataclass(frozen=True, order=True)
class Run:
    """The output of a single write. It supersedes all earlier runs numbered ``first`` or higher."""

    number: int
    first: int
    label: str
    path: str


class RunFolder:
    """Manages the runs under a root folder. Supports a single writer and concurrent readers."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = root
        self._written: set[Run] = set()

    def committed(self) -> list[Run]:
        """Return all committed runs, including superseded ones, oldest first."""
        return self._listed(f"{self._root}/{_COMMITS_FOLDER}")

    def live(self) -> list[Run]:
        """Return the committed runs that have not been superseded, oldest first."""
        live_runs: list[Run] = []
        for run in self.committed():
            live_runs = [
                *(older for older in live_runs if older.number < run.first),
                run,
            ]
        return live_runs

    def publish(
        self, write_fn: Callable[[str], None], label: str = "", first: int | None = None
    ):
        """Write a new run with ``write_fn`` and commit it, superseding runs from ``first`` onward.

        Superseded runs written by this instance are deleted only at the next superseding commit,
        because a running query may still be reading the ones that were just superseded.
        """
        run_number = (
            max((run.number for run in self._listed(self._root)), default=0) + 1
        )
        run_name = f"r{run_number:06d}-{first or run_number:06d}" + (
            f"-{label}" if label else ""
        )
        stale_runs = self._written - set(self.live()) if first else set()
        write_fn(f"{self._root}/{run_name}")
        files.touch(self._spark, f"{self._root}/{_COMMITS_FOLDER}/{run_name}")
        self._written.add(
            Run(run_number, first or run_number, label, f"{self._root}/{run_name}")
        )
        for run in stale_runs:
            files.delete_created_path(self._spark, run.path)
        self._written -= stale_runs

    def _listed(self, folder: str) -> list[Run]:
        matches = filter(
            None, map(_RUN_NAME_PATTERN.fullmatch, files.names_in(self._spark, folder))
        )
        return sorted(
            Run(int(m[1]), int(m[2]), m[3], f"{self._root}/{m[0]}") for m in matches
        )
