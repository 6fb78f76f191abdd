"""Load history for a star schema, published together with its tables."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace
from itertools import takewhile
from typing import Any


@dataclass(frozen=True)
class Run:
    """A single merge of one or more ``loads``, between two snapshots.

    Attributes:
        after: The resulting snapshot, which also holds the run's conformed batch. None until the
            fact table is stored.
        amended: Whether the run is to be replayed with fewer loads or more rows than that batch.
    """

    loads: tuple[int, ...]
    before: int
    after: int | None = None
    amended: bool = False

    @classmethod
    def from_dict(cls, data: Mapping[str, Any]) -> "Run":
        # Logs written by version 0.1 store a single load number per run.
        loads = tuple(data.get("loads") or [data["load_no"]])
        return cls(loads, data["before"], data["after"], data.get("amended", False))

    @property
    def load_no(self) -> int:
        """The last load number in the run."""
        return self.loads[-1]

    def without(self, excluded_loads: Iterable[int]) -> "Run":
        """Return the run with ``excluded_loads`` removed."""
        loads = tuple(sorted(set(self.loads).difference(excluded_loads)))
        return self if loads == self.loads else replace(self, loads=loads, amended=True)


@dataclass(frozen=True)
class LoadLog:
    """The load progress of a star schema.

    Attributes:
        runs: The completed runs that built the star, in order. A replayed load appears in several.
        latest: The run whose batch is in the conformed layer, whether or not it has completed.
        withdrawn: The numbers of withdrawn loads.
        waiting: Runs that were rolled back and are pending replay.
    """

    runs: tuple[Run, ...] = ()
    latest: Run | None = None
    withdrawn: tuple[int, ...] = ()
    waiting: tuple[Run, ...] = ()

    @classmethod
    def from_dict(cls, data: Mapping[str, Any]) -> "LoadLog":
        return cls(
            runs=tuple(map(Run.from_dict, data["runs"])),
            latest=data["latest"] and Run.from_dict(data["latest"]),
            withdrawn=tuple(data["withdrawn"]),
            waiting=tuple(map(Run.from_dict, data["waiting"])),
        )

    @property
    def finished(self) -> list[int]:
        """The completed load numbers, in ascending order."""
        return sorted({load_no for run in self.runs for load_no in run.loads})

    @property
    def mark(self) -> int | None:
        """The watermark: the highest completed or withdrawn load. Only later loads are pending."""
        return max([*self.finished, *self.withdrawn], default=None)

    def snapshot_as_of(self, load_no: int) -> int:
        """Return the last snapshot a run produced before any load above ``load_no``, or 0 if none."""
        earlier_runs = takewhile(lambda run: run.load_no <= load_no, self.runs)
        return max((run.after for run in earlier_runs), default=0)

    def unsaved_part(self, load_no: int) -> Run | None:
        """Return a partial run of the loads up to ``load_no`` that have no snapshot, if any.

        A load has no snapshot of its own when it was merged in the same run as later loads.
        """
        run = next((run for run in self.runs if run.load_no > load_no), None)
        if run is None or run.loads[0] > load_no:
            return None
        return run.without(number for number in run.loads if number > load_no)

    def start(self, loads: Iterable[int], snapshot: int) -> "LoadLog":
        """Start a run at ``snapshot``, or at the previous run's starting snapshot if it failed."""
        previous_failed = self.latest is not None and self.latest.after is None
        run = Run(
            tuple(sorted(set(loads))),
            self.latest.before if previous_failed else snapshot,
        )
        return replace(self, latest=run)

    def finish(self, snapshot: int) -> "LoadLog":
        """Mark the latest run as completed at ``snapshot``."""
        run = replace(self.latest, after=snapshot)
        was_waiting = self.waiting and self.waiting[0].loads == run.loads
        waiting = self.waiting[1:] if was_waiting else self.waiting
        return replace(self, runs=(*self.runs, run), latest=run, waiting=waiting)

    def reopen(self, loads: Iterable[int]) -> tuple["LoadLog", int]:
        """Roll back the first run containing any of ``loads``, and all later runs, for replay.

        Returns the updated log and the snapshot that precedes those runs.
        """
        loads = set(loads)
        if unknown_loads := loads.difference(self.finished):
            raise ValueError(
                f"load {min(unknown_loads)} is not among the finished {self.finished}"
            )
        runs = [
            replace(run, amended=not loads.isdisjoint(run.loads)) for run in self.runs
        ]
        first_amended = [run.amended for run in runs].index(True)
        log = LoadLog(
            self.runs[:first_amended], None, self.withdrawn, tuple(runs[first_amended:])
        )
        return log, runs[first_amended].before

    def withdraw(self, load_no: int) -> tuple["LoadLog", int]:
        """Roll back like ``reopen``, but exclude ``load_no`` from the replay."""
        log, snapshot = self.reopen([load_no])
        waiting = (
            run.without([load_no]) for run in log.waiting if run.loads != (load_no,)
        )
        return (
            replace(log, withdrawn=(*log.withdrawn, load_no), waiting=tuple(waiting)),
            snapshot,
        )
