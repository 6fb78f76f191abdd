"""Unit tests for the load log that do not require Spark."""

import json
from dataclasses import asdict

import pytest

from starmart.plans.load_log import LoadLog


def make_load_log(*load_numbers: int) -> LoadLog:
    """Build a log with one finished run per load number, each spanning three snapshots."""
    log = LoadLog()
    for index, load_no in enumerate(load_numbers):
        log = log.start([load_no], 3 * index).finish(3 * index + 3)
    return log


def test_unfinished_load_is_not_visible():
    log = make_load_log(1).start([2], 3)
    assert (log.finished, log.mark, log.snapshot_as_of(2)) == ([1], 1, 3)


def test_withdrawing_resumed_load_rolls_back_to_before_first_attempt():
    resumed_log = make_load_log(1).start([2], 3).start([2], 5).finish(8)
    assert resumed_log.withdraw(2)[1] == 3


def test_time_travel_returns_latest_snapshot_at_or_before_load():
    log = make_load_log(2, 5, 5, 9)
    assert [log.snapshot_as_of(load_no) for load_no in (1, 2, 4, 5, 100)] == [
        0,
        3,
        3,
        9,
        12,
    ]


def test_withdraw_removes_all_runs_of_load_and_queues_later_runs():
    log, snapshot = make_load_log(1, 2, 2, 3, 3).withdraw(2)
    assert (log.finished, log.mark, snapshot) == ([1], 2, 3)
    assert [run.after for run in log.waiting] == [12, 15]
    assert [run.after for run in log.start([3], 16).finish(19).waiting] == [15]
    with pytest.raises(ValueError, match="not among the finished"):
        log.withdraw(2)


def test_loads_in_same_run_are_logged_and_withdrawn_individually():
    log = make_load_log(1).start([2, 4, 5], 3).finish(6)
    assert log.finished == [1, 2, 4, 5]
    assert [run.loads for run in log.withdraw(5)[0].waiting] == [(2, 4)]
    assert [run and run.loads for run in map(log.unsaved_part, (1, 3, 5))] == [
        None,
        (2,),
        None,
    ]


@pytest.mark.parametrize(
    "log", [LoadLog(), make_load_log(1, 2, 3).withdraw(2)[0].start([3], 10)]
)
def test_log_round_trips_through_json(log):
    assert LoadLog.from_dict(json.loads(json.dumps(asdict(log)))) == log
