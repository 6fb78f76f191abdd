"""Tests for SCD Type 2 history and CDC feeds against a sequential replay in Python."""

import datetime as dt

import pytest

from starmart import Store
from starmart.operators.history import join_as_of_day, build_versions, changes_to_events
from starmart.plans.feeds import LATE_CHANGES, apply_changes, merge_history
from tests.support import bag, table
from tests.tier_feed import COLUMNS, FEED, START, random_changes, replay_changes


@pytest.mark.parametrize("seed", range(3))
def test_versions_match_sequential_replay(either, seed):
    changes = random_changes(seed)
    versions = build_versions(
        changes_to_events(table(either, COLUMNS, changes), FEED), "id", ["tier"]
    )
    assert bag(versions) == bag(
        (*version, version[3] is None) for version in replay_changes(changes)
    )


def test_merge_history_quarantines_late_changes_and_preserves_existing_versions(spark):
    changes = random_changes(seed=4)
    store = Store(spark)
    feed_df = table(spark, COLUMNS, changes)
    expected, late, previous_history = [], [], []
    for load_no in (1, 2, 3):
        watermarks = {version[0]: version[3] or version[2] for version in expected}
        batch = [change for change in changes if change[-1] == load_no]
        late += [
            change
            for change in batch
            if change[1] <= watermarks.get(change[0], dt.datetime.min)
        ]
        expected = replay_changes(
            [change for change in batch if change not in late], expected
        )

        history = merge_history(
            store, feed_df.where(f"load_no <= {load_no}"), FEED, "key"
        ).collect()
        assert bag((v.id, v.tier, v.valid_from, v.valid_to) for v in history) == bag(
            expected
        )
        assert sorted(version.key for version in history) == list(
            range(1, len(history) + 1)
        )
        assert {v for v in previous_history if not v.is_current} <= set(history)
        assert {v[:4] for v in previous_history} <= {v[:4] for v in history}
        previous_history = history

    assert bag(merge_history(store, feed_df, FEED, "key")) == bag(previous_history)
    assert late and bag(
        store.read(LATE_CHANGES).where("reason != ''").drop("reason")
    ) == bag(late)


def test_late_change_does_not_overwrite_newer_row_or_undo_delete(spark):
    def make_change(key, day, operation, tier, load_no):
        return key, START + dt.timedelta(days=day), day, operation, tier, load_no

    changes = [
        make_change("gone", 5, "D", None, 1),
        make_change("gone", 4, "U", "gold", 2),
        make_change("kept", 5, "U", None, 1),
        make_change("kept", 4, "I", "gold", 2),
        make_change("back", 1, "D", None, 1),
        make_change("back", 2, "U", "plain", 2),
    ]
    current_df = apply_changes(Store(spark), table(spark, COLUMNS, changes), FEED)
    assert bag(current_df.select("id", "tier")) == bag(
        [("kept", None), ("back", "plain")]
    )


def test_as_of_join_uses_change_effective_at_start_of_day(either):
    changes = random_changes(seed=5)
    days = [None, *(START.date() + dt.timedelta(days=n) for n in range(15))]
    rows = [(key, day) for key in ("a", "a", "b", "unknown", None) for day in days]

    def get_attributes_as_of(key, day):
        midnight = dt.datetime.combine(day, dt.time()) if day else dt.datetime.min
        candidates = [
            change for change in changes if change[0] == key and change[1] <= midnight
        ]
        latest = max(candidates, key=lambda change: change[1:3], default=None)
        return (latest[4],) if latest and latest[3] != "D" else None

    joined_df = join_as_of_day(
        table(either, "id STRING, day DATE", rows),
        table(either, COLUMNS, changes),
        FEED,
        "day",
    )
    assert bag(joined_df) == bag((*row, get_attributes_as_of(*row)) for row in rows)
