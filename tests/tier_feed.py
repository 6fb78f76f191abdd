"""A small CDC feed and a row-by-row reference implementation of its SCD Type 2 history."""

import datetime as dt
import random

from starmart import ChangeFeed

FEED = ChangeFeed("id", "at", "seq", ("tier",), is_delete="kind = 'D'")
COLUMNS = "id STRING, at TIMESTAMP_NTZ, seq INT, kind STRING, tier STRING, load_no INT"
START = dt.datetime(2023, 9, 1)


def random_changes(seed: int, num_loads: int = 3) -> list[tuple]:
    """Generate changes with tied timestamps, no-op updates, duplicates and late arrivals."""
    rng = random.Random(seed)
    changes = [
        (
            rng.choice("aaab"),
            START
            + dt.timedelta(hours=12 * rng.randrange(load_no * 4, load_no * 4 + 12)),
            seq,
            rng.choice("IUUUD"),
            rng.choice([None, "gold", "gold", "plain"]),
            load_no,
        )
        for seq, load_no in enumerate(rng.choices(range(1, num_loads + 1), k=50))
    ]
    return changes + rng.sample(changes, 5)


def replay_changes(
    changes: list[tuple], versions: list[list] | None = None
) -> list[list]:
    """Apply changes in order to versions of the form [id, tier, valid_from, valid_to]."""
    versions = versions or []
    latest_by_key_and_time = {
        change[:2]: change for change in sorted(changes, key=lambda c: c[:3])
    }
    for (
        member_id,
        event_time,
        _,
        change_type,
        tier,
        _,
    ) in latest_by_key_and_time.values():
        current = next(
            (v for v in versions if v[0] == member_id and v[3] is None), None
        )
        if current and change_type != "D" and current[1] == tier:
            continue
        if current:
            current[3] = event_time
        if change_type != "D":
            versions.append([member_id, tier, event_time, None])
    return versions
