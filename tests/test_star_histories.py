"""Test random sequences of loads, failures, rollbacks and rebuilds against an in-memory model."""

import random
from collections import Counter
from contextlib import suppress
from dataclasses import replace

import pytest

from starmart import Star, Summary
from starmart.sales.loads.recovery import SimulatedLoadFailure, FaultInjectingStar
from starmart.workspace import unique_name
from tests.support import bag
from tests.till_star import SHOP, TILL_STAR, make_receipts, collect_takings

SCHEMA = replace(TILL_STAR, summaries=(Summary("by_shop", ("shop",)),))
STEPS = [
    "load",
    "load",
    "together",
    "stop",
    "replay",
    "withdraw",
    "withdraw",
    "rebuild",
]


def expected_star(batches: list[list[tuple]]) -> tuple[dict, dict]:
    """Return each shop's town and each fact's amount after applying the batches in order."""
    towns, facts = {}, {}
    for rows in batches:
        sorted_rows = sorted(rows, key=lambda row: (row[2] or 0, row[1] or ""))
        towns |= {shop: town for shop, town, *_ in sorted_rows if shop}
        amounts = Counter()
        for shop, _, day, amount, _ in rows:
            amounts[shop, day] += amount
        facts |= dict(amounts)
    return towns, facts


def distinct_load_numbers(batches: list[list[tuple]]) -> list[int]:
    return sorted({row[-1] for rows in batches for row in rows})


def assert_star_matches(star: Star, batches: list[list[tuple]]) -> None:
    towns, facts = expected_star(batches)
    tables, totals = star.registered(), Counter()
    for (shop, _), amount in facts.items():
        totals[shop] += amount
    assert star.log.finished == distinct_load_numbers(batches)
    assert bag(tables.members(SHOP).select("shop", "town")) == bag(towns.items())
    assert collect_takings(tables) == bag(
        (s, towns.get(s), day, n) for (s, day), n in facts.items()
    )
    assert bag(tables.tables["by_shop"].select("shop", "amount")) == bag(totals.items())


@pytest.mark.parametrize("seed", [0])
def test_random_operation_sequence_matches_reference_model(spark, tmp_path, seed):
    rng = random.Random(seed)
    star_args = (str(tmp_path), unique_name("history"))
    raw_batches: list[list[tuple]] = []
    batches: list[list[tuple]] = []

    def add_raw_batch() -> list[tuple]:
        choices = (
            [None, *"abcde"],
            [None, "X", "Y"],
            [None, 1, 2, 3, 4, 5],
            range(1, 99),
        )
        raw_batches.append(
            [(*map(rng.choice, choices), len(raw_batches) + 1) for _ in range(8)]
        )
        return raw_batches[-1]

    def build_raw_df():
        return make_receipts(spark, *(row for rows in raw_batches for row in rows))

    star = Star(spark, SCHEMA, *star_args)
    for step in ["load", *rng.sample(STEPS, len(STEPS))]:
        if step == "withdraw" and distinct_load_numbers(batches):
            load_no = rng.choice(distinct_load_numbers(batches))
            star.withdraw(load_no)
            batches = [[row for row in rows if row[-1] != load_no] for rows in batches]
        elif step == "rebuild":
            star.rebuild(build_raw_df())
            active_rows = [
                row
                for rows in raw_batches
                for row in rows
                if row[-1] not in star.log.withdrawn
            ]
            batches = [active_rows]
        elif step == "replay":
            for load_no in star.load(build_raw_df(), replay=True):
                batches.append(raw_batches[load_no - 1])
        else:
            new_batches = [
                add_raw_batch() for _ in range(2 if step == "together" else 1)
            ]
            if step == "stop":
                with suppress(SimulatedLoadFailure):
                    FaultInjectingStar(
                        spark, SCHEMA, *star_args, stop_in_load=len(raw_batches)
                    ).load(build_raw_df())
                star = Star(spark, SCHEMA, *star_args)
            star.load(build_raw_df(), together=True)
            batches += new_batches
        assert_star_matches(star, batches)
