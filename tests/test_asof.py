"""The as-of join against a plain search, with one key that holds half of all events."""

import random

import pytest

from starlens.operators.asof import join_in_force

STATES = "who long, since long, version int, name string"


@pytest.mark.parametrize("options", [{}, {"hot_share": 0.2, "pieces": 5}])
def test_events_meet_the_state_in_force(spark, options):
    draw = random.Random(5)
    # Made up for the test: states out of order in time, keys without states and without events.
    states = [(who, None if v == 1 and who % 2 else draw.randrange(100), v, f"{who}-{v}")
              for who in range(12) for v in range(1, 2 + (40 if who == 3 else who % 4))]
    states.append((None, 5, 1, "nobody"))
    events = [(i, 3 if i % 2 else draw.choice([None, *range(2, 15)]), draw.choice([None, *range(-5, 110)]), "x") for i in range(900)]
    found = join_in_force(spark.createDataFrame(events, "id int, who long, at long, since string"),
                          spark.createDataFrame(states, STATES), "who", "at", "since", "version", ["name"], **options)
    expected = []
    for number, who, at, _ in events:
        open_ = [s for s in states if who is not None and s[0] == who and (at is None or s[1] is None or s[1] <= at)]
        best = max(open_, key=lambda s: s[2], default=(None,) * 4)
        expected.append((number, who, at, "x", best[2], best[3]))
    assert sorted(tuple(r) for r in found.collect()) == sorted(expected)


def test_no_events_and_no_states(spark):
    events = spark.createDataFrame([(1, 5)], "who long, at long")
    states = spark.createDataFrame([], STATES)
    assert [tuple(r) for r in join_in_force(events, states, "who", "at", "since", "version", ["name"]).collect()] == [
        (1, 5, None, None)]
    assert join_in_force(events.limit(0), states, "who", "at", "since", "version", ["name"]).count() == 0
