"""Tables that store only what changes, against a dictionary that gets the same changes."""

import random

import pytest

from starlens.session import new_run_dir
from starlens.sources import layers

ROWS = "id long, value string, seq long, gone boolean"


def listed(spark, root):
    return [path for path, _ in layers._last_record(spark, root)[1]]


def rows_of(spark, root):
    return {r.id: r.value for r in layers.read_table(spark, root, "id").collect()}


def test_changes_merges_and_replays(spark):
    draw, root = random.Random(1), new_run_dir(spark, "test-layers")
    expected = {i: f"v{i}" for i in range(300)}
    layers.create_table(spark.createDataFrame(list(expected.items()), "id long, value string"), root)
    base, seq, batches, seen = listed(spark, root)[0], 0, [], set()
    for number in range(12):
        batch = []
        for _ in range(6):
            key, seq = draw.randrange(320), seq + 1
            batch.append((key, None if draw.random() < 0.2 else f"n{seq}", seq, draw.random() < 0.3))
            expected[key] = batch[-1][1]
            if batch[-1][3]:
                del expected[key]
        batches.append(batch)
        layers.store_changes(spark.createDataFrame(batch, ROWS), root, "id", "seq", "gone")
        seen.add(listed(spark, root)[0])
        assert len(listed(spark, root)) <= layers.MOST_LAYERS + 1
    assert rows_of(spark, root) == expected
    assert base in seen and len(seen) <= 2  # small batches leave the base alone
    for batch in (batches[0], batches[3]):  # replays of old changes undo nothing
        layers.store_changes(spark.createDataFrame(batch, ROWS), root, "id", "seq", "gone")
    assert rows_of(spark, root) == expected


def test_a_stop_while_merging_loses_nothing(spark, monkeypatch):
    root = new_run_dir(spark, "test-layers")
    layers.create_table(spark.createDataFrame([(i, "old") for i in range(10)], "id long, value string"), root)
    record = layers._record

    def stop_at_merge(spark, root, found):
        if len(found) == 1:
            raise KeyboardInterrupt
        record(spark, root, found)

    monkeypatch.setattr(layers, "_record", stop_at_merge)
    changes = spark.createDataFrame([(i, "new", i, False) for i in range(5)], ROWS)
    with pytest.raises(KeyboardInterrupt):
        layers.store_changes(changes, root, "id", "seq", "gone")
    expected = {i: "new" if i < 5 else "old" for i in range(10)}
    assert rows_of(spark, root) == expected
    monkeypatch.undo()
    layers.compact(spark, root, "id")
    assert len(listed(spark, root)) == 1 and rows_of(spark, root) == expected


def test_tables_that_do_not_exist_or_are_empty(spark):
    root = new_run_dir(spark, "test-layers")
    assert not layers.table_exists(spark, root)
    with pytest.raises(FileNotFoundError):
        layers.read_table(spark, root, "id")
    layers.create_table(spark.createDataFrame([], "id long, value string"), root)
    layers.store_changes(spark.createDataFrame([(1, "a", 1, False), (2, "b", 2, True)], ROWS), root, "id", "seq", "gone")
    assert rows_of(spark, root) == {1: "a"}
