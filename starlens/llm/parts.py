"""Parts of a table that look up statistics of the whole table.

A part is a slice of texts, handled in one go. It is a row with a number ``part``, the
distinct ``keys`` found in it and their ``counts``. Statistics of a key over all parts come
back to a part as ``answers``: only those its own keys need, so nothing that grows with the
table is ever broadcast, and a frequent key costs one small row a part. Answered parts are
handed on one at a time, so memory doesn't grow with the number of parts in a task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def part_numbers() -> Iterator[int]:
    """Numbers for the parts made by the current task, told apart from all other tasks'."""
    first = TaskContext.get().partitionId() << 32
    return count(first)


def total_counts(parts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """How often each key occurs in all parts, keys of different ``by`` values apart."""
    return (parts.select(*by, F.explode(F.arrays_zip("keys", "counts")).alias("own"))
            .groupBy(*by, F.col("own.keys").alias("key")).agg(F.sum("own.counts").alias("n")))


def with_answers(parts: DataFrame, statistics: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``parts`` with the array ``answers`` of the statistics of its keys.

    An answer holds ``place``, the key's place in ``keys``, and the columns of
    ``statistics`` other than ``key`` and ``by``. Keys without statistics have none.
    """
    values = [name for name in statistics.columns if name not in ("key", *by)]
    asked = parts.select("part", *by, F.posexplode("keys").alias("place", "key"))
    answers = (asked.join(statistics, [*by, "key"])
               .groupBy("part").agg(F.collect_list(F.struct("place", *values)).alias("answers")))
    return parts.join(answers, "part", "left")


def map_parts(parts: DataFrame, function: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
    """The rows that ``function`` makes of each part, which it gets as a table of one row.

    Batches would hold as many parts as a task has. Parts joined by number are in place already.
    """
    return parts.groupBy("part").applyInArrow(function, schema)


def read_answers(answers: pa.ListScalar, size: int, columns: Sequence[str]) -> list[np.ndarray]:
    """One array for each column of the answers, by the key's place; 0 where there is none."""
    out = [np.zeros(size, np.int64) for _ in columns]
    if answers.is_valid:
        place = np.asarray(answers.values.field("place"))
        for values, name in zip(out, columns):
            values[place] = np.asarray(answers.values.field(name))
    return out
