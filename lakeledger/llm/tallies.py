"""Counts of 64-bit keys over a corpus, and their lookup.

A corpus has ever more different keys, such as words or pairs of tokens, but most occurrences are of few of them.  So a
bounded number of the most frequent keys, the head, travels to every task, and only occurrences of rarer ones are joined.
The results don't depend on where the head ends.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HEAD_KEYS = 1 << 19
#: Different keys that a task sums up before it passes them on.
HELD_KEYS = 1 << 20


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Different keys in ascending order, and the sum of counts of each."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    firsts = np.flatnonzero(np.diff(keys, prepend=keys[0] + keys.dtype.type(1))) if len(keys) else order
    return keys[firsts], np.add.reduceat(counts[order], firsts) if len(keys) else counts


def tally(rows: DataFrame, keys_of: Callable[[pa.RecordBatch], Iterable[tuple[np.ndarray, np.ndarray]]]) -> DataFrame:
    """(key, count) over all rows, where ``keys_of`` gives the keys of a batch, each once with its count, in portions."""
    def partly(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def made() -> pa.RecordBatch:
            keys, counts = summed(*map(np.concatenate, zip(*held)))
            return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], ["key", "count"])

        held: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            for portion in keys_of(batch):
                held.append(portion)
                if sum(len(keys) for keys, _ in held) > HELD_KEYS:
                    held = [summed(*map(np.concatenate, zip(*held)))]
                    if len(held[0][0]) > HELD_KEYS // 2:
                        yield made()
                        held = []
        if held:
            yield made()

    return rows.mapInArrow(partly, "key long, count long").groupBy("key").agg(F.sum("count").alias("count"))


class Head:
    """The most frequent keys with their values, small enough for every task."""

    def __init__(self, table: DataFrame, values: list[str], limit: int = HEAD_KEYS):
        rows = table.orderBy(F.desc("count"), "key").limit(limit).select("key", *values).toArrow().sort_by("key")
        self.keys = rows["key"].to_numpy()
        self.values = {name: rows[name].to_numpy() for name in values}

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each key stands in the head, and whether it does; ascending keys are found faster."""
        if not len(self.keys):
            return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return at, self.keys[at] == keys


def with_rare(rows: DataFrame, table: DataFrame, sums: dict[str, Column]) -> DataFrame:
    """Add up ``sums`` over the rare keys of each row, joined with their values in ``table``.

    ``rows`` has a unique column ``row`` and lists in ``rare`` structs of a key and how many ``times`` it occurs.  The sums
    are NULL for rows without rare keys; for a key that ``table`` lacks its columns are NULL.
    """
    single = rows.select("row", F.explode("rare").alias("one")).select("row", "one.key", "one.times")
    found = single.join(table, "key", "left").groupBy("row").agg(*(value.alias(name) for name, value in sums.items()))
    return rows.drop("rare").join(found, "row", "left")
