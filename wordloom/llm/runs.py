"""Read sorted Arrow batches group by group without holding a whole group.

``sorted_rows`` brings rows with the same key to one task, in order; ``runs`` then hands a
``mapInArrow`` function one group after another, each as pieces of the batches it lies in.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import batched, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame


def sorted_rows(rows: DataFrame, key: str, *order: str | Column) -> DataFrame:
    """``rows`` with those of one ``key`` in one partition, next to each other and in ``order``."""
    return rows.repartition(key).sortWithinPartitions(key, *order)


def pieces(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[tuple[object, pa.RecordBatch]]:
    """Each stretch of rows with an equal ``key`` within a batch; ``key`` must not be null."""
    for batch in batches:
        if batch.num_rows:
            column = batch[key]
            new = np.flatnonzero(pc.not_equal(column[1:], column[:-1])) + 1
            for a, b in pairwise([0, *new.tolist(), len(batch)]):
                yield column[a].as_py(), batch.slice(a, b - a)


def runs(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[tuple[object, Iterator[pa.RecordBatch]]]:
    """Each ``key`` with its rows, read on while they are used."""
    for value, found in groupby(pieces(batches, key), itemgetter(0)):
        yield value, (piece for _, piece in found)


def record_batches(rows: Iterable[tuple], names: tuple[str, ...], size: int = 256) -> Iterator[pa.RecordBatch]:
    """``rows`` as batches of at most ``size``; each column takes the type of its values."""
    for found in batched(rows, size):
        yield pa.RecordBatch.from_pydict(dict(zip(names, map(list, zip(*found)))))
