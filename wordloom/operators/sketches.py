"""Bounded-memory summaries that Spark lacks as built-ins.

:func:`heavy_hitters` keeps a Misra-Gries summary of at most ``m`` counters
per task (Arrow batches through ``mapInArrow``), then adds the partition
summaries per term. Each partition undercounts a term by at most
``n_p / (m + 1)``, so the summed estimate undercounts by at most
``T / (m + 1)`` for ``T`` items in total, whatever the partitioning
(Agarwal et al., "Mergeable Summaries", 2012).
"""

from __future__ import annotations

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _misra_gries(col: str, m: int, arrays: bool):
    def fn(batches):
        counters = pd.Series(dtype="int64")
        for batch in batches:
            values = batch[col].flatten() if arrays else batch[col]
            # Counted in Arrow: only distinct values become Python objects.
            found = values.drop_null().value_counts()
            if len(found) == 0:
                continue
            counts = pd.Series(found.field("counts").to_numpy(), index=found.field("values").to_pylist())
            counters = counters.add(counts, fill_value=0).astype("int64")
            if len(counters) > m:
                cut = counters.nlargest(m + 1).iloc[-1]
                counters = counters - cut
                counters = counters[counters > 0]
        if len(counters):
            yield pa.RecordBatch.from_pydict({col: pa.array(counters.index.tolist(), pa.string()),
                                              "n": pa.array(counters.to_numpy(dtype="int64"))})
    return fn


def heavy_hitters(items: DataFrame, col: str, m: int = 2000) -> DataFrame:
    """``(col, est_count)``: estimated counts of the frequent values of ``col``.

    ``col`` is a string column, or an array of strings whose elements are
    the items (for example one token list per document, which crosses into
    Python as one Arrow list per row instead of one row per token).
    Every value's estimate is at most its true count and at least the true
    count minus ``T / (m + 1)``. Values that are not frequent may be missing.
    """
    arrays = isinstance(items.schema[col].dataType, T.ArrayType)
    summaries = items.select(col).where(F.col(col).isNotNull()).mapInArrow(
        _misra_gries(col, m, arrays), f"{col} string, n bigint")
    return summaries.groupBy(col).agg(F.sum("n").cast("bigint").alias("est_count"))
