"""Select documents by a list of ids while moving only few texts between machines."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bits of the table that tells which ids are surely not listed: 8 MB, however many are.
SLOTS = 2**26


def maybe_listed(ids: DataFrame, doc_id: Column) -> Column:
    """Whether ``doc_id`` may be in the single column of ``ids``; it is surely not where this is false.

    Executors get a bit table of fixed size. Long lists fill it, which makes
    the answer true more often, but never wrong.
    """
    slot = F.pmod(F.xxhash64(ids[ids.columns[0]]), F.lit(SLOTS)) + 1
    filled = ids.groupBy(F.bitmap_bucket_number(slot).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    table = np.zeros(SLOTS // 8, dtype=np.uint8)
    # At most as many bytes as the table. An iterator would start a job for each partition.
    for row in filled.collect():
        begin = (row["bucket"] - 1) * len(row["bits"])
        table[begin : begin + len(row["bits"])] = np.frombuffer(row["bits"], dtype=np.uint8)
    shared = ids.sparkSession.sparkContext.broadcast(table)

    @F.pandas_udf("boolean")
    def test(slots: pd.Series) -> pd.Series:
        slots = slots.to_numpy(dtype=np.int64)
        return pd.Series((shared.value[slots >> 3] >> (slots & 7)) & 1 == 1)

    return test(F.pmod(F.xxhash64(doc_id), F.lit(SLOTS)))


def only(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of ``documents`` whose ``doc_id`` is in the column ``doc_id`` of ``ids``."""
    return documents.where(maybe_listed(ids, F.col("doc_id"))).join(ids, "doc_id", "left_semi").select(*documents.columns)


def without(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of ``documents`` whose ``doc_id`` is not in the column ``doc_id`` of ``ids``."""
    listed = maybe_listed(ids, F.col("doc_id"))
    return documents.where(~listed).union(documents.where(listed).join(ids, "doc_id", "left_anti").select(*documents.columns))
