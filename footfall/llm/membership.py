"""A compact, bounded test of which rows a later join can need, applied before their texts are moved."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits in the filter: 2 MB however large the corpus.  A full filter lets more rows through and loses none.
BITS = 1 << 24


def membership(keys: DataFrame) -> np.ndarray:
    """The filter of a one-column table of 64-bit fingerprints."""
    bit = F.pmod(F.col(keys.columns[0]), F.lit(BITS))
    word = F.bit_or(F.expr("shiftleft(1L, cast(bit % 64 as int))"))
    table = keys.select(bit.alias("bit")).groupBy(F.floor(F.col("bit") / 64).alias("at")).agg(word.alias("word")).toArrow()
    out = np.zeros(BITS // 64, np.int64)
    out[table.column("at").to_numpy()] = table.column("word").to_numpy()
    return np.unpackbits(out.view(np.uint8), bitorder="little").astype(bool)


def keep_members(rows: DataFrame, key: str, members: np.ndarray, inside: bool = True) -> DataFrame:
    """The rows whose fingerprint passes the filter, or those that surely aren't in it."""
    shared = rows.sparkSession.sparkContext.broadcast(np.packbits(members))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.unpackbits(shared.value).astype(bool)
        for batch in batches:
            passes = bits[batch.column(key).to_numpy(zero_copy_only=False) % BITS]
            kept = batch.filter(pa.array(passes if inside else ~passes))
            if kept.num_rows:
                yield kept

    return rows.mapInArrow(run, rows.schema)
