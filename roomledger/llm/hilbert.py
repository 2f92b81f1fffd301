"""Shards of neighbouring rows along a Hilbert curve through several metadata columns.

Each column is quantised, and the cell of a row gives its place on the curve. Rows sorted by that
place are cut into runs of equal length, so a shard holds a compact region of the metadata and a
filter on any of the columns can skip most files.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roomledger.functions.tasks import ship_with_tasks
from roomledger.llm.tables import stored

#: Bits of each quantised column.
BITS = 8


def curve_index(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Place on the Hilbert curve of each row of cell numbers (John Skilling's transform)."""
    x = [column.astype(np.int64) for column in cells.T]
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for k in range(len(x)):
            here = (x[k] >> bit & 1).astype(bool)
            swap = np.where(here, 0, (x[0] ^ x[k]) & low)
            x[0] = np.where(here, x[0] ^ low, x[0]) ^ swap
            x[k] = x[k] ^ swap if k else x[0]
    for k in range(1, len(x)):
        x[k] = x[k] ^ x[k - 1]
    turn = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0)
    index = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for column in x:
            index = index << 1 | (column ^ turn) >> bit & 1
    return index


@F.pandas_udf(T.LongType())
def _curve(cells: pd.DataFrame) -> pd.Series:
    return pd.Series(curve_index(cells.to_numpy()))


def _cells(df: DataFrame, columns: list[str]) -> list[Column]:
    """Each column as a cell number: numbers by their quantiles, other values by a hash; null is 0."""
    kinds = dict(df.dtypes)
    numbers = [c for c in columns if kinds[c] in ("tinyint", "smallint", "int", "bigint", "float", "double", "date") or kinds[c].startswith("decimal")]
    cuts = {}
    if numbers:
        shares = F.lit([k / 2**BITS for k in range(1, 2**BITS)])
        cuts = df.agg(*[F.percentile_approx(F.col(c).cast("double"), shares).alias(c) for c in numbers]).first().asDict()
    cells = []
    for c in columns:
        if c in numbers:
            bounds = F.lit(sorted(set(cuts[c] or [0.0])))
            cells.append(F.coalesce(F.size(F.filter(bounds, lambda b: b < F.col(c).cast("double"))), F.lit(0)))
        else:
            cells.append(F.coalesce(F.pmod(F.xxhash64(c), F.lit(2**BITS)), F.lit(0)))
    return [cell.cast("long").alias(f"c{k}") for k, cell in enumerate(cells)]


def shards(df: DataFrame, key: str, columns: list[str], count: int) -> DataFrame:
    """``df`` with ``curve`` (place on the curve), ``shard`` (from 0) and ``slot`` (place in the shard).

    Shards differ by one row at most. Rows on one cell follow ``key``, so that a cell with many rows
    is spread over tasks and shards. An empty table stays empty.
    """
    placed = df.withColumn("curve", _curve(F.struct(*_cells(df, columns))))
    ranged = placed.repartitionByRange("curve", key).sortWithinPartitions("curve", key)
    # The id holds the partition in its upper bits and the row's place in it in the lower 33.
    ranged = stored(ranged.withColumn("_row", F.monotonically_increasing_id()), "curve-order")
    part = F.shiftright("_row", 33)
    sizes = ranged.groupBy(part.alias("part")).agg(F.count("*").alias("n")).orderBy("part").collect()
    total, before = 0, {}
    for row in sizes:
        before[row["part"]] = total
        total += row["n"]
    if not total:
        return ranged.drop("_row").withColumns({"shard": F.lit(0), "slot": F.lit(0).cast("long")})
    # One number for each task's output; its index is the partition number.
    offsets = F.lit([before.get(k, 0) for k in range(max(before) + 1)]).cast("array<bigint>")
    at = F.get(offsets, part.cast("int")) + F.col("_row").bitwiseAND(F.lit((1 << 33) - 1))
    ranged = ranged.withColumn("_at", at)
    ranged = ranged.withColumn("shard", F.expr(f"int(((_at + 1) * {count}L - 1) div {total}L)"))
    return ranged.withColumn("slot", F.expr(f"_at - (shard * {total}L) div {count}L")).drop("_row", "_at")


def write(df: DataFrame, key: str, columns: list[str], count: int, path: str) -> DataFrame:
    """Write whole rows as Parquet, a folder ``shard=N`` for each shard; returns what the folders hold.

    Every file is sorted by the place on the curve. An existing folder is an error.
    """
    placed = shards(df, key, columns, count)
    ordered = placed.sortWithinPartitions("shard", "slot")
    ordered.write.partitionBy("shard").option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(placed.schema).parquet(path)


ship_with_tasks(__name__)
