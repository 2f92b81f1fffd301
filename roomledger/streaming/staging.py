"""Replaying a table as a stream: its rows in parts that follow each other in an event column.

A stream that has read one part before the next is written sees the rows in that column's
order, one micro-batch a part. Within a part the order is open, so all tasks can write it.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def ordered_parts(df: DataFrame, order_column: str, parts: int) -> Iterator[DataFrame]:
    """The rows of ``df`` in up to ``parts`` successive ranges of ``order_column``.

    Bounds are approximate quantiles of the column (a handful of values brought to
    the driver); a value never spans two parts. Rows whose ordering value is NULL are in the last.
    """
    col = F.col(order_column)
    probs = [i / parts for i in range(1, parts)]
    cuts = df.select(F.percentile_approx(col, probs, 10_000).alias("q")).first()["q"] or []
    edges = [None, *sorted(set(cuts)), None]
    for lo, hi in zip(edges[:-1], edges[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (col >= F.lit(lo))
        yield df.where(cond & (col < F.lit(hi)) if hi is not None else col.isNull() | cond)
