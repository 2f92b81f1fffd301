"""Running Python over a column of texts or lists in bounded blocks."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator
from types import ModuleType

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from roomledger.functions.tasks import ship_with_tasks

#: Characters or list items that one call handles (a longer row goes by itself).
BLOCK_SIZE = 2_000_000


def _kept() -> ModuleType:
    """The worker's ``objects`` by key, and the keys ``used`` since its present task began."""
    kept = sys.modules.setdefault("roomledger_kept_objects", ModuleType("roomledger_kept_objects"))
    if not hasattr(kept, "objects"):
        kept.objects, kept.used = {}, set()
    return kept


def kept_by_worker(key: str, make: Callable[[], object]):
    """The worker's object named ``key``, made on first use.

    Task code travels by value, so its own globals start afresh in every task; a module
    entry of the worker process does not. Only for what can be made again at any time: a task
    of :func:`map_column` that does not use the object has the worker drop it.
    """
    kept = _kept()
    kept.used.add(key)
    if key not in kept.objects:
        kept.objects[key] = make()
    return kept.objects[key]


def started(start: Callable[[], object]):
    """What ``start`` returns; the worker drops the objects of earlier tasks that ``start`` does not use."""
    kept = _kept()
    kept.used.clear()
    made = start()
    for key in kept.objects.keys() - kept.used:
        del kept.objects[key]
    return made


def blocks(sizes: Iterable[int], most: int) -> Iterator[tuple[int, int]]:
    """Start and length of runs of neighbouring rows, each with a total size of about ``most``."""
    start = total = end = 0
    for end, size in enumerate(sizes, 1):
        total += size or 0
        if total >= most:
            yield start, end - start
            start, total = end, 0
    if end > start:
        yield start, end - start


def map_column(
    df: DataFrame,
    column: str,
    fields: list[T.StructField],
    start: Callable[[], Callable[[pa.Array], dict[str, object]]],
    block: int = BLOCK_SIZE,
) -> DataFrame:
    """``df`` with ``fields`` added, computed from ``column`` alone, row by row.

    ``start`` runs once in each task and returns the function that turns a block of the
    column into the values of each field. A column that has a field's name is replaced.
    """
    made = {f.name for f in fields}
    schema = T.StructType([f for f in df.schema if f.name not in made] + fields)

    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = started(start)
        for batch in batches:
            given = batch[column]
            for k, n in blocks(sizes_of(given), block):
                part = batch.slice(k, n)
                kept = {name: part[name] for name in part.schema.names if name not in made}
                yield pa.RecordBatch.from_pydict(kept | compute(part[column]))
        pa.default_memory_pool().release_unused()  # the worker may wait long for its next task

    return df.mapInArrow(mapped, schema)


def sizes_of(values: pa.Array) -> list[int | None]:
    """Bytes of each text, or items of each list."""
    if pa.types.is_string(values.type) or pa.types.is_large_string(values.type):
        return pa.compute.binary_length(values).to_pylist()
    return pa.compute.list_value_length(values).to_pylist()


ship_with_tasks(__name__)
