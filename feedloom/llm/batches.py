"""Run a function over one column of a table inside tasks, a bounded batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

MAX_BATCH = 1 << 22
SENT_AT_ONCE = {"spark.sql.execution.arrow.maxRecordsPerBatch": "1000", "spark.sql.execution.arrow.maxBytesPerBatch": str(MAX_BATCH)}


def _slices(sizes: Sequence[int], limit: int) -> Iterator[tuple[int, int]]:
    """Runs of rows whose sizes sum to ``limit`` at most; a larger row is a run of its own."""
    start, total = 0, 0
    for i, size in enumerate(sizes):
        if total + size > limit and i > start:
            yield start, i
            start, total = i, 0
        total += size
    if start < len(sizes):
        yield start, len(sizes)


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Jobs that run inside send few rows at a time to Python.

    Executors hold every such batch outside the JVM's heap, once on each side. The session's own
    settings return afterwards.
    """
    before = {name: spark.conf.get(name) for name in SENT_AT_ONCE}
    try:
        for name, value in SENT_AT_ONCE.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


_kept: dict[str, object] = {}


def kept_by_worker(make: Callable[[str], object], text: str) -> object:
    """``make(text)``, which this Python worker keeps for later tasks that ask for it too.

    A task that asks for nothing frees it, as it takes memory beside the executor's heap.
    """
    if _kept.get("of") != (make, text):
        _kept.clear()
        _kept.update(of=(make, text), value=make(text))
    _kept["asked"] = True
    return _kept["value"]


def _begun(begin: Callable[[], Callable]) -> Callable:
    _kept.pop("asked", None)
    function = begin()
    if "asked" not in _kept:
        _kept.clear()
    return function


def add_columns(
    docs: DataFrame,
    column: str,
    fields: str,
    begin: Callable[[], Callable[[pa.Array], Sequence]],
    keep: Sequence[str] | None = None,
    at_once: int = MAX_BATCH,
) -> DataFrame:
    """``docs`` with the columns that a function computes from one column.

    ``begin`` runs once per task and returns a function from some rows' values to one array per
    field of ``fields``. It gets ``at_once`` bytes of text, or list elements, at a time; a longer
    value comes alone. ``keep`` names the input columns to return; by default all. A computed
    column replaces an input column of its name.
    """
    added = T.StructType.fromDDL(fields)
    names = {f.name.lower() for f in added}
    kept = [f for f in docs.schema if (keep is None or f.name in keep) and f.name.lower() not in names]
    source = docs.select(F.col(f"`{column}`").alias("__value"), *[F.col(f"`{f.name}`") for f in kept])
    schema = T.StructType([*kept, *added])
    types = [to_arrow_schema(T.StructType([f])).field(0).type for f in added]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = _begun(begin)
        for batch in batches:
            values, rest = batch.column(0), batch.select(range(1, batch.num_columns))
            size = pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
            for start, end in _slices(pc.fill_null(size(values), 0).to_pylist(), at_once):
                made = function(values.slice(start, end - start))
                new = [x if isinstance(x, pa.Array) else pa.array(x, t) for x, t in zip(made, types, strict=True)]
                yield pa.RecordBatch.from_arrays([*rest.slice(start, end - start).columns, *new], names=schema.names)

    return source.mapInArrow(run, schema)


def take_ragged(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The values of the given rows of a ragged array, one row after the other."""
    n = lengths[rows]
    return values[np.repeat(starts[rows] - np.cumsum(n) + n, n) + np.arange(n.sum())]


def offsets_of(lengths: Sequence[int]) -> np.ndarray:
    """Where each row of a ragged array starts, and at last where the array ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
