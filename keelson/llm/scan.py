"""Running counts and sums along sorted rows, for keys of any number of rows.

Rows are range-sorted over all partitions, so one key may span several.  Each
partition reports what its last key has summed up; the next one starts from there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from keelson.session import checkpoint_root, ship_package


def in_order(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` sorted over all partitions and kept so; ``order`` names the key first.  Rows that tie lie in any order."""
    checkpoint_root(rows.sparkSession)
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartitionByRange(parts, *order).sortWithinPartitions(*order).checkpoint()


def _summed(key: np.ndarray, value: np.ndarray, last: int | None, carried: int) -> np.ndarray:
    """Sums so far within each key, 64-bit with wrap-around; ``carried`` is what ``last`` had summed up before."""
    total = np.cumsum(value)
    starts = np.flatnonzero(np.diff(key, prepend=key[0] - 1))
    base = np.repeat(total[starts] - value[starts], np.diff([*starts, len(key)]))
    total -= base
    if key[0] == last:
        total[: starts[1] if len(starts) > 1 else None] += np.int64(carried)
    return total


def running_sums(rows: DataFrame, key: str, columns: dict[str, str], before: str = "") -> DataFrame:
    """Adds running sums within ``key`` to rows of :func:`in_order`; order and partitions stay.

    ``columns`` maps each new column to the long column that it sums up, without
    nulls.  With ``before``, a column of that prefix and the new column's name holds
    the sum without the row's own value.  Sums wrap around at 64 bits.  ``key`` is a long column without nulls.
    """
    ship_package(rows.sparkSession)
    narrow = rows.select(key, *dict.fromkeys(columns.values()))

    def batches(source: Iterator[pa.RecordBatch], state: list) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
        for batch in source:
            if batch.num_rows:
                ids = batch.column(key).to_numpy()
                found = [_summed(ids, batch.column(c).to_numpy(), state[0], s) for c, s in zip(columns.values(), state[1])]
                state[:] = int(ids[-1]), [int(x[-1]) for x in found], state[2] and ids[0] == ids[-1] == (state[0] if state[0] is not None else ids[0])
                yield batch, found

    def report(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = [None, [0] * len(columns), True]
        for _ in batches(source, state):
            pass
        if state[0] is not None:
            row = {"part": [TaskContext.get().partitionId()], "last": [state[0]], "sums": [state[1]], "alone": [bool(state[2])]}
            yield pa.RecordBatch.from_pydict(row, pa.schema([("part", pa.int32()), ("last", pa.int64()), ("sums", pa.list_(pa.int64())), ("alone", pa.bool_())]))

    carry, last, sums = {}, None, np.zeros(len(columns), dtype=np.int64)
    ends = narrow.mapInArrow(report, "part int, last long, sums array<long>, alone boolean").collect()
    for end in sorted(ends, key=lambda x: x.part):  # one row for each partition
        carry[end.part] = last, sums.tolist()
        own = np.array(end.sums, dtype=np.int64)
        last, sums = end.last, own + sums if end.alone and end.last == last else own

    def add(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, sums = carry.get(TaskContext.get().partitionId(), (None, [0] * len(columns)))
        for batch, found in batches(source, [last, sums, True]):
            if before:
                found += [x - batch.column(c).to_numpy() for x, c in zip(found, columns.values())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, found)], [*batch.schema.names, *names])

    names = [*columns, *(before + c for c in columns if before)]
    schema = T.StructType([*rows.schema.fields, *(T.StructField(c, T.LongType()) for c in names)])
    return rows.mapInArrow(add, schema)
