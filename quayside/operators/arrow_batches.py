"""Two flat-map operators for per-file Python work on executors, such as decompression or parsing."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

_FLUSH_BYTES = 4 * 1024 * 1024
# Estimated memory overhead per row or list element.
_ITEM_BYTES = 64


def _estimate_bytes(values: Sequence) -> int:
    item_sizes = {bytes: 1, list: _ITEM_BYTES}
    return sum(
        (len(v) * item_sizes[type(v)] for v in values if type(v) in item_sizes),
        _ITEM_BYTES,
    )


def flat_map_rows(
    df: DataFrame,
    func: Callable[..., Iterable[tuple]],
    *,
    given: Sequence[str],
    adding: StructType,
    dropping: Sequence[str] = (),
) -> DataFrame:
    """Call `func` with the `given` columns of each row, and emit one row per tuple it yields.

    The tuples populate the columns in `adding`. Input columns not in `dropping` pass through in
    Arrow. Results are flushed every few megabytes, so task memory depends on the largest row rather
    than the row count.
    """
    passthrough_schema = df.drop(*dropping).schema
    added_schema = to_arrow_schema(adding)

    def build_batch(
        passthrough: pa.RecordBatch, results: list[tuple]
    ) -> pa.RecordBatch:
        row_indices, *columns = zip(*results)
        batch = passthrough.take(pa.array(row_indices))
        arrays = [
            pa.array(values, field.type) for values, field in zip(columns, added_schema)
        ]
        return pa.record_batch(
            [*batch.columns, *arrays],
            names=[*passthrough_schema.names, *added_schema.names],
        )

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passthrough = batch.select(passthrough_schema.names)
            results = []
            n_bytes = 0
            for row_index, args in enumerate(
                zip(*(batch[name].to_pylist() for name in given))
            ):
                n_bytes += _estimate_bytes(args)
                for result in func(*args):
                    results.append((row_index, *result))
                    n_bytes += _estimate_bytes(result)
                    if n_bytes >= _FLUSH_BYTES:
                        yield build_batch(passthrough, results)
                        results, n_bytes = [], 0
            if results:
                yield build_batch(passthrough, results)

    return df.mapInArrow(process_batches, StructType([*passthrough_schema, *adding]))


def flat_map_sorted_groups(
    df: DataFrame,
    func: Callable[[Iterator[tuple]], Iterable[tuple]],
    *,
    key: str,
    order: Sequence[str],
    given: Sequence[str],
    adding: StructType,
) -> DataFrame:
    """Call `func` per `key` group with an iterator over its `given` columns, sorted by `order`.

    Emits the key and the columns in `adding` for each tuple yielded. Groups are streamed rather
    than loaded into memory.
    """
    schema = StructType([df.schema[key], *adding])
    row_type = pa.struct(to_arrow_schema(schema))

    def process_groups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch_columns = (
            (batch[name].to_pylist() for name in (key, *given)) for batch in batches
        )
        results, n_bytes = [], 0
        for key_value, group in groupby(
            (row for columns in batch_columns for row in zip(*columns)), itemgetter(0)
        ):
            for result in func(row[1:] for row in group):
                results.append((key_value, *result))
                n_bytes += _estimate_bytes(result)
                if n_bytes >= _FLUSH_BYTES:
                    yield pa.RecordBatch.from_struct_array(pa.array(results, row_type))
                    results, n_bytes = [], 0
        yield pa.RecordBatch.from_struct_array(pa.array(results, row_type))

    return (
        df.repartition(key)
        .sortWithinPartitions(key, *order)
        .mapInArrow(process_groups, schema)
    )
