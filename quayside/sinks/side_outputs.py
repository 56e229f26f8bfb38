"""Side outputs that write a small subset of a job's rows without a second pass over the data."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from contextlib import ExitStack, contextmanager

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from quayside import storage
from quayside.sources.listing import qualify_pattern
from quayside.sources.stores import ArrowStores
from quayside.workspace import cached

# A schema-only file that keeps the folder readable even if no task writes any rows.
SCHEMA_FILE = "schema.parquet"


@contextmanager
def _atomic_parquet_writer(
    stores: ArrowStores, address: str, schema: pa.Schema
) -> Iterator[pq.ParquetWriter]:
    """Yield a writer to a temp file that moves to `address` on success, replacing any file there."""
    filesystem, path = stores.resolve(address)
    temp_path = storage.join(path.rpartition("/")[0], f"_draft-{storage.unique_name()}")
    with pq.ParquetWriter(temp_path, schema, filesystem=filesystem) as writer:
        yield writer
    filesystem.move(temp_path, path)


@contextmanager
def with_side_outputs(
    rows: DataFrame, outputs: Mapping[str, Column]
) -> Iterator[DataFrame]:
    """Yield `rows` with side outputs attached. The caller must run one action over all rows.

    `outputs` maps new folders to struct columns. The action's own tasks write the non-null structs
    to those folders as Parquet. Files are named by partition ID, so retries are idempotent: a
    retried task overwrites its file instead of creating duplicates.

    If tasks cannot access a folder's store, the rows are cached and Spark writes the side outputs
    afterwards.
    """
    spark = rows.sparkSession
    stores = ArrowStores.of(rows.sparkSession)
    folders_by_column = {
        f"_side{i}": qualify_pattern(spark, folder) for i, folder in enumerate(outputs)
    }
    combined_df = rows.withColumns(dict(zip(folders_by_column, outputs.values())))
    if not all(map(stores.reaches, folders_by_column.values())):
        with cached(combined_df):
            yield combined_df.drop(*folders_by_column)
            for column, folder in folders_by_column.items():
                combined_df.where(F.isnotnull(column)).select(
                    f"{column}.*"
                ).write.parquet(folder)
        return

    def write_side_outputs(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        file_name = f"part-{TaskContext.get().partitionId():05d}.parquet"
        writers = {}
        with ExitStack() as stack:
            for batch in batches:
                for column, folder in folders_by_column.items():
                    side_batch = pa.RecordBatch.from_struct_array(
                        batch[column].drop_null()
                    )
                    if len(side_batch) and column not in writers:
                        writer_context = _atomic_parquet_writer(
                            stores, storage.join(folder, file_name), side_batch.schema
                        )
                        writers[column] = stack.enter_context(writer_context)
                    if len(side_batch):
                        writers[column].write_batch(side_batch)
                yield batch.drop_columns(list(folders_by_column))

    main_df = combined_df.mapInArrow(write_side_outputs, rows.schema)
    for column, folder in folders_by_column.items():
        storage.Store(spark, folder).make_folder(folder)
        filesystem, path = stores.resolve(storage.join(folder, SCHEMA_FILE))
        schema = to_arrow_schema(combined_df.schema[column].dataType)
        pq.write_table(schema.empty_table(), path, filesystem=filesystem)
    yield main_df
