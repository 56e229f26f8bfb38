"""Convert XML to Avro partitioned by delivery date, so that a single day can be reprocessed."""

from __future__ import annotations

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField

from quayside import storage
from quayside.functions.values import utc_date
from quayside.layouts import PERSON_XML, XML_RECORD_NAME, AvroLayout, XmlLayout
from quayside.operators.compression import Compression
from quayside.operators.schemas import conform_to_schema
from quayside.operators.xml import explode_records
from quayside.sinks.avro import write_avro
from quayside.sinks.quarantine import screened
from quayside.sources.files import Source, find_files
from quayside.sources.records import read_parsed, read_records
from quayside.sources.shards import read_avro

DELIVERY_DATE = StructField("delivery_date", DateType())


def xml_to_avro_by_day(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    layout: XmlLayout = PERSON_XML,
    record_name: str = XML_RECORD_NAME,
    compression: Compression = "auto",
    strict: bool = False,
) -> DataFrame:
    """Convert XML records to Avro, partitioned by the UTC date of each file's `modified_at`.

    Records from files without a timestamp go to a separate null partition.
    """
    avro_layout = AvroLayout(layout.schema, record_name)
    parsed = read_parsed(spark, source, layout, compression, carrying=["modified_at"])
    with_date = parsed.withColumn(
        DELIVERY_DATE.name, utc_date(F.col("modified_at"))
    ).drop("modified_at")
    with screened(explode_records(with_date, layout), output, strict=strict) as records:
        # Rebalance to write a few large files per day while still splitting skewed partitions.
        rebalanced = conform_to_schema(records, layout.schema, DELIVERY_DATE.name).hint(
            "rebalance", DELIVERY_DATE.name
        )
        write_avro(rebalanced, output, avro_layout, DELIVERY_DATE.name)
    return read_avro(spark, output, layout=avro_layout, subfolders=DELIVERY_DATE)


def list_delivery_dates(spark: SparkSession, output: str) -> list[date]:
    """Return the partition dates in `output`, in ascending order."""
    partition_names = storage.Store(spark, output).names(
        output, f"{DELIVERY_DATE.name}=[0-9]*"
    )
    return [date.fromisoformat(name.partition("=")[2]) for name in partition_names]


def rerun_day(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    day: date,
    layout: XmlLayout = PERSON_XML,
    record_name: str = XML_RECORD_NAME,
    compression: Compression = "auto",
    strict: bool = False,
) -> DataFrame:
    """Reprocess one day's files and replace only that day's partition.

    The new partition is fully staged before it is swapped in. The old one is backed up under
    `<output>/_replaced`, so a rerun can be rolled back. The swap is not atomic: if it is
    interrupted, the partition is missing until the job is run again.
    """
    avro_layout = AvroLayout(layout.schema, record_name)
    day_start = datetime.combine(day, time(), UTC)
    modified_at = F.col("modified_at")
    day_filter = (modified_at >= day_start) & (
        modified_at < day_start + timedelta(days=1)
    )
    parsed = read_records(
        spark, find_files(spark, source).filter(day_filter), layout, compression
    )

    store = storage.Store(spark, output)
    partition_name = f"{DELIVERY_DATE.name}={day.isoformat()}"
    target_path = storage.join(output, partition_name)
    with store.staging_folder(beside=target_path) as staging_path:
        with screened(parsed, output, strict=strict, replacing=True) as records:
            write_avro(records, staging_path, avro_layout)
        if store.exists(target_path):
            store.move(
                target_path,
                storage.join(
                    output, "_replaced", storage.unique_name(), partition_name
                ),
            )
        store.move(staging_path, target_path)
    return read_avro(spark, output, layout=avro_layout, subfolders=DELIVERY_DATE)
