"""Data quality audits for XML files, including what a layout drops or defaults on read."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, StructField

from quayside.functions.text import format_line, split_lines
from quayside.functions.values import xml_cast, xml_value
from quayside.layouts import DelimitedLayout, XmlLayout
from quayside.operators import xml
from quayside.operators.counting import count_values
from quayside.operators.delimited import parse_lines
from quayside.operators.rejects import accepted


def check_files(documents: DataFrame, layout: XmlLayout) -> DataFrame:
    """Return each file's `status` (`ok` or its error) and, for valid files, `n_records`."""
    parsed = xml.parse_documents(documents, layout.only(layout.schema.names[0]))
    n_records = F.when(F.col("problem").isNull(), F.size("records")).cast("long")
    status_cols = {"status": F.coalesce("problem", F.lit("ok")), "n_records": n_records}
    return parsed.withColumns(status_cols).drop("problem", "records")


def _field_aggregates(field: StructField) -> dict[str, Column]:
    value = xml_value(F.col("record")[field.name], field.dataType)
    if isinstance(field.dataType, NumericType):
        return {f"{field.name}_sum": F.sum(value)}
    aggs = {f"{field.name}_count": F.count(value)}
    if isinstance(field.dataType, StringType):
        aggs[f"{field.name}_chars"] = F.sum(F.length(value))
    return aggs


def _explode_records_outer(parsed: DataFrame, *keys: str) -> DataFrame:
    """Explode `records`, keeping rows that have none. `opens_file` flags one row per file."""
    is_continued = (
        F.col(xml.CONTINUED) if xml.CONTINUED in parsed.columns else F.lit(False)
    )
    exploded = parsed.select("*", F.posexplode_outer("records").alias("nth", "record"))
    is_first_row = ~is_continued & (F.coalesce("nth", F.lit(0)) == 0)
    return exploded.select(
        *keys, "problem", "nth", "record", is_first_row.alias("opens_file")
    )


def compute_control_totals(
    parsed: DataFrame, layout: XmlLayout, *keys: str
) -> DataFrame:
    """Compute control totals over parsed files to verify that every field was read.

    Returns `n_files`, `n_unsound` and `n_records`, plus `<field>_sum` for numeric fields and
    `<field>_count` for all others. String fields also get `<field>_chars`.
    """
    aggs = {
        "n_files": F.count_if("opens_file"),
        "n_unsound": F.count("problem"),
        "n_records": F.count("nth"),
    }
    for field in layout.schema:
        aggs |= _field_aggregates(field)
    agg_cols = (F.coalesce(agg, F.lit(0)).alias(name) for name, agg in aggs.items())
    return _explode_records_outer(parsed, *keys).groupBy(*keys).agg(*agg_cols)


def totals_by_field(parsed: DataFrame, layout: XmlLayout, key: str) -> DataFrame:
    """Compute `n_records` and each numeric field's `<field>_sum`, per `key` and overall.

    Each value of `key`, including null, gets a subtotal row whose `kind` is that field's name.
    There is always one row with `kind` set to `total`, and only it has `n_files` and `n_unsound`.
    """
    aggs = {"n_records": F.count("nth")}
    for field in layout.schema:
        if isinstance(field.dataType, NumericType):
            aggs |= _field_aggregates(field)
    file_aggs = {"n_files": F.count_if("opens_file"), "n_unsound": F.count("problem")}
    value = xml_value(F.col("record")[key], layout.schema[key].dataType)
    grouped = _explode_records_outer(parsed).groupBy(
        F.isnotnull("nth").alias("is_record"), value.alias(key)
    )
    subtotals = grouped.agg(
        *(agg.alias(name) for name, agg in (aggs | file_aggs).items())
    )

    dummy_row = parsed.sparkSession.range(1, numPartitions=1).select(
        F.lit(False).alias("is_record")
    )
    kinds = F.when(F.col("is_record"), F.lit([key, "total"])).otherwise(
        F.lit(["total"])
    )
    rows = subtotals.unionByName(dummy_row, allowMissingColumns=True)
    rows = rows.withColumn("kind", F.explode(kinds))
    is_total = F.col("kind") == "total"
    return rows.groupBy("kind", F.when(~is_total, F.col(key)).alias(key)).agg(
        *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in aggs),
        *(
            F.when(is_total, F.coalesce(F.sum(name), F.lit(0))).alias(name)
            for name in file_aggs
        ),
    )


def _default_value_conditions(field: StructField) -> dict[str, Column]:
    text = F.col("record")[field.name]
    if isinstance(field.dataType, StringType):
        return {"absent": text.isNull(), "empty": text == ""}
    value = xml_cast(text, field.dataType)
    conditions = {"absent": text.isNull(), "invalid": text.isNotNull() & value.isNull()}
    if isinstance(field.dataType, NumericType):
        conditions["zero"] = value == 0
    return conditions


def audit_defaults(documents: DataFrame, layout: XmlLayout, *keys: str) -> DataFrame:
    """Count records and each field's absent, empty, invalid and zero values, grouped by `keys`.

    This distinguishes explicit zeros in the source from defaults for missing or invalid values.
    """
    records = xml.parse_documents(documents, layout).select(
        *keys, F.explode("records").alias("record")
    )
    counts = [
        F.count_if(condition).alias(f"n_{field.name}_{category}")
        for field in layout.schema
        for category, condition in _default_value_conditions(field).items()
    ]
    return records.groupBy(*keys).agg(F.count("*").alias("n_records"), *counts)


def find_unmapped_fields(documents: DataFrame, layout: XmlLayout) -> DataFrame:
    """Count the child elements and attributes of records that the layout does not map."""
    unmapped_by_kind = F.create_map(
        F.lit("element"),
        F.array_except("elements", F.lit(layout.schema.names)),
        F.lit("attribute"),
        F.col("attributes"),
    )
    return (
        xml.parse_markup(documents, layout)
        .select("file_path", F.inline("records"))
        .select("file_path", F.explode(unmapped_by_kind).alias("kind", "names"))
        .select("file_path", "kind", F.explode("names").alias("field_name"))
        .groupBy("kind", "field_name")
        .agg(
            F.count("*").alias("n_records"),
            F.count_distinct("file_path").alias("n_files"),
        )
    )


def audit_text_round_trip(records: DataFrame, layout: DelimitedLayout) -> DataFrame:
    """Find values whose count changes after a round trip through unquoted delimited text.

    Returns `n_direct` and `n_via_text` for each. Nulls, separators and line breaks cause mismatches.
    """
    fields = layout.schema.names
    direct = count_values(records, *fields, name="n_direct")
    serialized = split_lines(
        format_line(layout.separator, *fields), at_file_start=False
    )
    lines = direct.select(
        F.col("n_direct").alias("n_via_text"), F.explode(serialized).alias("line_text")
    )
    counts = direct.unionByName(
        accepted(parse_lines(lines, layout)), allowMissingColumns=True
    )
    sums = [
        F.coalesce(F.sum(name), F.lit(0)).alias(name)
        for name in ("n_direct", "n_via_text")
    ]
    return (
        counts.groupBy(*fields)
        .agg(*sums)
        .filter(F.col("n_direct") != F.col("n_via_text"))
    )
