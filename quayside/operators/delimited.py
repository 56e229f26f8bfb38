"""Parse delimited text lines into typed rows.

Spark's CSV reader is unsuitable here: it converts empty fields to null, drops lines containing
only spaces and accepts numbers that downstream consumers reject.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    IntegerType,
    IntegralType,
    LongType,
    StringType,
    StructField,
)

from quayside.functions.text import quote_regex, split_lines
from quayside.functions.values import is_integer
from quayside.layouts import PERSON_LINES, DelimitedLayout
from quayside.operators.partitioning import BROADCAST_BYTES, fits_broadcast
from quayside.operators.rejects import UNREADABLE
from quayside.operators.text import drop_empty_lines

EMPTY = "empty"

_LINE_RANGE_BITS = 16


def _split_fields(line: Column, layout: DelimitedLayout) -> Column:
    """Split a line into raw fields. A field with invalid quoting is returned as a lone quote."""
    separator = quote_regex(layout.separator)
    simple_split = F.split(line, separator, len(layout.schema) + 1)
    if not layout.quoted:
        return simple_split
    quoted_regex = f'"(?:[^"]++|"")*+"(?={separator})'
    unquoted_regex = f".*?(?={separator})"
    field_regex = rf'(?s)\G({quoted_regex}|"|{unquoted_regex})(?:{separator})?'
    quote_aware_split = F.regexp_extract_all(
        F.concat(line, F.lit(layout.separator)), F.lit(field_regex), 1
    )
    return F.when(line.contains('"'), quote_aware_split).otherwise(simple_split)


def _unquote_field(raw_field: Column, layout: DelimitedLayout) -> Column:
    if not layout.quoted:
        return raw_field
    inner = raw_field.substr(F.lit(2), F.length(raw_field) - 2)
    unquoted = F.replace(inner, F.lit('""'), F.lit('"'))
    return F.when(raw_field.startswith('"'), unquoted).otherwise(raw_field)


def _field_error_conditions(
    raw_field: Column, field: StructField, layout: DelimitedLayout
) -> dict[str, Column]:
    """Map each error code for a field to its condition, in validation order."""
    text = _unquote_field(raw_field, layout)
    conditions = {"bad_quoting": raw_field == '"'} if layout.quoted else {}
    if isinstance(field.dataType, StringType):
        return conditions | {f"no_{field.name}": raw_field.isNull()}
    conditions[f"no_{field.name}"] = raw_field.isNull() | (text == "")
    cast_failed = text.try_cast(field.dataType).isNull()
    if isinstance(field.dataType, IntegralType):
        return conditions | {
            "not_integer": ~is_integer(text),
            "out_of_range": cast_failed,
        }
    return conditions | {f"not_{field.dataType.typeName()}": cast_failed}


def _line_error_conditions(
    fields: Column, layout: DelimitedLayout
) -> list[tuple[str, Column]]:
    return [
        check
        for position, field in enumerate(layout.schema)
        for check in _field_error_conditions(
            F.get(fields, position), field, layout
        ).items()
    ]


def _first_line_error(fields: Column, layout: DelimitedLayout) -> Column:
    return F.coalesce(
        *(
            F.when(condition, name)
            for name, condition in _line_error_conditions(fields, layout)
        )
    )


def _classify(lines: DataFrame, layout: DelimitedLayout) -> DataFrame:
    """Add each line's raw fields as `_fields` and its first validation error as `problem`."""
    line = F.col("line_text")
    first_error = _first_line_error(F.col("_fields"), layout)
    problem = (
        F.when(line.isNull(), UNREADABLE).when(line == "", EMPTY).otherwise(first_error)
    )
    # Wrapping `problem` in explode() stops the optimizer from inlining it into downstream filters,
    # where every predicate would split the line again.
    split_df = lines.withColumn("_fields", _split_fields(line, layout))
    return split_df.withColumn("problem", F.explode(F.array(problem)))


def parse_lines(lines: DataFrame, layout: DelimitedLayout = PERSON_LINES) -> DataFrame:
    """Parse non-empty lines into typed columns. Fields beyond the schema are ignored.

    An invalid line retains its string fields and its raw text in `rejected_text`. `problem` holds
    its first error: `no_<field>`, `not_integer`, `out_of_range`, `not_<type>` or `bad_quoting`.
    """
    is_valid = F.col("problem").isNull()
    columns = {"rejected_text": F.when(~is_valid, F.col("line_text"))}
    for position, field in enumerate(layout.schema):
        text = _unquote_field(F.get("_fields", position), layout)
        is_string = isinstance(field.dataType, StringType)
        columns[field.name] = (
            text if is_string else F.when(is_valid, text.try_cast(field.dataType))
        )
    classified = _classify(drop_empty_lines(lines), layout)
    return classified.withColumns(columns).drop("_fields", "line_text")


def prefilter_suspect_lines(
    lines: DataFrame, layout: DelimitedLayout = PERSON_LINES
) -> DataFrame:
    """Filter out lines that a single regex proves valid. All invalid lines are retained."""
    if layout.quoted or len(layout.separator) > 1 or layout.separator.isalnum():
        return lines
    separator = f"\\x{{{ord(layout.separator):x}}}"
    valid_regex_by_type = {
        StringType(): f"[^{separator}]*+",
        IntegerType(): r"\d{1,9}",
        LongType(): r"\d{1,18}",
    }
    field_regexes = [
        valid_regex_by_type.get(field.dataType, "(?!)") for field in layout.schema
    ]
    is_valid = F.col("line_text").rlike(
        rf"\A{separator.join(field_regexes)}(?:{separator}|\z)"
    )
    return lines.filter(~is_valid.eqNullSafe(True))


def flag_bad_lines(
    lines: DataFrame, layout: DelimitedLayout = PERSON_LINES
) -> DataFrame:
    """Add `is_bad`, which is true for lines that are neither valid nor empty."""
    is_bad = F.coalesce(F.col("problem") != EMPTY, F.lit(False))
    return _classify(lines, layout).select(*lines.columns, is_bad.alias("is_bad"))


def count_lines(
    documents: DataFrame, layout: DelimitedLayout = PERSON_LINES
) -> DataFrame:
    """Replace each document's `raw_text` with its valid and invalid line counts."""
    lines = F.array_remove(split_lines(F.coalesce("raw_text", F.lit(""))), "")
    fields_per_line = F.transform("_lines", lambda line: _split_fields(line, layout))
    valid_lines = F.filter(
        fields_per_line, lambda fields: _first_line_error(fields, layout).isNull()
    )
    return (
        documents.withColumn("_lines", lines)
        .withColumn("n_valid", F.size(valid_lines).cast("long"))
        .withColumn("n_bad", F.size("_lines") - F.col("n_valid"))
        .drop("raw_text", "_lines")
    )


def validate_files(
    lines: DataFrame, layout: DelimitedLayout = PERSON_LINES
) -> DataFrame:
    """Validate numbered lines and return one row per file with its valid line count, `n_valid`.

    A file with any invalid line is rejected, reporting the `line_no`, `problem` and
    `rejected_text` of the first such line.
    """
    problem = F.col("problem")
    error_details = F.struct(
        "line_no", problem, F.col("line_text").alias("rejected_text")
    )
    return (
        _classify(lines, layout)
        .groupBy("file_path")
        .agg(
            F.count_if(problem.isNull()).alias("n_valid"),
            F.min(F.when(problem != EMPTY, error_details)).alias("first_bad"),
        )
        .select("file_path", "n_valid", "first_bad.*")
    )


def exclude_files(
    lines: DataFrame, paths: DataFrame, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Anti-join numbered lines against `paths` to exclude those files.

    If `paths` is too large to broadcast, join on path and line number range so that even the
    largest file is spread across tasks.
    """
    if fits_broadcast(paths, broadcast_bytes):
        return lines.join(F.broadcast(paths), "file_path", "left_anti")
    bucketed = lines.withColumn("_range", F.shiftright("line_no", _LINE_RANGE_BITS))
    join_keys = ["file_path", "_range"]
    excluded_ranges = (
        bucketed.select(*join_keys).distinct().join(paths.hint("merge"), "file_path")
    )
    return bucketed.join(excluded_ranges.hint("merge"), join_keys, "left_anti").drop(
        "_range"
    )


def build_reject_report(
    lines: DataFrame, layout: DelimitedLayout = PERSON_LINES
) -> DataFrame:
    """Count valid lines, rejected lines by reason, and files with errors for each `folder`."""
    problem = F.col("problem")
    problems = [EMPTY, *dict(_line_error_conditions(F.col("_fields"), layout))]
    if isinstance(layout.schema[0].dataType, StringType):
        # Every line has a first field, so a leading string field is never missing.
        problems.remove(f"no_{layout.schema[0].name}")

    def count_lines_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    bad_file = F.when(problem != EMPTY, F.col("file_path")).alias("bad_file")
    return (
        _classify(lines, layout)
        .groupBy("folder", "problem", bad_file)
        .count()
        .groupBy("folder")
        .agg(
            count_lines_where(~problem.eqNullSafe(UNREADABLE)).alias("n_lines"),
            *(
                count_lines_where(problem == name).alias(f"n_{name}")
                for name in problems
            ),
            count_lines_where(problem.isNull()).alias("n_valid"),
            F.count_distinct("bad_file").alias("n_bad_files"),
        )
    )
