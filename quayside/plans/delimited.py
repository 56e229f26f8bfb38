"""Queries over `csv_lines`, the numbered lines of `name;age` files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from quayside import storage
from quayside.functions.values import strict_cast
from quayside.jobs import delimited as jobs
from quayside.layouts import QUOTED_PERSON_LINES
from quayside.operators import text
from quayside.operators.age_profile import age_profile
from quayside.operators.counting import count_values, estimate_distinct
from quayside.operators.delimited import parse_lines, build_reject_report
from quayside.operators.rejects import accepted
from quayside.plans.sql_fragments import parse_lines_sql
from quayside.sinks.text import as_lines, write_lines, write_lines_with_prefix
from quayside.sources.files import read_lines
from quayside.sources.shards import read_text_shards
from quayside.sources.tables import read_table
from quayside.workspace import new_work_folder

_PARSED = parse_lines_sql("csv_lines")


def _lines(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "csv_lines")


VALID_PERSONS_SQL = f"SELECT name, age FROM {_PARSED} WHERE age IS NOT NULL"


def csv_to_avro(spark: SparkSession, tables: str) -> DataFrame:
    """Convert valid lines to Avro, quarantine invalid ones, and read the records back."""
    return jobs.csv_to_avro(
        spark, _lines(spark, tables), new_work_folder(spark, "persons")
    )


QUOTED_PERSONS_SQL = """
    WITH written AS (
        SELECT regexp_extract(
            line_text,
            '^("(?:[^"]|"")*"|[^";][^;]*|);("[+-]?[0-9]+"|[+-]?[0-9]+)(?:;|$)',
            ['name', 'age']) AS field
        FROM csv_lines
    )
    SELECT CASE WHEN starts_with(field.name, '"') THEN replace(field.name[2:-2], '""', '"')
                ELSE field.name END AS name,
           TRY_CAST(trim(field.age, '"') AS INTEGER) AS age
    FROM written
    WHERE age IS NOT NULL
"""


def quoted_csv_to_avro(spark: SparkSession, tables: str) -> DataFrame:
    """Like `csv_to_avro`, but supports quoted fields, so a name may contain the separator."""
    output = new_work_folder(spark, "persons")
    return jobs.csv_to_avro(
        spark, _lines(spark, tables), output, layout=QUOTED_PERSON_LINES
    )


FILE_VERDICTS_SQL = f"""
    WITH checked AS (SELECT *, line_text <> '' AND age IS NULL AS is_bad FROM {_PARSED})
    SELECT file_path,
           NOT bool_or(is_bad) AS accepted,
           CASE WHEN accepted THEN count(age) ELSE 0 END AS n_written,
           min(line_no) FILTER (is_bad) AS bad_line_no,
           arg_min(line_text, line_no) FILTER (is_bad) AS bad_line_text
    FROM checked
    GROUP BY file_path
"""


def csv_to_avro_strict(spark: SparkSession, tables: str) -> DataFrame:
    """Convert only fully valid files, and report the first invalid line of each rejected file."""
    return jobs.clean_files_to_avro(
        spark, _lines(spark, tables), new_work_folder(spark, "persons")
    )


PARSED_LINES_SQL = f"""
    SELECT file_path, line_no, name, age,
           CASE WHEN age_text = '' THEN 'no_age'
                WHEN NOT is_integer THEN 'not_integer'
                WHEN age IS NULL THEN 'out_of_range' END AS problem
    FROM {_PARSED}
    WHERE line_text <> ''
"""


def parse_delimited(spark: SparkSession, tables: str) -> DataFrame:
    """Parse every non-empty line, recording errors in `problem` instead of failing."""
    parsed = parse_lines(_lines(spark, tables))
    return parsed.select("file_path", "line_no", "name", "age", "problem")


REJECT_REPORT_SQL = f"""
    SELECT folder,
           count(*) AS n_lines,
           count(*) FILTER (line_text = '') AS n_empty,
           count(*) FILTER (line_text <> '' AND age_text = '') AS n_no_age,
           count(*) FILTER (age_text <> '' AND NOT is_integer) AS n_not_integer,
           count(*) FILTER (is_integer AND age IS NULL) AS n_out_of_range,
           count(age) AS n_valid,
           count(DISTINCT file_path) FILTER (line_text <> '' AND age IS NULL) AS n_bad_files
    FROM {_PARSED}
    GROUP BY folder
"""


def csv_reject_report(spark: SparkSession, tables: str) -> DataFrame:
    """For each source folder, count the valid lines and the rejected lines by reason."""
    return build_reject_report(_lines(spark, tables))


LINE_COUNTS_SQL = (
    "SELECT line_text, count(*) AS n_lines FROM csv_lines GROUP BY line_text"
)


def count_per_element(spark: SparkSession, tables: str) -> DataFrame:
    """Count the occurrences of each distinct line across all files."""
    return count_values(_lines(spark, tables), "line_text", name="n_lines")


AGE_PROFILE_SQL = f"""
    SELECT name,
           count(*) AS n_persons,
           min(age) AS min_age,
           list(age ORDER BY age)[(count(*) + 1) // 2] AS median_age,
           max(age) AS max_age,
           CAST(sum(age) AS DOUBLE) / count(*) AS mean_age
    FROM ({VALID_PERSONS_SQL})
    GROUP BY name
"""


def name_age_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Convert the lines to Avro, then compute age statistics per name from the output."""
    return age_profile(csv_to_avro(spark, tables))


def approx_distinct_names(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate distinct name counts per folder and overall, to help size an exact count job."""
    persons = accepted(parse_lines(_lines(spark, tables)))
    return estimate_distinct(persons, "folder", "name").toDF(
        "folder", "n_persons", "approx_names"
    )


NON_EMPTY_LINES_SQL = (
    "SELECT file_path, line_no, line_text FROM csv_lines WHERE line_text <> ''"
)


def drop_empty_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Drop zero-length lines, leaving the lines that a conversion would parse."""
    return text.drop_empty_lines(_lines(spark, tables)).select(
        "file_path", "line_no", "line_text"
    )


AGE_SPELLINGS_SQL = f"""
    SELECT age_text, age, count(*) AS n_lines FROM {_PARSED} WHERE age_text <> '' GROUP BY ALL
"""


def age_spellings(spark: SparkSession, tables: str) -> DataFrame:
    """Count each distinct raw age string and include its parsed integer value, if valid."""
    raw_ages = _lines(spark, tables).select(
        F.get(F.split("line_text", ";", 3), 1).alias("age_text")
    )
    age_counts = count_values(
        raw_ages.filter(F.col("age_text") != ""), "age_text", name="n_lines"
    )
    age = strict_cast(F.col("age_text"), IntegerType())
    return age_counts.select("age_text", age.alias("age"), "n_lines")


NAME_COUNT_LINES_SQL = f"""
    SELECT name || ',' || count(*) AS line_text FROM ({VALID_PERSONS_SQL}) GROUP BY name
"""


def name_count_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Count valid lines by name and format the result as unquoted `name,count` lines."""
    counts = count_values(
        accepted(parse_lines(_lines(spark, tables))), "name", name="n_persons"
    )
    return as_lines(counts, ",", "name", "n_persons")


ALL_LINES_SQL = "SELECT line_text FROM csv_lines"


def export_to_folder(spark: SparkSession, tables: str) -> DataFrame:
    """Write all lines to a folder as text shards, and read them back."""
    output = new_work_folder(spark, "lines")
    write_lines(_lines(spark, tables), output)
    return read_text_shards(spark, output)


def export_with_prefix(spark: SparkSession, tables: str) -> DataFrame:
    """Write all lines as shards named `<prefix>-00000-of-0000N`, and read them back."""
    shards = write_lines_with_prefix(
        _lines(spark, tables), new_work_folder(spark, "lines")
    )
    return read_text_shards(spark, *shards)


def export_and_match_by_uri(spark: SparkSession, tables: str) -> DataFrame:
    """Write all lines to a storage URI, then read the shards back using a glob on that URI."""
    folder = new_work_folder(spark, "lines")
    uri = storage.Store(spark, folder).uri(folder)
    write_lines(_lines(spark, tables), uri)
    return read_lines(spark, storage.join(uri, "part-*")).select("line_text")
