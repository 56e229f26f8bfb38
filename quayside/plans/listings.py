"""Queries over the storage listing `stored_objects` and the glob patterns in `file_patterns`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.operators import listings
from quayside.operators.partitioning import repartition_if_needed
from quayside.sources.tables import read_table

_MATCH_CONDITION = r"""
    regexp_full_match(file_path, '(?s)' || replace(replace(replace(
        regexp_escape(file_pattern), '\*\*', '.*'), '\*', '[^/]*'), '\?', '[^/]'))
"""


def _read_listing(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "stored_objects")


def _read_patterns(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "file_patterns")


MATCHED_FILES_SQL = f"""
    SELECT pattern_id, file_path, size_bytes
    FROM file_patterns JOIN stored_objects ON {_MATCH_CONDITION}
    WHERE NOT is_dir
"""


def file_match(spark: SparkSession, tables: str) -> DataFrame:
    """Expand each glob pattern into the files a job would read."""
    listing = repartition_if_needed(_read_listing(spark, tables), "file_path")
    return listings.match_files(_read_patterns(spark, tables), listing)


PATTERN_CHECK_SQL = f"""
    WITH totals AS (
        SELECT pattern_id,
               count(*) FILTER (NOT is_dir) AS n_files,
               count(*) FILTER (is_dir) AS n_dirs,
               CAST(coalesce(sum(size_bytes) FILTER (NOT is_dir), 0) AS BIGINT) AS total_bytes
        FROM file_patterns LEFT JOIN stored_objects ON {_MATCH_CONDITION}
        GROUP BY pattern_id
    )
    SELECT pattern_id,
           CASE WHEN n_files > 0 THEN 'ok'
                WHEN n_dirs > 0 THEN 'only_directories'
                ELSE 'no_match' END AS status,
           n_files, n_dirs, total_bytes
    FROM totals
"""


def file_match_check(spark: SparkSession, tables: str) -> DataFrame:
    """Report each pattern's input size and match status as a preflight check."""
    listing = repartition_if_needed(_read_listing(spark, tables), "file_path")
    return listings.check_patterns(_read_patterns(spark, tables), listing)


SIZE_ROLLUP_SQL = """
    WITH positions AS (
        SELECT file_path, size_bytes, unnest(generate_series(1, length(file_path))) AS i
        FROM stored_objects
        WHERE NOT is_dir
    )
    SELECT file_path[:i] AS path_prefix,
           count(*) AS n_files,
           count(*) - count(size_bytes) AS n_unknown,
           CAST(coalesce(sum(size_bytes), 0) AS BIGINT) AS total_bytes
    FROM positions
    WHERE file_path[i] = '/' AND file_path[i + 1] <> '/'
    GROUP BY path_prefix
"""


def folder_size_rollup(spark: SparkSession, tables: str) -> DataFrame:
    """Roll up file counts and bytes by folder, bucket and scheme, for job sizing."""
    return listings.roll_up_sizes(_read_listing(spark, tables))


def approx_file_size_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate size percentiles per file type, to see which inputs are too large to read whole."""
    return listings.compute_size_quantiles(_read_listing(spark, tables))
