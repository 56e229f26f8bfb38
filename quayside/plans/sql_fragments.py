"""DuckDB SQL fragments shared by the reference queries."""


def parse_lines_sql(lines: str) -> str:
    """Build a subquery that adds `name`, `age_text` and a strictly parsed `age` to `lines`."""
    return f"""(
        SELECT *,
               split_part(line_text, ';', 1) AS name,
               split_part(line_text, ';', 2) AS age_text,
               regexp_full_match(age_text, '[+-]?[0-9]+') AS is_integer,
               CASE WHEN is_integer THEN TRY_CAST(age_text AS INTEGER) END AS age
        FROM {lines}
    )"""


def split_lines_sql(documents: str) -> str:
    """Build a subquery that splits `raw_text` into one row per non-empty `line_text`."""
    return rf"""(
        SELECT * EXCLUDE (raw_text),
               unnest(regexp_extract_all(
                   regexp_replace(raw_text, '^\x{{FEFF}}', ''), '[^\r\n]+')) AS line_text
        FROM {documents}
    )"""


FIRST_EVENTS = """(
    SELECT * FROM inbox_files
    QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY arrival_id) = 1
)"""
