"""Column expressions for file paths and glob patterns.

In a glob, `**` matches any sequence of characters, `*` any sequence without `/`, and `?` any single
character except `/`. All other characters match literally.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Glob-to-regex rewrite rules, applied in order. A wildcard with another one later in the pattern
# matches lazily inside an atomic group, which prevents catastrophic backtracking.
_GLOB_REWRITES = (
    (r"[\p{Punct}&&[^*?]]", r"\\$0"),
    (r"\?", "[^/]"),
    (r"(?<!\*)\*([^*]+)(?=\*)", "(?>[^/]{0,}?$1)"),
    (r"(?<!\*)\*(?!\*)", "[^/]{0,}"),
    (r"\*+([^*]+)(?=\*)", "(?>.{0,}?$1)"),
    (r"\*+", ".{0,}"),
)


def glob_to_regex(pattern: Column) -> Column:
    """Convert a glob pattern to an anchored regex that matches the full path."""
    for search, replacement in _GLOB_REWRITES:
        pattern = F.regexp_replace(pattern, search, replacement)
    return F.concat(F.lit(r"(?s)\A"), pattern, F.lit(r"\z"))


def matches_glob(path: Column, pattern: str) -> Column:
    return F.rlike(path, glob_to_regex(F.lit(pattern)))


def split_on_wildcards(pattern: Column) -> Column:
    """Split a glob pattern into the literal segments before, between and after its wildcards."""
    return F.split(pattern, r"[*?]+")


def file_name(path: Column) -> Column:
    return F.substring_index(path, "/", -1)


def file_suffix(path: Column) -> Column:
    """Return the extension after the last `.` in the file name, or an empty string if none."""
    name = file_name(path)
    return F.when(name.contains("."), F.substring_index(name, ".", -1)).otherwise("")


def parent_prefix(path: Column) -> Column:
    """Return the path up to and including its last `/`."""
    return F.left(path, F.length(path) - F.length(file_name(path)))


def parent_folder(path: Column) -> Column:
    """Return the path up to but excluding its last `/`."""
    return F.left(path, F.length(path) - F.length(file_name(path)) - 1)


def path_prefixes(path: Column) -> Column:
    """Return the scheme, bucket and directory prefixes of a path, with all trailing slashes."""
    segments = F.regexp_extract_all(path, F.lit("[^/]*+/+"), 0)
    return F.aggregate(
        segments,
        F.array().cast("array<string>"),
        lambda acc, segment: F.array_append(
            acc, F.concat_ws("", F.try_element_at(acc, F.lit(-1)), segment)
        ),
    )
