"""Column expressions for parsing URLs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quayside.llm.words import lower_ascii

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host: the text after the first `://`, up to `/`, `?` or `#`.

    Returns an empty string if the URL is null or has no `://`.
    """
    return lower_ascii(F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH, 1))


def url_path(url: Column) -> Column:
    """Extract the path: the text after the host, up to `?` or `#`.

    Returns an empty string if the URL is null or has no `://`.
    """
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH, 2)
