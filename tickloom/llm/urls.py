"""Column expressions that extract URL components. A null URL, or one without ``://``, yields empty strings."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_extract, translate

_URL_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"


def extract_host(url: Column | str) -> Column:
    """Extract the text after the first ``://`` up to a ``/``, ``?`` or ``#``, lowercasing ASCII letters only."""
    return translate(_extract_url_part(url, 1), ascii_uppercase, ascii_lowercase)


def extract_path(url: Column | str) -> Column:
    return _extract_url_part(url, 2)


def extract_query(url: Column | str) -> Column:
    return _extract_url_part(url, 3)


def _extract_url_part(url: Column | str, group_index: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PATTERN, group_index)
