"""URL parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def host(url: Column | str) -> Column:
    """Host of a URL: after '://', up to the next '/', '?' or the end;
    lower-cased, port removed; null when there is none."""
    col = F.col(url) if isinstance(url, str) else url
    raw = F.regexp_extract(col, r"://([^/?]*)", 1)
    name = F.lower(F.regexp_replace(raw, r":[0-9]*$", ""))
    return F.when(name != "", name)
