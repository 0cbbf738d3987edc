"""Landed file names: ``{feed}_{kind}_{YYYY-MM-DD}.csv``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Anchored at the right: the feed is everything before the last two
# underscore-separated parts, so feed names may themselves hold '_'.
FILE_NAME_PATTERN = r"^(.+)_(posts|comments)_([0-9]{4}-[0-9]{2}-[0-9]{2})\.csv$"


def parse_file_name(name: Column | str) -> Column:
    """Struct of feed, kind and file_date; all null when the name does not fit."""
    col = F.col(name) if isinstance(name, str) else name
    ok = col.rlike(FILE_NAME_PATTERN)
    day = F.try_to_date(F.regexp_extract(col, FILE_NAME_PATTERN, 3), "yyyy-MM-dd")
    valid = ok & day.isNotNull()
    return F.struct(
        F.when(valid, F.regexp_extract(col, FILE_NAME_PATTERN, 1)).alias("feed"),
        F.when(valid, F.regexp_extract(col, FILE_NAME_PATTERN, 2)).alias("kind"),
        F.when(valid, day).alias("file_date"),
    )


def file_name(feed: Column, kind: str, day: Column) -> Column:
    return F.concat(feed, F.lit(f"_{kind}_"), F.date_format(day, "yyyy-MM-dd"), F.lit(".csv"))
