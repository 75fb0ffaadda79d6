"""Sources and sinks: stored tables, archive lines, line parsers and the table writer."""

from rateflow.sources.archives import read_archive_lines
from rateflow.sources.lines import (
    archive_manifest,
    bad_lines,
    classify_rating_lines,
    parse_items,
    parse_ratings,
)
from rateflow.sources.sinks import write_table
from rateflow.sources.tables import (
    MOVIES_SCHEMA,
    RATINGS_SCHEMA,
    RAW_LINES_SCHEMA,
    read_movies,
    read_ratings,
    read_raw_lines,
    read_table,
)

__all__ = [
    "MOVIES_SCHEMA",
    "RATINGS_SCHEMA",
    "RAW_LINES_SCHEMA",
    "archive_manifest",
    "bad_lines",
    "classify_rating_lines",
    "parse_items",
    "parse_ratings",
    "read_archive_lines",
    "read_movies",
    "read_ratings",
    "read_raw_lines",
    "read_table",
    "write_table",
]
