"""Streaming reports: each runs its stream over the table files in ``folder`` until
the input is drained, then returns the current running table. With the ``state`` folder of
an earlier run it goes on from there.

The ``*_SQL`` constants give the batch result each stream must end at.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rateflow.functions.columns import GRADES
from rateflow.plans.ingest import INGEST_ARCHIVES_SQL
from rateflow.session import new_work_dir
from rateflow.sources.tables import read_movies
from rateflow.streaming import archive_stream, ratings_stream
from rateflow.streaming.progress import run_to_end

GRADES_SQL = ", ".join(str(g) for g in GRADES)

STREAMING_ITEM_COUNTS_SQL = f"""
SELECT r.item_id, m.title, count(*) AS n, avg(r.rating) AS mean_rating
FROM ratings r LEFT JOIN movies m ON r.item_id = m.item_id
WHERE r.rating IN ({GRADES_SQL}) GROUP BY r.item_id, m.title
"""

STREAMING_EFFECTS_SQL = f"""
WITH g AS (SELECT user_id, item_id, rating FROM ratings WHERE rating IN ({GRADES_SQL})),
mu AS (SELECT avg(rating) AS mu FROM g),
i AS (SELECT item_id, sum(rating - (SELECT mu FROM mu)) / (count(*) + 5) AS b, count(*) AS n
      FROM g GROUP BY item_id),
u AS (SELECT g.user_id, sum(g.rating - (SELECT mu FROM mu) - i.b) / (count(*) + 5) AS b, count(*) AS n
      FROM g JOIN i ON g.item_id = i.item_id GROUP BY g.user_id)
SELECT 'item' AS kind, item_id AS id, b AS effect, n FROM i
UNION ALL SELECT 'user', user_id, b, n FROM u
"""

INGEST_ARCHIVES_STREAM_SQL = INGEST_ARCHIVES_SQL


def table_source(folder: str, name: str) -> str:
    """A stream source for a table that is one file or a folder of part files.

    Streams refuse the path of a single file, but take a pattern that only its name matches.
    """
    return f"{folder.rstrip('/')}/{name}.parque[t]"


def streaming_item_counts(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Per-item counts and means of graded ratings, kept by a stateful stream."""
    state = state or new_work_dir(spark, "streaming_item_counts")
    source = ratings_stream.ratings_stream(spark, table_source(folder, "ratings"))
    run_to_end(lambda: ratings_stream.start_item_counts(source, state))
    return ratings_stream.current_item_counts(spark, state, read_movies(spark, folder))


def streaming_effects(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Shrunk item and user effects (lambda 5) refreshed from the streamed ratings."""
    state = state or new_work_dir(spark, "streaming_effects")
    source = ratings_stream.ratings_stream(spark, table_source(folder, "ratings"))
    run_to_end(lambda: ratings_stream.start_effect_sums(source, state))
    return ratings_stream.current_effects(spark, state, reg_lambda=5.0)


def ingest_archives_stream(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """The archive load as a stream over the raw line files; returns the current table."""
    state = state or new_work_dir(spark, "ingest_archives_stream")
    source = archive_stream.raw_lines_stream(spark, table_source(folder, "raw_lines"))
    run_to_end(lambda: archive_stream.start_archive_load(source, state))
    return archive_stream.current_archive_table(spark, state)
