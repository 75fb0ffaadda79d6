"""Load jobs over the raw lines of archive drops.

``ingest_archives`` parses both members of every archive, joins each rating to
its own archive's catalogue, quarantines bad lines and writes the result
partitioned by archive. Writes replace only the archives being loaded
(dynamic partition overwrite), so a rerun after a stop never holds an archive
twice. The ``*_SQL`` constants restate the reports over the table ``raw_lines``.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rateflow.operators.joins import lookup_join
from rateflow.session import new_work_dir
from rateflow.sources import lines as L
from rateflow.sources.archives import unpack_archives
from rateflow.sources.sinks import write_table
from rateflow.sources.tables import read_archives, read_raw_lines

INGEST_COLUMNS = ("archive", "line_no", "user_id", "item_id", "rating", "ts", "title", "genres")


def catalogue(raw_lines: DataFrame) -> DataFrame:
    """(archive, item_id, title, genres): catalogue lines with a readable item id."""
    return L.parse_items(raw_lines).where(F.col("item_id").isNotNull()).select(
        "archive", "item_id", "title", "genres"
    )


def join_catalogue(ratings: DataFrame, items: DataFrame) -> DataFrame:
    """Each parsed rating left-joined to the catalogue rows of its own archive."""
    return lookup_join(ratings, items, ["archive", "item_id"], "left").select(*INGEST_COLUMNS)


def load_archives(raw_lines: DataFrame, out_dir: str) -> DataFrame:
    """Parse, join, quarantine and write; returns the rows read back from ``out_dir``.

    A reload replaces all that the two tables held of its archives. Lines are parsed once: the
    ratings lines are first written by status, and the catalogue beside them.
    """
    parsed = new_work_dir(raw_lines.sparkSession, "parsed_lines")
    archives = raw_lines.select("archive").distinct()
    checked = L.classify_rating_lines(raw_lines).where(F.col("status") != "empty")
    checked = checked.withColumn("line", F.when(F.col("status") == "bad", F.col("line"))).drop("clean")
    checked = write_table(checked, f"{parsed}/ratings_lines", partition_by=["status"])
    items = write_table(catalogue(raw_lines), f"{parsed}/catalogue")
    tables = {"quarantine": L.rejected_lines(checked), "ratings": join_catalogue(L.parsed_lines(checked), items)}
    for name, rows in tables.items():
        path = f"{out_dir}/{name}"
        tables[name] = write_table(rows, path, partition_by=["archive"], replace_partitions_only=True)
        without = archives.join(rows.select("archive").distinct(), "archive", "left_anti")
        _empty_partitions(tables[name], without)
    return tables["ratings"]


def _empty_partitions(table: DataFrame, archives: DataFrame) -> None:
    """Overwrites what ``table``, partitioned by archive, still holds of ``archives`` with no rows.

    A write replaces only partitions that it has rows for. The others are few: archives that were
    loaded before and now lack rows of this kind.
    """
    files = table.select("archive", F.input_file_name().alias("file")).join(archives, "archive", "left_semi")
    folders = {unquote(row["file"]).rsplit("/", 1)[0] for row in files.select("file").distinct().collect()}
    nothing = table.drop("archive").where("false")
    for folder in sorted(folders):
        table.sparkSession.createDataFrame([], nothing.schema).write.mode("overwrite").parquet(folder)


# ------------------------------------------------------------------- SQL
BOM = "﻿"
CLEAN_LINES_SQL = f"""
SELECT archive, member, line_no, line,
       regexp_replace(regexp_replace(line, '^{BOM}', ''), '^[ \\t\\r]+|[ \\t\\r]+$', '', 'g') AS clean
FROM raw_lines WHERE suffix(member, 'ratings.dat')
"""

CHECKED_LINES_SQL = f"""
SELECT *, CASE
  WHEN clean = '' THEN NULL
  WHEN len(f) <> 4 THEN 'field_count'
  WHEN NOT (regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL) THEN 'bad_user_id'
  WHEN NOT (regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL) THEN 'bad_item_id'
  WHEN NOT (regexp_full_match(f[3], '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
            AND TRY_CAST(f[3] AS DOUBLE) IS NOT NULL) THEN 'bad_rating'
  WHEN NOT (regexp_full_match(f[4], '[+-]?[0-9]+') AND TRY_CAST(f[4] AS BIGINT) IS NOT NULL) THEN 'bad_ts'
END AS reason
FROM (SELECT *, string_split(clean, '::') AS f FROM ({CLEAN_LINES_SQL}))
"""

PARSE_RATINGS_SQL = f"""
SELECT archive, member, line_no, CAST(f[1] AS BIGINT) AS user_id, CAST(f[2] AS BIGINT) AS item_id,
       CAST(f[3] AS DOUBLE) AS rating, CAST(f[4] AS BIGINT) AS ts
FROM ({CHECKED_LINES_SQL}) WHERE clean <> '' AND reason IS NULL
"""

BAD_LINES_SQL = f"""
SELECT archive, member, line_no, line, reason FROM ({CHECKED_LINES_SQL}) WHERE reason IS NOT NULL
"""

ITEM_PARTS_SQL = f"""
SELECT archive, member, line_no,
       CASE WHEN strpos(t, '::') = 0 THEN t ELSE left(t, strpos(t, '::') - 1) END AS f1,
       CASE WHEN strpos(t, '::') = 0 THEN NULL ELSE substr(t, strpos(t, '::') + 2) END AS rest
FROM (SELECT archive, member, line_no,
             regexp_replace(regexp_replace(line, '^{BOM}', ''), '\\r$', '') AS t
      FROM raw_lines WHERE suffix(member, 'movies.dat'))
"""

PARSE_ITEMS_SQL = f"""
SELECT archive, line_no,
       CASE WHEN regexp_full_match(f1, '[+-]?[0-9]+') THEN TRY_CAST(f1 AS BIGINT) END AS item_id,
       coalesce(CASE WHEN strpos(rest, '::') = 0 THEN rest ELSE left(rest, strpos(rest, '::') - 1) END, '')
         AS title,
       coalesce(CASE WHEN strpos(rest, '::') = 0 THEN NULL ELSE substr(rest, strpos(rest, '::') + 2) END, '')
         AS genres
FROM ({ITEM_PARTS_SQL})
"""

CAST_ITEMS_SQL = f"""
SELECT archive, item_id, title, genres FROM ({PARSE_ITEMS_SQL}) WHERE item_id IS NOT NULL
"""

ARCHIVE_MANIFEST_SQL = f"""
WITH r AS (SELECT archive, member, count(*) FILTER (WHERE clean <> '' AND reason IS NULL) AS n_parsed,
                  count(*) FILTER (WHERE clean = '') AS n_empty
           FROM ({CHECKED_LINES_SQL}) GROUP BY archive, member),
m AS (SELECT archive, member, count(*) FILTER (WHERE item_id IS NOT NULL) AS n_parsed, 0 AS n_empty
      FROM (SELECT p.archive, i.member, p.item_id FROM ({PARSE_ITEMS_SQL}) p
            JOIN ({ITEM_PARTS_SQL}) i ON p.archive = i.archive AND p.line_no = i.line_no)
      GROUP BY archive, member),
n AS (SELECT archive, member, count(*) AS n_lines FROM raw_lines GROUP BY archive, member)
SELECT n.archive, n.member, n.n_lines, CAST(coalesce(r.n_parsed, m.n_parsed, 0) AS BIGINT) AS n_parsed,
       CAST(coalesce(r.n_empty, m.n_empty, 0) AS BIGINT) AS n_empty,
       CAST(n.n_lines - coalesce(r.n_parsed, m.n_parsed, 0) - coalesce(r.n_empty, m.n_empty, 0) AS BIGINT)
         AS n_unparsed
FROM n LEFT JOIN r ON n.archive = r.archive AND n.member = r.member
LEFT JOIN m ON n.archive = m.archive AND n.member = m.member
"""

INGEST_ARCHIVES_SQL = f"""
SELECT r.archive, r.line_no, r.user_id, r.item_id, r.rating, r.ts, c.title, c.genres
FROM ({PARSE_RATINGS_SQL}) r
LEFT JOIN (SELECT * FROM ({PARSE_ITEMS_SQL}) WHERE item_id IS NOT NULL) c
  ON r.archive = c.archive AND r.item_id = c.item_id
"""


# ----------------------------------------------------------------- reports
def archive_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of all members of the sound zip archives; damaged ones are listed in a written table."""
    out = new_work_dir(spark, "archive_lines")
    # Few archives share a file, so they are dealt out first; their packed bytes are small beside the lines.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    unpacked = write_table(unpack_archives(read_archives(spark, folder).repartition(tasks, "archive")), f"{out}/unpacked")
    write_table(unpacked.where("problem IS NOT NULL").select("archive", "problem"), f"{out}/damaged")
    return unpacked.where("problem IS NULL").drop("problem")


def parse_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Typed ratings from every ratings.dat line that parses, with its line identity."""
    return L.parse_ratings(read_raw_lines(spark, folder))


def parse_items(spark: SparkSession, folder: str) -> DataFrame:
    """Every movies.dat line split at most twice into item_id, title and genres."""
    return L.parse_items(read_raw_lines(spark, folder))


def cast_items(spark: SparkSession, folder: str) -> DataFrame:
    """(archive, item_id, title, genres): the typed catalogue, lines whose item id reads as an integer."""
    return catalogue(read_raw_lines(spark, folder))


def bad_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined ratings.dat lines with the first rule they break (table written)."""
    bad = L.bad_lines(read_raw_lines(spark, folder))
    return write_table(bad, f"{new_work_dir(spark, 'bad_lines')}/quarantine")


def archive_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Lines read, parsed, empty and unparsed per archive and member (table written)."""
    manifest = L.archive_manifest(read_raw_lines(spark, folder))
    return write_table(manifest, f"{new_work_dir(spark, 'archive_manifest')}/manifest")


def ingest_archives(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The whole load job over every archive, into ``out_dir`` if given; returns the written rows."""
    return load_archives(read_raw_lines(spark, folder), out_dir or new_work_dir(spark, "ingest_archives"))
