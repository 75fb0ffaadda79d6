"""Loads that replace earlier ones, and streams over tables of one file or of several."""

import io
import zipfile

import pytest
from pyspark.sql import functions as F

from rateflow.functions.columns import utc_year
from rateflow.plans.ingest import bad_lines, ingest_archives, load_archives
from rateflow.plans.streams import streaming_effects, streaming_item_counts
from rateflow.sources import lines as L
from rateflow.sources.archives import unpack_archives
from report_checks import folder

LINES = "archive string, member string, line_no bigint, line string"


def raw(spark, *rows):
    return spark.createDataFrame([("007", f"drop/{m}.dat", n, line) for n, (m, line) in enumerate(rows, 1)], LINES)


def test_a_reload_replaces_old_ratings_and_old_bad_lines(spark, scratch_dir):
    def stored(name):
        return sorted((r["archive"], r["line_no"]) for r in spark.read.parquet(f"{scratch_dir}/{name}").collect())

    movie, good, bad = ("movies", "5::A::Drama"), ("ratings", "1::5::3::9"), ("ratings", "x::5::3::9")
    odd_name = "drops/a b%2F=é:1.zip"
    other = raw(spark, good, bad).withColumn("archive", F.lit(odd_name))
    first = load_archives(raw(spark, movie, good, bad).unionByName(other), scratch_dir)
    assert sorted((r["archive"], r["title"]) for r in first.collect()) == [("007", "A"), (odd_name, None)]
    assert stored("ratings") == [("007", 2), (odd_name, 1)] and stored("quarantine") == [("007", 3), (odd_name, 2)]
    load_archives(raw(spark, movie), scratch_dir)  # an archive that lost its ratings
    assert stored("ratings") == [(odd_name, 1)] and stored("quarantine") == [(odd_name, 2)]
    load_archives(raw(spark, bad).withColumn("archive", F.lit(odd_name)), scratch_dir)
    assert stored("ratings") == [] and stored("quarantine") == [(odd_name, 1)]


def test_written_tables_equal_the_returned_rows(spark, scratch_dir):
    source = folder("odd")
    rows = ingest_archives(spark, source, scratch_dir)
    assert spark.read.parquet(f"{scratch_dir}/ratings").count() == rows.count() > 0
    assert spark.read.parquet(f"{scratch_dir}/quarantine").count() == bad_lines(spark, source).count() > 0


def packed(members: dict[str, bytes]) -> bytes:
    file = io.BytesIO()
    with zipfile.ZipFile(file, "w", zipfile.ZIP_DEFLATED) as zf:
        for name, content in members.items():
            zf.writestr(name, content)
    return file.getvalue()


def test_damaged_archives_give_no_lines(spark):
    """Archives made for this test, some of them damaged on purpose."""
    text = b"\xef\xbb\xbf1::2::3::4\r\n" * 50
    sound = packed({"d/": b"", "d/ratings.dat": "a\n\nb".encode(), "d/movies.dat": "é\r\n \n".encode(), "d/tags.dat": b""})
    two = packed({"a": b"fine\n", "b": text})
    at = two.index(b"b", two.index(b"PK", 10)) + 10  # inside the second member's packed bytes
    changed = two[:at] + bytes([two[at] ^ 255]) + two[at + 1 :]
    contents = {"sound": sound, "none": packed({}), "cut": two[:-30], "changed": changed, "page": b"<html>404</html>", "empty": b""}
    rows = unpack_archives(spark.createDataFrame(list(contents.items()), "archive string, content binary")).collect()
    assert {r["archive"] for r in rows if r["problem"]} == {"cut", "changed", "page", "empty"}
    lines = [tuple(r)[:4] for r in rows if not r["problem"]]
    assert lines == [("sound", "d/ratings.dat", 1, "a"), ("sound", "d/ratings.dat", 2, ""), ("sound", "d/ratings.dat", 3, "b"),
                     ("sound", "d/movies.dat", 1, "é\r"), ("sound", "d/movies.dat", 2, " ")]


def test_only_one_carriage_return_ends_a_line(spark):
    rows = raw(spark, ("ratings", "12\r::42\r::3\r::1"), ("movies", "6::A\r\r"), ("movies", "6\r::B"))
    assert L.parse_ratings(rows).count() == 0
    assert [(r["item_id"], r["title"], r["genres"]) for r in L.parse_items(rows).orderBy("line_no").collect()] == [(6, "A\r", ""), (None, "B", "")]


def test_years_out_of_range_are_null(spark):
    rows = spark.createDataFrame([(946684800,), (946684800 * 10**6,), (None,)], "ts bigint").select(utc_year("ts").alias("y"))
    assert [r["y"] for r in rows.collect()] == [2000, None, None]


@pytest.mark.parametrize("parts", [1, 3])
def test_streams_read_files_and_folders(spark, scratch_dir, parts):
    source = folder("sf0.001")
    if parts > 1:
        for name in ("ratings", "movies"):
            spark.read.parquet(f"{source}/{name}.parquet").repartition(parts).write.parquet(f"{scratch_dir}/{name}.parquet")
        source = scratch_dir
    graded = spark.read.parquet(f"{source}/ratings.parquet").where((F.col("rating") * 2).isin(*range(1, 11))).count()
    state = f"{scratch_dir}/state"
    for _ in range(2):  # the second run goes on from the first and finds nothing new
        assert streaming_item_counts(spark, source, state).agg(F.sum("n")).first()[0] == graded
    assert streaming_effects(spark, source).where("kind = 'item'").agg(F.sum("n")).first()[0] == graded


def test_loads_can_name_their_folder(spark, scratch_dir):
    rows = ingest_archives(spark, folder("sf0.001"), scratch_dir).count()
    assert rows and ingest_archives(spark, folder("sf0.001"), scratch_dir).count() == rows
