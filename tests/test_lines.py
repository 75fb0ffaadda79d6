"""Parsing of archive lines, the quarantine, the manifest and the zip reader.

All lines below are made up for the tests, including the deliberately broken ones.
"""

import os
import zipfile

from pyspark.sql import functions as F

from rateflow.sources import lines as L
from rateflow.sources.archives import read_archive_lines
from rateflow.sources.tables import RAW_LINES_SCHEMA

RATING_LINES = [
    "﻿7::42::3.5::946684800",  # leading byte-order mark
    " 8::42::4::946684801 \r",  # surrounding blanks and a carriage return
    "",  # empty: skipped
    "   ",  # blank: skipped
    "9\t42\t3\t1",  # tabs instead of '::'
    "9::42::3",  # a field missing
    "9::42::3::1::5",  # a surplus field
    "x9::42::3::1",  # non-numeric user
    "9::4x2::3::1",  # non-numeric item
    "9::42::3,5::1",  # decimal comma
    "9::42::::1",  # empty rating
    "9::42::3::1.5",  # fractional ts
    "99999999999999999999::42::3::1",  # user id beyond 64 bits
    "-3::+4::.5::-7",  # signs and a bare fraction are valid
]


def lines_df(spark, rows, member="drop/ratings.dat", archive="a.zip"):
    data = [(archive, member, i + 1, line) for i, line in enumerate(rows)]
    return spark.createDataFrame(data, RAW_LINES_SCHEMA)


def test_parse_ratings_keeps_valid_lines(spark):
    raw = lines_df(spark, RATING_LINES)
    got = {r["line_no"]: (r["user_id"], r["item_id"], r["rating"], r["ts"]) for r in L.parse_ratings(raw).collect()}
    assert got == {1: (7, 42, 3.5, 946684800), 2: (8, 42, 4.0, 946684801), 14: (-3, 4, 0.5, -7)}


def test_bad_lines_name_first_failed_rule(spark):
    raw = lines_df(spark, RATING_LINES)
    got = {r["line_no"]: r["reason"] for r in L.bad_lines(raw).collect()}
    assert got == {
        5: "field_count", 6: "field_count", 7: "field_count", 8: "bad_user_id", 9: "bad_item_id",
        10: "bad_rating", 11: "bad_rating", 12: "bad_ts", 13: "bad_user_id",
    }
    originals = {r["line_no"]: r["line"] for r in L.bad_lines(raw).collect()}
    assert originals[5] == RATING_LINES[4]


def test_every_ratings_line_is_accounted_once(spark):
    raw = lines_df(spark, RATING_LINES)
    manifest = L.archive_manifest(raw).first()
    assert manifest["n_lines"] == len(RATING_LINES)
    assert (manifest["n_parsed"], manifest["n_empty"], manifest["n_unparsed"]) == (3, 2, 9)
    assert L.parse_ratings(raw).count() + L.bad_lines(raw).count() + manifest["n_empty"] == len(RATING_LINES)


def test_parse_items_splits_at_most_twice(spark):
    rows = ["2::a::b::c", "3::a", "x::a::b", "#12::t::g", "5::T (1999)::A|B\r", "﻿6::x::y", ""]
    got = {r["line_no"]: (r["item_id"], r["title"], r["genres"])
           for r in L.parse_items(lines_df(spark, rows, member="drop/movies.dat")).collect()}
    assert got == {
        1: (2, "a", "b::c"), 2: (3, "a", ""), 3: (None, "a", "b"), 4: (None, "t", "g"),
        5: (5, "T (1999)", "A|B"), 6: (6, "x", "y"), 7: (None, "", ""),
    }


def test_other_members_parse_nothing(spark):
    raw = lines_df(spark, ["Summary", ""], member="drop/README.txt")
    row = L.archive_manifest(raw).first()
    assert (row["n_lines"], row["n_parsed"], row["n_empty"], row["n_unparsed"]) == (2, 0, 0, 2)


def test_zip_archives_read_as_lines(spark, scratch_dir):
    for name, text in [("one.zip", "1::2::3::4\r\n5::6::7::8\n"), ("two.zip", "9::9::9::9")]:
        with zipfile.ZipFile(os.path.join(scratch_dir, name), "w") as zf:
            zf.writestr("drop/ratings.dat", text)
            zf.writestr("drop/movies.dat", "2::T::G\n")
    out = read_archive_lines(spark, scratch_dir, members=["ratings.dat"])
    rows = sorted((os.path.basename(r["archive"]), r["line_no"], r["line"]) for r in out.collect())
    assert rows == [("one.zip", 1, "1::2::3::4\r"), ("one.zip", 2, "5::6::7::8"), ("two.zip", 1, "9::9::9::9")]
    parsed = L.parse_ratings(out).select(F.sum("user_id")).first()[0]
    assert parsed == 15
