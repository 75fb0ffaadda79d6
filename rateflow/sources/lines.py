"""Parsers for the raw lines of archive members.

``ratings.dat`` lines are ``user::item::rating::ts``; ``movies.dat`` lines are
``item::title::genres``. Parsing is a pure projection over the line table, so it
runs in the scan stage with no shuffle and scales with the number of lines.

Rules for a ratings line: drop one leading byte-order mark, trim spaces, tabs and
carriage returns at both ends; an empty result is skipped; otherwise the line is
valid only when it has exactly four ``::``-separated fields, two optionally signed
64-bit decimal integers, a decimal rating with ``.`` as the point and an integer
timestamp. Invalid lines are quarantined with the first rule they break.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BOM = "﻿"

# Field grammar of a ratings line.
INTEGER_RE = r"^[+-]?[0-9]+\z"
DECIMAL_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"

# The declared layout of a ratings.dat line: four fields, their names and types.
RATINGS_LINE_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("ts", T.LongType()),
    ]
)

RATINGS_MEMBER = "ratings.dat"
MOVIES_MEMBER = "movies.dat"


def strip_bom(line: Column) -> Column:
    """Removes one leading U+FEFF."""
    return F.regexp_replace(line, "^" + BOM, "")


def clean_rating_line(line: Column) -> Column:
    """One leading BOM removed, then spaces, tabs and CRs trimmed at both ends."""
    return F.regexp_replace(strip_bom(line), r"^[ \t\r]+|[ \t\r]+$", "")


def typed_rating_fields(clean: Column) -> Column:
    """The cleaned line read with the declared four-field schema (a struct).

    Each ``::`` field is cast to its declared type; a value that does not fit
    (a 20-digit id, say) becomes NULL rather than failing the job.
    """
    fields = F.split(clean, "::", -1)
    return F.struct(
        *[F.get(fields, i).try_cast(f.dataType).alias(f.name) for i, f in enumerate(RATINGS_LINE_SCHEMA.fields)]
    )


def rejection_reason(clean: Column, typed: Column) -> Column:
    """First rule a non-empty cleaned line breaks, NULL when it is valid or empty."""
    fields = F.split(clean, "::", -1)
    f = [F.get(fields, i) for i in range(4)]
    return (
        F.when(clean == "", F.lit(None).cast("string"))
        .when(F.size(fields) != 4, F.lit("field_count"))
        .when(~(f[0].rlike(INTEGER_RE) & typed["user_id"].isNotNull()), F.lit("bad_user_id"))
        .when(~(f[1].rlike(INTEGER_RE) & typed["item_id"].isNotNull()), F.lit("bad_item_id"))
        .when(~(f[2].rlike(DECIMAL_RE) & typed["rating"].isNotNull()), F.lit("bad_rating"))
        .when(~(f[3].rlike(INTEGER_RE) & typed["ts"].isNotNull()), F.lit("bad_ts"))
    )


def rating_lines(raw_lines: DataFrame) -> DataFrame:
    return raw_lines.where(F.col("member").endswith(RATINGS_MEMBER))


def movie_lines(raw_lines: DataFrame) -> DataFrame:
    return raw_lines.where(F.col("member").endswith(MOVIES_MEMBER))


def classify_rating_lines(raw_lines: DataFrame) -> DataFrame:
    """Every ratings.dat line with its typed fields, ``status`` and ``reason``.

    status is 'empty' (skipped), 'parsed' or 'bad'; reason is set for 'bad' only.
    """
    lines = rating_lines(raw_lines).withColumn("clean", clean_rating_line(F.col("line")))
    lines = lines.withColumn("typed", typed_rating_fields(F.col("clean")))
    lines = lines.withColumn("reason", rejection_reason(F.col("clean"), F.col("typed")))
    status = (
        F.when(F.col("clean") == "", "empty").when(F.col("reason").isNull(), "parsed").otherwise("bad")
    )
    return lines.withColumn("status", status)


def parse_ratings(raw_lines: DataFrame) -> DataFrame:
    """Typed ratings, one row per valid ratings.dat line, keyed by (archive, member, line_no)."""
    return parsed_lines(classify_rating_lines(raw_lines))


def parsed_lines(classified: DataFrame) -> DataFrame:
    """The typed ratings among the rows of ``classify_rating_lines``."""
    return (
        classified
        .where(F.col("status") == "parsed")
        .select(
            "archive",
            "member",
            "line_no",
            F.col("typed.user_id").alias("user_id"),
            F.col("typed.item_id").alias("item_id"),
            F.col("typed.rating").alias("rating"),
            F.col("typed.ts").alias("ts"),
        )
    )


def bad_lines(raw_lines: DataFrame) -> DataFrame:
    """Quarantine: non-empty ratings.dat lines that break a rule, line kept unchanged."""
    return rejected_lines(classify_rating_lines(raw_lines))


def rejected_lines(classified: DataFrame) -> DataFrame:
    """The quarantine among the rows of ``classify_rating_lines``."""
    return classified.where(F.col("status") == "bad").select("archive", "member", "line_no", "line", "reason")


def item_id_of(field: Column) -> Column:
    """Field one of a catalogue line as a 64-bit integer, NULL when it is not one."""
    return F.when(field.rlike(INTEGER_RE), field.try_cast("bigint"))


def parse_items(raw_lines: DataFrame) -> DataFrame:
    """Catalogue lines split at most twice on ``::``: item_id, title and the remainder.

    One leading BOM and one trailing CR are removed, nothing else; missing fields
    are ''. Every line, blank ones included, gives one row.
    """
    text = F.regexp_replace(strip_bom(F.col("line")), r"\r\z", "")
    parts = F.split(text, "::", 3)
    first = F.coalesce(F.get(parts, 0), F.lit(""))
    return movie_lines(raw_lines).select(
        "archive",
        "line_no",
        item_id_of(first).alias("item_id"),
        F.coalesce(F.get(parts, 1), F.lit("")).alias("title"),
        F.coalesce(F.get(parts, 2), F.lit("")).alias("genres"),
    )


def archive_manifest(raw_lines: DataFrame) -> DataFrame:
    """Per (archive, member): lines read, parsed, empty and unparsed, in one pass.

    A movies.dat line counts as parsed when its item id reads as an integer;
    other members parse nothing.
    """
    member = F.col("member")
    is_ratings = member.endswith(RATINGS_MEMBER)
    is_movies = member.endswith(MOVIES_MEMBER)
    clean = clean_rating_line(F.col("line"))
    reason = rejection_reason(clean, typed_rating_fields(clean))
    first = F.coalesce(
        F.get(F.split(F.regexp_replace(strip_bom(F.col("line")), r"\r\z", ""), "::", 3), 0), F.lit("")
    )
    parsed = (
        F.when(is_ratings, (clean != "") & reason.isNull())
        .when(is_movies, item_id_of(first).isNotNull())
        .otherwise(F.lit(False))
    )
    empty = is_ratings & (clean == "")
    counts = raw_lines.groupBy("archive", "member").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(parsed).alias("n_parsed"),
        F.count_if(empty).alias("n_empty"),
    )
    return counts.select(
        "archive",
        "member",
        "n_lines",
        "n_parsed",
        "n_empty",
        (F.col("n_lines") - F.col("n_parsed") - F.col("n_empty")).alias("n_unparsed"),
    )
