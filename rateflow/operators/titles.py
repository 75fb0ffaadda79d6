"""Films that are listed under several ids or spellings."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rateflow.operators.components import least_linked
from rateflow.sources.sinks import write_table

TITLE_RE = re.compile(r"(.*)\(([0-9]{4})\)", re.DOTALL)
#: Shorter names must be equal: one other character often makes another film of them.
MIN_CHARS = 6
#: Stands for any one character; names hold only letters, numbers and spaces.
ANY = "_"


def film_name(title: str | None) -> tuple[str | None, str | None]:
    """(year, name) of a title such as 'Amélie (2001)': its name in plain lower-case words; two Nones without either."""
    match = TITLE_RE.fullmatch((title or "").strip())
    letters = unicodedata.normalize("NFKD", match[1]).lower() if match else ""
    plain = "".join(c for c in letters if not unicodedata.category(c).startswith("M"))
    name = re.sub(r"[\W_]+", " ", plain).strip()
    return (match[2], name) if name else (None, None)


@F.pandas_udf(T.StructType().add("year", T.StringType()).add("name", T.StringType()))
def _film_names(titles: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([film_name(title) for title in titles], columns=["year", "name"], dtype=object)


def match_films(listings: DataFrame, work_dir: str) -> DataFrame:
    """(item_id, film_id) for each item of ``listings`` (item_id, title): the least item_id of the same film.

    Names of one year match when they are equal or, from ``MIN_CHARS`` characters on, differ by one
    character. Two names that differ in one place are equal once it is blanked out, and a name with
    a character too many equals the other once it is removed. So all who share such a form are
    linked with the least of them, and pairs of names are never compared.
    """
    listed = listings.where("item_id IS NOT NULL").distinct()
    named = write_table(listed.select("item_id", _film_names("title").alias("film")).select("item_id", "film.*").distinct(), f"{work_dir}/names")
    names = named.where("name IS NOT NULL").groupBy("year", "name").agg(F.min("item_id").alias("least"))
    names = write_table(names, f"{work_dir}/films")
    equal = named.join(names, ["year", "name"]).select(F.col("item_id").alias("a"), F.col("least").alias("b"))

    places = names.where(F.length("name") >= MIN_CHARS).select("year", "name", "least", F.explode(F.sequence(F.lit(1), F.length("name"))).alias("at"))
    start, rest = F.expr("substring(name, 1, at - 1)"), F.expr("substring(name, at + 1)")
    blanked = places.select("year", F.concat(start, F.lit(ANY), rest).alias("form"), "least")
    shortened = places.where(F.length("name") > MIN_CHARS).select("year", F.concat(start, rest).alias("name"), F.col("least").alias("a"))
    replaced = blanked.join(blanked.groupBy("year", "form").agg(F.min("least").alias("b"), F.count(F.lit(1)).alias("n")).where("n > 1"), ["year", "form"])
    inserted = shortened.join(names, ["year", "name"]).select("a", F.col("least").alias("b"))
    links = equal.unionByName(replaced.select(F.col("least").alias("a"), "b")).unionByName(inserted).where("a != b")
    roots = least_linked(links, work_dir).withColumnRenamed("id", "item_id")
    items = named.select("item_id").distinct()
    return items.join(roots, "item_id", "left").select("item_id", F.coalesce("root", "item_id").alias("film_id"))
