"""Mixing sources to target weights by dependent rounding.

Each source's target is a share of all words. A document's expected number of copies is its
source's target over its size; the whole part is taken for sure and the rest is rounded by
the pivotal method: two documents trade expected words until one of them is in or out, and
what is left of the other trades with the next. Small groups do this at once; what each group
leaves over meets in the next level of a reduction tree. So the words taken of a source differ
from its target by half a document at most.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rateflow.llm.tables import present_key, stored
from rateflow.operators.joins import lookup_join
from rateflow.operators.ranking import global_position
from rateflow.session import table_path

WEIGHTS = (1.0, 2.0, 3.0)
MOST_COPIES = 3.0
LEAF = 64


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for NULL."""
    gaps = F.regexp_replace(F.coalesce(text, F.lit("")), r"[^\x20\x09-\x0D]++", "x")
    return F.length(F.translate(gaps, " \t\n\x0b\x0c\r", "")).cast("long")


def source_targets(sized: DataFrame, weights: Sequence[float] = WEIGHTS, most: float = MOST_COPIES) -> DataFrame:
    """Per source: its key, size and target words.

    Sources by code point, NULL last, get ``weights`` in turn. A target stops at ``most`` times
    the source's size; the excess is shared by weight among the others until none is above.
    """
    totals = stored(sized.groupBy("source").agg(F.sum("size").alias("source_size")), "source-sizes")
    placed = global_position(totals, [F.col("source").asc_nulls_last()])
    weight = F.get(F.array(*map(F.lit, weights)), ((F.col("pos") - 1) % len(weights)).cast("int"))
    sources = stored(placed.select("source", "source_size", weight.alias("weight")), "source-weights")
    limit, ratio = most * F.col("source_size"), F.col("source_size") * most / F.col("weight")
    total, share = sources.agg(F.coalesce(F.sum("source_size"), F.lit(0))).first()[0], -1.0
    while True:
        full = ratio <= share
        capped, open_weight = sources.agg(F.sum(F.when(full, limit).otherwise(0.0)), F.sum(F.when(full, 0.0).otherwise(F.col("weight")))).first()
        if not open_weight or (total - capped) / open_weight <= share:
            break
        share = (total - capped) / open_weight
    return sources.select(present_key("source").alias("source_key"), "source_size", F.least(limit, share * F.col("weight")).alias("target"))


def _trade(a: Column, x: Column) -> Column:
    """One step of the fold over a group: ``a`` holds the open document and those settled, ``x`` comes next."""
    held = a["held"]
    up = F.least(held["size"] * (1 - held["p"]), x["size"] * x["p"])
    down = F.least(held["size"] * held["p"], x["size"] * (1 - x["p"]))
    raised = (up + down == 0) | (x["u"] * (up + down) < down)
    held_p, x_p = F.when(raised, held["p"] + up / held["size"]).otherwise(held["p"] - down / held["size"]), F.when(
        raised, x["p"] - up / x["size"]
    ).otherwise(x["p"] + down / x["size"])
    held_settles = F.when(raised, held["size"] * (1 - held["p"]) <= x["size"] * x["p"]).otherwise(held["size"] * held["p"] <= x["size"] * (1 - x["p"]))
    settled = F.when(held_settles, F.struct(held["unit"].alias("unit"), raised.alias("taken"))).otherwise(F.struct(x["unit"].alias("unit"), (~raised).alias("taken")))
    left = F.when(held_settles, _item(x, x_p)).otherwise(_item(held, held_p))
    first = held.isNull()
    return F.struct(F.when(first, _item(x, x["p"])).otherwise(left).alias("held"), F.when(first, a["settled"]).otherwise(F.concat(a["settled"], F.array(settled))).alias("settled"))


def _item(x: Column, p: Column) -> Column:
    return F.struct(x["unit"].alias("unit"), x["size"].alias("size"), F.least(F.greatest(p, F.lit(0.0)), F.lit(1.0)).alias("p"), x["u"].alias("u"))


def pivotal_rounding(units: DataFrame, seed: int = 0, leaf: int = LEAF) -> DataFrame:
    """Settles which units are taken: (source_key, unit, taken).

    ``units`` has source_key, unit (a string, one row each), size over 0 and p, the chance in
    (0, 1). Groups of about ``leaf`` units of a source are folded; each leaves one unit open for
    the next level, and the last one of a source is rounded to the nearer side, so that the
    source misses its sum by half a document at most. Reruns settle the same.
    """
    item = "struct<unit:string,size:double,p:double,u:double>"
    start = F.struct(F.lit(None).cast(item).alias("held"), F.array().cast("array<struct<unit:string,taken:boolean>>").alias("settled"))
    counts = units.groupBy("source_key").agg(F.count(F.lit(1)).alias("n"))
    most = counts.agg(F.coalesce(F.max("n"), F.lit(0))).first()[0]
    rows, done, level, width = lookup_join(units, counts, "source_key", "inner"), [], 0, leaf
    while True:
        draw = lambda salt: F.xxhash64(F.lit(seed), F.lit(level), F.lit(salt), "source_key", "unit")
        chance = (F.shiftrightunsigned(draw("draw"), 11) / float(1 << 53)).alias("u")
        group = F.pmod(draw("group"), F.ceil(F.col("n") / width)).alias("group")
        items = rows.select("source_key", "n", group, F.struct("unit", F.col("size").cast("double").alias("size"), F.col("p").cast("double").alias("p"), chance).alias("item"))
        folded = items.groupBy("source_key", "n", "group").agg(F.aggregate(F.sort_array(F.collect_list("item")), start, _trade).alias("a"))
        folded = stored(folded.select("source_key", "n", "a.held", "a.settled"), "mix-level")
        done.append(folded.select("source_key", F.explode("settled").alias("s")).select("source_key", "s.unit", "s.taken"))
        rows = folded.select("source_key", "n", "held.unit", "held.size", "held.p")
        if most <= width:
            break
        level, width = level + 1, width * leaf
    last = folded.select("source_key", "held.unit", (F.col("held.p") >= 0.5).alias("taken"))
    for part in done:
        last = last.unionByName(part)
    return last


def mix_sources(sized: DataFrame, weights: Sequence[float] = WEIGHTS, most: float = MOST_COPIES, seed: int = 0) -> DataFrame:
    """Adds source_size, target and copies to rows (doc_id, source, size).

    Rows of a source that share a doc_id get the same number of copies. Empty documents get
    none. NULL is a source and an id of its own.
    """
    sized = sized.withColumns({"source_key": present_key("source"), "unit": present_key("doc_id")})
    targets = stored(source_targets(sized, weights, most), "targets")
    rate = F.col("target") / F.greatest(F.col("source_size"), F.lit(1))
    units = lookup_join(sized.groupBy("source_key", "unit").agg(F.sum("size").alias("size")), targets, "source_key", "left")
    units = units.select("source_key", "unit", "size", (rate - F.floor(rate)).alias("p")).where("size > 0 AND p > 0")
    taken = pivotal_rounding(units, seed).where("taken").select("source_key", "unit", F.lit(1).alias("more"))
    rows = lookup_join(sized, targets, "source_key", "left").join(taken, ["source_key", "unit"], "left")
    copies = F.when(F.col("size") > 0, F.floor(rate) + F.coalesce("more", F.lit(0))).otherwise(0).cast("int")
    return rows.select("doc_id", "source", "size", "source_size", "target", copies.alias("copies"))


def mixture_report(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of every document, against its source's size and target."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    sized = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")
    mixed = mix_sources(sized)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")
