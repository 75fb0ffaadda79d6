"""Prepares a corpus for training: filters, removes repeats, mixes sources and encodes.

Each stage takes the documents that the one before kept, with any further columns, and returns
the same columns; the last one returns token ids. Empty texts (and NULL, which counts as one) pass the filters and are left out by the mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rateflow.llm import line_dedup, mixing, ngram_join, piece_tokenizer, toxicity
from rateflow.llm.tables import present_key, stored
from rateflow.operators.joins import fits_broadcast, lookup_join
from rateflow.session import table_path


def _packed(docs: DataFrame) -> DataFrame:
    """doc_id and text beside all other columns in one, so that operators can add columns of any name."""
    others = [F.col(name).alias(f"c{i}") for i, name in enumerate(docs.columns) if name not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(F.lit(True).alias("row"), *others).alias("others"))


def _unpacked(rows: DataFrame, names: list[str]) -> DataFrame:
    return rows.select(*(F.col(name if name in ("doc_id", "text") else f"others.c{i}").alias(name) for i, name in enumerate(names)))


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that score under 0.5 by a network fitted to the labels in ``folder``."""
    labels = spark.read.parquet(table_path(folder, "labels"))
    scored = toxicity.score_texts(_packed(docs), toxicity.fit_on_labels(docs, labels, "true"))
    return _unpacked(scored.where("toxic_score < 0.5"), docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents without the lines that stand in three or more, but for the last of these."""
    kept = _unpacked(line_dedup.drop_repeated_lines(_packed(docs)), docs.columns)
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return kept


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents linked by a similarity of 0.8 in five-word n-grams, the one with the smallest doc_id.

    Rows that share this doc_id all stay.
    """
    groups = ngram_join.similar_groups(docs)
    others = groups.where("NOT doc_id <=> component_id").select(present_key("doc_id").alias("__key")).distinct()
    others = stored(others, "near-copies")
    others = F.broadcast(others) if fits_broadcast(others) else others
    return docs.withColumn("__key", present_key("doc_id")).join(others, "__key", "left_anti").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document as often as the mix takes it, up to three times. Documents without words go."""
    sized = stored(docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size")), "sizes")
    keys = {"__source": present_key("source"), "__unit": present_key("doc_id")}
    copies = mixing.mix_sources(sized.where("size > 0")).where("copies > 0").withColumns(keys).select(*keys, F.col("copies").alias("__copies")).distinct()
    taken = lookup_join(docs.withColumns(keys), stored(copies, "copies"), list(keys), "inner").where(mixing.word_count(F.col("text")) > 0)
    return taken.withColumn("__copy", F.explode(F.sequence(F.lit(1), "__copies"))).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, and whether decoding them gives back its text."""
    return piece_tokenizer.encode_texts(docs, piece_tokenizer.model_bytes())


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("source mixing", mix),
    ("piece encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents in ``folder``; each one's result is written and read again."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
