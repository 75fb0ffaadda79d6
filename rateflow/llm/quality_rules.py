"""Quality rules: a table of thresholds compiled into one projection of built-in functions.

``measures`` reduces each text to counts, ``RULES`` bounds ratios of these counts, and
``quality_verdicts`` turns the table into one boolean column per rule. All of it runs in
the JVM within each row: no shuffle, no join and no user function.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rateflow.session import table_path

SPACE = " \t\n\x0b\x0c\r"
GAP = r"[\x20\x09-\x0D]+"
WINDOW = 5

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the", "of", "and", "to", "in", "a", "is", "that", "for", "it", "was", "on", "with", "be", "this",
    "der", "die", "und", "das", "ist", "den", "von", "ein", "eine", "nicht", "zu", "auf", "mit",
    "de", "la", "le", "les", "et", "des", "en", "un", "une", "du", "est", "que", "pour", "dans",
    "el", "los", "las", "y", "del", "se", "por", "con", "para", "una", "es",
)


@dataclass(frozen=True)
class Rule:
    """A text passes when ``part / whole`` lies in [low, high]; texts under ``from_words`` words pass."""

    name: str
    part: str
    whole: str
    low: float = 0.0
    high: float = float("inf")
    from_words: int = 1


RULES = (
    Rule("word_length", "word_chars", "n_words", low=2.0, high=15.0),
    Rule("symbols", "n_symbols", "n_words", high=0.1),
    Rule("stop_words", "n_stop_words", "n_words", low=0.02, from_words=50),
    Rule("repeated_lines", "n_dup_lines", "n_lines", high=0.3),
)


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row, also when the body repeats it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _covered(hashes: Column) -> Column:
    """Words under window hashes that occur twice or more; windows start at each word."""

    def twice(pairs: Column) -> Column:
        def repeated(pair: Column, k: Column) -> Column:
            same = lambda at: F.coalesce(F.get(pairs, at)["h"] == pair["h"], F.lit(False))
            return same(k - 1) | same(k + 1)

        return F.sort_array(F.transform(F.filter(pairs, repeated), lambda pair: pair["i"]))

    pairs = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    start = F.struct(F.lit(0).alias("words"), F.lit(-WINDOW).alias("last"))
    return F.aggregate(
        _let(pairs, twice),
        start,
        lambda a, i: F.struct((a["words"] + F.least(F.lit(WINDOW), i - a["last"])).alias("words"), i.alias("last")),
        lambda a: a["words"],
    )


def measures(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Counts per row: n_words, word_chars, n_symbols, n_lines, n_dup_lines, n_repeat_words, n_stop_words.

    Words are runs of characters other than ASCII white space. ``n_repeat_words`` counts the
    words in five-word windows that the text holds at least twice (compared by 64-bit hashes).
    NULL and empty texts have zero words. Columns other than the two named are not read.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    trimmed = F.btrim(F.col("__text"), F.lit(SPACE))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, GAP))
    lines = F.filter(F.split(F.col("__text"), "\n"), lambda x: F.btrim(x, F.lit(SPACE)) != "")
    split = docs.select(F.col(id_column), text.alias("__text")).select(id_column, words.alias("__words"), lines.alias("__lines"))
    w, n = F.col("__words"), F.size("__words")
    hashes = F.when(
        n > WINDOW,
        F.transform(F.sequence(F.lit(0), n - WINDOW), lambda i: F.xxhash64(*(F.get(w, i + k) for k in range(WINDOW)))),
    ).otherwise(F.array().cast("array<bigint>"))
    joined = F.array_join(w, "")
    counted = split.select(
        id_column,
        n.cast("long").alias("n_words"),
        F.length(joined).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(joined, r"[^#*$%&|<>]++", "")).cast("long").alias("n_symbols"),
        F.size("__lines").cast("long").alias("n_lines"),
        (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long").alias("n_dup_lines"),
        F.size(F.filter(w, lambda x: F.lower(x).isin(*STOP_WORDS))).cast("long").alias("n_stop_words"),
        hashes.alias("__hashes"),
    )
    repeats = F.when(F.size(F.array_distinct("__hashes")) == F.size("__hashes"), 0).otherwise(_covered(F.col("__hashes")))
    return counted.withColumn("n_repeat_words", repeats.cast("long")).drop("__hashes")


def quality_verdicts(measured: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Adds ``fails_<rule>`` per rule and ``passes``, true where no rule fails."""

    def fails(rule: Rule) -> Column:
        ratio = F.col(rule.part) / F.greatest(F.col(rule.whole), F.lit(1))
        return (F.col("n_words") >= rule.from_words) & ((ratio < rule.low) | (ratio > rule.high))

    flags = {f"fails_{rule.name}": fails(rule) for rule in rules}
    return measured.withColumns(flags | {"passes": ~F.greatest(F.lit(False), *flags.values())})


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict for every document: under ten words or over 20% repeated words always fail."""
    judged = quality_verdicts(measures(spark.read.parquet(table_path(folder, "documents"))))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & F.col("passes")).alias("kept"), "n_stop_words",
        *[f"fails_{rule.name}" for rule in RULES],
    )
