"""Streams end at the batch result, also after a stop, a restart and a replayed batch."""

import os

import pytest
from report_checks import folder, normalize

from rateflow.plans.ingest import load_archives
from rateflow.sources.lines import bad_lines
from rateflow.sources.tables import read_movies, read_ratings, read_raw_lines
from rateflow.streaming import archive_stream, ratings_stream
from rateflow.streaming.progress import run_to_end


def split_into_files(df, target, parts):
    """Writes ``df`` as ``parts`` separate file drops under ``target``; returns their folders."""
    drops = []
    for i, piece in enumerate(df.randomSplit([1.0] * parts, seed=3)):
        path = os.path.join(target, f"drop{i}")
        piece.coalesce(1).write.parquet(path)
        drops.append(path)
    return drops


def move_in(drop, source):
    """Makes a drop visible to the stream by linking its data file into the source folder."""
    for name in os.listdir(drop):
        if name.endswith(".parquet"):
            os.link(os.path.join(drop, name), os.path.join(source, f"{os.path.basename(drop)}-{name}"))


@pytest.fixture
def ratings_drops(spark, scratch_dir):
    ratings = read_ratings(spark, folder("sf0.001"))
    return ratings, split_into_files(ratings, os.path.join(scratch_dir, "drops"), 4), scratch_dir


@pytest.mark.parametrize("compact_every", [0, 2])
def test_item_counts_survive_restart(spark, ratings_drops, compact_every):
    ratings, drops, base = ratings_drops
    source, state = os.path.join(base, "in"), os.path.join(base, "state")
    os.makedirs(source)
    movies = read_movies(spark, folder("sf0.001"))
    for batch in (drops[:2], drops[2:]):
        for d in batch:
            move_in(d, source)
        stream = ratings_stream.ratings_stream(spark, source, "*.parquet", max_files_per_trigger=1)
        run_to_end(lambda: ratings_stream.start_item_counts(stream, state, compact_every=compact_every))
    got = ratings_stream.current_item_counts(spark, state, movies)
    assert os.path.exists(os.path.join(state, "item_snapshots")) == bool(compact_every)
    from pyspark.sql import functions as F
    from rateflow.functions.columns import is_graded

    expected = (
        ratings.where(is_graded("rating")).groupBy("item_id")
        .agg(F.count(F.lit(1)).alias("n"), F.avg("rating").alias("mean_rating"))
        .join(movies.select("item_id", "title"), "item_id", "left")
        .select("item_id", "title", "n", "mean_rating")
    )
    assert normalize(got.collect()) == normalize(expected.collect())


@pytest.mark.parametrize("compact_every", [0, 1])
def test_effects_replayed_batch_counts_once(spark, ratings_drops, compact_every):
    ratings, drops, base = ratings_drops
    source, state = os.path.join(base, "in"), os.path.join(base, "state")
    os.makedirs(source)
    for d in drops:
        move_in(d, source)
    stream = ratings_stream.ratings_stream(spark, source, "*.parquet", max_files_per_trigger=2)
    run_to_end(lambda: ratings_stream.start_effect_sums(stream, state, compact_every=compact_every))
    before = normalize(ratings_stream.current_effects(spark, state, 5.0).collect())
    # Forget that the last batch was committed, as after a crash right before the
    # commit: the restarted query runs that batch again with the same id and rows.
    commits = os.path.join(state, "checkpoint", "commits")
    last = max((n for n in os.listdir(commits) if n.isdigit()), key=int)
    os.remove(os.path.join(commits, last))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    stream = ratings_stream.ratings_stream(spark, source, "*.parquet", max_files_per_trigger=2)
    run_to_end(lambda: ratings_stream.start_effect_sums(stream, state, compact_every=compact_every))
    after = normalize(ratings_stream.current_effects(spark, state, 5.0).collect())
    assert before == after
    expected = ratings.where("rating IN (0.5,1.0,1.5,2.0,2.5,3.0,3.5,4.0,4.5,5.0)").count()
    assert sum(r[3] for r in after if r[0] == "item") == expected


def test_archive_stream_matches_batch_load(spark, scratch_dir):
    raw = read_raw_lines(spark, folder("sf0.001"))
    drops = split_into_files(raw, os.path.join(scratch_dir, "drops"), 3)
    source, state = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "state")
    os.makedirs(source)
    for d in drops:
        move_in(d, source)
        stream = archive_stream.raw_lines_stream(spark, source, "*.parquet", max_files_per_trigger=1)
        run_to_end(lambda: archive_stream.start_archive_load(stream, state))
    got = archive_stream.current_archive_table(spark, state)
    batch = load_archives(raw, os.path.join(scratch_dir, "batch"))
    assert normalize(got.collect()) == normalize(batch.collect())
    quarantined = archive_stream.current_quarantine(spark, state)
    assert normalize(quarantined.collect()) == normalize(bad_lines(raw).collect())
