"""Every report compared with its SQL statement run in DuckDB on the same tables."""

import pytest
from report_checks import assert_same_rows, duck, folder

from rateflow.plans import evaluation, explore, features, ingest, merge, quality


def _cases(module, names):
    return [pytest.param(module, n, id=n) for n in names]


FAST = (
    _cases(
        explore,
        [
            "row_count", "distinct_counts", "rating_profile", "ratings_per_item", "rating_distribution",
            "item_id_histogram", "ratings_per_user", "users_below_cap", "top_rating_values", "top_items",
            "top_titles", "preview_rows", "explode_genres", "genre_level_table", "ratings_per_genre",
            "genre_ranking", "ratings_per_year", "top_n_per_group", "drop_timestamp",
        ],
    )
    + _cases(quality, ["validate_ratings", "dedupe_ratings", "enrich_ratings", "rating_year", "write_results"])
    + _cases(ingest, ["parse_ratings", "parse_items", "cast_items", "bad_lines", "archive_manifest", "ingest_archives"])
    + _cases(merge, ["merge_archives"])
    + _cases(evaluation, ["backtest_by_year"])
    + _cases(features, ["features_at_rating_time"])
)


@pytest.mark.parametrize("module,name", FAST)
@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_fast_reports_match_sql(spark, module, name, data):
    path = folder(data)
    df = getattr(module, name)(spark, path)
    assert_same_rows(df, duck(path), getattr(module, name.upper() + "_SQL"))


def test_exploration_job_writes_every_report(spark):
    path = folder("sf0.001")
    df = explore.explore_ratings(spark, path)
    assert_same_rows(df, duck(path), explore.EXPLORE_RATINGS_SQL)
    assert {r["report"] for r in df.collect()} == set(explore.REPORT_NAMES)
