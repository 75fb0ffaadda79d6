"""Activity summaries from streams: bursts and users by period, against SQL over all ratings at once."""

import pytest
from report_checks import assert_same_rows, duck, folder

from rateflow.plans import activity


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_bursts_match_sql(spark, data):
    path = folder(data)
    assert_same_rows(activity.rating_bursts(spark, path), duck(path), activity.RATING_BURSTS_SQL)


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_users_by_period_are_near_exact_counts(spark, data):
    path = folder(data)
    exact = {(first, last): n for first, last, n in duck(path).execute(activity.DISTINCT_USERS_BY_PERIOD_SQL).fetchall()}
    found = {(r["first_month"], r["last_month"]): r["n_users"] for r in activity.distinct_users_by_period(spark, path).collect()}
    assert found.keys() == exact.keys()
    assert all(abs(found[key] - n) <= max(1, 0.05 * n) for key, n in exact.items())


RATINGS = "rating_id bigint, user_id bigint, item_id bigint, rating double, ts bigint, loaded_at timestamp"
DAY = 86400


def _load(spark, rows, place):
    rows = [(i, user, item, rating, ts, None) for i, (user, item, rating, ts) in enumerate(rows)]
    spark.createDataFrame(rows, RATINGS).coalesce(1).write.mode("append").parquet(f"{place}/ratings.parquet")


def test_late_ratings_change_later_days_and_only_new_files_are_read(spark, scratch_dir):
    rush = [(user, 1, 4.0, 40 * DAY + user) for user in range(6)]
    _load(spark, [*rush, (1, 1, 3.3, 40 * DAY), (1, 1, 2.0, None)], scratch_dir)
    bursts = lambda: [tuple(r)[2:] for r in activity.rating_bursts(spark, scratch_dir, f"{scratch_dir}/state").orderBy("day").collect()]
    assert bursts() == [(6, 0, 4.0, None)]
    assert bursts() == [(6, 0, 4.0, None)]
    _load(spark, [(9, 1, 1.0, 12 * DAY), (9, 1, 5.0, 11 * DAY)], scratch_dir)
    assert bursts() == [(6, 1, 4.0, 1.0)]
    _load(spark, [(user, 1, 2.0, 39 * DAY) for user in range(33)], scratch_dir)
    assert bursts() == [(33, 2, 2.0, 3.0)]


def test_months_grow_with_later_loads(spark, scratch_dir):
    users = lambda: [r["n_users"] for r in activity.distinct_users_by_period(spark, scratch_dir, f"{scratch_dir}/state").orderBy("first_month", "last_month").collect()]
    _load(spark, [(1, 1, 4.0, 0), (2, 1, 4.0, 0), (2, 2, 4.0, 70 * DAY)], scratch_dir)
    assert users() == [2, 2, 1]
    _load(spark, [(1, 1, 4.0, 0), (3, 1, 4.0, 5), (4, 2, 4.0, 40 * DAY)], scratch_dir)
    assert users() == [3, 4, 4, 1, 2, 1]


def test_no_ratings_give_no_rows(spark, scratch_dir):
    _load(spark, [], scratch_dir)
    assert activity.rating_bursts(spark, scratch_dir).count() == 0
    assert activity.distinct_users_by_period(spark, scratch_dir).count() == 0
