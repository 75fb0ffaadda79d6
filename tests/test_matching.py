"""Films and accounts under several ids, against comparisons of all pairs."""

import random
from itertools import combinations

import pytest
from report_checks import folder

from rateflow.operators.components import least_linked
from rateflow.operators.overlap import overlapping_accounts
from rateflow.operators.titles import MIN_CHARS, film_name, match_films
from rateflow.plans import ingest, matching
from rateflow.sources.lines import parse_items, parse_ratings
from rateflow.sources.tables import read_movies


def _one_apart(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) < MIN_CHARS or len(b) - len(a) > 1:
        return a == b
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def _films(listings: set) -> dict:
    root = {item: item for item, _ in listings}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    names = [(item, *film_name(title)) for item, title in listings]
    for (i, year, name), (j, other_year, other) in combinations([n for n in names if n[2]], 2):
        if year == other_year and _one_apart(name, other):
            low, high = sorted((find(i), find(j)))
            root[high] = low
    return {item: find(item) for item in root}


def test_names_ignore_case_accents_and_punctuation():
    assert film_name(" Amélie -- Poulain! (2001)\t") == ("2001", "amelie poulain")
    assert film_name("ＡＢＣ_1½ (1999)") == ("1999", "abc 11 2")
    assert film_name("No year") == film_name("(1999)") == film_name("!! (1999)") == film_name(None) == (None, None)
    assert film_name("Twice (1999) (2000)") == ("2000", "twice 1999")


def test_films_match_all_pairs(spark, scratch_dir):
    draw = random.Random(3)
    words = ["".join(draw.choice("ab ") for _ in range(draw.randint(4, 9))) for _ in range(150)]
    rows = {(i, f"{word} ({draw.choice((1999, 2000))})") for i, word in enumerate(words)}
    rows |= {(1, "Other (1999)"), (7, None), (8, "abc"), (900, "Ünique näme (1950)"), (901, "unique  nam (1950)"), (902, "unique xname (1950)")}
    found = match_films(spark.createDataFrame([*rows, (None, "Other (1999)"), *rows], "item_id bigint, title string"), scratch_dir)
    assert {tuple(r) for r in found.collect()} == set(_films(rows).items())


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_titles_of_all_listings_match_all_pairs(spark, data):
    path = folder(data)
    archived = parse_items(ingest.archive_lines(spark, path)).select("item_id", "title")
    rows = {tuple(r) for r in read_movies(spark, path).select("item_id", "title").unionByName(archived).collect() if r[0] is not None}
    found = matching.match_titles(spark, path).collect()
    assert len(found) == len({r[0] for r in found})
    assert dict(map(tuple, found)) == _films(rows)


def test_a_long_chain_has_one_root(spark, scratch_dir):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101)], "a bigint, b bigint")
    assert {tuple(r) for r in least_linked(links, scratch_dir).collect()} == {(i, 0) for i in range(61)} | {(100, 100), (101, 100)}


def _overlaps(rated: set) -> set:
    items = {}
    for user, item in rated:
        items.setdefault(user, set()).add(item)
    pairs = combinations(sorted(u for u, own in items.items() if len(own) >= 10), 2)
    found = ((a, b, len(items[a] & items[b]), len(items[a] & items[b]) / len(items[a] | items[b])) for a, b in pairs)
    return {pair for pair in found if pair[3] >= 0.7}


def test_overlapping_accounts_match_all_pairs(spark, scratch_dir):
    draw = random.Random(5)
    rated = {(user, item) for user in range(40) for item in draw.sample(range(400), draw.randint(8, 60))}
    for copy in range(100, 160):  # accounts made from others, some with equal items
        own = [item for user, item in sorted(rated) if user == copy % 12]
        rated |= {(copy, item) for item in own if draw.random() > (copy % 4) / 10}
    rated |= {(999, item) for item in range(400)}
    found = overlapping_accounts(spark.createDataFrame([*rated, *list(rated)[:50]], "user_id bigint, item_id bigint"), scratch_dir)
    assert {tuple(r) for r in found.collect()} == _overlaps(rated)


def test_duplicate_accounts_of_the_archives(spark):
    path = folder("sf0.001")
    rated = {tuple(r) for r in parse_ratings(ingest.archive_lines(spark, path)).select("user_id", "item_id").collect()}
    assert {tuple(r) for r in matching.duplicate_accounts(spark, path).collect()} == _overlaps(rated)
