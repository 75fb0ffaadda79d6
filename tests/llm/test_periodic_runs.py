"""Periodic runs against a search of all periods, on random, periodic and odd texts."""

import numpy as np

from rateflow.llm import periodic_runs


def slow_runs(words):
    found = {}
    for q in range(len(words) // 2, 0, -1):
        start = 0
        while start < len(words) - q:
            end = start
            while end < len(words) - q and words[end] == words[end + q]:
                end += 1
            if end + q - start >= max(periodic_runs.MIN_WORDS, 2 * q):
                found[start, end + q - start] = q  # the smallest period comes last
            start = end + 1
    return sorted((start, length, q) for (start, length), q in found.items())


def sort_runs(runs):
    return sorted(runs, key=lambda run: (run[0], run[2]))


def made_texts():
    draw = np.random.default_rng(2)
    texts = [draw.integers(0, k, n).tolist() for k in (1, 2, 2, 3, 50) for n in (1, 11, 12, 13, 40, 150)]
    for n in (5, 20, 80):
        part = draw.integers(0, 4, n).tolist()
        texts.append(draw.integers(0, 4, 9).tolist() + part * 4 + part[: n // 2] + draw.integers(0, 4, 9).tolist())
    texts.append([0, 1] * 30 + [0] + [0, 1] * 30)  # one defect that is the centre of many runs
    texts.append(([0] * 20 + [1]) * 6)
    fibonacci = [[0], [0, 1]]
    while len(fibonacci[-1]) < 200:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    return texts + [fibonacci[-1]]


def test_runs_equal_a_search_of_all_periods():
    for text in made_texts():
        got = periodic_runs.runs_of(np.array(text + [99]))
        assert got.tolist() == [list(run) for run in sort_runs(slow_runs(text))], text


def test_successor_queries():
    draw = np.random.default_rng(6)
    values = draw.permutation(100)
    tree = periodic_runs.WaveletTree(values)
    low = draw.integers(0, 100, 500)
    high, least = draw.integers(low, 101), draw.integers(0, 140, 500)
    want = [min((v for v in values[a:b] if v >= x), default=-1) for a, b, x in zip(low, high, least)]
    assert tree.successor(low, high, least).tolist() == want


def test_texts_searched_together_stay_apart():
    texts = [" ".join(f"w{code}" for code in text).encode().split() for text in made_texts()] + [[]]
    together = [(runs.tolist(), kept) for runs, kept in periodic_runs._searched(texts + texts)]
    alone = [(runs.tolist(), kept) for words in texts for runs, kept in periodic_runs._searched([words])]
    assert together == alone + alone


def test_collapsed_texts(spark):
    texts = [" ".join(f"w{code}" for code in text) for text in made_texts()]
    texts += [None, "", " \t\n", texts[-1], "É a\x0b\x0cb  c\r\n" * 8, "x " * 50_000]
    rows = [(i, text, "r", "c") for i, text in enumerate(texts)] + [(3, "one", "r", "c"), (None, "two " * 12, "r", "c")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, runs string, collapsed string")
    got = sorted(map(repr, ((i, [tuple(run) for run in runs], kept) for i, runs, kept in periodic_runs.find_runs(docs).collect())))
    want = []
    for i, text, *_ in rows:
        words = [w.decode() for w in (text or "").encode().split()]
        runs = sort_runs(slow_runs(words)) if len(words) < 10_000 else [(0, len(words), 1)]
        gone = {k for start, length, q in runs for k in range(start + q, start + length)}
        want.append((i, runs, " ".join(w for k, w in enumerate(words) if k not in gone)))
    assert got == sorted(map(repr, want))


def test_empty_table(spark):
    assert periodic_runs.find_runs(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
