"""Language identification: exact code lengths, held-out texts of two invented languages, odd rows."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from rateflow.llm import language_id

SCHEMA = "doc_id bigint, text string, lang string, lang_pred string, score string"


def tree_of(text: str) -> language_id.ContextTree:
    padded = b"\n" * language_id.ORDER + text.encode()
    counts = Counter(int.from_bytes(padded[i : i + language_id.ORDER + 1], "big") for i in range(len(text.encode())))
    return language_id.ContextTree(np.array(list(counts), np.uint64), np.array(list(counts.values()), float))


def slow_bits(learnt: bytes, context: bytes, byte: int) -> float:
    """The code length by the definition: from the longest known context down, without known bytes."""
    padded = b"\n" * language_id.ORDER + learnt
    follows = defaultdict(Counter)
    for i in range(language_id.ORDER, len(padded)):
        for order in range(language_id.ORDER + 1):
            follows[padded[i - order : i]][padded[i]] += 1
    chance, seen = 1.0, set()
    for order in range(language_id.ORDER, -1, -1):
        counts = {b: n for b, n in follows[context[len(context) - order :]].items() if b not in seen}
        if not counts:
            continue
        whole = sum(counts.values()) + len(counts)
        if byte in counts:
            return -np.log2(chance * counts[byte] / whole)
        chance *= len(counts) / whole
        seen |= set(counts)
    return -np.log2(chance / (256 - len(seen)))


def test_code_lengths_follow_the_definition():
    learnt = "abracadabra, abba and a cab. abracadabra!"
    tree = tree_of(learnt)
    for context in (b"abra", b"\n\n\n\n", b"zzab", b"zzzz", b"bba "):
        runs = np.array([int.from_bytes(context + bytes([b]), "big") for b in range(256)], np.uint64)
        bits = tree.bits(runs)
        assert np.isclose(np.exp2(-bits).sum(), 1)
        assert np.allclose(bits, [slow_bits(learnt.encode(), context, b) for b in range(256)])


def test_long_texts_are_coded_whole(monkeypatch):
    model = language_id.LanguageModel(["a", "b"], [tree_of("one two three " * 5), tree_of("uno dos tres " * 5)])
    texts = [b"", b"one uno " * 40, b"x", b"dos " * 100]
    want = []
    for text in texts:
        padded = b"\n" * 4 + text
        runs = np.array([int.from_bytes(padded[i : i + 5], "big") for i in range(len(text))], np.uint64)
        want.append([tree.bits(runs).sum() for tree in model.trees])
    assert np.allclose(model.code_lengths(texts), want)
    monkeypatch.setattr(language_id, "PIECE", 7)
    monkeypatch.setattr(language_id, "MEMO_BYTES", 100)  # runs push each other out of the table
    small = language_id.LanguageModel(model.languages, model.trees)
    assert np.allclose(small.code_lengths(texts), want, rtol=1e-6)


@pytest.fixture(scope="module")
def rows():
    """Invented words over two sets of syllables, and odd rows."""
    draw = np.random.default_rng(1)
    syllables = {"xa": ["ka", "ro", "mi", "tu"], "xb": ["ka", "esh", "lor", "mi"]}
    word = lambda lang: "".join(draw.choice(syllables[lang], 3))
    made = [(i, " ".join(word(lang) for _ in range(12)), lang) for i in range(60) for lang in [["xa", "xb"][i % 2]]]
    odd = [(100, None, "xa"), (101, "", "xb"), (102, "12 \n 34!", "xa"), (103, "karomi " * 30_000, None), (103, "é", "xb"), (104, None, None)]
    return [(i, text, lang, "p", "s") for i, text, lang in made + odd]


def test_languages_of_held_out_texts(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    model = language_id.learn_languages(docs.where("doc_id < 40 OR doc_id >= 100"))
    assert model.languages == ["xa", "xb"]
    got = [tuple(r) for r in language_id.identify_languages(docs, model).collect()]
    assert len(got) == len(rows) and all(0 <= score <= 1 for *_, score in got)
    named = {(i, name) for i, name, _ in got}
    assert {(i, lang) for i, _, lang, *_ in rows if i < 100} <= named
    assert {(100, "und"), (101, "und"), (102, "und"), (103, "xa"), (104, "und")} <= named


def test_tables_without_labels(spark, rows):
    none = spark.createDataFrame([], SCHEMA)
    model = language_id.learn_languages(none)
    assert language_id.identify_languages(none, model).count() == 0
    found = language_id.identify_languages(spark.createDataFrame(rows[:2], SCHEMA), model).collect()
    assert [tuple(r)[1:] for r in found] == [("und", 0.0)] * 2
