"""Text operators against brute force on small rows, with NULLs, empty and long texts, ties and repeats."""

import base64
import hashlib
import math
import re
import struct
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

import corpus_pipeline
from rateflow.llm import components, fingerprints, language_model, line_dedup, mixing, ngram_join, piece_tokenizer, quality_rules, repeated_strings, toxicity, warc
from rateflow.llm.consult import in_chunks

WORD = re.compile("[^\x20\x09-\x0d]+")
SCHEMA = "doc_id bigint, text string, source string, chunk string, id string, size string"


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def made_rows():
    """Invented texts: a shared passage, near and exact copies, repeated lines, odd white space."""
    draw = np.random.default_rng(5)
    text = lambda n: " ".join("".join(draw.choice(list("abcdeéß"), 4)) for _ in range(n))
    passage, line = text(60), "One LINE that many documents hold.  "
    rows = [(i, f"{text(30)} {passage if i % 3 == 0 else ''}\n{line if i % 2 else text(8)}\n{text(20)}", f"s{i % 4}") for i in range(24)]
    base = text(100).split()
    rows += [(100 + k, " ".join([*base[:k], "changed", *base[k + 1 :]]), None) for k in range(6)]
    rows += [(200, rows[0][1], "s0"), (201, rows[0][1], "s1"), (300, None, "s1"), (301, "", None), (302, " \t\n", "s2"), (303, text(3000), "s3")]
    rows += [(304, "ab\x0b\x0cCD\rx y", "s3"), (305, "same words " * 60, "s0"), (306, "two words", "s0"), (307, "Two WORDS", "s0")]
    return [(i, t, s, "c", "i", "z") for i, t, s in rows]


@pytest.fixture(scope="module")
def rows():
    return made_rows()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def test_quality_measures(docs, no_docs, rows):
    def brute(text):
        words, text = WORD.findall(text or ""), text or ""
        at = defaultdict(list)
        for i in range(len(words) - 4):
            at[tuple(words[i : i + 5])].append(i)
        covered = {i + k for places in at.values() if len(places) > 1 for i in places for k in range(5)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)

    got = quality_rules.measures(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert {r[0]: tuple(r[1:]) for r in got.collect()} == {i: brute(t) for i, t, *_ in rows}
    assert quality_rules.quality_verdicts(quality_rules.measures(no_docs)).count() == 0


def test_repeated_lines(docs, no_docs, rows):
    keys = {i: [lower(x.strip(" \t\n\x0b\x0c\r")) for x in (t or "").split("\n")] for i, t, *_ in rows}
    holders = defaultdict(set)
    for i, lines in keys.items():
        for key in lines:
            holders[key].add(i)
    want = {}
    for i, t, *_ in rows:
        lines = (t or "").split("\n")
        kept = [x for x, k in zip(lines, keys[i]) if len(k) < 20 or len(holders[k]) < 3 or max(holders[k]) == i]
        want[i] = ("\n".join(kept), len(lines), len(lines) - len(kept), "c", "i")
    got = line_dedup.drop_repeated_lines(docs).select("doc_id", "text", "n_lines", "n_dropped", "chunk", "id").collect()
    assert {r[0]: tuple(r[1:]) for r in got} == want
    assert any(r["n_dropped"] for r in got)
    assert line_dedup.drop_repeated_lines(no_docs).count() == 0


def test_perfect_hash_numbers_keys_without_gaps():
    keys = np.random.default_rng(0).integers(0, 2**63, 5000).astype(np.uint64)
    assert sorted(line_dedup.PerfectHash(keys).number(keys)) == list(range(5000))
    assert len(line_dedup.PerfectHash(keys[:0]).number(keys[:0])) == 0


def groups(rows, size, percent):
    sets = {}
    for i, t, *_ in rows:
        words = WORD.findall(lower(t or ""))
        sets[i] = {tuple(words[k : k + size]) for k in range(len(words) - size + 1)} or ({tuple(words)} if words else set())
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    return {(i, len(s), root[i]) for i, s in sets.items()}


@pytest.mark.parametrize("size, percent, block", [(3, 90, 512), (5, 80, 2), (2, 50, 512)])
def test_similar_groups(docs, no_docs, rows, size, percent, block, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK", block)
    assert {tuple(r) for r in ngram_join.similar_groups(docs, size, percent).collect()} == groups(rows, size, percent)
    assert ngram_join.similar_groups(no_docs).count() == 0


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(f"{i:03}", f"{i + 1:03}") for i in range(40)] + [("x", "y"), ("x", "x")], "a string, b string")
    assert {tuple(r) for r in components.components(edges).collect()} == {(f"{i:03}", "000") for i in range(1, 41)} | {("y", "x")}


@pytest.mark.parametrize("many", [repeated_strings.MANY, 3, 0])
def test_repeated_strings(docs, no_docs, rows, many, monkeypatch):
    monkeypatch.setattr(repeated_strings, "MANY", many)
    monkeypatch.setattr(repeated_strings, "in_chunks", lambda df: in_chunks(df, 5000))
    seen, want = set(), {}
    for i, t, *_ in sorted(rows, key=lambda r: r[0]):
        data = (t or "").encode()
        gone = np.zeros(len(data), bool)
        for start in range(len(data) - 99):
            if (part := data[start : start + 100]) in seen:
                gone[start : start + 100] = True
            seen.add(part)
        kept = bytes(np.frombuffer(data, np.uint8)[~gone])
        want[i] = (len(data), int(gone.sum()), int((np.diff(gone, prepend=False) & gone).sum()), kept)
    got = repeated_strings.drop_repeated_strings(docs).collect()
    assert {r[0]: (*r[1:4], bytes(r[4])) for r in got} == want
    assert repeated_strings.drop_repeated_strings(no_docs).count() == 0


def test_anchors_are_dealt_evenly():
    keys = repeated_strings.anchors(np.random.default_rng(4).bytes(50000))[0]
    assert np.bincount((keys >> np.uint64(62)).astype(int), minlength=4).min() > len(keys) / 5


def test_no_bucket_holds_all_surroundings_of_a_common_passage(spark, monkeypatch):
    # Made-up texts that share a passage, each with other words before and after it.
    draw = np.random.default_rng(8)
    text = lambda n: "".join(draw.choice(list("abcdefgh "), n))
    passage, sizes = text(300), []
    rows = [(i, text(150) + passage + text(150)) for i in range(60)]
    monkeypatch.setattr(repeated_strings, "MANY", 10)
    monkeypatch.setattr(repeated_strings, "in_chunks", lambda df: in_chunks(df, 5000))
    monkeypatch.setattr(repeated_strings, "stored", lambda df, name: sizes.extend(df.where("bucket >= 0").collect()) or df)
    got = {r["doc_id"]: r["n_removed"] for r in repeated_strings.drop_repeated_strings(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert got[0] == 0 and all(300 <= got[i] < 310 for i in range(1, 60))
    chunks = 1 + sum(len(t) for _, t in rows) // 5000
    around = np.concatenate([np.frombuffer(r["data"], repeated_strings.AROUND) for r in sizes if r["bucket"] < chunks] or [np.zeros(0, repeated_strings.AROUND)])
    assert np.unique(around["key"], return_counts=True)[1].max(initial=0) <= 10


def test_fingerprints_of_few_rows_are_held_together():
    batch = pa.RecordBatch.from_pydict({"n": list(range(600))})
    parts = list(fingerprints.small_batches(iter([batch, batch[:0]])))
    assert max(part.num_rows for part in parts) <= fingerprints.BATCH_ROWS < 600
    assert [n for part in parts for n in part["n"].to_pylist()] == list(range(600))


@pytest.mark.parametrize("window", [fingerprints.WINDOW, 64])
def test_fingerprints_choose_each_windows_rightmost_minimum(docs, window):
    text = "abab" * 60 + "".join(np.random.default_rng(2).choice(list("abc é"), 900))
    hashes = fingerprints.gram_hashes(np.frombuffer(text.encode("utf-32-le"), np.uint32), 16).tolist()
    want = {max((-h, i + k) for k, h in enumerate(hashes[i : i + window])) for i in range(len(hashes) - window + 1)}
    assert {(-int(h), int(at)) for h, at in fingerprints.fingerprint(text, window=window)} == want
    assert fingerprints.likeness(fingerprints.fingerprint(None), fingerprints.fingerprint("")) == 1
    got = fingerprints.fingerprint_texts(docs, {"print": "text"}, {"like": ("text", "text")}, drop=("text",)).collect()
    assert {r["like"] for r in got} == {1.0} and len({r["print"] for r in got if r["doc_id"] in (0, 200, 201)}) == 1


def test_short_texts_stay_alike_after_an_edit():
    draw = np.random.default_rng(6)
    text = lambda n: "".join(draw.choice(list("abcdefghijklmnop "), n))
    alike = [fingerprints.likeness(fingerprints.fingerprint(kept + text(20)), fingerprints.fingerprint(kept + text(20))) for kept in (text(60) for _ in range(200))]
    assert np.mean(np.array(alike) == 0) < 0.02


def test_piece_tokens_match_the_original_library(docs, rows):
    model = piece_tokenizer.model_bytes()
    original = sentencepiece.SentencePieceProcessor(model_proto=model)
    odd = ["  two  spaces ", "<s> a </s><unk>", "tab\tand\n\n  lines", "\U0001f600 日本", "a\0b", " ", "<0x41>", ""]
    tokenizer = piece_tokenizer.PieceTokenizer(piece_tokenizer.read_model(model))
    assert tokenizer.encode(odd).to_pylist() == original.encode(odd)
    assert tokenizer.decode(tokenizer.encode(odd)).to_pylist() == [t.encode() for t in odd]
    encoded = piece_tokenizer.encode_texts(docs, model)
    assert {r["doc_id"]: r["token_ids"] for r in encoded.collect()} == {i: original.encode(t or "") for i, t, *_ in rows}
    assert {r["doc_id"]: r["text"] for r in piece_tokenizer.decode_texts(encoded, model).collect()} == {i: t or "" for i, t, *_ in rows}


def test_mix_comes_near_its_targets(spark, docs, no_docs):
    sized = spark.createDataFrame([(i, f"s{i % 5}" if i % 5 else None, 1 + i % 50) for i in range(3000)] + [(None, "s1", 4), (9, "s9", 0)], "doc_id bigint, source string, size bigint")
    got = mixing.mix_sources(sized).collect()
    taken, target = Counter(), {}
    for r in got:
        taken[r["source"]] += r["size"] * r["copies"]
        target[r["source"]] = r["target"]
    assert all(abs(taken[s] - t) <= 25 for s, t in target.items()) and max(r["copies"] for r in got) <= 3
    assert sum(target.values()) == pytest.approx(sum(r["size"] for r in got))
    assert sorted(map(str, got)) == sorted(map(str, mixing.mix_sources(sized.repartition(7)).collect()))
    assert mixing.mix_sources(no_docs.withColumn("size", F.lit(0).cast("bigint"))).count() == 0


def test_archives_send_payloads_once(spark):
    pages = spark.range(100).selectExpr("id AS page_id", "'a' AS url", "repeat('b', CAST(id % 9 AS INT)) AS html")
    plan = warc.archive_records(pages)._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Join") < plan.index("Exchange")  # nothing is sent after payloads have met their links


def test_archives_store_equal_payloads_once(spark, scratch_dir):
    break_in = "WARC/1.1\r\n\r\nnot a header\r\n\r\n"
    pages = [(1, "http://a", "x"), (2, None, "x"), (3, "a b\r\nc", break_in), (4, "u", None), (5, "u", ""), (6, "u", "é" * 5000), (6, "u", "é" * 5000)]
    warc.write_archives(spark.createDataFrame(pages, "page_id bigint, url string, html string"), f"{scratch_dir}/out")
    got = {(int(r["id"]), r["kind"], r["refers_to"], r["payload_bytes"], r["digest"], r["intact"]) for r in warc.read_archives(spark, f"{scratch_dir}/out").collect()}
    refers = {1: "2", 4: "5"}
    digest = lambda t: base64.b32encode(hashlib.sha1(t).digest()).decode()
    data = {i: (html or "").encode() for i, _, html in pages}
    assert got == {(i, "revisit" if i in refers else "response", refers.get(i), len(t), digest(t), True) for i, t in data.items()}


def made_model(kind: int) -> bytes:
    """A small model file, written by hand for this test: every byte piece, a few letters and one user-defined tag."""

    def part(number: int, value: int | float | bytes) -> bytes:
        if isinstance(value, float):
            return bytes([number << 3 | 5]) + struct.pack("<f", value)
        size = value if isinstance(value, int) else len(value)
        key = number << 3 | (0 if isinstance(value, int) else 2)
        number_bytes = lambda n: bytes([n]) if n < 128 else bytes([n & 127 | 128]) + number_bytes(n >> 7)
        return number_bytes(key) + number_bytes(size) + (b"" if isinstance(value, int) else value)

    letters = [(c, -5 - i / 10, 1) for i, c in enumerate("▁abcx<>/0149sunkt")]
    pieces = [("<unk>", 0, 2), ("<s>", 0, 3), ("</s>", 0, 3), *((f"<0x{b:02X}>", 0, 6) for b in range(256)), ("<tag>", 0, 4), *letters, ("ab", -3, 1), ("▁a", -3.5, 1)]
    body = b"".join(part(1, part(1, piece.encode()) + part(2, float(score)) + part(3, type_)) for piece, score, type_ in pieces)
    return body + part(2, part(3, kind) + part(35, 1)) + part(3, part(3, 1) + part(4, 0) + part(5, 1))


@pytest.mark.parametrize("kind", [piece_tokenizer.UNIGRAM, piece_tokenizer.BPE])
def test_spelt_out_special_pieces_match_the_original_library(kind):
    model = made_model(kind)
    texts = ["<s> ab <unk> <0x41> a<tag>b é<s>", "", "<tag><tag> x", "日本 a</s>", "<ta <tag>ab", " a  b "]
    original = sentencepiece.SentencePieceProcessor(model_proto=model)
    tokenizer = piece_tokenizer.PieceTokenizer(piece_tokenizer.read_model(model))
    ids = tokenizer.encode(texts)
    assert ids.to_pylist() == original.encode(texts)
    assert [raw.decode() for raw in tokenizer.decode(ids).to_pylist()] == texts


def test_word_counts_and_base_scores_match_brute_force(spark):
    texts = {1: "The cat  sat", 2: "the\tdog sat\n", 3: "A b\u00a0c the", 4: None, 5: "cat unseen THE", 6: ""}
    rows = spark.createDataFrame([(i, text, i < 5) for i, text in texts.items()], "doc_id bigint, text string, known boolean")
    split = lambda text: [*WORD.findall(lower(text or "")), "\n"]
    counts = Counter(word for i, text in texts.items() if i < 5 for word in split(text))
    n, v = counts.total(), len(counts)
    for row in language_model.score_texts(rows, "known").collect():
        words = split(texts[row["doc_id"]])
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(words), sum(w in counts for w in words), n)
        assert row["base_score"] == pytest.approx(sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in words))


def test_weights_are_averaged_in_a_tree(spark):
    rng = np.random.default_rng(1)
    made = [(part, task, float(task + 1), rng.normal(size=4).astype(np.float32).tobytes()) for part in range(2) for task in range(11)]
    found = language_model.averaged(spark.createDataFrame(made, "part int, task int, words double, data binary"), 11, fan_in=3).collect()
    assert sorted(r["part"] for r in found) == [0, 1]
    for row in found:
        parts = [(words, np.frombuffer(data, np.float32)) for part, _, words, data in made if part == row["part"]]
        want = np.average([data for _, data in parts], axis=0, weights=[words for words, _ in parts])
        assert np.allclose(np.frombuffer(row["data"], np.float32), want, atol=1e-5)


def test_weight_tables_grow_with_the_words(spark, monkeypatch):
    assert [language_model.weight_rows(10**k) for k in (3, 8, 11, 13)] == [1 << 13, 1 << 13, 1 << 17, 1 << 19]
    monkeypatch.setattr(language_model, "LEAST_ROWS", 1 << 17)  # more rows than 16 bits can number
    rows = [(i, "one two three four five six", True) for i in range(40)]
    scored = language_model.score_texts(spark.createDataFrame(rows, "doc_id bigint, text string, known boolean"), "known").collect()
    assert len(scored) == 40 and all(r["base_score"] < r["score"] < 0 for r in scored)


def test_language_model_beats_word_counts(spark, no_docs):
    # Made-up sentences in which each word decides the next.
    loop = "red blue green black white".split()
    rows = [(i, " ".join(loop[(i + k) % 5] for k in range(60)), i % 7 != 2) for i in range(200)] + [(900, None, False), (901, "unseen", False)]
    got = {r["doc_id"]: r for r in language_model.score_texts(spark.createDataFrame(rows, "doc_id bigint, text string, known boolean"), "known").collect()}
    held_out = [r for r in got.values() if not r["learn"] and r["n_tokens"] > 2]
    assert all(r["score"] > r["base_score"] / 1.5 for r in held_out)
    assert (got[900]["n_tokens"], got[901]["n_known"]) == (1, 1)
    assert language_model.score_texts(no_docs, "true").count() == 0


def test_toxicity_on_held_out_texts(monkeypatch):
    # Made-up texts; "grumbo" stands for an insult and appears in forms that were never seen.
    draw = np.random.default_rng(3)
    monkeypatch.setattr(toxicity, "STEPS", 60)

    def text(toxic):
        words = ["".join(draw.choice(list("abcdef"), 3)) for _ in range(150)]
        return " ".join([*words[:70], *(["grumbo" + "xyz"[draw.integers(3)]] * 2 if toxic else []), *words[70:]])

    labels = np.arange(240) % 2
    evidence, network = toxicity.fit([text(x) for x in labels], labels)
    fresh = toxicity.split_words(pa.array([text(0), text(1), "", text(1), text(0), "grumbow a b"]))
    logits, _ = network.text_logits(evidence.inputs(fresh.distinct.to_pylist())[fresh.code], fresh.cuts)
    assert (logits > 0).tolist() == [False, True, False, True, False, True]


def test_toxicity_reads_each_labelled_text_twelve_times():
    assert toxicity.STEPS * toxicity.STEP_TEXTS >= 12 * (toxicity.TOXIC_TEXTS + toxicity.CLEAN_TEXTS)


def test_stages_keep_the_columns_of_documents(spark, docs):
    rows = docs
    for name, stage in corpus_pipeline.STAGES[1:4]:
        rows = stage(spark, rows, "")
        assert rows.columns == docs.columns, name
    kept = {r["doc_id"] for r in rows.collect()}
    assert kept and not {300, 301, 302} & kept and len(set(range(100, 106)) & kept) <= 1


def test_toxicity_scores_few_texts_at_once():
    sizes = [0, 1, 2 * toxicity.TEXTS_AT_ONCE + 5]
    batches = [pa.RecordBatch.from_pydict({"text": pa.array([f"{n} {i}" for i in range(n)], pa.string())}) for n in sizes]
    cut = list(toxicity.cut_batches(iter(batches)))
    assert all(0 < batch.num_rows <= toxicity.TEXTS_AT_ONCE for batch in cut)
    assert [x for batch in cut for x in batch["text"].to_pylist()] == [x for batch in batches for x in batch["text"].to_pylist()]
