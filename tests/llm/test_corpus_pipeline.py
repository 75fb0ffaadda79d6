"""The whole pipeline on invented documents, with columns named like those that its operators add, and on none."""

import numpy as np

import corpus_pipeline
from rateflow.llm import fingerprints, piece_tokenizer, toxicity

SCHEMA = "doc_id bigint, text string, source string, n_chars int, toxic_score string, n_lines string, n_dropped string, others string, row string"


def write(spark, folder, documents, labels):
    rows = [(i, text, "s", len(text or ""), "t", "n", "d", "o", "r") for i, text in documents]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")


def test_all_stages(spark, tmp_path, monkeypatch):
    """Invented texts; "grumbo" stands for an insult."""
    monkeypatch.setattr(toxicity, "STEPS", 60)
    draw = np.random.default_rng(3)
    words = lambda n: " ".join("".join(draw.choice(list("abcdef"), 3)) for _ in range(n))
    toxic = set(range(0, 240, 2))
    texts = {i: f"{words(70)} {'grumbo grumbo' if i in toxic else ''} {words(80)}" for i in range(240)}
    texts |= {300: texts[1], 301: texts[1] + " more", 302: None, 303: ""}
    write(spark, tmp_path, list(texts.items()), [(i, 1, int(i in toxic)) for i in range(240)])
    got = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = {r["doc_id"] for r in got}
    assert kept == set(range(240)) - toxic and all(r["restored"] and r["n_tokens"] for r in got)
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:4]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == [field.split()[0] for field in SCHEMA.split(", ")]
    assert {tuple(r)[4:] for r in docs.collect()} == {("t", "n", "d", "o", "r")}


def test_no_documents(spark, tmp_path):
    write(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
    assert toxicity.toxicity_report(spark, str(tmp_path)).count() == 0
    none = spark.read.parquet(f"{tmp_path}/documents.parquet")
    assert fingerprints.fingerprint_texts(none, {"print": "text"}).count() == 0
    assert piece_tokenizer.encode_texts(none, piece_tokenizer.model_bytes()).count() == 0
