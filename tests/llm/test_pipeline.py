"""The stages of the corpus pipeline, one after the other on a small corpus made up for the test."""

import os
import random

import pytest

import corpus_pipeline

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the tokenizer files")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _id string, _spans int, row string, spans string"


@pytest.fixture(scope="module")
def corpus(tmp_path_factory):
    """Prose, a copy with one word changed, a passage that repeats, a made-up credential and rude made-up words."""
    rng = random.Random(9)
    prose = lambda n: " ".join(f"word{rng.randrange(3000)}" for _ in range(n))
    texts = {i: prose(120) for i in range(200)}
    for i in range(100, 200, 4):
        texts[i] = texts[i].replace(" ", " snoutface grubwit ", 3)
    passage = prose(60)
    texts |= {300: prose(200), 301: f"{prose(40)} {passage} {prose(40)}", 302: f"{prose(50)} {passage} {prose(50)}"}
    texts[303] = texts[300].replace(" ", " changed ", 1)
    texts |= {304: f"{prose(30)} password=hunter2hunter2 {prose(30)}", 305: None, 306: ""}
    return texts, str(tmp_path_factory.mktemp("corpus"))


def test_stages_act_on_what_the_one_before_kept(spark, corpus):
    texts, folder = corpus
    rows = [(d, t, None, None if d % 3 else "a", len(t or ""), "x", 1, "y", None) for d, t in texts.items()]
    spark.createDataFrame([(d, 1, int("grubwit" in texts[d])) for d in range(0, 200, 1) if d % 8], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    docs, left = spark.createDataFrame(rows, SCHEMA), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, folder), f"test-{name}")
        assert docs.columns == [c.split()[0] for c in SCHEMA.split(", ")]
        left[name] = {r["doc_id"]: r["text"] for r in docs.collect()}
    rude = {d for d, t in texts.items() if "grubwit" in (t or "")}
    assert set(left["toxicity"]) == set(texts) - rude
    assert set(left["near_duplicates"]) == set(texts) - rude - {303}
    assert len(left["repeated_passages"][302].split()) == 100 and left["repeated_passages"][301] == texts[301]
    assert "[secret]" in left["secrets"][304] and "hunter2" not in left["secrets"][304]
    packed = corpus_pipeline.pack_sequences(spark, docs, folder).groupBy("doc_id").sum("length").collect()
    assert {r["doc_id"] for r in packed} == set(left["secrets"])


def test_empty_corpus(spark, corpus):
    docs = spark.createDataFrame([], SCHEMA)
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.mode("overwrite").parquet(f"{corpus[1]}/none/labels.parquet")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, f"{corpus[1]}/none").count() == 0
