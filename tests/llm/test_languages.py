"""Language identification, on texts made up from the syllables of made-up languages."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from ledgerline.llm import languages
from ledgerline.llm.languages import fit_languages, identify

SYLLABLES = {"aa": "ka lo mi tu re".split(), "bb": "sch ung ein ver ost".split(), "cc": "kà lò ñi tu ção".split()}


def text_of(rng, lang, words):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words)).capitalize() + "."


def test_languages_of_unseen_texts(spark):
    rng = random.Random(3)
    made = [(i, text_of(rng, lang, rng.choice([3, 20, 400])), lang) for i, lang in enumerate(sorted(SYLLABLES) * 100)]
    model = fit_languages(spark.createDataFrame(made[:150] + made[:1] * 50 + [(0, None, "aa"), (0, "x", None)], "doc_id long, text string, lang string"))
    found = {r["doc_id"]: r for r in identify(spark.createDataFrame(made[150:], "doc_id long, text string, lang string"), model).collect()}
    assert np.mean([found[i]["lang_pred"] == lang for i, _, lang in made[150:]]) > 0.97
    assert all(0 <= r["score"] <= 1 for r in found.values())


@pytest.mark.parametrize("stretch", [5, 1 << 20])
def test_likeness_counts_shared_ngrams(monkeypatch, stretch):
    monkeypatch.setattr(languages, "STRETCH", stretch)
    texts = ["Kalo, milo!", "kalo", "", None, "ñu  ñu 12 kalo", "k"]

    def grams(text):
        plain = "".join(c.lower() if not c.isascii() or c.isalpha() else " " for c in text or "")
        data = re.sub(" +", " ", plain).encode()
        return {(n, data[i : i + n]) for n in range(1, 5) for i in range(len(data) - n + 1)}

    found = languages.presence(pa.array(texts))
    kernel = languages.likeness(found, found)
    for i, a in enumerate(texts):
        for j, b in enumerate(texts):
            shared, size = len(grams(a) & grams(b)), max(len(grams(a)), 1) * max(len(grams(b)), 1)
            assert kernel[i, j] == pytest.approx(shared / size**0.5, abs=0.02)


def test_texts_without_letters_and_without_labels(spark):
    rows = [(1, None), (1, ""), (2, "12 - 34"), (None, "語"), (3, "kalo " * 200_000), (3, "kalo")]
    docs = spark.createDataFrame([(*r, "x", 5) for r in rows], "doc_id long, text string, score string, lang_pred int")
    model = fit_languages(spark.createDataFrame([("kalo mi", "aa"), ("schein", "bb")], "text string, lang string"))
    found = [(r["doc_id"], r["lang_pred"]) for r in identify(docs, model).collect()]
    assert sorted(found, key=str) == sorted([(1, "und"), (1, "und"), (2, "und"), (None, found[3][1]), (3, "aa"), (3, "aa")], key=str)
    assert found[3][1] != "und"
    nothing = fit_languages(docs.where("false").select("text", "text").toDF("text", "lang"))
    assert {(r["lang_pred"], r["score"]) for r in identify(docs, nothing).collect()} == {("und", 0.0)}
    assert identify(docs.where("false"), model).count() == 0
