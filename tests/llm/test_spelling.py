"""Spelling variants against a comparison of all words, on words made up for the test."""

import random
from collections import Counter

import pytest

from ledgerline.llm import spelling
from ledgerline.llm.spelling import letter_runs, near_words, spelling_forms


def one_edit_apart(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    a, b = sorted((a, b), key=len)
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[same + (len(a) == len(b)) :] == b[same + 1 :]


def made_up_words(count, longest):
    rng = random.Random(7)
    words = ["".join(rng.choices("abé", k=rng.randint(1, longest))) for _ in range(count)]
    return words + [w[:-1] + "𝒳" for w in words[:20]] + ["ab" * 30, "ab" * 30 + "a", "b" + "ab" * 30, "ab" * 15 + "c" + "ab" * 15, "a" * 40, "a" * 41, "a" * 42]


@pytest.mark.parametrize("longest", [40, 5])
def test_near_words_are_all_words_one_edit_apart(spark, monkeypatch, longest):
    monkeypatch.setattr(spelling, "LONGEST", longest)
    words = sorted(set(made_up_words(250, 9)))
    found = near_words(spark.createDataFrame([(w,) for w in [*words, None, "", words[0]]], "word string")).collect()
    expected = {(a, b) for a in words for b in words if one_edit_apart(a, b)}
    assert len(found) == len(set(found)) and {tuple(r) for r in found if r["word"] and r["near"]} >= expected
    assert {tuple(r) for r in found if r["word"] and r["near"]} == expected


def test_forms_and_roots(spark):
    rng = random.Random(11)
    counts = Counter({w: rng.choice([1, 5, 6, 30, 150, 900]) for w in made_up_words(120, 8)})
    counts.update({"colour": 900, "colours": 30, "coloues": 5, "colores": 5, None: 9})
    rows = [(w, "x", 1) for w, n in counts.items() for _ in range(n)]
    found = {r["word"]: r for r in spelling_forms(spark.createDataFrame(rows, "word string, n string, near int")).collect()}
    kept = {w: n for w, n in counts.items() if w and len(w) >= 6 and n >= 5}
    near = {w: [v for v in kept if one_edit_apart(w, v)] for w in kept}
    best = {w: min(near[w], key=lambda v: (-kept[v], v), default=None) for w in kept}
    form = {w: best[w] if best[w] and kept[best[w]] >= 5 * kept[w] else None for w in kept}

    def root(word):
        return root(form[word]) if form[word] else word

    assert {w: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for w, r in found.items()} == {
        w: (form[w], root(w), kept[w], len(near[w]), kept.get(form[w])) for w in kept
    }
    assert found["coloues"]["root"] == "colour"


def test_no_words(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "Ärzte-HAUS, müßig; naïveté"), (3, "müßig")], "doc_id long, text string")
    assert sorted(r["run"] for r in letter_runs(docs, 5).collect()) == ["müßig", "müßig", "naïveté", "Ärzte"]
    assert spelling_forms(letter_runs(docs).withColumnRenamed("run", "word")).count() == 0
