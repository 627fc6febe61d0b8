"""Vector search, web pages and SentencePiece coding."""

import os
import time

import numpy as np
import pyarrow as pa
import pytest

from ledgerline.llm.html_text import main_text
from ledgerline.llm import neighbours
from ledgerline.llm.neighbours import nearest


def test_neighbours_reach_brute_force(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(1500, 16)).astype(np.float32)
    x[100:400] = x[100]  # one vector many times over
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    rows += [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2003, [1.0]), (5, x[5].tolist())]
    found = nearest(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), "vec_id % 20 = 0").toPandas()
    hits = 0
    for q in range(0, 1500, 20):
        scores = (x.astype(float) * x[q].astype(float)).sum(axis=1)
        scores[q] = -np.inf
        best = np.lexsort((np.arange(1500), -scores))[:20]
        mine = found[found.query_id == q].sort_values("rank")
        assert len(mine) == 20 and np.allclose(mine.score, scores[mine.vec_id])
        hits += len(set(best) & set(mine.vec_id))
    assert hits >= 0.9 * 20 * 75


def test_neighbours_read_few_lists_without_clusters(spark, monkeypatch):
    rng = np.random.default_rng(8)
    x = rng.normal(size=(6000, 24))
    x /= np.linalg.norm(x, axis=1)[:, None]
    read, measured = [], neighbours.measured_ratio

    def watched(sample, longest, centroids, graph, usual, near):
        ratio = measured(sample, longest, centroids, graph, usual, near)
        query, _ = neighbours._lists(neighbours.aimed(x[:200], longest), centroids, graph, usual, ratio, None)
        read.append(len(query) / 200 / len(centroids))
        return ratio

    monkeypatch.setattr(neighbours, "measured_ratio", watched)
    found = nearest(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>"), "vec_id % 20 = 0").toPandas()
    scores = x[::20] @ x.T
    scores[np.arange(300), np.arange(0, 6000, 20)] = -np.inf
    best = {(20 * q, v) for q, row in enumerate(np.argsort(-scores, axis=1)[:, :20]) for v in row}
    assert read[0] < 0.5 and len(best & set(zip(found.query_id, found.vec_id))) >= 0.9 * len(best)


@pytest.mark.parametrize("rows", [[], [(1, [1.0, 2.0])], [(20, [1.0]), (20, [1.0]), (3, None)]])
def test_neighbours_of_hardly_any_vectors(spark, rows):
    assert nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), "vec_id % 20 = 0").count() == 0


@pytest.mark.parametrize(
    "html,text",
    [
        (None, ""),
        ("", ""),
        ("<nav><a href=x>Home</a></nav>", ""),
        (
            "<body><div class=menu>Menu</div><article><h1>A &amp; B</h1><p>One,  two\n three.<p>Four<br>five.<div class='comments'>Me too!</div>"
            "</article><aside>More</aside><footer>&copy;</footer>",
            "A & B One, two three. Four five.",
        ),
        (
            "<div id=page><div class=story><p>A long first paragraph, with commas, and more words.</p><p>Short.</p></div>"
            "<div><a href=1>Link one</a> <a href=2>Link two</a></div></div>",
            "A long first paragraph, with commas, and more words. Short.",
        ),
    ],
)
def test_main_text(html, text):
    assert main_text(html) == text


@pytest.mark.parametrize(
    "html,text",
    [
        ("<p>One <![foo[ x ]]> two</p><p>three<![CDATA[ y ]]></p>", "One two three"),
        ("<p>One</p><![bar[", "One"),
        ("<html><head><title>T</title><p>text", "text"),
        ("<html><head><title>T</title><meta charset=utf-8>plain <b>text</b>", "plain text"),
        ("<head><title>T</title><script>x</script></head><body><p>text</body>", "text"),
    ],
)
def test_main_text_of_careless_pages(html, text):
    assert main_text(html) == text


def test_deeply_nested_page_takes_time_in_proportion():
    def seconds(depth):
        start = time.process_time()
        assert main_text("<div class=note-widget>" * depth + "a word") == main_text("<div>" * depth + "a word") == "a word"
        assert "a word" in main_text("<div class=note-widget>a word " * depth)
        return time.process_time() - start

    seconds(100)
    assert seconds(10_000) < 40 * seconds(1_000) + 1


@pytest.mark.parametrize(
    "html",
    [
        "<div class='site no-sidebar'><article><p>{0}</p></article><div class=sidebar>More</div></div>",
        "<div class='site no-sidebar'><p>{0}</p><div class=sidebar>More</div></div>",
        "<form><div><p>{0}</p></div><fieldset>Log in</fieldset></form>",
        "<main><article><p>{0}</p></article><div class=comments><article>Me too, and at length, as ever!</article></div></main>",
    ],
)
def test_wrappers_of_the_article_stay(html):
    text = "A paragraph of the article, with commas, and enough words to count."
    assert main_text(html.format(text)) == text


def test_short_sections_of_an_article_stay():
    long, short = "Many words of a long section, and more of them. " * 10, "One short paragraph in a section of its own."
    first, second = "<section>" + f"<p>{long}</p>" * 5 + "</section>", f"<section><p>{short}</p></section>"
    links = "<div><a href=1>Link one</a> <a href=2>Link two</a></div>"
    want = " ".join([long.strip()] * 5 + [short])
    assert main_text(f"<div>{first}{second}</div>{links}") == want
    assert main_text(f"<div><div>{first}</div></div>{links}<div><div>{second}</div></div>") == want


def test_parts_of_an_article_that_share_a_mark_stay():
    parts = [f"Part {i} of the article, in a box of its own." for i in range(4)]
    assert main_text("".join(f"<div class='elementor-widget'><p>{p}</p></div>" for p in parts)) == " ".join(parts)
    assert main_text("<main>" + "".join(f"<div class='elementor-widget'><p>{p}</p></div>" for p in parts) + "</main>") == " ".join(parts)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the tokenizer files")
def test_pieces_equal_the_library(spark):
    from sentencepiece import SentencePieceProcessor

    from ledgerline.llm.pieces import PieceEncoder, Vocabulary, decode, encode

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=path)
    texts = [None, "", " ", "a  b ", "▁x", "Ａ é é 😀\n\t\x00", "tokenization of words, again and again" * 30, "x" * 5000]
    ids, bounds = PieceEncoder(Vocabulary.load(path)).encode(pa.array(texts))
    assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == [library.encode(t or "") for t in texts]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r["doc_id"]: r["text"] for r in decode(encode(docs, path), path).collect()} == {
        i: (t or "").replace("▁", " ") for i, t in enumerate(texts)
    }
