"""Article extraction on pages made up for this test."""

import itertools

import numpy as np
import pytest

from routewise.llm import main_text as M


def page(article, comments="", menu="Home"):
    return (f"<html><head><title>T</title><style>p{{}}</style></head><body><nav><ul><li><a href='/'>{menu}</a><li><a href='/b'>About us</a></ul></nav>"
            f"<div class=ad>Buy now. It is cheap.</div><article>{article}</article>"
            f"<div class='comments'><p>{comments or 'I do not agree with this at all.'}</p></div><footer>&copy; Someone</footer></body></html>")


def labelled(n=60):
    for i in range(n):
        words = [f"Sentence {i} has number {j} and goes on for a while." for j in range(1 + i % 5)]
        yield page("<h1>Head line</h1>" + "".join(f"<p>{w}</p>" for w in words), menu=f"Menu {i}"), " ".join(["Head line", *words])


@pytest.fixture(scope="module")
def model(spark):
    return M.fit_on_pages(spark.createDataFrame(list(labelled()), "html string, text string"))


def test_blocks_of_untidy_markup():
    got = M.leaf_blocks("""a &lt;b&gt;<p>one<b>two</b> &amp;amp;
        three<br>four<p>five<!-- <p>no --><script>var t = "</p><p>";</script><table><tr><td>x<td title="a > b">y<tr><td>z</table>
        <ul><li>u<ul><li>v<li>w</ul><li>t</ul><TEXTAREA>form</TEXTAREA>5 < 6 &copy; end<div""")
    assert [b.text for b in got] == ["a <b>", "onetwo &amp; three four", "five", "x", "y", "z", "u", "v", "w", "t", "5 < 6 © end<div"]
    assert [b.text for b in M.leaf_blocks("x<!-- open")] == ["x"] and M.leaf_blocks("<script>open") == [] == M.leaf_blocks(None)


def test_finds_articles_of_unseen_pages(spark, model):
    pages = [(1, "u1", page("<h1>News &amp; more</h1><p>A long unseen sentence is here&nbsp;now.</p><p>And <b>another</b> one.</p>"), 0),
             (2, None, None, 0), (3, "u3", "", 0), (None, "u4", page("<p>Same page twice, with enough words.</p>"), 0),
             (None, "u4", page("<p>Same page twice, with enough words.</p>"), 0),
             (5, "long", page("<p>Many words in one text. </p>" * 20_000), 0)]
    rows = M.extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string, n_chars long"), model).collect()
    got = {r["page_id"]: r["text"] for r in rows}
    assert got[1] == "News & more A long unseen sentence is here now. And another one."
    assert got[2] == got[3] == "" and len(rows) == 6 and all(r["n_chars"] == len(r["text"]) for r in rows)
    assert got[None] == "Same page twice, with enough words."
    assert got[5] == " ".join(["Many words in one text."] * 20_000)


def test_labels_are_the_likeliest_of_all(model):
    blocks = M.leaf_blocks(page("<p>One two three four.</p><div>x</div><p>Five.</p>"))

    def score(labels):
        total = sum(model.weights.get(t, 0) for b, on in zip(blocks, labels) if on for t in b.traits)
        return total + sum(model.moves[int(b.beside)][int(x)][int(y)] for b, x, y in zip(blocks[1:], labels, labels[1:]))

    best = max(itertools.product([False, True], repeat=len(blocks)), key=score)
    assert model.article(blocks) == list(best)


def test_expectations_equal_enumeration():
    rng = np.random.default_rng(2)
    scores, moves = rng.random((2, 5, 2)) + 0.1, rng.random((2, 2, 2)) + 0.1
    beside, real = rng.integers(0, 2, (2, 5)), np.array([[True] * 5, [True] * 3 + [False] * 2])
    expected, pairs = M._expectations(scores, moves, beside, real)
    total = np.zeros_like(pairs)
    for p, size in enumerate((5, 3)):
        weights, on, steps = 0, np.zeros(size), np.zeros_like(pairs)
        for labels in itertools.product((0, 1), repeat=size):
            moved = [(beside[p, t], labels[t - 1], labels[t]) for t in range(1, size)]
            weight = np.prod([scores[p, t, x] for t, x in enumerate(labels)]) * np.prod([moves[m] for m in moved])
            weights, on = weights + weight, on + weight * np.array(labels)
            for m in moved:
                steps[m] += weight
        assert np.allclose(expected[p, :size], on / weights)
        total += steps / weights
    assert np.allclose(pairs, total)


def test_without_pages_nothing_is_an_article(spark):
    model = M.fit_on_pages(spark.createDataFrame([], "html string, text string"))
    assert model.article(M.leaf_blocks("<p>text</p>")) == [False]
    assert M.extract_main_text(spark.createDataFrame([], "page_id long, url string, html string"), model).count() == 0
