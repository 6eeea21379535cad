"""Blocks, gradients and main text of made-up pages."""

import random

import numpy as np

from convoy.llm import html_text as ht


def test_blocks():
    def texts(page):
        return [b.text for b in ht.blocks_of(page)]

    assert texts("<p>a &amp; <b>b\n c<br>d</b></p>tail<script>x<p>y</p></script>") == ["a & b c d", "tail"]
    assert texts("<p>one<p>two<li>three") == ["one", "two", "three"]
    assert texts("a < b <!-- c <p>d</p> --> e <div title='>'>f") == ["a < b e", "f"]
    assert texts("") == [] and texts("<p> \n</p>&nbsp;") == [] and texts("<p>cut <a hre") == ["cut <a hre"]
    assert [b.path for b in ht.blocks_of("<div class=x><p>a</div>b")] == [(("div", "x"), ("p", "")), ()]
    for tag in ("button", "select", "svg", "math", "object", "noscript", "template", "title", "iframe", "textarea"):
        assert texts(f"<p>a</p><{tag} class=menu><p>b</p><p>c") == ["a", "b", "c"], tag
        assert tag == "object" or ht.blocks_of(f"<{tag} class=menu><p>b")[0].path == (("p", ""),)
    assert texts("<p>a<script>b<p>c") == texts("<p>a<style>b<p>c") == ["a"]
    assert texts("<p>so <math><mi>x</mi> <mo>=</mo> <mn>2</mn></math> holds<button>go</button>") == ["so x = 2 holds", "go"]
    assert len(texts("<title><p>x" * 20_000)) == 20_000
    assert len(texts("<p>x" * 50_000)) == 50_000 and texts("<" * 100_000) == ["<" * 100_000]


def test_gradients_match_differences():
    r = np.random.default_rng(3)
    model = ht.Labeller()
    model.weights = [w.astype(np.float64) for w in model.weights]
    x, mask = ht.padded([r.normal(size=(n, ht.WIDTH)).astype(np.float32) for n in (4, 2, 3)])
    y, known = (r.random(mask.shape) < 0.5).astype(float), mask * (r.random(mask.shape) < 0.8)

    def loss():
        z = model.logits(x, mask)[0].astype(np.float64)
        return ((np.log1p(np.exp(z)) - y * z) * known).sum() / known.sum()

    for k, g in enumerate(model.gradients(x, mask, y, known)):
        at = tuple(r.integers(0, n) for n in g.shape)
        old = model.weights[k][at]
        model.weights[k][at] = old + 1e-2
        high = loss()
        model.weights[k][at] = old - 1e-2
        low = loss()
        model.weights[k][at] = old
        assert abs((high - low) / 2e-2 - g[at]) < 2e-3


def page(rng, n):
    """A page made up for the test, and its main text."""
    def prose():
        return " ".join(rng.choices(["tree", "river", "&eacute;t&eacute;", "stone"], k=rng.randrange(3, 30))) + "."

    body = [prose() for _ in range(rng.randrange(1, 9))]
    frame = [f"<nav><ul>{'<li><a href=x>go</a>' * rng.randrange(2, 7)}</ul></nav>", f'<div class="{rng.choice(["ad", "sidebar", "cookie-notice"])}">{prose()}</div>']
    text = "".join(f"<p>{b}</p>" for b in body)
    end = f'<section id="comments"><p>{prose()}</p></section><footer>{prose()}</footer>'
    return f"<html><head><title>t{n}</title></head><body>{''.join(frame)}<article><h1>Title {n}</h1>{text}</article>{end}", \
        "\n".join([f"Title {n}", *body]).replace("&eacute;", "é")


def test_main_text(spark):
    rng = random.Random(5)
    made = [page(rng, n) for n in range(200)]
    rows = [(i, h, "x") for i, (h, _) in enumerate(made)] + [(900, None, ""), (901, "", ""), (902, "<nav>a</nav>", ""), (0, made[0][0], "x")]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string")
    model = ht.train(pages.where("page_id % 3 > 0 OR page_id >= 900"))
    got = ht.extract(pages, model).collect()
    assert len(got) == len(rows)
    assert all(r.text == made[r.page_id][1] for r in got if r.page_id < 200)
    assert all(r.text == "" for r in got if r.page_id >= 900)
    assert ht.extract(pages.limit(0), ht.train(pages.limit(0))).count() == 0


def test_late_words_tell_notice_from_article():
    """Blocks of one look, made up for the test; only their words after the fortieth differ."""
    rng = random.Random(6)

    def block(kind, tag):
        start = rng.choices(["tree", "river", "stone", "hill"], k=40)
        return ht.Block(" ".join(start + rng.choices([["cookies", "accept", "privacy"], ["walked", "morning", "quiet"]][kind], k=40)) + ".", ((tag, ""),))

    def made(n, tagged):
        kinds = [rng.randrange(2) for _ in range(n)]
        return [block(k, ["nav", "article"][k] if tagged else "div") for k in kinds], kinds

    model = ht.fit([made(12, True)[0] for _ in range(60)], steps=400)
    tried = [made(12, False) for _ in range(40)]
    right = sum(int(got == k) for (_, kinds), found in zip(tried, ht.label([p for p, _ in tried], model)) for got, k in zip(found, kinds))
    assert right > 0.9 * 40 * 12


def test_pages_without_telling_markup(spark):
    pages = spark.createDataFrame([(1, "<div><p>one</p><div class=menu>go</div></div>"), (2, None)], "page_id long, html string")
    assert ht.train(pages) is None
    assert [r.text for r in ht.extract(pages, None).orderBy("page_id").collect()] == ["one", ""]
