"""Tokenizer, toxicity, page text, top matches and URL rules on small made-up inputs."""

import math
import os
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyline.llm.fm_index import earlier_matches
from tallyline.llm.html_blocks import page_blocks
from tallyline.llm.page_text import BlockLabeller, extract_text
from tallyline.llm.pieces import PieceModel, decode_ids, encode_texts
from tallyline.llm.top_matches import top_matches
from tallyline.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from tallyline.llm.url_filter import Rule, judge_urls


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_tokens_equal_the_library(spark, model_path):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=model_path)
    with open(model_path, "rb") as file:
        model = PieceModel(file.read())
    rng = random.Random(2)
    texts = ["", " ", "   a  b ", "▁x▁", "日本語①\x00\n\t🙂", "a" * 5000, " " * 300 + "b", "<s>", "hello " * 2000]
    texts += ["".join(rng.choices("aeinrst hdlu.,①é", k=rng.randint(0, 40))) for _ in range(3000)]
    for text in texts:
        assert model.encode(text).tolist() == library.encode(text)
    for _ in range(3000):
        ids = [rng.randrange(rng.choice([3, 260, 32000])) for _ in range(rng.randint(0, 6))]
        assert model.decode(ids) == library.decode(ids)
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate([*texts[:30], None])], "k int, text string, ids string")
    back = decode_ids(encode_texts(df, model_path), model_path).orderBy("k").collect()
    assert [r.decoded for r in back] == [*(library.decode(library.encode(t)) for t in texts[:30]), ""]
    assert [list(r.ids) for r in back] == [library.encode(t) for t in [*texts[:30], ""]]


def test_index_finds_runs_of_earlier_owners():
    rng = np.random.default_rng(0)
    for _ in range(200):
        length, letters = int(rng.integers(2, 12)), int(rng.integers(1, 5))
        texts = [rng.integers(0, letters, rng.integers(1, 50)).astype(np.uint64) for _ in range(rng.integers(1, 12))]
        owners, first = rng.integers(0, 6, len(texts)), {}
        for text, owner in zip(texts, owners):
            for i in range(len(text) - length + 1):
                key = tuple(text[i : i + length])
                first[key] = min(first.get(key, 9), owner)
        found = [np.zeros(len(x), bool) for x in texts]
        for i, start, end in zip(*earlier_matches(np.concatenate(texts), np.array(list(map(len, texts))), owners, length)):
            found[i][start:end] = True
        for text, owner, marks in zip(texts, owners, found):
            expected = np.zeros(len(text), bool)
            for i in range(len(text) - length + 1):
                if first[tuple(text[i : i + length])] < owner:
                    expected[i : i + length] = True
            assert (marks == expected).all()


def test_top_matches_equal_all_scores(spark):
    rng = np.random.default_rng(3)
    rows = [(i, (rng.normal(size=6) * 0.3).tolist()) for i in range(300)]
    rows += [(300 + i, rows[5][1]) for i in range(40)]
    odd = [(900, None), (901, [0.1, None, 0.0, 0.0, 0.0, 0.0]), (902, [math.nan] * 6), (903, [math.inf] * 6), (904, [1.0]), (905, [1.0] * 7), (906, []), (None, rows[0][1])]
    df = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>")
    found = top_matches(df, F.col("vec_id") % 20 == 0, 20).collect()
    whole = {i: [math.floor(64 * x) for x in v] for i, v in rows}
    expected = set()
    for q in (i for i in whole if i % 20 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        expected |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(scores[:20])}
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)
    assert top_matches(df.limit(0), F.lit(True), 3).count() == 0
    assert top_matches(df.where("vec_id < 3"), F.col("vec_id") == 0, 20).count() == 2


def test_toxicity_of_unseen_forms(spark):
    rng = random.Random(8)
    syllables = ["ba", "ko", "li", "tu", "men", "sor", "da", "vi"]
    # The insults are made up.
    texts = []
    for i in range(600):
        words = ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(rng.randint(5, 120))]
        if i % 3 == 0:
            words.insert(rng.randrange(len(words)), "grumpf" + rng.choice(syllables) + rng.choice(syllables))
        texts.append((i, " ".join(words), int(i % 3 == 0)))
    df = spark.createDataFrame([*texts, (700, None, 0), (701, " ", 0)], "doc_id long, text string, toxic int")
    model = fit_toxicity(df, df.select("doc_id", "toxic"), F.col("doc_id") < 450)
    scores = {r.doc_id: r.toxicity for r in score_toxicity(df.withColumn("toxicity", F.lit("x")), model).collect()}
    right = sum((scores[i] >= 0.3) == bool(toxic) for i, _, toxic in texts[450:])
    assert right >= 143 and max(scores[700], scores[701]) < 0.3 and all(0 <= s <= 1 for s in scores.values())
    untrained = fit_toxicity(df, df.select("doc_id", "toxic").limit(0), F.lit(True))
    assert isinstance(untrained, ToxicityModel) and len(untrained.scores(pa.array(["a", None, ""]))) == 3


def test_page_text_keeps_the_article(spark):
    article = "<h1>A title</h1><p>First &amp; <b>bold</b><br>line.<p>Second&nbsp;one."
    layouts = [
        f"<nav><a href=x>Home</a></nav><div class=ad>Buy this now</div><article>{article}</article><footer>&copy; us</footer>",
        f"<div class='site-header'>Our site</div><div class='post-content'>{article}</div><div id=comments><p>I agree</div>",
        f"<div class=cookie-notice>We use cookies</div><main>{article}</main><aside><ul><li><a>More</a></ul></aside><form>Search</form>",
    ]
    rows = [(i, f"<html><head><title>T</title><script>var a='<p>';</script></head><body>{x}") for i, x in enumerate(layouts)]
    rows += [(10, None), (11, ""), (12, "<nav><a>Home</a></nav>"), (13, "<!-- open"), (14, "<div")]
    found = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id long, html string")).collect()}
    expected = "A title\n\nFirst & bold line.\n\nSecond one."
    assert [found[i] for i in range(3)] == [expected] * 3
    assert [found[i] for i in (10, 11, 12, 13)] == [""] * 4 and len(found) == 8
    assert extract_text(spark.createDataFrame([], "page_id long, html string")).count() == 0
    assert [b.text for b in page_blocks("a<p>b</i>c</p><ul><li>d<li>e</ul>")] == ["a", "bc", "d", "e"]
    icons = "<p>a</p><svg class=icon /><p>b</p><svg><text>c</text></svg><p>d</p><SVG/><p>e</p><script src=x />f</script><p>g</p>"
    assert [b.text for b in page_blocks(icons)] == ["a", "b", "d", "e", "g"]


def test_url_rules(spark):
    rules = [Rule("allow", "com", "/"), Rule("block", "example.com", "/en/"), Rule("allow", "www.example.com", "/en/"), Rule("block", "net", "/es/")]
    cases = {
        "http://Example.COM/en/1?q#x": ("example.com", "/en/1", "example.com/en/", "block"),
        "https://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "https://m.www.example.com/en/a": ("m.www.example.com", "/en/a", "www.example.com/en/", "allow"),
        "https://notexample.com/en/a": ("notexample.com", "/en/a", "com/", "allow"),
        "https://a.net/es": ("a.net", "/es", None, "allow"),
        "https://a.net/es/b": ("a.net", "/es/b", "net/es/", "block"),
        "https://example.com": ("example.com", "", None, "allow"),
        "https://example.com?x=/en/": ("example.com", "", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    more = [f"http://h{i}.example.org/p{i}/" for i in range(500)]
    df = spark.createDataFrame([(u, "x") for u in [*cases, *more]], "url string, rule string")
    found = {r.url: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(df, rules).collect()}
    assert {u: found[u] for u in cases} == cases
    assert all(found[u][2] is None for u in more)
    assert judge_urls(df.limit(0), []).count() == 0
    many = [Rule("block", f"h{i}.example.org", "/") for i in range(0, 500, 2)]
    judged = {r.url: r.verdict for r in judge_urls(df, many).collect()}
    assert [judged[u] for u in more] == ["block", "allow"] * 250


def test_a_very_long_page_needs_little_memory():
    # Made-up pages: one of 20,000 table cells among short ones.
    short = page_blocks("<body><p>some words</p><p>more</p></body>")
    long = page_blocks("<body><table><tr>" + "<td>cell 1</td>" * 20_000 + "</tr></table></body>")
    labeller = BlockLabeller()
    tracemalloc.start()
    together = labeller.label([short] * 60 + [long] + [short] * 60)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(together[60]) == len(long) == 20_000 and peak < 200e6
    assert all((own == labeller.label([short])[0]).all() for own in together[:60])
