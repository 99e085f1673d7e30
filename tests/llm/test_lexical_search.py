"""Ranked search against a plain statement of the score of every document."""

import math
import random
import re
from collections import Counter

from tallyline.llm import lexical_search
from tallyline.llm.lexical_search import rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def expected(documents, queries, k):
    counts = [(i, Counter(terms(text))) for i, text in documents]
    held = [c for _, c in counts if c]
    total, n_docs = sum(sum(c.values()) for c in held), len(held)
    df = Counter(t for c in held for t in c)
    out = set()
    for name, text in set(queries):
        ranked = []
        for i, c in counts:
            m = 75 + 25 * sum(c.values()) * n_docs // total
            weights = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) for t in terms(text)}
            score = sum(weights[t] * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in terms(text))
            if score > 0 and i is not None:
                ranked.append((-score, i))
        out |= {(name, rank, i, -score) for rank, (score, i) in enumerate(sorted(ranked)[:k], 1)}
    return sorted(out, key=str)


def made_up_texts():
    """Made-up texts with frequent and rare words, copies, passages of queries and odd rows."""
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdéß9", k=rng.randint(1, 5))) for _ in range(300)]
    weights = [1 / (i + 1) for i in range(300)]
    queries = [(i, " ".join(rng.choices(vocabulary, weights, k=rng.randint(1, 40)))) for i in range(25)]
    texts = [rng.choice([" ", "-", ", "]).join(rng.choices(vocabulary, weights, k=rng.choice([2, 30, 400]))) for _ in range(400)]
    texts += [f"{rng.choice(texts)} {text.upper()}" for _, text in queries[:12] for _ in range(4)]
    texts += [None, "", " .,!", "é" * 50_000, *texts[:30], *texts[:30]]
    ids = rng.sample(range(5000), len(texts))
    documents = list(zip(ids, texts, strict=True)) + [(None, texts[0]), (ids[0], texts[0]), (ids[0], texts[1])]
    return documents, queries + [(1, "unknown words"), (2, None), (None, texts[5]), queries[3], queries[3]]


def test_ranks_match_all_scores(spark, monkeypatch):
    documents, queries = made_up_texts()
    df = spark.createDataFrame([(i, t, "x") for i, t in documents], "doc_id long, text string, rank string").repartition(3)
    asked = spark.createDataFrame(queries, "item_id long, text string")
    for steps, size in ((8, 1 << 20), (1, 500)):
        monkeypatch.setattr(lexical_search, "NORM_STEPS", steps)
        monkeypatch.setattr(lexical_search, "BUCKET_TERMS", size)
        found = rank_documents(df, asked, k=5).collect()
        assert sorted(map(tuple, found), key=str) == expected(documents, queries, 5)


def test_no_documents_and_no_queries(spark):
    one = spark.createDataFrame([(1, "a word")], "doc_id long, text string")
    asked = one.withColumnRenamed("doc_id", "item_id")
    assert rank_documents(one.where("false"), asked, k=3).count() == 0
    assert rank_documents(one, asked.where("false"), k=3).count() == 0
    assert rank_documents(one, asked.select("item_id", asked.text.substr(3, 9).alias("text")), k=3).count() == 1
