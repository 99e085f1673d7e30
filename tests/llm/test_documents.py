"""Corpus operators on small documents, against plain statements of what they return."""

import hashlib
import math
import random
import re
import tracemalloc
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyline.llm.exact_duplicates import add_to_index, open_index
from tallyline.llm.near_duplicates import find_links, near_duplicate_groups
from tallyline.llm.repeated_passages import remove_repeated_passages
from tallyline.llm.site_quality import score_quality
from tallyline.llm.source_mix import mix_sources
from tallyline.operators.components import connected_components
from tallyline.session import run_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: fresh ones, exact and near copies, shared passages, and odd rows."""
    rng = random.Random(4)
    vocabulary = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 6))) for _ in range(400)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 200))) for _ in range(60)]
    for _ in range(60):
        words = rng.choice(texts).split()
        for _ in range(rng.randint(0, 6)):
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
        texts.append(rng.choice([" ", "\n", "  "]).join(words).upper() if rng.random() < 0.2 else " ".join(words))
    passage = " ".join(rng.choices(vocabulary, k=70))
    texts += [f"{rng.choice(texts)} {passage} {rng.choice(texts)}" for _ in range(12)]
    texts += [None, "", " \t\n", "one", "one", "One", "a b c d", "a b c d", "xy " * 3000, "xy " * 3000 + "z", "one\xa0two", None]
    order = rng.sample(range(1000), len(texts))
    return [(i, text, "en", rng.choice(["s1", "s2", "s3", "é", None]), None) for i, text in zip(order, texts)]


def test_near_duplicates_match_all_pairs(spark, rows):
    sets = {}
    for i, text, *_ in rows:
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    root = {i: i for i in sets}
    for a in sets:
        for b in sets:
            shared = len(sets[a] & sets[b])
            if a < b and shared and 100 * shared >= 75 * len(sets[a] | sets[b]) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    found = near_duplicate_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), root[i]) for i in sets}
    assert len(found) == len(rows)


def test_repeated_passages_match_all_windows(spark, rows):
    words = {i: WORD.findall(text or "") for i, text, *_ in rows}
    first = {}
    for i in sorted(words):
        for k in range(len(words[i]) - 49):
            first.setdefault(tuple(words[i][k : k + 50]), i)
    expected = {}
    for i, own in words.items():
        keep = [True] * len(own)
        for k in range(len(own) - 49):
            if first[tuple(own[k : k + 50])] < i:
                keep[k : k + 50] = [False] * 50
        text = " ".join(w for w, kept in zip(own, keep) if kept)
        expected[i] = (len(own), keep.count(False), hashlib.sha256(text.encode()).hexdigest())
    found = remove_repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in found} == expected
    assert sum(n > 0 for _, n, _ in expected.values()) > 10 and len(found) == len(rows)


def test_comparing_large_sets_takes_a_few_times_their_memory():
    shared = np.arange(6000, dtype=np.uint64)
    sets = [np.concatenate([shared, np.arange(10_000 * i, 10_000 * i + 4000, dtype=np.uint64)]) for i in range(1, 300)]
    sets.append(sets[-1])
    tracemalloc.start()
    links = find_links(sets, np.arange(len(sets)))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 5 * sum(x.nbytes for x in sets)
    assert links == [(298, 299)]


def test_exact_duplicates_and_a_second_batch(spark, rows):
    groups = defaultdict(list)
    for i, text, *_ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), i))
    expected = {i: (min(g)[1], len(g), i == min(g)[1], hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for _, i in g}
    index = open_index(spark, run_dir(spark, "index"), buckets=4)
    documents = spark.createDataFrame(rows, SCHEMA)
    found = add_to_index(documents, index).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in found} == expected
    later = spark.createDataFrame([(5000, "O n e", "en", "s", None), (5001, "never seen", "en", "s", None)], SCHEMA)
    again = {r.doc_id: (r.keep_id, r.kept) for r in add_to_index(later, index).collect()}
    assert again == {5000: (expected[next(i for i, t, *_ in rows if t == "One")][0], False), 5001: (5001, True)}


def test_mix_reaches_its_targets(spark, rows):
    sizes = defaultdict(int)
    for _, text, _, source, _ in rows:
        sizes[source] += len(WORD.findall(text or ""))
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: k % 3 + 1 for k, s in enumerate(order)}
    targets, left, open_ = {}, sum(sizes.values()), set(order)
    while open_:
        share = {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
        full = {s for s in open_ if share[s] > 3 * sizes[s]}
        if not full:
            targets |= share
            break
        targets |= {s: 3 * sizes[s] for s in full}
        left -= sum(3 * sizes[s] for s in full)
        open_ -= full
    found = mix_sources(spark.createDataFrame(rows, SCHEMA)).collect()
    taken = defaultdict(int)
    for r in found:
        taken[r.source] += r.taken
        assert r.taken == sum(d.words for d in r.draws) and r.taken <= 3 * r.size
        assert math.isclose(r.target, targets[r.source], rel_tol=1e-9)
    assert all(abs(taken[s] - targets[s]) <= 1 for s in order)
    again = mix_sources(spark.createDataFrame(rows, SCHEMA).repartition(7)).collect()
    assert sorted(map(str, again)) == sorted(map(str, found))


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (200, 200), (None, 3)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"))
    assert {r.node: r.component for r in found.collect()} == dict.fromkeys(range(41), 0) | dict.fromkeys(range(100, 140), 100)


@pytest.mark.parametrize("operator", [near_duplicate_groups, remove_repeated_passages, mix_sources])
def test_empty_tables_repeated_rows_and_rows_without_id(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).count() == 0
    odd = [(1, "a b c d e f", "en", "s", None)] * 2 + [(None, "a b c d e f", None, None, None), (1, "other text", "en", "s", 1)]
    clashing = spark.createDataFrame(odd, SCHEMA).withColumns({"id": F.lit("x"), "row": F.lit(1), "component_id": F.lit(None)})
    assert operator(clashing).count() == 4


def test_quality_of_sparse_sites_leans_on_the_corpus(spark):
    good, bad = "Plain words make a plain sentence here. ", "### %%% ||| ### "
    rows = [(i, (good if i % 2 else bad) * 5, "en", "even" if i % 2 else "odd", None) for i in range(200)]
    rows += [(900, None, None, None, None), (901, good, "en", "new", None)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, quality int")
    found = {r.doc_id: r for r in score_quality(spark.createDataFrame(rows, SCHEMA), labels, F.col("doc_id") < 150).collect()}
    assert len(found) == 202
    assert all((found[i].quality > 0.5) == bool(i % 2) for i in range(150, 200))
    assert found[0].site_score < found[901].site_score < 1 and found[901].quality > 0.5


def test_digest_index_is_safe_to_reopen_and_to_retry(spark):
    # Made-up texts.
    first = spark.createDataFrame([(i, f"text {i % 40}", "a") for i in range(60)], "doc_id long, text string, batch string")
    second = spark.createDataFrame([(i, f"text {i % 70}", "a") for i in range(100, 200)], "doc_id long, text string, batch string")
    path = run_dir(spark, "index")
    verdicts = []
    for buckets, documents, name in ((4, first, "one"), (8, second, "two"), (2, first, "one"), (16, second, "two")):
        found = add_to_index(documents, open_index(spark, path, buckets=buckets), batch_name=name)
        verdicts.append(sorted(map(tuple, found.collect())))
    assert verdicts[:2] == verdicts[2:]
    assert sum(row[3] for row in verdicts[0]) == 40 and sum(row[3] for row in verdicts[1]) == 30
    assert spark.read.parquet(path).count() == 70
    assert add_to_index(first.where("false"), open_index(spark, path)).count() == 0
