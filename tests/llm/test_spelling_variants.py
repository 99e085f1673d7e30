"""Spelling variants against a comparison of all pairs of words."""

import random
import re
from collections import Counter

from tallyline.llm.spelling_variants import near_words
from tallyline.llm.spelling_variants import spelling_variants as find_variants


def is_near(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def expected(texts):
    counts = Counter()
    for text in texts:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            counts[re.sub("[A-Z]", lambda m: m[0].lower(), run)] += 1
    counts = {word: n for word, n in counts.items() if len(word) >= 6 and n >= 5}
    near = {word: [other for other in counts if is_near(word, other)] for word in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda other: (-counts[other], other), default=None)
        form[word] = best if best and counts[best] >= 5 * counts[word] else None
    out = set()
    for word, n in counts.items():
        root = word
        while form[root]:
            root = form[root]
        out.add((word, form[word], root, n, len(near[word]), counts.get(form[word])))
    return out


def made_up_texts():
    """Made-up words with every kind of typo, in very different numbers."""
    rng = random.Random(12)
    stems = ["".join(rng.choices("abcÀéÿ", k=rng.randint(5, 12))) for _ in range(60)] + ["e" * 9000, "e" * 8999 + "f"]
    words = []
    for stem in stems:
        word, n = stem, rng.choice([900, 300, 30])
        while n >= 3:
            words += [word] * n
            at = rng.randrange(len(word))
            word = word[:at] + rng.choice(["", "d", "d" + word[at], "é"]) + word[at + 1 :]
            n //= rng.choice([1, 2, 5, 6]) if len(stem) < 100 else 200
    words = [rng.choice([w, w.upper() if w.isascii() else w]) for w in words]
    rng.shuffle(words)
    texts = [rng.choice([" ", "-", "9", "Ā"]).join(words[i : i + 200]) for i in range(0, len(words), 200)]
    return [*texts, None, "", "short words only"]


def test_variants_match_all_pairs(spark):
    texts = made_up_texts()
    df = spark.createDataFrame([(text, "x") for text in texts], "text string, word string").repartition(3)
    want = expected(texts)
    assert len(want) > 200 and any(form != root and form for _, form, root, *_ in want)
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    try:
        # Blocks are cut at the end of a batch too, so words that share a block in one run don't in the other.
        for size in (before, "7"):
            spark.conf.set(setting, size)
            found = find_variants(df).collect()
            assert len(found) == len(want) and set(map(tuple, found)) == want
    finally:
        spark.conf.set(setting, before)
    assert find_variants(df.where("false")).count() == 0


def test_the_vocabulary_is_never_broadcast(spark, capsys):
    words = spark.createDataFrame([("letter", 9), ("lettre", 7), ("later", 5)], "word string, n long")
    near_words(words).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
