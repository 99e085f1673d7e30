"""Stages of the corpus pipeline on small documents."""

import random
from collections import Counter, defaultdict

import corpus_pipeline
from tallyline.llm.source_mix import mix_sources

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def document(i, text, source="s"):
    return (i, text, "en", source, None if text is None else len(text))


def test_mix_emits_whole_documents_near_the_targets(spark):
    rng = random.Random(5)
    # Made-up texts; their line breaks must survive.
    texts = ["\n".join(f"w{i} {k}" for k in range(rng.choice([3, 20, 900]))) for i in range(90)]
    docs = spark.createDataFrame([document(i, text, f"s{i % 3}") for i, text in enumerate(texts)], SCHEMA)
    found = corpus_pipeline.mix(spark, docs, "").collect()
    assert all(r.text == texts[r.doc_id] and r.n_chars == len(r.text) for r in found)
    assert max(Counter(r.doc_id for r in found).values()) <= 3
    words = defaultdict(int)
    for r in found:
        words[r.source] += len(r.text.split())
    targets = {r.source: r.target for r in mix_sources(docs).collect()}
    assert all(abs(words[s] - target) <= 901 for s, target in targets.items())


def test_repeated_and_missing_ids(spark):
    # Made-up texts.
    long = [f"{x}{k}" for x in "ab" for k in range(60)]
    near = " ".join([*long[:-1], "end"])
    long = " ".join(long)
    rows = [document(1, "one text")] * 6 + [document(None, "no id")] * 5 + [document(None, "no  id "), document(1, "other text")]
    rows += [document(7, long), document(1, near), document(None, near + " more"), document(None, "x " + long), document(None, None)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    single = corpus_pipeline.drop_exact_copies(spark, docs, "")
    expected = {(r[0], r[1]) for r in rows} - {(None, "no id")}
    assert Counter((r.doc_id, r.text) for r in single.collect()) == Counter(expected)
    apart = corpus_pipeline.drop_near_copies(spark, single, "")
    expected -= {(7, long), (None, near + " more"), (None, "x " + long)}
    assert Counter((r.doc_id, r.text) for r in apart.collect()) == Counter(expected)
    assert apart.columns == single.columns == docs.columns
    copies = Counter((r.doc_id, r.text) for r in corpus_pipeline.mix(spark, docs, "").collect())
    given = Counter((r[0], r[1]) for r in rows)
    assert copies and all(n <= 3 * given[key] for key, n in copies.items())
    assert sum(n * len((text or "").split()) for (_, text), n in copies.items()) == sum(len((r[1] or "").split()) for r in rows)


def test_extra_columns_pass_unchanged(spark, sf0001):
    columns = ["toxicity", "row", "ROW_", "group", "place", "key"]
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").limit(50)
    for column in columns:
        docs = docs.withColumn(column, docs.doc_id.cast("string"))
    for stage in (corpus_pipeline.drop_toxic, corpus_pipeline.drop_exact_copies, corpus_pipeline.drop_near_copies, corpus_pipeline.mix):
        found = stage(spark, docs, sf0001)
        assert found.columns == docs.columns
        rows = found.collect()
        assert rows and all(row[column] == str(row.doc_id) for row in rows for column in columns)
        assert stage(spark, docs.where("false"), sf0001).count() == 0


def test_no_task_encodes_and_decodes_at_once(spark):
    docs = spark.createDataFrame([document(1, "some text"), document(2, None)], SCHEMA)
    found = corpus_pipeline.tokenize(spark, docs, "")
    assert {r.doc_id: r.text for r in found.collect()} == {1: "some text", 2: ""}
    assert found._jdf.queryExecution().executedPlan().toString().count("MapInArrow") == 1
