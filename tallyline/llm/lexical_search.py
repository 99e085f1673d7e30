"""Ranked full-text search: the best documents for each query by term weights and term counts.

Documents become vectors of impacts, one for each term that occurs in any query, and a score is
the inner product with the query's term weights. Vectors are grouped into buckets of nearly equal
length (norm). A first search over a part of the documents gives each query a score that its
k-th best document reaches at least. By the Cauchy-Schwarz inequality a query then skips every
bucket whose norm is too small. Inside a bucket, the largest impact of each term bounds what the
terms not looked at yet can add; documents that may still get far enough are scored in integers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyline.llm.storage import stored
from tallyline.llm.words import PUNCTUATION, split_words, text_slices

# Terms of documents are first looked up in a table of this many bits.
SLOTS = 1 << 22
# Norms within a bucket differ by a factor of at most 2 ** (1 / NORM_STEPS).
NORM_STEPS = 8
BUCKET_TERMS = 1 << 18
BLOCK_QUERIES = 50_000
# One document in this many takes part in the first search.
FIRST_SEARCH = 32

_BUCKETS = "array<struct<bucket: int, norm: double, parts: int>>"
_COUNTS = "id long, n long, terms array<long>, counts array<int>"


def _lists(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values))


def _term_counts(texts: DataFrame, slots: np.ndarray | None) -> DataFrame:
    """Number of terms of each (id, text), and how often each term whose slot is set occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, data, offsets in text_slices(batch.column(1)):
                words = split_words(data, offsets, fold_case=True, separators=PUNCTUATION)
                sizes = np.diff(words.first)
                terms, rows = words.hashes, np.repeat(np.arange(end - start), sizes)
                if slots is not None:
                    asked = slots[(terms % np.uint64(SLOTS)).astype(np.int64)]
                    terms, rows = terms[asked], rows[asked]
                order = np.lexsort((terms, rows))
                terms, rows = terms[order], rows[order]
                new = np.ones(len(terms), bool)
                new[1:] = (terms[1:] != terms[:-1]) | (rows[1:] != rows[:-1])
                at = np.flatnonzero(new)
                counts = np.diff(np.append(at, len(terms))).astype(np.int32)
                ends = np.searchsorted(rows[at], np.arange(end - start + 1))
                columns = [batch.column(0).slice(start, end - start), pa.array(sizes.astype(np.int64))]
                columns += [_lists(terms[at].view(np.int64), ends), _lists(counts, ends)]
                yield pa.RecordBatch.from_arrays(columns, names=["id", "n", "terms", "counts"])

    return texts.mapInArrow(count, _COUNTS)


def _impact_vectors(counts: DataFrame, documents: int, terms: int) -> DataFrame:
    """(id, bucket, norm, terms, impacts) of each document with terms of a query."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists, counted = batch.column(2), batch.column(3).flatten().to_numpy().astype(np.int64)
            offsets = np.append(0, np.cumsum(lists.value_lengths().to_numpy()))
            length = 75 + 25 * batch.column(1).to_numpy() * documents // terms
            impacts = 1_000_000_000 * counted // (1000 * counted + 12 * np.repeat(length, np.diff(offsets)))
            squares = np.append(0, np.cumsum(impacts.astype(np.float64) ** 2 / 1e12))
            norms = 1e6 * np.sqrt(np.maximum(np.diff(squares[offsets]), 1e-12)) * (1 + 1e-6)
            columns = [batch.column(0), pa.array(np.ceil(np.log2(norms) * NORM_STEPS).astype(np.int32)), pa.array(norms)]
            columns += [lists, _lists(impacts.astype(np.int32), offsets)]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "bucket", "norm", "terms", "impacts"])

    found = counts.where("id IS NOT NULL AND size(terms) > 0")
    return found.mapInArrow(weigh, "id long, bucket int, norm double, terms array<long>, impacts array<int>")


def _flat(table: pa.Table, name: str) -> np.ndarray:
    return table[name].combine_chunks().flatten().to_numpy()


def _offsets(table: pa.Table, name: str) -> np.ndarray:
    return np.append(0, np.cumsum(table[name].combine_chunks().value_lengths().to_numpy()))


def _search(queries: pa.Table, documents: pa.Table, k: int) -> pa.Table:
    """The best ``k`` documents of one bucket for each query that reach its threshold."""
    out = [np.zeros((3, 0), np.int64)]
    if queries.num_rows and documents.num_rows:
        asked, weights, asked_at = _flat(queries, "terms"), _flat(queries, "weights"), _offsets(queries, "terms")
        thresholds, names = queries["threshold"].to_numpy(), queries["query"].to_numpy()
        ids, norms = documents["id"].to_numpy(), documents["norm"].to_numpy()
        vocabulary, asked = np.unique(asked, return_inverse=True)
        terms, impacts = _flat(documents, "terms"), _flat(documents, "impacts").astype(np.int64)
        rows = np.repeat(np.arange(len(ids)), np.diff(_offsets(documents, "terms")))
        places = np.minimum(np.searchsorted(vocabulary, terms), len(vocabulary) - 1)
        known = vocabulary[places] == terms
        terms, impacts, rows = places[known], impacts[known], rows[known]
        row_at = np.searchsorted(rows, np.arange(len(ids) + 1))
        by_term = np.argsort(terms, kind="stable")
        term_at = np.searchsorted(terms[by_term], np.arange(len(vocabulary) + 1))
        largest = np.zeros(len(vocabulary))
        np.maximum.at(largest, terms, impacts)
        term_rows, term_impacts = rows[by_term], impacts[by_term].astype(np.float64)
        query_weights = np.zeros(len(vocabulary), np.int64)
        for i, (name, threshold) in enumerate(zip(names.tolist(), thresholds.tolist(), strict=True)):
            own, weight = asked[asked_at[i] : asked_at[i + 1]], weights[asked_at[i] : asked_at[i + 1]]
            order = np.argsort(-weight * largest[own], kind="stable")
            own, weight = own[order], weight[order]
            # What the terms from each place on can add at most: to any document, and for its norm.
            rest = np.append(np.cumsum((weight * largest[own])[::-1])[::-1], 0)
            rest_norm = np.append(np.sqrt(np.cumsum((weight.astype(np.float64) ** 2)[::-1])[::-1]), 0)
            needed = int(np.argmax(np.minimum(rest, rest_norm * norms.max()) < max(threshold, 1)))
            scores = np.zeros(len(ids))
            for term, factor in zip(own[:needed].tolist(), weight[:needed].tolist(), strict=True):
                part = slice(term_at[term], term_at[term + 1])
                scores[term_rows[part]] += factor * term_impacts[part]
            if len(scores) > k:
                # The k best sums so far belong to documents that reach at least as much.
                threshold = max(threshold, int(np.partition(scores, -k)[-k]))
            bound = scores + np.minimum(rest[needed], rest_norm[needed] * norms)
            left = np.flatnonzero((scores > 0) & (bound >= threshold))
            if not len(left):
                continue
            sizes = row_at[left + 1] - row_at[left]
            starts = np.cumsum(sizes) - sizes
            entries = np.repeat(row_at[left] - starts, sizes) + np.arange(sizes.sum())
            query_weights[own] = weight
            exact = np.add.reduceat(query_weights[terms[entries]] * impacts[entries], starts)
            query_weights[own] = 0
            best = np.lexsort((ids[left], -exact))[:k]
            best = best[exact[best] >= max(threshold, 1)]
            out.append(np.stack([np.full(len(best), name), ids[left[best]], exact[best]]))
    return pa.table(list(np.concatenate(out, axis=1)), names=["query", "doc_id", "score"])


def _best(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """(query, doc_id, score, rank): the best of all buckets for each query."""
    sizes = vectors.groupBy("bucket").agg(F.sum(F.size("terms")).alias("terms"), F.max("norm").alias("norm")).collect()
    # One row for each step of the norm, of which there are a few hundred at most.
    buckets = [(row.bucket, float(row.norm), -(-row.terms // BUCKET_TERMS)) for row in sizes]
    blocks = max(1, -(-queries.count() // BLOCK_QUERIES))
    listed = F.array(*[F.struct(*map(F.lit, bucket)) for bucket in buckets]).cast(_BUCKETS)
    fit = F.filter(listed, lambda bucket: F.col("query_norm") * bucket.norm >= F.col("threshold"))
    near = queries.select("*", F.inline(fit))
    near = near.withColumn("block", F.pmod(F.xxhash64("query"), F.lit(blocks)).cast("int"))
    near = near.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    own = F.filter(listed, lambda bucket: bucket.bucket == F.col("bucket"))
    placed = vectors.withColumn("part", F.pmod(F.xxhash64("id"), own[0].parts).cast("int"))
    placed = placed.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    key = ["bucket", "part", "block"]
    found = (
        near.select(*key, "query", "terms", "weights", "threshold")
        .groupBy(key)
        .cogroup(placed.select(*key, "id", "norm", "terms", "impacts").groupBy(key))
        .applyInArrow(lambda asking, documents: _search(asking, documents, k), "query long, doc_id long, score long")
    )
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def rank_documents(
    documents: DataFrame,
    queries: DataFrame,
    k: int,
    id_column: str = "doc_id",
    text_column: str = "text",
    query_id_column: str = "item_id",
    query_text_column: str = "text",
) -> DataFrame:
    """(query id, rank, doc_id, score): the ``k`` best documents with a score above 0 for each query.

    Terms are runs of letters, digits and all characters beyond ASCII; only A-Z match their
    lower case. A term weighs the more the fewer documents hold it, its repeats in a document
    count less and less, and long documents need more of them. Equal scores are ranked by id.

    A null text has no terms. Documents without an id count in the statistics but can't be
    named, so they aren't returned; rows that repeat an id are documents of their own. Queries
    that repeat both id and text are one query. Terms are compared by 64-bit hashes.
    """
    spark = documents.sparkSession
    asked = queries.select(F.col(query_id_column).alias("name"), F.col(query_text_column).alias("query_text")).distinct()
    asked = stored(asked.withColumn("id", F.monotonically_increasing_id()), "queries")
    query_terms = stored(_term_counts(asked.select("id", "query_text"), None), "query-terms")
    vocabulary = query_terms.select(F.explode("terms").alias("term")).distinct()
    taken = vocabulary.select(F.expr(f"CAST(term & {SLOTS - 1} AS INT)").alias("slot")).distinct().toArrow()
    slots = np.zeros(SLOTS, bool)
    slots[taken["slot"].to_numpy()] = True

    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    counts = stored(_term_counts(texts, slots), "term-counts")
    total = counts.agg(F.count_if(F.col("n") > 0).alias("documents"), F.sum("n").alias("terms")).first()
    if not total["terms"]:
        return spark.createDataFrame([], f"{query_id_column} {asked.schema['name'].dataType.simpleString()}, rank int, doc_id long, score long")
    frequency = counts.select(F.explode("terms").alias("term")).groupBy("term").count()
    weight = F.floor(1000 * F.log((2 * F.lit(total["documents"]) + 2) / (2 * F.col("count") + 1)))
    weights = frequency.join(vocabulary, "term", "left_semi").select("term", weight.alias("weight")).where("weight > 0")
    entries = query_terms.select("id", F.explode(F.arrays_zip("terms", "counts")).alias("entry"))
    entries = entries.select("id", F.col("entry.terms").alias("term"), F.col("entry.counts").alias("repeats")).join(weights, "term")
    weighted = F.struct("term", (F.col("weight") * F.col("repeats")).alias("weight"))
    vectors = entries.groupBy(F.col("id").alias("query")).agg(F.collect_list(weighted).alias("entries"))
    norm = F.sqrt(F.aggregate("entries.weight", F.lit(0.0), lambda total, x: total + x * x)) * (1 + 1e-6)
    vectors = stored(
        vectors.select("query", F.col("entries.term").alias("terms"), F.col("entries.weight").alias("weights"), norm.alias("query_norm")),
        "query-vectors",
    )
    impacts = stored(_impact_vectors(counts, total["documents"], total["terms"]), "impact-vectors")
    sample = impacts.where(F.pmod(F.xxhash64("id"), F.lit(FIRST_SEARCH)) == 0)
    first = _best(vectors.withColumn("threshold", F.lit(0).cast("long")), sample, k)
    reached = first.where(F.col("rank") == k).select("query", F.col("score").alias("threshold"))
    best = _best(vectors.join(reached, "query", "left").fillna(0, ["threshold"]), impacts, k)
    named = best.join(asked.select(F.col("id").alias("query"), F.col("name").alias(query_id_column)), "query")
    return named.select(query_id_column, "rank", "doc_id", "score")
