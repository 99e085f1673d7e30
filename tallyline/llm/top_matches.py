"""Exact top-k search by inner product: a join over Voronoi cells with bounds from summaries.

A few pivots divide the vectors into cells. For queries q of a cell with pivot p and radius R,
q.x = p.x + (q - p).x is at most p.x + R|x|. Summaries of all cells give a score that the k-th
best match of every query in the cell reaches at least, so a vector is only sent to the cells
where its bound gets that far. Each task then scores a block of queries against a block of
vectors, and the best of all blocks are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from tallyline.llm.storage import stored

PIVOTS = 8
BLOCK_QUERIES = 4096
BLOCK_VECTORS = 16384


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length, stored as the bytes of 64-bit floats."""
    return np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(len(column), -1)


def _threshold(pivots: np.ndarray, cells: dict[int, tuple[int, float]], cell: int, radius: float, k: int) -> float:
    """A score that the k best matches of every query within ``radius`` of a pivot reach."""
    scores = []
    for other, (count, reach) in cells.items():
        norm = np.linalg.norm(pivots[other])
        least = pivots[cell] @ pivots[other] - radius * norm - (np.linalg.norm(pivots[cell]) + radius) * reach
        scores.append((least, count))
    have = 0
    for least, count in sorted(scores, reverse=True):
        have += count
        if have > k:  # one of them may be the query itself
            return least - 1e-6 * (1 + abs(least))
    return -np.inf


def _best(queries: pa.Table, vectors: pa.Table, k: int) -> pa.Table:
    names = ["query_id", "vec_id", "score"]
    if not queries.num_rows or not vectors.num_rows:
        return pa.table([pa.array([], pa.int64())] * 3, names=names)
    vectors = vectors.sort_by("id")
    ids, own = vectors["id"].to_numpy(), queries["id"].to_numpy()
    scores = _matrix(queries["vector"]) @ _matrix(vectors["vector"]).T
    out = []
    for row, query in zip(scores, own.tolist(), strict=True):
        fit = ids != query
        if fit.sum() > k:
            limit = np.partition(row[fit], -k)[-k]
            fit &= row >= limit
        at = np.flatnonzero(fit)
        # A stable sort leaves equal scores in the order of their ids.
        at = at[np.argsort(-row[at], kind="stable")][:k]
        out.append((np.full(len(at), query), ids[at], row[at].astype(np.int64)))
    return pa.table([np.concatenate(x) for x in zip(*out, strict=True)], names=names)


def top_matches(vectors: DataFrame, is_query: Column, k: int, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` best matches of each query, itself left out.

    Component x counts as floor(64 * x), and the score is the inner product, exact up to 2**53.
    Ties go to the smaller id; a query with fewer candidates gets all. Left out are rows
    without an id and vectors that are null, hold null or non-finite components, or differ
    from the most frequent length. Rows that repeat an id count as candidates of their own.
    """
    sound = vectors.where(
        F.col(id_column).isNotNull()
        & F.col(vector_column).isNotNull()
        & F.forall(vector_column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    ).select(
        F.col(id_column).cast("long").alias("id"),
        F.coalesce(is_query, F.lit(False)).alias("is_query"),
        F.transform(vector_column, lambda x: F.floor(x.cast("double") * 64).cast("double")).alias("vector"),
    )
    lengths = sound.groupBy(F.size("vector").alias("width")).count().where("width > 0")
    usual = lengths.orderBy(F.desc("count"), F.desc("width")).first()
    empty = sound.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    if not usual:
        return empty
    width = usual["width"]
    sound = sound.where(F.size("vector") == width)
    chosen = sound.select("vector").distinct().orderBy(F.xxhash64("vector"), "vector").limit(PIVOTS).collect()
    pivots = np.array([row[0] for row in chosen])

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.asarray(batch.column(2).flatten()).reshape(batch.num_rows, width)
            away = np.sqrt(np.maximum(((values[:, None] - pivots) ** 2).sum(2), 0))
            cell = away.argmin(1)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    batch.column(1),
                    pa.array(cell.astype(np.int32)),
                    pa.array(away[np.arange(len(cell)), cell]),
                    pa.array([row.tobytes() for row in values], pa.binary()),
                ],
                names=["id", "is_query", "cell", "away", "vector"],
            )

    placed = stored(sound.mapInArrow(assign, "id long, is_query boolean, cell int, away double, vector binary"), "cells")
    summary = placed.groupBy("cell").agg(
        F.count("*").alias("n"), F.max("away").alias("reach"), F.count_if("is_query").alias("queries"),
        F.max(F.when(F.col("is_query"), F.col("away"))).alias("radius"),
    ).collect()  # one row for each pivot
    cells = {row.cell: (row.n, row.reach) for row in summary}
    asked = [(row.cell, row.radius, _threshold(pivots, cells, row.cell, row.radius, k), row.queries) for row in summary if row.queries]
    if not asked:
        return empty
    blocks = -(-sum(n for n, _ in cells.values()) // BLOCK_VECTORS)
    chunks = {cell: -(-n // BLOCK_QUERIES) for cell, _, _, n in asked}

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            values = _matrix(batch.column(1))
            norms = np.linalg.norm(values, axis=1)
            for cell, radius, threshold, _ in asked:
                at = pa.array(np.flatnonzero(values @ pivots[cell] + radius * norms >= threshold))
                part = batch.take(at)
                for chunk in range(chunks[cell]):
                    place = [pa.array(np.full(len(at), x, np.int32)) for x in (cell, chunk)]
                    yield pa.RecordBatch.from_arrays([*place, *part.columns], names=["cell", "chunk", "id", "vector"])

    key = ["cell", "chunk", "block"]
    sent = placed.select("id", "vector").mapInArrow(send, "cell int, chunk int, id long, vector binary")
    sent = sent.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)))
    chunk_count = F.create_map(*[F.lit(x) for pair in chunks.items() for x in pair])
    queries = placed.where("is_query").select(
        "cell",
        F.pmod(F.xxhash64("id"), chunk_count[F.col("cell")]).cast("int").alias("chunk"),
        "id",
        "vector",
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"),
    )
    best = (
        queries.groupBy(key)
        .cogroup(sent.groupBy(key))
        .applyInArrow(lambda asking, found: _best(asking, found, k), "query_id long, vec_id long, score long")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
