"""Removes passages that an earlier document has too, found with compressed full-text indexes.

A window is a run of 50 consecutive words. Each window has an anchor, the smallest hash among
its runs of 20 words, and equal windows have equal anchors. Neighbouring windows with one
anchor form a passage. Passages that several documents share word for word are settled by
their first owner. The others are routed by anchor to index shards: every shard holds the
distinct passages of its anchors and streams them through its index.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.llm.fm_index import earlier_matches
from tallyline.llm.storage import groups, stored
from tallyline.llm.words import mix, sequence_hashes, split_words, text_slices

WINDOW_WORDS = 50
ANCHOR_WORDS = 20
# Windows of one passage; only texts that repeat themselves have more with one anchor.
PASSAGE_WINDOWS = 64
# Words of one index shard. An anchor with more is cut into blocks that meet in pairs.
SHARD_WORDS = 1_000_000

_SCAN = (
    "id long, row long, n_words long, kept_sha256 string, "
    "anchors array<long>, digests array<long>, starts array<int>, sizes array<int>"
)


def _smallest_in(hashes: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive hashes."""
    least, have = hashes, 1
    while have < width:
        step = min(have, width - have)
        least = np.minimum(least[:-step], least[step:])
        have += step
    return least


def passages(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, ...]:
    """(text, anchor, digest, first word within the text, words) of all passages of some texts."""
    none = np.zeros(0, np.int64)
    if len(hashes) < WINDOW_WORDS:
        return none, none.view(np.uint64), none.view(np.uint64), none, none
    windows = sequence_hashes(hashes, WINDOW_WORDS)
    anchors = _smallest_in(sequence_hashes(hashes, ANCHOR_WORDS), WINDOW_WORDS - ANCHOR_WORDS + 1)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))[: len(windows)]
    at = np.flatnonzero(np.arange(len(windows)) + WINDOW_WORDS <= first[text + 1])
    if not len(at):
        return none, none.view(np.uint64), none.view(np.uint64), none, none
    text, anchors = text[at], anchors[at]
    new = np.concatenate(([True], (text[1:] != text[:-1]) | (anchors[1:] != anchors[:-1])))
    start = np.flatnonzero(new)
    new |= (np.arange(len(at)) - np.repeat(start, np.diff(np.append(start, len(at))))) % PASSAGE_WINDOWS == 0
    start = np.flatnonzero(new)
    size = np.diff(np.append(start, len(at)))
    place = (np.arange(len(at)) - np.repeat(start, size)).astype(np.uint64)
    digests = np.add.reduceat(mix(windows[at] + place), start)
    return text[start], anchors[start], digests, at[start] - first[text[start]], size + WINDOW_WORDS - 1


def _joined(words: list[bytes]) -> str:
    return hashlib.sha256(b" ".join(words)).hexdigest()


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, to, data, offsets in text_slices(batch.column(2)):
            words = split_words(data, offsets)
            text, anchors, digests, starts, sizes = passages(words.hashes, words.first)
            ends = pa.array(np.searchsorted(text, np.arange(to - at + 1)).astype(np.int32))
            whole = data.tobytes()
            cuts = offsets.tolist()
            columns = [
                batch.column(0).slice(at, to - at),
                batch.column(1).slice(at, to - at),
                pa.array(np.diff(words.first), pa.int64()),
                pa.array([_joined(whole[a:b].split()) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]),
                *(
                    pa.ListArray.from_arrays(ends, pa.array(x))
                    for x in (anchors.view(np.int64), digests.view(np.int64), starts.astype(np.int32), sizes.astype(np.int32))
                ),
            ]
            yield pa.RecordBatch.from_arrays(
                columns, names=["id", "row", "n_words", "kept_sha256", "anchors", "digests", "starts", "sizes"]
            )


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word hashes of the places (struct of anchor, digest, start, size) of each text."""
    for batch in batches:
        places = batch.column(1)
        for at, to, data, offsets in text_slices(batch.column(0)):
            words = split_words(data, offsets)
            rows = []
            for i in range(at, to):
                first = words.first[i - at]
                for place in places[i].as_py():
                    start = first + place["start"]
                    rows.append((place["anchor"], place["digest"], words.hashes[start : start + place["size"]].tobytes()))
            anchors, digests, cut = zip(*rows, strict=True) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchors, pa.int64()), pa.array(digests, pa.int64()), pa.array(cut, pa.binary())],
                names=["anchor", "digest", "words"],
            )


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Whole groups of one block, gathered up to the size of an index shard."""
    held, size = [], 0
    for group in groups(batches, "block"):
        more = group["words"].nbytes // 8
        if held and size + more > SHARD_WORDS:
            yield pa.concat_tables(held)
            held, size = [], 0
        held.append(group)
        size += more
    if held:
        yield pa.concat_tables(held)


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parts of each passage that a document with a smaller id has too."""
    for shard in _shards(batches):
        words = [np.frombuffer(x.as_buffer(), np.uint64) for x in shard["words"]]
        owners = np.unique(shard["first_id"].to_numpy(), return_inverse=True)[1].astype(np.int32)
        sizes = np.array([len(x) for x in words])
        sequence, start, end = earlier_matches(np.concatenate(words), sizes, owners, WINDOW_WORDS)
        yield pa.RecordBatch.from_arrays(
            [
                shard["anchor"].combine_chunks().take(pa.array(sequence)),
                shard["digest"].combine_chunks().take(pa.array(sequence)),
                pa.array(start, pa.int64()),
                pa.array(end, pa.int64()),
            ],
            names=["anchor", "digest", "from", "to"],
        )


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, removed, kept = [], [], []
        for row, text, spans in zip(*batch.columns, strict=True):
            words = text.as_py().encode().split()
            keep = np.ones(len(words), bool)
            for span in spans.as_py():
                keep[span["from"] : span["to"]] = False
            rows.append(row.as_py())
            removed.append(int(len(words) - keep.sum()))
            kept.append(_joined([words[i] for i in np.flatnonzero(keep).tolist()]))
        yield pa.RecordBatch.from_arrays(
            [pa.array(rows, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
            names=["row", "n_removed", "new_sha256"],
        )


def remove_repeated_passages(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, n_words, n_removed, removed, kept_sha256) for each row of ``documents``.

    Removes each word that lies in a window of 50 words which also starts in a document with a
    smaller id. Windows are judged on the input, not on what is left. ``removed`` lists the
    spans of removed words (from, to; they may overlap), and ``kept_sha256`` is the digest of
    the other words, joined by spaces. Nothing is removed for repeats within one document or
    among rows with one id. Null texts have no words; rows without an id neither lose words
    nor count as earlier documents.
    """
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).select(
        "id", F.xxhash64("id", "text").alias("row"), "text"
    )
    scan = stored(texts.mapInArrow(_scan, _SCAN), "passages")
    found = scan.where("id is not null").selectExpr(
        "id", "row", "inline(arrays_zip(anchors, digests, starts, sizes)) as (anchor, digest, start, size)"
    )
    distinct = found.groupBy("anchor", "digest").agg(
        F.min(F.struct("id", "row", "start", "size")).alias("place"), F.max("id").alias("last_id")
    )
    anchors = (
        distinct.groupBy("anchor")
        .agg(
            F.min("place.id").alias("least"),
            F.max("last_id").alias("most"),
            F.count("*").alias("variants"),
            F.ceil(F.sum("place.size") / SHARD_WORDS).alias("blocks"),
        )
        .where("least < most")
    )
    shared = stored(
        distinct.join(anchors.select("anchor", "variants", "blocks"), "anchor").where("variants > 1 or place.id < last_id"),
        "shared-passages",
    )
    owners = shared.select("anchor", "digest", F.col("place.id").alias("first_id"), "variants", "blocks")
    copies = stored(found.join(owners.drop("blocks"), ["anchor", "digest"]), "passage-copies")
    affected = stored(texts.join(copies.select("row").distinct(), "row").dropDuplicates(["row"]), "affected-texts")

    places = (
        shared.where("variants > 1")
        .groupBy(F.col("place.row").alias("row"))
        .agg(F.collect_list(F.struct("anchor", "digest", "place.start", "place.size")).alias("places"))
    )
    variants = affected.join(places, "row").select("text", "places").mapInArrow(_cut_out, "anchor long, digest long, words binary")
    block = F.xxhash64("anchor", F.least("own", "other"), F.greatest("own", "other")).alias("block")
    matches = (
        variants.join(owners, ["anchor", "digest"])
        .withColumn("own", F.expr("pmod(digest, blocks)"))
        .withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)")))
        .select(block, "anchor", "digest", "first_id", "words")
        .repartition("block")
        .sortWithinPartitions("block")
        .mapInArrow(_search, "anchor long, digest long, from long, to long")
    )
    parts = matches.groupBy("anchor", "digest").agg(F.collect_set(F.struct("from", "to")).alias("parts"))
    spans = (
        copies.join(parts, ["anchor", "digest"], "left")
        .select(
            "row",
            F.expr(
                "case when id > first_id then array(struct(bigint(start) as from, bigint(start + size) as to)) "
                "else transform(parts, x -> struct(x.from + start as from, x.to + start as to)) end"
            ).alias("spans"),
        )
        .where("spans is not null")
        .groupBy("row")
        .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("spans")))).alias("removed"))
    )
    spans = stored(spans, "removed-spans")
    changed = affected.join(spans, "row").select("row", "text", "removed")
    changed = changed.mapInArrow(_remove, "row long, n_removed long, new_sha256 string").join(spans, "row")
    return scan.join(changed, "row", "left").select(
        F.col("id").alias(id_column),
        "n_words",
        F.coalesce("n_removed", F.lit(0)).cast("long").alias("n_removed"),
        F.coalesce("removed", F.expr("cast(array() as array<struct<from: long, to: long>>)")).alias("removed"),
        F.coalesce("new_sha256", "kept_sha256").alias("kept_sha256"),
    )
