"""Near-duplicate documents: circulant MinHash, banding, and exact Jaccard verification."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.llm.storage import groups, stored
from tallyline.llm.words import mix, sequence_hashes, split_words, text_slices
from tallyline.operators.components import connected_components

SHINGLE_WORDS = 5
# Two documents are linked when 100 * shared shingles >= 75 * all their shingles.
SIMILAR_PERCENT = 75
# A pair at the threshold agrees in one of the 32 bands of 4 coordinates but for 5 in a million.
BANDS = 32
BAND_ROWS = 4
# Bands that are solved first; they join most copies, so that the other bands have little left.
FIRST_BANDS = 4
# A block of a bucket that one task compares: so many documents or shingles on average.
BLOCK_DOCUMENTS = 4096
BLOCK_SHINGLES = 1_000_000
# Occurrences of shingles that are counted at a time, at most.
COUNTED_AT_ONCE = 1 << 20


def shingle_sets(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Distinct shingles of each text, ascending: (from row, shingles, offsets) by slices."""
    for at, to, data, offsets in text_slices(texts):
        words = split_words(data, offsets, fold_case=True)
        runs = sequence_hashes(words.hashes, SHINGLE_WORDS)
        sets = []
        for first, last in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
            if last - first >= SHINGLE_WORDS:
                own = np.sort(runs[first : last - SHINGLE_WORDS + 1])
                sets.append(own[np.concatenate(([True], own[1:] != own[:-1]))])
            else:
                sets.append(sequence_hashes(words.hashes[first:last], last - first) if last > first else runs[:0])
        yield at, np.concatenate(sets), np.cumsum([0, *map(len, sets)])


def _permute(x: np.ndarray) -> np.ndarray:
    """A fixed permutation of the 32-bit integers."""
    x = (x ^ (x >> np.uint32(16))) * np.uint32(0x7FEB352D)
    x = (x ^ (x >> np.uint32(15))) * np.uint32(0x846CA68B)
    return x ^ (x >> np.uint32(16))


def signatures(shingles: np.ndarray, starts: np.ndarray, coordinates: int) -> np.ndarray:
    """MinHash signatures, one row per coordinate, of the non-empty sets that begin at ``starts``.

    A first permutation scatters the shingles over the 32-bit integers. Coordinate k is the
    minimum of a second permutation, the same for all k, shifted circularly by k.
    """
    scattered = (mix(shingles) >> np.uint64(32)).astype(np.uint32)
    out = np.empty((coordinates, len(starts)), np.uint32)
    for k in range(coordinates):
        out[k] = np.minimum.reduceat(_permute(scattered + np.uint32(k)), starts)
    return out


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column(0)
        for at, shingles, offsets in shingle_sets(batch.column(1)):
            sizes = np.diff(offsets)
            full = np.flatnonzero(sizes)
            keys = np.zeros((2, len(sizes)), np.uint64)
            bands = np.zeros((BANDS, len(full)), np.uint64)
            if len(full):
                starts = offsets[:-1][full]
                keys[0, full] = np.add.reduceat(mix(shingles), starts)
                keys[1, full] = np.bitwise_xor.reduceat(mix(shingles + np.uint64(1)), starts)
                rows = signatures(shingles, starts, BANDS * BAND_ROWS).astype(np.uint64)
                for band in range(BANDS):
                    bands[band] = band + 1
                    for row in rows[band * BAND_ROWS : (band + 1) * BAND_ROWS]:
                        bands[band] = mix(bands[band] + row)
            ends = np.zeros(len(sizes) + 1, np.int32)
            np.cumsum((sizes > 0) * BANDS, out=ends[1:])
            yield pa.RecordBatch.from_arrays(
                [
                    ids.slice(at, len(sizes)),
                    pa.array(sizes, pa.int64()),
                    pa.array(keys[0].view(np.int64)),
                    pa.array(keys[1].view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(bands.T.ravel().view(np.int64))),
                ],
                names=["id", "n_shingles", "key_a", "key_b", "bands"],
            )


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, shingles) of the texts whose set has the expected key."""
    for batch in batches:
        expected = batch.column(2).to_numpy(zero_copy_only=False)
        for at, shingles, offsets in shingle_sets(batch.column(1)):
            ids, sets = [], []
            for i, (first, last) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)):
                own = shingles[first:last]
                if last > first and int(np.add.reduce(mix(own)).view(np.int64)) == expected[at + i]:
                    ids.append(batch.column(0)[at + i].as_py())
                    sets.append(own.tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(sets, pa.binary())], names=["id", "shingles"])


def find_links(sets: list[np.ndarray], components: np.ndarray) -> list[tuple[int, int]]:
    """Links between positions of ``sets`` that join components wherever a similar pair does.

    Counts what each set shares with all others through an inverted index. A set is left out
    once everything has come together; no more links are returned than join components.
    """
    root = np.unique(components, return_inverse=True)[1]
    sizes = np.array([len(x) for x in sets])
    values = np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    values = values[order]
    place = np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1])))
    counts = np.diff(place, append=len(values))
    del values
    value_of = np.empty(len(order), np.int32)
    value_of[order] = np.repeat(np.arange(len(counts), dtype=np.int32), counts)
    owner_by_value = np.repeat(np.arange(len(sets), dtype=np.int32), sizes)[order]
    del order
    # A shingle comes once in a set, so that many of them have no more occurrences than allowed.
    step = max(1, COUNTED_AT_ONCE // len(sets))
    ends = np.cumsum(sizes)
    links = []
    for i in range(len(sets)):
        if (root == root[i]).all():
            break
        own = value_of[ends[i] - sizes[i] : ends[i]]
        own = own[counts[own] > 1]
        if not len(own):
            continue
        shared = np.zeros(len(sets), np.int64)
        for at in range(0, len(own), step):
            part = own[at : at + step]
            n = counts[part]
            places = np.arange(n.sum()) + np.repeat(place[part] - np.cumsum(n) + n, n)
            shared += np.bincount(owner_by_value[places], minlength=len(sets))
        alike = (100 * shared >= SIMILAR_PERCENT * (sizes + sizes[i] - shared)) & (root != root[i])
        for j in np.flatnonzero(alike).tolist():
            if root[j] != root[i]:
                links.append((i, j))
                root[root == root[j]] = root[i]
    return links


def _solve_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in groups(batches, "block"):
        block = block.group_by("id").aggregate([("component", "min"), ("shingles", "min")]) if _repeats(block) else block
        names = block.column_names
        ids = block["id"].to_numpy()
        components = block["component_min" if "component_min" in names else "component"].to_numpy()
        if len(ids) < 2 or (components == components[0]).all():
            continue
        column = block["shingles_min" if "shingles_min" in names else "shingles"]
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in column]
        found = ids[np.array(find_links(sets, components), np.int64).reshape(-1, 2)]
        yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], names=["a", "b"])


def _repeats(block: pa.Table) -> bool:
    ids = block["id"].to_numpy()
    return len(np.unique(ids)) < len(ids)


def _links_in_buckets(members: DataFrame, sets: DataFrame, across_blocks: bool) -> DataFrame:
    """Verified links inside the buckets that hold more than one component.

    A large bucket is cut into random blocks. Each task gets one block or, with
    ``across_blocks``, two blocks, so that every two documents of a bucket meet somewhere.
    """
    buckets = (
        members.groupBy("bucket")
        .agg(
            F.min("component").alias("least"),
            F.max("component").alias("most"),
            F.greatest(F.ceil(F.count("*") / BLOCK_DOCUMENTS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).alias("blocks"),
        )
        .where("least < most")
        .select("bucket", "blocks")
    )
    placed = members.join(buckets, "bucket").withColumn("own", F.expr("pmod(xxhash64(id, bucket), blocks)"))
    if across_blocks:
        placed = placed.withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)")))
    else:
        placed = placed.withColumn("other", F.col("own"))
    block = F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")).alias("block")
    return (
        placed.select("id", "component", block)
        .join(sets, "id")
        .repartition("block")
        .sortWithinPartitions("block")
        .mapInArrow(_solve_blocks, "a long, b long")
    )


def near_duplicate_groups(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, n_shingles, component_id) for each row of ``documents``.

    A text's set holds its distinct runs of five words, A-Z lower-cased; a shorter text is one
    run. Documents are linked when their sets have a Jaccard similarity of 0.75 or more, and
    ``component_id`` is the smallest id that can be reached over links.

    Equal sets are merged first, so that groups of exact copies cost one row each. The others
    meet in buckets of equal signature bands, and only pairs with verified sets are linked.
    Null and blank texts have no shingles and are linked with nothing. Rows that share an id
    are judged by their own texts; rows without an id get a null component.
    """
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    prints = stored(
        texts.mapInArrow(_fingerprints, "id long, n_shingles long, key_a long, key_b long, bands array<long>"), "fingerprints"
    )
    same_set = (
        prints.where("id is not null and n_shingles > 0")
        .groupBy("key_a", "key_b")
        .agg(F.min("id").alias("first_id"), F.min("n_shingles").alias("n_shingles"), F.first("bands").alias("bands"))
    )
    same_set = stored(same_set, "distinct-sets")
    members = same_set.select(F.col("first_id").alias("id"), "key_a", "n_shingles", F.posexplode("bands").alias("band", "bucket"))
    shared = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
    members = stored(members.join(shared, "bucket"), "buckets")
    wanted = members.select("id", "key_a").distinct()
    sets = stored(
        texts.join(wanted, "id").select("id", "text", "key_a").mapInArrow(_full_sets, "id long, shingles binary"), "shingle-sets"
    )
    members = members.drop("key_a").withColumn("component", F.col("id"))
    links = stored(_links_in_buckets(members.where(F.col("band") < FIRST_BANDS), sets, across_blocks=False), "verified")
    joined = connected_components(links).withColumnRenamed("node", "id")
    members = members.drop("component").join(joined, "id", "left").withColumn("component", F.coalesce("component", "id"))
    rest = _links_in_buckets(members, sets, across_blocks=True)
    found = connected_components(links.unionByName(rest)).withColumnRenamed("node", "first_id")
    of_set = same_set.select("key_a", "key_b", "first_id").join(found, "first_id", "left")
    of_set = stored(of_set.select("key_a", "key_b", F.coalesce("component", "first_id").alias("component_id")), "components")
    return prints.join(of_set, ["key_a", "key_b"], "left").select(
        F.col("id").alias(id_column),
        "n_shingles",
        F.when(F.col("n_shingles") > 0, F.when(F.col("id").isNotNull(), F.col("component_id"))).otherwise(F.col("id")).alias("component_id"),
    )
