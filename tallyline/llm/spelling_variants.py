"""Groups spellings of one word: rare words and the frequent ones that they differ from by a letter.

Every word is a vector of letter counts. One inserted, deleted or replaced letter moves it by a
squared distance of at most 2, and products of blocks of such vectors (Gram matrices) give the
distances of all their words at once. Only pairs within that distance are compared letter by
letter.

Blocks hold words of one length whose letters fall into a few classes equally often. One edit
changes these numbers in few ways, so that a block only meets itself and some blocks of the same
length or one letter less. The part of all pairs that is looked at shrinks with every class.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import combinations, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.llm.storage import stored

# Runs of Latin letters with or without accents.
LETTER_RUN = "[A-Za-zÀ-ÿ]"
LETTER_CLASSES = 6
BLOCK_WORDS = 1024
BLOCK_LETTERS = 1 << 18
# A task counts words until it holds this many different ones, then hands them on.
COUNTED_WORDS = 200_000

# Letters a-z and the small accented ones have different remainders; others only cost time.
_LETTERS = 96
_CLASS_KEYS = np.random.default_rng(61).integers(1, 2**63, LETTER_CLASSES, dtype=np.uint64)


def _count_words(texts: DataFrame, least_letters: int) -> DataFrame:
    run = re.compile(f"{LETTER_RUN}{{{least_letters},}}")

    def table(found: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], names=["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Counter()
        for batch in batches:
            for text in batch.column(0):
                # Bytes change case in ASCII only.
                found.update(run.findall((text.as_py() or "").encode().lower().decode()))
                if len(found) > COUNTED_WORDS:
                    yield table(found)
                    found = Counter()
        yield table(found)

    return texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds a key of the word's length and letter classes."""
    for batch in batches:
        words = batch.column(0).to_pylist()
        letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        lengths = np.array([len(word) for word in words], np.int64)
        at = np.repeat(np.arange(len(words)), lengths) * LETTER_CLASSES + letters % LETTER_CLASSES
        classes = np.bincount(at, minlength=len(words) * LETTER_CLASSES).reshape(-1, LETTER_CLASSES).astype(np.uint64)
        cells = (classes * _CLASS_KEYS).sum(axis=1, dtype=np.uint64).view(np.int64)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(lengths), pa.array(cells)], names=["word", "n", "length", "cell"])


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cuts words sorted by cell into blocks."""
    for batch in batches:
        cells, lengths = batch.column(3).to_numpy(), batch.column(2).to_numpy()
        cuts = []
        for start, end in _runs(cells):
            step = int(max(1, min(BLOCK_WORDS, BLOCK_LETTERS // lengths[start:end].max())))
            cuts += range(start, end, step)
        offsets = pa.array([*cuts, batch.num_rows], pa.int32())
        lists = [pa.ListArray.from_arrays(offsets, column) for column in batch.columns[:2]]
        yield pa.RecordBatch.from_arrays([pa.array(cells[np.array(cuts, np.int64)]), *lists], names=["cell", "words", "counts"])


def _runs(values: np.ndarray) -> list[tuple[int, int]]:
    cuts = [0, *(np.flatnonzero(values[1:] != values[:-1]) + 1).tolist(), len(values)]
    return [(a, b) for a, b in zip(cuts[:-1], cuts[1:], strict=True) if a < b]


def _to_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sends each block to all cells it has to meet, each pair of cells once.

    These are its own, those of words with a letter less, and those of equally long words with
    one letter of another class.
    """
    keys = [int(key) for key in _CLASS_KEYS]
    steps = [0, *(-key for key in keys), *(b - a for a, b in combinations(keys, 2))]
    for batch in batches:
        cells = batch.column(0).to_numpy().view(np.uint64)
        for step in steps:
            moved = (cells + np.uint64(step % 2**64)).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(moved), *batch.columns], names=["cell", "from_cell", "others", "other_counts"])


def _letters(words: list[str], width: int) -> np.ndarray:
    """Code points, a row for each word, filled up with zeros."""
    return np.array(words, f"U{width}").view(np.uint32).reshape(len(words), width)


def _letter_counts(letters: np.ndarray) -> np.ndarray:
    rows, places = np.nonzero(letters)
    at = rows * _LETTERS + letters[rows, places] % _LETTERS
    # Squared lengths must be exact.
    kind = np.float32 if letters.shape[1] < 4000 else np.float64
    return np.bincount(at, minlength=len(letters) * _LETTERS).reshape(-1, _LETTERS).astype(kind)


def _near(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of all pairs of different words that one inserted or replaced letter tells apart.

    A word of ``right`` has as many letters as those of ``left`` or one more. Equal words count too.
    """
    a, b = _letter_counts(left), _letter_counts(right)
    away = (a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * (a @ b.T)
    i, j = np.nonzero(away <= 2)
    near = np.zeros(len(i), bool)
    step = max(1, BLOCK_LETTERS // left.shape[1])
    for at in range(0, len(i), step):
        one, other = left[i[at : at + step]], right[j[at : at + step]]
        same = one == other
        ahead = np.logical_and.accumulate(same, axis=1).sum(1)
        shifted = np.logical_and.accumulate((one[:, :-1] == other[:, 1:])[:, ::-1], axis=1).sum(1)
        # Both end in zeros, so the second condition only holds for a word with a letter more.
        near[at : at + step] = ((~same).sum(1) == 1) | (ahead + shifted >= one.shape[1] - 1)
    return i[near], j[near]


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(word, near, near_n) in both directions for all near words of two blocks."""
    for batch in batches:
        # A word is in one block only, so the first one names the block.
        for _, meetings in groupby(batch.to_pylist(), key=lambda row: row["words"][0]):
            gathered: list[dict] = []
            for row in meetings:
                gathered.append(row)
                if sum(len(other["others"]) for other in gathered) >= 4 * BLOCK_WORDS:
                    yield _pairs(gathered)
                    gathered = []
            if gathered:
                yield _pairs(gathered)


def _pairs(meetings: list[dict]) -> pa.RecordBatch:
    words, counts = meetings[0]["words"], np.array(meetings[0]["counts"], np.int64)
    others = [word for row in meetings for word in row["others"]]
    other_counts = np.concatenate([np.array(row["other_counts"], np.int64) for row in meetings])
    # In the block itself, each word only meets those after it.
    first = np.full(len(others), -1)
    at = 0
    for row in meetings:
        if row["others"][0] == words[0]:
            first[at : at + len(words)] = np.arange(len(words))
        at += len(row["others"])
    width = max(map(len, (*words, *others))) + 1
    i, j = _near(_letters(words, width), _letters(others, width))
    kept = (first[j] < 0) | (i < first[j])
    i, j = i[kept], j[kept]
    one, other = np.array(words, object)[i], np.array(others, object)[j]
    columns = [np.concatenate([one, other]), np.concatenate([other, one]), np.concatenate([other_counts[j], counts[i]])]
    return pa.RecordBatch.from_arrays(
        [pa.array(column, kind) for column, kind in zip(columns, (pa.string(), pa.string(), pa.int64()), strict=True)],
        names=["word", "near", "near_n"],
    )


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, near_n) for all pairs of ``words`` (word, n) that one edit tells apart."""
    placed = words.mapInArrow(_cells, "word string, n long, length long, cell long")
    sorted_words = placed.repartition("cell").sortWithinPartitions("cell", "word")
    blocks = stored(sorted_words.mapInArrow(_blocks, "cell long, words array<string>, counts array<long>"), "word-blocks")
    sent = blocks.mapInArrow(_to_cells, "cell long, from_cell long, others array<string>, other_counts array<long>")
    # Packed lists look small to the optimizer, but a broadcast would unpack all of them in the driver.
    met = blocks.alias("own").hint("merge").join(sent, "cell").where("own.cell <> from_cell OR words[0] <= others[0]")
    return met.select("words", "counts", "others", "other_counts").mapInArrow(_meet, "word string, near string, near_n long")


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): where the forms lead from each word that has one.

    ``forms`` has the columns word and root. A form is several times as frequent as its word, so
    chains are short and end.
    """
    while True:
        onward = forms.select(F.col("word").alias("root"), F.col("root").alias("later"))
        forms = stored(forms.join(onward, "root", "left"), "forms")
        moved = forms.where("later IS NOT NULL").limit(1).count()
        forms = forms.select("word", F.coalesce("later", "root").alias("root"))
        if not moved:
            return forms


def spelling_variants(
    texts: DataFrame, text_column: str = "text", least_letters: int = 6, least_count: int = 5, dominance: int = 5
) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for each frequent word of ``texts``.

    Words are runs of Latin letters with A-Z in lower case, of at least ``least_letters`` letters
    and with at least ``least_count`` occurrences, ``n``, in all texts together. ``n_near`` counts
    the words that one inserted, deleted or replaced letter makes of it. The most frequent of
    these, then the first in code-point order, is its ``form`` if it occurs at least ``dominance``
    times as often. ``root`` is where the forms lead to, the word itself if it has none. A null
    text has no words.
    """
    words = stored(_count_words(texts.select(text_column), least_letters).where(F.col("n") >= least_count), "words")
    first = F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("first")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), first)
    is_form = -F.col("first.rank") >= dominance * F.col("n")
    found = words.join(near, "word", "left").select(
        "word",
        F.when(is_form, F.col("first.near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, -F.col("first.rank")).alias("form_n"),
    )
    found = stored(found, "word-forms")
    roots = _roots(found.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    named = found.join(roots, "word", "left")
    return named.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
