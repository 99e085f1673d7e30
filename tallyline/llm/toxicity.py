"""Toxic texts: a linear softmax over averaged subword embeddings, trained with numpy.

A word is the bag of its character 3- to 5-grams, word ends included, so a misspelling or an
unseen form shares most vectors with the words it resembles. A passage averages its words. A
text is as toxic as its most toxic passage, so one insult in a long text still counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.llm.words import text_slices

# Documents of each class that the classifier is fitted on, and the longest of them in characters.
TRAINING_DOCUMENTS = 1500
TRAINING_CHARACTERS = 200_000
# Passages drawn from the documents of each class.
TRAINING_PASSAGES = 20_000
PASSAGE_WORDS = 5
BUCKET_BITS = 17
DIMENSIONS = 8
GRAMS = (3, 4, 5)

_CODES = np.random.default_rng(7).integers(1, 2**32, 256, dtype=np.uint32)
_CODES[65:91] = _CODES[97:123]
_CODES[[9, 10, 11, 12, 13, 32]] = 0


class _Subwords:
    """Hashed character n-grams of some texts, by position, with their words and passages."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        texts = len(offsets) - 1
        codes = np.zeros(len(data) + texts + 1 + max(GRAMS), np.uint32)
        codes[np.arange(len(data)) + np.repeat(np.arange(1, texts + 1), np.diff(offsets))] = _CODES[data]
        letter = codes != 0
        n = len(codes) - max(GRAMS)
        starts = np.flatnonzero(letter[1:n] & ~letter[: n - 1])
        hashes, valid = codes[:n] * np.uint32(0x01000193) + codes[1 : n + 1], letter[1 : n + 1]
        self.buckets, self.valid = [], []
        for size in GRAMS:
            hashes = hashes * np.uint32(0x01000193) + codes[size - 1 : size - 1 + n]
            if size > GRAMS[0]:
                valid = valid & letter[size - 2 : size - 2 + n]
            mixed = (hashes ^ (hashes >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
            self.buckets.append((mixed >> np.uint32(32 - BUCKET_BITS)).astype(np.int32))
            self.valid.append(valid)
        self.starts = starts
        self.first_word = np.searchsorted(starts, offsets + np.arange(texts + 1))
        words = np.diff(self.first_word)
        passages = -(-words // PASSAGE_WORDS)
        self.first_passage = np.concatenate(([0], np.cumsum(passages)))
        order = np.arange(self.first_passage[-1]) - np.repeat(self.first_passage[:-1], passages)
        self.passage_starts = np.repeat(self.first_word[:-1], passages) + order * PASSAGE_WORDS
        self.passage_words = np.diff(np.append(self.passage_starts, len(starts)))
        self.counts = np.add.reduceat(np.sum(self.valid, axis=0), starts) if len(starts) else np.zeros(0, np.int64)

    def passage_means(self, weights: np.ndarray) -> np.ndarray:
        """Mean over the words of each passage of the mean weight of their n-grams."""
        if not len(self.starts):
            return np.zeros(0)
        total = np.zeros(len(self.valid[0]))
        for bucket, valid in zip(self.buckets, self.valid, strict=True):
            total += weights[bucket] * valid
        words = np.add.reduceat(total, self.starts) / np.maximum(self.counts, 1)
        return np.add.reduceat(words, self.passage_starts) / self.passage_words

    def features(self, passages: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(passage order, bucket, share) of each n-gram in the given ascending passages."""
        rank = np.full(len(self.passage_starts) + 1, -1)
        rank[passages] = np.arange(len(passages))
        passage_of_word = np.repeat(np.arange(len(self.passage_starts)), self.passage_words)
        word = np.zeros(len(self.valid[0]), np.int64)
        word[self.starts] = 1
        word = np.maximum(np.cumsum(word) - 1, 0)
        wanted = rank[passage_of_word[word]]
        out = []
        for bucket, valid in zip(self.buckets, self.valid, strict=True):
            at = np.flatnonzero(valid & (wanted >= 0))
            share = 1 / (self.counts[word[at]] * self.passage_words[passage_of_word[word[at]]])
            out.append((wanted[at].astype(np.int32), bucket[at], share.astype(np.float32)))
        return tuple(np.concatenate(x) for x in zip(*out, strict=True))


class ToxicityModel:
    """Fitted by ``fit``; scores texts with one weight for each n-gram bucket."""

    def __init__(self, weights: np.ndarray, slope: float, shift: float, blank: float):
        self.weights, self.slope, self.shift, self.blank = weights, slope, shift, blank

    @classmethod
    def fit(cls, texts: list[str], toxic: np.ndarray, share: float) -> ToxicityModel:
        """Fits on texts with 0/1 labels; ``share`` is the share of toxic texts among all."""
        share = min(max(share, 1e-6), 1 - 1e-6)
        weights = np.zeros(1 << BUCKET_BITS)
        if not len(texts) or toxic.all() or not toxic.any():
            return cls(weights, 0.0, float(np.log(share / (1 - share))), share)
        rng = np.random.default_rng(1)
        slices = [(_Subwords(data, offsets), toxic[at:to]) for at, to, data, offsets in text_slices(pa.array(texts))]
        label = np.concatenate([np.repeat(y, np.diff(s.first_passage)) for s, y in slices])

        def train(chosen: np.ndarray) -> np.ndarray:
            parts, at, seen = [], 0, 0
            for part, _ in slices:
                own = chosen[(chosen >= at) & (chosen < at + len(part.passage_starts))] - at
                passage, bucket, weight = part.features(own)
                parts.append((passage + seen, bucket, weight))
                at, seen = at + len(part.passage_starts), seen + len(own)
            return _train_embeddings(*(np.concatenate(x) for x in zip(*parts, strict=True)), label[chosen], rng)

        def draw(among: np.ndarray) -> np.ndarray:
            return rng.permutation(np.flatnonzero(among))[:TRAINING_PASSAGES]

        # Most passages of a toxic text are harmless. A first model, trained with the labels of
        # the texts, tells which passages carry the toxicity; the second is trained on those,
        # on the clean passages that look worst and on others.
        weights = train(np.sort(np.concatenate([draw(label == 1), draw(label == 0)])))
        scores = np.concatenate([s.passage_means(weights) for s, _ in slices])
        limit = np.quantile(scores[label == 0], 0.9995)
        worst = np.argsort(np.where(label == 0, -scores, np.inf))[: TRAINING_PASSAGES // 2]
        weights = train(np.unique(np.concatenate([draw((label == 1) & (scores > limit)), worst, draw(label == 0)])))
        highest = np.concatenate([_highest(s, s.passage_means(weights)) for s, _ in slices])
        known = np.isfinite(highest)
        slope, shift = _calibrate(highest[known], toxic[known], share)
        return cls(weights, slope, shift, float(min(share, 0.01)))

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probability from 0 to 1 that each text is toxic; blank texts get a low constant."""
        out = []
        for _, _, data, offsets in text_slices(texts):
            part = _Subwords(data, offsets)
            highest = _highest(part, part.passage_means(self.weights))
            logit = np.clip(self.slope * np.where(np.isfinite(highest), highest, 0) + self.shift, -30, 30)
            out.append(np.where(np.isfinite(highest), 1 / (1 + np.exp(-logit)), self.blank))
        return np.concatenate(out) if out else np.zeros(0)


def _highest(part: _Subwords, means: np.ndarray) -> np.ndarray:
    out = np.full(len(part.first_passage) - 1, -np.inf)
    full = np.flatnonzero(np.diff(part.first_passage))
    if len(full):
        out[full] = np.maximum.reduceat(means, part.first_passage[:-1][full])
    return out


def _train_embeddings(
    passage: np.ndarray, bucket: np.ndarray, share: np.ndarray, label: np.ndarray, rng: np.random.Generator, epochs: int = 5
) -> np.ndarray:
    """Trains n-gram vectors and a two-class softmax together; returns a weight for each n-gram."""
    vectors = rng.normal(0, 0.1, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32)
    softmax = rng.normal(0, 0.1, (DIMENSIONS, 2))
    bias = np.zeros(2)
    seen = [np.full(x.shape, 1e-6, x.dtype) for x in (vectors, softmax, bias)]
    order = np.argsort(passage, kind="stable")
    passage, bucket, share = passage[order], bucket[order], share[order]
    ends = np.searchsorted(passage, np.arange(len(label) + 1))
    classes = np.bincount(label, minlength=2)
    importance = len(label) / (2 * np.maximum(classes, 1))
    size = min(1024, max(64, len(label) // 40))
    for _ in range(epochs):
        for batch in rng.permutation(-(-len(label) // size)).tolist():
            # A batch takes every k-th passage, so that each holds passages of many texts.
            rows = np.arange(batch, len(label), -(-len(label) // size))
            n = ends[rows + 1] - ends[rows]
            at = np.repeat(ends[rows] - (np.cumsum(n) - n), n) + np.arange(n.sum())
            row, own, part = np.repeat(np.arange(len(rows)), n), bucket[at], share[at]
            means = np.stack([np.bincount(row, part * vectors[own, d], len(rows)) for d in range(DIMENSIONS)], 1)
            logits = means @ softmax + bias
            error = np.exp(logits - logits.max(1, keepdims=True))
            error /= error.sum(1, keepdims=True)
            error[np.arange(len(rows)), label[rows]] -= 1
            error *= importance[label[rows]][:, None] / len(rows)
            back = error @ softmax.T
            steps = (
                np.stack([np.bincount(own, part * back[row, d], len(vectors)) for d in range(DIMENSIONS)], 1).astype(np.float32),
                means.T @ error,
                error.sum(0),
            )
            for value, step, total in zip((vectors, softmax, bias), steps, seen, strict=True):
                total += step * step
                value -= 0.3 * step / np.sqrt(total)
    return vectors @ (softmax[:, 1] - softmax[:, 0])


def _calibrate(scores: np.ndarray, toxic: np.ndarray, share: float) -> tuple[float, float]:
    """Slope and shift of a logistic curve through the scores, for the given share of toxic texts."""
    weight = np.where(toxic == 1, share / max(toxic.mean(), 1e-9), (1 - share) / max(1 - toxic.mean(), 1e-9))
    middle, spread = scores.mean(), scores.std() + 1e-9
    x = np.stack([(scores - middle) / spread, np.ones(len(scores))], 1)
    beta = np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        hessian = (x * (weight * p * (1 - p))[:, None]).T @ x + 1e-3 * len(x) * np.diag([1.0, 0.1]) * 0.1
        beta -= np.linalg.solve(hessian, x.T @ (weight * (p - toxic)) + 1e-4 * len(x) * beta * [1.0, 0.1])
    slope = max(beta[0], 0.0) / spread
    return float(slope), float(beta[1] - slope * middle)


def fit_toxicity(documents: DataFrame, labels: DataFrame, usable: Column) -> ToxicityModel:
    """Fits a model on documents whose ``labels`` row (doc_id, toxic) is ``usable``.

    Takes at most TRAINING_DOCUMENTS of each class, chosen by a hash of their id, with at most
    TRAINING_CHARACTERS each. Rows without a label or an id are left out.
    """
    known = labels.where(usable & F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", "toxic")
    share = known.agg(F.avg("toxic")).first()[0] or 0.0
    chosen = [
        known.where(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS) for kind in (0, 1)
    ]
    sample = F.broadcast(chosen[0].unionByName(chosen[1]).dropDuplicates(["doc_id"]))
    texts = documents.select("doc_id", "text").where(F.length("text") <= TRAINING_CHARACTERS)
    rows = texts.join(sample, "doc_id").select("doc_id", "text", "toxic").toArrow().sort_by("doc_id")
    return ToxicityModel.fit(rows["text"].to_pylist(), rows["toxic"].to_numpy().astype(np.int64), share)


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, text_column: str = "text", score_column: str = "toxicity"
) -> DataFrame:
    """``documents`` with the toxicity of each in ``score_column``, from 0 to 1. Null and blank texts get a low constant.

    A column of that name is replaced; all others pass unchanged.
    """
    held = documents.drop(score_column)
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(batch.schema.get_field_index(text_column))
            yield batch.append_column(score_column, pa.array(shared.value.scores(column), pa.float64()))

    return held.mapInArrow(score, held.withColumn(score_column, F.lit(0.0)).schema)
