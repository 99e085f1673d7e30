"""SentencePiece BPE: exact encoding by backtracking, and decoding.

A token sequence is the result of merging pairs by score exactly if every two neighbours are,
so the encoder takes the longest piece at each position that fits its left neighbour, and goes
back where none does. Pieces never continue past a space, so texts are encoded word by word
and every worker remembers the words it has seen.
"""

from __future__ import annotations

import codecs
import re
from array import array
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tallyline.llm.words import text_slices

SPACE = "▁"
_WORDS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
# Words remembered by one worker, and the longest of them in characters.
REMEMBERED_WORDS = 200_000
REMEMBERED_CHARACTERS = 40
# Pairs of neighbours that one worker knows to fit or not.
REMEMBERED_PAIRS = 1_000_000
NEVER = float("-inf")

codecs.register_error("each-byte", lambda e: ("�", e.start + 1))


class PieceModel:
    """A SentencePiece BPE model with byte fallback and identity normalisation."""

    def __init__(self, model: bytes):
        from sentencepiece import sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(model)
        kinds = type(proto.pieces.add()).Type
        del proto.pieces[-1]
        normalizer = proto.normalizer_spec
        whole = [p.piece for p in proto.pieces if p.type == kinds.NORMAL]
        if (
            proto.trainer_spec.model_type != 2
            or not proto.trainer_spec.byte_fallback
            or normalizer.precompiled_charsmap
            or normalizer.remove_extra_whitespaces
            or not (normalizer.add_dummy_prefix and normalizer.escape_whitespaces)
            or any(p.type in (kinds.USER_DEFINED, kinds.UNUSED) for p in proto.pieces)
            or any(SPACE in p.lstrip(SPACE) for p in whole)
        ):
            raise ValueError("only BPE models with byte fallback, identity normalisation and pieces within words")
        self.score = {p.piece: p.score for p in proto.pieces if p.type == kinds.NORMAL}
        self.ids = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == kinds.NORMAL}
        self.byte_ids = {int(p.piece[1:-1], 16): i for i, p in enumerate(proto.pieces) if p.type == kinds.BYTE}
        shown = {kinds.CONTROL: b"", kinds.UNKNOWN: proto.trainer_spec.unk_surface.encode()}
        self.surfaces = [
            bytes([int(p.piece[1:-1], 16)])
            if p.type == kinds.BYTE
            else shown.get(p.type, p.piece.replace(SPACE, " ").encode())
            for p in proto.pieces
        ]
        self.silent = {i for i, surface in enumerate(self.surfaces) if not surface}
        self.whole = {i for i, p in enumerate(proto.pieces) if p.type == kinds.NORMAL}
        self.matcher = ahocorasick.Automaton()
        for piece in whole:
            self.matcher.add_word(piece, self.ids[piece])
        self.matcher.make_automaton()
        # By piece id: the text, its length, and which right neighbours are known to fit. The last
        # entry is the start of a word. Characters that are no piece follow as they are met.
        self.texts = [p.piece for p in proto.pieces] + [""]
        self.lengths = [len(text) for text in self.texts]
        self.fits: list[dict[int, bool]] = [{} for _ in self.texts]
        self.start = len(proto.pieces)
        self.known_pairs = 0
        self.lone: dict[str, int] = {}
        self.characters = {piece for piece in whole if len(piece) == 1}
        self.words = _RememberedWords(self)

    def merge(self, text: str) -> list[str]:
        """Merges the best-scored neighbours, the leftmost of equals, until none is a piece."""
        parts = list(text)
        scores = [self.score.get(a + b, NEVER) for a, b in zip(parts[:-1], parts[1:], strict=True)]
        while scores and (best := max(scores)) > NEVER:
            at = scores.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            del scores[at]
            if at:
                scores[at - 1] = self.score.get(parts[at - 1] + parts[at], NEVER)
            if at < len(scores):
                scores[at] = self.score.get(parts[at] + parts[at + 1], NEVER)
        return parts

    def _fit(self, left: int, right: int) -> bool:
        if self.known_pairs >= REMEMBERED_PAIRS:
            for known in self.fits:
                known.clear()
            self.known_pairs = 0
        texts = [self.texts[x] for x in (left, right) if x != self.start]
        self.fits[left][right] = fit = self.merge("".join(texts)) == texts
        self.known_pairs += 1
        return fit

    def _lone(self, character: str) -> int:
        """The number under which a character that is no piece stands in a split."""
        if character not in self.lone:
            self.lone[character] = len(self.texts)
            self.texts.append(character)
            self.lengths.append(1)
            self.fits.append({})
        return self.lone[character]

    def split(self, word: str) -> list[int]:
        """Numbers of a word's pieces; a character that is no piece stands alone."""
        lengths, fits = self.lengths, self.fits
        found: list[list[int]] = [[] for _ in word]
        for end, piece in self.matcher.iter(word):
            found[end + 1 - lengths[piece]].append(piece)
        if not self.characters.issuperset(word):
            for pieces, character in zip(found, word, strict=True):
                if character not in self.characters:
                    pieces.insert(0, self._lone(character))
        failed = bytearray(len(word) + 1)
        parts: list[int] = []
        left, at = self.start, 0
        while at < len(word):
            known = fits[left]
            for piece in reversed(found[at]):
                if not failed[at + lengths[piece]]:
                    fit = known.get(piece)
                    if fit or fit is None and self._fit(left, piece):
                        parts.append(piece)
                        at += lengths[piece]
                        left = piece
                        break
            else:
                failed[at] = 1
                at -= lengths[parts.pop()]
                left = parts[-1] if parts else self.start
        return parts

    def encode_word(self, word: str) -> bytes:
        """Ids of a word as 32-bit integers."""
        ids = self.split(word)
        if max(ids) > self.start:
            spelled = ([x] if x < self.start else map(self.byte_ids.get, self.texts[x].encode()) for x in ids)
            ids = [i for part in spelled for i in part]
        return array("i", ids).tobytes()

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text, without begin or end ids."""
        if not text:
            return np.zeros(0, np.int32)
        words = _WORDS.findall(SPACE + text.replace(" ", SPACE))
        return np.frombuffer(b"".join(map(self.words.__getitem__, words)), np.int32)

    def decode(self, ids: list[int]) -> str:
        """Text of the ids. Bytes that are no valid character show as replacement characters.

        Control ids show as nothing, but the bytes on their two sides form no character.
        """
        runs, at = [], 0
        breaks = [] if self.silent.isdisjoint(ids) else [i for i, x in enumerate(ids) if x in self.silent]
        for i in [*breaks, len(ids)]:
            runs.append(b"".join(map(self.surfaces.__getitem__, ids[at:i])).decode("utf-8", "each-byte"))
            at = i + 1
        first = next((x for x in ids if self.surfaces[x]), None)
        text = "".join(runs)
        return text[1:] if first in self.whole and text[:1] == " " else text


class _RememberedWords(dict):
    """Ids of the latest words. When half of the room is taken, words not met again until the next time are forgotten."""

    def __init__(self, model: PieceModel):
        self.model = model
        self.earlier: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        ids = self.earlier.get(word) or self.model.encode_word(word)
        if len(word) <= REMEMBERED_CHARACTERS:
            if len(self) >= REMEMBERED_WORDS // 2:
                self.earlier = dict(self)
                self.clear()
            self[word] = ids
        return ids


_loaded: dict[bytes, PieceModel] = {}


def _model(data: bytes) -> PieceModel:
    """The model, kept between the tasks of a worker."""
    if data not in _loaded:
        _loaded.clear()
        _loaded[data] = PieceModel(data)
    return _loaded[data]


def encode_texts(df: DataFrame, model_path: str, text_column: str = "text", ids_column: str = "ids") -> DataFrame:
    """``df`` with the token ids of a text column; null and empty texts have none.

    ``model_path`` is a file of the machine that plans the job. A column named like
    ``ids_column`` is replaced.
    """
    held = df.drop(ids_column)
    with open(model_path, "rb") as file:
        shared = df.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _model(shared.value)
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index(text_column))
            for at, to, _, _ in text_slices(texts):
                ids = [model.encode(text or "") for text in texts[at:to].to_pylist()]
                ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                column = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids), pa.int32()))
                yield batch.slice(at, to - at).append_column(ids_column, column)

    return held.mapInArrow(encode, T.StructType([*held.schema, T.StructField(ids_column, T.ArrayType(T.IntegerType()))]))


def decode_ids(df: DataFrame, model_path: str, ids_column: str = "ids", text_column: str = "decoded") -> DataFrame:
    """``df`` with the text of a column of token ids; null gives an empty text."""
    held = df.drop(text_column)
    with open(model_path, "rb") as file:
        shared = df.sparkSession.sparkContext.broadcast(file.read())

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _model(shared.value)
        for batch in batches:
            # One row at a time: as Python numbers, ids take ten times their room.
            ids = (row.values for row in batch.column(batch.schema.get_field_index(ids_column)))
            texts = [model.decode([] if x is None else x.to_numpy(zero_copy_only=False).tolist()) for x in ids]
            yield batch.append_column(text_column, pa.array(texts, pa.string()))

    return held.mapInArrow(decode, T.StructType([*held.schema, T.StructField(text_column, T.StringType())]))
