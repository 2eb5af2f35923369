"""SentencePiece encoding and decoding with shared-prefix Viterbi.

A text becomes one marked string: blanks turn into the mark and one mark goes
in front.  It is cut into words, each starting with its marks.  The distinct
words of a batch are sorted, which puts them in the depth-first order of their
trie, and a forward pass over a word starts where it departs from the word
before, since the state after a prefix depends on the prefix alone.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StringType, StructField, StructType

from quarry.functions import qcol

MARK = "▁"
_MARKED_WORD = re.compile(f"{MARK}+[^{MARK}]*|[^{MARK}]+")
#: Words that a Python process remembers (about 60 MB), and letters in them; text without blanks has very long words.
REMEMBERED = 250_000
REMEMBERED_LETTERS = 4_000_000
#: Texts whose words are sorted together.
BLOCK_ROWS = 500


@dataclass(frozen=True)
class Vocabulary:
    """Pieces of a SentencePiece model.

    ``merges`` tells how the model chooses among segmentations: by merging the
    best-scored neighbours first (BPE), or by the highest total score (unigram).
    """

    pieces: dict[str, tuple[int, float]]
    byte_ids: dict[int, int]
    unknown_id: int
    merges: bool

    @classmethod
    def load(cls, path: str | None = None, merges: bool = True) -> Vocabulary:
        """Read a model file; the default is ``piece_bpe_32k.model`` in the folder ``TOKENIZER_DIR`` names."""
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
        pieces, byte_ids = {}, {}
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                byte_ids[int(piece[3:5], 16)] = i
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                pieces[piece] = (i, model.get_score(i))
        return cls(pieces, byte_ids, model.unk_id(), merges)

    # Spark's Python processes keep a broadcast vocabulary from task to task, and with it what these remember.
    @cached_property
    def encoder(self) -> Encoder:
        return Encoder(self)

    @cached_property
    def decoder(self) -> Decoder:
        return Decoder(self)


class _Remembered(dict):
    """A function's results by argument; it forgets them all when they are too many."""

    def __init__(self, function: Callable) -> None:
        self.function = function

    def __missing__(self, key):
        if len(self) >= REMEMBERED:
            self.clear()
        value = self[key] = self.function(key)
        return value


class Encoder:
    """Segments marked words and remembers the piece ids of those met lately."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self.scores = {piece: score for piece, (_, score) in vocabulary.pieces.items()}
        self.beginnings = {piece[:end] for piece in self.scores for end in range(1, len(piece) + 1)}
        # A character outside the vocabulary costs more than any known piece.
        self.outside = min(self.scores.values(), default=0.0) - 10
        self._open = _Remembered(self._opened)
        self._apart = _Remembered(self._stay_apart)
        self._coded = _Remembered(self._code)
        self._ids: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}
        self._letters = 0

    def _opened(self, seen: str) -> tuple[str, list[str]]:
        """The longest end of ``seen`` that begins a piece, and the pieces of two letters or more among its ends, longest first."""
        begun = next((seen[i:] for i in range(len(seen)) if seen[i:] in self.beginnings), "")
        return begun, [begun[i:] for i in range(len(begun) - 1) if begun[i:] in self.scores]

    def _stay_apart(self, neighbours: tuple[str, str]) -> bool:
        """Whether merging the best-scored neighbours, leftmost first, turns the letters of two pieces into just these."""
        parts = list("".join(neighbours))
        while joined := [(-self.scores[both], i) for i in range(len(parts) - 1) if (both := parts[i] + parts[i + 1]) in self.scores]:
            at = min(joined)[1]
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts == [x for x in neighbours if x]

    def _code(self, piece: str) -> bytes:
        """A piece's 32-bit id; for a character without one, those of its UTF-8 bytes or the unknown piece's."""
        v = self.vocabulary
        if piece in v.pieces:
            ids = [v.pieces[piece][0]]
        else:
            ids = [v.byte_ids.get(b, v.unknown_id) for b in piece.encode()] if v.byte_ids else [v.unknown_id]
        return np.array(ids, np.int32).tobytes()

    def _last_by_merging(self, letter: str, pieces: list[str], lasts: list[str], scores: list[float]) -> str:
        """A prefix's last piece: the one that merging keeps apart from the piece before it.

        Merging arrives at the one segmentation whose neighbours all survive
        merging by themselves, so no score is needed.
        """
        for piece in pieces:
            if self._apart[lasts[-len(piece)], piece]:
                return piece
        return letter

    def _last_by_score(self, letter: str, pieces: list[str], lasts: list[str], scores: list[float]) -> str:
        """The last piece on the way to a prefix's best score, which is added to ``scores``."""
        best, last = scores[-1] + self.scores.get(letter, self.outside), letter
        for piece in pieces:
            if (score := scores[-len(piece)] + self.scores[piece]) > best:
                best, last = score, piece
        scores.append(best)
        return last

    def segment(self, words: list[str]) -> Iterator[tuple[str, list[str]]]:
        """Each word of a sorted list with its pieces."""
        choose = self._last_by_merging if self.vocabulary.merges else self._last_by_score
        opened = self._open
        # By prefix of the current word: its last piece, its best score, and its longest end that begins a piece.
        lasts, scores, begun = [""], [0.0], [""]
        before = ""
        for word in words:
            shared = 0
            for a, b in zip(before, word):
                if a != b:
                    break
                shared += 1
            del lasts[shared + 1 :], scores[shared + 1 :], begun[shared + 1 :]
            for letter in word[shared:]:
                state, pieces = opened[begun[-1] + letter]
                begun.append(state)
                lasts.append(choose(letter, pieces, lasts, scores))
            parts, end = [], len(word)
            while end:
                parts.append(lasts[end])
                end -= len(lasts[end])
            yield word, parts[::-1]
            before = word

    def __call__(self, texts: list[str | None]) -> list[bytes | None]:
        """Each text's piece ids as 32-bit numbers."""
        split = [None if t is None else _MARKED_WORD.findall((MARK + t).replace(" ", MARK)) if t else [] for t in texts]
        if len(self._ids) >= REMEMBERED // 2 or self._letters >= REMEMBERED_LETTERS // 2:
            self._ids, self._older, self._letters = {}, self._ids, 0
        new = set(chain.from_iterable(filter(None, split))).difference(self._ids)
        self._letters += sum(map(len, new))
        met = new.intersection(self._older)
        self._ids.update((word, self._older[word]) for word in met)
        for word, parts in self.segment(sorted(new - met)):
            self._ids[word] = b"".join(map(self._coded.__getitem__, parts))
        look = self._ids.__getitem__
        return [None if words is None else b"".join(map(look, words)) for words in split]


class Decoder:
    """Turns piece ids back into text."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.parts = {i: p.replace(MARK, " ").encode() for p, (i, _) in vocabulary.pieces.items()}
        self.parts |= {i: bytes([b]) for b, i in vocabulary.byte_ids.items()}
        self.parts[vocabulary.unknown_id] = "\ufffd".encode()

    def __call__(self, ids: list[int]) -> str:
        return b"".join(map(self.parts.__getitem__, ids))[1:].decode(errors="replace")


def encode_pieces(docs: DataFrame, vocabulary: Vocabulary, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``piece_ids`` and whether decoding them gives the text back (``restored``).

    NULL stays NULL, and an empty text has no pieces.  A character outside the
    vocabulary becomes the pieces of its UTF-8 bytes, or the unknown piece
    where the model has none for bytes.
    """
    held = docs.sparkSession.sparkContext.broadcast(vocabulary)  # as large as the model file

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, decoder = held.value.encoder, held.value.decoder
        for batch in batches:
            # Words in memory take ten times the text's room, so only some texts are split at once.
            for part in (batch.slice(start, BLOCK_ROWS) for start in range(0, batch.num_rows, BLOCK_ROWS)):
                texts = part.column(1).to_pylist()
                found = encoder(texts)
                ends = np.cumsum([0, *(len(x or b"") // 4 for x in found)], dtype=np.int32)
                values = np.frombuffer(b"".join(filter(None, found)), np.int32)
                ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(values), mask=pa.array([x is None for x in found]))
                restored = [x and decoder(np.frombuffer(x, np.int32).tolist()) == t if t else None if t is None else True for x, t in zip(found, texts)]
                yield pa.RecordBatch.from_arrays([part.column(0), ids, pa.array(restored, pa.bool_())], [id_col, "piece_ids", "restored"])

    schema = StructType(
        [StructField(id_col, docs.schema[id_col].dataType), StructField("piece_ids", ArrayType(IntegerType())), StructField("restored", BooleanType())]
    )
    return docs.select(qcol(id_col), qcol(text_col).alias("text")).mapInArrow(encode, schema)


def decode_pieces(encoded: DataFrame, vocabulary: Vocabulary, ids_col: str = "piece_ids", name: str = "decoded") -> DataFrame:
    """``encoded`` with the text of ``ids_col`` in a new column ``name``.

    The text comes back exactly, except that the mark itself turns into a blank
    and that unknown pieces become replacement characters.
    """
    held = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    @F.pandas_udf(StringType())
    def decode(ids: pd.Series) -> pd.Series:
        return pd.Series([None if x is None else held.value.decoder(x.tolist()) for x in ids], dtype=object)

    return encoded.withColumn(name, decode(qcol(ids_col)))
