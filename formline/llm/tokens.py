"""Token ids of a SentencePiece BPE vocabulary, and texts from ids.

Byte pair encoding merges neighbours in order of score, which as a rule needs the
whole text at once.  Here a text is read once from left to right: the encoding
of every prefix ends in one certain token, and a table keeps it.  An automaton
names the tokens that end at a place; the right one is the one that stays apart
from the last token of the prefix before it when the two are merged alone.
Walking back through the table from the end of the text gives the ids.

Merges never cross certain places, such as the start of a word, so texts
are cut there and the ids of frequent parts are kept.
"""

from __future__ import annotations

import codecs
import re
from array import array
from dataclasses import dataclass, field
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = "▁"
# Parts and pairs of tokens remembered by one Python process.
REMEMBERED_PARTS = 500_000
REMEMBERED_PAIRS = 1_000_000
REMEMBERED_LENGTH = 64


@dataclass(frozen=True)
class Vocabulary:
    """Pieces by id, with the scores of those that merges can build; ``first_byte`` is the id of byte 0."""

    pieces: tuple[str, ...]
    scores: tuple[float | None, ...] = field(repr=False)
    first_byte: int
    unknown: int
    end: int


def read_vocabulary(model_file: str) -> Vocabulary:
    """The vocabulary of a BPE model with byte fallback that leaves its input's characters as they are."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids = range(model.get_piece_size())
    if model.normalize("  ﬁ A ") != f"{SPACE * 3}ﬁ{SPACE}A{SPACE}":
        raise ValueError(f"{model_file} changes characters or white space before it encodes")
    first_byte = model.piece_to_id("<0x00>")
    if not model.is_byte(first_byte):
        raise ValueError(f"{model_file} has no bytes to fall back to")
    special = (model.is_byte, model.is_control, model.is_unknown, model.is_unused)
    return Vocabulary(
        tuple(model.id_to_piece(i) for i in ids),
        tuple(None if any(kind(i) for kind in special) else model.get_score(i) for i in ids),
        first_byte,
        model.unk_id(),
        model.eos_id(),
    )


class _Parts(dict):
    """Ids of parts of texts as packed 32-bit numbers, computed on first use."""

    def __init__(self, vocabulary: Vocabulary):
        self.ids = {p: i for i, (p, s) in enumerate(zip(vocabulary.pieces, vocabulary.scores)) if s is not None}
        self.scores = {p: vocabulary.scores[i] for p, i in self.ids.items()}
        self.first_byte = vocabulary.first_byte
        self.automaton = ahocorasick.Automaton()
        longer = [p for p in self.ids if len(p) > 1]
        for piece in longer:
            self.automaton.add_word(piece, (piece, len(piece)))
        self.automaton.make_automaton()
        self.apart: dict[tuple[str, str], bool] = {}
        joining = "".join(re.escape(c) for c in sorted({c for p in longer for c in p} - {SPACE}))
        word = f"[{joining}]+" if joining else "(?!)"
        crossing = any(a != SPACE and b == SPACE for p in longer for a, b in zip(p, p[1:]))
        runs = f"[{joining}{SPACE}]+" if crossing else f"{SPACE}*{word}|{SPACE}+"
        self.cut = re.compile(f"{runs}|.", re.DOTALL).findall

    def merged(self, text: str) -> list[str]:
        """The pieces of a short text after all merges: best score first, then from the left."""
        parts = list(text)
        while True:
            scores = [self.scores.get(a + b) for a, b in zip(parts, parts[1:])]
            best = max((s for s in scores if s is not None), default=None)
            if best is None:
                return parts
            i = scores.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]

    def stay_apart(self, a: str, b: str) -> bool:
        """Whether merging ``a`` and ``b`` alone gives these two; with ``a`` empty, whether ``b`` can arise."""
        if len(self.apart) >= REMEMBERED_PAIRS:
            self.apart.clear()
        known = self.apart[a, b] = self.merged(a + b) == ([a, b] if a else [b])
        return known

    def __missing__(self, part: str) -> bytes:
        last = ["", *part]  # A prefix ends in its last character unless a longer piece fits.
        remembered = self.apart.get
        for at, (piece, length) in self.automaton.iter(part):
            if len(last[at + 1]) == 1:
                before = last[at + 1 - length]
                apart = remembered((before, piece))
                if self.stay_apart(before, piece) if apart is None else apart:
                    last[at + 1] = piece
        found, at = [], len(part)
        while at:
            piece = last[at]
            if piece in self.ids:
                found.append(self.ids[piece])
            else:
                found.extend(self.first_byte + b for b in reversed(piece.encode()))
            at -= len(piece)
        value = array("i", reversed(found)).tobytes()
        if len(part) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED_PARTS:
                self.clear()
            self[part] = value
        return value


@lru_cache(maxsize=2)
def _parts(vocabulary: Vocabulary) -> _Parts:
    return _Parts(vocabulary)


def _each_wrong_byte(error: UnicodeDecodeError) -> tuple[str, int]:
    return "�" * (error.end - error.start), error.end


codecs.register_error("each-wrong-byte", _each_wrong_byte)


def token_ids(text: Column, vocabulary: Vocabulary) -> Column:
    """The ids of each whole text as ``array<int>``, with the end id last; null counts as an empty text.

    They equal those of the sentencepiece library without sampling.
    """
    end = array("i", [vocabulary.end]).tobytes()

    def encode(texts: pa.Array) -> pa.Array:
        parts = _parts(vocabulary)
        found = []
        for t in texts:
            t = t.as_py()
            t = SPACE + t.replace(" ", SPACE) if t else ""
            found.append(b"".join(map(parts.__getitem__, parts.cut(t))) + end)
        offsets = np.cumsum([0, *map(len, found)]) // 4
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(found), np.int32)))

    return F.arrow_udf(encode, "array<int>")(text)


def text_of_ids(ids: Column, vocabulary: Vocabulary) -> Column:
    """The text that each list of ids stands for, as the sentencepiece library decodes it; null stays null.

    Start and end ids leave nothing behind, not even between two bytes of one
    character.  Ids outside the vocabulary raise an error.
    """
    table = [
        b"" if s is None else p.replace(SPACE, " ").encode() for p, s in zip(vocabulary.pieces, vocabulary.scores)
    ]
    table[vocabulary.first_byte : vocabulary.first_byte + 256] = [bytes([b]) for b in range(256)]
    table[vocabulary.unknown] = " ⁇ ".encode()
    opening = {i for i, p in enumerate(vocabulary.pieces) if vocabulary.scores[i] is not None and p.startswith(SPACE)}

    def text(values: list[int]) -> str:
        if values and min(values) < 0:
            raise ValueError("negative token id")
        joined = b"".join(map(table.__getitem__, values))
        first = next((i for i in values if table[i]), None)
        return joined[1 if first in opening else 0 :].decode("utf-8", "each-wrong-byte")

    def decode(lists: pa.Array) -> pa.Array:
        values, ends = lists.values.to_numpy(zero_copy_only=False), lists.offsets.to_numpy()
        rows = zip(ends, ends[1:], lists.is_valid().to_numpy(zero_copy_only=False))
        return pa.array((text(values[a:b].tolist()) if valid else None for a, b, valid in rows), pa.string())

    return F.arrow_udf(decode, "string")(ids)
