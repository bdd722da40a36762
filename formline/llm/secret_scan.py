"""Secrets in texts: known credential shapes, and strings too random to be words.

Everything here is built from DataFrame functions.  Spans count code points,
with an exclusive end.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Shape:
    """A credential's pattern; a match counts if its ``group`` has ``least`` characters."""

    kind: str
    pattern: str
    group: int
    least: int


SHAPES = (
    Shape("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Shape("access", r"AKIA[A-Z0-9]+", 0, 20),
    Shape("hex", r"[0-9a-f]+", 0, 24),
)
# The same matches as the last two shapes, without stopping at every short run.
_FAST = {"access": r"AKIA[A-Z0-9]{16,}", "hex": r"[0-9a-f]{24,}"}


@dataclass(frozen=True)
class CharacterClass:
    """Candidate strings of one alphabet and the least entropy, in bits, of a random window."""

    name: str
    members: str
    entropy: float


# 20 random characters average 3.4 bits over 16 digits and 4.1 bits over 64 letters, digits and signs.
WINDOW = 20
# Longer strings are cut into pieces of this many characters, so that a scan takes time in proportion to the length.
_PIECE = 512
CLASSES = (
    CharacterClass("hex", r"[0-9A-Fa-f]+", 3.0),
    CharacterClass("base64", r"[A-Za-z0-9+/_-]+=*", 3.85),
)
# Strings that look random but are public: card and phone digits, plain words, paths, UUIDs, alphabets.
ALLOWED = (
    r"^[0-9]+$",
    r"^[A-Za-z_/+-]+$",
    r"^[A-Za-z]+[0-9]{1,4}$",
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
    r"^[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}$",
    r"(?i)0123456789|abcdefghijkl|example|placeholder",
)
# "=" only pads the end of a candidate, so the value in NAME=value is one of its own.
_CANDIDATE = r"(?=[A-Za-z0-9+/_=-]{20})[A-Za-z0-9+/_-]+(?:=++(?![A-Za-z0-9+/_-]))?"

_SPANS = "array<struct<start:int,end:int,rank:int,kind:string>>"


def _located(text: Column, pattern: str) -> Column:
    """All matches of ``pattern`` as structs of start and value: pieces between matches give the offsets."""
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), 0).alias("hit"))
    start = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<start:int,value:string>>)").alias("found"))

    def step(state: Column, pair: Column) -> Column:
        at = state["at"] + F.length(pair["gap"])
        hit = F.array(F.struct(at.alias("start"), pair["hit"].alias("value")))
        return F.struct(
            (at + F.coalesce(F.length(pair["hit"]), F.lit(0))).alias("at"),
            F.when(pair["hit"].isNull(), state["found"]).otherwise(F.concat(state["found"], hit)).alias("found"),
        )

    return F.aggregate(pairs, start, step, lambda state: state["found"])


def _xlogx(n: Column) -> Column:
    return F.when(n > 1, n * F.log2(n)).otherwise(F.lit(0.0))


def _pieces(value: Column, window: int) -> Column:
    """A string in pieces, each with the first characters of the next one, so that every window lies in one of them."""
    cut = F.regexp_extract_all(value, F.lit(f"(?s).{{1,{max(_PIECE, window)}}}"), F.lit(0))
    following = F.arrays_zip(cut.alias("own"), F.slice(cut, F.lit(2), F.size(cut)).alias("next"))
    return F.transform(following, lambda p: F.concat(p["own"], F.coalesce(F.substring(p["next"], 1, window - 1), F.lit(""))))


def largest_window_entropy(value: Column, window: int = WINDOW) -> Column:
    """Largest Shannon entropy, in bits, of any ``window`` adjacent characters; null for a shorter string."""
    return F.array_max(F.transform(_pieces(value, window), lambda piece: _piece_entropy(piece, window)))


def has_random_window(value: Column, entropy: float, window: int = WINDOW) -> Column:
    """Whether any ``window`` adjacent characters have at least this entropy.

    Stops at the first piece that has, and passes over those with too few different characters.
    """

    def random(piece: Column) -> Column:
        letters = F.size(F.array_distinct(F.split(piece, "")))
        return F.when(letters >= 2**entropy, F.coalesce(_piece_entropy(piece, window) >= entropy, F.lit(False))).otherwise(False)

    return F.exists(_pieces(value, window), random)


def _piece_entropy(value: Column, window: int) -> Column:
    """Largest entropy of any window of one piece.

    The window slides by one character at a time.  Its sum of n*log2(n) over
    character counts n changes only by the character that leaves and the one that enters.
    """

    def count(character: Column, part: Column) -> Column:
        return F.length(part) - F.length(F.replace(part, character, F.lit("")))

    first = F.substring(value, 1, window)
    letters = F.array_distinct(F.split(first, ""))
    total = F.aggregate(letters, F.lit(0.0), lambda s, c: s + F.when(c == "", 0.0).otherwise(_xlogx(count(c, first))))
    state = F.struct(total.alias("sum"), total.alias("least"))

    def slide(s: Column, i: Column) -> Column:
        # Between two windows lie the characters that both share.
        shared = F.substring(value, i + 1, F.lit(window - 1))
        old, new = F.substring(value, i, F.lit(1)), F.substring(value, i + window, F.lit(1))
        o, n = count(old, shared), count(new, shared)
        now = s["sum"] - _xlogx(o + 1) + _xlogx(o) + _xlogx(n + 1) - _xlogx(n)
        return F.struct(now.alias("sum"), F.least(s["least"], now).alias("least"))

    steps = F.when(F.length(value) > window, F.sequence(F.lit(1), F.length(value) - window)).otherwise(
        F.expr("cast(array() as array<int>)")
    )
    least = F.aggregate(steps, state, slide, lambda s: s["least"])
    return F.when(F.length(value) >= window, F.lit(math.log2(window)) - least / window)


def _span(found: Column, rank: int, kind: str) -> Column:
    return F.transform(
        found,
        lambda x: F.struct(
            x["start"].alias("start"), (x["start"] + F.length(x["value"])).alias("end"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind")
        ),
    )


def _shape_spans(text: Column, rank: int, shape: Shape) -> Column:
    if shape.kind in _FAST:
        return _span(_located(text, _FAST[shape.kind]), rank, shape.kind)
    found = _located(text, shape.pattern)
    long_enough = F.filter(found, lambda x: F.length(F.regexp_extract(x["value"], shape.pattern, shape.group)) >= shape.least)
    return _span(long_enough, rank, shape.kind)


def _random_strings(text: Column, classes: Sequence[CharacterClass], allowed: Sequence[str]) -> Column:
    def random(x: Column) -> Column:
        value = x["value"]
        suspect = F.lit(False)
        for c in classes:
            suspect = suspect | (value.rlike(f"^{c.members}$") & has_random_window(value, c.entropy))
        known = value.rlike("|".join(f"(?:{p})" for p in allowed)) if allowed else F.lit(False)
        return F.when(known, False).otherwise(F.coalesce(suspect, F.lit(False)))

    return F.filter(_located(text, _CANDIDATE), random)


def secret_spans(
    docs: DataFrame,
    text_column: str = "text",
    spans_column: str = "spans",
    classes: Sequence[CharacterClass] = CLASSES,
    allowed: Sequence[str] = ALLOWED,
) -> DataFrame:
    """``docs`` with an array of ``(start, end, rank, kind)`` spans by start, then kind.

    Kinds are those of ``SHAPES`` and ``entropy``: a string of 20 or more
    characters holding a window of high entropy for its character class, unless
    an ``allowed`` pattern explains it or a span of another kind covers it.
    Null and empty texts have an empty array.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    none = F.expr(f"cast(array() as {_SPANS})")
    parts = []
    for rank, shape in enumerate(SHAPES):
        parts.append(F.when(text.rlike(_FAST.get(shape.kind, shape.pattern)), _shape_spans(text, rank, shape)).otherwise(none))
    known, added = f"{spans_column}__known", f"{spans_column}__added"
    found = docs.withColumn(known, F.concat(*parts))
    random = F.when(text.rlike(_CANDIDATE), _span(_random_strings(text, classes, allowed), len(SHAPES), "entropy"))
    found = found.withColumn(added, random.otherwise(none))
    fresh = F.filter(
        F.col(added),
        lambda x: ~F.exists(F.col(known), lambda k: (k["start"] <= x["start"]) & (k["end"] >= x["end"])),
    )
    return found.withColumn(spans_column, F.array_sort(F.concat(F.col(known), fresh))).drop(known, added)


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def redacted(docs: DataFrame, text_column: str = "text", mark: str = "[SECRET]") -> DataFrame:
    """``docs`` with every secret replaced by ``mark``; overlapping secrets share one.

    Texts without secrets, null and empty ones included, stay as they are.
    """
    spans = "__spans"
    found = secret_spans(docs, text_column, spans)
    text = F.col(text_column)
    state = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(s: Column, x: Column) -> Column:
        fresh = x["start"] >= s["at"]
        before = F.substring(text, s["at"] + 1, x["start"] - s["at"])
        out = F.when(fresh, F.concat(s["out"], before, F.lit(mark))).otherwise(s["out"])
        return F.struct(F.greatest(s["at"], x["end"]).alias("at"), out.alias("out"))

    clean = F.aggregate(
        F.col(spans), state, step, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text)))
    )
    return found.withColumn(text_column, F.when(F.size(spans) > 0, clean).otherwise(text)).drop(spans)
