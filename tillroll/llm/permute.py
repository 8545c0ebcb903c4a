"""Keyed permutations of short values that keep their format.

A value is a row of places, each with its number of possible symbols. All
values of one format (the same alphabets in the same order) are permuted among
each other, so two values never become one, however many there are, and
nothing has to be compared or remembered. No value with a changeable place
stays as it is.

Places take turns: those at even positions are shifted by a keyed hash of
those at odd positions, then the other way round. Such turns can be undone. All
places are therefore mixed, moved on by one symbol, and mixed back, which
leaves no value where it was.
"""

from __future__ import annotations

import unicodedata
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.llm.spans import once

TURNS = 4
#: Scripts without capital letters, with their first and last letter.
UNCASED = {
    "Arabic": "ؠي", "Hebrew": "את", "Devanagari": "ऄह", "Thai": "กฮ",
    "Hiragana": "ぁゖ", "Katakana": "ァヺ", "Hangul": "가힣", "Han": "一鿿",
}


def _letters(first: str, last: str) -> str:
    return "".join(c for c in map(chr, range(ord(first), ord(last) + 1)) if c.isalpha())


def _alphabets() -> list[str]:
    """Symbols that may stand for each other, vowels apart from consonants."""
    plain = ["0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz"]
    # letters whose capital leads back to them, so that capitals stay distinct too
    marked = [c for c in _letters("à", "ɏ") + _letters("Ḁ", "ỿ") if c.islower() and c.upper().lower() == c]
    is_vowel = [unicodedata.normalize("NFD", c)[0] in "aeiou" for c in marked]
    latin = ["".join(c for c, v in zip(marked, is_vowel, strict=True) if v is kind) for kind in (True, False)]
    greek = ["αεηιουω", "άέήίόύώ", "βγδζθκλμνξπρστφχψ"]
    cyrillic = ["аеиоуыэюя", "бвгджзйклмнпрстфхцчшщ", "ьъ", _letters("ѐ", "џ")]
    return plain + latin + greek + cyrillic + [_letters("ա", "ֆ")] + [_letters(*ends) for ends in UNCASED.values()]


ALPHABETS = _alphabets()
SYMBOLS = "".join(ALPHABETS)


def _mix(at: Column, sizes: Column, key: Column, turn: Column, sign: int) -> Column:
    """Every second place shifted by a hash of the others; the opposite sign undoes it."""
    others = F.filter(at, lambda v, i: i % 2 != turn % 2).cast("array<string>")
    digest = F.sha2(F.concat_ws("|", key, turn.cast("string"), F.array_join(others, ",")), 512)
    part = lambda d, i: F.conv(F.substring(d, F.pmod(i, F.lit(32)) * 4 + 1, F.lit(4)), 16, 10).cast("int")
    return once(digest, lambda d: F.transform(
        at, lambda v, i: F.when(i % 2 == turn % 2, F.pmod(v + sign * part(d, i), F.get(sizes, i))).otherwise(v)
    ))


def permute(at: Column, sizes: Column, key: Column) -> Column:
    """Another row of numbers below ``sizes`` for the row ``at``; different rows stay different."""
    turns = [F.lit(t) for t in range(TURNS)]
    mixed = F.aggregate(F.array(*turns), at, lambda a, t: _mix(a, sizes, key, t, 1))
    moved = F.zip_with(mixed, sizes, lambda v, size: F.pmod(v + 1, size))
    return F.aggregate(F.array(*reversed(turns)), moved, lambda a, t: _mix(a, sizes, key, t, -1))


def permute_text(value: Column, key: Column) -> Column:
    """Another text of the same format for a text in small letters; symbols of no alphabet stay."""
    symbols = F.lit(SYMBOLS)
    starts = [0, *accumulate(map(len, ALPHABETS))]

    def place(symbol: Column, at: Column) -> Column:
        row = lambda start, size: F.struct(
            symbol.alias("symbol"), F.lit(start).alias("start"), F.lit(size).alias("size"),
            (F.when(at > 0, at - 1 - start).otherwise(0)).cast("int").alias("at"),
        )
        ends = zip(starts, ALPHABETS, strict=False)
        return F.coalesce(F.when(at == 0, row(0, 1)), *(F.when(at <= s + len(a), row(s, len(a))) for s, a in ends))

    find = lambda c: F.when(c.rlike(r"[\p{L}\p{N}]"), F.position(c, symbols)).otherwise(0)
    places = F.transform(
        F.filter(F.split(value, ""), lambda c: c != ""), lambda c: once(find(c), lambda at: place(c, at))
    )
    new = lambda p: permute(F.transform(p, lambda x: x["at"]), F.transform(p, lambda x: x["size"]), key)
    write = lambda x, at: F.when(x["size"] > 1, F.substring(symbols, x["start"] + at + 1, F.lit(1))).otherwise(x["symbol"])
    return once(places, lambda p: F.array_join(F.zip_with(p, new(p), write), ""))
