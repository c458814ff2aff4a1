"""Text expressions: case- and accent-folded keys and code-set names."""

from __future__ import annotations

import sys
import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F


# Hangul syllables are laid out by rule: first code point, vowels and finals per leading letter.
_HANGUL, _VOWELS, _FINALS = 0xAC00, 21, 28


def _letters(ch: str) -> str:
    """``ch`` in canonical decomposition, without combining marks."""
    return "".join(c for c in unicodedata.normalize("NFD", ch) if not unicodedata.combining(c))


@lru_cache(maxsize=1)
def _folding() -> tuple[str, str, dict[str, str]]:
    """What accent folding changes, by rule from the Unicode database.

    The first string's characters become those of the second; combining marks come last and
    have no counterpart, so ``translate`` deletes them. The few characters that decompose into
    several letters are in the dictionary, Hangul syllables aside.
    """
    single: dict[str, str] = {}
    several: dict[str, str] = {}
    for ch in map(chr, range(0x80, sys.maxunicode + 1)):
        if "\ud800" <= ch <= "\udfff" or "\uac00" <= ch <= "\ud7a3":
            continue
        letters = _letters(ch)
        if letters != ch:
            (single if len(letters) < 2 else several)[ch] = letters
    ordered = sorted(single, key=lambda ch: not single[ch])
    return "".join(ordered), "".join(single[ch] for ch in ordered), several


def _hangul_letters(ch: Column) -> Column:
    """The letters of a Hangul syllable."""
    at = F.ascii(ch) - _HANGUL
    leads = "".join(chr(0x1100 + i) for i in range(19))
    vowels = "".join(chr(0x1161 + i) for i in range(_VOWELS))
    finals = "".join(chr(0x11A8 + i) for i in range(_FINALS - 1))
    final = at % _FINALS
    return F.concat(
        F.lit(leads).substr(F.floor(at / (_VOWELS * _FINALS)).cast("int") + 1, F.lit(1)),
        F.lit(vowels).substr(F.floor(at % (_VOWELS * _FINALS) / _FINALS).cast("int") + 1, F.lit(1)),
        F.when(final > 0, F.lit(finals).substr(final, F.lit(1))).otherwise(""),
    )


def fold_key(s: Column | str) -> Column:
    """Comparison key that ignores case, accents and trailing blanks; leading blanks count.

    Unicode lower-casing, then canonical decomposition with combining marks dropped, then
    trailing blanks removed. It stays a JVM expression, so joins on it are plain equi-joins that
    Spark can hash or broadcast. Only keys with characters of several letters are taken apart,
    and those of ASCII characters alone have no accents to look up.
    """
    c = F.lower(F.col(s) if isinstance(s, str) else s)
    src, dst, several = _folding()
    known = F.create_map(*[F.lit(x) for pair in several.items() for x in pair])

    def apart(ch: Column) -> Column:
        syllable = F.when(ch.between("\uac00", "\ud7a3"), _hangul_letters(ch)).otherwise(ch)
        return F.coalesce(F.try_element_at(known, ch), syllable)

    joined = F.array_join(F.transform(F.split(c, ""), apart), "")
    spread = F.when(c.rlike(f"[\uac00-\ud7a3{''.join(several)}]"), joined).otherwise(c)
    ascii_only = F.octet_length(c) == F.length(c)
    return F.rtrim(F.when(ascii_only, c).otherwise(F.translate(spread, src, dst)))


def codeset_name(file_name: Column | str) -> Column:
    """Code-set name from its file name: ``haemoglobin-very-low.txt`` gives ``HaemoglobinVeryLow``.

    The name before the first '.', with the first 'trigger-' removed, split on '-', each
    non-empty part with its first character upper-cased and the rest kept, joined together.
    """
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    stem = F.substring_index(c, ".", 1)
    dashed = F.regexp_replace(stem, r"^(.*?)trigger-", "$1")
    parts = F.filter(F.split(dashed, "-"), lambda p: p != F.lit(""))
    capitalised = F.transform(
        parts, lambda p: F.concat(F.upper(p.substr(F.lit(1), F.lit(1))), p.substr(F.lit(2), F.length(p)))
    )
    return F.array_join(capitalised, "")
