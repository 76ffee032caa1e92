"""Text cleansing expressions.

All of them compile to built-in Spark expressions (translate, regexp_replace, upper, ...),
so they stay inside whole-stage code generation and never call Python per row.
"""

from __future__ import annotations

import functools
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

MISSING = "--"

# Characters Java's String.trim() removes: every code point up to and including U+0020.
_JAVA_WHITESPACE = "".join(chr(i) for i in range(0x21))


@functools.lru_cache(maxsize=1)
def accent_table() -> tuple[str, str]:
    """Return ``(matching, replacement)`` strings for ``translate``.

    Built by rule rather than by hand: every non-ASCII code point whose canonical (NFD)
    decomposition contains an ASCII character maps to that character. In the Unicode
    database each such decomposition holds exactly one ASCII character, so the mapping is
    one-to-one and ``translate`` applies it in one pass. Any other non-ASCII character is
    deleted afterwards, which together reproduces "NFD, then delete non-ASCII".
    """
    matching, replacement = [], []
    for cp in range(0x80, 0x110000):
        ch = chr(cp)
        decomposed = unicodedata.normalize("NFD", ch)
        ascii_part = "".join(c for c in decomposed if ord(c) < 0x80)
        if len(ascii_part) == 1:
            matching.append(ch)
            replacement.append(ascii_part)
    return "".join(matching), "".join(replacement)


def fold_accents(c: Column) -> Column:
    """Canonical decomposition (NFD), then deletion of every non-ASCII character.

    ``ã`` gives ``a``; ``ß`` and ``º``, which have no ASCII base, vanish. NULL stays NULL.
    """
    matching, replacement = accent_table()
    return F.regexp_replace(F.translate(c, matching, replacement), r"[^\x00-\x7F]", "")


def normalize_text(c: Column, space_runs: str = "") -> Column:
    """The field rule of the transfer cleaner.

    NULL becomes ``--``; accents are folded; characters outside 0x20-0x7E (tabs, newlines)
    are deleted; runs of two or more spaces are replaced by ``space_runs`` (deleted by
    default, which joins the words around them); then upper case and trimming of spaces.
    """
    matching, replacement = accent_table()
    # Deleting everything outside 0x20-0x7E also deletes what folding leaves non-ASCII.
    folded = F.translate(F.coalesce(c, F.lit(MISSING)), matching, replacement)
    printable = F.regexp_replace(folded, r"[^\x20-\x7E]", "")
    runs = F.regexp_replace(printable, " {2,}", space_runs)
    return F.trim(F.upper(runs))


def java_trim(c: Column) -> Column:
    """Trim every character up to U+0020 from both ends, as Java's ``String.trim``."""
    return F.btrim(c, F.lit(_JAVA_WHITESPACE))


def fill_blank(c: Column, trim: bool = False) -> Column:
    """NULL or empty becomes ``--``; with ``trim`` other values are then trimmed.

    The test for emptiness happens before trimming, so a field of spaces gives ``""``.
    """
    value = java_trim(c) if trim else c
    return F.when(F.coalesce(c, F.lit("")) == "", F.lit(MISSING)).otherwise(value)


def blank_to_null(c: Column) -> Column:
    """Empty string becomes NULL."""
    return F.when(c != "", c)


def keep_digits(c: Column) -> Column:
    """All ASCII digits of the value, in order; ``""`` when it has none."""
    return F.regexp_replace(c, "[^0-9]", "")


def normalize_email(c: Column) -> Column:
    """Trim (Java style) and lower-case, without validation."""
    return F.lower(java_trim(c))
