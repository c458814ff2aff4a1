"""Record predicates of the audit rules, as null-safe boolean Columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Code of an encounter entry in the record.
ENCOUNTER_CODE = "~ENCT"
# Text an encounter's rubric must contain (after lower-casing) to count as a consultation.
CONSULTATION_TERM = "consultation"
# Rubric prefixes that mark an encounter as not a consultation with the patient.
NON_CONSULTATION_PREFIXES = ("Non", "Third")
# Open haemoglobin alert bands; they cover values recorded in g/dL and in g/L.
HAEMOGLOBIN_BANDS = ((0.0, 10.0), (20.0, 100.0))


def is_consultation(
    code: str = "read_code",
    text: str = "rubric",
    encounter_code: str = ENCOUNTER_CODE,
    term: str = CONSULTATION_TERM,
    excluded_prefixes: Sequence[str] = NON_CONSULTATION_PREFIXES,
    ignore_case: bool = False,
) -> Column:
    """A consultation: the encounter code, a rubric mentioning the term, no excluded prefix.

    The term test lower-cases the rubric; the prefix tests are case-sensitive unless
    ``ignore_case`` is set. Leading blanks are kept, and a null rubric fails.
    """
    rubric = F.col(text)
    cond = (F.col(code) == F.lit(encounter_code)) & F.lower(rubric).contains(term.lower())
    prefix_text = F.lower(rubric) if ignore_case else rubric
    for prefix in excluded_prefixes:
        p = prefix.lower() if ignore_case else prefix
        cond = cond & ~prefix_text.startswith(p)
    return F.coalesce(cond, F.lit(False))


def in_bands(value: Column | str, bands: Sequence[tuple[float, float]] = HAEMOGLOBIN_BANDS) -> Column:
    """The value lies inside any of the open intervals ``(lo, hi)``; null values fail."""
    v = F.col(value) if isinstance(value, str) else value
    cond = F.lit(False)
    for lo, hi in bands:
        cond = cond | ((v > F.lit(float(lo))) & (v < F.lit(float(hi))))
    return F.coalesce(cond, F.lit(False))


def _bound(x: float) -> str:
    return f"{x:g}"


def band_label(value: Column | str, bands: Sequence[tuple[float, float]] = HAEMOGLOBIN_BANDS) -> Column:
    """Name of the open band holding the value, such as ``'(0,10)'``; null outside all bands."""
    v = F.col(value) if isinstance(value, str) else value
    expr = None
    for lo, hi in bands:
        test = (v > F.lit(float(lo))) & (v < F.lit(float(hi)))
        label = F.lit(f"({_bound(lo)},{_bound(hi)})")
        expr = F.when(test, label) if expr is None else expr.when(test, label)
    return expr
