"""Folding of hand-typed category values.

Channels, segments and states arrive with stray case, surrounding spaces and
accents in either composed or decomposed Unicode form. Reports group them under
one canonical spelling; values that match none keep their trimmed text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanlens.schema import STATUS_DOMAIN

# Canonical collection channels.
CHANNELS = ("sms", "email", "ligação")

# Canonical client segments.
SEGMENTS = ("Corporate", "Varejo", "Agro", "PME")

# Accented Latin letters and their base letters, for accent-insensitive keys.
_ACCENTED = "áàâãäéèêëíìîïóòôõöúùûüçñ"
_PLAIN = "aaaaaeeeeiiiiooooouuuucn"


def trim_space(value: Column) -> Column:
    """Removes surrounding white space of any kind."""
    return F.regexp_replace(value, r"(?U)^\s+|\s+$", "")


def fold_key(value: Column) -> Column:
    """Case-, accent- and Unicode-form-insensitive comparison key.

    Combining marks (decomposed accents) are dropped, then composed accented
    letters are mapped to their base letter.
    """
    no_marks = F.regexp_replace(trim_space(value), r"\p{M}", "")
    return F.translate(F.lower(no_marks), _ACCENTED, _PLAIN)


def _fold_to(value: Column, canonical: tuple[str, ...], key) -> Column:
    trimmed = trim_space(value)
    folded = key(value)
    expr = None
    for name in canonical:
        target = F.lit(name)
        cond = folded == key(target)
        expr = F.when(cond, target) if expr is None else expr.when(cond, target)
    return expr.otherwise(trimmed)


def fold_channel(value: Column) -> Column:
    """``sms``, ``email`` or ``ligação`` when the value matches one ignoring
    case, accents and Unicode form; otherwise the trimmed value."""
    return _fold_to(value, CHANNELS, fold_key)


def fold_segment(value: Column) -> Column:
    """``Corporate``, ``Varejo``, ``Agro`` or ``PME`` when the trimmed value
    matches one ignoring case; otherwise the trimmed value."""
    return _fold_to(value, SEGMENTS, lambda c: F.lower(trim_space(c)))


def fold_status(value: Column) -> Column:
    """``Paid``, ``Overdue`` or ``Open`` when the trimmed value matches one
    ignoring case; otherwise the trimmed value."""
    return _fold_to(value, STATUS_DOMAIN, lambda c: F.lower(trim_space(c)))


def fold_state(value: Column) -> Column:
    """Two-letter state code, trimmed and upper-cased."""
    return F.upper(trim_space(value))
