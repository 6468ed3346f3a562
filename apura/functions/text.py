"""Text cleaning and name normalisation as native column expressions.

Everything here returns a ``Column`` so it runs inside whole-stage codegen
over whole tables; nothing is evaluated row by row in Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from apura.functions import sqltext
from apura.functions.constants import ACCENTED, NULL_MARKERS, UNACCENTED, WHITE_SPACE


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Remove leading and trailing white space of any kind (tabs, newlines, NBSP)."""
    if isinstance(c, str):
        return sqltext.expr(sqltext.strip_space(sqltext.ident(c)))
    return F.trim(_col(c), F.lit(WHITE_SPACE))


def clean_text(c: Column | str) -> Column:
    """Trimmed text; publisher null markers matched as whole values become null."""
    if isinstance(c, str):
        return sqltext.expr(sqltext.clean_text(sqltext.ident(c)))
    s = strip_space(c)
    return F.when(s.isin(NULL_MARKERS), F.lit(None).cast("string")).otherwise(s)


def remove_accents(c: Column | str) -> Column:
    """Replace accented Latin letters by their base letter and drop combining marks."""
    if isinstance(c, str):
        return sqltext.expr(sqltext.remove_accents(sqltext.ident(c)))
    return F.regexp_replace(F.translate(_col(c), ACCENTED, UNACCENTED), r"\p{M}", "")


def fold_name(c: Column | str) -> Column:
    """Upper case, trimmed, accents removed; punctuation and inner spaces are kept."""
    if isinstance(c, str):
        return sqltext.expr(sqltext.fold_name(sqltext.ident(c)))
    return remove_accents(strip_space(F.upper(_col(c))))


def compact_name(c: Column | str) -> Column:
    """Name key that ignores spelling drift: ``D'OESTE``, ``D OESTE`` and ``DO OESTE``
    unify to ``DOESTE``; accents go and only letters and digits stay."""
    if isinstance(c, str):
        return sqltext.expr(sqltext.compact_name(sqltext.ident(c)))
    up = F.regexp_replace(F.upper(_col(c)), r"DO?[\s']*OESTE", "DOESTE")
    return F.regexp_replace(remove_accents(up), r"[^A-Z0-9]", "")


def title_name(c: Column | str) -> Column:
    """Lower case with a capital after every non-letter: ``D'OESTE`` -> ``D'Oeste``.

    ``initcap`` only capitalises after spaces, so the string is split into
    characters and each one is upper-cased when the previous one is not a letter.
    """
    if isinstance(c, str):
        return sqltext.expr(sqltext.title_name(sqltext.ident(c)))
    chars = F.split(F.lower(_col(c)), "")
    titled = F.transform(
        chars,
        lambda ch, i: F.when(i == 0, F.upper(ch))
        .when(~F.try_element_at(chars, i).rlike(r"^\p{L}$"), F.upper(ch))
        .otherwise(ch),
    )
    return F.when(_col(c).isNull(), F.lit(None).cast("string")).otherwise(
        F.array_join(titled, "")
    )


def contains_literal(haystack: Column | str, needle: Column | str) -> Column:
    """Case-insensitive literal substring test; ``%`` and ``_`` are plain characters."""
    return F.lower(_col(haystack)).contains(F.lower(_col(needle)))
