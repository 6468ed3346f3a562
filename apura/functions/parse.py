"""Lenient parsing of the publisher's text cells into typed values.

Spark 4 runs in ANSI mode, so every conversion uses the ``try_`` forms: a bad
cell becomes null instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from apura.functions import sqltext
from apura.functions.text import _col, clean_text

MONEY = "decimal(16,2)"


def parse_int(c: Column | str, kind: str = "int") -> Column:
    """Integer from cleaned text, else null (``'12.0'`` and ``'abc'`` are null)."""
    if isinstance(c, str):
        return sqltext.expr(sqltext.parse_int(sqltext.ident(c), kind))
    return clean_text(c).try_cast(kind)


def parse_date(c: Column | str) -> Column:
    """``DD/MM/YYYY`` to a date; any other shape or an impossible day is null."""
    if isinstance(c, str):
        return sqltext.expr(sqltext.parse_date(sqltext.ident(c)))
    s = clean_text(c)
    return F.when(
        s.rlike(r"^\d{2}/\d{2}/\d{4}$"), F.try_to_date(s, "dd/MM/yyyy")
    )


def parse_money(c: Column | str) -> Column:
    """Brazilian money text to an exact ``decimal(16,2)``.

    Every ``.`` is a thousands mark and the first ``,`` the decimal mark, so
    ``1.234,56`` reads 1234.56 and ``1234.56`` reads 123456.00; junk is null.
    """
    if isinstance(c, str):
        return sqltext.expr(sqltext.parse_money(sqltext.ident(c)))
    s = F.regexp_replace(clean_text(c), r"\.", "")
    s = F.regexp_replace(s, r"^([^,]*),", "$1.")
    return s.try_cast(MONEY)


def parse_census_number(c: Column | str, kind: str = "decimal(30,8)") -> Column:
    """Census value with ``,`` or ``.`` as decimal mark and no thousands mark.

    Placeholders such as ``...``, ``-``, ``X`` and ``..`` are null.
    """
    s = F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")
    ok = s.rlike(r"^-?\d+([.,]\d+)?$")
    return F.when(ok, F.regexp_replace(s, ",", ".").try_cast(kind))
