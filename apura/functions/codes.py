"""Codes, classifications and identifiers derived from cleaned columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from apura.functions import sqltext
from apura.functions.text import _col, clean_text, fold_name

# Outcome labels that mean "elected" as an exact value of the outcome text.
ELECTED_LABELS = ["ELEITO", "ELEITO POR QP", "ELEITO POR MÉDIA", "ELEITO COM VOTOS"]

# Office codes by level of government: 1-6, 12 and 13 federal, 7-10 state,
# anything else municipal (this is the publisher-side mapping kept as is).
FEDERAL_OFFICES = [1, 2, 3, 4, 5, 6, 12, 13]
STATE_OFFICES = [7, 8, 9, 10]

DEFAULT_ORIGIN = "NÃO INFORMADO"
DEFAULT_CATEGORY = "NÃO CATEGORIZADO"
DEFAULT_ELECTION_TYPE = "ELEIÇÃO GERAL"


def tax_id_digits(c: Column | str) -> Column:
    if isinstance(c, str):
        return sqltext.expr(sqltext.tax_id_digits(sqltext.ident(c)))
    return F.regexp_replace(clean_text(c), r"[^0-9]", "")


def hash_tax_id(c: Column | str, salt: str) -> Column:
    """Salted SHA-256 of an 11-digit personal tax id.

    Only digits are kept; anything that is not exactly 11 digits, or is all
    zeros, gives null. The salt is required so that hashes cannot be reversed
    by enumerating the id space.
    """
    if not salt:
        raise ValueError("a non-empty salt is required to hash tax ids")
    d = tax_id_digits(c)
    return F.when(
        (F.length(d) == 11) & (d != "00000000000"),
        F.sha2(F.concat(F.lit(salt + ":"), d), 256),
    )


def donor_id(c: Column | str, salt: str) -> Column:
    """Personal ids (11 digits) are hashed; company ids stay as cleaned text."""
    d = tax_id_digits(c)
    return F.when(F.length(d) == 11, hash_tax_id(c, salt)).otherwise(clean_text(c))


def office_level(code: Column | str) -> Column:
    c = _col(code)
    return (
        F.when(c.isin(FEDERAL_OFFICES), F.lit("federal"))
        .when(c.isin(STATE_OFFICES), F.lit("estadual"))
        .otherwise(F.lit("municipal"))
    )


def outcome_class(situacao: Column | str) -> Column:
    """Classify outcome text: elected, alternate, revoked, not elected, else unchanged.

    Accents are folded first so that ``NAO ELEITO`` and ``NÃO ELEITO`` agree and
    neither counts as elected.
    """
    s = _col(situacao)
    f = fold_name(s)
    return (
        F.when(s.isNull(), F.lit(None).cast("string"))
        .when(f.contains("ELEITO") & ~f.contains("NAO"), F.lit("elected"))
        .when(f.contains("SUPLENTE"), F.lit("alternate"))
        .when(f.contains("CASSAD") | f.contains("INDEFERID"), F.lit("revoked"))
        .when(f.contains("NAO ELEITO"), F.lit("not elected"))
        .otherwise(s)
    )


def is_elected(situacao: Column | str) -> Column:
    s = _col(situacao)
    return F.when(s.isNotNull(), s.isin(ELECTED_LABELS))


def placeholder_code(cd_municipio: Column | str) -> Column:
    """Temporary territory code for an electoral municipality: its code plus ``00``."""
    return F.concat(_col(cd_municipio), F.lit("00"))


def exact_round(
    num: Column | str,
    den: Column | str,
    digits: int,
    factor: int = 1,
    num_scale: int = 0,
    den_scale: int = 0,
    out_type: str | None = None,
) -> Column:
    """``factor * num / den`` rounded half away from zero to ``digits`` decimals.

    Computed in integer units on ``decimal(38,0)`` (``floor(a / b)`` as
    ``(a - pmod(a, b)) / b``), so ties round exactly with no binary floating
    point and no intermediate rounding. ``num_scale`` and ``den_scale`` are the
    decimal scales of the inputs. Null when ``den`` is 0 or null, ``num`` is null, or
    the result does not fit ``out_type``.
    """
    n, d = _col(num), _col(den)
    big = "decimal(38,0)"
    ni = (F.abs(n) * F.lit(10**num_scale)).cast(big)
    di = (F.abs(d) * F.lit(10**den_scale)).cast(big)
    top = (ni * F.lit(factor * 10 ** (digits + den_scale)).cast(big)).cast(big)
    bottom = (di * F.lit(10**num_scale).cast(big)).cast(big)
    safe = F.when(bottom != 0, bottom)
    t = (top * 2 + safe).cast(big)
    m = (safe * 2).cast(big)
    units = ((t - F.pmod(t, m)) / m).cast(big)
    sign = (F.signum(n) * F.signum(d)).cast("decimal(1,0)")
    value = (units * sign).cast(big) / F.lit(10**digits).cast(big)
    out = out_type or f"decimal(38,{digits})"
    return F.when(safe.isNotNull() & n.isNotNull(), value.try_cast(out))


def pct(part: Column | str, whole: Column | str, digits: int = 2, out_type: str | None = None) -> Column:
    """Percentage ``100 * part / whole`` rounded half away from zero; null on a zero whole."""
    return exact_round(part, whole, digits, factor=100, out_type=out_type)
