"""Hand-built cases for the column functions (tax ids and names are made up for the tests)."""

from __future__ import annotations

import datetime as dt
import hashlib
from decimal import Decimal

from pyspark.sql import functions as F

from apura.functions import (
    clean_text,
    compact_name,
    exact_round,
    fold_name,
    hash_tax_id,
    is_elected,
    office_level,
    outcome_class,
    parse_date,
    parse_int,
    parse_money,
    strip_space,
    title_name,
)

SALT = "test-salt"


def _one_col(spark, values, expr, kind="string"):
    """Apply ``expr`` both to a Column and to a column name (the SQL-text
    path); the two forms must agree."""
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    by_column = [r[0] for r in df.select(expr(F.col("v"))).collect()]
    by_name = [r[0] for r in df.select(expr("v")).collect()]
    assert by_column == by_name
    return by_column


def test_clean_text_nulls_whole_markers_only(spark):
    got = _one_col(spark, [" ANA ", "#NULO#", "-1", "N/A", "BR-101", "\t#NE\n", "", None, "#NULO#X"], clean_text)
    assert got == ["ANA", None, None, None, "BR-101", None, None, None, "#NULO#X"]


def test_clean_text_passes_clean_cells_on_as_they_are(spark):
    # Made up: what looks clean at its ends but isn't, and the other way round.
    cells = ["N/A", "N/A ", "A\n", "\u00a0É", "Ó", "A/B", "SÃO JOÃO", "12\u2003", "#NE", "E\u0301", "7", "A\nB", "-"]
    assert _one_col(spark, cells, clean_text) == [None, None, "A", "É", "Ó", "A/B", "SÃO JOÃO", "12", None, "E\u0301", "7", "A\nB", "-"]
    plan = spark.createDataFrame([("A",)], "v string").select(clean_text("v"))._jdf.queryExecution().optimizedPlan().toString()
    # Trimming takes much longer than a look at both ends, so it comes second.
    assert plan.index("RLIKE") < plan.index("trim(")


def test_parse_date(spark):
    got = _one_col(spark, ["05/10/1970", "31/02/2022", "2022-10-02", "#NULO#", "5/10/1970"], parse_date)
    assert got == [dt.date(1970, 10, 5), None, None, None, None]


def test_parse_money(spark):
    got = _one_col(spark, ["1.234.567,89", "0,00", "1234.56", "abc", " 12,5 ", None], parse_money)
    assert got == [Decimal("1234567.89"), Decimal("0.00"), Decimal("123456.00"), None, Decimal("12.50"), None]


def test_parse_int(spark):
    assert _one_col(spark, [" 42 ", "x", "#NULO", "-1", "007"], parse_int) == [42, None, None, None, 7]


def test_hash_tax_id(spark):
    got = _one_col(spark, ["111.222.333-44", "00000000000", "123", "-4", None], lambda c: hash_tax_id(c, SALT))
    expected = hashlib.sha256(f"{SALT}:11122233344".encode()).hexdigest()
    assert got == [expected, None, None, None, None]


def test_fold_and_compact_names(spark):
    assert _one_col(spark, [" São João d'Aliança "], fold_name) == ["SAO JOAO D'ALIANCA"]
    assert _one_col(spark, ["Espigão D'Oeste", "ESPIGÃO DO OESTE", "espigao d oeste"], compact_name) == [
        "ESPIGAODOESTE"
    ] * 3


def test_title_name(spark):
    got = _one_col(spark, ["ALTA FLORESTA D'OESTE", "VOTO BRANCO", "são joão", None], title_name)
    assert got == ["Alta Floresta D'Oeste", "Voto Branco", "São João", None]


def test_outcome_classes(spark):
    labels = ["ELEITO POR QP", "NÃO ELEITO", "NAO ELEITO", "SUPLENTE", "INDEFERIDO", "CASSADO", "2º TURNO", None]
    assert _one_col(spark, labels, outcome_class) == [
        "elected",
        "not elected",
        "not elected",
        "alternate",
        "revoked",
        "revoked",
        "2º TURNO",
        None,
    ]
    assert _one_col(spark, ["ELEITO", "ELEITO POR MÉDIA", "NÃO ELEITO", None], is_elected) == [True, True, False, None]


def test_office_level(spark):
    assert _one_col(spark, [1, 3, 6, 7, 11, 13, 99], office_level, "int") == [
        "federal",
        "federal",
        "federal",
        "estadual",
        "municipal",
        "federal",
        "municipal",
    ]


def test_exact_round_half_away_from_zero(spark):
    df = spark.createDataFrame([(1, 8), (-1, 8), (1, 3), (2, 3), (5, 0), (None, 4), (795, 1000)], "n long, d long")
    got = [r[0] for r in df.select(exact_round("n", "d", 2, factor=1)).collect()]
    assert got[:2] == [Decimal("0.13"), Decimal("-0.13")]
    assert got[2:4] == [Decimal("0.33"), Decimal("0.67")]
    assert got[4:6] == [None, None]
    pct = [r[0] for r in df.select(exact_round("n", "d", 2, factor=100)).collect()]
    assert pct[6] == Decimal("79.50")


def test_white_space_of_any_kind_goes_at_both_ends_only(spark):
    spaces = [chr(c) for c in range(0x3001) if chr(c).isspace() and not 0x1C <= c <= 0x1F]
    texts = [f"{s}{s} a{s}b{s} {s}" for s in spaces] + ["\u200ba\u200b", "", " \t\n", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    want = [f"a{s}b" for s in spaces] + ["\u200ba\u200b", "", "", None]
    assert [tuple(r) for r in df.select(strip_space("t"), strip_space(F.col("t"))).collect()] == [(w, w) for w in want]
