"""The same column functions written as Spark SQL expression text.

Building an expression through the Column API costs one JVM round trip per
literal, column and operator; a whole cleaning expression written as SQL text
is parsed by the JVM in one call. Functions in this package use these when
they are given a column name, which is how the loaders call them. Every
builder takes the SQL text of its input and returns SQL text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from apura.functions.constants import ACCENTED, NULL_MARKERS, UNACCENTED, WHITE_SPACE


def ident(name: str) -> str:
    """Quoted reference to a (possibly nested, ``a.b``) column name."""
    return ".".join(f"`{part}`" for part in name.split("."))


def expr(sql: str) -> Column:
    return F.expr(sql)


def _markers() -> str:
    return ", ".join("'" + m + "'" for m in NULL_MARKERS)


def strip_space(x: str) -> str:
    # Looks at the ends only; a regular expression goes through the whole text.
    space = "".join(f"\\u{ord(c):04x}" for c in WHITE_SPACE)
    return f"trim(BOTH '{space}' FROM {x})"


def clean_text(x: str) -> str:
    # Most cells start and end with a letter or digit: nothing is to trim, and no null marker without a slash looks so.
    s = strip_space(x)
    return (
        rf"(CASE WHEN {x} RLIKE '^[\\p{{L}}0-9]([^/]*[\\p{{L}}0-9])?\\z' THEN {x} "
        f"WHEN {s} IN ({_markers()}) THEN CAST(NULL AS STRING) ELSE {s} END)"
    )


def parse_int(x: str, kind: str = "int") -> str:
    return f"try_cast({clean_text(x)} AS {kind})"


def parse_date(x: str) -> str:
    s = clean_text(x)
    return rf"(CASE WHEN {s} RLIKE '^\\d{{2}}/\\d{{2}}/\\d{{4}}$' THEN try_to_date({s}, 'dd/MM/yyyy') END)"


def parse_money(x: str) -> str:
    s = rf"regexp_replace(regexp_replace({clean_text(x)}, '\\.', ''), '^([^,]*),', '$1.')"
    return f"try_cast({s} AS DECIMAL(16,2))"


def tax_id_digits(x: str) -> str:
    return f"regexp_replace({clean_text(x)}, '[^0-9]', '')"


def remove_accents(x: str) -> str:
    return rf"regexp_replace(translate({x}, '{ACCENTED}', '{UNACCENTED}'), '\\p{{M}}', '')"


def fold_name(x: str) -> str:
    return remove_accents(strip_space(f"upper({x})"))


def compact_name(x: str) -> str:
    up = rf"regexp_replace(upper({x}), 'DO?[\\s\']*OESTE', 'DOESTE')"
    return f"regexp_replace({remove_accents(up)}, '[^A-Z0-9]', '')"


def title_name(x: str) -> str:
    chars = f"split(lower({x}), '')"
    body = (
        f"array_join(transform({chars}, (ch, i) -> CASE WHEN i = 0 THEN upper(ch) "
        rf"WHEN NOT (try_element_at({chars}, i) RLIKE '^\\p{{L}}$') THEN upper(ch) ELSE ch END), '')"
    )
    return f"(CASE WHEN {x} IS NULL THEN CAST(NULL AS STRING) ELSE {body} END)"
