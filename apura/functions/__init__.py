"""Column expressions shared by every operator: cleaning, parsing, codes, similarity."""

from apura.functions.codes import (
    DEFAULT_CATEGORY,
    DEFAULT_ELECTION_TYPE,
    DEFAULT_ORIGIN,
    ELECTED_LABELS,
    donor_id,
    exact_round,
    hash_tax_id,
    is_elected,
    office_level,
    outcome_class,
    pct,
    placeholder_code,
)
from apura.functions.parse import parse_census_number, parse_date, parse_int, parse_money
from apura.functions.text import (
    NULL_MARKERS,
    clean_text,
    compact_name,
    contains_literal,
    fold_name,
    remove_accents,
    strip_space,
    title_name,
)

__all__ = [
    "DEFAULT_CATEGORY",
    "DEFAULT_ELECTION_TYPE",
    "DEFAULT_ORIGIN",
    "ELECTED_LABELS",
    "NULL_MARKERS",
    "clean_text",
    "compact_name",
    "contains_literal",
    "donor_id",
    "exact_round",
    "fold_name",
    "hash_tax_id",
    "is_elected",
    "office_level",
    "outcome_class",
    "parse_census_number",
    "parse_date",
    "parse_int",
    "parse_money",
    "pct",
    "placeholder_code",
    "remove_accents",
    "strip_space",
    "title_name",
]
