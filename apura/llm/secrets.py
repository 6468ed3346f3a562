"""Secret scan: credentials in texts, found by one automaton for all rules.

All rules are compiled into one deterministic automaton that reads every byte of
a text once and reports where values of a rule begin and end. A second automaton
reads backwards from the first byte of a value to the start of its span, a few
bytes as a rule. Lengths are counted beside the automaton's state.

Spans of a rule do not overlap and are found from the left; a span whose value is
too short is dropped after it has been found. Positions are code points, the
end exclusive. A null text has no spans. Repeated rows are scanned alike.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from apura.llm.automaton import Automaton, compile_rules


@dataclass(frozen=True)
class Rule:
    #: From the start of a span to the first byte of its value.
    opening: str
    #: Further bytes of the value, as many as follow.
    more: str = ""
    #: Fewest bytes of a value.
    least: int = 1


_VALUE = "[A-Za-z0-9+/_.=-]"
RULES = {
    "assign": Rule(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?""" + _VALUE, _VALUE, 6),
    "access": Rule("AKIA[A-Z0-9]", "[A-Z0-9]", 16),
    "hex": Rule("[0-9a-f]{24}", "[0-9a-f]"),
    # Beyond the base: private key headers, and tokens that code hosts and chat services prefix.
    "private_key": Rule("-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    "host_token": Rule("gh[opsu]_[A-Za-z0-9]", "[A-Za-z0-9]", 16),
    "chat_token": Rule("xox[abprs]-[A-Za-z0-9-]", "[A-Za-z0-9-]", 10),
}


@lru_cache(maxsize=1)
def automata() -> tuple[Automaton, Automaton]:
    """What finds values, and what reads back to the start of their spans."""
    forwards = compile_rules({name: rule.opening + (rule.more and rule.more + "*") for name, rule in RULES.items()})
    return forwards, compile_rules({name: rule.opening for name, rule in RULES.items()}, backwards=True)


def find_spans(text: str | None, machines: tuple[Automaton, Automaton]) -> list[tuple[str, int, int]]:
    """All spans (rule, start, end) of a text by start, then in the rules' order."""
    data = (text or "").encode(errors="replace")
    forwards, back = machines
    values = forwards.scan(data)
    spans: list[tuple[int, int, str, int]] = []
    for rank, (name, rule) in enumerate(RULES.items()):
        floor = 0
        for first, end in values.get(name, ()):
            # A value whose opening lies in the span before may still hold an opening of its own.
            for value in range(first, end):
                start = back.start_of(name, data, value + 1, floor)
                if start is not None:
                    floor = end
                    if end - value >= rule.least:
                        spans.append((start, rank, name, end))
                    break
    if not spans:
        return []
    spans.sort()
    # Bytes to code points, reading the text once.
    points, read, count = {}, 0, 0
    for edge in sorted({e for s in spans for e in (s[0], s[3])}):
        count += len(data[read:edge].decode())
        points[edge], read = count, edge
    return [(name, points[start], points[end]) for start, _, name, end in spans]


def secret_spans(text: Column) -> Column:
    """Spans of a text column as an array of ``kind``, ``start``, ``end``."""
    machines = automata()

    @F.pandas_udf("array<struct<kind: string, start: long, end: long>>")
    def run(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: [dict(zip(("kind", "start", "end"), s, strict=True)) for s in find_spans(t, machines)])

    return run(text)
