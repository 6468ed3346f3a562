"""One deterministic automaton for many regular expressions.

The expressions are read into one nondeterministic automaton, made
deterministic by subset construction and minimised. The result is an array of
transitions over classes of bytes that no expression tells apart. One pass over
a text then finds every place where any expression has just matched.

Expressions are made of bytes, escapes, sets in brackets, groups, ``(?i:`` groups, ``|``,
``?``, ``*``, ``+`` and ``{n}``. Long counted repeats multiply the states; count what
``scan`` returns instead.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np

_PARTS = re.compile(r"\[(?:\\.|[^\]\\])+\]|\(\?i:|\{\d+\}|\\x[0-9a-fA-F]{2}|\\.|.", re.S)
#: Fewest and most repeats of each sign; None is without end.
_REPEATS = {"?": (0, 1), "*": (0, None), "+": (1, None)}


@dataclass(frozen=True)
class Automaton:
    #: Class of each byte, as a table for ``bytes.translate``.
    classes: bytes
    #: Next state by state + class; states are multiples of the number of classes.
    moves: list[int]
    start: int
    #: States from here on are reached exactly when an expression has matched.
    first_match: int
    #: The matching expressions of those states.
    matched: dict[int, frozenset[str]]
    #: The state from which nothing can match any more, or -1.
    dead: int

    def scan(self, data: bytes) -> dict[str, list[list[int]]]:
        """Where each expression has just matched, as runs ``[first, behind]`` of adjoining bytes."""
        runs: dict[str, list[list[int]]] = {}
        moves, first, state = self.moves, self.first_match, self.start
        for at, c in enumerate(data.translate(self.classes)):
            state = moves[state + c]
            if state >= first:
                for name in self.matched[state]:
                    found = runs.setdefault(name, [])
                    if found and found[-1][1] == at:
                        found[-1][1] = at + 1
                    else:
                        found.append([at, at + 1])
        return runs

    def start_of(self, name: str, data: bytes, end: int, floor: int) -> int | None:
        """First byte of the longest match that ends before ``end`` and begins at ``floor`` or later.

        For automata that read backwards from a fixed place.
        """
        state, found = self.start, None
        for at in range(end - 1, floor - 1, -1):
            state = self.moves[state + self.classes[data[at]]]
            if state == self.dead:
                break
            if state >= self.first_match and name in self.matched[state]:
                found = at
        return found


def _parse(pattern: str):
    """Syntax tree: a set of bytes, or ``(kind, parts)`` with kind "then", "or" or a pair of repeats."""
    parts = _PARTS.findall(pattern)[::-1]

    def choice(fold: bool):
        options = [sequence(fold)]
        while parts and parts[-1] == "|":
            parts.pop()
            options.append(sequence(fold))
        return "or", options

    def sequence(fold: bool):
        items = []
        while parts and parts[-1] not in ("|", ")"):
            part = parts.pop()
            if part in ("(", "(?i:"):
                item = choice(fold or part == "(?i:")
                parts.pop()
            else:
                one = re.compile(part.encode(), re.S | (re.I if fold else 0))
                item = frozenset(b for b in range(256) if one.fullmatch(bytes([b])))
            if parts and parts[-1] in _REPEATS:
                item = _REPEATS[parts.pop()], [item]
            elif parts and parts[-1][0] == "{" and len(parts[-1]) > 1:
                item = (int(parts[-1][1:-1]),) * 2, [item]
                parts.pop()
            items.append(item)
        return "then", items

    return choice(False)


class _Builder:
    """A nondeterministic automaton: byte sets between states, and moves that read nothing."""

    def __init__(self, backwards: bool) -> None:
        self.backwards = backwards
        self.reads: list[list[tuple[frozenset[int], int]]] = []
        self.free: list[list[int]] = []

    def state(self) -> int:
        self.reads.append([])
        self.free.append([])
        return len(self.reads) - 1

    def add(self, node, at: int) -> int:
        """Append a syntax tree behind state ``at``; returns the state behind it."""
        if isinstance(node, frozenset):
            after = self.state()
            self.reads[at].append((node, after))
            return after
        kind, parts = node
        if kind == "then":
            for part in reversed(parts) if self.backwards else parts:
                at = self.add(part, at)
            return at
        if kind == "or":
            after = self.state()
            for part in parts:
                self.free[self.add(part, at)].append(after)
            return after
        least, most = kind
        for _ in range(least):
            at = self.add(parts[0], at)
        after = self.state()
        self.free[at].append(after)
        if most is None:
            self.free[self.add(parts[0], after)].append(after)
        for _ in range((most or least) - least):
            at = self.add(parts[0], at)
            self.free[at].append(after)
        return after


def compile_rules(rules: dict[str, str], backwards: bool = False) -> Automaton:
    """The minimal automaton that finds where any of the named expressions ends.

    With ``backwards`` it reads from the end of a match towards its start, and
    only matches that end where reading begins count.
    """
    nfa = _Builder(backwards)
    root = nfa.state()
    ends = {}
    for name, pattern in rules.items():
        begin = nfa.state()
        nfa.free[root].append(begin)
        ends[nfa.add(_parse(pattern), begin)] = name

    # Bytes that occur in the same sets behave alike.
    sets = {s for reads in nfa.reads for s, _ in reads}
    signs = [tuple(b in s for s in sets) for b in range(256)]
    number = {sign: k for k, sign in enumerate(dict.fromkeys(signs))}
    classes = bytes(number[sign] for sign in signs)
    sample = [classes.index(k) for k in range(len(number))]

    def closed(states: set[int]) -> frozenset[int]:
        todo = list(states)
        while todo:
            for after in nfa.free[todo.pop()]:
                if after not in states:
                    states.add(after)
                    todo.append(after)
        return frozenset(states)

    # Subset construction; forwards the root stays in every subset, as a match may begin anywhere.
    always = () if backwards else (root,)
    by_class = [[[a for s, a in reads if b in s] for b in sample] for reads in nfa.reads]
    first = closed({root})
    index, todo, table = {first: 0}, [first], []
    for subset in todo:
        row = []
        for k in range(len(sample)):
            after = closed({*always, *(a for s in subset for a in by_class[s][k])})
            if after not in index:
                index[after] = len(index)
                todo.append(after)
            row.append(index[after])
        table.append(row)
    names = [frozenset(ends[s] for s in subset if s in ends) for subset in todo]

    # Minimisation: states stay together while their successors do.
    moves = np.array(table)
    kinds = {n: k for k, n in enumerate(dict.fromkeys(names))}
    group = np.array([kinds[n] for n in names])
    while True:
        _, refined = np.unique(np.c_[group, group[moves]], axis=0, return_inverse=True)
        if refined.max() == group.max():
            break
        group = refined.ravel()

    # Number the groups so that matching ones come last.
    _, member = np.unique(group, return_index=True)
    order = sorted(range(len(member)), key=lambda g: bool(names[member[g]]))
    place = np.argsort(order)
    width = len(sample)
    small = place[group[moves[member[order]]]] * width
    matching = {k * width: names[member[g]] for k, g in enumerate(order) if names[member[g]]}
    dead = int(place[group[index[frozenset()]]]) * width if frozenset() in index else -1
    return Automaton(classes, small.ravel().tolist(), int(place[group[0]]) * width, min(matching), matching, dead)
