"""One minimal deterministic automaton for many byte-level rules.

Rules are regular expressions over ASCII.  Their union is turned into a table by subset
construction from an unanchored start and then minimised, so one table look-up per byte
follows all rules at once.  A second, reversed automaton finds where a match began.
"""

from __future__ import annotations

import re._constants as sre
import re._parser as sre_parser
from collections import defaultdict

import numpy as np


class _Nfa:
    def __init__(self) -> None:
        self.free: list[list[int]] = []  # moves that read nothing
        self.moves: list[list[tuple[frozenset[int], int]]] = []

    def state(self) -> int:
        self.free.append([])
        self.moves.append([])
        return len(self.free) - 1

    def add(self, tree, start: int, backwards: bool) -> int:
        """Append a parsed expression behind ``start``; returns its end state."""
        for kind, arg in reversed(list(tree)) if backwards else tree:
            if kind is sre.SUBPATTERN:
                start = self.add(arg[3], start, backwards)
            elif kind is sre.BRANCH:
                end = self.state()
                for branch in arg[1]:
                    self.free[self.add(branch, start, backwards)].append(end)
                start = end
            elif kind is sre.MAX_REPEAT:
                low, high, body = arg
                for _ in range(low):
                    start = self.add(body, start, backwards)
                if high is sre.MAXREPEAT:
                    loop = self.state()
                    self.free[start].append(loop)
                    self.free[self.add(body, loop, backwards)].append(loop)
                    start = loop
                else:
                    end = self.state()
                    self.free[start].append(end)
                    for _ in range(high - low):
                        start = self.add(body, start, backwards)
                        self.free[start].append(end)
                    start = end
            else:
                end = self.state()
                self.moves[start].append((_bytes_of(kind, arg), end))
                start = end
        return start

    def closure(self, states) -> frozenset[int]:
        seen, todo = set(states), list(states)
        while todo:
            for s in self.free[todo.pop()]:
                if s not in seen:
                    seen.add(s)
                    todo.append(s)
        return frozenset(seen)


def _bytes_of(kind, arg) -> frozenset[int]:
    if kind is sre.LITERAL:
        return frozenset([arg])
    if kind is sre.IN:
        out: set[int] = set()
        for k, a in arg:
            out.update(range(a[0], a[1] + 1) if k is sre.RANGE else [a])
        return frozenset(out)
    raise ValueError(f"unsupported in a rule: {kind}")


def _either_case(b: frozenset[int]) -> frozenset[int]:
    return b | {x ^ 32 for x in b if chr(x).isascii() and chr(x).isalpha()}


class Automaton:
    """``table[state + byte]`` is the next state (states are multiples of 256).

    States from ``accepting`` on end a match; ``rules[state >> 8]`` tells of which rules.
    """

    def __init__(self, patterns: dict[str, tuple[str, bool]], unanchored: bool, backwards: bool = False) -> None:
        nfa, ends, start = _Nfa(), {}, 0
        start = nfa.state()
        for name, (pattern, any_case) in patterns.items():
            first = nfa.state()
            nfa.free[start].append(first)
            ends[nfa.add(sre_parser.parse(pattern), first, backwards)] = name
            if any_case:
                for s in range(first, len(nfa.moves)):
                    nfa.moves[s] = [(_either_case(b), t) for b, t in nfa.moves[s]]
        self._build(nfa, start, ends, unanchored)

    def _build(self, nfa: _Nfa, start: int, ends: dict[int, str], unanchored: bool) -> None:
        first = nfa.closure([start])
        index, rows, todo = {first: 0}, [], [first]
        while todo:
            state = todo.pop(0)
            reach = defaultdict(set)
            for s in state | (first if unanchored else frozenset()):
                for chars, t in nfa.moves[s]:
                    for c in chars:
                        reach[c].add(t)
            row = []
            closed: dict[frozenset[int], int] = {}
            for c in range(256):
                key = frozenset(reach.get(c, ()))
                if key not in closed:
                    target = nfa.closure(key | ({start} if unanchored else set()))
                    if target not in index:
                        index[target] = len(index)
                        todo.append(target)
                    closed[key] = index[target]
                row.append(closed[key])
            rows.append(row)
        accepts = [frozenset(ends[s] for s in state if s in ends) for state in index]
        self._minimise(np.array(rows), accepts)

    def _minimise(self, table: np.ndarray, accepts: list[frozenset[str]]) -> None:
        """Split states by what they accept, then by where their bytes lead, until stable."""
        kinds = {a: k for k, a in enumerate(sorted(set(accepts), key=lambda a: (len(a), sorted(a))))}
        group = np.array([kinds[a] for a in accepts])
        while True:
            _, split = np.unique(np.column_stack([group, group[table]]), axis=0, return_inverse=True)
            if split.max() == group.max():
                break
            group = split.ravel()
        n = group.max() + 1
        member = np.array([np.flatnonzero(group == g)[0] for g in range(n)])
        order = sorted(range(n), key=lambda g: bool(accepts[member[g]]))
        place = np.empty(n, int)
        place[order] = range(n)
        self.start = int(place[group[0]]) * 256
        self.rules = [tuple(sorted(accepts[member[g]])) for g in order]
        self.accepting = sum(not r for r in self.rules) * 256
        self.table = (place[group[table[member[order]]]] * 256).ravel().tolist()
        dead = [s for s in range(n) if not self.rules[s] and all(t == s * 256 for t in self.table[s * 256 : s * 256 + 256])]
        self.dead = dead[0] * 256 if dead else -1

    def longest(self, data: bytes, positions: range) -> int:
        """Bytes of the longest match that reads ``positions`` in order; -1 if none."""
        table, state, best = self.table, self.start, -1
        for n, at in enumerate(positions, 1):
            state = table[state + data[at]]
            if state >= self.accepting:
                best = n
            elif state == self.dead:
                break
        return best

    def first_end(self, data: bytes, start: int) -> int:
        """Where the first match from ``start`` on has its last byte; the length of the data if there is none."""
        table, accepting, state = self.table, self.accepting, self.start
        for at in range(start, len(data)):
            state = table[state + data[at]]
            if state >= accepting:
                return at
        return len(data)


class Scanner:
    """Leftmost, longest, non-overlapping matches of every rule in one pass over the bytes.

    A rule's earliest-ending match must also be its leftmost one; that holds where a match
    can't begin inside the fixed head of another match of the same rule.
    """

    def __init__(self, patterns: dict[str, tuple[str, bool]]) -> None:
        self.all = Automaton(patterns, unanchored=True)
        self.own = {k: Automaton({k: v}, unanchored=True) for k, v in patterns.items()}
        self.ahead = {k: Automaton({k: v}, unanchored=False) for k, v in patterns.items()}
        self.back = {k: Automaton({k: v}, unanchored=False, backwards=True) for k, v in patterns.items()}

    def spans(self, data: bytes) -> list[tuple[str, int, int]]:
        table, accepting, rules = self.all.table, self.all.accepting, self.all.rules
        done, next_end = dict.fromkeys(self.ahead, 0), dict.fromkeys(self.ahead, 0)
        found = []
        state = self.all.start
        for i, b in enumerate(data):
            state = table[state + b]
            if state >= accepting:
                for rule in rules[state >> 8]:
                    if i < done[rule] or i < next_end[rule]:
                        continue
                    n = self.back[rule].longest(data, range(i, done[rule] - 1, -1))
                    if n > 0:
                        start = i + 1 - n
                        done[rule] = start + self.ahead[rule].longest(data, range(start, len(data)))
                        found.append((rule, start, done[rule]))
                    else:
                        # What ends here began inside the last match, and may go on for long: look for the next that did not.
                        next_end[rule] = self.own[rule].first_end(data, done[rule])
        return found
