"""Secrets found by one minimised automaton for all rules."""

from __future__ import annotations

import hashlib
import operator
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def _bytes_of(text: str) -> frozenset[int]:
    """The bytes of a class such as `a-z0-9_`."""
    out, i = set(), 0
    while i < len(text):
        if text[i + 1 : i + 2] == "-" and i + 2 < len(text):
            out.update(range(ord(text[i]), ord(text[i + 2]) + 1))
            i += 3
        else:
            out.add(ord(text[i]))
            i += 1
    return frozenset(out)


#: One step of a rule: a class of bytes and how often it occurs (None: without end).
Step = tuple[frozenset[int], int, int | None]


def literal(text: str, any_case: bool = False) -> list[Step]:
    return [(frozenset({ord(c), ord(c.swapcase())} if any_case and c.isalpha() else {ord(c)}), 1, 1) for c in text]


def one_of(text: str, least: int = 1, most: int | None = None) -> list[Step]:
    return [(_bytes_of(text), least, most)]


@dataclass(frozen=True)
class Rule:
    """A kind of secret: alternative sequences of steps, and what its last step must hold."""

    kind: str
    alternatives: tuple[tuple[Step, ...], ...]
    #: Fewest bytes of the last step; shorter matches count as read but are no secrets.
    last_at_least: int = 1


_ASSIGNED = [
    *one_of("\"'", 0, 1),
    *one_of(" ", 0),
    *one_of(":="),
    *one_of(" ", 0),
    *one_of("\"'", 0, 1),
    *one_of("A-Za-z0-9+/_.=-"),
]
_ASSIGNED[2] = (_ASSIGNED[2][0], 1, 1)
NAMES = ("password", "passwd", "secret", "token", "api_key", "apikey")
RULES = (
    Rule("assign", tuple(tuple([*literal(n, True), *_ASSIGNED]) for n in NAMES), 8),
    Rule("access", (tuple([*literal("AKIA"), *one_of("A-Z0-9", 12)]),)),
    Rule("hex", (tuple(one_of("0-9a-f", 32)),)),
)


class Automaton:
    """A deterministic automaton of several rules, as one table of transitions.

    Rules become a nondeterministic automaton, the subset construction makes it
    deterministic, and states that no continuation tells apart are merged.
    `table[state, byte]` is the next state and `accepts[state]` the set of rules
    (as bits) that a text read so far ends with.  State 0 is the start.  With
    `search` a match may start anywhere, and the first one ends the reading.
    """

    def __init__(self, rules: tuple[Rule, ...], search: bool, backwards: bool = False):
        moves: list[list[tuple[frozenset[int], int]]] = []
        empty: list[list[int]] = []
        final: dict[int, int] = {}

        def state() -> int:
            moves.append([])
            empty.append([])
            return len(moves) - 1

        start = state()
        for bit, rule in enumerate(rules):
            for steps in rule.alternatives:
                at = state()
                empty[start].append(at)
                for chars, least, most in reversed(steps) if backwards else steps:
                    for _ in range(least):
                        moves[at].append((chars, to := state()))
                        at = to
                    if most is None:
                        moves[at].append((chars, at))
                        empty[at].append(to := state())
                        at = to
                    for _ in range((most or least) - least):
                        moves[at].append((chars, to := state()))
                        empty[at].append(to)
                        at = to
                final[at] = 1 << bit

        def closed(states: set[int]) -> frozenset[int]:
            todo, out = list(states), set(states)
            while todo:
                for to in empty[todo.pop()]:
                    if to not in out:
                        out.add(to)
                        todo.append(to)
            return frozenset(out)

        # Bytes that every rule treats alike share a column.
        classes = {chars for steps in moves for chars, _ in steps}
        alike: dict[tuple[bool, ...], int] = {}
        column = np.array([alike.setdefault(tuple(b in c for c in classes), len(alike)) for b in range(256)])
        samples = [int(np.flatnonzero(column == k)[0]) for k in range(len(alike))]

        first = closed({start})
        known, order, table = {first: 0}, [first], []
        for at, subset in enumerate(order):
            if search and any(s in final for s in subset):
                table.append([at] * len(samples))  # a search ends with its first match
                continue
            row = []
            for byte in samples:
                to = {t for s in subset for chars, t in moves[s] if byte in chars}
                target = closed(to | {start} if search else to)
                if target not in known:
                    known[target] = len(order)
                    order.append(target)
                row.append(known[target])
            table.append(row)
        narrow = np.array(table)
        accepts = np.array([sum({final[s] for s in subset if s in final}) for subset in order])

        # Split classes of states until all states of a class go to the same classes.
        group = np.unique(accepts, return_inverse=True)[1]
        while True:
            keys = np.column_stack([group, group[narrow]])
            finer = np.unique(keys, axis=0, return_inverse=True)[1].reshape(-1)
            if finer.max() == group.max():
                break
            group = finer
        _, member = np.unique(group, return_index=True)
        rank = np.argsort(np.argsort(np.where(np.arange(len(member)) == group[0], -1, np.arange(len(member)))))
        merged = np.empty((len(member), len(samples)), int)
        merged[rank] = rank[group[narrow[member]]]
        self.accepts = np.empty(len(member), int)
        self.accepts[rank] = accepts[member]
        self.table = merged[:, column]
        #: Without a live continuation a state leads only to itself and accepts nothing.
        self.dead = (self.table == np.arange(len(member))[:, None]).all(axis=1) & (self.accepts == 0)


class Scanner:
    """Finds the leftmost, longest, non-overlapping matches of each rule in bytes."""

    def __init__(self, rules: tuple[Rule, ...]):
        self.rules = rules
        whole = Automaton(rules, search=True)
        # Rows hold the next rows themselves, so one pass is one lookup per byte.
        # A match leads to a row that only leads to itself: the last row tells whether any rule matched.
        hit: list = []
        hit.extend([hit] * 256)
        rows: list[list] = [[] for _ in whole.table]
        for row, targets in zip(rows, whole.table.tolist()):
            row.extend(hit if whole.accepts[t] else rows[t] for t in targets)
        self.start, self.hit = rows[0], hit
        self.single = [
            tuple(self._rows(Automaton((r,), search, backwards)) for search, backwards in ((1, 0), (0, 1), (0, 0)))
            for r in rules
        ]

    @staticmethod
    def _rows(automaton: Automaton) -> tuple[list, list, list]:
        return automaton.table.tolist(), automaton.accepts.tolist(), automaton.dead.tolist()

    def any(self, data: bytes) -> bool:
        """One pass over the bytes for all rules."""
        return reduce(operator.getitem, data, self.start) is self.hit

    def _longest(self, automaton: tuple[list, list, list], data, indexes: range) -> int | None:
        """The last index of `indexes` after which the automaton accepts."""
        table, accepts, dead = automaton
        state, last = 0, None
        for i in indexes:
            state = table[state][data[i]]
            if accepts[state]:
                last = i
            elif dead[state]:
                break
        return last

    def _matches(self, k: int, data: bytes) -> Iterator[tuple[int, int]]:
        (table, accepts, _), backwards, anchored = self.single[k]
        at, size = 0, len(data)
        while at < size:
            state, i = 0, at
            while i < size:
                state = table[state][data[i]]
                if accepts[state]:
                    break
                i += 1
            else:
                return
            # The earliest start of what ends here, then its furthest end.
            start = self._longest(backwards, data, range(i, at - 1, -1))
            end = self._longest(anchored, data, range(start, size)) + 1
            yield start, end
            at = end

    def spans(self, data: bytes) -> list[tuple[int, int, int]]:
        """(start, rule, end) of every secret, in order."""
        found = []
        for k, rule in enumerate(self.rules):
            last = {steps[-1][0] for steps in rule.alternatives}
            for start, end in self._matches(k, data):
                tail = end
                while rule.last_at_least > 1 and tail > start and any(data[tail - 1] in c for c in last):
                    tail -= 1
                if rule.last_at_least > 1:
                    # The value may hold ':' or '=' of its own only after the first of them.
                    tail = max(tail, self._value_start(data, start, end))
                if rule.last_at_least == 1 or end - tail >= rule.last_at_least:
                    found.append((start, k, end))
        return sorted(found)

    @staticmethod
    def _value_start(data: bytes, start: int, end: int) -> int:
        """Where the value of an assignment begins."""
        at = min(i for i in (data.find(b":", start, end), data.find(b"=", start, end)) if i >= 0) + 1
        while data[at] == 32:
            at += 1
        return at + (data[at] in b"\"'")


@cache
def scanner(rules: tuple[Rule, ...] = RULES) -> Scanner:
    return Scanner(rules)


def _scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    scan = scanner()
    kinds = [r.kind for r in scan.rules]
    nothing = hashlib.sha256(b"").hexdigest()
    for batch in batches:
        counts, digests, spans = [], [], []
        for text in batch.column("text"):
            data = (text.as_py() or "").encode()
            if not scan.any(data):
                counts.append([0] * len(kinds))
                digests.append(nothing)
                spans.append("")
                continue
            found = scan.spans(data)
            points, at, done = [], 0, 0
            places = sorted({p for start, _, end in found for p in (start, end)})
            for place in places:
                done += len(data[at:place].decode())
                at = place
                points.append(done)
            point = dict(zip(places, points))
            line = ",".join(f"{kinds[k]}:{point[start]}:{point[end]}" for start, k, end in found)
            counts.append([sum(k == n for _, k, _ in found) for n in range(len(kinds))])
            digests.append(hashlib.sha256(line.encode()).hexdigest())
            spans.append(line)
        columns = [pa.array([c[n] for c in counts], pa.int64()) for n in range(len(kinds))]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *columns, pa.array(digests, pa.string()), pa.array(spans, pa.string())],
            ["doc_id", *(f"n_{k}" for k in kinds), "base_sha256", "spans"],
        )


def secrets(docs: DataFrame) -> DataFrame:
    """Find assigned passwords and keys, access key ids and long hexadecimal strings.

    Returns one row per row of `docs` (doc_id, text; other columns are ignored):
    doc_id, n_assign, n_access, n_hex, base_sha256 (of `spans`) and spans, the
    matches as kind:start:end in characters, end exclusive, in order of start.
    Matches of a kind are leftmost, as long as possible, and do not overlap;
    different kinds may.  A null or empty text has none.  An empty table gives
    no rows.

    All rules are read in one pass over the bytes.  Only texts in which some
    rule matches are read again, to find where each match starts and ends.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        _scanned,
        f"doc_id {id_type}, n_assign long, n_access long, n_hex long, base_sha256 string, spans string",
    )
