"""Search for credentials in texts with one combined automaton.

The patterns of all rules are compiled together: a nondeterministic automaton from the
parsed pattern, a deterministic one by subset construction, minimised, and written as
one transition array. A text is read once, byte by byte, whatever the number of rules.
Where the automaton reports the end of a match, the rule's reversed automaton finds its
start and its forward one the longest end, which takes in what the rule names as following.
Matches of a rule don't overlap: the search for it goes on behind the last one.

The first match to end is taken. That is the leftmost match for rules in which no match
can start inside another one and end before it, as holds for all rules here.

Spans count in characters (code points), ends exclusive. A null text counts as empty.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from operator import length_hint
from re import _constants as C  # the standard library's own names for the parts of a parsed pattern
from re import _parser
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardpulse.llm.common import read_table


class SecretRule(NamedTuple):
    """A kind of secret: matches of ``pattern`` whose ``group`` has ``least`` bytes or more, with the text behind them
    that matches ``rest``."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0
    rest: str = ""

    @property
    def whole(self) -> str:
        return f"{self.pattern}({self.rest})?" if self.rest else self.pattern


#: Lengths are checked after the match, as a short match still uses up its characters. Runs of
#: hexadecimal digits are everywhere, so there the pattern itself asks for the length.
BASE_RULES = (
    SecretRule("assign", r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]"""
                         r"""|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?"""
                         r"""([A-Za-z0-9+/_.=-]+)""", 2, 8),
    SecretRule("access", r"AKIA[A-Z0-9]+", 0, 16),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)
#: A private key goes on to its END line, whatever quotes, indents or header lines are in between, but not past
#: another line of five dashes. If the END line is missing, the key is what follows in long base64 lines, the last of
#: which may be short.
_BREAK = r"""([\x00-\x20"'>,]|\\[nrt])+"""
_HEADERS = rf"({_BREAK}(Proc-Type|DEK-Info):[\x20-\x5b\x5d-~]*)*"
KEY_BODY = (r"(-{0,4}[\x00-,.-\xff])*-----END [A-Z ]*PRIVATE KEY-----"
            rf"|{_HEADERS}({_BREAK}[A-Za-z0-9+/]{{32,}}=*)+((\r?\n|\\n)[\x20>]*[A-Za-z0-9+/]+=*)?")
MORE_RULES = (
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]+", 0, 40),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]+", 0, 15),
    SecretRule("pem", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", rest=KEY_BODY),
)
RULES = BASE_RULES + MORE_RULES


class _Graph:
    """A nondeterministic automaton: ``free`` and ``moves`` (a set of bytes and a target) of each state."""

    def __init__(self) -> None:
        self.free: list[list[int]] = []
        self.moves: list[list[tuple[frozenset[int], int]]] = []

    def state(self) -> int:
        self.free.append([])
        self.moves.append([])
        return len(self.free) - 1

    def add(self, parsed: Iterable, start: int, backwards: bool) -> int:
        """Append the items of a parsed pattern after ``start``; returns the state behind them."""
        for op, arg in list(parsed)[::-1 if backwards else 1]:
            if op is C.SUBPATTERN:
                start = self.add(arg[3], start, backwards)
            elif op is C.BRANCH:
                end = self.state()
                for branch in arg[1]:
                    self.free[self.add(branch, start, backwards)].append(end)
                start = end
            elif op is C.MAX_REPEAT:
                low, high, body = arg
                for _ in range(low):
                    start = self.add(body, start, backwards)
                if high is C.MAXREPEAT:
                    loop = self.state()
                    self.free[start].append(loop)
                    self.free[self.add(body, loop, backwards)].append(loop)
                    start = loop
                else:
                    end = self.state()
                    for _ in range(high - low):
                        self.free[start].append(end)
                        start = self.add(body, start, backwards)
                    self.free[start].append(end)
                    start = end
            else:
                end = self.state()
                self.moves[start].append((_bytes(op, arg), end))
                start = end
        return start

    def reach(self, states: Iterable[int]) -> frozenset[int]:
        seen, todo = set(), list(states)
        while todo:
            s = todo.pop()
            if s not in seen:
                seen.add(s)
                todo += self.free[s]
        return frozenset(seen)


def _bytes(op, arg) -> frozenset[int]:
    if op is C.LITERAL:
        return frozenset([arg])
    if op is C.IN:
        return frozenset().union(*[range(a[0], a[1] + 1) if o is C.RANGE else [a] for o, a in arg])
    raise ValueError(f"secret rules are made of characters, classes, groups, alternatives and repeats, not {op}")


class Automaton(NamedTuple):
    """``step[state * 256 + byte]`` is the next state times 256; state 0 starts. Bit r of ``ends[state]``: rule r
    ends. ``dead``: the state without a way out, times 256, if there is one."""

    step: list[int]
    ends: list[int]
    dead: int


def compile_rules(patterns: Sequence[str], anywhere: bool, backwards: bool = False) -> Automaton:
    """The minimal deterministic automaton of all ``patterns``; ``anywhere``: matches may start at every byte."""
    graph = _Graph()
    first, last = [], {}
    for r, pattern in enumerate(patterns):
        first.append(graph.state())
        last[graph.add(_parser.parse(pattern), first[-1], backwards)] = r
    root = graph.reach(first)
    numbers, rows, ends = {root: 0}, [], []
    for states in (todo := [root]):
        row: list[set[int]] = [set(first) if anywhere else set() for _ in range(256)]
        for s in states:
            for chars, to in graph.moves[s]:
                for b in chars:
                    row[b].add(to)
        known: dict[frozenset[int], int] = {}
        line = []
        for targets in map(frozenset, row):
            if targets not in known:
                closed = graph.reach(targets)
                if closed not in numbers:
                    numbers[closed] = len(numbers)
                    todo.append(closed)
                known[targets] = numbers[closed]
            line.append(known[targets])
        rows.append(line)
        ends.append(sum(1 << r for s, r in last.items() if s in states))
    return _minimal(np.array(rows), np.array(ends))


def _minimal(rows: np.ndarray, ends: np.ndarray) -> Automaton:
    """Merge states that no continuation tells apart, splitting classes until they are stable."""
    group = np.unique(ends, return_inverse=True)[1]
    while True:
        finer = np.unique(np.column_stack([group, group[rows]]), axis=0, return_inverse=True)[1].ravel()
        if finer.max() == group.max():
            break
        group = finer
    order = list(dict.fromkeys(group.tolist()))  # the start state's class comes first
    number = {g: k for k, g in enumerate(order)}
    one = [int(np.argmax(group == g)) for g in order]
    stuck = [k for k, s in enumerate(one) if not ends[s] and (group[rows[s]] == group[s]).all()]
    return Automaton([number[g] * 256 for s in one for g in group[rows[s]].tolist()], [int(ends[s]) for s in one],
                     stuck[0] * 256 if stuck else -1)


class Scanner:
    """All rules compiled; ``find`` gives the matches of one text."""

    def __init__(self, rules: Sequence[SecretRule]) -> None:
        self.rules = rules
        self.all = compile_rules([r.pattern for r in rules], anywhere=True)
        self.forward = [compile_rules([r.whole], anywhere=False) for r in rules]
        self.backward = [compile_rules([r.pattern], anywhere=False, backwards=True) for r in rules]
        self.single = [compile_rules([r.pattern], anywhere=True) for r in rules]
        self.exact = [re.compile(r.whole.encode()) for r in rules]

    @staticmethod
    def _farthest(automaton: Automaton, data: Iterable[int]) -> int:
        """Bytes in the longest match at the beginning of ``data``; 0 if there is none."""
        state = best = 0
        for n, b in enumerate(data, 1):
            state = automaton.step[state + b]
            if automaton.ends[state >> 8]:
                best = n
            elif state == automaton.dead:
                break
        return best

    def _next_end(self, r: int, data: bytes, start: int) -> int:
        """Where the first match of rule ``r`` that lies wholly behind ``start`` ends; past the text if there is none."""
        step, ends, _ = self.single[r]
        state = 0
        for at, b in enumerate(memoryview(data)[start:], start + 1):
            state = step[state + b]
            if ends[state >> 8]:
                return at
        return len(data) + 1

    def find(self, text: str | None) -> list[tuple[str, int, int]]:
        """(kind, start, end) by start, then in the order of the rules."""
        data = (text or "").encode("utf-8", "surrogatepass")
        step, ends, _ = self.all
        behind = [0] * len(self.rules)
        wait = [0] * len(self.rules)  # no match that starts behind the last one ends before this place
        found = []
        state = 0
        rest = iter(data)
        for b in rest:
            state = step[state + b]
            if ends[state >> 8]:
                at = len(data) - length_hint(rest)
                for r in range(len(self.rules)):
                    if ends[state >> 8] >> r & 1 and at > behind[r] and at >= wait[r]:
                        back = self._farthest(self.backward[r], reversed(memoryview(data)[behind[r]:at]))
                        if back:
                            start = at - back
                            behind[r] = start + self._farthest(self.forward[r], memoryview(data)[start:])
                            found.append((start, r, behind[r]))
                        else:  # it began within the last match, as further ends will; look once for where the next one is due
                            wait[r] = self._next_end(r, data, behind[r])
        spans = []
        for start, r, end in sorted(found):
            rule = self.rules[r]
            if not rule.least or len(self.exact[r].fullmatch(data, start, end)[rule.group]) >= rule.least:
                spans.append((rule.kind, len(data[:start].decode("utf-8", "surrogatepass")),
                              len(data[:end].decode("utf-8", "surrogatepass"))))
        return spans


@lru_cache(maxsize=4)
def scanner(rules: tuple[SecretRule, ...]) -> Scanner:
    """The compiled rules, once for each process."""
    return Scanner(rules)


def find_secrets(docs: DataFrame, text_col: str = "text", rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """``docs`` with ``secrets``: an array of (kind, start, end) for each whole text."""
    span = T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()),
                         T.StructField("end", T.IntegerType())])

    @F.pandas_udf(T.ArrayType(span))
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([[dict(zip(("kind", "start", "end"), s)) for s in scanner(rules).find(t)] for t in texts],
                            dtype=object)

    return docs.withColumn("secrets", scan(text_col))


def redact(text: str | None, rules: tuple[SecretRule, ...] = RULES) -> str | None:
    """``text`` with each secret replaced by its kind in angle brackets; overlapping ones become one."""
    if not text:
        return text
    parts, at = [], 0
    for kind, start, end in scanner(rules).find(text):
        if start >= at:
            parts += [text[at:start], f"<{kind}>"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def redact_secrets(docs: DataFrame, text_col: str = "text", length_col: str = "n_chars",
                   rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """``docs`` in the same columns with secrets replaced in the text, and its length brought up to date."""
    @F.pandas_udf(T.StringType())
    def clean(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([redact(t, rules) for t in texts], dtype=object)

    out = docs.withColumn(text_col, clean(text_col))
    if length_col in docs.columns:
        out = out.withColumn(length_col, F.length(text_col).cast(docs.schema[length_col].dataType))
    return out


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    found = find_secrets(read_table(spark, tables_dir, "documents").select("doc_id", "text")).drop("text")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds: str):
        return F.filter("secrets", lambda s: s["kind"].isin(*kinds))

    base = [r.kind for r in BASE_RULES]
    return found.select("doc_id", *[F.size(of(k)).cast("long").alias(f"n_{k}") for k in base],
                        F.sha2(listed(of(*base)), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
