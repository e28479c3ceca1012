"""Finding credentials in text: fixed patterns, and formats inferred from what the patterns label.

Credentials matched by the patterns label the formats in use. From a sample of
them a prefix tree is built over character classes for each length, and states
whose outgoing frequencies agree within a Hoeffding bound are merged. That leaves
a small probabilistic automaton for each length. Every token of the corpus that
could be a credential is then scored by its likelihood under its length's
automaton against ordinary words.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
KINDS = ("assign", "access", "hex", "format")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
LETTER = re.compile(r"[A-Za-z]")
#: Character classes of the automata, with their sizes.
CLASSES = {"0123456789": "9", "abcdef": "a", "ghijklmnopqrstuvwxyz": "g", "ABCDEF": "A", "GHIJKLMNOPQRSTUVWXYZ": "G", "+/_.=-": "."}
CLASS_OF = str.maketrans({c: name for chars, name in CLASSES.items() for c in chars})
#: Rough share of each class in the long words, names and paths of ordinary text.
ORDINARY = {"9": 0.04, "a": 0.28, "g": 0.6, "A": 0.01, "G": 0.02, ".": 0.05}


def known_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of the pattern matches, leftmost and non-overlapping per kind, in order."""
    found = []
    low = text.lower()
    if any(k in low for k in KEYWORDS):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def credentials(text: str) -> list[str]:
    """The credential strings that the patterns find."""
    out = []
    for start, kind, end in known_spans(text):
        match = text[start:end]
        out.append(ASSIGN.match(match)[2] if kind == 0 else match)
    return out


#: An automaton's states: the visits of each, and its symbols with their counts and next states.
States = dict[int, tuple[int, dict[str, tuple[int, int]]]]


@dataclass
class FormatModel:
    """For each length of credential, its share of the samples and its automaton; and the lowest score to report.

    The default reports a token if it fits the format a million times better than
    ordinary text, about what it takes when few tokens are credentials.
    """

    formats: dict[int, tuple[float, States]]
    threshold: float = 20.0

    def score(self, token: str) -> float:
        """Log2 of how much likelier the format makes the token, its length included, than ordinary text does.

        Minus infinity if no sample is as long. A symbol that a state hasn't
        seen counts as half a sighting and leads where most others go.
        """
        if len(token) not in self.formats:
            return -math.inf
        share, states = self.formats[len(token)]
        state, total = 0, math.log2(share)
        for c in token.translate(CLASS_OF):
            visits, steps = states[state]
            count, state = steps.get(c) or (0.5, max(steps.values())[1])
            total += math.log2(count / (visits + 0.5) / ORDINARY[c])
        return total


def infer_format(samples: list[str]) -> FormatModel | None:
    """Learn an automaton for each length of sample; None without samples."""
    by_length: dict[int, list[str]] = {}
    for sample in filter(None, samples):
        by_length.setdefault(len(sample), []).append(sample)
    total = sum(map(len, by_length.values()))
    return FormatModel({n: (len(own) / total, merged_tree(own)) for n, own in by_length.items()}) if total else None


def merged_tree(samples: list[str], confidence: float = 0.05) -> States:
    """Merge the prefix tree of samples of one length into an automaton that starts at state 0.

    The tree is gone through by depth, the most visited states first. Each is
    merged into the first kept one of its depth that it is compatible with, or
    else kept. Merging sums counts and folds subtrees.
    """
    counts: list[dict[str, int]] = [{}]
    child: list[dict[str, int]] = [{}]
    for sample in samples:
        at = 0
        for c in sample.translate(CLASS_OF):
            counts[at][c] = counts[at].get(c, 0) + 1
            if c not in child[at]:
                child[at][c] = len(counts)
                counts.append({})
                child.append({})
            at = child[at][c]
    bound = math.sqrt(0.5 * math.log(2 / confidence))

    def compatible(a: int, b: int) -> bool:
        todo = [(a, b)]
        while todo:
            a, b = todo.pop()
            na, nb = sum(counts[a].values()), sum(counts[b].values())
            if na and nb:
                allowed = bound * (1 / math.sqrt(na) + 1 / math.sqrt(nb))
                if any(abs(counts[a].get(c, 0) / na - counts[b].get(c, 0) / nb) > allowed for c in {*counts[a], *counts[b]}):
                    return False
            todo += [(child[a][c], child[b][c]) for c in child[a].keys() & child[b].keys()]
        return True

    def fold(a: int, b: int) -> None:
        todo = [(a, b)]
        while todo:
            a, b = todo.pop()
            for c, n in counts[b].items():
                counts[a][c] = counts[a].get(c, 0) + n
            for c, below in child[b].items():
                if c in child[a]:
                    todo.append((child[a][c], below))
                else:
                    child[a][c] = below

    states, layer = {}, [0]
    while layer:
        below: list[int] = []
        steps = [(parent, c, state) for parent in layer for c, state in sorted(child[parent].items())]
        for parent, c, state in sorted(steps, key=lambda s: -sum(counts[s[2]].values())):
            into = next((k for k in below if compatible(k, state)), None)
            if into is None:
                below.append(state)
            else:
                child[parent][c] = into
                fold(into, state)
        for k in layer:
            states[k] = sum(counts[k].values()), {c: (n, child[k][c]) for c, n in counts[k].items()}
        layer = below
    return states


def learn_format(docs: DataFrame, text_col: str = "text", sample_docs: int = 50_000, sample_credentials: int = 400) -> FormatModel | None:
    """Infer the credential format from labelled credentials of ``docs``.

    About ``sample_docs`` documents, picked by hashed text, are searched for
    labels, and at most ``sample_credentials`` distinct ones are learned from.
    """
    share = min(1.0, sample_docs / max(1, docs.count()))
    drawn = docs.select(F.col(text_col).alias("text")).where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < F.lit(int(share * (1 << 30))))

    def labels(batches):
        for batch in batches:
            yield pd.DataFrame({"credential": [c for t in batch["text"] if t for c in credentials(t) if len(c) >= 16]}, dtype=object)

    found = drawn.mapInPandas(labels, "credential string").distinct().orderBy(F.xxhash64("credential"), "credential")
    return infer_format([r[0] for r in found.limit(sample_credentials).collect()])


def find_secrets(text: str | None, model: FormatModel | None) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of all spans: pattern matches and tokens that fit the format outside them."""
    text = text or ""
    spans = known_spans(text)
    if model:
        taken = list(spans)
        for m in CANDIDATE.finditer(text):
            token = m[0]
            if LETTER.search(token) and not any(s < m.end() and m.start() < e for s, _, e in taken):
                if model.score(token) >= model.threshold:
                    spans.append((m.start(), 3, m.end()))
    return sorted(spans)


def secrets_column(text, model: FormatModel | None):
    """Column expression: array of (kind, start, end) spans, in code points with the end exclusive.

    Kinds are ``assign``, ``access`` and ``hex`` for the patterns and ``format``
    for tokens found by likelihood alone. Null and empty texts have none.
    """

    @F.pandas_udf("array<struct<kind:string,start:int,end:int>>")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"kind": KINDS[k], "start": s, "end": e} for s, k, e in find_secrets(t, model)] for t in texts], dtype=object)

    return of(text)


def redacted_column(text, model: FormatModel | None, mark: str = "[secret]"):
    """Column expression: ``text`` with every secret replaced by ``mark``; null stays null."""

    @F.pandas_udf("string")
    def of(texts: pd.Series) -> pd.Series:
        out = []
        for text in texts:
            if text:
                done, parts = 0, []
                for start, _, end in find_secrets(text, model):
                    if start >= done:
                        parts += [text[done:start], mark]
                    done = max(done, end)
                text = "".join(parts) + text[done:]
            out.append(text)
        return pd.Series(out, dtype=object)

    return of(text)
