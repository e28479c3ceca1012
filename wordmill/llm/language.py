"""Language identification of texts that may mix languages.

Learned from labelled texts: letter-trigram frequencies per language, and the
scripts each language is written in. Of a text, each word's script narrows the
candidate languages, its trigrams give every candidate a score, and a Viterbi
pass with a penalty for switching labels the words, so that a short word with an
accidental score doesn't break a span.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Trigram hash buckets.
BUCKETS = 1 << 15
#: Log-probability a path pays for changing language between two words.
SWITCH = 12.0
#: Characters handled at once.
CHUNK = 1_500_000
#: First code points of script ranges; letters outside all of them count as "other".
SCRIPTS = {
    "latin": [(0x41, 0x24F), (0x1E00, 0x1EFF)],
    "greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "cyrillic": [(0x400, 0x52F)],
    "armenian": [(0x530, 0x58F)],
    "hebrew": [(0x590, 0x5FF)],
    "arabic": [(0x600, 0x6FF), (0x750, 0x77F)],
    "devanagari": [(0x900, 0x97F)],
    "bengali": [(0x980, 0x9FF)],
    "tamil": [(0xB80, 0xBFF)],
    "thai": [(0xE00, 0xE7F)],
    "georgian": [(0x10A0, 0x10FF)],
    "hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
    "kana": [(0x3040, 0x30FF)],
    "han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0x20000, 0x2FA1F)],
}


@dataclass
class LanguageModel:
    """Languages in order, log-probabilities by trigram bucket, and which scripts each language uses."""

    langs: list[str]
    trigrams: np.ndarray
    scripts: np.ndarray


@cache
def letters() -> np.ndarray:
    """By code point: 0 for no letter, otherwise the script's number plus 1."""
    table = np.zeros(0x110000, np.uint8)
    table[[i for i in range(len(table)) if chr(i).isalpha()]] = len(SCRIPTS) + 1
    for number, ranges in enumerate(SCRIPTS.values(), 1):
        for first, last in ranges:
            part = table[first : last + 1]
            part[part > 0] = number
    return table


def lowered(text: str) -> str:
    low = text.lower()
    return low if len(low) == len(text) else "".join(c.lower()[0] for c in text)


def trigram_buckets(texts: list[str]):
    """Of texts joined by line feeds: each letter's position, trigram bucket and script."""
    codes = np.frombuffer(lowered("\n".join(["", *texts, ""])).encode("utf-32-le", "surrogatepass"), np.uint32)
    script = letters()[codes]
    shown = np.where(script > 0, codes, 0).astype(np.uint32)
    at = np.flatnonzero(script)
    mixed = shown[at - 1] * np.uint32(2654435761) + shown[at] * np.uint32(40503) * np.uint32(65599) + shown[at + 1] * np.uint32(2246822519)
    mixed ^= mixed >> np.uint32(15)
    return at, (mixed * np.uint32(2654435769)) >> np.uint32(17), script[at]


def learn(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id", sample_per_lang: int = 2000) -> LanguageModel:
    """Fit the model on labelled texts; rows without text or label teach nothing.

    At most about ``sample_per_lang`` texts of each language, picked by hashed
    id, are read, which is plenty for trigram frequencies.
    """
    labelled = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    sizes = {r[0]: r[1] for r in labelled.groupBy(lang_col).count().collect()}  # one row per language
    langs = sorted(sizes)
    if not langs:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), np.zeros((len(SCRIPTS) + 2, 0), bool))
    share = F.create_map(*[F.lit(x) for lang in langs for x in (lang, min(1.0, sample_per_lang / sizes[lang]))])
    drawn = labelled.where(F.pmod(F.xxhash64(id_col), F.lit(1 << 30)) < share[F.col(lang_col)] * (1 << 30))

    def count(batches):
        found: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                _, buckets, script = trigram_buckets(list(texts))
                both = np.concatenate([buckets, BUCKETS + script.astype(np.int64)])
                found[lang] = found.get(lang, 0) + np.bincount(both, minlength=BUCKETS + len(SCRIPTS) + 2)
        for lang, counts in found.items():
            at = np.flatnonzero(counts)
            yield pd.DataFrame({"lang": lang, "feature": at, "n": counts[at]})

    rows = drawn.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).mapInPandas(count, "lang string, feature int, n long")
    totals = rows.groupBy("lang", "feature").agg(F.sum("n").alias("n")).toPandas()  # a bounded table per language
    counts = np.zeros((BUCKETS + len(SCRIPTS) + 2, len(langs)))
    counts[totals["feature"], totals["lang"].map({lang: i for i, lang in enumerate(langs)})] = totals["n"]
    smooth = counts[:BUCKETS] + 0.1
    used = counts[BUCKETS:]
    return LanguageModel(langs, np.log(smooth / smooth.sum(axis=0)).astype(np.float32), used > 0.02 * used.sum(axis=0))


def viterbi(scores: np.ndarray, first: np.ndarray, size: np.ndarray, penalty: float) -> np.ndarray:
    """Best language of each word, for many texts side by side; text i has words first[i] .. first[i] + size[i] - 1."""
    order = np.argsort(-size, kind="stable")
    first, size = first[order], size[order]
    longest = int(size[0]) if len(size) else 0
    active = np.searchsorted(-size, -np.arange(longest), side="left")  # texts with more than t words
    came = np.zeros(len(scores), np.int16)
    moved = np.zeros(scores.shape, bool)
    path = np.zeros(len(scores), np.int16)
    best = np.zeros((len(size), scores.shape[1]), np.float32)
    for t in range(longest):
        n = active[t]
        at, now = first[:n] + t, best[:n]
        top = now.argmax(axis=1)
        changed = (now[np.arange(n), top] - penalty)[:, None]
        came[at] = top
        moved[at] = changed > now
        np.maximum(now, changed, out=now)
        now += scores[at]
    last = best.argmax(axis=1)
    for t in range(longest - 1, -1, -1):
        n = active[t]
        at, now = first[:n] + t, last[:n]
        path[at] = now
        last[:n] = np.where(moved[at, now], came[at], now)
    return path


def label_chunk(texts: list[str], model: LanguageModel, penalty: float):
    """(language, share of letters, spans) for each text."""
    at, buckets, script = trigram_buckets(texts)
    sizes = np.array([len(t) for t in texts])
    starts = np.concatenate([[0], np.cumsum(sizes + 1)[:-1]]) + 1
    if not len(at) or not model.langs:
        return [("und", 0.0, []) for _ in texts]
    head = np.flatnonzero(np.diff(at, prepend=-2) > 1)  # each word's first letter
    length = np.diff(head, append=len(at))
    scores = np.add.reduceat(model.trigrams[buckets], head, axis=0)
    allowed = model.scripts[script[head]]
    scores[~allowed & allowed.any(axis=1)[:, None]] -= 1e4
    begin = at[head]
    bounds = np.searchsorted(begin, np.append(starts, starts[-1] + sizes[-1] + 1))
    path = viterbi(scores, bounds[:-1], np.diff(bounds), penalty)
    out = []
    for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
        if a == b:
            out.append(("und", 0.0, []))
            continue
        weight = np.bincount(path[a:b], weights=length[a:b], minlength=len(model.langs))
        cut = np.flatnonzero(np.diff(path[a:b])) + a + 1
        first, last = np.append(a, cut), np.append(cut, b) - 1
        ends = begin[last] + length[last] - starts[i]
        spans = [(int(s), int(e), model.langs[path[w]]) for s, e, w in zip(begin[first] - starts[i], ends, first, strict=True)]
        top = int(weight.argmax())
        out.append((model.langs[top], float(weight[top] / weight.sum()), spans))
    return out


def label_texts(texts: list[str | None], model: LanguageModel, penalty: float = SWITCH):
    chunk, held = [], 0
    for text in texts:
        chunk.append(text or "")
        held += len(chunk[-1])
        if held >= CHUNK:
            yield from label_chunk(chunk, model, penalty)
            chunk, held = [], 0
    if chunk:
        yield from label_chunk(chunk, model, penalty)


def language_column(text, model: LanguageModel, penalty: float = SWITCH):
    """Column expression: struct of ``lang``, ``score`` and ``spans`` of a text.

    ``lang`` is the language of most letters and ``score`` its share of them;
    ``spans`` are (start, end, lang) in characters, end exclusive. Null texts and
    texts without a letter are ``und`` with score 0 and no span; so is every
    text if nothing was learned.
    """

    @F.pandas_udf("lang string, score double, spans array<struct<start:int,end:int,lang:string>>")
    def of(texts: pd.Series) -> pd.DataFrame:
        found = list(label_texts(list(texts), model, penalty))
        return pd.DataFrame(
            {
                "lang": pd.Series([f[0] for f in found], dtype=object),
                "score": pd.Series([f[1] for f in found], dtype=float),
                "spans": pd.Series([[{"start": s, "end": e, "lang": k} for s, e, k in f[2]] for f in found], dtype=object),
            }
        )

    return of(text)
