"""Scoring texts for toxicity with a string-kernel support vector machine.

Words are compared by the subsequences of three characters that they share, gaps allowed:
each further character that a subsequence spans weakens it. An insult with characters put in
or left out therefore still resembles the insult. Runs of single characters count as one word.

The machine learns from labelled sentences, which carry their text's label. The words that
mark toxic texts most are its landmarks. A sentence is described by how much its most similar
word resembles each landmark, and the Nyström method turns these similarities into features
of a linear machine. A logistic curve, fitted on the labelled texts, turns the margins of a
text's sentences, the highest and all together, into a probability.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordmill.session import stored

LENGTH = 3
DECAY = 0.6
#: Longer words are read through overlapping windows of this many characters.
WINDOW = 16
SENTENCE_END = r"[.!?]+\s+|\n+"
TEXTS = 1000
PAIRS = 4096
#: Weaker similarities are mere chance and count as none.
LEAST = 0.25


def kernel(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Gap-weighted count of shared subsequences of ``LENGTH``, row by row.

    Rows hold code points, filled up with zeros, which match nothing. ``b`` may be a single row.
    """
    n, width = a.shape
    inner = np.ones((width + 1, b.shape[1] + 1, n), np.float32)
    same = (a.T[:, None] == b.T[None]) & (a.T[:, None] > 0)
    total = np.zeros(n, np.float32)
    for step in range(LENGTH):
        shared = same * inner[:-1, :-1] * np.float32(DECAY**2)
        if step == LENGTH - 1:
            return shared.sum(axis=(0, 1))
        inner = np.zeros_like(inner)
        for i in range(width):
            for j in range(b.shape[1]):
                inner[i + 1, j + 1] = shared[i, j] + DECAY * (inner[i, j + 1] + inner[i + 1, j]) - DECAY**2 * inner[i, j]
    return total


def code_points(words: list[str]) -> np.ndarray:
    """Rows of ``WINDOW`` code points, the rest of each row zero."""
    return np.frombuffer("".join(w.ljust(WINDOW, "\0") for w in words).encode("utf-32-le"), np.uint32).reshape(-1, WINDOW)


def letter_sets(points: np.ndarray) -> np.ndarray:
    """The characters of each row as a set of 64 bits, each character at its code point modulo 64."""
    bits = np.where(points > 0, np.uint64(1) << (points % 64).astype(np.uint64), np.uint64(0))
    return np.bitwise_or.reduce(bits, axis=1)


def similarities(words: list[str], landmarks: list[str]) -> np.ndarray:
    """Normalised kernel of every word with every landmark.

    Words that lack more than one of a landmark's characters share too little with it and get 0,
    like all below ``LEAST``.
    """
    found = np.zeros((len(words), len(landmarks)), np.float32)
    if not words or not landmarks:
        return found
    lengths = np.array([len(w) for w in words])
    order = np.argsort(lengths, kind="stable")  # so that words compared together are about equally long
    a, b, lengths = code_points(words)[order], code_points(landmarks), lengths[order]
    missing = np.bitwise_count(letter_sets(b) & ~letter_sets(a)[:, None]) > 1
    own = np.full(len(words), np.nan, np.float32)
    for at in range(0, len(words), PAIRS):
        used = at + np.flatnonzero(~missing[at : at + PAIRS].all(axis=1))
        if len(used):
            part = a[used, : lengths[used[-1]]]
            own[used] = kernel(part, part)
    for j, landmark in enumerate(landmarks):
        mark = b[j : j + 1, : len(landmark)]
        near = np.flatnonzero(~missing[:, j])
        for at in range(0, len(near), PAIRS):
            used = near[at : at + PAIRS]
            shared = kernel(a[used, : lengths[used[-1]]], mark)
            similar = shared / np.sqrt(np.maximum(own[used] * kernel(mark, mark), 1e-12))
            found[order[used], j] = np.where(similar < LEAST, 0, similar)
    return found


def windows(word: str) -> list[str]:
    """The word behind a space, which marks its beginning, in pieces of at most ``WINDOW`` characters."""
    word = " " + word
    return [word[at : at + WINDOW] for at in range(0, max(1, len(word) - WINDOW // 2), WINDOW // 2)]


def unlike(words: list[str], limit: int, most: float = 0.85) -> list[str]:
    """The first words that resemble none taken before by more than ``most``."""
    near = similarities(words, words) > most
    taken: list[int] = []
    for i in range(len(words)):
        if len(taken) < limit and not near[i, taken].any():
            taken.append(i)
    return [words[i] for i in taken]


@dataclass
class Words:
    """Words of some texts: each distinct one, and the places where it stands."""

    distinct: list[str]
    #: For each place its word, its sentence; and for each sentence its text.
    word: np.ndarray
    sentence: np.ndarray
    text: np.ndarray


def words_of(texts) -> Words:
    """Lower-cased words without ASCII punctuation, in sentences; a null text has none."""
    sentences = pc.split_pattern_regex(pc.utf8_lower(pa.array(texts, pa.string())), SENTENCE_END)
    words = pc.split_pattern_regex(pc.list_flatten(sentences), r"[\s\x00]+")
    flat, sentence = pc.list_flatten(words).dictionary_encode(), pc.list_parent_indices(words).to_numpy()
    place, distinct = flat.indices.to_numpy(), pc.replace_substring_regex(flat.dictionary, r"[!-/:-@\[-`{-~]+", "").to_pylist()
    # Runs of single characters in one sentence, such as i d i o t, are one word.
    single = np.array([len(w) == 1 for w in distinct], bool)[place] if len(place) else np.zeros(0, bool)
    starts = np.flatnonzero(single & ~np.r_[False, single[:-1] & (sentence[1:] == sentence[:-1])])
    ends = np.flatnonzero(single & ~np.r_[single[1:] & (sentence[1:] == sentence[:-1]), False]) + 1
    long = ends - starts >= LENGTH
    joined = ["".join(distinct[w] for w in place[s:e]) for s, e in zip(starts[long], ends[long])]
    place = np.r_[place, np.arange(len(joined)) + len(distinct)]
    return Words(distinct + joined, place, np.r_[sentence, sentence[starts[long]]], pc.list_parent_indices(sentences).to_numpy())


def sentence_features(words: Words, landmarks: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Sentences that resemble a landmark, and their greatest similarity with each landmark."""
    pieces = [(i, w) for i, word in enumerate(words.distinct) if len(word) >= LENGTH for w in windows(word)]
    owner = np.array([i for i, _ in pieces], int)
    found = similarities([w for _, w in pieces], landmarks)
    similar = np.flatnonzero(found.any(axis=1))
    own, first = np.unique(owner[similar], return_index=True)
    if not len(own):
        return np.zeros(0, int), np.zeros((0, len(landmarks)), np.float32)
    per_word = np.maximum.reduceat(found[similar], first)
    row = np.full(len(words.distinct), -1)
    row[own] = np.arange(len(own))
    held = row[words.word]
    order = np.argsort(words.sentence[held >= 0], kind="stable")
    sentence, held = words.sentence[held >= 0][order], held[held >= 0][order]
    sentences, first = np.unique(sentence, return_index=True)
    return sentences, np.maximum.reduceat(per_word[held], first)


@dataclass
class Model:
    """``weights`` of the landmarks, and the logistic ``curve`` from a text's evidence to a probability."""

    landmarks: list[str]
    weights: np.ndarray
    bias: float
    curve: np.ndarray

    def evidence(self, texts) -> np.ndarray:
        """Of each text: its highest margin, how far all margins exceed a clean sentence's, that per word, and a one."""
        out = np.tile([self.bias, 0.0, 0.0, 1.0], (len(texts), 1))
        if self.landmarks:
            words = words_of(texts)
            sentences, features = sentence_features(words, self.landmarks)
            text, excess = words.text[sentences], features @ self.weights
            np.maximum.at(out[:, 0], text, excess + self.bias)
            total = np.bincount(text, np.maximum(excess, 0), len(texts))
            n_words = np.bincount(words.text[words.sentence], minlength=len(texts))
            out[:, 1], out[:, 2] = np.log1p(total), np.log1p(100 * total / np.maximum(n_words, 20))
        return out

    def probabilities(self, texts) -> np.ndarray:
        return logistic(self.evidence(texts) @ self.curve)


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def train_machine(features: np.ndarray, labels: np.ndarray, counts: np.ndarray, steps: int = 500, ridge: float = 1e-4) -> np.ndarray:
    """Weights (the last one the bias) of a linear machine with squared hinge loss, by accelerated gradient steps."""
    x = np.c_[features, np.ones(len(features))]
    y, share = np.where(labels > 0, 1.0, -1.0), counts / counts.sum()
    pace = 1 / (2 * np.linalg.eigvalsh((x * share[:, None]).T @ x)[-1] + ridge)
    w = ahead = np.zeros(x.shape[1])
    for step in range(steps):
        slack = np.maximum(0, 1 - y * (x @ ahead)) * share
        last, w = w, ahead - pace * (ridge * ahead - 2 * x.T @ (y * slack))
        ahead = w + step / (step + 3) * (w - last)
    return w


def fit_curve(evidence: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Weights of a logistic curve, by damped Newton steps."""
    w = np.zeros(evidence.shape[1])
    for _ in range(50):
        p = logistic(evidence @ w)
        hessian = (evidence * (p * (1 - p))[:, None]).T @ evidence + 0.1 * np.eye(len(w))
        step = np.linalg.solve(hessian, evidence.T @ (labels - p) - 0.1 * w)
        w = w + step / max(1.0, np.abs(step).max())
    return w


def learn(docs: DataFrame, text_col: str = "text", label_col: str = "toxic", max_texts: int = 8000, max_sentences: int = 40_000, n_landmarks: int = 96) -> Model:
    """Learn from texts labelled 0 or 1; others are left out.

    At most ``max_texts`` labelled texts are used, drawn by a checksum of their content, and of
    their sentences at most ``max_sentences`` different ones, the most common first.
    """
    labelled = docs.select(F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("label")).where("text IS NOT NULL AND label IN (0, 1)")
    drawn = F.xxhash64("text", F.lit(1))
    n = labelled.count()
    if n > max_texts:  # a margin makes the limit, not the share, decide
        share = min(1.0, 1.2 * max_texts / n + 100 / n)
        labelled = labelled.where(F.pmod(drawn, F.lit(1_000_003)) < int(share * 1_000_003))
    sample = stored(labelled.orderBy(drawn, "label").limit(max_texts), "labelled-texts")
    sample = sample.repartition(2 * sample.sparkSession.sparkContext.defaultParallelism)

    def mark(batches):
        for batch in batches:
            found = words_of(batch["text"])
            pairs = np.unique(np.stack([found.text[found.sentence], found.word]), axis=1)
            held = pd.DataFrame({"word": np.array(found.distinct, object)[pairs[1]], "toxic": batch["label"].to_numpy()[pairs[0]]})
            held = held[held["word"].str.len().between(LENGTH, WINDOW - 1)].groupby("word")["toxic"].agg(["sum", "count"])
            yield held.reset_index().set_axis(["word", "toxic", "n"], axis=1)

    sizes = sample.agg(F.coalesce(F.sum("label"), F.lit(0)), F.count(F.lit(1))).first()
    if not 0 < sizes[0] < sizes[1]:
        share = (sizes[0] + 0.5) / (sizes[1] + 1)
        return Model([], np.zeros(0), 0.0, np.array([0.0, 0.0, 0.0, np.log(share / (1 - share))]))
    a, b = F.col("toxic") / float(sizes[0]), (F.col("n") - F.col("toxic")) / float(sizes[1] - sizes[0])
    gain = F.col("toxic") * F.ln((a + 1e-4) / (b + 1e-4))
    counted = sample.mapInPandas(mark, "word string, toxic long, n long").groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("n").alias("n"))
    marking = [" " + r.word for r in counted.where(a > b).orderBy(gain.desc(), "word").limit(8 * n_landmarks).collect()]
    landmarks = unlike(marking, n_landmarks)
    # Nyström features: similarities times the inverse root of the landmarks' own.
    values, vectors = np.linalg.eigh(similarities(landmarks, landmarks).astype(float))
    whiten = vectors / np.sqrt(np.maximum(values, 1e-3)) @ vectors.T

    def describe(batches):
        for batch in batches:
            words = words_of(batch["text"])
            sentences, features = sentence_features(words, landmarks)
            label = batch["label"].to_numpy()
            plain = np.bincount(label[words.text], minlength=2) - np.bincount(label[words.text[sentences]], minlength=2)
            rows = [(int(y), 1, x) for y, x in zip(label[words.text[sentences]], features.round(2))]
            yield pd.DataFrame(rows + [(y, int(k), [0.0] * len(landmarks)) for y, k in enumerate(plain)], columns=["label", "n", "features"])

    # Rounded similarities repeat, so equal sentences are counted instead of collected.
    described = sample.mapInPandas(describe, "label int, n long, features array<float>").where("n > 0")
    rows = described.groupBy("label", "features").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), F.xxhash64("features"), "label").limit(max_sentences).toPandas()
    w = train_machine(np.stack(rows["features"]) @ whiten, rows["label"].to_numpy(), rows["n"].to_numpy(float))
    model = Model(landmarks, whiten @ w[:-1], float(w[-1]), np.zeros(4))

    def judge(batches):
        for batch in batches:
            yield pd.DataFrame({"evidence": list(model.evidence(batch["text"])), "label": batch["label"]})

    judged = sample.mapInPandas(judge, "evidence array<double>, label int").toPandas()
    model.curve = fit_curve(np.stack(judged["evidence"]), judged["label"].to_numpy())
    return model


def toxicity_column(text: Column, model: Model) -> Column:
    """Probability that the text is toxic; null and empty texts get that of a clean sentence."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        parts = [model.probabilities(texts.iloc[at : at + TEXTS]) for at in range(0, len(texts), TEXTS)]
        return pd.Series(np.concatenate(parts) if parts else np.zeros(0))

    return score(text)
