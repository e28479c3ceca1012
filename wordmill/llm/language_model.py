"""Scoring texts with a gated recurrent language model.

The corpus' exact word counts give the vocabulary. The most frequent words, and
one symbol for each ending of all other words, are what the recurrent model
predicts; a word behind an ending then has its smoothed share of that ending's
count. The output softmax is factored: first the class of a symbol, then the
symbol within its class. Training is truncated backpropagation through time in
numpy. Tasks learn from shares of the training texts, each from the mean of the
weights found before, until every text has been read. Scoring runs many texts side by side, in windows between which each text's
state is carried over, so every text is scored whole, from its first word to its
end.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordmill.session import stored

CLASSES = 32
#: Symbols: the end of a text, one for each word ending, and the most frequent words.
ENDINGS = 63
SYMBOLS = CLASSES * CLASSES
END = 0
WINDOW = 64
#: Texts scored in step with each other; their states fit into a processor's cache.
SIDE_BY_SIDE = 256
#: Symbols one task learns from, about 600 updates.
SHARE = 600 * 32 * 32


def ending(word: bytes) -> int:
    """Symbol (1 to ENDINGS) for a word's last two bytes before any punctuation."""
    tail = word.rstrip(b".,;:!?)\"'")[-2:] or word[-2:]
    return 1 + (tail[0] * 7 + tail[-1] * 31) % ENDINGS


@dataclass
class Network:
    """``inputs``: each symbol's share of the gates; ``gates``: the state's; the rest is the factored softmax."""

    inputs: np.ndarray
    gates: np.ndarray
    classes: np.ndarray
    words: np.ndarray
    class_bias: np.ndarray
    word_bias: np.ndarray

    @classmethod
    def new(cls, counts: np.ndarray, hidden: int = 16, seed: int = 1) -> Network:
        """Random weights; the biases start at the symbols' frequencies."""
        rnd = np.random.default_rng(seed)
        draw = lambda *shape: (rnd.normal(size=shape) * 0.1).astype(np.float32)
        share = (counts + 0.5).reshape(CLASSES, CLASSES)
        bias = np.log(share.sum(axis=1) / share.sum()), np.log(share / share.sum(axis=1, keepdims=True))
        return cls(draw(SYMBOLS, 3 * hidden), draw(hidden, 3 * hidden), draw(hidden, CLASSES), draw(CLASSES, hidden, CLASSES), *(b.astype(np.float32) for b in bias))

    def step(self, given: np.ndarray, state: np.ndarray):
        """The next state from the symbols' rows of ``inputs``, with what the backward pass needs."""
        h = state.shape[1]
        own = state @ self.gates
        both = given[:, : 2 * h] + own[:, : 2 * h]
        both *= 0.5
        np.tanh(both, out=both)
        both *= 0.5
        both += 0.5
        keep, reset = both[:, :h], both[:, h:]
        new = reset * own[:, 2 * h :]
        new += given[:, 2 * h :]
        np.tanh(new, out=new)
        after = state - new
        after *= keep
        after += new
        return after, keep, reset, new, own[:, 2 * h :]


def by_class(net: Network, states: np.ndarray, symbols: np.ndarray):
    """Predictions for ``symbols``, which are put in order of their class.

    Returned are the order, the classes' bounds in it, and the unnormalised
    log-probabilities of the classes and of the words within the right class,
    with a column for each symbol.
    """
    group = symbols // CLASSES
    order = np.argsort(group.astype(np.int16), kind="stable")
    bounds = np.searchsorted(group[order], np.arange(CLASSES + 1))
    own = np.ascontiguousarray(states.take(order, axis=0).T)
    classes = net.classes.T @ own + net.class_bias[:, None]
    words = np.empty_like(classes)
    for c in range(CLASSES):
        part = slice(bounds[c], bounds[c + 1])
        words[:, part] = net.words[c].T @ own[:, part] + net.word_bias[c][:, None]
    return order, bounds, own, classes, words


def exponentials(x: np.ndarray) -> np.ndarray:
    """``exp(x)`` in place, up to a factor for each column that keeps it finite."""
    x -= x.max(axis=0)
    return np.exp(x, out=x)


def log_likelihood(net: Network, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """Natural log-probability of each symbol given the state before it."""
    order, _, _, *parts = by_class(net, states, symbols)
    every, out = np.arange(len(symbols)), np.empty(len(symbols), np.float32)
    found = np.zeros(len(symbols), np.float32)
    for x, wanted in zip(parts, np.divmod(symbols[order], CLASSES), strict=True):
        x -= x.max(axis=0)
        found += x[wanted, every]
        found -= np.log(np.exp(x, out=x).sum(axis=0))
    out[order] = found
    return out


def gradients(net: Network, seen: np.ndarray, wanted: np.ndarray, state: np.ndarray):
    """The state after a window, and the gradient of its summed loss for each of the network's arrays.

    ``seen`` and ``wanted`` have a row for each step and a column for each strand.
    """
    steps, batch = seen.shape
    h = state.shape[1]
    given = net.inputs.take(seen, axis=0)
    before, after, keep, reset, new, own = np.empty((6, steps, batch, h), np.float32)
    for t in range(steps):
        before[t] = state
        state, keep[t], reset[t], new[t], own[t] = net.step(given[t], state)
        after[t] = state

    symbols, every = wanted.ravel(), np.arange(wanted.size)
    order, bounds, states, classes, words = by_class(net, after.reshape(-1, h), symbols)
    for x, right in zip((classes, words), np.divmod(symbols[order], CLASSES), strict=True):
        exponentials(x)
        x /= x.sum(axis=0)
        x[right, every] -= 1
    d_words, d_word_bias = np.zeros_like(net.words), np.zeros_like(net.word_bias)
    d_sorted = net.classes @ classes
    for c in range(CLASSES):
        part = slice(bounds[c], bounds[c + 1])
        d_words[c] = states[:, part] @ words[:, part].T
        d_word_bias[c] = words[:, part].sum(axis=1)
        d_sorted[:, part] += net.words[c] @ words[:, part]
    d_states = np.empty((wanted.size, h), np.float32)
    d_states[order] = d_sorted.T
    d_states = d_states.reshape(steps, batch, h)

    # By how much a change of the state passes on to each gate; only the product with it runs step by step.
    passed = np.empty((steps, batch, 3, h), np.float32)
    free = 1 - keep
    to_new = free * (1 - new * new)
    free *= keep
    np.multiply(free, before - new, out=passed[:, :, 0])
    new_reset = np.multiply(to_new, reset, out=passed[:, :, 2])
    np.multiply(new_reset, own * (1 - reset), out=passed[:, :, 1])
    carried = np.zeros((batch, h), np.float32)
    back = np.ascontiguousarray(net.gates.T)
    for t in range(steps - 1, -1, -1):
        d = d_states[t]
        d += carried
        passed[t] *= d[:, None]
        carried = d * keep[t] + passed[t].reshape(batch, -1) @ back
    d_own = passed.reshape(-1, 3 * h)
    d_gates = before.reshape(-1, h).T @ d_own
    # The input's share of the new state isn't reset.
    np.multiply(to_new, d_states, out=passed[:, :, 2])
    order = np.argsort(seen.ravel().astype(np.int16), kind="stable")
    read, first = np.unique(seen.ravel()[order], return_index=True)
    d_inputs = np.zeros_like(net.inputs)
    d_inputs[read] = np.add.reduceat(d_own.take(order, axis=0), first, axis=0)
    return state, [d_inputs, d_gates, states @ classes.T, d_words, classes.sum(axis=1), d_word_bias]


def train(net: Network, stream: np.ndarray, steps: int = 32, batch: int = 32, rate: float = 0.01, least_updates: int = 600) -> Network:
    """Truncated backpropagation through time over all of ``stream``, cut into parallel strands, with Adam.

    A stream too short for ``least_updates`` is read several times.
    """
    if not len(stream):
        return net
    batch = min(batch, len(stream))
    length = -(-len(stream) // batch)
    # Strands overlap by a few symbols where the stream can't be cut evenly.
    first = np.arange(batch) * (len(stream) - length) // max(1, batch - 1)
    strands = np.append(END, stream)[first + np.arange(length + 1)[:, None]]
    windows = -(-length // steps)
    updates = windows * -(-least_updates // windows)
    weights = list(vars(net).values())
    mean, spread = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for update in range(1, updates + 1):
        at = (update - 1) % windows * steps
        if at == 0:
            state = np.zeros((batch, net.gates.shape[0]), np.float32)
        wanted = strands[at + 1 : at + steps + 1]
        state, grads = gradients(net, strands[at : at + len(wanted)], wanted, state)
        norm = np.sqrt(sum(float((g * g).sum()) for g in grads)) / wanted.size
        scale = min(1.0, 1.0 / max(norm, 1e-9)) / wanted.size
        pace = rate * min(1.0, 2 * (1 - update / (updates + 1)))
        for w, g, m, s in zip(weights, grads, mean, spread, strict=True):
            g *= scale
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            w -= pace * (m / (1 - 0.9**update)) / (np.sqrt(s / (1 - 0.99**update)) + 1e-8)
    return net


def learn(net: Network, texts: DataFrame, tokens: int) -> Network:
    """``net`` after training on all ``texts``, rows of ``row`` (a number of its own) and ``symbols``, with ``tokens`` symbols in all.

    Texts are dealt to shares of about equal size, a task each. The first share
    is learned from alone. Each round after it takes three times the shares done
    so far, side by side, and ends with the mean of their weights.
    """
    shares = max(1, round(tokens / SHARE))
    shapes = {k: w.shape for k, w in vars(net).items()}
    result = "weights binary, n long"

    def total(rows: pd.DataFrame) -> pd.DataFrame:
        weights = sum(np.frombuffer(w) for w in rows["weights"])
        return pd.DataFrame({"weights": [weights.tobytes()], "n": [rows["n"].sum()]})

    done, learned = 0, False
    while done < shares:
        end = min(shares, max(1, 4 * done))
        options = {"batch": 256, "rate": 0.003, "least_updates": 1} if learned else {}

        def fit(batches, net=net, options=options):
            rows = pd.concat([pd.DataFrame({"row": [], "symbols": []}), *batches]).sort_values("row")
            if len(rows):
                stream = np.frombuffer(b"".join(rows["symbols"]), "<i2").astype(np.int64)
                own = train(Network(**{k: w.copy() for k, w in vars(net).items()}), stream, **options)
                weights = np.concatenate([w.ravel() for w in vars(own).values()]).astype(np.float64)
                yield pd.DataFrame({"weights": [(weights * len(stream)).tobytes()], "n": [len(stream)]})

        share = F.pmod(F.xxhash64("row"), F.lit(shares)).cast("int")
        dealt = texts.where((share >= done) & (share < end)).repartitionById(end - done, share - done)
        fitted = dealt.select("row", "symbols").mapInPandas(fit, result)
        # Weights are added up in tasks first, so that few of them reach the driver.
        sums = fitted.groupBy(F.pmod(F.xxhash64("weights"), F.lit(16))).applyInPandas(total, result).toPandas()
        if len(sums):
            mean = np.frombuffer(total(sums)["weights"][0]) / sums["n"].sum()
            parts = np.split(mean.astype(np.float32), np.cumsum([np.prod(s) for s in shapes.values()])[:-1])
            net, learned = Network(**{k: p.reshape(s) for (k, s), p in zip(shapes.items(), parts, strict=True)}), True
        done = end
    return net


def score_symbols(net: Network, texts: list[np.ndarray]) -> np.ndarray:
    """Natural log-likelihood of each symbol sequence, all of them ending in END."""
    order = np.argsort([-len(t) for t in texts], kind="stable")
    out = np.empty(len(texts))
    for at in range(0, len(order), SIDE_BY_SIDE):
        own = order[at : at + SIDE_BY_SIDE]
        out[own] = score_together(net, [texts[i] for i in own])
    return out


def score_together(net: Network, texts: list[np.ndarray]) -> np.ndarray:
    """``score_symbols`` for a few sequences, the longest first, which advance in step."""
    size = np.array([len(t) for t in texts])
    flat, first = np.concatenate(texts), np.cumsum(size) - size
    active = np.searchsorted(-size, -np.arange(size[0]), side="left")
    total = np.zeros(len(texts))
    state = np.zeros((len(texts), net.gates.shape[0]), np.float32)
    last = np.full(len(texts), END, flat.dtype)
    for begin in range(0, len(active), WINDOW):
        states, symbols, owner = [], [], []
        for n in active[begin : begin + WINDOW]:
            state = net.step(net.inputs.take(last[:n], axis=0), state[:n])[0]
            last = flat[first[:n] + begin + len(states)]
            states.append(state)
            symbols.append(last)
            owner.append(np.arange(n))
        found = log_likelihood(net, np.concatenate(states), np.concatenate(symbols))
        total += np.bincount(np.concatenate(owner), weights=found, minlength=len(total))
    return total


def count_words(batches):
    """Partial word counts of whole texts; each text also counts one end (the null word)."""
    for batch in batches:
        seen: Counter = Counter()
        for text in batch["text"]:
            seen.update((text or "").encode().lower().split())
        words = list(seen)
        frame = pd.DataFrame({"word": words, "ending": [ending(w) for w in words], "n": list(seen.values())})
        yield pd.concat([frame, pd.DataFrame({"word": [b""], "ending": [END], "n": [len(batch)]})])


def most_frequent(counts: DataFrame, limit: int) -> pd.DataFrame:
    """At most ``limit`` of the most frequent words, by descending count.

    They are cut off at a power of 2**(1/16), found from the number of words
    between the powers, so no task sends more than its share of them.
    """
    power = F.floor(F.log2("n") * 16)
    sizes = counts.groupBy(power.alias("power")).count().orderBy(F.desc("power")).collect()
    lowest, total = 0, 0
    for r in sizes:
        total += r["count"]
        if total > limit:
            lowest = r.power + 1
            break
    return counts.where(power >= lowest).toPandas().sort_values(["n", "hash"], ascending=[False, True], ignore_index=True)


def digests(words: list[bytes]) -> np.ndarray:
    """The words' hashes as Spark's ``xxhash64`` gives them."""
    return np.fromiter((xxhash.xxh64_intdigest(w, 42) for w in words), np.uint64, len(words)).view(np.int64)


def score(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text", frequent: int = 200_000) -> DataFrame:
    """``(id, n_tokens, n_known, train_tokens, base_score, score)`` for every row of ``docs``.

    Tokens are the words of the whole text, with A-Z in lower case, and its end.
    Counts and the network's weights come from all rows for which ``training``
    holds. ``base_score`` is the text's log10 probability under smoothed word frequencies, ``score`` that under
    the model. Null texts count as empty, which leaves the end; repeated rows count
    each. Without training rows every word is unknown.

    Counts of up to ``frequent`` of the most frequent words go to every task. Other words
    are sent to the task that holds their count, as hashes, and come back as
    sums per text.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.coalesce(training, F.lit(False)).alias("training"))
    taught = texts.where("training")
    counts = taught.select("text").mapInPandas(count_words, "word binary, ending int, n long")
    counts = counts.withColumn("hash", F.xxhash64("word"))
    counts = stored(counts.groupBy("hash").agg(F.first("word").alias("word"), F.first("ending").alias("ending"), F.sum("n").alias("n")), "word-counts")
    by_ending = {r.ending: (r.n, r.v) for r in counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("v")).collect()}
    tokens, distinct = sum(n for n, _ in by_ending.values()), sum(v for _, v in by_ending.values())
    top = most_frequent(counts.where("ending > 0"), frequent)

    # Frequent words get symbols of their own; what is left of each ending is shared by its other words.
    own = min(len(top), SYMBOLS - ENDINGS - 1)
    symbol = top["ending"].to_numpy("int64").copy()
    left = np.array([by_ending.get(e, (0, 0)) for e in range(ENDINGS + 1)], np.int64).reshape(-1, 2)
    np.subtract.at(left, symbol[:own], np.stack([top["n"].to_numpy("int64")[:own], np.ones(own, np.int64)], axis=1))
    # Neighbours in frequency go to different classes.
    symbol[:own] = np.arange(ENDINGS + 1, ENDINGS + 1 + own)
    spread = np.arange(SYMBOLS).reshape(CLASSES, CLASSES).T.ravel()
    usage = np.zeros(SYMBOLS)
    usage[spread[: ENDINGS + 1]] = left[:, 0]
    usage[spread[END]] = by_ending.get(END, (0, 0))[0]
    usage[spread[symbol[:own]]] = top["n"][:own]
    ending_total = np.log10(left.sum(axis=1) + 1.0)
    ending_total[END] = 0.0
    count_log = np.log10(top["n"].to_numpy(float) + 1)
    # By word number: symbol, log10 of count plus 1, and log10 of its share within its symbol.
    lookup = {bytes(w): i for i, w in enumerate(top["word"])}
    within = np.where(np.arange(len(top)) < own, 0.0, count_log - ending_total[np.minimum(symbol, ENDINGS)])

    def symbols_of(text: str | None):
        """Symbols with the end, numbers of the frequent words, and the other words."""
        words = (text or "").encode().lower().split()
        number = np.fromiter(map(lookup.get, words, repeat(-1)), np.int64, len(words))
        rare = [words[i] for i in np.flatnonzero(number < 0)]
        found = np.zeros(len(words) + 1, np.int64)
        found[:-1] = symbol[number] if len(symbol) else 0
        rare_endings = np.array([ending(w) for w in rare], np.int64)
        found[:-1][number < 0] = rare_endings
        return spread[found], number[number >= 0], rare, rare_endings

    end_log = np.log10(by_ending.get(END, (0, 0))[0] + 1.0)
    norm = np.log10(tokens + distinct + 1.0)

    def read(batches):
        for batch in batches:
            held, size, known, base, extra, rare = [], [], [], [], [], []
            for text in batch["text"]:
                found, numbers, others, endings = symbols_of(text)
                held.append(found.astype("<i2").tobytes())
                size.append(len(found))
                known.append(len(numbers) + (end_log > 0))
                base.append(count_log[numbers].sum() + end_log - len(found) * norm)
                extra.append(within[numbers].sum() - ending_total[endings].sum())
                rare.append(digests(others))
            yield batch[["id_text", "training"]].assign(n_tokens=size, n_known=known, base_score=base, score=extra, rare=rare, symbols=held)

    # Ids travel as text: pandas would turn a nullable number into a float.
    fields = "id_text string, training boolean, n_tokens long, n_known long, base_score double, score double, rare array<long>, symbols binary"
    known = texts.select(F.col("id").cast("string").alias("id_text"), "training", "text").mapInPandas(read, fields)
    known = stored(known.withColumn("row", F.monotonically_increasing_id()), "symbols")
    net = learn(Network.new(usage), known.where("training"), tokens)

    def rate(batches):
        for batch in batches:
            held = [np.frombuffer(s, "<i2").astype(np.int64) for s in batch["symbols"]]
            if held:
                yield batch.drop(columns="symbols").assign(score=batch["score"] + score_symbols(net, held) / np.log(10))

    kept = known.drop("training", "rare")
    rated = stored(kept.mapInPandas(rate, kept.drop("symbols").schema), "rated")
    words = known.select("row", F.explode("rare").alias("hash")).join(counts.select("hash", "n"), "hash")
    sums = words.groupBy("row").agg(F.count(F.lit(1)).alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("log"))
    out = rated.join(sums, "row", "left")
    gained = F.coalesce("log", F.lit(0.0))
    return out.select(
        F.col("id_text").cast(docs.schema[id_col].dataType).alias(id_col),
        "n_tokens",
        (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(int(tokens)).cast("long").alias("train_tokens"),
        (F.col("base_score") + gained).alias("base_score"),
        (F.col("score") + gained).alias("score"),
    )
