import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tests.llm.reference import DOCS, SPACE_WORD, lower, odd_documents
from wordmill.llm import language_model
from wordmill.llm.language_model import END, SYMBOLS, Network, gradients, learn, log_likelihood, score, score_symbols, train


def test_probabilities_sum_to_one():
    net = Network.new(np.arange(SYMBOLS))
    state = np.random.default_rng(1).normal(size=(1, 16)).astype(np.float32)
    found = log_likelihood(net, np.repeat(state, SYMBOLS, axis=0), np.arange(SYMBOLS))
    assert abs(np.exp(found).sum() - 1) < 1e-4


def test_state_is_carried_across_windows():
    """Texts of many lengths, scored side by side, against one symbol at a time."""
    rnd = np.random.default_rng(2)
    net = Network.new(np.ones(SYMBOLS))
    texts = [np.append(rnd.integers(1, SYMBOLS, n), END) for n in (0, 1, 63, 64, 65, 300)]
    want = []
    for text in texts:
        state, last, total = np.zeros((1, 16), np.float32), np.array([END]), 0.0
        for symbol in text:
            state = net.step(net.inputs[last], state)[0]
            last = np.array([symbol])
            total += log_likelihood(net, state, last)[0]
        want.append(total)
    assert np.allclose(score_symbols(net, texts), want, rtol=1e-4)


def test_gradients_equal_differences_of_the_loss():
    """Each array's gradient against the change of the loss when one of its weights is moved a little."""
    rnd = np.random.default_rng(7)
    net = Network.new(np.ones(SYMBOLS), hidden=5)
    for k, w in vars(net).items():
        setattr(net, k, w.astype(np.float32) * 4)
    seen, wanted = rnd.integers(0, 60, (2, 6, 9))
    state = rnd.normal(size=(9, 5)).astype(np.float32)

    def loss():
        at, total = state, 0.0
        for now, then in zip(seen, wanted, strict=True):
            at = net.step(net.inputs[now], at)[0]
            total -= log_likelihood(net, at, then).astype(float).sum()
        return total

    for weights, gradient in zip(vars(net).values(), gradients(net, seen, wanted, state)[1], strict=True):
        assert weights.shape == gradient.shape
        for i in np.argsort(-abs(gradient), axis=None)[:4]:
            kept = weights.flat[i]
            weights.flat[i] = kept + 0.01
            more = loss()
            weights.flat[i] = kept - 0.01
            less = loss()
            weights.flat[i] = kept
            assert math.isclose((more - less) / 0.02, gradient.flat[i], rel_tol=0.02, abs_tol=0.02)


def test_training_learns_what_needs_memory():
    """Which of two symbols follows depends on one seen two steps before."""
    rnd = random.Random(3)
    stream = np.array([s for _ in range(15000) for a in [rnd.choice((40, 900))] for s in (a, 7, a + 1)])
    before = score_symbols(Network.new(np.ones(SYMBOLS)), [stream[:3000]])[0]
    net = train(Network.new(np.ones(SYMBOLS)), stream)
    assert before / 3000 < -6
    assert score_symbols(net, [stream[:3000]])[0] / 1000 > -math.log(2) - 0.2


def test_every_symbol_is_learned_from():
    """A symbol's input weights change only if it is read."""
    for n in (5, 33, 1000, 40_001):
        stream = np.arange(n) % (SYMBOLS - 1) + 1
        new = Network.new(np.ones(SYMBOLS))
        moved = (train(Network.new(np.ones(SYMBOLS)), stream, least_updates=1).inputs != new.inputs).any(axis=1)
        assert moved[stream[:-1]].all()


def test_every_text_is_learned_from(spark, monkeypatch):
    """Each text has a symbol of its own, and the texts fill many shares."""
    monkeypatch.setattr(language_model, "SHARE", 1000)
    rows = [(i, np.full(20, i + 1, "<i2").tobytes()) for i in range(400)]
    new = Network.new(np.ones(SYMBOLS))
    found = learn(new, spark.createDataFrame(rows, "row long, symbols binary"), 8000)
    assert (found.inputs != new.inputs).any(axis=1)[1:401].all()


def test_counts_and_held_out_texts(spark):
    rnd = random.Random(4)
    words = {k: [f"{k}{rnd.randint(0, 400)}" for _ in range(300)] for k in "pq"}
    rows = odd_documents() + [(1000 + i, " ".join(rnd.choices(words["pq"[i % 2]], k=60)), None, None, 1, "x", 1) for i in range(600)]
    docs = spark.createDataFrame(rows, DOCS)
    got = {r.doc_id: r for r in score(docs, F.col("doc_id") % 5 != 0, frequent=100).collect()}
    tokens = lambda text: [*SPACE_WORD.findall(lower(text)), None]
    count = Counter(t for r in rows if r[0] % 5 for t in tokens(r[1]))
    n, v = sum(count.values()), len(count)
    for r in rows:
        own, found = tokens(r[1]), got[r[0]]
        assert (found.n_tokens, found.n_known, found.train_tokens) == (len(own), sum(count[t] > 0 for t in own), n)
        assert math.isclose(found.base_score, sum(math.log10((count[t] + 1) / (n + v + 1)) for t in own), rel_tol=1e-9)
        assert found.score < 0
    held = [got[r[0]] for r in rows if r[0] >= 1000 and r[0] % 5 == 0]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame(odd_documents()[:9], DOCS)
    got = score(docs, F.lit(False)).collect()
    assert len(got) == 9 and all(r.base_score == 0 and r.n_known == 0 and r.train_tokens == 0 and r.score <= 0 for r in got)
    assert score(docs.limit(0), F.lit(True)).count() == 0
