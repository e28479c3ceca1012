import random
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from wordmill.llm.toxicity import DECAY, LEAST, LENGTH, learn, similarities, toxicity_column, words_of

ROWS = "id int, text string, toxic int, label int, word string"
#: Made-up insults and syllables.
INSULTS = ["grumpelzot", "snarfling", "blodwick"]
SYLLABLES = ["ta", "ri", "mo", "en", "ka", "lu", "shi", "dor", "pe"]


def plain_kernel(a, b):
    """Every pair of equal subsequences, weakened by the characters they span."""
    weights = lambda w: [("".join(w[i] for i in at), DECAY ** (at[-1] - at[0] + 1)) for at in combinations(range(len(w)), LENGTH)]
    return sum(x * y for s, x in weights(a) for t, y in weights(b) if s == t)


def test_kernel_counts_gapped_subsequences():
    words, landmarks = ["idiot", "idxiot", "idi0ts", "toidi", "idiotic", "xyz", "ab"], ["idiot", "idle", "aab"]
    got = similarities(words, landmarks)
    for i, w in enumerate(words):
        for j, m in enumerate(landmarks):
            own = plain_kernel(w, w) * plain_kernel(m, m)
            want = plain_kernel(w, m) / own**0.5 if own and len(set(m) - set(w)) <= 1 else 0
            assert abs(got[i, j] - (want if want >= LEAST else 0)) < 1e-4, (w, m)


def test_words_and_spaced_letters():
    found = words_of([None, "", "You, i d i o t! Well-known\nA b", "x" * 40])
    at = lambda text: [found.distinct[w] for w, s in zip(found.word, found.sentence) if found.text[s] == text and found.distinct[w]]
    assert at(0) == at(1) == [] and at(3) == ["x" * 40]
    assert sorted(at(2)) == sorted(["you", "i", "d", "i", "o", "t", "idiot", "wellknown", "a", "b"])


def made_up(rnd, toxic):
    words = ["".join(rnd.choices(SYLLABLES, k=rnd.randint(1, 4))) for _ in range(rnd.randint(5, 60))]
    for _ in range(rnd.randint(1, 3) if toxic else 0):
        words.insert(rnd.randrange(len(words)), rnd.choice(INSULTS))
    return "".join(w + rnd.choice([" ", " ", " ", ". ", "\n"]) for w in words)


def test_held_out_accuracy_and_disguised_insults(spark):
    rnd = random.Random(4)
    rows = [(i, made_up(rnd, i % 8 == 0), int(i % 8 == 0), 5, "x") for i in range(600)]
    # One label in fifty is wrong.
    train = [(i, t, 1 - y if i % 50 == 3 else y, 5, "x") for i, t, y, _, _ in rows[:450]] + [(0, None, 1, 0, ""), (1, "unlabelled", None, 0, ""), (2, "", 0, 0, "")]
    model = learn(spark.createDataFrame(train, ROWS))
    plain = "talu enka. moshi dorri "
    hidden = [plain + x + " " + plain for x in ["grumxpelzot", "snarf-ling", "b l o d w i c k", "blodwicks"]]
    odd = [(1000 + i, t, None, 0, "") for i, t in enumerate([None, "", " \n", "漢字", plain * 3000, plain * 300 + "snarfling", *hidden])]
    docs = spark.createDataFrame(rows[450:] + odd + odd[:2], ROWS)
    got = {r.id: r.s for r in docs.select("id", toxicity_column(F.col("text"), model).alias("s")).collect()}
    assert len(got) == 150 + len(odd) and all(0 <= s <= 1 for s in got.values())
    right = np.mean([(got[i] >= 0.3) == (y == 1) for i, _, y, _, _ in rows[450:]])
    assert right >= 0.97
    assert [got[1000 + i] >= 0.3 for i in range(len(odd))] == [False] * 5 + [True] * 5


def test_nothing_to_learn_from(spark):
    for rows in ([], [(1, "a b c", 0, 0, "")], [(1, None, None, 0, "")]):
        model = learn(spark.createDataFrame(rows, ROWS))
        docs = spark.createDataFrame([(1, "some text", 0, 0, "")], ROWS)
        assert docs.select(toxicity_column(F.col("text"), model).alias("s")).first().s <= 0.5
