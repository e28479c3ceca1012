"""All credentials here are made up for the tests."""

import random
import re

from pyspark.sql import functions as F

from wordmill.llm.secrets import KINDS, find_secrets, infer_format, known_spans, learn_format, redacted_column, secrets_column


def fake(rnd, n=40, chars="0123456789abcdef"):
    return "".join(rnd.choices(chars, k=n))


def plain(text):
    """The three patterns applied as written, failing matches dropped afterwards."""
    name = "|".join("".join(f"[{c}{c.upper()}]" if c.isalpha() else c for c in k) for k in ("password", "passwd", "secret", "token", "api_?key"))
    assign = re.compile(f"({name})" + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    out = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[2]) >= 6]
    out += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    out += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(out)


def test_patterns_on_random_text():
    rnd = random.Random(4)
    pieces = ["token", "Secret", "API_KEY", "apikey", "password", "PASSWD", " ", "  ", "=", ": ", '"', "'", "abc", "hunter2x", "AKIA", "AKIAABCDEFGHIJ23456", "0a1b2c3d4e5f", "é", "toKen", "."]
    for _ in range(3000):
        text = "".join(rnd.choices(pieces, k=rnd.randint(1, 12)))
        assert known_spans(text) == plain(text), text


def test_inferred_format_finds_unlabelled_credentials(spark):
    rnd = random.Random(5)
    labelled = [(f"see token = '{fake(rnd)}' there",) for _ in range(200)]
    upper = [f"note {fake(rnd, 40, '0123456789ABCDEF')} end" for _ in range(30)]
    labelled += [(f"TOKEN = '{fake(rnd, 40, '0123456789ABCDEF')}'",) for _ in range(200)]
    model = learn_format(spark.createDataFrame(labelled, "text string"))
    clean = ["a-quite-long-word-with-2-digits-inside", "5927243074273351", "international_standards_9001_handbook", "", None, "x" * 100_000]
    rows = [(i, t) for i, t in enumerate(upper + clean)]
    got = spark.createDataFrame(rows, "doc_id long, text string").select("doc_id", secrets_column(F.col("text"), model).alias("s")).collect()
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.s] for r in got}
    assert sum(found[i] == [("format", 5, 45)] for i in range(30)) >= 27
    assert all(found[i] == [] for i in range(30, len(rows)))


def test_no_labels_and_redaction(spark):
    docs = spark.createDataFrame([("nothing here",), (None,), ("my secret: abcdef12 stays",)], "text string")
    assert learn_format(docs.limit(2)) is None and infer_format([]) is None and KINDS[3] == "format"
    got = [r[0] for r in docs.select(redacted_column(F.col("text"), None)).collect()]
    assert got == ["nothing here", None, "my [secret] stays"]
    assert learn_format(docs.limit(0)) is None


def test_formats_keep_their_lengths():
    rnd = random.Random(6)
    letters = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"
    samples = [fake(rnd, n, letters + "0123456789") for n in (20, 40) for _ in range(150)]
    model = infer_format(samples)
    assert sorted(model.formats) == [20, 40] and all(len(states) > n for n, (_, states) in model.formats.items())
    found = lambda n, chars: sum(model.score(fake(rnd, n, chars)) >= model.threshold for _ in range(100))
    assert found(20, letters) >= 70 and found(40, letters) >= 70
    assert all(found(n, letters + "0123456789") == 0 for n in (17, 19, 21, 39, 41, 60, 300))
    assert all(model.score(w) < model.threshold for w in ("internationalization", "donaudampfschifffahrtsgesellschaftsraete", "a-path/to-some-file1"))


def test_letters_alone_are_found_in_text():
    rnd = random.Random(7)
    letters = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"
    model = infer_format([fake(rnd, 40, letters + "0123456789") for _ in range(300)])
    texts = [f"here {fake(rnd, 40, letters)} it is" for _ in range(100)]
    assert sum(find_secrets(t, model) == [(5, 3, 45)] for t in texts) >= 70
    assert find_secrets("no digit, no credential, only words", model) == find_secrets(None, model) == []


def test_odd_samples():
    assert infer_format([""]) is None
    model = infer_format(["0a1b2c3d4e5f0a1b"] * 3)
    assert model.score("") == -float("inf") and model.score("0a1b") == -float("inf")
    assert model.score("0a1b2c3d4e5f0a1b") >= model.threshold
