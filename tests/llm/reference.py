"""Plain Python versions of the operators, slow and obvious, and a small odd table to hold them against."""

import random
import re

import xxhash

SPACE_WORD = re.compile(r"[^\x20\x09-\x0D]+")
ALNUM_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
DOCS = "doc_id long, text string, lang string, source string, size int, id string, component_id long"


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def odd_documents(seed=1, n=60):
    """Made-up documents: nulls, empty and long texts, exact and near copies, repeated rows, columns with clashing names."""
    rnd = random.Random(seed)
    vocabulary = ["ba", "ce", "di", "fo", "gu", "Élan", "x1", "the", "THE", "straße"]
    texts = [None, "", "  \t\n", "...", "one", "two words", " ".join(rnd.choices(vocabulary, k=4000))]
    while len(texts) < n:
        base = rnd.choice([t for t in texts if t]) if rnd.random() < 0.4 else " ".join(rnd.choices(vocabulary, k=rnd.randint(1, 80)))
        texts.append(base if rnd.random() < 0.5 else base + " " + rnd.choice(vocabulary))
    rows = [(i, t, rnd.choice(["en", None]), rnd.choice(["a", "b", None]), 7, "x", 1) for i, t in enumerate(texts)]
    return rows + rows[5:8]


def groups(ids, linked):
    """Smallest reachable id for each id, given a symmetric test of two ids."""
    root = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                if root[b] < root[a] and linked(a, b):
                    root[a], changed = root[b], True
    return root


def simhash(text, n=3):
    words = SPACE_WORD.findall(lower(text))
    shingles = [" ".join(words[i : i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def overlap(text, items, size=10):
    """(words, hit words, sorted ids of the items with an occurring window)."""
    words, hit, found = ALNUM_WORD.findall(lower(text)), set(), set()
    for item, passage in items:
        own = ALNUM_WORD.findall(lower(passage))
        for s in range(max(1, len(own) - size + 1) if own else 0):
            window = own[s : s + size]
            for at in range(len(words) - len(window) + 1):
                if words[at : at + len(window)] == window:
                    hit |= set(range(at, at + len(window)))
                    found.add(str(item))
    return len(words), len(hit), sorted(found)
