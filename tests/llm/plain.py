"""Plain Python versions of what the corpus operators return, for comparison in tests."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LETTER_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def words(text):
    return WORD.findall((text or "").translate(LOWER))


def letter_words(text):
    return LETTER_WORD.findall((text or "").translate(LOWER))


def quality(text):
    text = text or ""
    w = WORD.findall(text)
    windows = [tuple(w[i : i + 3]) for i in range(len(w) - 2)]
    often = {x for x, n in Counter(windows).items() if n > 1}
    covered = {i + k for i, x in enumerate(windows) if x in often for k in range(3)}
    seen, repeated = set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            repeated += line in seen
            seen.add(line)
    failed = len(w) < 50 or 100 * len(covered) > 50 * len(w)
    return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(covered), failed


PHRASES = {("gnu", "general", "public", "license"): "gpl", ("apache", "license"): "apache", ("cc", "by"): "cc-by",
           ("mit", "license"): "mit"}


def mentions(text):
    w = letter_words(text)
    found = [(i, label) for i in range(len(w)) for p, label in PHRASES.items() if tuple(w[i : i + len(p)]) == p]
    places = [i for i, _ in found]
    return (len(w), len(found), min(places, default=None), max(places, default=None),
            ",".join(sorted({label for _, label in found})))


def targets(sizes, weights=(5, 2, 1), epochs=3):
    """Targets by sharing the excess again until no source is above its limit."""
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    out, free, left = {}, set(names), float(sum(sizes.values()))
    while free:
        total = sum(weight[s] for s in free)
        over = {s for s in free if left * weight[s] / total >= epochs * sizes[s]}
        if not over:
            return out | {s: left * weight[s] / total for s in free}
        for s in over:
            out[s] = float(epochs * sizes[s])
        left -= sum(out[s] for s in over)
        free -= over
    return out


def conversation(rows):
    """(n_turns, turns digest, loss chars, loss digest) of one conversation's rows."""
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0], r[1] or "", r[2] or ""))
    said = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in rows)
    loss = "".join(text or "" for _, role, text in rows if role == "assistant")
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    return len(rows), digest(said), len(loss), digest(loss)


def shingles(text, width=5):
    w = words(text)
    if not w:
        return frozenset()
    if len(w) < width:
        return frozenset([tuple(w)])
    return frozenset(tuple(w[i : i + width]) for i in range(len(w) - width + 1))


def near_components(texts, percent=80):
    """Smallest id reachable by links, for every id of ``texts``."""
    sets = {i: shingles(t) for i, t in texts.items()}
    root = {i: i for i in texts}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(texts)
    for k, a in enumerate(ids):
        for b in ids[k + 1 :]:
            if sets[a] and sets[b]:
                shared = len(sets[a] & sets[b])
                if 100 * shared >= percent * (len(sets[a]) + len(sets[b]) - shared):
                    x, y = sorted((find(a), find(b)))
                    root[y] = x
    return {i: (len(sets[i]), find(i)) for i in ids}


def contamination(text, items, window=10):
    """(words, hit words, items found, digest, contaminated) of a text against ``items``."""
    w = letter_words(text)
    hit, found = set(), set()
    for item_id, item in items:
        t = letter_words(item)
        size = min(window, len(t))
        windows = {tuple(t[i : i + size]) for i in range(len(t) - size + 1)} if size else set()
        for i in range(len(w) - size + 1):
            if size and tuple(w[i : i + size]) in windows:
                hit.update(range(i, i + size))
                found.add(item_id)
    ids = ",".join(sorted(map(str, found)))
    return len(w), len(hit), len(found), hashlib.sha256(ids.encode()).hexdigest(), bool(hit)
