"""Plain-Python statements of what the corpus operators return, for small inputs.

``docs`` is a list of ``(doc_id, text)``.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import xxhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def digest(text: str | bytes) -> str:
    return sha256(text.encode() if isinstance(text, str) else text).hexdigest()


def secrets(docs):
    kinds = {
        "assign": (r"(?i:(password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 6),
        "access": (r"AKIA[A-Z0-9]+", 0, 20),
        "hex": (r"[0-9a-f]+", 0, 24),
    }
    out = []
    for doc_id, text in docs:
        spans = [
            (m.start(), order, m.end(), kind)
            for order, (kind, (pattern, group, least)) in enumerate(kinds.items())
            for m in re.finditer(pattern, text or "")
            if len(m[group]) >= least
        ]
        counts = Counter(s[3] for s in spans)
        listed = ",".join(f"{kind}:{a}:{b}" for a, _, b, kind in sorted(spans))
        out.append((doc_id, counts["assign"], counts["access"], counts["hex"], digest(listed)))
    return out


def exact_groups(docs):
    groups = defaultdict(list)
    for doc_id, text in docs:
        groups[(text or "").translate(LOWER)].append(doc_id)
    return [
        (doc_id, keep := max(i for i in ids if i is not None), len(ids), doc_id == keep, digest(text))
        for text, ids in groups.items()
        for doc_id in ids
    ]


def simhash(docs, shingle_words=4, max_bits=4):
    prints = []
    for doc_id, text in docs:
        words = WORD.findall((text or "").translate(LOWER))
        n = min(len(words), shingle_words)
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + n]), 42) for i in range(len(words) - n + 1)] if n else []
        value = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        prints.append((doc_id, value))
    values = np.array([v for _, v in prints], np.uint64)
    component = list(range(len(prints)))

    def root(i):
        while component[i] != i:
            i = component[i]
        return i

    for i in range(len(prints)):
        for j in np.flatnonzero(np.bitwise_count(values[i + 1 :] ^ values[i]) <= max_bits) + i + 1:
            component[root(j)] = root(i)
    least = defaultdict(lambda: 1 << 62)
    for i, (doc_id, _) in enumerate(prints):
        least[root(i)] = min(least[root(i)], doc_id)
    return [(doc_id, f"{value:016x}", least[root(i)]) for i, (doc_id, value) in enumerate(prints)]


def passages(docs, window=35):
    words = [WORD.findall(text or "") for _, text in docs]
    counts = Counter(tuple(w[i : i + window]) for w in words for i in range(len(w) - window + 1))
    out = []
    for (doc_id, _), w in zip(docs, words, strict=True):
        gone = set()
        for i in range(len(w) - window + 1):
            if counts[tuple(w[i : i + window])] > 1:
                gone.update(range(i, i + window))
        out.append((doc_id, len(w), len(gone), digest(" ".join(x for i, x in enumerate(w) if i not in gone))))
    return out


def shared_lines(docs, min_chars=20, min_docs=3):
    space = " \t\n\r\x0b\x0c"
    holders = defaultdict(set)
    key = lambda line: line.strip(space).translate(LOWER)
    for doc_id, text in docs:
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc_id)
    out = []
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        kept = [
            line
            for line in lines
            if len(k := key(line)) < min_chars or len(holders[k]) < min_docs or doc_id == max(holders[k])
        ]
        out.append((doc_id, len(lines), len(lines) - len(kept), digest("\n".join(kept))))
    return out


def quality_counts(docs):
    out = []
    for doc_id, text in docs:
        text = text or ""
        words = WORD.findall(text)
        lines = [line for line in text.split("\n") if WORD.search(line)]
        windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
        again = {j for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for j in (i, i + 1, i + 2)}
        n = len(words)
        failed = n < 50 or 100 * len(again) > 50 * n
        symbols = len(re.findall(r"[#*$%&|<>]", text))
        out.append((doc_id, n, sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(again), failed))
    return out
