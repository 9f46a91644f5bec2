"""Plain versions of the operators, over all rows at once, to test against."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np

SPACE = re.compile("[\x20\x09-\x0d]")
WORD = re.compile("[^\x20\x09-\x0d]+")


def lowered(text: str) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def shingles(text: str | None, words: int) -> set[tuple]:
    found = WORD.findall(lowered(text or ""))
    if not found:
        return set()
    return {tuple(found[i : i + words]) for i in range(max(1, len(found) - words + 1))}


def near_groups(docs: list[tuple], words: int) -> dict[int, tuple[int, int]]:
    """doc_id to (set size, least id of its component), comparing all pairs."""
    sets = [(i, shingles(t, words)) for i, t in docs]
    root = {i: i for i, _ in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    holders = defaultdict(list)
    for n, (_, s) in enumerate(sets):
        for x in s:
            holders[x].append(n)
    for n, (i, s) in enumerate(sets):
        common = Counter(m for x in s for m in holders[x] if m < n)
        for m, both in common.items():
            if 100 * both >= 80 * (len(s) + len(sets[m][1]) - both):
                a, b = sorted((find(i), find(sets[m][0])))
                root[b] = a
    return {i: (len(s), find(i)) for i, s in sets}


def line_drops(docs: list[tuple], min_chars: int, min_docs: int) -> dict[int, tuple[int, int, str]]:
    key = lambda line: lowered(line.strip(" \t\n\x0b\x0c\r"))
    holders = defaultdict(set)
    for i, text in docs:
        for line in (text or "").split("\n"):
            if len(key(line)) >= min_chars:
                holders[key(line)].add(i)
    out = {}
    for i, text in docs:
        all_lines = (text or "").split("\n")
        kept = [x for x in all_lines if len(holders.get(key(x), ())) < min_docs or max(holders[key(x)]) == i]
        out[i] = len(all_lines), len(all_lines) - len(kept), sha("\n".join(kept))
    return out


def copies(docs: list[tuple]) -> dict[int, tuple]:
    groups = defaultdict(list)
    for i, text in docs:
        groups[SPACE.sub("", text or "")].append((-len(text or ""), i))
    return {i: (min(g)[1], len(g), min(g)[1] == i, sha(t)) for t, g in groups.items() for _, i in g}


def targets(sizes: dict, weights: tuple, limit: int) -> dict:
    """Shares of all words by weight; what a source can't give is shared again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, open_, out = float(sum(sizes.values())), set(names), {}
    while open_:
        level = left / sum(weight[s] for s in open_)
        over = {s for s in open_ if limit * sizes[s] <= level * weight[s]}
        if not over:
            return out | {s: level * weight[s] for s in open_}
        for s in over:
            out[s] = float(limit * sizes[s])
            left -= out[s]
        open_ -= over
    return out


def nearest(vectors: dict[int, list | None], queries: list[int], k: int) -> dict[int, list[tuple[int, int]]]:
    usable = {i: np.floor(1024 * np.array(v, float)).astype(int) for i, v in vectors.items()
              if v is not None and all(x is not None and np.isfinite(x) for x in v)}
    return {q: sorted(((-int(usable[q] @ v), i) for i, v in usable.items() if i != q))[:k] for q in queries if q in usable}


def chat(turns: list[tuple[str, str]]) -> tuple:
    said = "".join(text or "" for role, text in turns if role == "assistant")
    return len(turns), sha("".join(f"{r}\n{t or ''}\n" for r, t in turns)), len(said), sha(said)


def passages(docs: list[tuple], items: list[tuple], window: int) -> dict[int, tuple]:
    """doc_id to (words, words inside a window of an item, those items)."""
    split = lambda text: re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lowered(text or ""))
    owners = defaultdict(set)
    for item, text in items:
        found = split(text)
        for i in range(max(1, len(found) - window + 1) if found else 0):
            owners[tuple(found[i : i + window])].add(str(item))
    out = {}
    for doc, text in docs:
        found, hit, held = split(text), set(), set()
        for n in {len(w) for w in owners}:
            for i in range(len(found) - n + 1):
                if owners.get(tuple(found[i : i + n])):
                    hit.update(range(i, i + n))
                    held |= owners[tuple(found[i : i + n])]
        out[doc] = len(found), hit, sorted(held)
    return out


def runs(words: list, copies: int, least: int) -> list[tuple[int, int, int]]:
    """All (start, length, period), trying every period at every place."""
    found = []
    for period in range(1, len(words) // copies + 1):
        same = [a == b for a, b in zip(words, words[period:])]
        for start in range(len(same)):
            if same[start] and not (start and same[start - 1]):
                stop = next((i for i in range(start, len(same)) if not same[i]), len(same))
                part = words[start : stop + period]
                smaller = any(part[d:] == part[:-d] for d in range(1, period))
                if len(part) >= max(least, copies * period) and not smaller:
                    found.append((start, len(part), period))
    return sorted(found, key=lambda run: (run[0], run[2]))


def hashed_up(digests: list[str]) -> list[list[str]]:
    levels = [digests]
    while len(levels[-1]) > 1:
        levels.append([sha("".join(levels[-1][i : i + 3])) for i in range(0, len(levels[-1]), 3)])
    return levels


def siblings(levels: list[list[str]], place: int) -> list[tuple[str, str]]:
    out = []
    for level in levels[:-1]:
        first = place - place % 3
        out.append(("".join(level[first:place]), "".join(level[place + 1 : first + 3])))
        place //= 3
    return out
