"""Plain single-process versions of drawing, mixing and the manifest, for small inputs."""

import math
import re
import zlib
from collections import Counter, defaultdict
from hashlib import sha256

LETTERS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
WORDS = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def runs_of_words(text, longest):
    words = LETTERS.findall((text or "").translate(LOWER))
    runs = [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(r.encode()) % 10000 for r in runs]


def drawn(rows, target, percent, least=20, longest=1, seed=2024):
    read = [(i, *runs_of_words(t, longest)) for i, t in rows]
    s = Counter(b for _, _, found in read for b in found)
    t = Counter(b for text in target for b in runs_of_words(text, longest)[1])
    all_s, all_t = sum(s.values()) + 10000, sum(t.values()) + 10000
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * all_s / ((s[b] + 1) * all_t)))
    scored = []
    for i, n_words, found in read:
        h = int(sha256(f"{seed}:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, found))
        scored.append((i, n_words, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    able = sorted((r for r in scored if r[1] >= least), key=lambda r: (-r[4], r[0] is not None, r[0]))
    ranks = {id(r): n for n, r in enumerate(able[:len(able) * percent // 100], 1)}
    return [(r[0], *r[2:], ranks.get(id(r))) for r in scored]


def targets(sizes, weights, percent, most):
    """Share, hold the sources that are over their limits, share again until none is."""
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    held = {}
    while True:
        left = sum(sizes.values()) * percent / 100 - sum(held.values())
        free = sum(w for s, w in weight.items() if s not in held)
        out = held | {s: left * w / free for s, w in weight.items() if s not in held}
        over = [s for s in out if out[s] > most * sizes[s]]
        if not over:
            return out
        held |= {s: most * sizes[s] for s in over}


def n_words(text):
    return len(WORDS.findall(text or ""))


def H(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(*fields):
    return H(*["-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields])


def tree(nodes, fan=16):
    """(root, siblings left and right on each node's way up)"""
    ways = [[] for _ in nodes]
    below = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for start in range(0, len(nodes), fan):
            run = nodes[start:start + fan]
            for k in range(len(run)):
                for i in below[start + k]:
                    ways[i].append(("".join(run[:k]), "".join(run[k + 1:])))
        below = [sum(below[i:i + fan], []) for i in range(0, len(below), fan)]
        nodes = [H(*nodes[i:i + fan]) for i in range(0, len(nodes), fan)]
    return nodes[0], ways


def manifest(rows):
    """``rows`` of (id, group, leaf): (id, leaf, subroot, root, way up) of each."""
    groups = defaultdict(list)
    for row in rows:
        groups[row[1]].append(row)
    order = sorted(groups, key=lambda g: (g is not None, g))
    trees = []
    for g in order:
        groups[g].sort(key=lambda r: (r[0] is not None, r[0], r[2]))
        trees.append(tree([r[2] for r in groups[g]]))
    root, upper = tree([subroot for subroot, _ in trees])
    return [(r[0], r[2], subroot, root, way + above) for g, (subroot, ways), above in zip(order, trees, upper)
            for r, way in zip(groups[g], ways)]
