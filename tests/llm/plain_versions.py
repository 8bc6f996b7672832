"""Plain single-process versions of the corpus operators, for small inputs.

Each takes rows of (id, text) and returns one tuple for each row.
"""

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from aircast.llm.bpe import token_bytes

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def tokenizer(name):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def token_ids(name, text):
    return tokenizer(name).encode(text or "", add_special_tokens=False).ids


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def sha(data):
    return hashlib.sha256(data).hexdigest()


def token_counts(rows, limit=512):
    encoded = tokenizer("byte_bpe_50k.json").encode_batch([t or "" for _, t in rows], add_special_tokens=False)
    return [(i, len((t or "").encode()), len(e.ids), len(e.ids) > limit) for (i, t), e in zip(rows, encoded)]


def records(rows):
    out, start = [], 0
    known = tokenizer("byte_bpe_50k.json")
    for i, text in sorted(rows, key=lambda r: (r[0] is not None, r[0])):
        ids = known.encode(text or "", add_special_tokens=False).ids + [0]
        out.append((i, start, len(ids), crc(ids)))
        start += len(ids)
    return out


def byte_bpe(rows, ranks, pattern):
    known = tiktoken.Encoding("plain", pat_str=pattern, mergeable_ranks=token_bytes(ranks), special_tokens={})
    out = []
    for i, text in rows:
        ids = known.encode_ordinary(text or "")
        out.append((i, len(ids), sha(" ".join(map(str, ids)).encode()), sha((text or "").encode())))
    return out


def repeats(rows, length=100):
    """Slides over every text in order of id."""
    seen, out = set(), []
    for i, text in sorted(rows, key=lambda r: (r[0] is not None, r[0])):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - length + 1):
            piece = data[at:at + length]
            if piece in seen:
                gone[at:at + length] = b"\1" * length
            seen.add(piece)
        kept = bytes(b for b, g in zip(data, gone) if not g)
        out.append((i, len(data), sum(gone), len(re.findall(b"\1+", bytes(gone))), sha(kept)))
    return out


def copies(rows):
    groups = defaultdict(list)
    for i, text in rows:
        groups[text or ""].append(i)
    largest = {t: max((i for i in ids if i is not None), default=None) for t, ids in groups.items()}
    return [(i, largest[t or ""], len(groups[t or ""]), i == largest[t or ""], sha((t or "").encode())) for i, t in rows]


def shingles(text, n):
    words = WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def similar(rows, n, percent):
    sets = [shingles(t, n) for _, t in rows]
    label = list(range(len(rows)))

    def root(i):
        while label[i] != i:
            i = label[i]
        return i

    holders = defaultdict(list)
    for i, s in enumerate(sets):
        common = Counter(j for g in s for j in holders[g])
        for j, both in common.items():
            if 100 * both >= percent * (len(s) + len(sets[j]) - both):
                a, b = sorted((root(i), root(j)), key=lambda k: rows[k][0])
                label[b] = a
        for g in s:
            holders[g].append(i)
    return [(i, len(s), rows[root(k)][0]) for k, ((i, _), s) in enumerate(zip(rows, sets))]


def measures(rows):
    out = []
    for i, text in rows:
        text = text or ""
        words, lines = WORDS.findall(text), [x for x in text.split("\n") if WORDS.search(x)]
        windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        count, covered = Counter(windows), set()
        for k, w in enumerate(windows):
            if count[w] > 1:
                covered |= {k, k + 1, k + 2}
        n = len(words)
        out.append((i, n, sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
                    len(covered), n < 50 or 100 * len(covered) > 50 * n))
    return out


def urls(rows, rules, default="allow"):
    out = []
    for i, url in rows:
        host = path = ""
        if url and "://" in url:
            rest = url.split("://", 1)[1]
            host = re.match(r"[^/?#]*", rest)[0]
            path = re.match(r"[^?#]*", rest[len(host):])[0]
            host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
        best = ("", None, default)
        for verdict, rule in rules:
            name, slash, tail = rule.partition("/")
            if (host == name or host.endswith("." + name)) and path.startswith(slash + tail) and len(rule) > len(best[0]):
                best = (rule, rule, verdict)
        out.append((i, host, path, best[1], best[2]))
    return out


def check_packing(rows, pieces, name, end_id, capacity):
    """Every id lies in one piece, and sequences are gapless, within capacity and nearly full."""
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for doc, start, length, ids_crc, total, sequence, offset in pieces:
        by_doc[doc].append((start, length, ids_crc, total))
        by_sequence[sequence].append((offset, length))
    assert set(by_doc) == {i for i, _ in rows}
    known = tokenizer(name)
    for i, text in rows:
        ids, at = known.encode(text or "", add_special_tokens=False).ids + [end_id], 0
        for start, length, ids_crc, total in sorted(by_doc[i]):
            assert (start, total) == (at, len(ids)) and length > 0
            assert ids_crc == crc(ids[start:start + length])
            at += length
        assert at == len(ids)
    for parts in by_sequence.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= capacity
    return sum(p[2] for p in pieces) / (capacity * len(by_sequence))
