"""Exact token ids for Arrow blocks of text, encoding each distinct word once per worker.

A byte-level or word-level BPE never merges across a space, so a text may be cut before
every space that follows another character, and the pieces encoded on their own. Words
repeat, so each worker keeps the ids of the words it has met in a bounded cache. The
`tokenizers` library gives all ids.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

# Split pattern of byte-level BPE, as its vocabulary was trained with.
BYTE_LEVEL_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                      r"|\s+(?!\S)|\s+")
# Bytes that byte-level BPE writes as themselves; the others follow from code point 256 up.
PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
# Pieces of these characters take the short way: splitting them needs no Unicode tables, and
# without "<" they hold no special string. Most are one word and perhaps a mark.
PLAIN = re.compile("[ -;=-~\nÀ-ÖØ-öø-ÿ]*")
ONE_WORD = re.compile("( ?[A-Za-zÀ-ÖØ-öø-ÿ]+)([.,]?)")
# A space followed by more white space; such texts are cut with a slower pattern.
DOUBLE_SPACE = (r" [\s\x0B\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
                r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")
SAFE_CUT = re.compile(r"(?<=[^\s])(?= )")


def tokenizer_spec(name: str, folder: str | None = None) -> str:
    """The text of a tokenizer file, small enough to travel with each task.

    Executors then need no copy of the file. ``folder`` defaults to TOKENIZER_DIR.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def byte_alphabet() -> dict[int, str]:
    """Translation of Latin-1 code points, one for each byte, to BPE's printable characters."""
    others = (b for b in range(256) if b not in PRINTABLE)
    return {b: chr(b) for b in PRINTABLE} | {b: chr(256 + i) for i, b in enumerate(others)}


class BlockEncoder:
    """Encodes Arrow string arrays to flat id arrays, as ``Tokenizer.encode`` would.

    No special tokens are added; special strings inside a text keep the library's default.
    """

    def __init__(self, spec: str, cache_words: int = 600_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.full = Tokenizer.from_str(spec)
        self.model = self.full.model
        self.alphabet = byte_alphabet()
        self.cache: dict[str, bytes] = {}
        self.tokens: dict[str, list[int]] = {}
        self.cache_words = cache_words
        parts = json.loads(spec)
        split = parts["pre_tokenizer"]
        if split["type"] == "ByteLevel" and not split["add_prefix_space"] and not parts["normalizer"]:
            self.keeps_spaces, pattern = True, BYTE_LEVEL_PATTERN
        elif split["type"] == "Sequence" and split["pretokenizers"][0].get("invert"):
            self.keeps_spaces, pattern = False, split["pretokenizers"][0]["pattern"]["Regex"]
        else:
            raise ValueError("only byte-level BPE and BPE that drops white space can be cut at spaces")
        self.find = regex.compile(pattern).findall
        if not all("<" in t["content"] for t in parts["added_tokens"]):
            raise ValueError("special strings must hold a '<'")

    def _token(self, word: str) -> list[int]:
        """Ids of what the split pattern keeps together."""
        if (known := self.tokens.get(word)) is None:
            spelled = word.translate(self.alphabet) if word.isascii() else (
                word.encode().decode("latin-1").translate(self.alphabet))
            known = [t.id for t in self.model.tokenize(spelled)]
            if len(word) < 4:
                self.tokens[word] = known
        return known

    def _word(self, text: str) -> bytes:
        """Ids of one piece of text, as unsigned 32-bit numbers."""
        plain = text if self.keeps_spaces else text.lower()
        if one := ONE_WORD.fullmatch(text):
            ids = self._token(plain[:one.end(1)])
            if one[2]:
                ids = ids + self._token(one[2])
        elif PLAIN.fullmatch(text):
            ids = [i for word in self.find(plain) for i in self._token(word)]
        else:
            ids = self.full.encode(text, add_special_tokens=False).ids
        out = array("I", ids).tobytes()
        if len(self.cache) >= self.cache_words:
            self.cache.clear()
        if len(text) < 64:
            self.cache[text] = out
        return out

    def _words(self, texts: list[str]) -> list[bytes]:
        known = list(map(self.cache.get, texts))
        return [self._word(t) if k is None else k for t, k in zip(texts, known)]

    def count(self, texts: pa.Array) -> np.ndarray:
        """Number of ids of each text, for texts without nulls."""
        return self.encode(texts, only_count=True)[0]

    def encode(self, texts: pa.Array, only_count: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """(number of ids of each text, all ids in order) for texts without nulls."""
        if not self.keeps_spaces:
            return self._encode(split_at_spaces(pc.replace_substring(texts, "\n", " "), False), only_count)
        odd = has_double_spaces(texts)
        if not odd.any():
            return self._encode(split_at_spaces(texts), only_count)
        counts = np.zeros(len(texts), np.int64)
        counts[~odd], even_ids = self._encode(split_at_spaces(texts.filter(pa.array(~odd))), only_count)
        counts[odd], odd_ids = self._encode(split_with_care(texts.filter(pa.array(odd))), only_count)
        if only_count:
            return counts, even_ids
        ids = np.empty(counts.sum(), "<u4")
        strange = np.repeat(odd, counts)
        ids[~strange], ids[strange] = even_ids, odd_ids
        return counts, ids

    def _encode(self, split: tuple[list[str], np.ndarray, np.ndarray],
                only_count: bool) -> tuple[np.ndarray, np.ndarray]:
        words, codes, offsets = split
        table = self._words(words)
        lengths = np.fromiter(map(len, table), np.int64, len(table)) // 4
        if only_count:
            return np.diff(np.concatenate([[0], np.cumsum(lengths[codes])])[offsets]), np.zeros(0, "<u4")
        return gather(np.frombuffer(b"".join(table), "<u4"), lengths, codes, offsets)


def gather(values: np.ndarray, lengths: np.ndarray, codes: np.ndarray,
           offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Write out coded words: (number of values of each text, all values in order).

    ``values`` holds the words' values end to end, ``lengths`` how many each has, and text i the
    words ``codes[offsets[i]:offsets[i + 1]]``.
    """
    sizes = lengths[codes].astype(np.int32)
    ends = np.zeros(len(codes) + 1, np.int32)
    np.cumsum(sizes, out=ends[1:])
    at = np.repeat((np.cumsum(lengths) - lengths).astype(np.int32)[codes] - ends[:-1], sizes)
    at += np.arange(len(at), dtype=np.int32)
    return np.diff(ends[offsets]).astype(np.int64), values[at]


def has_double_spaces(texts: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(texts, DOUBLE_SPACE).to_numpy(zero_copy_only=False)


def split_at_spaces(texts: pa.Array, keep_spaces: bool = True) -> tuple[list[str], np.ndarray, np.ndarray]:
    """(distinct pieces, code of each piece in order, first piece of each text and the total).

    With ``keep_spaces``, each piece but a text's first begins with its space, and no space may
    be followed by white space; otherwise spaces go.
    """
    pieces = pc.split_pattern(texts, " ")
    offsets = pieces.offsets.to_numpy().astype(np.int64)
    values = pieces.flatten()
    offsets = offsets - offsets[0] if len(offsets) else np.zeros(1, np.int64)
    coded = values.dictionary_encode()
    codes = coded.indices.to_numpy().copy()
    words = coded.dictionary.to_pylist()
    if keep_spaces:
        firsts = values.take(pa.array(offsets[:-1])).to_pylist()
        codes[offsets[:-1]] = len(words) + np.arange(len(firsts))
        words = [" " + w for w in words] + firsts
    return words, codes, offsets


def split_with_care(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """split_at_spaces() for any texts: runs of white space stay in one piece."""
    pieces = [SAFE_CUT.split(t) for t in texts.to_pylist()]
    coded = pa.array([p for some in pieces for p in some], pa.string()).dictionary_encode()
    return (coded.dictionary.to_pylist(), coded.indices.to_numpy(),
            np.concatenate([[0], np.cumsum([len(p) for p in pieces])]).astype(np.int64))


@lru_cache(maxsize=2)
def block_encoder(spec: str) -> BlockEncoder:
    """One encoder for each tokenizer in a Python worker, kept between its tasks."""
    return BlockEncoder(spec)


def text_blocks(batch: pa.RecordBatch, column: int, block_bytes: int,
                whole: bool = False) -> Iterator[tuple[int, pa.Array, bool]]:
    """Cut a batch into blocks of about ``block_bytes`` of text, nulls read as empty.

    Yields (first row, texts, whether the last text goes on in the next block). A text longer
    than a block is cut before spaces that follow another character, where no token crosses;
    one without such a space stays whole, and so do all if ``whole``.
    """
    texts = pc.fill_null(batch.column(column), "")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
    row = 0
    while row < len(texts):
        before = ends[row - 1] if row else 0
        stop = max(row + 1, int(np.searchsorted(ends, before + block_bytes, side="right")))
        if not whole and stop == row + 1 and ends[row] - before > block_bytes:
            text, at = texts[row].as_py(), 0
            while at < len(text):
                cut = SAFE_CUT.search(text, at + block_bytes // 2)
                end = cut.start() if cut else len(text)
                yield row, pa.array([text[at:end]]), end < len(text)
                at = end
        else:
            yield row, texts.slice(row, stop - row), False
        row = stop


def encoded_texts(batch: pa.RecordBatch, column: int, spec: str,
                  block_bytes: int = 4 << 20) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, ids of each text, all ids) for blocks of whole texts of a batch."""
    encoder, parts = block_encoder(spec), []
    for row, texts, goes_on in text_blocks(batch, column, block_bytes):
        counts, ids = encoder.encode(texts)
        if goes_on or parts:
            parts.append(ids)
            if goes_on:
                continue
            ids = np.concatenate(parts)
            counts, parts = np.array([len(ids)]), []
        yield row, counts, ids
