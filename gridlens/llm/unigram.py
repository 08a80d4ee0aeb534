"""Encode texts into the pieces of a unigram vocabulary, and decode them.

A text is segmented into the pieces with the highest sum of log scores, found
by Viterbi search; the pieces that start at a position come from a double-array
trie. White space is part of the pieces as a marker. A character without a
piece is spelled in byte pieces, so decoding gives back every text exactly.

No piece holds a marker or line break after another character, so the best
segmentation of a text is that of its words, one after the other. Words are
segmented once per batch, many at a time. Text without white space, such as
Chinese or encoded data, is one long word; those are searched one by one, in
time linear in their length.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm.common import read

MARKER = "▁"
#: What a character without a piece costs below the worst piece, per character.
UNKNOWN_PENALTY = 10.0
#: Characters that are segmented at once, and distinct words kept for later batches.
BLOCK_CHARS, CACHE_WORDS = 500_000, 300_000
#: Words from this length on are segmented one by one, and cached for one batch only.
LONG_WORD = 256
#: Texts that are encoded or decoded, and handed back, at once.
BATCH = 256

_BYTE = re.compile(r"<0x([0-9A-F]{2})>")
#: A line break, or markers with what follows them up to the next marker.
_WORDS = re.compile(f"\n|{MARKER}*[^{MARKER}\n]+|{MARKER}+")


@dataclass
class DoubleArray:
    """A trie over characters: from node s, character c leads to t = base[s] + c
    if check[t] == s. value[t] is the piece that ends there, or -1."""

    base: np.ndarray
    check: np.ndarray
    value: np.ndarray

    @classmethod
    def build(cls, pieces: list[tuple[list[int], int]]) -> DoubleArray:
        """pieces: characters (1 up) and id of each piece."""
        children: list[dict[int, int]] = [{}]
        ends = [-1]
        for codes, piece in pieces:
            node = 0
            for c in codes:
                if c not in children[node]:
                    children[node][c] = len(children)
                    children.append({})
                    ends.append(-1)
                node = children[node][c]
            ends[node] = piece
        width = 1 + max((c for codes, _ in pieces for c in codes), default=0)
        # Wide nodes take the next place that fits, going up; single children then fill the gaps.
        free, place, cursor, gap = np.ones(4 * (len(children) + width), bool), {}, 1, 1
        for node in sorted(range(len(children)), key=lambda n: -len(children[n])):
            codes = np.array(sorted(children[node]), np.int64)
            if len(codes) > 1:
                while not free[cursor + codes].all():
                    cursor += 1
                place[node] = cursor
            elif len(codes):
                gap = max(gap, int(codes[0]) + 1)
                while not free[gap]:
                    gap += 1
                place[node] = gap - int(codes[0])
            if len(codes):
                free[place[node] + codes] = False
            if cursor + 2 * width > len(free):
                free = np.append(free, np.ones(len(free), bool))
        size = len(free) + width
        base, check, value = (np.full(size, x, np.int32) for x in (0, -1, -1))
        stack = [(0, 0)]
        while stack:
            node, slot = stack.pop()
            value[slot] = ends[node]
            base[slot] = place.get(node, 0)
            for c, child in children[node].items():
                check[base[slot] + c] = slot
                stack.append((child, int(base[slot]) + c))
        return cls(base, check, value)


class Unigram:
    """A vocabulary of (piece, score), in id order.

    Pieces <0x00> to <0xFF> are the byte pieces and must all be there; pieces
    in angle brackets that are no byte, such as <s>, never match text.
    """

    def __init__(self, pieces: Iterable[tuple[str, float]]):
        self.pieces = list(pieces)
        self.byte_id, texts = {}, {}
        for i, (piece, _) in enumerate(self.pieces):
            if m := _BYTE.fullmatch(piece):
                self.byte_id[int(m[1], 16)] = i
            elif piece and not re.fullmatch("<.+>", piece):
                texts.setdefault(piece, i)
        if len(self.byte_id) < 256:
            raise ValueError("the vocabulary lacks byte pieces")
        if bad := [p for p in texts if re.search(f"[^{MARKER}]{MARKER}", p) or "\n" in p]:
            raise ValueError(f"pieces must not go beyond a word: {bad[:3]}")
        letters = sorted({c for p in texts for c in p})
        self.code = np.zeros(0x110000, np.int32)
        self.code[[ord(c) for c in letters]] = np.arange(1, len(letters) + 1)
        self.trie = DoubleArray.build([([int(self.code[ord(c)]) for c in p], i)
                                       for p, i in texts.items()])
        self.score = np.array([s for _, s in self.pieces], float)
        self.longest = max(map(len, texts), default=0)
        self.unknown = min((self.score[i] for i in texts.values()), default=0.0) - UNKNOWN_PENALTY
        self.cache: dict[str, bytes] = {}  # ids as 32-bit numbers
        self.raw = [bytes([b]) if (b := self._byte(p)) is not None else
                    b"" if re.fullmatch("<.+>", p) else p.replace(MARKER, " ").encode()
                    for p, _ in self.pieces]

    @staticmethod
    def _byte(piece: str) -> int | None:
        m = _BYTE.fullmatch(piece)
        return int(m[1], 16) if m else None

    @classmethod
    def parse(cls, model: bytes) -> Unigram:
        """The pieces of a SentencePiece model, given as its file's content.

        Merge vocabularies score pieces by negative rank; those ranks become log
        probabilities by Zipf's law. Models that normalise texts, or put no
        marker first, are refused.
        """
        from sentencepiece import sentencepiece_model_pb2 as pb

        proto = pb.ModelProto()
        proto.ParseFromString(model)
        rules = proto.normalizer_spec
        if (rules.precompiled_charsmap or rules.remove_extra_whitespaces
                or not rules.add_dummy_prefix or not rules.escape_whitespaces):
            raise ValueError("the model changes texts before it splits them, so they would not come back")
        pieces = [(p.piece, p.score) for p in proto.pieces]
        if proto.trainer_spec.model_type == pb.TrainerSpec.BPE:
            pieces = [(p, -float(np.log(2 - s)) if s > -1e8 else s) for p, s in pieces]
        return cls(pieces)

    def _segment(self, words: list[str]) -> None:
        """Viterbi search over many words at once; adds their ids to the cache."""
        sizes = np.array([len(w) for w in words])
        width = int(sizes.max())
        points = np.zeros((len(words), width), np.int64)
        points[np.arange(width) < sizes[:, None]] = np.frombuffer(
            "".join(words).encode("utf-32-le", "surrogatepass"), "<u4")
        codes = self.code[points]
        best = np.full((len(words), width + 1), -np.inf)
        best[:, 0] = 0
        came, piece = (np.zeros((len(words), width + 1), np.int32) for _ in range(2))

        def offer(rows, start, end, score, which):
            better = score > best[rows, end]
            rows = rows[better]
            best[rows, end], came[rows, end], piece[rows, end] = score[better], start, which[better]

        for start in range(width):
            rows = np.flatnonzero(sizes > start)
            offer(rows, start, start + 1, best[rows, start] + self.unknown, np.full(len(rows), -1))
            node = np.zeros(len(rows), np.int32)
            for end in range(start + 1, min(start + self.longest, width) + 1):
                code = codes[rows, end - 1]
                to = self.trie.base[node] + code
                go = (code > 0) & (self.trie.check[to] == node)
                rows, node = rows[go], to[go]
                if not len(rows):
                    break
                which = self.trie.value[node]
                whole = which >= 0
                offer(rows[whole], start, end, best[rows[whole], start] + self.score[which[whole]],
                      which[whole])
        came, piece = came.tolist(), piece.tolist()
        for row, word in enumerate(words):
            self.cache[word] = self._path(word, came[row], piece[row])

    def _path(self, word: str, came: Sequence[int], piece: Sequence[int]) -> bytes:
        """The ids on the best way to the word's end. came and piece tell, for
        each position, where the last piece before it starts and which it is."""
        out, end = [], len(word)
        while end:
            start, which = came[end], piece[end]
            if which >= 0:
                out.append(which)
            else:
                out.extend(self.byte_id[b] for b in reversed(word[start:end].encode("utf-8")))
            end = start
        return array("i", out[::-1]).tobytes()

    def _matches(self, codes: np.ndarray, first: int, last: int) -> tuple[list[int], ...]:
        """Start, end and id of all pieces that start in [first, last), in that order."""
        start, node = np.arange(first, last), np.zeros(last - first, np.int32)
        found = []
        for size in range(1, self.longest + 1):
            inside = start + size <= len(codes)
            start, node = start[inside], node[inside]
            code = codes[start + size - 1]
            to = self.trie.base[node] + code
            go = (code > 0) & (self.trie.check[to] == node)
            start, node = start[go], to[go]
            if not len(start):
                break
            whole = self.trie.value[node] >= 0
            found.append(np.stack([start[whole], start[whole] + size, self.trie.value[node[whole]]]))
        if not found:
            return [], [], []
        every = np.concatenate(found, axis=1)
        return tuple(every[:, np.argsort(every[0], kind="stable")].tolist())

    def _segment_long(self, word: str) -> None:
        """Viterbi search over one long word; adds its ids to the cache."""
        codes = self.code[np.frombuffer(word.encode("utf-32-le", "surrogatepass"), "<u4")]
        n = len(codes)
        best = array("d", [-np.inf]) * (n + 1)
        came, piece = array("i", [0]) * (n + 1), array("i", [-1]) * (n + 1)
        best[0], unknown, scores = 0.0, self.unknown, self.score.tolist()
        for first in range(0, n, BLOCK_CHARS):
            last = min(first + BLOCK_CHARS, n)
            reached = first - 1  # the position whose pieces are being offered
            for start, end, which in zip(*self._matches(codes, first, last)):
                while reached < start:
                    reached += 1
                    if best[reached] + unknown > best[reached + 1]:
                        best[reached + 1], came[reached + 1], piece[reached + 1] = (
                            best[reached] + unknown, reached, -1)
                score = best[start] + scores[which]
                if score > best[end]:
                    best[end], came[end], piece[end] = score, start, which
            for at in range(reached + 1, last):
                if best[at] + unknown > best[at + 1]:
                    best[at + 1], came[at + 1], piece[at + 1] = best[at] + unknown, at, -1
        self.cache[word] = self._path(word, came, piece)

    def encode_batch(self, texts: Iterable[str | None]) -> list[np.ndarray]:
        """Ids of each text. A marker character that the text itself holds is
        spelled in bytes, so that it comes back as such."""
        split = []
        for text in texts:
            parts = (text or "").split(MARKER)
            split.append([_WORDS.findall(MARKER + parts[0].replace(" ", MARKER)) if text else []])
            for part in parts[1:]:
                split[-1] += [None, _WORDS.findall(part.replace(" ", MARKER))]
        if len(self.cache) > CACHE_WORDS:
            self.cache.clear()
        new = sorted({w for text in split for part in text if part for w in part}
                     - self.cache.keys(), key=len)
        long = []
        while new and len(new[-1]) >= LONG_WORD:
            long.append(new.pop())
            self._segment_long(long[-1])
        while new:  # the longest first, so that words of a block are of like length
            rows = max(1, BLOCK_CHARS // len(new[-1]))
            self._segment(new[-rows:])
            del new[-rows:]
        marker = np.array([self.byte_id[b] for b in MARKER.encode()], np.int32).tobytes()
        find = self.cache.__getitem__
        ids = [np.frombuffer(b"".join(marker if part is None else b"".join(map(find, part))
                                      for part in text), np.int32) for text in split]
        for word in long:
            del self.cache[word]
        return ids

    def decode(self, ids: Iterable[int]) -> str:
        """The text of the ids, without the marker that encoding puts first."""
        text = b"".join(map(self.raw.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if text.startswith(" ") else text


@lru_cache(maxsize=2)
def _vocabulary(model: bytes) -> Unigram:
    """Built once in each worker process."""
    return Unigram.parse(model)


def encode_texts(text: Column, model: bytes) -> Column:
    """Texts as arrays of piece ids; null and empty texts give empty arrays.

    model is the content of a SentencePiece model file, which goes with the
    tasks, so executors need not see the file.
    """
    @F.pandas_udf("array<int>")
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        vocabulary = _vocabulary(model)
        for texts in batches:
            for i in range(0, len(texts), BATCH):
                yield pd.Series(vocabulary.encode_batch(texts[i:i + BATCH]), dtype=object)
    return encoded(text)


def decode_ids(ids: Column, model: bytes) -> Column:
    """Arrays of piece ids as texts; null and empty arrays give empty texts."""
    @F.pandas_udf("string")
    def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        vocabulary = _vocabulary(model)
        for rows in batches:
            for i in range(0, len(rows), BATCH):
                yield pd.Series([vocabulary.decode(() if r is None else r)
                                 for r in rows[i:i + BATCH]], dtype=object)
    return decoded(ids)


def read_model(folder: str | None = None, name: str = "piece_bpe_32k.model") -> bytes:
    """A model file of a folder on the driver, by default that in TOKENIZER_DIR."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()


def encode_documents(docs: DataFrame, model: bytes, text_col: str = "text") -> DataFrame:
    """docs with its text column replaced by token_ids and n_tokens."""
    return (docs.withColumn("token_ids", encode_texts(F.col(text_col), model))
            .withColumn("n_tokens", F.size("token_ids")).drop(text_col))


def run_unigram(spark: SparkSession, root: str) -> DataFrame:
    """Every document as piece ids, and whether decoding them gives back the text."""
    model = read_model()
    ids = encode_texts(F.col("text"), model)
    encoded = read(spark, root, "documents").select("doc_id", "text", ids.alias("token_ids"))
    return encoded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids",
        (decode_ids(F.col("token_ids"), model) == F.coalesce("text", F.lit(""))).alias("lossless"))
