"""Near duplicates by SimHash: fingerprints that differ in few bits.

The distinct fingerprints form a binary trie. Its upper levels are dealt out:
a task gets a pair of subtrees whose paths differ in no more bits than allowed.
There the two subtrees are walked together, adding up differing bits and
leaving a pair of nodes as soon as the sum exceeds the budget.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm.common import read, staged
from gridlens.llm.components import connected_components, local_components

#: Fingerprints that a subtree should hold, and at most twice as many.
SUBTREE = 8192
#: Levels of the trie that are dealt out at most, so that the table of subtrees stays small.
MAX_LEVELS = 16
#: Pairs of nodes with so few pairs of fingerprints are compared outright.
LEAF_PAIRS = 1 << 14

_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(float)


def simhash(text: bytes | None, shingle: int, seed: int) -> int:
    """The 64-bit fingerprint of a UTF-8 text.

    Words are split at ASCII white space and lower-cased in A-Z. A text with
    fewer words than a shingle is one shingle; one without words has
    fingerprint 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    parts = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    digest, join = xxhash.xxh64_intdigest, b" ".join
    hashes = np.fromiter((digest(join(p), seed) for p in parts), np.uint64)
    spread = hashes.view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)
    ones = np.bincount(spread.ravel(), minlength=2048).reshape(8, 256) @ _BITS
    return int(np.packbits(ones.ravel() * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprint(text: Column, shingle: int, seed: int = 42) -> Column:
    """simhash as a column of signed longs."""
    @F.pandas_udf("long")
    def hashed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(np.array([simhash(t, shingle, seed) for t in texts],
                                     np.uint64).view(np.int64))
    return hashed(text.cast("binary"))


def _close(a: np.ndarray, b: np.ndarray, level: int, differing: int, budget: int,
           same: bool) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of a and b, sorted fingerprints, that differ in at most budget bits.

    The first level bits of all a agree, as do those of all b, and the two
    differ in differing of them. If a and b are the same, each pair comes once.
    """
    found = [np.empty((2, 0), np.int64)]
    nodes = [(0, len(a), 0, len(b), level, differing)]
    while nodes:
        a0, a1, b0, b1, level, differing = nodes.pop()
        if differing > budget or a0 == a1 or b0 == b1:
            continue
        if (a1 - a0) * (b1 - b0) <= LEAF_PAIRS or level == 64:
            near = np.bitwise_count(a[a0:a1, None] ^ b[None, b0:b1]) <= budget
            i, j = np.nonzero(near)
            found.append(np.stack([i + a0, j + b0]))
            continue
        bit = np.uint64(1 << (63 - level))
        am = a0 + int(np.count_nonzero((a[a0:a1] & bit) == 0))
        bm = b0 + int(np.count_nonzero((b[b0:b1] & bit) == 0))
        nodes += [(a0, am, b0, bm, level + 1, differing), (am, a1, bm, b1, level + 1, differing),
                  (a0, am, bm, b1, level + 1, differing + 1)]
        if not (same and a0 == b0):
            nodes.append((am, a1, b0, bm, level + 1, differing + 1))
    i, j = np.concatenate(found, axis=1)
    return i, j


def _links(budget: int, levels: int):
    def joined(pair: pd.DataFrame) -> pd.DataFrame:
        pair = pair.sort_values("path")
        path = pair["path"].to_numpy().view(np.uint64)
        order = np.argsort(path, kind="stable")
        path, ids, part = path[order], pair["id"].to_numpy()[order], pair["part"].to_numpy()[order]
        first = part == part.min()
        a = np.flatnonzero(first)
        b = a if first.all() else np.flatnonzero(~first)
        top = int(path[a[0]] ^ path[b[0]]) >> (64 - levels) if levels else 0
        i, j = _close(path[a], path[b], levels, top.bit_count(), budget, a is b)
        root = local_components(len(path), a[i], b[j])
        linked = root != np.arange(len(path))
        return pd.DataFrame({"a": ids[linked], "b": ids[root[linked]]})
    return joined


def fingerprint_links(prints: DataFrame, max_distance: int) -> DataFrame:
    """Links (a, b) between ids that connect all fingerprints within max_distance.

    prints has one row (fingerprint, id) for each distinct fingerprint. Not
    every close pair is linked directly, but its two ends are always connected.
    """
    ones = prints.agg(F.count("*").alias("n"), *[
        F.sum(F.shiftrightunsigned("fingerprint", i).bitwiseAND(1)).alias(f"b{i}")
        for i in range(64)]).first()
    n = ones["n"]
    levels = min(MAX_LEVELS, max(0, math.ceil(math.log2(max(n, 1) / SUBTREE))))
    # The evenest bits come first, so that the subtrees are of like size.
    order = sorted(range(64), key=lambda i: (abs(2 * (ones[f"b{i}"] or 0) - n), i))
    path = F.lit(0).cast("long")
    for level, i in enumerate(order):
        bit = F.shiftrightunsigned("fingerprint", i).bitwiseAND(1)
        path = path.bitwiseOR(F.shiftleft(bit, 63 - level))
    top = F.shiftrightunsigned("path", 64 - levels) if levels else F.lit(0).cast("long")
    rows = staged(prints.select("id", path.alias("path")).withColumn("tree", top), "trie")
    # A subtree that is still large is split into blocks by hash.
    trees = rows.groupBy("tree").agg(F.ceil(F.count("*") / (2 * SUBTREE)).alias("blocks"))
    blocks = staged(trees, "trie-blocks")
    flips = [0, *[sum(1 << i for i in c) for k in range(1, max_distance + 1)
                  for c in combinations(range(levels), k)]]
    other = blocks.select(F.col("tree").alias("other"), F.col("blocks").alias("other_blocks"))
    part, partner = F.struct("tree", "block"), F.struct("other", "other_block")
    pairs = (
        blocks.withColumn("flip", F.explode(F.array(*[F.lit(f).cast("long") for f in flips])))
        .withColumn("other", F.col("tree").bitwiseXOR(F.col("flip"))).join(other, "other")
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("other_block", F.explode(F.sequence(F.lit(0), F.col("other_blocks") - 1)))
        .select("tree", "block", *[F.when(part <= partner, x).otherwise(y).alias(name)
                                   for name, x, y in (("t1", F.col("tree"), F.col("other")),
                                                      ("k1", F.col("block"), F.col("other_block")),
                                                      ("t2", F.col("other"), F.col("tree")),
                                                      ("k2", F.col("other_block"), F.col("block")))])
    )
    dealt = (
        rows.join(F.broadcast(blocks), "tree")  # at most 2 ** MAX_LEVELS rows
        .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks"))).drop("blocks")
        .join(pairs, ["tree", "block"])
        .withColumn("part", ((F.col("tree") != F.col("t1")) | (F.col("block") != F.col("k1")))
                    .cast("int"))
    )
    return dealt.groupBy("t1", "k1", "t2", "k2").applyInPandas(
        _links(max_distance, levels), "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 3, max_distance: int = 2, *,
                    id_col: str = "doc_id", text_col: str = "text", seed: int = 42) -> DataFrame:
    """Rows (id, fingerprint, component_id), one for each row of docs.

    Documents are linked if their fingerprints differ in at most max_distance
    bits; component_id is the smallest id that links lead to. ids are longs. Null
    and empty texts have fingerprint 0. A row without an id gets the component of
    its fingerprint, or null if no document with an id has or links to it.
    """
    prints = staged(docs.select(F.col(id_col).cast("long").alias("id"),
                                fingerprint(F.col(text_col), shingle, seed).alias("fingerprint")),
                    "fingerprints")
    distinct = staged(prints.where("id IS NOT NULL").groupBy("fingerprint")
                      .agg(F.min("id").alias("id")), "distinct-fingerprints")
    parts = connected_components(fingerprint_links(distinct, max_distance))
    classes = distinct.join(parts, distinct["id"] == parts["node"], "left").select(
        "fingerprint", F.coalesce("component", "id").alias("component_id"))
    return prints.join(classes, "fingerprint", "left").select("id", "fingerprint", "component_id")


def keep_one(docs: DataFrame, shingle: int = 3, max_distance: int = 2, *,
             id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """docs with one document of each group of near duplicates: the smallest id.

    Rows without an id stay. Rows that share an id count as one document, and
    stay or go together.
    """
    found = near_duplicates(docs, shingle, max_distance, id_col=id_col, text_col=text_col)
    surplus = found.where("id != component_id").select(F.col("id").alias(id_col)).distinct()
    return docs.join(surplus, id_col, "left_anti").select(*docs.columns)


def run_simhash(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: three-word
    shingles, two differing bits at most."""
    found = near_duplicates(read(spark, root, "documents").select("doc_id", "text"))
    return found.select(F.col("id").alias("doc_id"),
                        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        "component_id")
