"""Phrases whose words occur together more often than their parts suggest.

Phrases are counted in suffix trees over words, cut at the longest phrase
length. The trees are partitioned vertically: suffixes are dealt by their first
word to groups that fit one task's memory, and a prefix too frequent for that is
dealt by one word more, up to whole phrases. Each group sorts its suffixes and
reads the count of every node from its leaves. Words and pairs of words that are
too rare to stand in any phrase end a suffix; filters of fixed size find them.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlens.llm.common import read, staged
from gridlens.llm.words import MARK, byte_table, chunks, encode

#: Characters that end a piece of text; no phrase crosses them.
BREAKS = b".,;:!?\n\x0b\x0c\r"
#: Suffixes that one group should hold.
GROUP = 1 << 20
#: Bits of a filter of frequent words or pairs, a power of 2.
FILTER_BITS = 1 << 25


def _hash(words: pa.Array) -> np.ndarray:
    """A 64-bit number for each word, the same in every task."""
    return pd.util.hash_array(np.array(words.to_pylist(), object), categorize=False)


def _by_language(batches):
    """Chunks of texts with one language each."""
    for chunk in chunks(batches, "text"):
        for lang in pc.unique(chunk.column("lang")):
            yield lang.as_py(), chunk.filter(pc.equal(chunk.column("lang"), lang)).column("text")


def _count_words(batches):
    table = byte_table(BREAKS)
    for lang, texts in _by_language(batches):
        places, words = encode(texts, table)
        counts = np.bincount(places, minlength=len(words))[1:]
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(counts), pa.string()), words.slice(1), pa.array(counts)], ["lang", "word", "n"])


def _word_hashes(batches):
    for batch in batches:
        yield pa.RecordBatch.from_arrays([pa.array(_hash(batch.column("word")).view(np.int64))], ["hash"])


def _filter_of(hashes: DataFrame) -> np.ndarray:
    """Hashes, in the only column, as FILTER_BITS bits in cells of 64."""
    bit = F.col(hashes.columns[0]).bitwiseAND(FILTER_BITS - 1)
    cells = hashes.select(F.shiftright(bit, 6).alias("cell"), F.call_function(
        "shiftleft", F.lit(1).cast("long"), bit.bitwiseAND(63).cast("int")).alias("bits"))
    cells = cells.groupBy("cell").agg(F.bit_or("bits").alias("bits")).toPandas()
    found = np.zeros(FILTER_BITS // 64, np.int64)
    found[cells["cell"]] = cells["bits"]
    return found.view(np.uint64)


def _holds(found: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes may be in a filter; those that are, always."""
    bit = hashes % np.uint64(FILTER_BITS)
    return (found[bit // 64] >> (bit % 64) & np.uint64(1)).astype(bool)


def _suffixes(texts: pa.Array, table: bytes, lang: str, filters: list[np.ndarray],
              longest: int) -> tuple[np.ndarray, pa.Array]:
    """Every place's next words as a row, 0 after the last one, and the words. Rows end
    before a rare word and, with a second filter, a rare pair; those of one word are left out."""
    places, words = encode(texts, table)
    known = _holds(filters[0], _hash(words))
    known[0] = False
    places = np.append(np.where(known[places], places, 0), np.zeros(longest, places.dtype))
    linked = np.append((places[:-1] > 0) & (places[1:] > 0), False)
    at = np.flatnonzero(linked)
    for pairs in filters[1:]:
        at = at[_holds(pairs, _prefix_hashes(np.stack([places[at], places[at + 1]], 1), words, lang)[:, 1])]
        linked[:] = False
        linked[at] = True
    reach = at[:, None] + np.arange(longest)
    rows = places[reach]
    rows[:, 1:] *= np.logical_and.accumulate(linked[reach[:, :-1]], axis=1)
    return rows, words


def _count_pairs(frequent: np.ndarray):
    def counted(batches):
        table = byte_table(BREAKS)
        for lang, texts in _by_language(batches):
            rows, words = _suffixes(texts, table, lang, [frequent], 2)
            pair, n = np.unique(_prefix_hashes(rows, words, lang)[:, 1], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pair.view(np.int64)), pa.array(n)], ["pair", "n"])
    return counted


def _prefix_hashes(rows: np.ndarray, words: pa.Array, lang: str) -> np.ndarray:
    """A number for each prefix of each row, and one for its language before them."""
    hashes = np.append(_hash(words), _hash(pa.array([lang or ""])))
    out = np.empty((len(rows), rows.shape[1] + 1), np.uint64)
    out[:, 0] = hashes[-1]
    with np.errstate(over="ignore"):
        for k in range(rows.shape[1]):
            out[:, k + 1] = (out[:, k] ^ hashes[rows[:, k]]) * np.uint64(0x9E3779B97F4A7C15)
            out[:, k + 1] ^= out[:, k + 1] >> np.uint64(29)
    return out[:, 1:]


def _large_prefixes(filters: list[np.ndarray], longest: int, share: float):
    """Prefixes that make up at least a share of some chunk's suffixes, with their numbers."""
    def found(batches):
        table = byte_table(BREAKS)
        for lang, texts in _by_language(batches):
            rows, words = _suffixes(texts, table, lang, filters, longest)
            least, hashes = max(2, share * len(rows)), _prefix_hashes(rows, words, lang)
            for k in range(longest - 1):
                prefix, place, n = np.unique(hashes[:, k], return_inverse=True, return_counts=True)
                large = n >= least
                yield pa.RecordBatch.from_arrays(
                    [pa.array(prefix[large].view(np.int64)), pa.array(n[large])], ["prefix", "n"])
                hashes = hashes[large[place]]
    return found


#: The suffixes of one chunk that go to one group: their words with MARK between them (the
#: first is empty where a suffix ends early), how deep each prefix is, and places of words.
PACKED = pa.schema([("lang", pa.string()), ("part", pa.int64()), ("names", pa.binary()),
                    ("depth", pa.binary()), ("rows", pa.binary())])


def _kind(names: list[bytes]) -> type:
    return np.uint16 if len(names) < 1 << 16 else np.uint32


def _deal(filters: list[np.ndarray], longest: int, large: np.ndarray, groups: int):
    """Suffixes of each chunk, packed by language and group."""
    def dealt(batches):
        table = byte_table(BREAKS)
        for lang, texts in _by_language(batches):
            rows, words = _suffixes(texts, table, lang, filters, longest)
            hashes = _prefix_hashes(rows, words, lang)
            depth = np.zeros(len(rows), np.int64)
            for k in range(longest - 1):
                depth += (depth == k) & np.isin(hashes[:, k], large)
            group = (hashes[np.arange(len(rows)), depth] % np.uint64(groups)).astype(np.int64)
            order = np.argsort(group, kind="stable")
            rows, depth, group = rows[order], depth[order], group[order]
            starts = np.flatnonzero(np.diff(group, prepend=-1))
            out = []
            for a, b in zip(starts, [*starts[1:], len(rows)]):
                own, coded = np.unique(rows[a:b], return_inverse=True)
                names = words.take(pa.array(own)).to_pylist()
                if own[0] == 0:
                    names[0] = b""
                out.append((lang, int(group[a]), MARK.join(names), depth[a:b].astype(np.uint8).tobytes(),
                            coded.reshape(-1, longest).T.astype(_kind(names)).tobytes()))
            yield pa.RecordBatch.from_pylist([dict(zip(PACKED.names, r)) for r in out], PACKED)
    return dealt


def _read_tree(longest: int, least: int):
    """Counts of one group's nodes: the phrases of at least two words.

    A node above the group's own prefixes is only part of its phrase's count.
    """
    def counted(packed: pd.DataFrame) -> pd.DataFrame:
        names, tables, depths = [], [], []
        for row in packed.itertuples(index=False):
            own = row.names.split(MARK)
            names += own
            tables.append((np.frombuffer(row.rows, _kind(own)).reshape(longest, -1), len(own)))
            depths.append(np.frombuffer(row.depth, np.uint8))
        # Place 0 of the group's words is the empty one.
        coded = pa.array([b"", *names], pa.binary()).dictionary_encode()
        place, words = coded.indices.to_numpy()[1:], np.array(coded.dictionary.to_pylist(), object)
        at, parts = 0, []
        for table, size in tables:
            parts.append(place[at:at + size][table])
            at += size
        rows, depth = np.concatenate(parts, axis=1), np.concatenate(depths)
        order = np.lexsort(rows[::-1])
        rows, depth = rows[:, order], depth[order]
        new = np.zeros(rows.shape[1], bool)
        new[0] = True
        phrases, counts = [], []
        for k in range(longest):
            new[1:] |= rows[k, 1:] != rows[k, :-1]
            starts = np.flatnonzero(new)
            n = np.diff(starts, append=len(new))
            keep = (rows[k, starts] > 0) & ((n >= least) | (k < np.maximum.reduceat(depth, starts)))
            if k:
                text = [words[rows[j, starts[keep]]] for j in range(k + 1)]
                phrases += [b" ".join(p).decode() for p in zip(*text)]
                counts.append(n[keep])
        return pd.DataFrame({"lang": np.full(len(phrases), packed["lang"].iloc[0], object),
                             "phrase": np.array(phrases, object), "f": np.concatenate(counts)})
    return counted


def count_phrases(texts: DataFrame, least: int, longest: int, group: int = GROUP) -> tuple[DataFrame, DataFrame]:
    """Phrases (lang, phrase, f) of up to longest words that occur least times or
    more, and the number of words (lang, n) of each language. texts has the
    columns lang and text; group is the number of suffixes that a task should hold."""
    words = staged(texts.mapInArrow(_count_words, "lang string, word binary, n long")
                   .groupBy("lang", "word").agg(F.sum("n").alias("n")), "phrase-words")
    sizes = staged(words.groupBy("lang").agg(F.sum("n").alias("n")), "phrase-sizes")
    total = sizes.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    common = words.where(F.col("n") >= least)
    frequent = _filter_of(common.select("word").mapInArrow(_word_hashes, "hash long"))
    pairs = (texts.mapInArrow(_count_pairs(frequent), "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
             .where(F.col("n") >= least).select("pair"))
    filters = [frequent, _filter_of(pairs)]
    groups = max(1, -(-total // group))
    large = (texts.mapInArrow(_large_prefixes(filters, longest, 0.25 / groups), "prefix long, n long")
             .groupBy("prefix").agg(F.sum("n").alias("n")).where(F.col("n") > group // 2).select("prefix"))
    # At most two prefixes of each length for every group's worth of words.
    large = large.toPandas()["prefix"].to_numpy(np.int64).view(np.uint64)
    packed = texts.mapInArrow(_deal(filters, longest, large, groups),
                              "lang string, part long, names binary, depth binary, rows binary")
    phrases = (packed.groupBy("lang", "part").applyInPandas(_read_tree(longest, least), "lang string, phrase string, f long")
               .groupBy("lang", "phrase").agg(F.sum("f").alias("f")).where(F.col("f") >= least))
    single = common.select("lang", F.col("word").cast("string").alias("phrase"), F.col("n").alias("f"))
    return staged(phrases.unionByName(single), "phrases"), sizes


def _part(phrase: Column, start: Column, length: Column) -> Column:
    return F.array_join(F.slice(phrase, start, length), " ")


def collocations(docs: DataFrame, least: int = 100, longest: int = 5, top: int = 2000,
                 group: int = GROUP, *, text_col: str = "text",
                 lang_col: str = "lang") -> DataFrame:
    """The top phrases of each language, by how much more often their words occur
    together than their two parts suggest: floor(1000 * a * n / (l * r)).

    A phrase of 2 to longest words that occurs at least `least` times (a) is cut
    in two where that score is lowest; l and r count its parts and n all words of
    the language. A phrase inside a longer one that occurs as often is left out.
    Columns lang, rank, phrase, a, l, r, n, score.

    Null texts are empty and a null language reads `und`; white space and
    BREAKS separate words, and A-Z are lower-cased. Texts of any length are
    handled in whole; repeated texts count each time. No texts give no rows.
    """
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"),
                        F.col(text_col).cast("string").alias("text"))
    counts, sizes = count_phrases(texts, least, longest, group)
    words = F.split("phrase", " ")
    phrases = counts.withColumn("words", words).where(F.size("words") > 1)
    cuts = (phrases.select("lang", "phrase", F.col("f").alias("a"), "words",
                           F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
            .select("lang", "phrase", "a", "k", _part(F.col("words"), F.lit(1), F.col("k")).alias("first"),
                    _part(F.col("words"), F.col("k") + 1, F.size("words") - F.col("k")).alias("rest")))
    left = counts.select("lang", F.col("phrase").alias("first"), F.col("f").alias("l"))
    right = counts.select("lang", F.col("phrase").alias("rest"), F.col("f").alias("r"))
    exact = "decimal(19,0)"
    score = F.call_function("div", (F.col("a") * 1000).cast(exact) * F.col("n").cast(exact),
                            F.col("l").cast(exact) * F.col("r").cast(exact))
    scored = (cuts.join(left, ["lang", "first"]).join(right, ["lang", "rest"]).join(sizes, "lang")
              .withColumn("score", score).groupBy("lang", "phrase", "a", "n")
              .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))
    # Every shorter phrase inside a longer one, with the longer one's count.
    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.size("words") - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.size("words") - size + 1), lambda at: _part(F.col("words"), at, size))))
    covered = (phrases.where(F.size("words") > 2).select("lang", "f", F.explode(inner).alias("phrase"))
               .groupBy("lang", "phrase").agg(F.max("f").alias("longer")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (scored.join(covered, ["lang", "phrase"], "left").where("longer IS NULL OR longer < a")
            .select("lang", "phrase", "a", "n", "cut.*").withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def run_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 strongest phrases of two to five words in each language."""
    return collocations(read(spark, root, "documents"))
