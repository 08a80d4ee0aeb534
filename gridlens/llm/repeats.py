"""Remove long strings that a corpus repeats, byte for byte.

A byte goes if a string of the wanted length that covers it also starts
anywhere else. To bring equal strings together, each string is sent to its
anchor: the hash of its least 32-byte part, which equal strings share. Strings
that start next to each other mostly have the same anchor and travel as one
piece of text. Only pieces whose anchor occurs again are compared: a suffix
array over them, built by two-stage sorting, puts equal strings side by side,
where their common prefix shows. Pieces of an anchor with more text than one array
should hold are first split, so that equal strings stay together.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlens.llm.common import read, staged

#: Bytes whose hash can be an anchor.
GRAM = 32
#: Strings of one piece at most, and bytes of a text that are hashed at once.
PIECE, CHUNK = 4096, 1 << 22
#: Bytes of the pieces that one suffix array should hold.
ARRAY_BYTES = 2_000_000
#: Strings in a part of a split piece, from the first splitting to the last.
WIDTHS = (32, 1)


def _words(raw: np.ndarray, offset: int, count: int, kind: str) -> np.ndarray:
    """The eight bytes from each of count positions on, as numbers."""
    return np.ndarray(count, kind, raw, offset, (1,))


def _anchors(raw: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every 32-byte part, and for each string where its least part starts."""
    grams, width = len(raw) - GRAM + 1, length - GRAM + 1
    h = np.zeros(grams, np.uint64)
    for offset in range(0, GRAM, 8):
        h = (h ^ _words(raw, offset, grams, "<u8")) * np.uint64(0x9E3779B97F4A7C15)
        h ^= h >> np.uint64(31)
    # The upper bits decide; the position makes the first of equal ones the least.
    ranked = (h & ~np.uint64(0xFFFFFF)) | np.arange(grams, dtype=np.uint64)
    rows = np.full(-(-grams // width) * width, np.uint64(2 ** 64 - 1))
    rows[:grams] = ranked
    rows = rows.reshape(-1, width)
    ahead = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(rows, axis=1).ravel()
    count = len(raw) - length + 1
    least = np.minimum(ahead[:count], behind[width - 1:width - 1 + count]) & np.uint64(0xFFFFFF)
    return h, least.astype(np.int64)


def anchored(text: bytes, length: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring strings with one anchor: anchor, start, number of
    strings, and whether the run itself may hold equal strings."""
    found = []
    for first in range(0, max(0, len(text) - length + 1), CHUNK):
        raw = np.frombuffer(text[first:first + CHUNK + length - 1], np.uint8)
        h, least = _anchors(raw, length)
        count = len(least)
        anchor = h[least]
        new = np.append(True, anchor[1:] != anchor[:-1])
        moved = np.append(False, least[1:] != least[:-1]) & ~new
        new[::PIECE] = True
        start = np.flatnonzero(new)
        found.append((anchor[start].view(np.int64), start + first, np.diff(np.append(start, count)),
                      np.logical_or.reduceat(moved, start)))
    if not found:
        return tuple(np.empty(0, t) for t in (np.int64, np.int64, np.int64, bool))
    return tuple(np.concatenate(part) for part in zip(*found))


def parts(piece: bytes, length: int, width: int) -> list[tuple[int, int, int]]:
    """A piece split into parts of up to width neighbouring strings: key, start and
    number of strings.

    Which strings make a part follows from how far their anchor is from their start.
    All that could be in it hold the same bytes in the middle, whose hash is the key.
    So equal strings have equal keys, wherever they are.
    """
    least = _anchors(np.frombuffer(piece, np.uint8), length)[1]
    middle = least - (least - np.arange(len(least))) // width * width
    start = np.flatnonzero(np.append(True, middle[1:] != middle[:-1]))
    keys = [hashlib.blake2b(piece[m:m + length - width + 1], digest_size=8).digest() for m in middle[start]]
    return list(zip(np.frombuffer(b"".join(keys), np.int64).tolist(), start.tolist(),
                    np.diff(np.append(start, len(least))).tolist()))


class _Hashes:
    """Hashes of any part of a text: a sum of the bytes' random values times powers
    of an odd number, scaled back to the first power."""

    def __init__(self, text: np.ndarray):
        mixed = np.random.default_rng(3).integers(0, 1 << 63, 256).astype(np.uint64)
        odd = 0x9E3779B97F4A7C15
        up, self.down = (np.append(np.uint64(1), np.cumprod(np.full(len(text) - 1, np.uint64(x))))
                         for x in (odd, pow(odd, -1, 1 << 64)))
        self.sums = np.append(np.uint64(0), np.cumsum(mixed[text] * up))

    def of(self, start: np.ndarray, length: int) -> np.ndarray:
        return (self.sums[start + length] - self.sums[start]) * self.down[start]


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Positions of text (bytes) ordered by the depth bytes that follow; ties in any order.

    Only suffixes smaller than their successors are sorted directly. The others
    follow from a scan: each sorted suffix puts the one before it, if larger, at
    the front of its first byte's bucket.
    """
    n = len(text)
    step = np.append(np.sign(text[:-1].astype(np.int16) - text[1:]), 1)
    at = np.where(step != 0, np.arange(n), n - 1)
    larger = step[np.minimum.accumulate(at[::-1])[::-1]] > 0
    padded = np.append(text, np.zeros(2 * depth + 16, np.uint8))
    words, hashes = _words(padded, 0, len(padded) - 7, ">u8"), _Hashes(padded)

    # Sort groups of suffixes by eight bytes at a time, from where their members first
    # differ: hashes of ever shorter parts tell how far a group agrees.
    small = np.flatnonzero(~larger)
    group, open_, agreed = np.zeros(len(small), np.int64), np.arange(len(small)), 0
    steps = [8 << k for k in range((depth // 8).bit_length())][::-1]
    while len(open_):
        word = words[small[open_] + agreed].astype(np.uint64)
        order = np.lexsort((word, group[open_]))
        small[open_], word, own = small[open_][order], word[order], group[open_]
        new = np.append(True, (own[1:] != own[:-1]) | (word[1:] != word[:-1]))
        first = np.flatnonzero(new)
        size = np.diff(np.append(first, len(open_)))
        group[open_] = np.repeat(open_[first], size)
        several = np.repeat(size > 1, size)
        open_, agreed = open_[several], (agreed + np.zeros(len(several), np.int64))[several] + 8
        size = size[size > 1]
        first = np.cumsum(size) - size
        for step in steps if len(open_) else ():
            # No group needs to agree in more than depth bytes.
            part = hashes.of(small[open_] + np.minimum(agreed, depth), step)
            same = np.minimum.reduceat(part, first) == np.maximum.reduceat(part, first)
            agreed += step * np.repeat(same, size)
        differ = agreed < depth
        open_, agreed = open_[differ], agreed[differ]

    totals = np.bincount(text, minlength=256)
    ends = np.cumsum(totals)
    front = ends - totals
    direct = ends - np.bincount(text[small], minlength=256)
    out = np.empty(n, np.int64)
    out[np.repeat(direct - np.append(0, np.cumsum(ends - direct)[:-1]), ends - direct)
        + np.arange(len(small))] = small

    def induce(batch: np.ndarray) -> None:
        before = batch[batch > 0] - 1
        before = before[larger[before]]
        first = text[before]
        order = np.argsort(first, kind="stable")
        counts = np.bincount(first, minlength=256)
        shift = front - (np.cumsum(counts) - counts)
        out[shift[first[order]] + np.arange(len(order))] = before[order]
        front[:] += counts

    induce(np.array([n]))
    for byte in range(256):
        done = ends[byte] - totals[byte]
        while done < front[byte]:
            done, batch = front[byte], out[done:front[byte]]
            induce(batch)
        induce(out[direct[byte]:ends[byte]])
    return out


def repeated_starts(pieces: list[bytes], length: int) -> list[np.ndarray]:
    """For each piece, whether the string at each start occurs again in any piece."""
    text = np.frombuffer(b"\0".join(pieces), np.uint8)
    sizes = np.array([len(p) for p in pieces])
    begins = np.cumsum(np.append(0, sizes[:-1] + 1))
    whole = np.zeros(len(text), bool)
    for begin, size in zip(begins, sizes):
        whole[begin:begin + size - length + 1] = True
    order = suffix_array(text, length)
    order = order[whole[order]]
    # Neighbours with a common prefix of that length: the first bytes sort out most others.
    same = np.arange(len(order) - 1)
    word = _words(text, 0, len(text) - 7, "<u8")
    for offset in (0, length // 2, length - 8):
        same = same[word[order[same] + offset] == word[order[same + 1] + offset]]
    strings = np.lib.stride_tricks.sliding_window_view(text, length)
    equal = [(strings[order[part]] == strings[order[part + 1]]).all(axis=1)
             for part in np.array_split(same, len(same) // 10_000 + 1)]
    same = same[np.concatenate(equal)]
    again = np.zeros(len(text), bool)
    again[order[same]] = again[order[same + 1]] = True
    return [again[b:b + s - length + 1] for b, s in zip(begins, sizes)]


def _runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of true flags begin and end."""
    edge = np.flatnonzero(np.diff(np.concatenate([[0], flags.astype(np.int8), [0]])))
    return edge[::2], edge[1::2]


def _compare(length: int):
    def compared(rows: pd.DataFrame) -> pd.DataFrame:
        """Ranges of repeated starts per piece. A piece that occurs twice is repeated
        throughout, and sorted only if others with its anchor occur once."""
        single = set(rows["anchor"][rows["copies"] == 1])
        sort = rows["anchor"].isin(single).to_numpy()
        flags = iter(repeated_starts(list(rows["piece"][sort]), length)) if sort.any() else iter(())
        out = []
        for anchor, name, copies, piece, sorted_ in zip(
                rows["anchor"], rows["name"], rows["copies"], rows["piece"], sort):
            again = next(flags) if sorted_ else None
            if copies > 1:
                again = np.ones(len(piece) - length + 1, bool)
            out += [(anchor, name, int(a), int(b)) for a, b in zip(*_runs(again))]
        return pd.DataFrame(out, columns=["anchor", "name", "low", "high"])
    return compared


def _split(length: int, width: int):
    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The parts of pieces, each with the piece and the place it comes from."""
        names, rows, held = ["anchor", "piece", "copies", "of_anchor", "of_name", "first"], [], 0
        for batch in batches:
            for anchor, name, copies, piece in zip(batch["anchor"], batch["name"], batch["copies"], batch["piece"]):
                for key, start, strings in parts(piece, length, width):
                    rows.append((key, piece[start:start + strings + length - 1], copies, anchor, name, start))
                    held += strings + length
                if held > CHUNK:
                    yield pd.DataFrame(rows, columns=names)
                    rows, held = [], 0
        yield pd.DataFrame(rows, columns=names)
    return split


def _distinct(pieces: DataFrame) -> DataFrame:
    return staged(pieces.groupBy("anchor", "name").agg(
        F.first("piece").alias("piece"), F.sum("copies").alias("copies")), "distinct-pieces")


def _again(pieces: DataFrame, length: int, widths: tuple[int, ...] = WIDTHS) -> DataFrame:
    """Rows (anchor, name, again) of distinct pieces (anchor, name, piece, copies): the
    ranges of starts whose strings occur again under the same anchor.

    Strings of an anchor with too much text are split by what equal strings share, first
    roughly and then one by one, where equal ones are a single piece.
    """
    sizes = pieces.groupBy("anchor").agg(F.sum(F.octet_length("piece")).alias("bytes"))
    large = staged(sizes.where(F.col("bytes") > ARRAY_BYTES).select("anchor"), "large-anchors")
    split = bool(widths) and not large.isEmpty()
    small = pieces.join(large, "anchor", "left_anti") if split else pieces
    total = small.agg(F.sum(F.octet_length("piece"))).first()[0] or 0
    ranges = (small.groupBy(F.pmod(F.xxhash64("anchor"), F.lit(max(1, math.ceil(total / ARRAY_BYTES)))))
              .applyInPandas(_compare(length), "anchor long, name string, low long, high long"))
    if split:
        cut = staged(pieces.join(large, "anchor").mapInPandas(
            _split(length, widths[0]), "anchor long, piece binary, copies long, of_anchor long, of_name string, "
                                       "first long").withColumn("name", F.md5("piece")), "parts")
        found = cut.drop("piece").join(_again(_distinct(cut), length, widths[1:]), ["anchor", "name"])
        found = found.select(F.col("of_anchor").alias("anchor"), F.col("of_name").alias("name"), F.inline(
            F.transform("again", lambda r: F.struct((F.col("first") + r["low"]).alias("low"),
                                                    (F.col("first") + r["high"]).alias("high")))))
        # Ranges of neighbouring parts that touch make one.
        order = Window.partitionBy("anchor", "name").orderBy("low")
        opens = F.coalesce((F.lag("high").over(order) != F.col("low")).cast("int"), F.lit(1))
        ranges = ranges.unionByName(
            found.withColumn("opens", opens).withColumn("run", F.sum("opens").over(order))
            .groupBy("anchor", "name", "run").agg(F.min("low").alias("low"), F.max("high").alias("high")).drop("run"))
    return ranges.groupBy("anchor", "name").agg(F.collect_list(F.struct("low", "high")).alias("again"))


def repeated_ranges(docs: DataFrame, length: int, text_col: str = "text") -> DataFrame:
    """Rows (text_name, ranges): by MD5 of the text, ranges (start, end) of bytes
    that repeated strings cover. Ranges may overlap."""
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    long = docs.select(text.alias("text")).where(F.octet_length("text") >= length)
    long = long.select(F.md5("text").alias("text_name"), "text")

    def anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for i in range(0, len(rows), 256):
                part = rows.iloc[i:i + 256]
                runs = [anchored(t, length) for t in part["text"]]
                yield pd.DataFrame({
                    "text_name": np.repeat(part["text_name"].to_numpy(), [len(r[0]) for r in runs]),
                    **{name: np.concatenate([r[k] for r in runs])
                       for k, name in enumerate(("anchor", "start", "strings", "within"))}})

    runs = staged(long.mapInPandas(
        anchors, "text_name string, anchor long, start long, strings long, within boolean"), "anchors")
    shared = (runs.groupBy("anchor").agg(F.count("*").alias("n"), F.max("within").alias("within"))
              .where("n > 1 OR within").select("anchor"))
    wanted = (runs.join(shared, "anchor").select("text_name", "anchor", "start", "strings").distinct()
              .groupBy("text_name").agg(F.collect_list(F.struct("anchor", "start", "strings"))
                                        .alias("runs")))
    # Equal texts are counted, and compared once.
    texts = long.groupBy("text_name").agg(F.first("text").alias("text"), F.count("*").alias("copies"))
    cut = texts.join(wanted, "text_name").select("text_name", "text", "copies",
                                                 F.explode("runs").alias("run"))
    piece = F.substring(F.col("text"), (F.col("run.start") + 1).cast("int"),
                        (F.col("run.strings") + length - 1).cast("int"))
    places = staged(cut.select("text_name", "copies", F.col("run.anchor").alias("anchor"),
                               F.col("run.start").alias("start"), piece.alias("piece"))
                    .withColumn("name", F.md5("piece")), "pieces")
    # One row for each distinct piece, so that places shared by many texts meet one row.
    ranges = _again(_distinct(places), length)
    moved = F.transform("again", lambda r: F.struct(
        (F.col("start") + r["low"]).alias("start"), (F.col("start") + r["high"] + length - 1).alias("end")))
    return (places.drop("piece").join(ranges, ["anchor", "name"]).groupBy("text_name")
            .agg(F.flatten(F.collect_list(moved)).alias("ranges")))


def remove_repeats(docs: DataFrame, length: int = 400, *, text_col: str = "text") -> DataFrame:
    """docs with kept (the remaining bytes) and removed (the ranges cut out, in order).

    Texts count as UTF-8 bytes; null counts as empty. A string counts as repeated
    if it starts twice anywhere, in one text or in two, judged before anything is
    removed; so every copy goes. Texts shorter than length stay whole. Columns of
    docs named kept or removed are replaced. length is at least 40.
    """
    if length < GRAM + 8:
        raise ValueError(f"length must be at least {GRAM + 8}")

    @F.pandas_udf("kept binary, removed array<struct<start:long,end:long>>")
    def cut(texts: pd.Series, ranges: pd.Series) -> pd.DataFrame:
        kept, removed = [], []
        for text, own in zip(texts, ranges):
            spans = []
            for start, end in sorted((r["start"], r["end"]) for r in (own if own is not None else ())):
                if spans and start <= spans[-1][1]:
                    spans[-1][1] = max(end, spans[-1][1])
                else:
                    spans.append([start, end])
            edges = [0, *(x for span in spans for x in span), len(text)]
            kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
            removed.append([{"start": a, "end": b} for a, b in spans])
        return pd.DataFrame({"kept": kept, "removed": removed})

    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    found = repeated_ranges(docs, length, text_col).withColumnRenamed("text_name", "_text_name")
    joined = docs.withColumn("_name", F.md5(text)).join(
        found.withColumnRenamed("ranges", "_ranges"), F.col("_name") == F.col("_text_name"), "left")
    return (joined.withColumn("_cut", cut(text, F.col("_ranges")))
            .withColumns({"kept": F.col("_cut.kept"), "removed": F.col("_cut.removed")})
            .drop("_name", "_text_name", "_ranges", "_cut"))


def run_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the 400-byte strings that occur twice."""
    cut = remove_repeats(read(spark, root, "documents").select("doc_id", "text"), 400)
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return cut.select("doc_id", size.alias("n_bytes"),
                      (size - F.octet_length("kept")).alias("n_removed"),
                      F.size("removed").cast("long").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))
