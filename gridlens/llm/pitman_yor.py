"""Text scores by a hierarchical Pitman-Yor language model.

Words are seated at the tables of restaurants, one for each context: a class of
the word before, by its hash. Each table is a customer of the root restaurant,
which all contexts share as their parent. Gibbs sampling moves customers between
tables, and a word's probability is averaged over several samples.

All that the model knows about one word is sampled in one task, so the corpus is
dealt by word. After each sweep over all customers, the tasks share how many tables
each restaurant has, so that the probabilities of all words add up to 1.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm.common import Relay, read
from gridlens.llm.words import MARK, byte_table, chunks, encode

#: Contexts, which bounds what all tasks share.
CONTEXTS = 1 << 14
#: Characters of text for each task's share of the words.
GROUP = 8 << 20
#: A discount is a whole number of these parts of a customer, so that sums are exact.
PARTS = 1024
STRENGTH = 1.0
#: A sweep moves the customers of a dish in so many turns, each with what the last one left.
TURNS = 4

PACKED = ("part long, chunk long, names binary, each binary, context binary, doc binary, n binary, "
          "learned binary, ids array<long>, tokens array<long>")
STATS = ("context_words", "once_twice")
#: Who sits where in one part: the cells with several customers and their tables, how many
#: customers are alone in a cell of each context, the root restaurant's tables, what the samples
#: so far add up to, and what other parts need to know.
SEATS = ("part long, word binary, context binary, alone binary, kinds long, tables binary, sizes binary, "
         "root_tables binary, root_sizes binary, taken binary, roots binary, "
         "context_tables array<long>, root_total array<long>")
#: What no sweep changes, and all that the next sweep needs.
FIXED = ("word", "context", "alone", "kinds")
SEAT_COLUMNS = [c.split()[0] for c in SEATS.split(", ") if "array" not in c]

#: What one part adds to the documents of one chunk: which it touches, and sums for them.
SUMS = ("chunk long, used binary, known binary, base binary, score binary, ids array<long>, "
        "tokens array<long>")


def _bytes(values: np.ndarray, kind: type = np.uint32) -> bytes:
    return values.astype(kind).tobytes()


def _numbers(data: bytes, kind: type = np.uint32) -> np.ndarray:
    return np.frombuffer(data, kind)


def _stored(values: np.ndarray) -> bytes:
    """Whole numbers, compressed, as the seats of many parts may reach a task at once."""
    data = _bytes(values)
    return len(data).to_bytes(8) + pa.compress(data, "zstd", asbytes=True)


def _restored(data: bytes) -> np.ndarray:
    return _numbers(pa.decompress(data[8:], int.from_bytes(data[:8]), "zstd"))


def _marks(data: bytes) -> np.ndarray:
    """Flags packed by np.packbits."""
    return np.unpackbits(np.frombuffer(data, np.uint8)).astype(bool)


def _deal(parts: int):
    """Words of each chunk of texts with their contexts and documents, packed by part."""
    def dealt(batches):
        table, task, number = byte_table(), TaskContext.get().partitionId(), 0
        for chunk in chunks(batches, "text"):
            places, words = encode(chunk.column("text"), table)
            words = words.to_numpy(zero_copy_only=False)
            hashes = pd.util.hash_array(words, categorize=False)
            ends = places == 0
            doc = np.cumsum(ends) - ends
            context = (hashes % np.uint64(CONTEXTS)).astype(np.int64)[np.append(0, places[:-1])]
            # Words are numbered part by part, so that one sort also deals them.
            part = ((hashes >> np.uint64(20)) % np.uint64(parts)).astype(np.int64)
            order = np.argsort(part, kind="stable")
            words, part, number_of = words[order], part[order], np.argsort(order)
            # Equal words in equal contexts of one document travel once.
            key, n = np.unique((number_of[places] * CONTEXTS + context) * len(chunk) + doc, return_counts=True)
            cell, doc = np.divmod(key, len(chunk))
            word, context = cell // CONTEXTS, cell % CONTEXTS
            each = np.bincount(word, minlength=len(words))
            starts = np.flatnonzero(np.diff(part, prepend=-1))
            entries = np.append(0, np.cumsum(each))
            learned = np.packbits(chunk.column("learn").to_numpy(zero_copy_only=False).astype(bool)).tobytes()
            name, rows = task << 32 | number, []
            for low, high in zip(starts, [*starts[1:], len(words)]):
                a, b, first = entries[low], entries[high], low == 0
                rows.append({
                    "part": int(part[low]), "chunk": name, "names": b" ".join(words[low:high]),
                    "each": _bytes(each[low:high]), "context": _bytes(context[a:b], np.uint16), "doc": _bytes(doc[a:b], np.uint16),
                    "n": _bytes(n[a:b]), "learned": learned,
                    "ids": chunk.column("id").to_pylist() if first else None,
                    "tokens": np.bincount(np.cumsum(ends) - ends, minlength=len(chunk)).tolist() if first else None})
            number += 1
            yield pa.RecordBatch.from_pylist(rows, pa.schema([
                ("part", pa.int64()), ("chunk", pa.int64()),
                *[(c, pa.binary()) for c in ("names", "each", "context", "doc", "n", "learned")],
                ("ids", pa.list_(pa.int64())), ("tokens", pa.list_(pa.int64()))]))
    return dealt


class _Part:
    """All entries of one part: cells (a word in a context) and who uses them."""

    def __init__(self, rows: pd.DataFrame):
        names, sizes, doc, learn = [], [], [], []
        # The documents of each chunk that this part touches, numbered on from the last chunk's.
        self.used, self.starts = [], [0]
        for r in rows.itertuples(index=False):
            own, known = _numbers(r.doc, np.uint16), _marks(r.learned)
            names += r.names.split(b" ")
            sizes.append(_numbers(r.each))
            used = np.zeros(len(known), bool)
            used[own] = True
            doc.append((self.starts[-1] - 1 + np.cumsum(used))[own].astype(np.int32))
            learn.append(known[own])
            self.used.append(np.packbits(used).tobytes())
            self.starts.append(self.starts[-1] + int(used.sum()))
        coded = pa.array(names, pa.binary()).dictionary_encode()
        # Words are numbered in their order, so that dealing them again gives the same numbers.
        number = np.empty(len(coded.dictionary), np.int64)
        number[pc.sort_indices(coded.dictionary).to_numpy()] = np.arange(len(number))
        key = np.repeat(number[coded.indices.to_numpy()] * CONTEXTS, np.concatenate(sizes))
        key += np.concatenate([_numbers(c, np.uint16) for c in rows["context"]])
        self.n, self.doc = np.concatenate([_numbers(n) for n in rows["n"]]), np.concatenate(doc)
        cells, place = np.unique(key, return_inverse=True)
        self.cell = place.astype(np.int32)
        self.word, self.context = cells // CONTEXTS, cells % CONTEXTS
        self.count = np.bincount(self.cell, self.n * np.concatenate(learn), len(cells)).astype(np.int64)
        self.words = np.bincount(self.word, self.count, len(coded.dictionary)).astype(np.int64)

    def stats(self) -> tuple[list, list]:
        """Learned words of each context; then words, and cells and words of
        the root restaurant that occur once and twice."""
        held = self.count > 0
        root = np.bincount(self.word[held])
        return (np.bincount(self.context, self.count, CONTEXTS).astype(np.int64).tolist(),
                [int(v) for v in ((self.words > 0).sum(), (self.count == 1).sum(), (self.count == 2).sum(),
                                  (root == 1).sum(), (root == 2).sum())])


class Seating:
    """Customers at tables, for many dishes at once. A dish has a place for each of its
    tables, and gets more as tables open.

    Customers of a dish who move together are picked at even distances from a random
    start. So many of them as fall to each table follow from its bounds alone, and the
    work grows with tables, not with customers.
    """

    def __init__(self, room: np.ndarray, customers: np.ndarray):
        self.first, self.size = np.cumsum(room) - room, np.zeros(room.sum(), np.int64)
        self.dish = np.repeat(np.arange(len(room)), room)
        self.customers, self.tables = customers.copy(), (customers > 0).astype(np.int64)
        self.size[self.first[customers > 0]] = customers[customers > 0]

    @classmethod
    def of(cls, tables: np.ndarray, sizes: np.ndarray) -> Seating:
        """Customers at tables of these sizes, given dish by dish."""
        tables = tables.astype(np.int64)
        seats = cls(tables, np.zeros_like(tables))
        seats.size, seats.tables = sizes.astype(np.int64), tables
        seats.customers = np.bincount(seats.dish, sizes, len(tables)).astype(np.int64)
        return seats

    def tidy(self) -> None:
        """Drop the places without a table."""
        held = self.size > 0
        self.size, self.dish = self.size[held], self.dish[held]
        self.first = np.cumsum(self.tables) - self.tables

    def _add_places(self, more: np.ndarray) -> None:
        """Give each dish so many more places, after those it has."""
        new = np.repeat(np.arange(len(more)), more)
        at = np.append(self.first[1:], len(self.size))[new]
        self.size, self.dish = np.insert(self.size, at, 0), np.insert(self.dish, at, new)
        self.first = self.first + np.cumsum(more) - more

    def _picked(self, at: np.ndarray, weight: np.ndarray, total: np.ndarray, times: np.ndarray,
                rng: np.random.Generator) -> np.ndarray:
        """How many of each dish's picks fall to each of its places at, by weight out of the total."""
        step, start, dish = times / np.maximum(total, 1), rng.random(len(times)), self.dish[at]
        opens = np.flatnonzero(np.append(True, dish[1:] != dish[:-1])[:len(dish)])
        ends, before = np.cumsum(weight), np.zeros(len(times), np.int64)
        before[dish[opens]] = np.append(0, ends)[opens]
        ends -= before[dish]
        below, most = ends * step[dish] - start[dish], times.astype(float)[dish]
        np.minimum(np.ceil(below, out=below), most, out=below)
        np.copyto(below, most, where=ends == total[dish])
        below = below.astype(np.int64)
        picked = below.copy()
        picked[1:] -= below[:-1]
        picked[opens] = below[opens]
        return picked

    def _moved(self, dish: np.ndarray, each: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
        """How many customers of every dish move, and the places of the dishes that have some."""
        times = np.bincount(dish, each, len(self.first)).astype(np.int64)
        return times, np.flatnonzero((times > 0)[self.dish])

    def leave(self, dish: np.ndarray, rng: np.random.Generator, each: np.ndarray | None = None) -> np.ndarray:
        """Take away one random customer for each of the dishes, or so many as each says,
        different ones where a dish repeats. Returns the number of tables closed for every dish."""
        times, at = self._moved(dish, each)
        size = self.size[at]
        gone = self._picked(at, size, self.customers, times, rng)
        self.size[at] = size - gone
        closed = np.bincount(self.dish[at[(gone > 0) & (gone == size)]], minlength=len(times))
        self.customers -= times
        self.tables -= closed
        return closed

    def enter(self, dish: np.ndarray, fresh: np.ndarray, discount: int, rng: np.random.Generator,
              each: np.ndarray | None = None) -> np.ndarray:
        """Seat one customer for each of the dishes, or so many as each says: at a new table
        with weight fresh, at an old one with its size less the discount. Returns the number
        of tables opened for every dish."""
        (times, at), new = self._moved(dish, each), np.zeros(len(self.first))
        new[dish] = fresh
        size = self.size[at]
        total = self.customers * PARTS - discount * self.tables + new * PARTS
        joined = self._picked(at, size * PARTS - discount * (size > 0), total, times, rng)
        self.size[at] = size + joined
        opened = times - np.bincount(self.dish[at], joined, len(times)).astype(np.int64)
        # New tables take the first free places of their dish.
        places = np.bincount(self.dish[self.size == 0], minlength=len(times))
        self._add_places(np.maximum(opened - places, 0))
        places = np.maximum(opened, places)
        free = np.flatnonzero(self.size == 0)
        own = self.dish[free]
        self.size[free[np.arange(len(free)) - (np.cumsum(places) - places)[own] < opened[own]]] = 1
        self.customers += times
        self.tables += opened
        return opened


def discount_of(once: int, twice: int) -> int:
    """The usual estimate of a discount from what occurs once and twice, in PARTS."""
    return min(PARTS * 9 // 10, max(PARTS // 10, PARTS * once // max(1, once + 2 * twice)))


class Totals(NamedTuple):
    """Tables of each context and of the root restaurant, in all parts together."""

    contexts: np.ndarray
    root: int


class Rates(NamedTuple):
    """The discounts of the contexts and of the root restaurant, in PARTS, and all learned words."""

    inner: int
    outer: int
    words: int

    def parent(self, customers: np.ndarray, tables: np.ndarray, totals: Totals) -> np.ndarray:
        """The probability of each word in the root restaurant."""
        return ((customers - self.outer / PARTS * tables + self.root_weight(totals))
                / (STRENGTH + totals.contexts.sum()))

    def root_weight(self, totals: Totals) -> float:
        """The weight of a new table of a word in the root restaurant."""
        return (STRENGTH + self.outer / PARTS * totals.root) / (self.words + 1)

    def backoff(self, totals: Totals) -> np.ndarray:
        """The weight of a new table in each context."""
        return STRENGTH + self.inner / PARTS * totals.contexts


def _turn(customers: np.ndarray, turn: int) -> np.ndarray:
    """How many customers of each dish move in one of the turns. Who sits alone stays."""
    times = (turn + 1) * customers // TURNS - turn * customers // TURNS
    return np.where(customers > 1, times, 0)


def _seats(cells: Seating, root: Seating, taken: np.ndarray, roots: np.ndarray, fixed: dict) -> dict:
    """One row of SEATS, from its FIXED columns and who sits where now."""
    context, alone = _restored(fixed["context"]), _restored(fixed["alone"])
    return fixed | {
        "tables": _stored(cells.tables), "sizes": _stored(cells.size),
        "root_tables": _stored(root.tables), "root_sizes": _stored(root.size),
        "taken": _stored(taken), "roots": _stored(roots),
        "context_tables": (alone + np.bincount(context, cells.tables, CONTEXTS).astype(np.int64)).tolist(),
        "root_total": [int(root.tables.sum())]}


def first_seats(part: _Part) -> dict:
    """All customers of a cell at one table, and all of a word in the root restaurant."""
    # A customer alone in a cell always sits alone; only the others ever move.
    moving, count = part.count > 1, part.count[part.count > 1]
    own = np.bincount(part.word[part.count > 0], minlength=len(part.words))
    fixed = {"word": _stored(part.word[moving]), "context": _stored(part.context[moving]),
             "kinds": len(part.words),
             "alone": _stored(np.bincount(part.context[part.count == 1], minlength=CONTEXTS))}
    return _seats(Seating(np.ones_like(count), count), Seating((own > 0).astype(np.int64), own),
                  np.zeros(len(count)), np.zeros(0), fixed)


def sweep(seats: dict, totals: Totals, rates: Rates, rng: np.random.Generator, sample: bool) -> dict:
    """Seat every customer of a part again, and keep the result as a sample if asked to."""
    own, place = _restored(seats["word"]), _restored(seats["context"])
    cells = Seating.of(_restored(seats["tables"]), _restored(seats["sizes"]))
    root = Seating.of(_restored(seats["root_tables"]), _restored(seats["root_sizes"]))
    cell, word = np.arange(len(own)), np.arange(seats["kinds"])
    backoff, weight = rates.backoff(totals)[place], rates.root_weight(totals)
    for turn in range(TURNS):
        times = _turn(cells.customers, turn)
        root.leave(own, rng, cells.leave(cell, rng, times))
        fresh = backoff * rates.parent(root.customers, root.tables, totals)[own]
        root.enter(own, weight, rates.outer, rng, cells.enter(cell, fresh, rates.inner, rng, times))
        again = _turn(root.customers, turn)
        root.leave(word, rng, again)
        root.enter(word, weight, rates.outer, rng, again)
        cells.tidy()
        root.tidy()
    taken, roots = _restored(seats["taken"]), _restored(seats["roots"])
    if sample:
        taken, roots = taken + cells.tables, np.concatenate([roots, root.customers, root.tables])
    return _seats(cells, root, taken, roots, {c: seats[c] for c in FIXED})


def probabilities(part: _Part, seats: dict, samples: list[Totals], rates: Rates,
                  context_words: np.ndarray) -> np.ndarray:
    """The probability of each cell's word in its context, averaged over the samples."""
    mean = part.count.astype(float)
    mean[part.count == 1] -= rates.inner / PARTS
    mean[part.count > 1] -= rates.inner / PARTS * _restored(seats["taken"]) / len(samples)
    roots = _restored(seats["roots"]).reshape(len(samples), 2, -1).astype(np.int64)
    for totals, (customers, tables) in zip(samples, roots):
        parent = rates.parent(customers, tables, totals)
        mean += rates.backoff(totals)[part.context] * parent[part.word] / len(samples)
    return mean / (STRENGTH + context_words[part.context])


def _added(parts: DataFrame, *stats: str) -> list[np.ndarray]:
    """Arrays of all parts, added up place by place."""
    rows = reduce(DataFrame.unionByName, [
        parts.select(F.lit(s).alias("stat"), F.posexplode(s).alias("i", "v")) for s in stats]).groupBy(
            "stat", "i").agg(F.sum("v").alias("v")).collect()
    sums = {(r["stat"], r["i"]): r["v"] for r in rows}
    return [np.array([sums[s, i] for i in range(sum(name == s for name, _ in sums))], np.int64) for s in stats]


def score_texts(docs: DataFrame, learn: Column, *, burn_in: int = 6, samples: int = 4, seed: int = 5,
                group: int = GROUP, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every text by a model of the texts for which learn is true.

    A text's tokens are its words, with A-Z lower-cased, and one end. Columns: id,
    n_tokens, n_known (tokens that the learned texts hold), train_tokens (all learned
    tokens), base_score (log10 probability by smoothed word counts alone) and score
    (by the model). Perplexity is 10 ^ (-score / n_tokens).

    Null texts are empty and consist of their end. Texts of any length are scored in
    whole; repeated texts count each time. An empty table gives no rows, and nothing
    learned leaves every word equally likely.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"),
                       F.coalesce(learn, F.lit(False)).alias("learn"))
    length = rows.agg(F.coalesce(F.sum(F.length("text") + 1), F.lit(0))).first()[0]
    parts = max(1, -(-length // group))

    # Dealt twice, once to seat the learned words and once to score: keeping the dealt words
    # would take as much disk, and several parts in one task's memory.
    packed = rows.mapInArrow(_deal(parts), PACKED)

    def seated(rows: pd.DataFrame) -> pd.DataFrame:
        part = _Part(rows)
        return pd.DataFrame([dict(zip(STATS, part.stats())) | first_seats(part) | {"part": rows["part"].iloc[0]}])

    relay = Relay(docs.sparkSession, "seats")
    seats = relay.stage(packed.groupBy("part").applyInPandas(
        seated, SEATS + "".join(f", {s} array<long>" for s in STATS)))
    context_words, totals = _added(seats, *STATS)
    if not len(totals):
        return docs.sparkSession.createDataFrame([], RESULT)
    words, once, twice, root_once, root_twice = map(int, totals)
    rates = Rates(discount_of(once, twice), discount_of(root_once, root_twice), words)
    trained = int(context_words.sum())

    def shared() -> Totals:
        contexts, root = _added(seats, "context_tables", "root_total")
        return Totals(contexts, int(root[0]))

    def swept(step: int, now: Totals):
        def again(batches):
            for batch in batches:
                for own in batch.to_dict("records"):
                    rng = np.random.default_rng([seed, own["part"], step])
                    yield pd.DataFrame([sweep(own, now, rates, rng, step >= burn_in) | {"part": own["part"]}])
        return again

    now, taken = shared(), []
    for step in range(burn_in + samples):
        seats = relay.stage(seats.select(*SEAT_COLUMNS).mapInPandas(swept(step, now), SEATS))
        now = shared()
        if step >= burn_in:
            taken.append(now)

    def scored(rows: pd.DataFrame, own: pd.DataFrame) -> pd.DataFrame:
        part = _Part(rows)
        p = np.log10(probabilities(part, own.iloc[0].to_dict(), taken, rates, context_words))
        count = part.words[part.word]
        known, base, score = (np.bincount(part.doc, part.n * v[part.cell])
                              for v in (count > 0, np.log10(count + 0.5), p))
        spans = list(zip(part.starts, part.starts[1:]))
        return pd.DataFrame({
            "chunk": rows["chunk"], "used": part.used, "known": [_bytes(known[a:b]) for a, b in spans],
            "base": [base[a:b].tobytes() for a, b in spans],
            "score": [_bytes(score[a:b], np.float32) for a, b in spans], "ids": rows["ids"], "tokens": rows["tokens"]})

    def summed(rows: pd.DataFrame) -> pd.DataFrame:
        head = rows[rows["ids"].notna()].iloc[0]
        size = len(head["ids"])
        out = np.zeros((3, size))
        for r in rows.itertuples(index=False):
            out[:, _marks(r.used)[:size]] += [_numbers(r.known), np.frombuffer(r.base), np.frombuffer(r.score, np.float32)]
        tokens = np.array(head["tokens"])
        scale = np.log10(trained + 0.5 * (words + 1))
        return pd.DataFrame({"id": head["ids"], "n_tokens": tokens, "n_known": out[0].astype(np.int64),
                             "train_tokens": trained, "base_score": out[1] - tokens * scale, "score": out[2]})

    partial = packed.groupBy("part").cogroup(
        seats.select("part", "taken", "roots").groupBy("part")).applyInPandas(scored, SUMS)
    return partial.groupBy("chunk").applyInPandas(summed, RESULT)


RESULT = "id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def run_text_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score all documents by a model of four fifths of them, dealt by their id."""
    docs = read(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    scored = score_texts(docs, ~held_out)
    return scored.select(F.col("id").alias("doc_id"), (F.crc32(F.col("id").cast("string")) % 5 == 1).alias("held_out"),
                         "n_tokens", "n_known", "train_tokens", "base_score", "score")
