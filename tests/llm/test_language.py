"""Language scores, phrases and whitening against plain Python; all texts are made up."""

import math
import random
import re
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridlens.llm import phrases, pitman_yor, whitening

DOCS = "doc_id long, text string, lang string, id long, n string"


def made_up(count, seed=4):
    """Texts of few words, so that phrases repeat, with odd ones among them."""
    rng = random.Random(seed)
    words = ["The", "cat", "sat", "on", "a", "mat", "été", "x" * 50, " ", "b\x00"]
    text = lambda: "".join(rng.choice(words[:rng.choice([3, 6, 10])]) + rng.choice([" "] * 8 + ["\t ", ". ", "\n", ",", "\r\n"])
                           for _ in range(rng.randrange(60)))
    rows = [(i, text(), rng.choice(["en", "fr", None]), 0, None) for i in range(count)]
    rows += [(count, None, "en", 0, "x"), (count + 1, "", "fr", None, "x"), (count + 2, "the cat sat on " * 400, "en", 0, None),
             (count + 3, "the cat sat on " * 400, "en", 0, None), (count + 4, " \t\n.", "de", 0, None)]
    return rows


def best_phrases(rows, least, longest, top):
    count, size = Counter(), Counter()
    for _, text, lang, *_ in rows:
        lang = lang or "und"
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            size[lang] += len(words)
            count.update((lang, *words[i:i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    out = []
    large = {p: a for p, a in count.items() if a >= least and len(p) > 2}
    for (lang, *p), a in large.items():
        score, k = min((1000 * a * size[lang] // (count[lang, *p[:k]] * count[lang, *p[k:]]), k) for k in range(1, len(p)))
        inside = any(q[0] == lang and len(q) > len(p) + 1 and b >= a
                     and any(list(q[i:i + len(p)]) == p for i in range(1, len(q) - len(p) + 1)) for q, b in large.items())
        if not inside:
            out.append((lang, -score, -a, " ".join(p).encode(), count[lang, *p[:k]], count[lang, *p[k:]], size[lang]))
    rank, rows = Counter(), []
    for lang, score, a, p, l, r, n in sorted(out):
        rank[lang] += 1
        if rank[lang] <= top:
            rows.append((lang, rank[lang], p.decode(), -a, l, r, n, -score))
    return rows


@pytest.mark.parametrize("group", [1 << 20, 40])
def test_phrases_match_plain_counting(spark, group):
    rows = made_up(150)
    got = phrases.collocations(spark.createDataFrame(rows, DOCS), least=5, longest=5, top=30, group=group)
    assert sorted(map(tuple, got.collect())) == best_phrases(rows, 5, 5, 30)


def test_operators_take_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    assert phrases.collocations(none).collect() == []
    assert pitman_yor.score_texts(none, F.lit(True)).collect() == []
    assert whitening.whiten(spark.createDataFrame([], "vec_id long, embedding array<float>")).collect() == []


def test_scores_learn_from_some_texts_only(spark):
    """Counts and the base score are exact; the model beats it on texts not learned from."""
    rows = made_up(300, seed=8)
    got = {r.id: r for r in pitman_yor.score_texts(
        spark.createDataFrame(rows, DOCS), F.col("doc_id") % 3 != 0, group=4000).collect()}
    tokens = {r[0]: [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), r[1] or "")), None]
              for r in rows}
    count = Counter(t for i, own in tokens.items() if i % 3 for t in own)
    total, kinds = sum(count.values()), len(count)
    assert len(got) == len(rows)
    for i, own in tokens.items():
        r = got[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(t in count for t in own), total)
        base = sum(math.log10((count[t] + 0.5) / (total + 0.5 * (kinds + 1))) for t in own)
        assert math.isclose(r.base_score, base, rel_tol=1e-9) and r.score < 0
    held_out = [r for i, r in got.items() if i % 3 == 0]
    assert sum(r.score for r in held_out) > 0.95 * sum(r.base_score for r in held_out)


def test_seating_keeps_its_books():
    rng = np.random.default_rng(0)
    room = rng.integers(1, 9, 50)
    s = pitman_yor.Seating(room, room)
    for _ in range(200):
        dish = np.sort(rng.choice(np.repeat(np.arange(50), room), 60, replace=False))
        s.leave(dish, rng)
        s.enter(dish, np.full(len(dish), 0.7), 512, rng)
        assert (np.add.reduceat(s.size, s.first) == room).all() and (s.customers == room).all()
        assert (np.add.reduceat(s.size > 0, s.first) == s.tables).all() and s.size.min() >= 0


def test_probabilities_of_all_words_add_up_across_parts():
    """Two parts hold different words; the last word of the second was never learned."""
    rng = np.random.default_rng(3)
    parts = []
    for kinds in (3, 4):
        count = rng.integers(7, 40, kinds * 2) ** 2 // 40
        count[-2:] = 0 if kinds == 4 else 5
        word = np.repeat(np.arange(kinds), 2)
        parts.append(SimpleNamespace(word=word, context=np.tile([0, 1], kinds), count=count,
                                     words=np.bincount(word, count, kinds).astype(int)))
    learned = np.zeros(pitman_yor.CONTEXTS)
    for p in parts:
        learned += np.bincount(p.context, p.count, pitman_yor.CONTEXTS)
    rates = pitman_yor.Rates(512, 400, sum((p.words > 0).sum() for p in parts))
    seats, taken = [pitman_yor.first_seats(p) for p in parts], []

    def totals():
        return pitman_yor.Totals(sum(np.array(s["context_tables"]) for s in seats), sum(s["root_total"][0] for s in seats))

    for step in range(6):
        now = totals()
        seats = [pitman_yor.sweep(s, now, rates, rng, step >= 3) for s in seats]
        taken += [totals()] if step >= 3 else []
    found = [pitman_yor.probabilities(p, s, taken, rates, learned) for p, s in zip(parts, seats)]
    for context in (0, 1):
        assert math.isclose(sum(f[p.context == context].sum() for p, f in zip(parts, found)), 1, rel_tol=1e-9)


def test_a_sweep_moves_every_customer():
    """A word with many customers gets many tables at once, not one more for each sweep."""
    cell = SimpleNamespace(word=np.array([0]), context=np.array([0]), count=np.array([4000]), words=np.array([4000]))
    seats, rates = pitman_yor.first_seats(cell), pitman_yor.Rates(512, 512, 1)
    now = pitman_yor.Totals(np.bincount([0], [2000], pitman_yor.CONTEXTS), 1000)
    seats = pitman_yor.sweep(seats, now, rates, np.random.default_rng(0), False)
    assert seats["context_tables"][0] > 100


def test_seating_takes_places_for_tables_not_for_customers():
    """Many customers move at once, and only the tables that they open need a place."""
    rng, moved = np.random.default_rng(0), np.zeros(250_000, int)
    s = pitman_yor.Seating(np.array([1]), np.array([1_000_000]))
    s.leave(moved, rng)
    s.enter(moved, np.full(len(moved), 100.0), 512, rng)
    assert s.size.sum() == 1_000_000 and 20 < s.tables[0] == len(s.size) < 50


def test_seats_leave_out_who_never_moves():
    """Customers alone in their cells take next to no memory from sweep to sweep."""
    cells = np.arange(100_000)
    seats = pitman_yor.first_seats(SimpleNamespace(
        word=cells % 10, context=cells % pitman_yor.CONTEXTS, count=np.ones_like(cells), words=np.full(10, 10_000)))
    assert sum(seats["context_tables"]) == 100_000
    assert sum(len(v) for v in seats.values() if isinstance(v, bytes)) < 100_000


def test_number_of_tables_follows_the_process():
    """One dish, with base probability 1: the mean number of tables is known."""
    n, discount, rng = 12, 512, np.random.default_rng(1)
    cells = pitman_yor.Seating(np.full(4000, n), np.full(4000, n))
    for _ in range(500):
        cells.leave(np.arange(4000), rng)
        cells.enter(np.arange(4000), 1 + 0.5 * cells.tables, discount, rng)
    expected = math.gamma(1) * 2 * (math.exp(math.lgamma(1.5 + n) - math.lgamma(1 + n)) / math.gamma(1.5) - 1)
    assert abs(cells.tables.mean() / expected - 1) < 0.02


def test_whitening_matches_a_full_decomposition(spark):
    rng = np.random.default_rng(2)
    data = (rng.normal(size=(400, 12)) @ np.diag(0.8 ** np.arange(12))).astype(np.float32)
    rows = [(i, v) for i, v in enumerate(data.tolist())]
    rows += [(500, rows[0][1]), (501, None), (502, [float("nan")] * 12), (503, [None] * 12), (504, []), (505, [1.0])]
    found = whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    x = np.floor(data.astype(float) * 256)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    assert {r.id for r in found} == {*range(400), 500} and len(found) == 401 * 4
    got = np.array([[r.id, r.component, r.whitened] for r in found if r.id < 400])
    for k in range(4):
        own = got[got[:, 1] == k + 1]
        own = own[np.argsort(own[:, 0]), 2]
        want = (x - x.mean(0)) @ axes[:, k] / math.sqrt(values[k])
        assert min(np.abs(own - want).max(), np.abs(own + want).max()) < 1e-9
    exact = ((400 * x - x.sum(0)) ** 2).sum(1)
    for r in found:
        assert r.n == 400 and r.deviation == exact[r.id % 500] and r.identity_error < 1e-9
        assert math.isclose(r.explained, values[r.component - 1] / values.sum(), rel_tol=1e-9)


def test_whitening_drops_directions_without_variance(spark):
    rows = [(1, [1.0, 2.0]), (2, [1.0, 3.0]), (3, [1.0, 3.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert sorted((r.id, r.component, abs(round(r.whitened, 9))) for r in whitening.whiten(df).collect()) == [
        (1, 1, 1.0), (2, 1, 1.0), (3, 1, 1.0)]
    assert whitening.whiten(df.where("vec_id > 1")).collect() == []
