"""Corpus operators against plain Python on small rows; all texts, addresses and
numbers here are made up for the tests."""

import math
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece import sentencepiece_model_pb2 as pb

from gridlens.llm import (mixing, near_vectors, pii, prefix_forest, quality, repeats, sharding,
                          simhash, unigram, url_trust)

DOCS = "doc_id long, text string, source string, size string"


@pytest.fixture(scope="module")
def odd(spark):
    """Null, empty and repeated texts, a null source, and a column whose name clashes."""
    rows = [(1, None, "a", "x"), (2, "", None, "x"), (3, "one two three four", "a", None),
            (4, "one two three four", "b", "x"), (5, "word " * 5000, None, "x"), (6, "é 🎉\n▁", "b", "x")]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def vocabulary():
    """A small vocabulary, and the model file that holds it."""
    proto = pb.ModelProto()
    pieces = [("<unk>", 0.0, 2), *((f"<0x{b:02X}>", -20.0, 6) for b in range(256)),
              ("▁", -3.0, 1), ("a", -4.0, 1), ("b", -4.5, 1), ("ab", -5.0, 1), ("ba", -4.2, 1),
              ("▁a", -4.1, 1), ("aba", -6.0, 1)]
    for piece, score, kind in pieces:
        proto.pieces.add(piece=piece, score=score, type=kind)
    proto.trainer_spec.model_type, proto.trainer_spec.byte_fallback = pb.TrainerSpec.UNIGRAM, True
    proto.normalizer_spec.name, proto.normalizer_spec.remove_extra_whitespaces = "identity", False
    return proto.SerializeToString()


def test_pieces_match_the_reference_library_and_decode_exactly():
    model = vocabulary()
    own, library = unigram.Unigram.parse(model), SentencePieceProcessor(model_proto=model)
    rng = random.Random(1)
    texts = ["".join(rng.choice("aab bé") for _ in range(rng.randrange(1, 40))) for _ in range(300)]
    for text, ids in zip(texts, own.encode_batch(texts)):
        score = sum(own.score[i] for i in ids if own.pieces[i][0][0] != "<")
        best = sum(own.score[i] for i in library.encode(text) if own.pieces[i][0][0] != "<")
        assert math.isclose(score, best, rel_tol=1e-5)
        assert own.decode(ids.tolist()) == text


def test_long_words_get_the_pieces_of_short_ones(monkeypatch):
    rng = random.Random(2)
    words = ["".join(rng.choice("aabbé🎉") for _ in range(n)) for n in (1, 2, 6, 7, 8, 60, 255)]
    whole = unigram.Unigram.parse(vocabulary()).encode_batch(words)
    monkeypatch.setattr(unigram, "LONG_WORD", 1)
    monkeypatch.setattr(unigram, "BLOCK_CHARS", 7)
    alone = unigram.Unigram.parse(vocabulary()).encode_batch(words)
    assert [a.tolist() for a in alone] == [w.tolist() for w in whole]


def test_models_that_change_texts_are_refused():
    proto = pb.ModelProto()
    proto.ParseFromString(vocabulary())
    proto.normalizer_spec.add_dummy_prefix = False
    with pytest.raises(ValueError, match="changes texts"):
        unigram.Unigram.parse(proto.SerializeToString())


def test_encoding_documents_round_trips_odd_texts(odd, none):
    model = vocabulary()
    ids = odd.select("text", unigram.encode_texts(F.col("text"), model).alias("ids"))
    for r in ids.select("text", unigram.decode_ids(F.col("ids"), model).alias("back")).collect():
        assert r.back == (r.text or "")
    assert unigram.encode_documents(none, model).count() == 0


def test_targets_stop_at_the_cap_and_share_the_rest(spark, odd, none):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), (None, 100)], "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(sizes, (5, 2, 1), 1.0, 2.0).collect()}
    # a is full at 20; b and null share 190 as 2 to 1.
    assert got == pytest.approx({"a": 20, "b": 380 / 3, None: 190 / 3})
    planned = {r.doc_id: (r["size"], r.copies) for r in mixing.plan_copies(odd, share=2.0).collect()}
    assert planned[5] == (5000, 2) and planned[1][0] == 0 and len(planned) == 6
    mixed = mixing.mix(odd, share=2.0)
    assert mixed.columns == odd.columns and mixed.where("doc_id = 5").count() == 2
    assert mixing.mix(none).count() == 0


def test_personal_data_is_confirmed_and_masked(spark, none):
    text = ("mail a.b@c.example.org or 1.2.3.4, not 1.2.3.999; card 4111 1111 1111 1111, not "
            "4111 1111 1111 1112; tel +1 (555) 010-9999; IBAN GB82 WEST 1234 5698 7654 32, not "
            "GB83 WEST 1234 5698 7654 32. ssn 123-45-6789")
    docs = spark.createDataFrame([(text,), (None,), ("",), ("7" * 100_000,), ("part 123-45-6789",)],
                                 "text string")
    found = [[(f.kind, text[f.start:f.end]) for f in r.findings] for r in pii.find_pii(docs).collect()]
    assert found == [[("email", "a.b@c.example.org"), ("ip", "1.2.3.4"), ("card", "4111 1111 1111 1111"),
                      ("phone", "+1 (555) 010-9999"), ("iban", "GB82 WEST 1234 5698 7654 32"),
                      ("ssn", "123-45-6789")], [], [], [], []]
    masked = [r.text for r in pii.mask_pii(docs).collect()]
    assert masked[0].startswith("mail [EMAIL] or [IP], not 1.2.3.999; card [CARD], not")
    assert masked[1:] == [None, "", "7" * 100_000, "part 123-45-6789"]
    assert pii.find_pii(none).count() == 0


def test_texts_with_very_many_addresses(spark):
    """Addresses beyond several blocks keep their places, and columns of like names stay."""
    text = "🎉 ".join(f"u{i}@example.org, 10.0.{i % 300}.7" for i in range(700))
    docs = spark.createDataFrame([(1, text, "x")], "doc_id long, text string, _pii_hits string")
    found = pii.find_pii(docs).first()
    want = [("email", *m.span()) for m in re.finditer(r"u[0-9]+@example\.org", text)]
    want += [("ip", *m.span()) for m in re.finditer(r"10\.0\.([0-9]+)\.7", text) if int(m[1]) < 256]
    assert [(f.kind, f.start, f.end) for f in found.findings] == want and found._pii_hits == "x"
    masked = re.sub(r"u[0-9]+@example\.org", "[EMAIL]", text)
    masked = re.sub(r"10\.0\.([0-9]+)\.7", lambda m: "[IP]" if int(m[1]) < 256 else m[0], masked)
    assert tuple(pii.mask_pii(docs).first()) == (1, masked, "x")


def test_account_numbers_end_before_the_next_word(spark):
    gb, de = "GB82 WEST 1234 5698 7654 32", "DE89370400440532013000"
    spaced = "DE89 3704 0044 0532 0130 00"
    texts = {f"{gb} BIC: X": [gb], f"{de} EUR 500": [de], f"{de} 2024": [de],
             f"{spaced} {gb} {de}": [spaced, gb, de], f"REF NR12 {gb}": [gb], f"{de}7": []}
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    got = {r.text: [r.text[f.start:f.end] for f in r.findings if f.kind == "iban"]
           for r in pii.find_pii(docs).collect()}
    assert got == texts
    assert [r.text for r in pii.mask_pii(docs).collect()][1] == "[IBAN] EUR 500"


def test_context_words_count_for_every_number_near_them(spark):
    """Near is up to 48 characters away, which the last number of the third text is not."""
    texts = [("SSN: 123-45-6789, 234-56-7890, 345-67-8901", 3),
             ("🎉 123-45-6789, 234-56-7890, 345-67-8901: each an SSN", 3),
             ("SSN" + " " * 45 + "123-45-6789 234-56-7890", 1), ("123-45-6789, 234-56-7890", 0)]
    docs = spark.createDataFrame(texts, "text string, n int")
    assert [len(r.findings) for r in pii.find_pii(docs).collect()] == [n for _, n in texts]
    assert [r.text.count("[SSN]") for r in pii.mask_pii(docs).collect()] == [n for _, n in texts]


def test_removed_bytes_match_brute_force(spark, odd, none, monkeypatch):
    rng = random.Random(2)
    shared = "".join(rng.choice("abc ") for _ in range(90))
    texts = ["".join(rng.choice("abc ") for _ in range(60)) + shared[i:80 + i] for i in range(8)]
    texts += ["ab" * 60, None, "", "short", texts[0], "x" * 41]
    counts = {}
    for t in texts:
        for i in range(len(t or "") - 39):
            counts[t[i:i + 40]] = counts.get(t[i:i + 40], 0) + 1
    want = {}
    for n, t in enumerate(texts):
        gone = {j for i in range(len(t or "") - 39) if counts[t[i:i + 40]] > 1 for j in range(i, i + 40)}
        want[n] = "".join(c for j, c in enumerate(t or "") if j not in gone)
    docs = spark.createDataFrame(list(enumerate(texts)), "n int, text string")
    for limit in (2_000_000, 600, 50):  # the smaller ones split once and twice
        monkeypatch.setattr(repeats, "ARRAY_BYTES", limit)
        got = {r.n: bytes(r.kept).decode() for r in repeats.remove_repeats(docs, 40).collect()}
        assert got == want
    assert repeats.remove_repeats(odd, 40).count() == 6 and repeats.remove_repeats(none, 40).count() == 0


def test_vectors_match_brute_force(spark):
    rng = np.random.default_rng(3)
    centre = rng.normal(size=(5, 16))
    rows = [*(c + 0.08 * rng.normal(size=16) for c in centre for _ in range(12)), *rng.normal(size=(40, 16))]
    rows += [rows[0], rows[0]]
    data = [(i, [float(x) for x in v], "x") for i, v in enumerate(rows)]
    data += [(900, None, "x"), (901, [0.0] * 16, "x"), (902, [float("nan")] * 16, "x"), (903, [1.0, None], "x")]
    vectors = spark.createDataFrame(data, "vec_id long, embedding array<double>, vector string")
    unit = np.stack(rows) / np.linalg.norm(rows, axis=1, keepdims=True)
    cosine = unit @ unit.T
    np.fill_diagonal(cosine, -2)
    got = {r.id: r.n_links for r in near_vectors.near_vectors(vectors, 0.9).collect()}
    assert got == {i: int((cosine[i] >= 0.9).sum()) for i in range(len(rows))} | dict.fromkeys(
        range(900, 904), 0)
    near = prefix_forest.nearest(vectors, vectors, k=3).collect()
    hits = sum(r.vec_id in np.argsort(-cosine[r.query_id], kind="stable")[:3] for r in near)
    assert len(near) == 3 * len(rows) and hits >= 0.9 * len(near)
    assert prefix_forest.nearest(vectors.limit(0), vectors).count() == 0
    assert near_vectors.near_vectors(vectors.limit(0)).count() == 0


def test_near_duplicates_keep_one_document(spark, odd, none):
    got = {r.id: r.component_id for r in simhash.near_duplicates(odd).collect()}
    assert got == {1: 1, 2: 1, 3: 3, 4: 3, 5: 5, 6: 6}
    assert sorted(r.doc_id for r in simhash.keep_one(odd).collect()) == [1, 3, 5, 6]
    assert simhash.keep_one(none).count() == 0


def test_quality_is_learned_for_documents_not_seen(spark, odd, none):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    rows = [r for r in quality.run_quality(spark, folder).collect() if r.held_out and r.doc_id in labels]
    assert sum(r.predicted == labels[r.doc_id] for r in rows) >= 0.9 * len(rows)
    model = quality.train(none, none.select("doc_id", F.lit(1).alias("quality")))
    assert {r.s for r in odd.select(quality.quality_score(F.col("text"), model).alias("s")).collect()} == {0.5}


def test_quality_is_learned_from_every_passage(spark):
    """Texts of 60 passages that differ in the fifth only."""
    good, bad = "word " * 6144, "word " * 410 + "$#% " * 120 + "word " * 5638
    docs = spark.createDataFrame([(i, bad if i % 2 else good, 1 - i % 2) for i in range(12)],
                                 "doc_id long, text string, quality int")
    model = quality.train(docs, docs)
    scores = docs.select("quality", quality.quality_score(F.col("text"), model).alias("score")).collect()
    assert all(abs(r.quality - r.score) < 0.2 for r in scores)


def test_distrust_blocks_hosts_that_link_to_blocked_ones(spark):
    links = spark.createDataFrame([(f"farm{i}", "bad.example", 9) for i in range(2)] + [
        ("good.example", "fine", 9)], "src string, dst string, weight long")
    urls = ["http://Bad.example/x?q", "http://farm0/a", "http://good.example/#top", "http://fine/", None,
            "no address"] + [f"http://other{i}/" for i in range(40)]
    rules = [("bad.example", "/", "block"), ("good.example", "/", "allow")]
    pages = spark.createDataFrame([(u, "x") for u in urls], "url string, host string")
    got = {r.url: (r.host, r.path, r.rule, r.verdict)
           for r in url_trust.judge_urls(pages, links, rules).collect()}
    assert got["http://Bad.example/x?q"] == ("bad.example", "/x", "bad.example/", "block")
    assert got["http://farm0/a"] == ("farm0", "/a", None, "block")
    assert got["http://fine/"][3] == got[None][3] == got["no address"][3] == "allow"
    assert got[None][:2] == ("", "") and got["http://good.example/#top"][1] == "/"


def test_link_farms_of_any_size_are_blocked(spark):
    """Farms of 2, 20 and half of all hosts; of clean hosts some have a few links to a blocked one."""
    farms = {f"farm{n}-{i}": f"bad{n}" for n in (2, 20, 80) for i in range(n)}
    clean = [f"clean{i}" for i in range(54)]
    links = [(farm, bad, 5) for farm, bad in farms.items()]
    links += [(farm, "farm80-0", 1) for farm in farms if farm != "farm80-0"]
    links += [(c, clean[i - 1], 8) for i, c in enumerate(clean)] + [(c, "bad2", 1) for c in clean[::6]]
    links += [(c, "good", 1) for c in clean[20:]] + [("good", c, 1) for c in clean]
    hosts = [*farms, *clean, "good", "bad2", "bad20", "bad80"]
    rules = [("good", "/", "allow"), *((f"bad{n}", "/", "block") for n in (2, 20, 80))]
    judged = url_trust.judge_urls(
        spark.createDataFrame([(f"http://{h}/",) for h in hosts], "url string"),
        spark.createDataFrame(links, "src string, dst string, weight long"), rules)
    blocked = {r.host for r in judged.collect() if r.verdict == "block"}
    assert blocked == {*farms, "bad2", "bad20", "bad80"}


def test_shards_are_even_and_slots_gapless(spark, odd, none):
    docs = spark.createDataFrame([(i, f"text {i % 150}", i % 7 + 1) for i in range(600)],
                                 "doc_id long, text string, shard int").withColumn("bytes", F.col("shard"))
    rows = sharding.assign_shards(docs, F.col("bytes"), [F.col("bytes")], shards=5).collect()
    loads = [sum(r["bytes"] for r in rows if r.shard == s) for s in range(5)]
    assert sum(loads) == sum(i % 7 + 1 for i in range(600)) and max(loads) - min(loads) <= 30
    for s in range(5):
        slots = sorted(r.slot for r in rows if r.shard == s)
        assert slots == list(range(len(slots)))
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 8
    assert sharding.assign_shards(odd, size, [size], target_bytes=100).count() == 6
    assert sharding.assign_shards(none, size, [size], shards=3).count() == 0


def test_trust_and_distrust_match_plain_python(spark):
    rng = random.Random(7)
    hosts = [f"h{i}" for i in range(12)]
    links = {(a, b): rng.randrange(1, 5) for a in hosts for b in hosts if a != b and rng.random() < 0.2}
    seeds = {h: (10, rng.choice([0, 0, 4]), rng.choice([0, 0, 5])) for h in hosts[:-2]}
    total = {a: sum(w for (x, _), w in links.items() if x == a) for a in hosts}
    trust = {h: [seeds.get(h, (0, 0, 0))[k] for k in (0, 1)] for h in hosts}
    distrust = {h: seeds[h][2] / 10 if h in seeds else 0 for h in hosts}
    first, start = {h: list(v) for h, v in trust.items()}, dict(distrust)
    for _ in range(url_trust.ROUNDS):
        trust = {h: [first[h][k] + sum(0.85 * w / total[a] * trust[a][k] for (a, b), w in links.items() if b == h)
                     for k in (0, 1)] for h in hosts}
        distrust = {h: start[h] + sum(0.85 * w / total[h] * distrust[b] * (1 - sum(seeds.get(h, (0, 0, 0))[1:]) / 10)
                                      for (a, b), w in links.items() if a == h) for h in hosts}
    got = url_trust.spread_trust(
        spark.createDataFrame([(*k, w) for k, w in links.items()], "src string, dst string, weight long"),
        spark.createDataFrame([(h, *v) for h, v in seeds.items()], "node string, pages long, allowed long, blocked long"))
    for r in got.collect():
        pages, allowed = trust[r.node]
        assert math.isclose(r.trust, allowed / pages if pages else 0, abs_tol=1e-9)
        assert math.isclose(r.distrust, distrust[r.node], abs_tol=1e-9)


def test_links_between_hosts_come_from_addresses_with_a_host(spark):
    html = '<a href="http://B.example/x">1</a> <a HREF=//c.example>2</a> <a href="/word">3</a> <a href="https://a/">4</a>'
    pages = spark.createDataFrame([("http://a/p", html), (None, html), ("http://a/q", None)], "url string, html string")
    assert sorted(map(tuple, url_trust.host_links(pages).collect())) == [("a", "b.example", 1), ("a", "c.example", 1)]
