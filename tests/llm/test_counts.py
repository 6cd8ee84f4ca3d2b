"""Phrases, mixtures and whitening against brute force, over samples and odd made-up rows."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from touchline.llm import jobs, mixing, phrases, whitening


def brute_collocations(rows, least, top):
    found, words = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\x0A-\x0D]", (text or "").translate({i: i + 32 for i in range(65, 91)})):
            w = re.findall("[^\x20\x09]+", piece)
            words[lang] += len(w)
            for size in (1, 2, 3):
                found[lang].update(tuple(w[i : i + size]) for i in range(len(w) - size + 1))
    out = []
    for lang, f in found.items():
        kept = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        covered = {q for p, a in kept.items() if len(p) == 3 for q in (p[:2], p[1:]) if 100 * a >= 50 * f[q]}
        rows = []
        for p in kept.keys() - covered:
            score, cut = min((1_000_000 * f[p] ** 2 // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            rows.append((-score, -f[p], " ".join(p).encode(), f[p[:cut]], f[p[cut:]]))
        out += [(lang, i + 1, p.decode(), -a, left, right, words[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(rows)[:top])]
    return sorted(out)


def test_collocations_match_brute_force(spark, sample, odd_docs):
    docs = sample(spark, "documents").select("lang", "text", "source").unionByName(odd_docs.select(F.lit(None).cast("string").alias("lang"), "text", "source"))
    rows = [tuple(r) for r in docs.select("lang", "text").collect()]
    wanted = brute_collocations(rows, 10, 50)
    assert sorted(map(tuple, phrases.collocations(docs, top=50).collect())) == wanted
    # With so few hashes nearly all words share one and need ids of their own.
    assert sorted(map(tuple, phrases.collocations(docs, top=50, id_bits=8).collect())) == wanted


def test_collocation_ties_and_overlaps(spark):
    # Texts made up for the test.
    docs = spark.createDataFrame([("a", "x X x x, p q\tr. é p q r"), ("a", "P q r;q r\nx"), ("b", None), (None, "x x x")], "lang string, text string")
    rows = [tuple(r) for r in docs.collect()]
    assert sorted(map(tuple, phrases.collocations(docs, least=2).collect())) == brute_collocations(rows, 2, 2000) != []
    assert phrases.collocations(docs.limit(0)).count() == 0


def test_filters_lose_nothing():
    random = np.random.default_rng(1)
    ids = random.integers(0, 1 << 42, (3, 1000)).astype(np.uint64)
    high, low = phrases.permute(*phrases.pack(*ids))
    order = np.lexsort((low, high))
    counts = random.integers(1, 1 << 40, 1000).astype(np.uint64)
    data = phrases.encode(high[order], low[order], counts, 0, phrases.SLOTS)
    high, low, found = phrases.decode(data, 0, phrases.SLOTS)
    assert (found == counts).all() and (np.array(phrases.unpack(*phrases.restore(high, low))) == ids[:, order]).all()


def test_blocks_go_to_the_highest_quotients():
    random = np.random.default_rng(2)
    for _ in range(50):
        shares, most = random.integers(0, 50, 7), random.integers(0, 20, 7)
        given = np.zeros(7, int)
        for _ in range(40):
            quotients = np.where((given < most) & (shares > 0), shares / (2 * given + 1), -1)
            if quotients.max() > 0:
                given[quotients.argmax()] += 1
        assert (mixing.apportion(shares, 40, most) == given).all()


def test_targets_stop_at_thrice_the_source():
    found = mixing.targets({"a": 10, "b": 1000, "c": 990, "d": 0}, {"a": 1, "b": 2, "c": 3, "d": 1})
    assert found == {"a": 30, "d": 0, "b": pytest.approx(788), "c": pytest.approx(1182)}


@pytest.mark.parametrize("table", ["sample", "odd", "empty"])
def test_mixture_meets_its_targets(spark, sf001, sample, odd_docs, table):
    if table == "sample":
        found = jobs.mixed_documents(spark, sf001)
        docs, again = sample(spark, "documents"), jobs.mixed_documents(spark, sf001)
    else:
        docs = odd_docs.withColumn("source", F.when(F.col("doc_id") % 4 < 3, F.col("doc_id") % 4).cast("string"))
        docs = docs.unionByName(docs).limit(0 if table == "empty" else 100)
        found, again = (mixing.mix(docs, lambda sources: dict.fromkeys(sources, 1)) for _ in range(2))
    rows = found.collect()
    assert sorted(map(repr, rows)) == sorted(map(repr, again.collect())) and len(rows) == docs.count()
    taken, wanted = Counter(), {}
    for r in rows:
        assert 0 <= r.taken <= 3 * r.size and r.taken == r.copies * r.size + sum(s.end - s.start for s in r.spans)
        taken[r.source_size, r.target] += r.taken
        wanted[r.source_size, r.target] = r.target
    assert all(abs(taken[s] - target) <= 0.02 * target + 1 for s, target in wanted.items())
    if table == "sample":
        words = mixing.mixed_texts(docs, found).select(F.sum(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")))).first()[0]
        assert words == sum(r.taken for r in rows)


def brute_whitening(vectors, weights):
    x = np.floor(64 * np.array(vectors, float)).astype(int) + 1_000_000
    distinct, copies = np.unique(x, axis=0, return_counts=True)
    w = copies if weights else np.ones(len(distinct), int)
    n, s = int(w.sum()), w @ distinct
    centred = (distinct * n - s) / n
    values, axes = np.linalg.eigh((centred * w[:, None]).T @ centred / n)
    values, axes = values[::-1], axes[:, ::-1]
    return n, ((x * n - s) ** 2).sum(axis=1), np.abs((x * n - s) / n @ axes / np.sqrt(values)), values / values.sum()


@pytest.mark.parametrize("weights", [False, True])
def test_whitening_matches_numpy(spark, weights):
    random = np.random.default_rng(3)
    vectors = np.vstack([random.normal(size=(300, 5)) @ np.diag([1, 2, 3, 4, 5]), np.tile([0.5, 1, -1, 0, 2], (200, 1))])
    bad = [None, [], [1.0, None, 0.0, 0.0, 0.0], [float("nan")] * 5, [float("inf")] + [0.0] * 4, [1.0, 2.0]]
    rows = [(i, v.tolist(), "clash") for i, v in enumerate(vectors)] + [(-1, v, "clash") for v in bad]
    found = whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>, n string"), components=5, weigh_copies=weights)
    got = sorted(found.collect(), key=lambda r: r.vec_id)
    n, deviation, white, explained = brute_whitening(vectors, weights)
    assert [r.vec_id for r in got] == list(range(500)) and {r.n for r in got} == {n} and [r.deviation for r in got] == deviation.tolist()
    assert np.allclose(np.abs([r.whitened for r in got]), white, atol=1e-8) and np.allclose(got[0].explained, explained[:5])
    assert got[0].identity_error < 1e-8


def test_whitening_without_variance(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<double>")
    assert [(r.vec_id, r.n, r.deviation, r.whitened) for r in whitening.whiten(same).orderBy("vec_id").collect()] == [(1, 1, 0, []), (2, 1, 0, [])]
    flat = spark.createDataFrame([(i, [float(i), 3.0, 1e300]) for i in range(9)], "vec_id long, embedding array<double>")
    assert {len(r.whitened) for r in whitening.whiten(flat).collect()} == {1}
    assert whitening.whiten(same.limit(0)).count() == 0
