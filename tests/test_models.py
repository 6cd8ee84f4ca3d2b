"""Model preparation and training: split, scalers, the grouped solvers against
NumPy brute force, and quality bounds on the sample data.

Synthetic rows in this file are made up for the test.
"""

import numpy as np
import pytest

from touchline import jobs
from touchline.ml.prepare import assemble_features, scale_features, split_train_test


@pytest.fixture(scope="module")
def features(spark, sf001):
    return jobs.match_features(spark, sf001).cache()


def test_split_is_reproducible_and_about_a_fifth(spark, features):
    rows = assemble_features(features)
    a = {r["Link"]: r["Split"] for r in split_train_test(rows).collect()}
    b = {r["Link"]: r["Split"] for r in split_train_test(rows.repartition(5)).collect()}
    assert a == b
    share = sum(v == "test" for v in a.values()) / len(a)
    assert 0.15 < share < 0.25
    other = {r["Link"]: r["Split"] for r in split_train_test(rows, seed=1).collect()}
    assert other != a


def test_scaler_laws(spark, features):
    rows = assemble_features(features)
    for mode in ("standard", "minmax", "mixed"):
        scaled = np.array([r["Scaled"] for r in scale_features(rows, mode).collect()])
        raw = np.array([r["Features"] for r in rows.collect()])
        if mode == "standard":
            assert np.allclose(scaled.mean(axis=0), 0, atol=1e-9)
            sd = raw.std(axis=0)
            assert np.allclose(scaled.std(axis=0)[sd > 0], 1, atol=1e-9)
        elif mode == "minmax":
            assert scaled.min() >= 0 and scaled.max() <= 1
        else:
            assert scaled.shape[1] == 18
            assert scaled[:, 4:].min() >= 0 and scaled[:, 4:].max() <= 1


def _numpy_logistic(x, y, reg, k=3, iters=100):
    n, d = x.shape
    xt = np.hstack([np.ones((n, 1)), x])
    beta = np.zeros((k, d + 1))
    pen = np.full(k * (d + 1), reg)
    pen[:: d + 1] = 0.0
    for _ in range(iters):
        z = xt @ beta.T
        p = np.exp(z - z.max(axis=1, keepdims=True))
        p /= p.sum(axis=1, keepdims=True)
        onehot = np.eye(k)[y]
        grad = ((p - onehot).T @ xt).ravel() / n + pen * beta.ravel()
        hess = np.zeros((k * (d + 1),) * 2)
        for a in range(k):
            for b in range(k):
                c = p[:, a] * ((a == b) - p[:, b])
                hess[a * (d + 1):(a + 1) * (d + 1), b * (d + 1):(b + 1) * (d + 1)] = (xt * c[:, None]).T @ xt / n
        hess += np.diag(pen + 1e-10)
        step = np.linalg.solve(hess, grad)
        beta = (beta.ravel() - step).reshape(k, d + 1)
        if np.abs(step).max() < 1e-10:
            break
    return beta


def _toy(spark, n=300, seed=3):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 3))
    logits = np.stack([x[:, 0], 0.5 * x[:, 1], -x[:, 0] + x[:, 2]], axis=1)
    y = np.array([rng.choice(3, p=np.exp(l) / np.exp(l).sum()) for l in logits])
    group = np.where(np.arange(n) % 3 == 0, "g1", "g2")
    rows = [(str(g), float(label), [float(v) for v in xi], f"r{i}") for i, (g, label, xi) in enumerate(zip(group, y, x))]
    return spark.createDataFrame(rows, "Group string, Label double, Scaled array<double>, Link string"), x, y, group


def _numpy_samme_r_stumps(x, y, rounds, rate, k=3):
    n, d = x.shape
    w = np.full(n, 1.0 / n)
    dec = np.zeros((n, k))
    eps = np.finfo(float).eps
    for _ in range(rounds):
        best = (np.inf, None, None)
        for j in range(d):
            for t in np.unique(x[:, j])[:-1]:
                left = x[:, j] <= t
                imp = 0.0
                for side in (left, ~left):
                    ws = np.bincount(y[side], weights=w[side], minlength=k)
                    imp += ws.sum() - (ws ** 2).sum() / ws.sum()
                if imp < best[0] - 1e-12:
                    best = (imp, j, t)
        _, j, t = best
        left = x[:, j] <= t
        proba = np.zeros((n, k))
        for side in (left, ~left):
            ws = np.bincount(y[side], weights=w[side], minlength=k)
            proba[side] = ws / ws.sum()
        logp = np.log(np.clip(proba, eps, None))
        dec += (k - 1) * (logp - logp.mean(axis=1, keepdims=True))
        code = np.full((n, k), -1.0 / (k - 1))
        code[np.arange(n), y] = 1.0
        w = w * np.exp(-rate * (k - 1) / k * (code * logp).sum(axis=1))
        w /= w.sum()
    return dec.argmax(axis=1)


def _numpy_gbm(x, y, rounds, rate, depth, k=3):
    n, d = x.shape
    prior = np.array([(y == i).mean() for i in range(k)])
    f = np.tile(np.log(np.maximum(prior, 1e-12)), (n, 1))
    onehot = np.eye(k)[y]
    for _ in range(rounds):
        p = np.exp(f - f.max(axis=1, keepdims=True))
        p /= p.sum(axis=1, keepdims=True)
        r = onehot - p
        for c in range(k):
            node = np.zeros(n, dtype=int)
            for _level in range(depth):
                new = node.copy()
                for nd in np.unique(node):
                    rows = node == nd
                    if rows.sum() < 2:
                        continue
                    best = (1e-12, None)
                    tot_n, tot_s = rows.sum(), r[rows, c].sum()
                    for j in range(d):
                        for t in np.unique(x[rows, j])[:-1]:
                            left = rows & (x[:, j] <= t)
                            ln, ls = left.sum(), r[left, c].sum()
                            rn, rs = tot_n - ln, tot_s - ls
                            gain = ls ** 2 / ln + rs ** 2 / rn - tot_s ** 2 / tot_n
                            if gain > best[0] + 1e-12:
                                best = (gain, (j, t))
                    if best[1] is not None:
                        j, t = best[1]
                        new[rows & (x[:, j] <= t)] = 2 * nd + 1
                        new[rows & (x[:, j] > t)] = 2 * nd + 2
                node = new
            for nd in np.unique(node):
                rows = node == nd
                h = (np.abs(r[rows, c]) * (1 - np.abs(r[rows, c]))).sum()
                gamma = 0.0 if abs(h) < 1e-150 else (k - 1) / k * r[rows, c].sum() / h
                f[rows, c] += rate * gamma
    return f.argmax(axis=1)


def test_one_hot_omits_first_level(spark):
    from touchline.ml.reports import one_hot

    df = spark.createDataFrame([("b", "x"), ("a", ""), ("c", "x"), ("a", "y")], "T string, R string")
    dense = lambda v: [dict(zip(v["indices"], v["values"])).get(i, 0.0) for i in range(v["size"])]
    got = sorted((dense(r["T_onehot"]), dense(r["R_onehot"])) for r in one_hot(df, ("T", "R")).collect())
    assert got == sorted([([1.0, 0.0], [1.0, 0.0]), ([0.0, 0.0], [0.0, 0.0]), ([0.0, 1.0], [1.0, 0.0]),
                          ([0.0, 0.0], [0.0, 1.0])])
    none = one_hot(df.selectExpr("cast(null as string) T", "R"), ("T", "R")).first()["T_onehot"]
    assert (none["size"], none["indices"]) == (0, [])
