"""Profiling and quality reports against brute-force computations over the
collected sample rows, plus the bounds of the approximate jobs."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from touchline import jobs
from touchline.operators import profile
from touchline.plans.features import FEATURES


@pytest.fixture(scope="module")
def features(spark, sf001):
    return jobs.match_features(spark, sf001).cache()


@pytest.fixture(scope="module")
def local(features):
    return features.toPandas()


def test_histograms(spark, features, local):
    out = profile.histograms(features, FEATURES, 10).toPandas()
    for c in FEATURES:
        v = local[c].dropna().astype(float).to_numpy()
        got = out[out.Column == c].sort_values("Bin")
        lo, hi = v.min(), v.max()
        if lo == hi:
            lo, hi = lo - 0.5, hi + 0.5
        w = (hi - lo) / 10
        idx = np.minimum(np.floor((v - lo) / w), 9).astype(int)
        want = np.bincount(idx, minlength=10)
        assert list(got.Count) == list(want), c
        assert np.allclose(got.Lower, lo + np.arange(10) * w)


def test_correlations(spark, features, local):
    out = {(r["Column_A"], r["Column_B"]): (r["N"], r["Corr"])
           for r in profile.correlation_matrix(features, FEATURES).collect()}
    assert len(out) == 400
    for a in FEATURES:
        for b in FEATURES:
            cols = [a] if a == b else [a, b]
            both = local[cols].dropna().astype(float)
            n, corr = out[(a, b)]
            assert n == len(both)
            sa, sb = both[a].std(ddof=0), both[b].std(ddof=0)
            if n < 2 or sa == 0 or sb == 0:
                assert corr is None
            elif a == b:
                assert corr == 1.0
            else:
                want = ((both[a] - both[a].mean()) * (both[b] - both[b].mean())).mean() / (sa * sb)
                assert math.isclose(corr, want, abs_tol=1e-9)
                assert out[(b, a)][1] == corr


def test_box_stats(spark, sf001):
    totals = jobs.season_totals(spark, sf001)
    local = totals.select("Season", "Wins").toPandas()
    out = {r["Season"]: r for r in profile.box_stats(totals, "Season", "Wins").collect()}
    for season, grp in local.groupby("Season"):
        v = np.sort(grp.Wins.to_numpy().astype(float))
        q1, med, q3 = np.percentile(v, [25, 50, 75])
        lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        inside = v[(v >= lo) & (v <= hi)]
        r = out[season]
        assert (r["N"], r["Q1"], r["Median"], r["Q3"]) == (len(v), q1, med, q3)
        assert (r["Lower_Whisker"], r["Upper_Whisker"]) == (inside.min(), inside.max())
        assert r["Outliers"] == len(v) - len(inside)


def test_approx_quantiles_rank_error(spark, features, local):
    out = {r["Column"]: r for r in profile.approx_quantiles(features, FEATURES).collect()}
    for c in FEATURES:
        v = np.sort(local[c].dropna().astype(float).to_numpy())
        n = len(v)
        r = out[c]
        assert r["Q1"] <= r["Median"] <= r["Q3"]
        for p, q in ((0.25, r["Q1"]), (0.5, r["Median"]), (0.75, r["Q3"])):
            assert q in v
            lo, hi = np.searchsorted(v, q, "left"), np.searchsorted(v, q, "right")
            target = p * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_approx_teams_close_to_exact(spark, sf001):
    exact = {r["League"]: r for r in jobs.teams_per_league(spark, sf001).collect()}
    approx = {r["League"]: r for r in jobs.approx_teams_per_league(spark, sf001).collect()}
    assert set(exact) == set(approx)
    for league, e in exact.items():
        for c in ("Home_Teams", "Away_Teams"):
            if e[c] < 100:
                assert approx[league][c] == e[c]
            else:
                assert abs(approx[league][c] - e[c]) <= 0.05 * e[c]


def test_profile_and_missing_map(spark, sf001):
    totals = jobs.season_totals(spark, sf001)
    prof = {r["Column"]: r for r in jobs.profile_columns(spark, sf001).collect()}
    n = totals.count()
    assert len(prof) == 33 and [prof[c]["Position"] for c in totals.columns] == list(range(1, 34))
    assert all(r["Non_Null"] + r["Missing"] == n for r in prof.values())
    assert prof["Capacity"]["Type"] == "string" and prof["Wins"]["Type"] == "int"
    mm = jobs.missing_map(spark, sf001)
    country = mm.filter(F.col("Column") == "Country").agg(
        F.sum(F.col("Missing_Share") * F.col("Rows")).alias("m")).first()["m"]
    assert round(country) == prof["Country"]["Missing"]


def test_quality_counts_are_consistent(spark, sf001):
    rep = {(r["Source"], r["Check"]): r["Rows"] for r in jobs.data_quality_report(spark, sf001).collect()}
    assert len(rep) == 16
    raw = spark.read.parquet(f"{sf001}/results.parquet")
    assert rep[("results", "rows")] == raw.count()
    assert rep[("results", "exact_repeats")] == raw.count() - raw.distinct().count()
    current = rep[("results", "rows")] - rep[("results", "exact_repeats")] - rep[("results", "superseded")]
    clean = jobs.results_load(spark, sf001).count()
    quarantined = jobs.results_quarantine(spark, sf001).count()
    assert current == clean + quarantined


def test_repeated_keys_brute_force(spark, sf001):
    got = {(r["Source"], r["HT_Link"], r["AT_Link"], r["Season"]): (r["Rows"], r["Links"])
           for r in jobs.repeated_fixture_keys(spark, sf001).collect()}
    mi = jobs.match_info_load(spark, sf001).toPandas().dropna(subset=["HT_Link", "AT_Link", "Season"])
    grouped = mi.groupby(["HT_Link", "AT_Link", "Season"]).agg(rows=("Link", "size"), links=("Link", "nunique"))
    want = {("match_info", *k): (int(v.rows), int(v.links)) for k, v in grouped.iterrows() if v.rows > 1}
    assert {k: v for k, v in got.items() if k[0] == "match_info"} == want
