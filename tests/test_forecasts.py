"""Standings, ratings, alias proposals and forecasts against brute force over the samples."""

import re
import unicodedata
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from touchline import jobs
from touchline.ml import bayes, forecast
from touchline.operators import aliases
from touchline.plans import features as feature_plan
from touchline.sources.tables import Tables


@pytest.fixture(params=["sample", "odd"])
def base(request, sf001, odd_dir):
    return sf001 if request.param == "sample" else odd_dir


def test_standings_match_brute_force(spark, base):
    seasons = defaultdict(list)
    for r in jobs.team_matches(spark, base).collect():
        seasons[r.League, r.Season].append(r)
    wanted = {}
    for season, rows in seasons.items():
        for now in {r.Round for r in rows}:
            table = {}
            for team in {r.Team for r in rows}:
                played = [r for r in rows if r.Team == team and r.Round <= now]
                won, drawn, lost, goals, conceded = (sum(getattr(r, c) for r in played) for c in ("Win", "Draw", "Loss", "Goals", "Conceded"))
                table[team] = (len(played), won, drawn, lost, goals, conceded, goals - conceded, 3 * won + drawn)
            order = lambda t: (t[7], t[6], t[4])
            for team, t in table.items():
                wanted[*season, now, team] = (*t, 1 + sum(order(o) > order(t) for o in table.values()))
    got = {tuple(r)[:4]: tuple(r)[4:] for r in jobs.standings_by_round(spark, base).collect()}
    assert got == wanted and len(got) == jobs.standings_by_round(spark, base).count()


def test_last_round_equals_the_season_end(spark, sf001):
    end = {(r.League, r.Season, r.Team): (r.Last_Round, r.Matches, r.Wins, r.Draws, r.Losses, r.Goals, r.Conceded) for r in jobs.season_end_form(spark, sf001).collect()}
    last = {}
    for r in jobs.standings_by_round(spark, sf001).orderBy("Round").collect():
        last[r.League, r.Season, r.Team] = (r.Matches, r.Wins, r.Draws, r.Losses, r.Goals, r.Conceded)
    assert last == {k: v[1:] for k, v in end.items()}


def test_ratings_match_brute_force(spark, base):
    rounds = defaultdict(list)
    for r in jobs.results_load(spark, base).collect():
        rounds[r.League, r.Season, r.Round].append(r)
    now, wanted = defaultdict(lambda: 1500.0), {}
    for (league, _, _), rows in sorted(rounds.items()):
        moves = defaultdict(float)
        for r in rows:
            home, away = now[league, r.Home_Team.strip()], now[league, r.Away_Team.strip()]
            wanted[r.Match_Path] = (home, away)
            score = (r.Home_Score > r.Away_Score) + (r.Home_Score == r.Away_Score) / 2
            move = 20 * (score - 1 / (1 + 10 ** ((away - home) / 400)))
            moves[league, r.Home_Team.strip()] += move
            moves[league, r.Away_Team.strip()] -= move
        for team, move in moves.items():
            now[team] += move
    got = {r.Match_Path: (r.Home_Rating, r.Away_Rating) for r in jobs.ratings_from_results(spark, base).collect()}
    assert got.keys() == wanted.keys() and all(got[k] == pytest.approx(wanted[k]) for k in wanted)
    assert sum(now.values()) / len(now) == pytest.approx(1500)


def test_alias_candidates_match_brute_force(spark, base):
    def parts(name):
        bare = "".join(c for c in unicodedata.normalize("NFD", name.lower()) if not unicodedata.combining(c))
        plain = re.sub(r"[\W_]+", " ", bare).strip()
        return {plain[i : i + 3] for i in range(max(1, len(plain) - 2))} if plain else set()

    t = Tables(spark, base)
    # Club names made up for the test: accents, short names, one that shares nothing and one without letters.
    more = spark.createDataFrame([("FC  Bribrí",), ("Ño",), ("ZZZZ qqq",), ("--",), ("Union",)], "Team string")
    info = t.team_info.select("Team").unionByName(more)
    home, away = ({r[0].strip() for r in t.results.select(c).collect()} for c in ("Home_Team", "Away_Team"))
    listed = {r[0].strip() for r in info.collect()}
    wanted = {}
    for club in listed - home - away:
        a, best = parts(club), (0.0, 0, None)
        for team in home - listed:
            b = parts(team)
            if a & b:
                best = min(best, (-len(a & b) / min(len(a), len(b)), -len(a & b), team), key=lambda x: (x[0], x[1], x[2] or ""))
        wanted[club] = (best[2], -best[0])
    got = {r.Club: (r.Team, r.Similarity) for r in aliases.alias_candidates(t.results, info).collect()}
    assert got == wanted and ("ZZZZ qqq" in got and got["--"] == (None, 0))


def test_unplayed_matches_see_earlier_history_only(spark, sf001):
    t = Tables(spark, sf001)
    raw = (t.results, t.match_info, t.elo_dumps, t.team_info, t.team_aliases)
    played = feature_plan.match_features(*raw).cache()
    coming = feature_plan.unplayed_features(*raw).cache()
    assert coming.count() > 0
    # The goals of every earlier complete match of the team in that league season, and no others.
    team = defaultdict(list)
    scores = {r.Match_Path: r for r in jobs.results_load(spark, sf001).collect()}
    for r in played.select("Link").collect():
        m = scores["/match/" + r.Link.split("/match/")[1]]
        for name, goals in ((m.Home_Team, m.Home_Score), (m.Away_Team, m.Away_Score)):
            team[m.League, m.Season, name].append((m.Round, m.Match_Path, goals))
    for r in coming.collect():
        for side, name in (("HT", r.Home_Team), ("AT", r.Away_Team)):
            before = [g for at, path, g in team[r.League, r.Season, name] if (at, path) < (r.Round, r.Match_Path)]
            assert (r[f"{side}_Cum_Scores"], len(r[f"{side}_Cum_Streak"])) == (sum(before), len(before))
    found = forecast.predict_unplayed(played, coming).collect()
    assert len(found) == coming.count()
    for r in found:
        chances = (r.Away_Win, r.Draw, r.Home_Win)
        if r.Predicted is None:
            assert chances == (None, None, None)
        else:
            assert sum(chances) == pytest.approx(1) and chances.index(max(chances)) - 1 == r.Predicted
    assert any(r.Predicted is not None for r in found)


def test_backtest_ignores_later_seasons(spark, sf001):
    features = jobs.match_features(spark, sf001).cache()
    rows = {r.Season: r for r in forecast.season_backtest(features).collect()}
    seasons = sorted(rows)
    assert all(rows[a].Train_Rows + rows[a].Test_Rows == rows[b].Train_Rows for a, b in zip(seasons, seasons[1:]))
    assert all(0 <= r.Test_Accuracy <= 1 and 0 <= r.Baseline_Accuracy <= 1 for r in rows.values())
    changed = features.withColumn("Outcome", F.when(F.col("Season") == seasons[1], F.lit(-1)).otherwise(F.col("Outcome")))
    again = {r.Season: r for r in forecast.season_backtest(changed).collect()}
    assert again[seasons[0]] == rows[seasons[0]] and again[seasons[1]] != rows[seasons[1]]
    few = {r.Season: r.Test_Accuracy for r in forecast.season_backtest(features, min_train=10**9).collect()}
    assert few == dict.fromkeys(seasons)


def test_naive_bayes_matches_numpy(spark, base):
    found = jobs.naive_bayes_outcome(spark, base).first()
    rows = jobs.assemble_features(spark, base).join(jobs.train_test_split(spark, base), "Link").collect()
    x, y = np.array([r["Features"] for r in rows]), np.array([r["Outcome"] for r in rows])
    train = np.array([r["Split"] == "train" for r in rows])
    spread = x[train].std(axis=0)
    x = np.where(spread > 0, (x - x[train].mean(axis=0)) / np.where(spread > 0, spread, 1), 0)
    scores = []
    for outcome in (-1, 0, 1):
        own = x[train & (y == outcome)]
        mean, variance = own.mean(axis=0), own.var(axis=0) + 1e-9
        scores.append(np.log(len(own)) - (np.log(variance) + (x - mean) ** 2 / variance).sum(axis=1) / 2)
    hit = np.argmax(scores, axis=0) - 1 == y
    assert (found["Train_Rows"], found["Test_Rows"]) == (train.sum(), (~train).sum())
    assert found["Train_Accuracy"] == pytest.approx(hit[train].mean())
    assert found["Test_Accuracy"] == pytest.approx(hit[~train].mean())


def test_naive_bayes_without_rows(spark, base):
    found = bayes.naive_bayes_outcome(jobs.match_features(spark, base).limit(0)).first()
    assert tuple(found) == ("NaiveBayes", None, None, 0, 0)


def test_backtest_makes_its_features_once(spark, sf001):
    made = spark.sparkContext.accumulator(0)

    def seen(row):
        made.add(1)
        return row

    features = jobs.match_features(spark, sf001).cache()
    rows = forecast.season_backtest(spark.createDataFrame(features.rdd.map(seen), features.schema)).collect()
    assert len(rows) > 2 and made.value == features.count()
