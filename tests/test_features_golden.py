"""A hand-worked league: several rounds, a season reset and dropped matches.

All teams, links and numbers are made up for the test.
"""

from datetime import datetime

from touchline.plans.features import match_features
from touchline.sources.tables import ELO_DUMPS, MATCH_INFO, RESULTS, TEAM_ALIASES, TEAM_INFO

# id, season, round, home, away, result, home cards, away cards, has rating
MATCHES = [
    ("m01", 2013, 1, "Ash", "Birch", "2-0", 1, 2, True),
    ("m02", 2013, 1, "Cedar", "Dune", "1-1", 0, 1, True),
    ("m03", 2013, 2, "Cedar", "Ash", "0-1", 3, 0, True),
    ("m04", 2013, 2, "Birch", "Dune", "0-2", 1, 1, True),
    ("m05", 2013, 3, "Ash", "Dune", "1-1", 2, 0, True),
    ("m06", 2013, 3, "Birch", "Cedar", "3-1", 0, 2, True),
    ("m07", 2013, 4, "Birch", "Ash", "1-2", 1, 1, True),
    ("m08", 2013, 4, "Dune", "Cedar", "1-0", 4, 4, False),
    ("m09", 2013, 5, "Ash", "Cedar", "0-3", 0, 0, True),
    ("m10", 2013, 5, "Dune", "Birch", "postponed", 0, 0, True),
    ("m11", 2014, 1, "Ash", "Birch", "0-0", 1, 1, True),
    ("m12", 2012, 1, "Ash", "Birch", "5-0", 0, 0, True),
]

# id -> outcome, home side, away side: cards, goals, wins, draws, losses, form, longest W run, longest L run
EXPECTED = {
    "m01": (1, (0, 0, 0, 0, 0, "", 0, 0), (0, 0, 0, 0, 0, "", 0, 0)),
    "m02": (0, (0, 0, 0, 0, 0, "", 0, 0), (0, 0, 0, 0, 0, "", 0, 0)),
    "m03": (-1, (0, 1, 0, 1, 0, "D", 0, 0), (1, 2, 1, 0, 0, "W", 1, 0)),
    "m04": (-1, (2, 0, 0, 0, 1, "L", 0, 1), (1, 1, 0, 1, 0, "D", 0, 0)),
    "m05": (0, (1, 3, 2, 0, 0, "WW", 2, 0), (2, 3, 1, 1, 0, "DW", 1, 0)),
    "m06": (1, (3, 0, 0, 0, 2, "LL", 0, 2), (3, 1, 0, 1, 1, "DL", 0, 1)),
    "m07": (-1, (3, 3, 1, 0, 2, "LLW", 1, 2), (3, 4, 2, 1, 0, "WWD", 2, 0)),
    "m09": (-1, (4, 6, 3, 1, 0, "WWDW", 2, 0), (5, 2, 0, 1, 2, "DLL", 0, 2)),
    "m11": (0, (0, 0, 0, 0, 0, "", 0, 0), (0, 0, 0, 0, 0, "", 0, 0)),
}

SIDE = ["Cum_Cards", "Cum_Scores", "Cum_Wins", "Cum_Draws", "Cum_Losses", "Cum_Streak",
        "Longest_Win_Streak", "Longest_Loss_Streak"]


def slug(name):
    return name.lower()


def tables(spark):
    ts = datetime(2020, 1, 1)
    results, info, payload = [], [], {}
    for mid, season, rnd, home, away, result, hc, ac, rated in MATCHES:
        path = f"/match/{slug(home)}/{slug(away)}/{season}{mid[1:]}"
        results.append((f"https://example.test{path}", home, away, result, season, rnd, "toy_league", ts,
                        f"Results/toy_league/toy_league_{season}.csv", None))
        info.append((path, None, "\r\nReferee: Made Up\r\n", float(hc), float(ac), 0.0, 0.0))
        if rated:
            payload[f"https://example.test{path}"] = {"Elo_home": 50, "Elo_away": 40}
    import json
    dumps = [(1, ts, json.dumps(payload))]
    stadiums = [("Ash", "Ashton", "England", "Ash Park", "1,000", "Grass")]
    return (
        spark.createDataFrame(results, RESULTS), spark.createDataFrame(info, MATCH_INFO),
        spark.createDataFrame(dumps, ELO_DUMPS), spark.createDataFrame(stadiums, TEAM_INFO),
        spark.createDataFrame([], TEAM_ALIASES),
    )


def test_hand_worked_features(spark):
    out = match_features(*tables(spark)).collect()
    got = {}
    for r in out:
        mid = "m" + r["Link"].rsplit("/", 1)[1][4:]
        got[mid] = (
            r["Outcome"],
            tuple(r[f"HT_{c}"] for c in SIDE),
            tuple(r[f"AT_{c}"] for c in SIDE),
        )
    assert got == EXPECTED


def test_stadium_columns(spark):
    out = {r["Home_Team"]: r for r in match_features(*tables(spark)).collect()}
    assert (out["Ash"]["Capacity"], out["Ash"]["Pitch"], out["Ash"]["Country"]) == (1000, 1, 4)
    assert (out["Birch"]["Capacity"], out["Birch"]["Pitch"], out["Birch"]["Country"]) == (None, 0, 0)


def test_form_laws(spark):
    rows = match_features(*tables(spark)).collect()
    for r in rows:
        for side in ("HT", "AT"):
            n = r[f"{side}_Cum_Wins"] + r[f"{side}_Cum_Draws"] + r[f"{side}_Cum_Losses"]
            assert n == len(r[f"{side}_Cum_Streak"])


def test_repartitioning_changes_nothing(spark):
    results, info, dumps, stadiums, aliases = tables(spark)
    a = match_features(results, info, dumps, stadiums, aliases)
    b = match_features(results.repartition(7), info.repartition(3), dumps, stadiums, aliases)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
