"""Column expressions on the dirty cases the raw tables contain.

Links, names and texts below are made up for the test.
"""

import pytest
from pyspark.sql import functions as F

from touchline.functions import (
    clean_capacity, clean_referee, country_code, link_keys, longest_run, match_path, parse_score, pitch_code,
)


def one_col(spark, values, name="v"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def test_link_keys(spark):
    links = [
        "https://host.test/match/ash-fc/birch-utd/2013",
        "http://host.test/match/ash-fc/birch-utd/2013487",
        "/match/ash-fc/birch-utd/2013",
        "https://host.test/match/ash-fc/2013",
        "https://host.test/match/mat-ch/hat/2014",
        "https://host.test/other/a/b/2013",
        "https://host.test/match/a/b/20x3",
    ]
    keys = link_keys("v")
    rows = one_col(spark, links).select(
        "v", match_path("v").alias("p"), keys["HT_Link"].alias("h"), keys["AT_Link"].alias("a"),
        keys["Season"].alias("s")).collect()
    got = {r["v"]: (r["p"], r["h"], r["a"], r["s"]) for r in rows}
    assert got[links[0]] == ("/match/ash-fc/birch-utd/2013", "ash-fc", "birch-utd", 2013)
    assert got[links[1]][1:] == ("ash-fc", "birch-utd", 2013)
    assert got[links[2]] == got[links[0]]
    assert got[links[3]][1:] == (None, None, None)
    assert got[links[4]][1:] == ("mat-ch", "hat", 2014)
    assert got[links[5]] == (None, None, None, None)
    assert got[links[6]][1:] == ("a", "b", None)


@pytest.mark.parametrize("text,home,away", [
    ("2-1", 2, 1), (" 2 - 1", 2, 1), ("10-0", 10, 0), ("0-0", 0, 0), ("postponed", None, None),
    ("PSTP", None, None), ("3", None, None), ("1-1-0", None, None), ("1 (4-3) 1", None, None),
    ("-", None, None), ("", None, None), (None, None, None), ("2-", None, None),
])
def test_parse_score(spark, text, home, away):
    h, a = parse_score("v")
    row = one_col(spark, [text]).select(h.alias("h"), a.alias("a")).first()
    assert (row["h"], row["a"]) == (home, away)


@pytest.mark.parametrize("raw,name", [
    ("\r\nReferee: Anna Moore\r\n", "Anna Moore"),
    ("Referee: Pierre\n", "Pierre"),
    ("\r\nReferee:\r\n", ""),
    ("  Referee:   Ulla Leer ", "Ulla Leer"),
    ("No label", "No label"),
    (None, None),
])
def test_clean_referee(spark, raw, name):
    assert one_col(spark, [raw]).select(clean_referee("v").alias("r")).first()["r"] == name


@pytest.mark.parametrize("raw,seats", [
    ("41,500", 41500), ("8200.0", 8200), ("8200", 8200), ("12.000", 12000), ("1.234.567", 1234567),
    (" 9,562 ", 9562), ("nan", None), ("", None), (None, None), ("big", None), ("12.0000", 12),
])
def test_clean_capacity(spark, raw, seats):
    assert one_col(spark, [raw]).select(clean_capacity("v").alias("c")).first()["c"] == seats


@pytest.mark.parametrize("raw,code", [
    ("Grass", 1), ("natural ", 1), ("Césped", 1), ("CESPED REAL", 1), ("césped natural", 1),
    ("Cesped natural", 1), ("Césped artificial", 2), ("AirFibr ", 3), ("Hybrid", 0), ("", 0), (None, 0),
])
def test_pitch_code(spark, raw, code):
    assert one_col(spark, [raw]).select(pitch_code("v").alias("c")).first()["c"] == code


@pytest.mark.parametrize("raw,code", [
    ("Germany", 1), ("NETHERLANDS", 2), (" france", 3), ("England", 4), ("portugal ", 5), ("Spain", 6),
    ("ITALY ", 7), ("España", 0), ("Scotland", 0), ("", 0), (None, 0),
])
def test_country_code(spark, raw, code):
    assert one_col(spark, [raw]).select(country_code("v").alias("c")).first()["c"] == code


@pytest.mark.parametrize("form,w,l", [("", 0, 0), ("WWDLLLW", 2, 3), ("DDD", 0, 0), ("LWWWL", 3, 1)])
def test_longest_run(spark, form, w, l):
    row = one_col(spark, [form]).select(longest_run("v", "W").alias("w"), longest_run("v", "L").alias("l")).first()
    assert (row["w"], row["l"]) == (w, l)
