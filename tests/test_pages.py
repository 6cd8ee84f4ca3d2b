"""Rating blocks of stored pages, including pages that are not well formed.

The pages are made up for the test.
"""

from datetime import datetime

import pytest

from touchline.operators.pages import extract_page_ratings, read_ratings, scraped_ratings
from touchline.sources.tables import MATCH_INFO, RATING_PAGES

BLOCK = ('<div id="mod_team_analysis" class="panel"><table class="stats"><tbody>'
         '<tr><th>Home</th><th></th><th>Away</th></tr>'
         '<tr><td><span>{h}</span></td><td>ELO</td><td><span>{a}</span></td></tr>'
         '<tr><td><span>3</span></td><td>Rank</td><td><span>5</span></td></tr></tbody></table></div>')


@pytest.mark.parametrize("html,expected", [
    (BLOCK.format(h="57", a="47"), ("57", "47")),
    (BLOCK.format(h=" 61 ", a="\n39 "), ("61", "39")),
    (BLOCK.format(h="", a="47"), ("", "47")),
    # unclosed cells and rows, no tbody
    ('<div id="mod_team_analysis"><table><tr><th>H<th><th>A<tr><td><span>58</span><td>ELO<td><span>44</span>'
     '<tr><td><span>1</span></table></div>', ("58", "44")),
    # look-alike markup inside a script string comes first
    ('<script>var t = "<div id=\'mod_team_analysis\'><table><tr><td><span>0</span></td></tr></table></div>";</script>'
     + BLOCK.format(h="70", a="30"), ("70", "30")),
    # block missing, or present but empty
    ("<html><body><p>no ratings here</p></body></html>", (None, None)),
    ('<div id="mod_team_analysis"></div>', (None, None)),
    # only one row: the second row is missing
    ('<div id="mod_team_analysis"><table><tr><td><span>1</span></td></tr></table></div>', (None, None)),
    # second row without a third cell
    ('<div id="mod_team_analysis"><table><tr><th>a</th></tr><tr><td><span>9</span></td></tr></table></div>',
     ("9", None)),
    (None, (None, None)),
])
def test_read_ratings(html, expected):
    assert read_ratings(html) == expected


def test_extract_and_latest_page(spark):
    t1, t2 = datetime(2020, 1, 1), datetime(2020, 2, 1)
    pages = spark.createDataFrame([
        (1, "https://x.test/match/a/b/2013", t1, BLOCK.format(h="50", a="40")),
        (2, "https://x.test/match/a/b/2013", t2, "<html>failed fetch</html>"),
        (3, "https://x.test/match/c/d/2013", t1, BLOCK.format(h="55", a="45")),
    ], RATING_PAGES)
    info = spark.createDataFrame([
        ("/match/a/b/2013", None, None, 1.0, 1.0, 0.0, 0.0),
        ("/match/a/b/2013", None, None, 1.0, 1.0, 0.0, 0.0),
        ("/match/c/d/2013", None, None, 1.0, 1.0, 0.0, 0.0),
        ("/match/e/f/2013", None, None, 1.0, 1.0, 0.0, 0.0),
    ], MATCH_INFO)
    extracted = {r["page_id"]: (r["Home_ELO"], r["Away_ELO"]) for r in extract_page_ratings(pages).collect()}
    assert extracted == {1: ("50", "40"), 2: (None, None), 3: ("55", "45")}
    out = {r["Link"]: (r["Url"], r["Home_ELO"], r["Away_ELO"])
           for r in scraped_ratings(info, pages, "https://x.test").collect()}
    assert out == {
        "/match/a/b/2013": ("https://x.test/match/a/b/2013", None, None),
        "/match/c/d/2013": ("https://x.test/match/c/d/2013", "55", "45"),
        "/match/e/f/2013": ("https://x.test/match/e/f/2013", None, None),
    }
