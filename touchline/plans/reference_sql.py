"""Reference SQL (DuckDB dialect) for the feature table, the season-totals table
and the reports built on them. Compared with the Spark jobs in the test suite."""

from touchline.operators.reference_sql import (
    CURRENT_RESULTS_CTE, MATCH_INFO_CTE, RATINGS_CTE, TEAM_INFO_CTE, _trim, capacity_of, longest_run_of,
)

_FORM_SIDES = """
    SELECT Match_Path, {home} AS Home, League, Season, Round, {team} AS Team, {goals} AS Goals,
           {cards} AS Cards, CAST({goals} > {conc} AS INTEGER) AS Win, CAST({goals} = {conc} AS INTEGER) AS Draw,
           CAST({goals} < {conc} AS INTEGER) AS Loss,
           CASE WHEN {goals} > {conc} THEN 'W' WHEN {goals} = {conc} THEN 'D' ELSE 'L' END AS Letter
    FROM kept
"""

MATCH_FEATURES_CTE = f"""
{CURRENT_RESULTS_CTE}, {MATCH_INFO_CTE}, {RATINGS_CTE}, {TEAM_INFO_CTE},
cards AS (
    SELECT HT_Link, AT_Link, Season, HT_Game_Penalty_Cards, AT_Game_Penalty_Cards FROM (
        SELECT *, row_number() OVER (PARTITION BY HT_Link, AT_Link, Season
                                     ORDER BY Link, HT_Game_Penalty_Cards NULLS LAST, AT_Game_Penalty_Cards NULLS LAST) AS rn
        FROM mi WHERE Season > 2012 AND HT_Link IS NOT NULL)
    WHERE rn = 1
),
rate AS (
    SELECT HT_Link, AT_Link, Season, Elo_home, Elo_away FROM (
        SELECT *, row_number() OVER (PARTITION BY HT_Link, AT_Link, Season
                                     ORDER BY Link, Elo_home, Elo_away) AS rn
        FROM ratings WHERE Season > 2012 AND Elo_home IS NOT NULL AND Elo_away IS NOT NULL)
    WHERE rn = 1
),
kept AS (
    SELECT c.*, k.HT_Game_Penalty_Cards, k.AT_Game_Penalty_Cards, r.Elo_home, r.Elo_away
    FROM clean c JOIN cards k USING (HT_Link, AT_Link, Season) JOIN rate r USING (HT_Link, AT_Link, Season)
    WHERE c.File_Season > 2012 AND c.Season > 2012
      AND k.HT_Game_Penalty_Cards IS NOT NULL AND k.AT_Game_Penalty_Cards IS NOT NULL
),
fsides AS (
    {_FORM_SIDES.format(home='TRUE', team='Home_Team', goals='Home_Score', conc='Away_Score', cards='HT_Game_Penalty_Cards')}
    UNION ALL
    {_FORM_SIDES.format(home='FALSE', team='Away_Team', goals='Away_Score', conc='Home_Score', cards='AT_Game_Penalty_Cards')}
),
hist AS (
    SELECT Match_Path, Home,
           CAST(coalesce(sum(Cards) OVER w, 0) AS BIGINT) AS Cum_Cards,
           CAST(coalesce(sum(Goals) OVER w, 0) AS BIGINT) AS Cum_Scores,
           CAST(coalesce(sum(Win) OVER w, 0) AS BIGINT) AS Cum_Wins,
           CAST(coalesce(sum(Draw) OVER w, 0) AS BIGINT) AS Cum_Draws,
           CAST(coalesce(sum(Loss) OVER w, 0) AS BIGINT) AS Cum_Losses,
           coalesce(string_agg(Letter, '') OVER w, '') AS Cum_Streak
    FROM fsides
    WINDOW w AS (PARTITION BY League, Season, Team ORDER BY Round, Match_Path
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
mf AS (
    SELECT CAST(sign(k.Home_Score - k.Away_Score) AS INTEGER) AS Outcome, k.Home_Team, k.Away_Team, k.Season, k.Round,
           s.Capacity, coalesce(s.Pitch_Code, 0) AS Pitch, coalesce(s.Country_Code, 0) AS Country,
           k.Elo_home, k.Elo_away,
           h.Cum_Cards AS HT_Cum_Cards, h.Cum_Scores AS HT_Cum_Scores, h.Cum_Wins AS HT_Cum_Wins,
           h.Cum_Draws AS HT_Cum_Draws, h.Cum_Losses AS HT_Cum_Losses, h.Cum_Streak AS HT_Cum_Streak,
           {longest_run_of('h.Cum_Streak', 'W')} AS HT_Longest_Win_Streak,
           {longest_run_of('h.Cum_Streak', 'L')} AS HT_Longest_Loss_Streak,
           a.Cum_Cards AS AT_Cum_Cards, a.Cum_Scores AS AT_Cum_Scores, a.Cum_Wins AS AT_Cum_Wins,
           a.Cum_Draws AS AT_Cum_Draws, a.Cum_Losses AS AT_Cum_Losses, a.Cum_Streak AS AT_Cum_Streak,
           {longest_run_of('a.Cum_Streak', 'W')} AS AT_Longest_Win_Streak,
           {longest_run_of('a.Cum_Streak', 'L')} AS AT_Longest_Loss_Streak,
           k.League, k.Link
    FROM kept k
    JOIN hist h ON h.Match_Path = k.Match_Path AND h.Home
    JOIN hist a ON a.Match_Path = k.Match_Path AND NOT a.Home
    LEFT JOIN stadiums s ON s.Team = k.Home_Team
)
"""

MATCH_FEATURES_SQL = f"WITH {MATCH_FEATURES_CTE} SELECT * FROM mf"

_TOTAL_SIDES = """
    SELECT Match_Path, {home} AS Home, League, Season, Round, {team} AS Team, {goals} AS Goals,
           CAST({goals} > {conc} AS INTEGER) AS Win, CAST({goals} = {conc} AS INTEGER) AS Draw,
           CAST({goals} < {conc} AS INTEGER) AS Loss
    FROM st_kept
"""

SEASON_TOTALS_CTE = f"""
{CURRENT_RESULTS_CTE}, {MATCH_INFO_CTE}, {RATINGS_CTE},
details AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT c.HT_Link, c.AT_Link, c.Season, c.Referee, c.Home_Yellow, c.Away_Yellow, c.Home_Red, c.Away_Red,
               r.Elo_home, r.Elo_away,
               row_number() OVER (PARTITION BY c.HT_Link, c.AT_Link, c.Season
                                  ORDER BY c.Link, c.Referee NULLS LAST, c.Home_Yellow NULLS LAST,
                                           c.Away_Yellow NULLS LAST, c.Home_Red NULLS LAST, c.Away_Red NULLS LAST,
                                           r.Elo_home NULLS LAST, r.Elo_away NULLS LAST) AS rn
        FROM mi c
        LEFT JOIN (SELECT * FROM ratings WHERE Season > 2012 AND Elo_home IS NOT NULL AND Elo_away IS NOT NULL) r
          ON c.HT_Link = r.HT_Link AND c.AT_Link = r.AT_Link AND c.Season = r.Season
        WHERE c.Season > 2012 AND c.HT_Link IS NOT NULL)
    WHERE rn = 1
),
stad AS (
    SELECT Team, Stadium, Capacity_Text AS Capacity, lower(Pitch) AS Pitch, Country FROM (
        SELECT *, row_number() OVER (PARTITION BY Team ORDER BY Capacity_Value DESC NULLS LAST,
                 Stadium ASC NULLS LAST, Pitch ASC NULLS LAST, Country ASC NULLS LAST, City ASC NULLS LAST) AS rn
        FROM (SELECT {_trim('Team')} AS Team, {_trim('City')} AS City, {_trim('Country')} AS Country,
                     {_trim('Stadium')} AS Stadium, {_trim('Capacity')} AS Capacity_Text,
                     {capacity_of('Capacity')} AS Capacity_Value, {_trim('Pitch')} AS Pitch FROM team_info))
    WHERE rn = 1
),
st_kept AS (
    SELECT c.*, d.Referee, d.Home_Yellow, d.Away_Yellow, d.Home_Red, d.Away_Red, d.Elo_home, d.Elo_away,
           s.Stadium, s.Capacity, s.Pitch, s.Country
    FROM clean c JOIN details d USING (HT_Link, AT_Link, Season)
    LEFT JOIN stad s ON s.Team = c.Home_Team
    WHERE c.File_Season > 2012 AND c.Season > 2012
      AND d.Home_Yellow IS NOT NULL AND d.Away_Yellow IS NOT NULL AND d.Home_Red IS NOT NULL
      AND d.Away_Red IS NOT NULL AND d.Elo_home IS NOT NULL AND d.Elo_away IS NOT NULL AND d.Referee IS NOT NULL
),
tsides AS (
    {_TOTAL_SIDES.format(home='TRUE', team='Home_Team', goals='Home_Score', conc='Away_Score')}
    UNION ALL
    {_TOTAL_SIDES.format(home='FALSE', team='Away_Team', goals='Away_Score', conc='Home_Score')}
),
running AS (
    SELECT Match_Path, Home,
           CAST(sum(Goals) OVER w AS BIGINT) AS so_far,
           CAST(CASE WHEN Home THEN sum(CASE WHEN Home THEN Goals ELSE 0 END) OVER w
                     ELSE sum(CASE WHEN NOT Home THEN Goals ELSE 0 END) OVER w END AS BIGINT) AS v_scores,
           CAST(CASE WHEN Home THEN sum(CASE WHEN Home THEN Win ELSE 0 END) OVER w
                     ELSE sum(CASE WHEN NOT Home THEN Win ELSE 0 END) OVER w END AS BIGINT) AS v_wins,
           CAST(CASE WHEN Home THEN sum(CASE WHEN Home THEN Loss ELSE 0 END) OVER w
                     ELSE sum(CASE WHEN NOT Home THEN Loss ELSE 0 END) OVER w END AS BIGINT) AS v_losses,
           CAST(CASE WHEN Home THEN sum(CASE WHEN Home THEN Draw ELSE 0 END) OVER w
                     ELSE sum(CASE WHEN NOT Home THEN Draw ELSE 0 END) OVER w END AS BIGINT) AS v_draws
    FROM tsides
    WINDOW w AS (PARTITION BY League, Season, Team ORDER BY Round, Match_Path
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
st AS (
    SELECT k.Home_Team, k.Away_Team, k.Link, k.Result, CAST(sign(k.Home_Score - k.Away_Score) AS INTEGER) AS Wins,
           k.Season, k.League, k.Round, k.Referee, k.Stadium, k.Capacity, k.Pitch, k.Country,
           k.HT_Link, h.so_far AS HT_total_score_so_far_season, k.Elo_home, k.Home_Score,
           h.v_scores AS HT_home_total_scores_season, h.v_wins AS HT_home_total_wins_season,
           h.v_losses AS HT_home_total_losses_season, h.v_draws AS HT_home_total_draws_season,
           k.Home_Yellow, k.Home_Red,
           k.AT_Link, a.so_far AS AT_total_score_so_far_season, k.Elo_away, k.Away_Score,
           a.v_scores AS AT_away_total_scores_season, a.v_wins AS AT_away_total_wins_season,
           a.v_losses AS AT_away_total_losses_season, a.v_draws AS AT_away_total_draws_season,
           k.Away_Yellow, k.Away_Red
    FROM st_kept k
    JOIN running h ON h.Match_Path = k.Match_Path AND h.Home
    JOIN running a ON a.Match_Path = k.Match_Path AND NOT a.Home
)
"""

SEASON_TOTALS_SQL = f"WITH {SEASON_TOTALS_CTE} SELECT * FROM st"

MISSING_COUNTRY_TEAMS_SQL = f"""
WITH {SEASON_TOTALS_CTE}
SELECT Home_Team, count(*) AS Matches FROM st WHERE Country IS NULL GROUP BY Home_Team
"""

OUTCOME_BOX_STATS_SQL = f"""
WITH {SEASON_TOTALS_CTE},
q AS (
    SELECT Season, count(*) AS N, quantile_cont(Wins, 0.25) AS Q1, quantile_cont(Wins, 0.5) AS Median,
           quantile_cont(Wins, 0.75) AS Q3
    FROM st GROUP BY Season
),
f AS (SELECT *, Q1 - 1.5 * (Q3 - Q1) AS lo, Q3 + 1.5 * (Q3 - Q1) AS hi FROM q)
SELECT f.Season, f.N, f.Q1, f.Median, f.Q3,
       CAST(min(Wins) FILTER (WHERE Wins >= lo AND Wins <= hi) AS DOUBLE) AS Lower_Whisker,
       CAST(max(Wins) FILTER (WHERE Wins >= lo AND Wins <= hi) AS DOUBLE) AS Upper_Whisker,
       count(*) FILTER (WHERE Wins < lo OR Wins > hi) AS Outliers
FROM f JOIN st USING (Season)
GROUP BY f.Season, f.N, f.Q1, f.Median, f.Q3
"""

_RULES = " UNION ALL ".join(f"SELECT {t} AS t" for t in (0, 2, 4, 6, 8))

RATING_RULE_SCORES_SQL = f"""
WITH {MATCH_FEATURES_CTE},
scoped AS (SELECT League AS Scope, * FROM mf UNION ALL SELECT 'All' AS Scope, * FROM mf),
rules AS ({_RULES}),
pred AS (
    SELECT Scope, t, Round % 5 = 0 AS is_test,
           CASE WHEN Elo_home - Elo_away > t THEN 1 WHEN Elo_home - Elo_away < -t THEN -1 ELSE 0 END = Outcome AS hit
    FROM scoped, rules
)
SELECT Scope AS League, 'Elo_t' || t AS Model,
       avg(CAST(hit AS DOUBLE)) FILTER (WHERE NOT is_test) AS Train_Accuracy,
       avg(CAST(hit AS DOUBLE)) FILTER (WHERE is_test) AS Test_Accuracy
FROM pred GROUP BY Scope, t
"""

OUTCOME_COUNTS_SQL = f"""
WITH {MATCH_FEATURES_CTE},
scoped AS (SELECT League AS Scope, Outcome FROM mf UNION ALL SELECT 'All', Outcome FROM mf),
grid AS (SELECT DISTINCT Scope, o AS Outcome FROM scoped, (SELECT unnest([-1, 0, 1]) AS o))
SELECT g.Scope, CAST(g.Outcome AS INTEGER) AS Outcome, count(s.Outcome) AS Matches,
       count(s.Outcome) / (SELECT count(*) FROM scoped x WHERE x.Scope = g.Scope) AS Share
FROM grid g LEFT JOIN scoped s ON s.Scope = g.Scope AND s.Outcome = g.Outcome
GROUP BY g.Scope, g.Outcome
"""

OUTCOME_BY_PITCH_SQL = f"""
WITH {MATCH_FEATURES_CTE}
SELECT Pitch, count(*) AS Matches, count(*) FILTER (WHERE Outcome = 1) AS Home_Wins,
       count(*) FILTER (WHERE Outcome = 0) AS Draws, count(*) FILTER (WHERE Outcome = -1) AS Away_Wins,
       count(*) FILTER (WHERE Outcome = 1) / count(*) AS Home_Win_Share, avg(Capacity) AS Avg_Capacity
FROM mf GROUP BY Pitch
"""

CLASSIFICATION_REPORT_SQL = f"""
WITH {MATCH_FEATURES_CTE},
p AS (SELECT Outcome AS y, CASE WHEN Elo_home - Elo_away > 3 THEN 1 WHEN Elo_home - Elo_away < -3 THEN -1 ELSE 0 END AS yhat
      FROM mf),
per AS (
    SELECT c AS cls,
           (SELECT count(*) FROM p WHERE y = c) AS support,
           CASE WHEN (SELECT count(*) FROM p WHERE yhat = c) > 0
                THEN (SELECT count(*) FROM p WHERE y = c AND yhat = c) / (SELECT count(*) FROM p WHERE yhat = c)
                ELSE 0.0 END AS prec,
           CASE WHEN (SELECT count(*) FROM p WHERE y = c) > 0
                THEN (SELECT count(*) FROM p WHERE y = c AND yhat = c) / (SELECT count(*) FROM p WHERE y = c)
                ELSE 0.0 END AS rec
    FROM (SELECT unnest([-1, 0, 1]) AS c)
),
f AS (SELECT *, CASE WHEN prec + rec > 0 THEN 2 * prec * rec / (prec + rec) ELSE 0.0 END AS f1 FROM per),
n AS (SELECT count(*) AS n, count(*) FILTER (WHERE y = yhat) AS correct FROM p)
SELECT CAST(cls AS VARCHAR) AS Class, prec AS Precision, rec AS Recall, f1 AS F1, support AS Support FROM f
UNION ALL
SELECT 'macro avg', avg(prec), avg(rec), avg(f1), (SELECT n FROM n) FROM f
UNION ALL
SELECT 'weighted avg', sum(prec * support) / (SELECT n FROM n), sum(rec * support) / (SELECT n FROM n),
       sum(f1 * support) / (SELECT n FROM n), (SELECT n FROM n) FROM f
UNION ALL
SELECT 'accuracy', NULL, NULL, correct / n, n FROM n
"""

_RULE_SCORES = RATING_RULE_SCORES_SQL.split("WITH", 1)[1]

OVERFIT_GAP_SQL = f"""
WITH scores AS (WITH {_RULE_SCORES})
SELECT League, Model, Train_Accuracy, Test_Accuracy, Train_Accuracy - Test_Accuracy AS Acc_Delta FROM scores
"""

MODEL_SHORTLIST_SQL = f"""
WITH scores AS (WITH {_RULE_SCORES})
SELECT League, Model, Train_Accuracy, Test_Accuracy, Train_Accuracy - Test_Accuracy AS Acc_Delta
FROM scores WHERE Model NOT IN ('Elo_t0', 'Elo_t8')
"""

RANK_MODELS_SQL = f"""
WITH scores AS (WITH {_RULE_SCORES})
SELECT CAST(row_number() OVER (ORDER BY Test_Accuracy DESC NULLS LAST, League) AS INTEGER) AS Rank,
       League, Model, Train_Accuracy, Test_Accuracy
FROM scores WHERE Model = 'Elo_t4'
"""

BEST_MODEL_PER_LEAGUE_SQL = f"""
WITH scores AS (WITH {_RULE_SCORES})
SELECT League, Model, Train_Accuracy, Test_Accuracy FROM (
    SELECT *, row_number() OVER (PARTITION BY League ORDER BY Test_Accuracy DESC, Model) AS rn
    FROM scores WHERE Test_Accuracy IS NOT NULL)
WHERE rn = 1
"""

MELT_SCORES_SQL = f"""
WITH scores AS (WITH {_RULE_SCORES}),
long AS (
    SELECT Model, 'Train_Accuracy' AS Variable, Train_Accuracy AS Value FROM scores
    UNION ALL SELECT Model, 'Test_Accuracy', Test_Accuracy FROM scores
)
SELECT Model, Variable, count(Value) AS Rows, avg(Value) AS Mean_Value FROM long GROUP BY Model, Variable
"""

_FEATURES = ["Round", "Capacity", "Pitch", "Country", "Elo_home", "Elo_away"] + [
    f"{side}_{c}" for side in ("HT", "AT") for c in (
        "Cum_Cards", "Cum_Scores", "Cum_Wins", "Cum_Draws", "Cum_Losses", "Longest_Win_Streak",
        "Longest_Loss_Streak")
]

_LONG_FEATURES = " UNION ALL ".join(
    f"SELECT '{c}' AS Col, CAST({c} AS DOUBLE) AS v FROM mf WHERE {c} IS NOT NULL" for c in _FEATURES
)

FEATURE_HISTOGRAMS_SQL = f"""
WITH {MATCH_FEATURES_CTE},
vals AS ({_LONG_FEATURES}),
rng AS (
    SELECT Col, CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
           CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi
    FROM vals GROUP BY Col
),
binned AS (
    SELECT v.Col, CAST(least(floor((v.v - r.lo) / ((r.hi - r.lo) / 10)), 9) AS INTEGER) AS Bin
    FROM vals v JOIN rng r USING (Col)
),
grid AS (SELECT Col, lo, hi, b AS Bin FROM rng, (SELECT unnest(range(10)) AS b))
SELECT g.Col AS "Column", CAST(g.Bin AS INTEGER) AS Bin, g.lo + g.Bin * ((g.hi - g.lo) / 10) AS Lower,
       g.lo + (g.Bin + 1) * ((g.hi - g.lo) / 10) AS Upper, count(b.Bin) AS Count
FROM grid g LEFT JOIN binned b ON b.Col = g.Col AND b.Bin = g.Bin
GROUP BY g.Col, g.Bin, g.lo, g.hi
"""

SEASON_TOTALS_REPAIRED_SQL = f"""
WITH {SEASON_TOTALS_CTE},
pairs AS (SELECT DISTINCT {_trim('Alias')} AS Alias, {_trim('Team')} AS Target FROM team_aliases),
alias_stad AS (
    SELECT Target, Stadium, Capacity_Text AS Capacity, lower(Pitch) AS Pitch, Country FROM (
        SELECT p.Target, t.*, row_number() OVER (PARTITION BY p.Target ORDER BY t.Capacity_Value DESC NULLS LAST,
               t.Stadium ASC NULLS LAST, t.Pitch ASC NULLS LAST, t.Country ASC NULLS LAST, t.City ASC NULLS LAST) AS rn
        FROM (SELECT {_trim('Team')} AS Team, {_trim('City')} AS City, {_trim('Country')} AS Country,
                     {_trim('Stadium')} AS Stadium, {_trim('Capacity')} AS Capacity_Text,
                     {capacity_of('Capacity')} AS Capacity_Value, {_trim('Pitch')} AS Pitch FROM team_info) t
        JOIN pairs p ON t.Team = p.Alias)
    WHERE rn = 1
),
fixed AS (
    SELECT st.* REPLACE (
        CASE WHEN st.Country IS NULL THEN coalesce(a.Stadium, st.Stadium) ELSE st.Stadium END AS Stadium,
        CASE WHEN st.Country IS NULL THEN coalesce(a.Capacity, st.Capacity) ELSE st.Capacity END AS Capacity,
        CASE WHEN st.Country IS NULL THEN coalesce(a.Pitch, st.Pitch) ELSE st.Pitch END AS Pitch,
        CASE WHEN st.Country IS NULL THEN coalesce(a.Country, st.Country) ELSE st.Country END AS Country)
    FROM st LEFT JOIN alias_stad a ON a.Target = trim(st.Home_Team)
)
SELECT * REPLACE (
    coalesce(Home_Team, 'unknown') AS Home_Team, coalesce(Away_Team, 'unknown') AS Away_Team,
    coalesce(Link, 'unknown') AS Link, coalesce(Result, 'unknown') AS Result, coalesce(League, 'unknown') AS League,
    coalesce(Referee, 'unknown') AS Referee, coalesce(Stadium, 'unknown') AS Stadium,
    coalesce(Capacity, 'unknown') AS Capacity, coalesce(Pitch, 'unknown') AS Pitch,
    coalesce(Country, 'unknown') AS Country, coalesce(HT_Link, 'unknown') AS HT_Link,
    coalesce(AT_Link, 'unknown') AS AT_Link)
FROM fixed
"""

SOURCE_COVERAGE_SQL = f"""
WITH {MATCH_FEATURES_CTE},
all_cards AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY HT_Link, AT_Link, Season
                                     ORDER BY Link, HT_Game_Penalty_Cards NULLS LAST, AT_Game_Penalty_Cards NULLS LAST) AS rn
        FROM mi WHERE HT_Link IS NOT NULL)
    WHERE rn = 1
),
all_ratings AS (
    SELECT DISTINCT HT_Link, AT_Link, Season, TRUE AS rated FROM ratings WHERE Elo_home IS NOT NULL AND Elo_away IS NOT NULL
)
SELECT c.League, c.Season, count(*) AS Matches,
       count(*) FILTER (WHERE k.HT_Game_Penalty_Cards IS NOT NULL AND k.AT_Game_Penalty_Cards IS NOT NULL) AS With_Cards,
       count(r.rated) AS With_Rating,
       count(s.Team) AS With_Stadium,
       count(*) FILTER (WHERE k.HT_Game_Penalty_Cards IS NOT NULL AND k.AT_Game_Penalty_Cards IS NOT NULL
                        AND r.rated AND c.File_Season > 2012 AND c.Season > 2012) AS Complete
FROM clean c
LEFT JOIN all_cards k USING (HT_Link, AT_Link, Season)
LEFT JOIN all_ratings r USING (HT_Link, AT_Link, Season)
LEFT JOIN stadiums s ON s.Team = c.Home_Team
GROUP BY c.League, c.Season
"""

TRAIN_TEST_SPLIT_SQL = f"""
WITH {MATCH_FEATURES_CTE}
SELECT Link,
       CASE WHEN CAST(('0x' || substr(md5('0:' || Link), 1, 8)) AS BIGINT) / 4294967296.0 < 0.2
            THEN 'test' ELSE 'train' END AS Split
FROM mf
WHERE Round IS NOT NULL AND Capacity IS NOT NULL AND Pitch IS NOT NULL AND Country IS NOT NULL
  AND Elo_home IS NOT NULL AND Elo_away IS NOT NULL
  AND HT_Cum_Cards IS NOT NULL AND AT_Cum_Cards IS NOT NULL
"""
