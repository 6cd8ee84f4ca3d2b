"""Reference SQL (DuckDB dialect) that states exactly what the cleaning,
form and statistics jobs return.

Each constant reads the raw tables as views named after them (`results`,
`match_info`, `elo_dumps`, `team_info`, `team_aliases`) and is compared with the
Spark job in the test suite. The shared pieces are common table expressions
that the constants compose.
"""

# Link path and the three keys taken from it.
_KEYS = """
    CASE WHEN strpos({link}, '/match/') > 0 THEN substr({link}, strpos({link}, '/match/')) END AS Match_Path,
    CASE WHEN strpos({link}, '/match/') > 0
              AND len(string_split(substr({link}, strpos({link}, '/match/') + 7), '/')) >= 3
         THEN string_split(substr({link}, strpos({link}, '/match/') + 7), '/')[-3] END AS HT_Link,
    CASE WHEN strpos({link}, '/match/') > 0
              AND len(string_split(substr({link}, strpos({link}, '/match/') + 7), '/')) >= 3
         THEN string_split(substr({link}, strpos({link}, '/match/') + 7), '/')[-2] END AS AT_Link,
    CASE WHEN strpos({link}, '/match/') > 0
              AND len(string_split(substr({link}, strpos({link}, '/match/') + 7), '/')) >= 3
              AND regexp_matches(string_split(substr({link}, strpos({link}, '/match/') + 7), '/')[-1], '^[0-9]{{4}}')
         THEN CAST(substr(string_split(substr({link}, strpos({link}, '/match/') + 7), '/')[-1], 1, 4) AS INTEGER) END AS Season
"""

_SCORE = """
    CASE WHEN len(string_split({r}, '-')) = 2
              AND regexp_matches(string_split({r}, '-')[1], '^\\s*[0-9]+\\s*$')
              AND regexp_matches(string_split({r}, '-')[2], '^\\s*[0-9]+\\s*$')
         THEN TRY_CAST(regexp_replace(string_split({r}, '-')[{i}], '^\\s+|\\s+$', '', 'g') AS INTEGER) END
"""


def keys_of(link: str) -> str:
    return _KEYS.format(link=link)


def score_of(result: str, i: int) -> str:
    return _SCORE.format(r=result, i=i)


def _trim(c: str) -> str:
    return f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"


CURRENT_RESULTS_CTE = f"""
keyed AS (
    SELECT coalesce(CASE WHEN strpos(Link, '/match/') > 0 THEN substr(Link, strpos(Link, '/match/')) END, Link)
               AS Path_Key, *
    FROM results
),
latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY Path_Key
                                     ORDER BY scraped_at DESC, Link DESC, Result DESC NULLS LAST) AS rn
        FROM keyed)
    WHERE rn = 1
),
parsed AS (
    SELECT Link, {keys_of('Link')}, Season AS File_Season_raw, Round, League,
           trim(Home_Team) AS Home_Team, trim(Away_Team) AS Away_Team,
           {score_of('Result', 1)} AS Home_Score, {score_of('Result', 2)} AS Away_Score,
           scraped_at, Result
    FROM latest
),
clean AS (
    SELECT Link, Match_Path, HT_Link, AT_Link, Season, File_Season_raw AS File_Season, Round, League,
           Home_Team, Away_Team, Home_Score, Away_Score, scraped_at, Result
    FROM parsed
    WHERE HT_Link IS NOT NULL AND AT_Link IS NOT NULL AND Season IS NOT NULL
      AND Home_Score IS NOT NULL AND Away_Score IS NOT NULL
)
"""

RESULTS_LOAD_SQL = f"""
WITH {CURRENT_RESULTS_CTE}
SELECT Link, Match_Path, HT_Link, AT_Link, Season, File_Season, Round, League, Home_Team, Away_Team,
       Home_Score, Away_Score, scraped_at
FROM clean
"""

RESULTS_UPSERT_SQL = f"""
WITH {CURRENT_RESULTS_CTE}
SELECT Path_Key AS Match_Path, Link, Home_Team, Away_Team, Result, Season, Round, League, scraped_at
FROM latest
"""

MATCH_KEYS_SQL = f"""
SELECT Link, {keys_of('Link')}
FROM (SELECT Link FROM results UNION SELECT Link FROM match_info)
"""

PARSE_SCORES_SQL = f"""
SELECT Result, {score_of('Result', 1)} AS Home_Score, {score_of('Result', 2)} AS Away_Score,
       ({score_of('Result', 1)}) IS NOT NULL AND ({score_of('Result', 2)}) IS NOT NULL AS Valid
FROM (SELECT DISTINCT Result FROM results)
"""

OUTCOME_FLAGS_SQL = f"""
WITH {CURRENT_RESULTS_CTE}
SELECT Match_Path, CAST(sign(Home_Score - Away_Score) AS INTEGER) AS Outcome,
       CAST(Home_Score > Away_Score AS INTEGER) AS Home_Wins, CAST(Home_Score = Away_Score AS INTEGER) AS Home_Draws,
       CAST(Home_Score < Away_Score AS INTEGER) AS Home_Losses,
       CAST(Away_Score > Home_Score AS INTEGER) AS Away_Wins, CAST(Away_Score = Home_Score AS INTEGER) AS Away_Draws,
       CAST(Away_Score < Home_Score AS INTEGER) AS Away_Losses
FROM clean
"""

CLEAN_REFEREE_SQL = f"""
SELECT Referee AS Referee_Raw, regexp_replace({_trim('Referee')}, '^Referee:\\s*', '') AS Referee
FROM (SELECT DISTINCT Referee FROM match_info)
"""

_CAPACITY_TEXT = "replace({t}, ',', '')"


def capacity_of(c: str) -> str:
    t = _CAPACITY_TEXT.format(t=_trim(c))
    suffix = f"regexp_extract({t}, '(\\.[0-9]{{3}})+$', 0)"
    cleaned = f"(substr({t}, 1, length({t}) - length({suffix})) || replace({suffix}, '.', ''))"
    return (f"CASE WHEN regexp_matches({cleaned}, '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$') "
            f"THEN TRY_CAST(trunc(TRY_CAST({cleaned} AS DOUBLE)) AS INTEGER) END")


CLEAN_CAPACITY_SQL = f"""
SELECT Capacity AS Capacity_Raw, {capacity_of('Capacity')} AS Capacity
FROM (SELECT DISTINCT Capacity FROM team_info)
"""


def pitch_code_of(c: str) -> str:
    k = f"lower({_trim(c)})"
    return (f"CASE WHEN {k} IN ('natural', 'grass', 'césped', 'cesped real', 'césped natural', 'cesped natural') THEN 1 "
            f"WHEN {k} = 'césped artificial' THEN 2 WHEN {k} = 'airfibr' THEN 3 ELSE 0 END")


def country_code_of(c: str) -> str:
    k = f"lower({_trim(c)})"
    return (f"CASE {k} WHEN 'germany' THEN 1 WHEN 'netherlands' THEN 2 WHEN 'france' THEN 3 WHEN 'england' THEN 4 "
            f"WHEN 'portugal' THEN 5 WHEN 'spain' THEN 6 WHEN 'italy' THEN 7 ELSE 0 END")


ENCODE_PITCH_SQL = f"SELECT Pitch, {pitch_code_of('Pitch')} AS Pitch_Code FROM (SELECT DISTINCT Pitch FROM team_info)"

ENCODE_COUNTRY_SQL = f"SELECT Country, {country_code_of('Country')} AS Country_Code FROM (SELECT DISTINCT Country FROM team_info)"

MATCH_INFO_CTE = f"""
mi AS (
    SELECT Link, {keys_of('Link')},
           regexp_replace({_trim('Referee')}, '^Referee:\\s*', '') AS Referee,
           CAST(Home_Yellow AS INTEGER) AS Home_Yellow, CAST(Away_Yellow AS INTEGER) AS Away_Yellow,
           CAST(Home_Red AS INTEGER) AS Home_Red, CAST(Away_Red AS INTEGER) AS Away_Red,
           CAST(Home_Yellow AS INTEGER) + CAST(Home_Red AS INTEGER) AS HT_Game_Penalty_Cards,
           CAST(Away_Yellow AS INTEGER) + CAST(Away_Red AS INTEGER) AS AT_Game_Penalty_Cards
    FROM (SELECT DISTINCT * FROM match_info)
)
"""

MATCH_INFO_LOAD_SQL = f"""
WITH {MATCH_INFO_CTE}
SELECT Link, HT_Link, AT_Link, Season, Referee, Home_Yellow, Away_Yellow, Home_Red, Away_Red,
       HT_Game_Penalty_Cards, AT_Game_Penalty_Cards
FROM mi
"""

ALIAS_CTE = f"""
alias_pairs AS (
    SELECT {_trim('Alias')} AS Alias, min({_trim('Team')}) AS Alias_Team
    FROM team_aliases GROUP BY 1 HAVING count(DISTINCT {_trim('Team')}) = 1
)
"""

TEAM_INFO_CTE = f"""
{ALIAS_CTE},
stadium_rows AS (
    SELECT coalesce(a.Alias_Team, t.Team) AS Team, t.City, t.Country, t.Stadium, t.Capacity, t.Pitch
    FROM (SELECT {_trim('Team')} AS Team, {_trim('City')} AS City, {_trim('Country')} AS Country,
                 {_trim('Stadium')} AS Stadium, {capacity_of('Capacity')} AS Capacity, {_trim('Pitch')} AS Pitch
          FROM team_info) t
    LEFT JOIN alias_pairs a ON t.Team = a.Alias
),
stadiums AS (
    SELECT Team, City, Country, Stadium, Capacity, Pitch,
           {pitch_code_of('Pitch')} AS Pitch_Code, {country_code_of('Country')} AS Country_Code
    FROM (SELECT *, row_number() OVER (PARTITION BY Team ORDER BY Capacity DESC NULLS LAST,
                 Stadium ASC NULLS LAST, Pitch ASC NULLS LAST, Country ASC NULLS LAST, City ASC NULLS LAST) AS rn
          FROM stadium_rows)
    WHERE rn = 1
)
"""

TEAM_INFO_LOAD_SQL = f"""
WITH {TEAM_INFO_CTE}
SELECT Team, City, Country, Stadium, Capacity, Pitch, Pitch_Code, Country_Code FROM stadiums
"""

ALIAS_TEAMS_SQL = f"""
WITH {ALIAS_CTE}
SELECT t.Team AS Team_Raw, coalesce(a.Alias_Team, {_trim('t.Team')}) AS Team, a.Alias IS NOT NULL AS Aliased
FROM team_info t LEFT JOIN alias_pairs a ON {_trim('t.Team')} = a.Alias
"""

TEAM_MATCHES_CTE = """
sides AS (
    SELECT Match_Path, TRUE AS Home, League, Season, Round, Home_Team AS Team, Away_Team AS Opponent,
           Home_Score AS Goals, Away_Score AS Conceded FROM clean
    UNION ALL
    SELECT Match_Path, FALSE AS Home, League, Season, Round, Away_Team AS Team, Home_Team AS Opponent,
           Away_Score AS Goals, Home_Score AS Conceded FROM clean
),
team_rows AS (
    SELECT *, CAST(Goals > Conceded AS INTEGER) AS Win, CAST(Goals = Conceded AS INTEGER) AS Draw,
           CAST(Goals < Conceded AS INTEGER) AS Loss,
           CASE WHEN Goals > Conceded THEN 'W' WHEN Goals = Conceded THEN 'D' ELSE 'L' END AS Letter,
           CAST(sign(Goals - Conceded) AS INTEGER) AS Outcome
    FROM sides
)
"""

TEAM_MATCHES_SQL = f"""
WITH {CURRENT_RESULTS_CTE}, {TEAM_MATCHES_CTE}
SELECT Match_Path, Home, League, Season, Round, Team, Opponent, Goals, Conceded, Win, Draw, Loss, Letter, Outcome
FROM team_rows
"""


def longest_run_of(s: str, letter: str) -> str:
    return (f"CAST(coalesce(list_max(list_transform(regexp_extract_all({s}, '{letter}+'), lambda x: length(x))), 0) "
            f"AS INTEGER)")


TEAM_FORM_SQL = f"""
WITH {CURRENT_RESULTS_CTE}, {TEAM_MATCHES_CTE},
form AS (
    SELECT Match_Path, Home, League, Season, Round, Team,
           CAST(coalesce(sum(Goals) OVER w, 0) AS BIGINT) AS Cum_Scores,
           CAST(coalesce(sum(Win) OVER w, 0) AS BIGINT) AS Cum_Wins,
           CAST(coalesce(sum(Draw) OVER w, 0) AS BIGINT) AS Cum_Draws,
           CAST(coalesce(sum(Loss) OVER w, 0) AS BIGINT) AS Cum_Losses,
           coalesce(string_agg(Letter, '') OVER w, '') AS Cum_Streak
    FROM team_rows
    WHERE Season > 2012 AND Match_Path IN (SELECT Match_Path FROM clean WHERE File_Season > 2012)
    WINDOW w AS (PARTITION BY League, Season, Team ORDER BY Round, Match_Path
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT *, {longest_run_of('Cum_Streak', 'W')} AS Longest_Win_Streak,
       {longest_run_of('Cum_Streak', 'L')} AS Longest_Loss_Streak
FROM form
"""

SEASON_END_FORM_SQL = f"""
WITH {CURRENT_RESULTS_CTE}, {TEAM_MATCHES_CTE},
agg AS (
    SELECT League, Season, Team, count(*) AS Matches, CAST(sum(Goals) AS BIGINT) AS Goals,
           CAST(sum(Conceded) AS BIGINT) AS Conceded,
           count(*) FILTER (WHERE Letter = 'W') AS Wins, count(*) FILTER (WHERE Letter = 'D') AS Draws,
           count(*) FILTER (WHERE Letter = 'L') AS Losses,
           string_agg(Letter, '' ORDER BY Round, Match_Path) AS Form, max(Round) AS Last_Round
    FROM team_rows GROUP BY League, Season, Team
)
SELECT League, Season, Team, Matches, Goals, Conceded, Wins, Draws, Losses, Form,
       {longest_run_of('Form', 'W')} AS Longest_Win_Streak, {longest_run_of('Form', 'L')} AS Longest_Loss_Streak,
       Last_Round
FROM agg
"""

MATCHES_PER_LEAGUE_SQL = f"WITH {CURRENT_RESULTS_CTE} SELECT League, count(*) AS Matches FROM clean GROUP BY League"

TEAMS_PER_LEAGUE_SQL = f"""
WITH {CURRENT_RESULTS_CTE}
SELECT League, count(DISTINCT Home_Team) AS Home_Teams, count(DISTINCT Away_Team) AS Away_Teams
FROM clean GROUP BY League
"""

SEASON_TREND_SQL = f"""
WITH {CURRENT_RESULTS_CTE}
SELECT Season, count(*) AS Total, count(*) FILTER (WHERE Home_Score > Away_Score) AS Wins,
       count(*) FILTER (WHERE Home_Score < Away_Score) AS Losses,
       count(*) FILTER (WHERE Home_Score = Away_Score) AS Draws
FROM clean GROUP BY Season
"""

TEAM_VENUE_TOTALS_SQL = f"""
WITH {CURRENT_RESULTS_CTE}, {TEAM_MATCHES_CTE}
SELECT Team, Home, count(*) AS Matches, CAST(sum(Goals) AS BIGINT) AS Goals,
       CAST(sum(Outcome) AS BIGINT) AS Net_Outcome
FROM team_rows GROUP BY Team, Home
"""

TEAM_RECORD_SQL = f"""
WITH {CURRENT_RESULTS_CTE}, {TEAM_MATCHES_CTE}
SELECT Team, count(*) AS Matches, count(*) FILTER (WHERE Outcome = 1) AS Wins,
       count(*) FILTER (WHERE Outcome = -1) AS Losses, count(*) FILTER (WHERE Outcome = 0) AS Draws
FROM team_rows GROUP BY Team
"""

_TEAM_TOTALS = """
SELECT Team, CAST(sum(Goals) AS BIGINT) AS Total_Goals, CAST(sum(Outcome) AS BIGINT) AS Net_Wins,
       count(*) FILTER (WHERE Home) AS Home_Matches
FROM team_rows GROUP BY Team
"""

TEAM_TOTALS_SQL = f"WITH {CURRENT_RESULTS_CTE}, {TEAM_MATCHES_CTE} {_TEAM_TOTALS}"

TOP_SCORING_TEAMS_SQL = f"""
WITH {CURRENT_RESULTS_CTE}, {TEAM_MATCHES_CTE}, totals AS ({_TEAM_TOTALS})
SELECT CAST(row_number() OVER (ORDER BY Total_Goals DESC, Team) AS INTEGER) AS Rank, Team, Total_Goals,
       Net_Wins, Home_Matches
FROM totals ORDER BY Total_Goals DESC, Team LIMIT 10
"""

LEAGUE_SEASON_SUMMARY_SQL = f"""
WITH {CURRENT_RESULTS_CTE},
teams AS (
    SELECT League, Season, count(DISTINCT t) AS Teams
    FROM (SELECT League, Season, Home_Team AS t FROM clean UNION ALL SELECT League, Season, Away_Team FROM clean)
    GROUP BY League, Season
)
SELECT c.League, c.Season, count(*) AS Matches, any_value(teams.Teams) AS Teams, max(Round) AS Rounds,
       CAST(sum(Home_Score + Away_Score) AS BIGINT) AS Goals,
       count(*) FILTER (WHERE Home_Score > Away_Score) AS Home_Wins,
       count(*) FILTER (WHERE Home_Score = Away_Score) AS Draws,
       count(*) FILTER (WHERE Home_Score < Away_Score) AS Away_Wins,
       count(*) FILTER (WHERE Home_Score > Away_Score) / count(*) AS Home_Win_Share
FROM clean c JOIN teams USING (League, Season)
GROUP BY c.League, c.Season
"""

REFEREE_CARD_SUMMARY_SQL = f"""
WITH {MATCH_INFO_CTE}
SELECT Referee, count(*) AS Matches,
       count(*) FILTER (WHERE Home_Yellow IS NOT NULL AND Away_Yellow IS NOT NULL
                              AND Home_Red IS NOT NULL AND Away_Red IS NOT NULL) AS Carded_Matches,
       CAST(coalesce(sum(Home_Yellow + Away_Yellow) FILTER (WHERE Home_Red IS NOT NULL AND Away_Red IS NOT NULL), 0)
            AS BIGINT) AS Yellow,
       CAST(coalesce(sum(Home_Red + Away_Red) FILTER (WHERE Home_Yellow IS NOT NULL AND Away_Yellow IS NOT NULL), 0)
            AS BIGINT) AS Red,
       CASE WHEN count(*) FILTER (WHERE Home_Yellow IS NOT NULL AND Away_Yellow IS NOT NULL
                                  AND Home_Red IS NOT NULL AND Away_Red IS NOT NULL) > 0
            THEN (coalesce(sum(Home_Yellow + Away_Yellow + Home_Red + Away_Red), 0))
                 / count(*) FILTER (WHERE Home_Yellow IS NOT NULL AND Away_Yellow IS NOT NULL
                                    AND Home_Red IS NOT NULL AND Away_Red IS NOT NULL) END AS Avg_Cards
FROM mi WHERE Referee IS NOT NULL AND Referee <> ''
GROUP BY Referee
"""

RATINGS_CTE = f"""
entries AS (
    SELECT d.dump_id, d.fetched_at, e.key AS Link,
           CASE WHEN json_type(e.value, '$.Elo_home') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                THEN TRY_CAST(trunc(CAST(json_extract(e.value, '$.Elo_home') AS DOUBLE)) AS INTEGER) END AS Elo_home,
           CASE WHEN json_type(e.value, '$.Elo_away') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                THEN TRY_CAST(trunc(CAST(json_extract(e.value, '$.Elo_away') AS DOUBLE)) AS INTEGER) END AS Elo_away
    FROM elo_dumps d, json_each(d.payload) e
    WHERE json_valid(d.payload) AND json_type(d.payload) = 'OBJECT'
),
ratings AS (
    SELECT Link, {keys_of('Link')}, Elo_home, Elo_away, dump_id, fetched_at
    FROM (SELECT *, row_number() OVER (PARTITION BY Link ORDER BY fetched_at DESC, dump_id DESC) AS rn FROM entries)
    WHERE rn = 1
)
"""

RATINGS_LOAD_SQL = f"""
WITH {RATINGS_CTE}
SELECT Link, HT_Link, AT_Link, Season, Elo_home, Elo_away, dump_id, fetched_at FROM ratings
"""

MATCH_DETAILS_SQL = f"""
WITH {MATCH_INFO_CTE}, {RATINGS_CTE}
SELECT c.HT_Link, c.AT_Link, c.Season, c.HT_Game_Penalty_Cards, c.AT_Game_Penalty_Cards, r.Elo_home, r.Elo_away
FROM (SELECT * FROM mi WHERE Season > 2012) c
LEFT JOIN (SELECT * FROM ratings WHERE Season > 2012 AND Elo_home IS NOT NULL AND Elo_away IS NOT NULL) r
  ON c.HT_Link = r.HT_Link AND c.AT_Link = r.AT_Link AND c.Season = r.Season
"""

JOIN_RATINGS_BY_PAIR_SQL = f"""
WITH {MATCH_INFO_CTE}, {RATINGS_CTE}
SELECT c.Link, c.HT_Link, c.AT_Link, c.Season, r.Season AS Rating_Season, r.Elo_home, r.Elo_away
FROM mi c LEFT JOIN ratings r ON c.HT_Link = r.HT_Link AND c.AT_Link = r.AT_Link
"""

LEAGUE_TABLE_SQL = f"""
WITH {CURRENT_RESULTS_CTE}, {TEAM_MATCHES_CTE},
per_team AS (
    SELECT League, Season, Team, count(*) AS Played, count(*) FILTER (WHERE Letter = 'W') AS Won,
           count(*) FILTER (WHERE Letter = 'D') AS Drawn, count(*) FILTER (WHERE Letter = 'L') AS Lost,
           CAST(sum(Goals) AS BIGINT) AS Goals_For, CAST(sum(Conceded) AS BIGINT) AS Goals_Against
    FROM team_rows GROUP BY League, Season, Team
)
SELECT League, Season,
       CAST(row_number() OVER (PARTITION BY League, Season
            ORDER BY 3 * Won + Drawn DESC, Goals_For - Goals_Against DESC, Goals_For DESC, Team) AS INTEGER)
           AS Position,
       Team, Played, Won, Drawn, Lost, Goals_For, Goals_Against, Goals_For - Goals_Against AS Goal_Difference,
       3 * Won + Drawn AS Points
FROM per_team
"""

HEAD_TO_HEAD_SQL = f"""
WITH {CURRENT_RESULTS_CTE}, {TEAM_MATCHES_CTE}
SELECT Team, Opponent, count(*) AS Matches, count(*) FILTER (WHERE Letter = 'W') AS Wins,
       count(*) FILTER (WHERE Letter = 'D') AS Draws, count(*) FILTER (WHERE Letter = 'L') AS Losses,
       CAST(sum(Goals) AS BIGINT) AS Goals_For, CAST(sum(Conceded) AS BIGINT) AS Goals_Against
FROM team_rows GROUP BY Team, Opponent
"""

REST_DAYS_SQL = f"""
WITH texts AS (SELECT {keys_of('Link')}, {_trim('Date_New')} AS t FROM match_info),
dated AS (
    SELECT Match_Path, HT_Link, AT_Link, max(CAST(coalesce(
        try_strptime(regexp_extract(t, '^[A-Za-z]+, ([0-9]{{2}} [A-Za-z]+ [0-9]{{4}})$', 1), '%d %B %Y'),
        try_strptime(regexp_extract(t, '^[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}$'), '%d/%m/%Y'),
        try_strptime(regexp_extract(t, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$'), '%Y-%m-%d'),
        try_strptime(regexp_extract(t, '^[0-9]{{2}}[.][0-9]{{2}}[.][0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}$'), '%d.%m.%y %H:%M')
        ) AS DATE)) AS Kickoff
    FROM texts WHERE HT_Link IS NOT NULL AND AT_Link IS NOT NULL GROUP BY ALL HAVING Kickoff IS NOT NULL
),
days AS (SELECT HT_Link AS Club, Kickoff AS Played FROM dated UNION SELECT AT_Link, Kickoff FROM dated),
gaps AS (SELECT Club, Played, Played - lag(Played) OVER (PARTITION BY Club ORDER BY Played) AS Rest FROM days)
SELECT d.Match_Path, d.HT_Link, d.AT_Link, d.Kickoff,
       CAST(h.Rest AS INTEGER) AS Home_Rest_Days, CAST(a.Rest AS INTEGER) AS Away_Rest_Days
FROM dated d JOIN gaps h ON h.Club = d.HT_Link AND h.Played = d.Kickoff
             JOIN gaps a ON a.Club = d.AT_Link AND a.Played = d.Kickoff
"""

REFEREE_HOME_BIAS_SQL = f"""
WITH {CURRENT_RESULTS_CTE}, {MATCH_INFO_CTE},
details AS (
    SELECT *, row_number() OVER (PARTITION BY HT_Link, AT_Link, Season ORDER BY Link, Referee NULLS LAST,
        Home_Yellow NULLS LAST, Away_Yellow NULLS LAST, Home_Red NULLS LAST, Away_Red NULLS LAST) AS rn FROM mi
),
counted AS (
    SELECT d.Referee, c.League, CAST(c.Home_Score > c.Away_Score AS INTEGER) AS Won,
           d.HT_Game_Penalty_Cards - d.AT_Game_Penalty_Cards AS Diff
    FROM clean c JOIN details d ON d.rn = 1 AND c.HT_Link = d.HT_Link AND c.AT_Link = d.AT_Link AND c.Season = d.Season
    WHERE d.Referee <> ''
),
usual AS (SELECT *, avg(Won) OVER (PARTITION BY League) AS League_Won, avg(Diff) OVER (PARTITION BY League) AS League_Diff FROM counted)
SELECT Referee, count(*) AS Matches, avg(Won) AS Home_Win_Share, avg(League_Won) AS League_Home_Win_Share,
       count(Diff) AS Carded_Matches, avg(Diff) AS Card_Difference,
       avg(League_Diff) FILTER (WHERE Diff IS NOT NULL) AS League_Card_Difference
FROM usual GROUP BY Referee
"""

WIN_FACTORS_SQL = f"""
WITH {CURRENT_RESULTS_CTE}, {MATCH_INFO_CTE}, {TEAM_INFO_CTE},
cards AS (
    SELECT *, row_number() OVER (PARTITION BY HT_Link, AT_Link, Season ORDER BY Link, Home_Yellow NULLS LAST,
        Away_Yellow NULLS LAST, Home_Red NULLS LAST, Away_Red NULLS LAST) AS rn FROM mi
),
sides AS (
    SELECT HT_Link, AT_Link, Season, TRUE AS Home, Home_Team, Home_Team AS Team, Home_Score > Away_Score AS Won FROM clean
    UNION ALL
    SELECT HT_Link, AT_Link, Season, FALSE, Home_Team, Away_Team, Away_Score > Home_Score FROM clean
),
levels AS (
    SELECT 'home' AS Factor, CAST(Home AS INTEGER) AS Level, Won FROM sides
    UNION ALL
    SELECT 'home_country', CAST(s.Country_Code = h.Country_Code AS INTEGER), Won
    FROM sides JOIN stadiums s ON s.Team = sides.Team JOIN stadiums h ON h.Team = Home_Team
    WHERE s.Country_Code <> 0 AND h.Country_Code <> 0
    UNION ALL
    SELECT 'capacity', CAST(Capacity // 10000 AS INTEGER), Won FROM sides JOIN stadiums s ON s.Team = sides.Team WHERE Home
    UNION ALL
    SELECT 'cards', CASE WHEN Home THEN HT_Game_Penalty_Cards ELSE AT_Game_Penalty_Cards END, Won
    FROM sides JOIN cards USING (HT_Link, AT_Link, Season) WHERE rn = 1
)
SELECT Factor, Level, count(*) AS Sides, count(*) FILTER (WHERE Won) AS Wins,
       count(*) FILTER (WHERE Won) / count(*) AS Win_Share
FROM levels WHERE Level IS NOT NULL GROUP BY Factor, Level
"""
