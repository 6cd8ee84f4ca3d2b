"""Named jobs: each takes a SparkSession and the folder holding the raw tables
(`results`, `match_info`, `elo_dumps`, `team_info`, `team_aliases`,
`rating_pages`, one Parquet file each) and returns the job's DataFrame.

These are the entry points a scheduler or notebook calls; the work itself lives
in `touchline.operators`, `touchline.plans`, `touchline.ml` and
`touchline.streaming`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions import (
    clean_capacity as capacity_expr, clean_referee as referee_expr, country_code, link_keys,
    match_path, parse_score, pitch_code,
)
from touchline.ml import bayes, forecast, prepare as ml_prepare, reports as ml_reports, suite
from touchline.operators import aliases, form, influence, joins, loads, pages, profile, quality, ratings, scores, stats
from touchline.plans import features, pipelines, season_totals as totals
from touchline.session import scratch_dir
from touchline.sources.csv_io import write_per_league
from touchline.sources.tables import Tables
from touchline.streaming import ratings as stream_ratings, results as stream_results


# ----------------------------------------------------------------------------- cleaning

def match_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Home slug, away slug and season of every distinct link in results and match details."""
    t = Tables(spark, base_dir)
    links = t.results.select("Link").union(t.match_info.select("Link")).distinct()
    keys = link_keys("Link")
    return links.select(
        "Link", match_path("Link").alias("Match_Path"),
        keys["HT_Link"].alias("HT_Link"), keys["AT_Link"].alias("AT_Link"), keys["Season"].alias("Season"),
    )


def parse_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Home and away goals of every distinct raw result text."""
    home, away = parse_score("Result")
    return (
        Tables(spark, base_dir).results.select("Result").distinct()
        .select("Result", home.alias("Home_Score"), away.alias("Away_Score"))
        .withColumn("Valid", F.col("Home_Score").isNotNull() & F.col("Away_Score").isNotNull())
    )


def outcome_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outcome and the six win/draw/loss flags of every clean match."""
    r = results_load(spark, base_dir)
    h, a = F.col("Home_Score"), F.col("Away_Score")
    return r.select(
        "Match_Path",
        F.signum(h - a).cast("int").alias("Outcome"),
        (h > a).cast("int").alias("Home_Wins"), (h == a).cast("int").alias("Home_Draws"),
        (h < a).cast("int").alias("Home_Losses"),
        (a > h).cast("int").alias("Away_Wins"), (a == h).cast("int").alias("Away_Draws"),
        (a < h).cast("int").alias("Away_Losses"),
    )


def clean_referee(spark: SparkSession, base_dir: str) -> DataFrame:
    """Referee name of every distinct raw referee text."""
    raw = Tables(spark, base_dir).match_info.select(F.col("Referee").alias("Referee_Raw")).distinct()
    return raw.select("Referee_Raw", referee_expr("Referee_Raw").alias("Referee"))


def clean_capacity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seats of every distinct raw capacity text."""
    raw = Tables(spark, base_dir).team_info.select(F.col("Capacity").alias("Capacity_Raw")).distinct()
    return raw.select("Capacity_Raw", capacity_expr("Capacity_Raw").alias("Capacity"))


def alias_teams(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stadium-table team names resolved through the alias table."""
    t = Tables(spark, base_dir)
    return loads.alias_teams(t.team_info, t.team_aliases)


def encode_pitch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Surface code of every distinct pitch description."""
    raw = Tables(spark, base_dir).team_info.select("Pitch").distinct()
    return raw.select("Pitch", pitch_code("Pitch").alias("Pitch_Code"))


def encode_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """Code of every distinct country name."""
    raw = Tables(spark, base_dir).team_info.select("Country").distinct()
    return raw.select("Country", country_code("Country").alias("Country_Code"))


def results_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed results, one current row per match, invalid rows left out."""
    return loads.results_load(Tables(spark, base_dir).results)


def results_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest scrape of every match, raw values, nothing parsed or filtered,
    merged into a keyed table in four batches."""
    return stream_results.results_upsert(spark, base_dir, batches=4)


def match_info_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned match details with keys, referee name and card totals."""
    return loads.match_info_load(Tables(spark, base_dir).match_info)


def ratings_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """One rating row per match link, latest batch wins."""
    return loads.ratings_load(Tables(spark, base_dir).elo_dumps)


def team_info_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """One clean stadium row per club."""
    t = Tables(spark, base_dir)
    return loads.team_info_load(t.team_info, t.team_aliases)


# ----------------------------------------------------------------------------- joins and form

def match_details(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cards joined to ratings by match key, seasons after 2012."""
    t = Tables(spark, base_dir)
    return joins.match_details(loads.match_info_load(t.match_info), loads.ratings_load(t.elo_dumps))


def join_ratings_by_pair(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every season's rating of the same home/away pairing, per card row."""
    t = Tables(spark, base_dir)
    return joins.join_ratings_by_pair(loads.match_info_load(t.match_info), loads.ratings_load(t.elo_dumps))


def team_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per team per clean match, from that team's side."""
    return form.team_matches(results_load(spark, base_dir))


def team_form(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each team's form going into every match of seasons after 2012."""
    return form.team_form(results_load(spark, base_dir))


def season_end_form(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each team's record and form string at the end of every league season."""
    return form.season_end_form(team_matches(spark, base_dir))


def match_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The per-match pre-kickoff feature table."""
    t = Tables(spark, base_dir)
    return features.match_features(t.results, t.match_info, t.elo_dumps, t.team_info, t.team_aliases)


def season_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """All-league matches with referee, stadium, cards, ratings and running season totals."""
    t = Tables(spark, base_dir)
    return totals.season_totals(t.results, t.match_info, t.elo_dumps, t.team_info)


def season_totals_repaired(spark: SparkSession, base_dir: str) -> DataFrame:
    """Season totals with stadium data repaired through aliases and text gaps filled."""
    t = Tables(spark, base_dir)
    return totals.season_totals_repaired(t.results, t.match_info, t.elo_dumps, t.team_info, t.team_aliases)


def missing_country_teams(spark: SparkSession, base_dir: str) -> DataFrame:
    """Home teams of season totals with no stadium country: candidates for alias repair."""
    return totals.missing_country_teams(season_totals(spark, base_dir))


# ----------------------------------------------------------------------------- statistics


BASE_URL = "https://www.matchday-archive.test"


def matches_per_league(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean matches per league."""
    return stats.matches_per_league(results_load(spark, base_dir))


def teams_per_league(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact distinct home and away teams per league."""
    return stats.teams_per_league(results_load(spark, base_dir))


def approx_teams_per_league(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sketch-based distinct home and away teams per league."""
    return stats.approx_teams_per_league(results_load(spark, base_dir))


def season_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Matches and home wins, losses and draws per season."""
    return stats.season_trend(results_load(spark, base_dir))


def team_venue_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Goals and net wins per team and venue."""
    return stats.team_venue_totals(team_matches(spark, base_dir))


def team_record(spark: SparkSession, base_dir: str) -> DataFrame:
    """Matches, wins, losses and draws per team."""
    return stats.team_record(team_matches(spark, base_dir))


def team_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Goals, net wins and home matches per team."""
    return stats.team_totals(team_matches(spark, base_dir))


def top_scoring_teams(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The k highest-scoring teams."""
    return stats.top_scoring_teams(team_totals(spark, base_dir), k)


def outcome_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Class balance of the outcome per league and overall."""
    return stats.outcome_counts(match_features(spark, base_dir))


def league_season_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Matches, teams, rounds, goals and result split per league season."""
    return stats.league_season_summary(results_load(spark, base_dir))


def referee_card_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Matches and cards per referee."""
    return stats.referee_card_summary(match_info_load(spark, base_dir))


def outcome_by_pitch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Home results per pitch surface."""
    return stats.outcome_by_pitch(match_features(spark, base_dir))


# ----------------------------------------------------------------------------- profiling

def profile_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Type, present and missing counts of every season-totals column."""
    return profile.profile_columns(season_totals(spark, base_dir))


def missing_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of missing values per season-totals column, league and season."""
    return profile.missing_map(season_totals(spark, base_dir), ("League", "Season"))


def feature_histograms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten-bin histograms of the 20 model features."""
    return profile.histograms(match_features(spark, base_dir), features.FEATURES, 10)


def outcome_box_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Box-plot statistics of the home outcome per season."""
    return profile.box_stats(season_totals(spark, base_dir), "Season", "Wins")


def feature_correlations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson correlation of every pair of model features."""
    return profile.correlation_matrix(match_features(spark, base_dir), features.FEATURES)


def approx_feature_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate quartiles and median of every model feature."""
    return profile.approx_quantiles(match_features(spark, base_dir), features.FEATURES)


# ----------------------------------------------------------------------------- data quality

def extract_page_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Home and away rating text of every stored analysis page."""
    return pages.extract_page_ratings(Tables(spark, base_dir).rating_pages)


def scraped_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Page URL and ratings of the latest stored page, per distinct match link."""
    t = Tables(spark, base_dir)
    return pages.scraped_ratings(t.match_info, t.rating_pages, BASE_URL)


def data_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validation counts per raw table and check."""
    t = Tables(spark, base_dir)
    return quality.data_quality_report(
        t.results, t.match_info, t.elo_dumps, t.team_info, pages.extract_page_ratings(t.rating_pages),
    )


def repeated_fixture_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Match keys repeated within results, match details or ratings."""
    t = Tables(spark, base_dir)
    return quality.repeated_fixture_keys(
        loads.results_load(t.results), loads.match_info_load(t.match_info), loads.ratings_load(t.elo_dumps),
    )


def source_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per league season, matches with cards, ratings, stadium data and both."""
    t = Tables(spark, base_dir)
    return quality.source_coverage(
        loads.results_load(t.results), loads.match_info_load(t.match_info), loads.ratings_load(t.elo_dumps),
        loads.team_info_load(t.team_info, t.team_aliases),
    )


# ----------------------------------------------------------------------------- model scores

def rating_rule_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy of rating-difference rules per league and overall."""
    return scores.rating_rule_scores(match_features(spark, base_dir))


def overfit_gap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train minus test accuracy per league and rule."""
    return scores.overfit_gap(rating_rule_scores(spark, base_dir))


def model_shortlist(spark: SparkSession, base_dir: str, excluded=("Elo_t0", "Elo_t8")) -> DataFrame:
    """Score rows without the excluded models."""
    return scores.exclude_models(overfit_gap(spark, base_dir), excluded)


def rank_models(spark: SparkSession, base_dir: str, model: str = "Elo_t4") -> DataFrame:
    """One model's score rows ranked by test accuracy."""
    return scores.rank_scores(rating_rule_scores(spark, base_dir), model)


def best_model_per_league(spark: SparkSession, base_dir: str) -> DataFrame:
    """The most accurate model per league."""
    return scores.best_model_per_league(rating_rule_scores(spark, base_dir))


def melt_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean train and test accuracy per model in long form."""
    return scores.melt_scores(rating_rule_scores(spark, base_dir))


def classification_report(spark: SparkSession, base_dir: str, threshold: int = 3) -> DataFrame:
    """Per-class precision, recall and F1 of the rating rule with threshold 3."""
    f = match_features(spark, base_dir)
    diff = F.col("Elo_home") - F.col("Elo_away")
    return scores.classification_report(f.withColumn("Predicted", scores.rating_rule(diff, threshold)))


def reference_sql() -> dict[str, str]:
    """Job name -> DuckDB SQL that states exactly what the job returns.

    The SQL reads the raw tables as views named after them; the test suite
    compares each statement with its Spark job.
    """
    from touchline.operators import reference_sql as ops_sql
    from touchline.plans import reference_sql as plan_sql

    out = {}
    for module in (ops_sql, plan_sql):
        for name, value in vars(module).items():
            if name.endswith("_SQL") and isinstance(value, str):
                out[name[: -len("_SQL")].lower()] = value
    return out


# ----------------------------------------------------------------------------- models



def assemble_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Model input: 20 features as an array and the outcome as label."""
    return ml_prepare.assemble_features(match_features(spark, base_dir))


def train_test_split(spark: SparkSession, base_dir: str, seed: int = 0) -> DataFrame:
    """Seeded, reproducible train/test assignment of every model row."""
    return ml_prepare.split_train_test(assemble_features(spark, base_dir), "Link", seed).select("Link", "Split")


def standardize_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Features standardized with statistics of the given rows."""
    return ml_prepare.scale_features(assemble_features(spark, base_dir), "standard").select("Link", "Scaled")


def minmax_scale_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Features min-max scaled with the given rows' ranges."""
    return ml_prepare.scale_features(assemble_features(spark, base_dir), "minmax").select("Link", "Scaled")


def mixed_scale_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Four standardized and fourteen min-max scaled features."""
    return ml_prepare.scale_features(assemble_features(spark, base_dir), "mixed").select("Link", "Scaled")


def one_hot_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repaired season totals with categorical columns as indicator arrays."""
    return ml_reports.one_hot(season_totals_repaired(spark, base_dir))


def _config_scores(spark: SparkSession, base_dir: str, names) -> DataFrame:
    return suite.single_model_scores(match_features(spark, base_dir), names)


def logistic_regression_outcome(spark: SparkSession, base_dir: str) -> DataFrame:
    """Multinomial logistic regression raw, standardized and with mixed scaling."""
    return _config_scores(spark, base_dir, ["LogReg", "LogReg_Scale", "LogReg_Ext"])


def random_forest_outcome(spark: SparkSession, base_dir: str) -> DataFrame:
    """Random forest raw and standardized."""
    return _config_scores(spark, base_dir, ["RandForest", "RandForest_Scaler"])


def linear_svm_outcome(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-vs-one linear SVM, standardized and with mixed scaling."""
    return _config_scores(spark, base_dir, ["SVM_Scaler", "SVM_Ext"])


def decision_stump_outcome(spark: SparkSession, base_dir: str) -> DataFrame:
    """Depth-1 decision tree after standardizing."""
    return _config_scores(spark, base_dir, ["DTree_Scaler"])


def adaboost_stumps_outcome(spark: SparkSession, base_dir: str) -> DataFrame:
    """SAMME.R boosting of 500 stumps after standardizing."""
    return _config_scores(spark, base_dir, ["AdaBoost_DTree"])


def adaboost_logistic_outcome(spark: SparkSession, base_dir: str) -> DataFrame:
    """SAMME.R boosting of 500 weighted logistic regressions after standardizing."""
    return _config_scores(spark, base_dir, ["AdaBoost_LogReg"])


def gradient_boosting_outcome(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gradient-boosted depth-3 trees after standardizing."""
    return _config_scores(spark, base_dir, ["GradBoost"])


def mlp_outcome(spark: SparkSession, base_dir: str) -> DataFrame:
    """Small neural network after standardizing."""
    return _config_scores(spark, base_dir, ["MLP"])


def _suite_scores(spark: SparkSession, base_dir: str, per_league: bool) -> DataFrame:
    """Saves the feature table per league, fits the suite on it and saves the scores as CSV."""
    folder = scratch_dir(spark, "model-suite")
    write_per_league(match_features(spark, base_dir), f"{folder}/match_features")
    return pipelines.write_model_scores(spark, f"{folder}/match_features", folder, per_league)


def model_suite_all(spark: SparkSession, base_dir: str) -> DataFrame:
    """All twelve configurations on all leagues together."""
    return _suite_scores(spark, base_dir, per_league=False)


def model_suite_per_league(spark: SparkSession, base_dir: str) -> DataFrame:
    """All twelve configurations per league and on all leagues."""
    return _suite_scores(spark, base_dir, per_league=True)


def predict_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out predictions of the mixed-scaling logistic regression."""
    return suite.predict_outcomes(match_features(spark, base_dir))


def season_totals_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Classification report of logistic regression on repaired season totals."""
    return ml_reports.season_totals_report(season_totals_repaired(spark, base_dir))


# ----------------------------------------------------------------------------- streams

def results_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Results ingested as a stream into the current-results table."""
    return stream_results.results_stream(spark, base_dir)


def ratings_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rating batches ingested as a stream into the per-link table."""
    return stream_ratings.ratings_stream(spark, base_dir)


def season_trend_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-season counts maintained while results stream in."""
    return stream_results.season_trend_stream(spark, base_dir)


def team_form_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Team form maintained while results stream in."""
    return stream_results.team_form_stream(spark, base_dir)


def results_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current result rows whose keys or scores do not parse, with the reason."""
    return loads.results_quarantine(Tables(spark, base_dir).results)


def league_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final standings of every league season from the clean results."""
    return stats.league_table(team_matches(spark, base_dir))


def head_to_head(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every team's all-time record against each opponent."""
    return stats.head_to_head(team_matches(spark, base_dir))


def standings_by_round(spark: SparkSession, base_dir: str) -> DataFrame:
    """The league table after every round of a season."""
    return stats.standings_by_round(team_matches(spark, base_dir))


def alias_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The team that each stadium row without a team most likely means."""
    t = Tables(spark, base_dir)
    return aliases.alias_candidates(t.results, t.team_info)


def ratings_from_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both teams' ratings before every match, from earlier results alone."""
    return ratings.ratings_from_results(results_load(spark, base_dir))


def predict_unplayed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Win, draw and loss probabilities of every match without a valid score."""
    t = Tables(spark, base_dir)
    unplayed = features.unplayed_features(t.results, t.match_info, t.elo_dumps, t.team_info, t.team_aliases)
    return forecast.predict_unplayed(match_features(spark, base_dir), unplayed)


def season_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy per season of a model trained on the seasons before it."""
    return forecast.season_backtest(match_features(spark, base_dir))


def rest_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days each club rested before every match with a kick-off date."""
    return influence.rest_days(Tables(spark, base_dir).match_info)


def referee_home_bias(spark: SparkSession, base_dir: str) -> DataFrame:
    """Home wins and card difference per referee, next to the leagues' averages."""
    return influence.referee_home_bias(results_load(spark, base_dir), match_info_load(spark, base_dir))


def win_factors(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often sides win by venue, country, stadium capacity and cards."""
    return influence.win_factors(
        results_load(spark, base_dir), match_info_load(spark, base_dir), team_info_load(spark, base_dir))


def naive_bayes_outcome(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train and test accuracy of Gaussian naive Bayes."""
    return bayes.naive_bayes_outcome(match_features(spark, base_dir))
