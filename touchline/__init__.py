"""touchline: league football results, cleaned, joined and modelled on Spark.

The package turns raw scraped football tables (results, match details, rating
batches, stadium facts, stored analysis pages) into clean typed tables, per-match
feature tables with each team's pre-match form, league and team statistics,
data-quality and profiling reports, and win/draw/loss classifiers trained with
Spark ML. Every operation is a DataFrame -> DataFrame function, so one lazy plan
covers all leagues and Catalyst/AQE choose the physical strategy.
"""

__all__ = ["session"]
