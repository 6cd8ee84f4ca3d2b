"""Column expressions: link keys, score parsing, text cleaning, category codes, streaks.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from touchline.functions.codes import country_code, pitch_code
from touchline.functions.links import link_keys, match_path
from touchline.functions.scores import parse_score, outcome_sign
from touchline.functions.streaks import longest_run
from touchline.functions.text import clean_capacity, clean_referee, trim_ws

__all__ = [
    "clean_capacity", "clean_referee", "country_code", "link_keys", "longest_run",
    "match_path", "outcome_sign", "parse_score", "pitch_code", "trim_ws",
]
