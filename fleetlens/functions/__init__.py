"""Column expressions shared by the operators; all are built-in Spark functions."""

from fleetlens.functions.columns import (
    clean_text,
    criteria_bad,
    days_between,
    evaluation_count_text,
    fixed_decimals,
    hour_start,
    zoneless_text,
    medal,
    month_start,
    no_null_scores,
    ntz_literal,
    parse_year,
    points,
    score_out_of_five,
    scores_in_domain,
    seconds_between,
    stars,
    vehicle_caption,
    default_evaluator,
)

__all__ = [
    "clean_text",
    "criteria_bad",
    "days_between",
    "evaluation_count_text",
    "fixed_decimals",
    "hour_start",
    "zoneless_text",
    "medal",
    "month_start",
    "no_null_scores",
    "ntz_literal",
    "parse_year",
    "points",
    "score_out_of_five",
    "scores_in_domain",
    "seconds_between",
    "stars",
    "vehicle_caption",
    "default_evaluator",
]
