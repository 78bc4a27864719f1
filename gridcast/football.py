"""Schemas, scoring rules and settings of the American-football preset.

Every value in this module is domain data: table contracts, the league's
scoring weights and tier ladders, the positions that are ingested and
modelled, and the default season split and boosting budget.
"""

from __future__ import annotations

# Table contracts: ordered (column, Spark SQL type) pairs.
PLAYERS_CONTRACT = [
    ("player_id", "string"),
    ("name", "string"),
    ("position", "string"),
    ("team", "string"),
    ("bye_week", "bigint"),
    ("season", "bigint"),
]

WEEKLY_STATS_CONTRACT = [
    ("player_id", "string"),
    ("season", "bigint"),
    ("week", "bigint"),
    ("pass_yds", "double"),
    ("pass_td", "double"),
    ("pass_int", "double"),
    ("rush_yds", "double"),
    ("rush_td", "double"),
    ("receptions", "double"),
    ("rec_yds", "double"),
    ("rec_td", "double"),
    ("special_teams_td", "double"),
    ("fumbles_lost", "double"),
    ("two_pt_conversions", "double"),
]

SEASON_TOTALS_CONTRACT = [
    ("player_id", "string"),
    ("season", "bigint"),
    ("games_played", "bigint"),
    ("total_fantasy_points", "double"),
]

DRAFT_ADP_CONTRACT = [
    ("player_id", "string"),
    ("season", "bigint"),
    ("adp", "double"),
    ("adp_position_rank", "bigint"),
]

# Full PPR offensive scoring: stat column -> points per unit.
FULL_PPR = {
    "pass_yds": 0.04,
    "pass_td": 4.0,
    "pass_int": -2.0,
    "rush_yds": 0.1,
    "rush_td": 6.0,
    "receptions": 1.0,
    "rec_yds": 0.1,
    "rec_td": 6.0,
    "special_teams_td": 6.0,
    "fumbles_lost": -2.0,
    "two_pt_conversions": 2.0,
}

# Kicker scoring: kick outcome -> points.
KICKER_RULES = {
    "pat_made": 1.0,
    "pat_missed": 0.0,
    "fg_made_0_39": 3.0,
    "fg_made_40_49": 4.0,
    "fg_made_50_59": 5.0,
    "fg_made_60_plus": 6.0,
    "fg_missed": -1.0,
}

# Team defence and special teams: event -> points per event.
DEFENSE_EVENT_RULES = {
    "sack": 1.0,
    "interception": 2.0,
    "fumble_recovery": 2.0,
    "safety": 2.0,
    "blocked_kick": 2.0,
    "interception_return_td": 6.0,
    "fumble_return_td": 6.0,
    "kickoff_return_td": 6.0,
    "punt_return_td": 6.0,
    "blocked_kick_return_td": 6.0,
    "two_pt_return": 2.0,
}

# Points-allowed tier ladder: (low, high, points), inclusive; None is open-ended.
POINTS_ALLOWED_LADDER = [
    (0, 0, 5.0),
    (1, 6, 4.0),
    (7, 13, 3.0),
    (14, 17, 1.0),
    (18, 21, 0.0),
    (22, 27, 0.0),
    (28, 34, -1.0),
    (35, 45, -3.0),
    (46, None, -5.0),
]

# Yards-allowed tier ladder: (low, high, points), inclusive; None is open-ended.
YARDS_ALLOWED_LADDER = [
    (0, 99, 5.0),
    (100, 199, 3.0),
    (200, 299, 2.0),
    (300, 349, 0.0),
    (350, 399, -1.0),
    (400, 449, -3.0),
    (450, 499, -5.0),
    (500, 549, -6.0),
    (550, None, -7.0),
]

# Raw stat-feed columns -> weekly_stats contract names.
STAT_RENAMES = {
    "passing_yards": "pass_yds",
    "passing_tds": "pass_td",
    "passing_interceptions": "pass_int",
    "rushing_yards": "rush_yds",
    "rushing_tds": "rush_td",
    "receiving_yards": "rec_yds",
    "receiving_tds": "rec_td",
    "special_teams_tds": "special_teams_td",
}

# Component columns summed into one contract stat, with a missing part read as zero.
FUMBLE_PARTS = ["sack_fumbles_lost", "rushing_fumbles_lost", "receiving_fumbles_lost"]
TWO_POINT_PARTS = ["passing_2pt_conversions", "rushing_2pt_conversions", "receiving_2pt_conversions"]

# Kicking-feed columns -> kicker rule names (the short-range buckets are summed).
SHORT_FIELD_GOAL_PARTS = ["fg_made_0_19", "fg_made_20_29", "fg_made_30_39"]
KICK_RENAMES = {"fg_made_60_": "fg_made_60_plus"}

# Team-defence feed columns -> defence rule names.
DEFENSE_RENAMES = {
    "def_sacks": "sack",
    "def_interceptions": "interception",
    "def_fumble_recoveries": "fumble_recovery",
    "def_safeties": "safety",
    "def_blocked_kicks": "blocked_kick",
    "def_int_return_tds": "interception_return_td",
    "def_fumble_return_tds": "fumble_return_td",
    "kickoff_return_tds": "kickoff_return_td",
    "punt_return_tds": "punt_return_td",
    "blocked_kick_return_tds": "blocked_kick_return_td",
    "def_two_pt_returns": "two_pt_return",
}

# Positions kept when ingesting stat lines, and the positions that are modelled.
INGEST_POSITIONS = ["QB", "RB", "WR", "TE", "K"]
MODEL_POSITIONS = ["QB", "RB", "WR", "TE"]

REGULAR_SEASON = "REG"

# Point-in-time features.
TRAILING_WINDOWS = (3, 5)
NUMERIC_FEATURES = [
    "trailing_3g_avg",
    "trailing_5g_avg",
    "season_to_date_avg",
    "prior_season_total_points",
    "prior_season_games_played",
    "prior_season_avg_points",
]
CATEGORICAL_FEATURES = ["position", "team"]
FEATURE_COLUMNS = NUMERIC_FEATURES + CATEGORICAL_FEATURES

# Inputs beyond a player's own form, and the feature lists that are compared.
MATCHUP_FEATURES = ["opponent_allowed_avg", "age", "experience"]
FEATURE_SETS = {
    "form": ["trailing_3g_avg", "trailing_5g_avg", "season_to_date_avg", "position"],
    "all": FEATURE_COLUMNS,
    "all_and_matchup": FEATURE_COLUMNS + MATCHUP_FEATURES,
}

# Drafts: points per reception of each scoring format, and the starting places of a league.
RECEPTION_POINTS = {"ppr": 1.0, "half_ppr": 0.5, "standard": 0.0}
STARTING_PLACES = {"QB": 12, "RB": 24, "WR": 24, "TE": 12, "K": 12}
FLEX_POSITIONS = ["RB", "WR", "TE"]
FLEX_PLACES = 12

# Default season split for hold-out evaluation.
TRAIN_SEASONS = (2019, 2020, 2021, 2022)
VALIDATION_SEASON = 2023
TEST_SEASON = 2024

# Boosting budget: rounds, learning rate, seed and early-stopping patience.
MAX_ROUNDS = 1000
LEARNING_RATE = 0.05
SEED = 42
PATIENCE = 50
LEARNING_CURVE_ROUNDS = 300

# Settings to choose from when tuning: tree depth, learning rate and rounds.
TUNING_SETTINGS = {"shallow": (3, 0.1, 50), "medium": (5, 0.1, 50), "slow": (5, 0.05, 50)}
