"""Studies of the games table: players, openings and how the cohorts play them."""

from pawnstorm.jobs import tables
from pawnstorm.operators import openings, ratings


def player_ratings(spark, tables_dir):
    """Elo-like rating of every player of each cohort, solved from all results."""
    return ratings.player_ratings(tables.games(spark, tables_dir))


OPENING_EXPLORER_SQL = """
WITH g AS (SELECT game_type, result, list_filter(string_split(moves, ' '), lambda x: x <> '') AS m
           FROM landed_games WHERE game_type IS NOT NULL AND moves IS NOT NULL),
     l AS (SELECT game_type, result, m, unnest(range(1, least(len(m), 14) + 1)) AS n FROM g)
SELECT game_type, array_to_string(m[1:n], ' ') AS line, n::INTEGER AS plies, count(*)::BIGINT AS games,
       count(*) FILTER (result = '1-0')::BIGINT AS white_wins, count(*) FILTER (result = '1/2-1/2')::BIGINT AS draws,
       count(*) FILTER (result = '0-1')::BIGINT AS black_wins
FROM l GROUP BY ALL"""


def opening_explorer(spark, tables_dir):
    """Games and results of each cohort for every sequence of first moves."""
    return openings.opening_explorer(tables.games(spark, tables_dir))


OPENING_CONTRAST_SQL = """
WITH g AS (SELECT *, CASE result WHEN '1-0' THEN 1.0::DOUBLE WHEN '1/2-1/2' THEN 0.5 WHEN '0-1' THEN 0.0 END AS s
           FROM landed_games WHERE game_type IN ('casual', 'professional') AND eco IS NOT NULL),
     t AS (SELECT count(*) FILTER (game_type = 'casual')::DOUBLE AS c, count(*) FILTER (game_type = 'professional')::DOUBLE AS p FROM g),
     e AS (SELECT eco, count(*) FILTER (game_type = 'casual')::BIGINT AS casual_games,
                  count(*) FILTER (game_type = 'professional')::BIGINT AS pro_games,
                  avg(s) FILTER (game_type = 'casual') AS casual_white_score,
                  avg(s) FILTER (game_type = 'professional') AS pro_white_score FROM g GROUP BY eco),
     q AS (SELECT *, (casual_games + pro_games) / (c + p) AS q FROM e, t)
SELECT eco, casual_games, pro_games, 100 * casual_games / nullif(c, 0) AS casual_pct, 100 * pro_games / nullif(p, 0) AS pro_pct,
       (pro_games / nullif(p, 0) - casual_games / nullif(c, 0)) / nullif(sqrt(q * (1 - q) * (1 / nullif(p, 0) + 1 / nullif(c, 0))), 0) AS z,
       casual_white_score, pro_white_score FROM q"""


def opening_contrast(spark, tables_dir):
    """Which openings professionals play more or less often than casual players."""
    return openings.opening_contrast(tables.games(spark, tables_dir))


#: SQL that states what a query returns, over views named after the tables.
REFERENCE_SQL = {"opening_explorer": OPENING_EXPLORER_SQL, "opening_contrast": OPENING_CONTRAST_SQL}
