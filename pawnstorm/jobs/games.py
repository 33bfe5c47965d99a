"""Queries over the games table: batch aggregates, labels, report and profile.

Each query is a function of a session and a tables folder. Where DuckDB SQL can
state what a query returns, it stands right above the function as a constant
named for what it computes, over views named after the tables; the tests
compare the two.
"""

from pawnstorm.functions.features import family_name as family_label
from pawnstorm.functions.features import game_phase as phase_label
from pawnstorm.functions.features import opening_family as family_of
from pawnstorm.jobs import tables
from pawnstorm.operators import aggregates, profile, report
from pawnstorm.plans import aggregates_job
from pawnstorm.plans.workspace import new_workspace
from pawnstorm.schemas import GAMES_TABLE_SCHEMA

PROFILED_COLUMNS = ["opening", "eco", "termination"]
TOP_VALUE_COLUMNS = ["opening", "eco"]

# Shared SQL fragments: opening family, game phase and family display name.
_FAMILY = "CASE WHEN length(eco) > 0 THEN substr(eco, 1, 1) ELSE 'Unknown' END"
_PHASE = ("CASE WHEN num_moves IS NULL OR num_moves = 0 THEN 'Unknown' WHEN num_moves < 15 THEN 'Opening' "
          "WHEN num_moves < 40 THEN 'Middlegame' ELSE 'Endgame' END")
_FAMILY_NAME = ("CASE {f} WHEN 'A' THEN 'A: Flank Openings' WHEN 'B' THEN 'B: Semi-Open Games' "
                "WHEN 'C' THEN 'C: Open Games' WHEN 'D' THEN 'D: Closed Games' "
                "WHEN 'E' THEN 'E: Indian Defenses' ELSE 'Unknown' END")
_SHARE = """
SELECT game_type, {key}, count,
       round_even(count::DOUBLE / sum(count) OVER (PARTITION BY game_type) * 100 * 10, 0) / 10 AS percentage
FROM ({src}) s"""


TOTAL_GAMES_SQL = "SELECT count(*)::BIGINT AS total_games FROM landed_games"


def total_games(spark, tables_dir):
    """Number of games in the games table."""
    return aggregates.total_games(tables.games(spark, tables_dir))


OPENING_STATS_SQL = f"""
SELECT game_type, eco, {_FAMILY} AS opening_family, count(*)::BIGINT AS count, avg(num_moves)::DOUBLE AS avg_moves
FROM landed_games GROUP BY game_type, eco"""


def opening_stats(spark, tables_dir):
    """Games and mean length per (cohort, opening code), NULL groups kept."""
    return aggregates.opening_stats(tables.games(spark, tables_dir))


OPENINGS_RANKED_SQL = f"""
SELECT row_number() OVER (ORDER BY count DESC, game_type ASC NULLS LAST, eco ASC NULLS LAST)::BIGINT AS position, *
FROM ({OPENING_STATS_SQL}) s"""


def openings_ranked(spark, tables_dir):
    """Opening statistics numbered by games, across cohorts.

    The ranking reads the statistics twice, so they are stored first: the
    games are scanned once.
    """
    path = f"{new_workspace(spark, 'openings')}/opening_stats"
    aggregates.opening_stats(tables.games(spark, tables_dir)).write.parquet(path)
    return aggregates.openings_ranked(spark.read.parquet(path))


PHASE_STATS_SQL = f"""
SELECT game_type, {_PHASE} AS game_phase, count(*)::BIGINT AS count
FROM landed_games GROUP BY ALL"""


def phase_stats(spark, tables_dir):
    """Games per (cohort, phase), NULL cohort kept."""
    return aggregates.phase_stats(tables.games(spark, tables_dir))


COMPARISON_METRICS_SQL = """
SELECT game_type, count(*)::BIGINT AS total_games, avg(num_moves)::DOUBLE AS avg_moves,
       count(DISTINCT eco)::BIGINT AS unique_ecos
FROM landed_games GROUP BY game_type"""


def comparison_metrics(spark, tables_dir):
    """Games, mean length and exact distinct codes per cohort, NULL cohort kept."""
    return aggregates.comparison_metrics(tables.games(spark, tables_dir))


GAME_LENGTHS_SQL = "SELECT game_type, num_moves::INTEGER AS num_moves FROM landed_games"


def game_lengths(spark, tables_dir):
    """Cohort and length of every game."""
    return aggregates.game_lengths(tables.games(spark, tables_dir))


def publish_aggregates(spark, tables_dir):
    """Replace the four aggregate tables; return the comparison table written."""
    out = new_workspace(spark, "aggregates")
    wrote = aggregates_job.publish_aggregates(tables.games(spark, tables_dir), out)
    if not wrote:
        return aggregates.comparison_metrics(spark.createDataFrame([], GAMES_TABLE_SCHEMA))
    return spark.read.parquet(f"{out}/comparison_metrics")


OPENING_FAMILY_SQL = f"SELECT DISTINCT eco, {_FAMILY} AS opening_family FROM landed_games"


def opening_family(spark, tables_dir):
    """Opening family of each distinct opening code."""
    codes = tables.games(spark, tables_dir).select("eco").distinct()
    return codes.select("eco", family_of("eco").alias("opening_family"))


GAME_PHASE_SQL = f"SELECT DISTINCT num_moves::INTEGER AS num_moves, {_PHASE} AS game_phase FROM landed_games"


def game_phase(spark, tables_dir):
    """Phase of each distinct game length."""
    lengths = tables.games(spark, tables_dir).select("num_moves").distinct()
    return lengths.select("num_moves", phase_label("num_moves").alias("game_phase"))


FAMILY_NAME_SQL = f"""
SELECT opening_family, {_FAMILY_NAME.format(f='opening_family')} AS family_name
FROM (SELECT DISTINCT {_FAMILY} AS opening_family FROM landed_games)"""


def family_name(spark, tables_dir):
    """Display name of each distinct opening family."""
    families = tables.games(spark, tables_dir).select(family_of("eco").alias("opening_family")).distinct()
    return families.select("opening_family", family_label("opening_family").alias("family_name"))


REPORT_COMPARISON_SQL = """
SELECT game_type, count(eco)::BIGINT AS total_games, avg(num_moves)::DOUBLE AS avg_moves,
       count(DISTINCT eco)::BIGINT AS unique_ecos
FROM landed_games WHERE game_type IS NOT NULL GROUP BY game_type"""


def report_comparison(spark, tables_dir):
    """Per cohort: games with a code, mean length, distinct codes; NULL cohort dropped."""
    return report.report_comparison(tables.games(spark, tables_dir))


REPORT_OPENINGS_SQL = f"""
SELECT game_type, eco, {_FAMILY} AS opening_family, count(*)::BIGINT AS count,
       {_FAMILY_NAME.format(f=_FAMILY)} AS family_name
FROM landed_games WHERE game_type IS NOT NULL AND eco IS NOT NULL GROUP BY game_type, eco"""


def report_openings(spark, tables_dir):
    """Labelled game counts per (cohort, code), every group kept."""
    return report.report_openings(tables.games(spark, tables_dir))


REPORT_PHASES_SQL = f"""
SELECT game_type, {_PHASE} AS game_phase, count(*)::BIGINT AS count
FROM landed_games WHERE game_type IS NOT NULL GROUP BY ALL"""


def report_phases(spark, tables_dir):
    """Games per (cohort, phase), NULL cohort dropped."""
    return report.report_phases(tables.games(spark, tables_dir))


FAMILY_COUNTS_SQL = f"""
SELECT game_type, family_name, sum(count)::BIGINT AS count FROM ({REPORT_OPENINGS_SQL}) o GROUP BY ALL"""


def family_counts(spark, tables_dir):
    """Games per (cohort, family name)."""
    return report.family_counts(report.report_openings(tables.games(spark, tables_dir)))


LENGTH_HISTOGRAM_SQL = """
WITH g AS (SELECT game_type, num_moves FROM landed_games WHERE game_type IS NOT NULL AND num_moves IS NOT NULL),
b AS (SELECT min(num_moves)::BIGINT AS lo, max(num_moves)::BIGINT AS hi,
             ceil((max(num_moves) - min(num_moves) + 1) / 50.0)::BIGINT AS width FROM g)
SELECT game_type, (lo + floor((num_moves - lo) / width) * width)::INTEGER AS bin_start,
       (lo + floor((num_moves - lo) / width) * width + width)::INTEGER AS bin_end, count(*)::BIGINT AS count
FROM g, b GROUP BY ALL"""


def length_histogram(spark, tables_dir):
    """Length distribution per cohort on shared bins."""
    return report.length_histogram(tables.games(spark, tables_dir))


COHORT_KPIS_SQL = f"""
WITH c AS ({REPORT_COMPARISON_SQL})
SELECT (coalesce(max(total_games) FILTER (game_type = 'casual'), 0)
        + coalesce(max(total_games) FILTER (game_type = 'professional'), 0))::BIGINT AS total_games,
       coalesce(max(avg_moves) FILTER (game_type = 'professional'), 0)::DOUBLE AS pro_avg_moves,
       (coalesce(max(avg_moves) FILTER (game_type = 'professional'), 0)
        - coalesce(max(avg_moves) FILTER (game_type = 'casual'), 0))::DOUBLE AS avg_moves_delta,
       coalesce(max(unique_ecos) FILTER (game_type = 'professional'), 0)::BIGINT AS pro_unique_ecos,
       (coalesce(max(unique_ecos) FILTER (game_type = 'professional'), 0)
        - coalesce(max(unique_ecos) FILTER (game_type = 'casual'), 0))::BIGINT AS unique_ecos_delta
FROM c"""


def cohort_kpis(spark, tables_dir):
    """The report's headline figures."""
    return report.cohort_kpis(report.report_comparison(tables.games(spark, tables_dir)))


PHASE_SHARE_SQL = _SHARE.format(key="game_phase", src=REPORT_PHASES_SQL)

def phase_share(spark, tables_dir):
    """Percent of each cohort's games in each phase."""
    return report.phase_share(report.report_phases(tables.games(spark, tables_dir)))


FAMILY_SHARE_SQL = _SHARE.format(key="family_name", src=FAMILY_COUNTS_SQL)

def family_share(spark, tables_dir):
    """Percent of each cohort's games in each opening family."""
    return report.family_share(report.family_counts(report.report_openings(tables.games(spark, tables_dir))))


ENDGAME_RATE_SQL = f"SELECT * FROM ({PHASE_SHARE_SQL}) p WHERE game_phase = 'Endgame'"


def endgame_rate(spark, tables_dir):
    """Each cohort's percent of games that reach the endgame."""
    return report.endgame_rate(report.phase_share(report.report_phases(tables.games(spark, tables_dir))))


TOP_OPENINGS_SQL = f"""
SELECT game_type, eco, opening_family, count, family_name FROM (
  SELECT *, row_number() OVER (PARTITION BY game_type ORDER BY count DESC, eco ASC) AS r
  FROM ({REPORT_OPENINGS_SQL}) o WHERE game_type IN ('casual', 'professional')) t
WHERE r <= 10"""


def top_openings(spark, tables_dir):
    """Ten most played codes of each of the two cohorts."""
    return report.top_openings(report.report_openings(tables.games(spark, tables_dir)))


COHORT_SLICE_SQL = "SELECT * FROM landed_games WHERE game_type = 'professional'"


def cohort_slice(spark, tables_dir):
    """The professional games, all columns."""
    return report.cohort_slice(tables.games(spark, tables_dir), "professional")


COLUMN_PROFILE_SQL = """
SELECT 'opening' AS column_name, true AS present, count_if(opening IS NULL)::BIGINT AS null_count,
       count(DISTINCT opening)::BIGINT AS distinct_count FROM landed_games
UNION ALL SELECT 'eco', true, count_if(eco IS NULL)::BIGINT, count(DISTINCT eco)::BIGINT FROM landed_games
UNION ALL SELECT 'termination', false, NULL::BIGINT, NULL::BIGINT"""


def column_profile(spark, tables_dir):
    """Presence, NULLs and distinct values of opening, eco and termination."""
    return profile.column_profile(tables.games(spark, tables_dir), PROFILED_COLUMNS)


COHORT_COUNTS_SQL = """
SELECT row_number() OVER (ORDER BY count(*) DESC, game_type)::BIGINT AS position, game_type, count(*)::BIGINT AS count
FROM landed_games WHERE game_type IS NOT NULL GROUP BY game_type"""


def cohort_counts(spark, tables_dir):
    """Games per cohort, largest first."""
    return profile.cohort_counts(tables.games(spark, tables_dir))


TOP_VALUES_SQL = """
WITH v AS (SELECT 'opening' AS column_name, opening AS value FROM landed_games
           UNION ALL SELECT 'eco', eco FROM landed_games),
c AS (SELECT column_name, value, count(*)::BIGINT AS count FROM v WHERE value IS NOT NULL GROUP BY ALL)
SELECT column_name, position, value, count FROM (
  SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY count DESC, value)::BIGINT AS position FROM c) t
WHERE position <= 5"""


def top_values(spark, tables_dir):
    """Five most frequent openings and opening codes."""
    return profile.top_values(tables.games(spark, tables_dir), TOP_VALUE_COLUMNS, 5)


def preview(spark, tables_dir):
    """First three rows of the games table."""
    return profile.preview(tables.games(spark, tables_dir), 3)


def approx_unique_ecos(spark, tables_dir):
    """Estimated distinct codes per cohort beside exact game counts."""
    return profile.approx_unique_ecos(tables.games(spark, tables_dir))


def length_quantiles(spark, tables_dir):
    """Approximate median and 90th percentile length per cohort."""
    return profile.length_quantiles(tables.games(spark, tables_dir))


GAMES_SCAN_SQL = "SELECT * FROM landed_games"


def games_scan(spark, tables_dir):
    """The games table with its declared schema."""
    return tables.games(spark, tables_dir)


REFERENCE_SQL = {
    "total_games": TOTAL_GAMES_SQL,
    "opening_stats": OPENING_STATS_SQL,
    "phase_stats": PHASE_STATS_SQL,
    "comparison_metrics": COMPARISON_METRICS_SQL,
    "publish_aggregates": COMPARISON_METRICS_SQL,
    "game_lengths": GAME_LENGTHS_SQL,
    "openings_ranked": OPENINGS_RANKED_SQL,
    "opening_family": OPENING_FAMILY_SQL,
    "game_phase": GAME_PHASE_SQL,
    "family_name": FAMILY_NAME_SQL,
    "report_comparison": REPORT_COMPARISON_SQL,
    "report_openings": REPORT_OPENINGS_SQL,
    "report_phases": REPORT_PHASES_SQL,
    "family_counts": FAMILY_COUNTS_SQL,
    "phase_share": PHASE_SHARE_SQL,
    "family_share": FAMILY_SHARE_SQL,
    "endgame_rate": ENDGAME_RATE_SQL,
    "top_openings": TOP_OPENINGS_SQL,
    "length_histogram": LENGTH_HISTOGRAM_SQL,
    "cohort_kpis": COHORT_KPIS_SQL,
    "cohort_slice": COHORT_SLICE_SQL,
    "cohort_counts": COHORT_COUNTS_SQL,
    "top_values": TOP_VALUES_SQL,
    "column_profile": COLUMN_PROFILE_SQL,
    "games_scan": GAMES_SCAN_SQL,
}
