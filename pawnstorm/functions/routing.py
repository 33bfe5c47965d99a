"""Routing of archive files to a source, a cohort and a topic by file name."""

from pyspark.sql import Column
from pyspark.sql import functions as F

CASUAL_TOPIC = "chess.games.casual"
PROFESSIONAL_TOPIC = "chess.games.professional"
TOPICS = (CASUAL_TOPIC, PROFESSIONAL_TOPIC)

# Ordered routing rules: (substrings of the lower-cased base name, source,
# cohort, topic). The first rule with a matching substring wins.
ROUTES = [
    (("chesscom",), "chesscom", "casual", CASUAL_TOPIC),
    (("lichess",), "lichess", "casual", CASUAL_TOPIC),
    (("twic",), "twic", "professional", PROFESSIONAL_TOPIC),
    (("mentor", "pgnmento"), "pgnmentor", "professional", PROFESSIONAL_TOPIC),
]
UNROUTED = "unknown"


def classify_source(file_name) -> Column:
    """struct<source, game_type, topic> for a file's base name.

    Only the base name is tested, lower-cased; folders never count. A name that
    matches no rule gives 'unknown', 'unknown' and a NULL topic.
    """
    name = F.lower(F.col(file_name) if isinstance(file_name, str) else file_name)
    source = game_type = topic = F
    for needles, src, cohort, tp in ROUTES:
        hit = F.lit(False)
        for needle in needles:
            hit = hit | name.contains(needle)
        source = source.when(hit, F.lit(src))
        game_type = game_type.when(hit, F.lit(cohort))
        topic = topic.when(hit, F.lit(tp))
    return F.struct(
        source.otherwise(F.lit(UNROUTED)).alias("source"),
        game_type.otherwise(F.lit(UNROUTED)).alias("game_type"),
        topic.otherwise(F.lit(None).cast("string")).alias("topic"),
    )
