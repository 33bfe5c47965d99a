"""Game labels derived from single columns, as native Spark expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Display names of the five opening families of the ECO classification.
FAMILY_NAMES = {
    "A": "A: Flank Openings",
    "B": "B: Semi-Open Games",
    "C": "C: Open Games",
    "D": "D: Closed Games",
    "E": "E: Indian Defenses",
}
UNKNOWN = "Unknown"

# Phase thresholds, in plies: below 15 is the opening, 40 and above the endgame.
OPENING_BELOW = 15
ENDGAME_FROM = 40


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def opening_family(eco) -> Column:
    """First character of the opening code as written; 'Unknown' for NULL or ''.

    '?' (an absent ECO tag) stays '?', and case is kept, so 'b20' gives 'b'.
    """
    eco = _col(eco)
    return F.when(F.length(eco) > 0, F.substring(eco, 1, 1)).otherwise(F.lit(UNKNOWN))


def game_phase(num_moves) -> Column:
    """Bucket a game length in plies: Unknown, Opening, Middlegame or Endgame."""
    n = _col(num_moves)
    return (
        F.when(n.isNull() | (n == 0), F.lit(UNKNOWN))
        .when(n < OPENING_BELOW, F.lit("Opening"))
        .when(n < ENDGAME_FROM, F.lit("Middlegame"))
        .otherwise(F.lit("Endgame"))
    )


def family_name(family) -> Column:
    """Display name of an opening family; anything but A to E is 'Unknown'.

    A literal map lookup: the inline form of a join with a five-row table.
    """
    lookup = F.create_map(*[F.lit(x) for kv in FAMILY_NAMES.items() for x in kv])
    return F.coalesce(F.try_element_at(lookup, _col(family)), F.lit(UNKNOWN))
