"""Scalar Column functions: labels, routing, PGN parsing, JSON codec, shares."""

from pawnstorm.functions.features import family_name, game_phase, opening_family
from pawnstorm.functions.percent import percent_of
from pawnstorm.functions.routing import classify_source

__all__ = ["opening_family", "game_phase", "family_name", "classify_source", "percent_of"]
