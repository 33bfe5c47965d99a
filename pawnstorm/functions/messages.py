"""Game messages: JSON bodies on the two game topics."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pawnstorm.schemas import GAME_FIELDS, GAME_SCHEMA, MESSAGE_FIELDS

_CLOSING_MARK = "end of the message"
# A number given for a text field. Quotes inside JSON strings are escaped, so a key in quotes is a key.
_NUMBER_AS_TEXT = (r'("(?:' + "|".join(f for f in GAME_FIELDS if f != "num_moves")
                   + r')"\s*+:\s*+)(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)(?=\s*+[,}])')


def encode_game(cols: list[str] = MESSAGE_FIELDS) -> Column:
    """UTF-8 JSON object of the given fields, as message bytes.

    num_moves is written as a JSON integer, the other fields as strings.
    """
    return F.to_json(F.struct(*[F.col(c) for c in cols]), {"ignoreNullFields": "false"}).cast("binary")


def decode_game(value) -> Column:
    """struct of the twelve declared game fields from message bytes.

    A NULL value, bytes that are not UTF-8, or text that is not one JSON object
    gives NULL in every field; a missing key gives NULL; num_moves is NULL
    unless its JSON value is an integer; a number in a text field keeps its
    JSON text. Undeclared keys are ignored.
    """
    v = F.col(value) if isinstance(value, str) else value
    text = v.cast("string")
    whole_object = F.is_valid_utf8(text) & text.rlike(r"^\s*\{[\s\S]*\}\s*$")
    # Read as a number, 1.50 would come back as 1.5.
    text = F.regexp_replace(text, _NUMBER_AS_TEXT, r'$1"$2"')
    # The parser ignores what follows a complete value. So the text is put in an
    # array before a closing mark: only one whole object leaves the mark second.
    framed = F.concat(F.lit("["), text, F.lit(f',{{"event":"{_CLOSING_MARK}"}}]'))
    parsed = F.from_json(framed, T.ArrayType(GAME_SCHEMA), {
        "mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    alone = (F.size(parsed) == 2) & F.coalesce(F.get(parsed, F.lit(1))["event"] == _CLOSING_MARK, F.lit(False))
    return F.when(whole_object & alone, F.get(parsed, F.lit(0)))


def decoded_fields(struct_col: str = "_game") -> list[Column]:
    """The twelve fields of a decode_game struct as top-level columns, in order."""
    return [F.col(f"{struct_col}.{n}").alias(n) for n in GAME_FIELDS]
