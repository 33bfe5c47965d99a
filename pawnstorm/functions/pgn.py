"""PGN game text to header fields and mainline moves, as native Spark expressions.

A game record is the text of one game: tag lines ``[Name "value"]``, a blank
line, then movetext. Everything here is lexical and runs inside the JVM:
regular expressions split the header from the movetext, extract tags, strip
comments, NAGs, move numbers and suffixes, and peel off nested variations; a
higher-order ``aggregate`` that counts depth handles whatever nesting is
left, so variations are dropped at any depth.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Header tags the parser keeps, as (output column, PGN tag name, default when absent).
HEADER_TAGS = [
    ("event", "Event", "?"),
    ("white", "White", "?"),
    ("black", "Black", "?"),
    ("result", "Result", "*"),
    ("eco", "ECO", "?"),
    ("opening", "Opening", "?"),
    ("time_control", "TimeControl", "?"),
    ("date", "Date", "????.??.??"),
    ("white_elo", "WhiteElo", "?"),
    ("black_elo", "BlackElo", "?"),
    ("termination", "Termination", "?"),
]

# Game termination markers that close a movetext.
RESULTS = ["1-0", "0-1", "1/2-1/2", "*"]

# Leading tag lines and blank lines of a record form its header.
# Possessive: the groups never give back a line, however many there are.
_HEADER = r"^(?:[ \t]*\[[^\n]*(?:\n|$)|[ \t]*\n)*+"
# One tag pair per line; the value runs to the last quote before the bracket.
# Only a line feed ends a line (flag d), so values may hold other separators.
_TAG = r'(?md)^[ \t]*\[([A-Za-z0-9][A-Za-z0-9_+#=:-]*)[ \t]+"([^\n]*)"[ \t]*\][ \t]*$'
# Comments in one alternation, so the earliest opener wins: a brace comment
# may hold ';' or '(' and a ';' comment may hold '{'. An unclosed brace runs
# to the end of the text; '%' escapes a whole line.
_COMMENTS = r"(?m)\{[^}]*\}?|;[^\n]*|^%[^\n]*"
_NAG = r"\$[0-9]+"
_TOKEN = r"\(|\)|[^\s()]+"
# Token-anchored rewrites applied to the whole movetext at once: a token is a
# run of characters other than whitespace and parentheses.
_AT_START = r"(?<![^\s()])"
_AT_END = r"(?![^\s()])"
_MOVE_NUMBER = _AT_START + r"(?:[0-9]+\.+|\.+|[0-9]+" + _AT_END + ")"
_SUFFIX = r"[!?]+" + _AT_END
_LONG_CASTLE = _AT_START + "0-0-0"
_SHORT_CASTLE = _AT_START + "0-0"
# An innermost variation: parentheses with no parentheses inside.
_INNER_VARIATION = r"\([^()]*\)"
# Whole-string passes that remove innermost variations; each pass peels one
# level of nesting. Deeper or unbalanced text falls back to the exact fold.
VARIATION_PASSES = 3


def split_header(record) -> tuple[Column, Column]:
    """(header, movetext) of one game record."""
    rec = F.col(record) if isinstance(record, str) else record
    header = F.regexp_extract(rec, _HEADER, 0)
    movetext = F.substring(rec, F.length(header) + 1, F.lit(2147483647))
    return header, movetext


def header_tags(header) -> Column:
    """array<struct<k, v>> of the header's tag pairs, in file order, unescaped."""
    h = F.col(header) if isinstance(header, str) else header
    names = F.regexp_extract_all(h, F.lit(_TAG), 1)
    values = F.regexp_extract_all(h, F.lit(_TAG), 2)
    return F.zip_with(
        names, values,
        lambda n, v: F.struct(n.alias("k"), F.regexp_replace(v, r'\\(["\\])', "$1").alias("v")),
    )


def tag_value(tags: Column, tag: str) -> Column:
    """Value of the last tag named ``tag`` (names are case-sensitive), or NULL."""
    return F.try_element_at(F.filter(tags, lambda t: t["k"] == F.lit(tag)), F.lit(-1))["v"]


def movetext_tokens(movetext) -> Column:
    """Tokens of a movetext, parentheses split out.

    Comments and NAGs are removed; move numbers and '!'/'?' suffixes are cut
    from the tokens, castling written with zeros is written with 'O', and
    variations nested up to VARIATION_PASSES deep are removed. Each rewrite
    is one pass over the whole movetext.
    """
    mt = F.col(movetext) if isinstance(movetext, str) else movetext
    clean = F.regexp_replace(mt, _COMMENTS + "|" + _NAG, " ")
    clean = F.regexp_replace(clean, _MOVE_NUMBER + "|" + _SUFFIX, "")
    clean = F.regexp_replace(F.regexp_replace(clean, _LONG_CASTLE, "O-O-O"), _SHORT_CASTLE, "O-O")
    for _ in range(VARIATION_PASSES):
        clean = F.regexp_replace(clean, _INNER_VARIATION, " ")
    return F.regexp_extract_all(clean, F.lit(_TOKEN), 0)


def drop_variations(tokens: Column) -> Column:
    """Tokens outside every parenthesised variation, at any nesting depth.

    Variations are normally gone already (see movetext_tokens); the rows that
    still hold a parenthesis, from deeper nesting or unbalanced text, get an
    exact depth-counting fold. A ')' with no open variation is dropped.
    """
    init = F.struct(F.lit(0).alias("d"), F.array().cast("array<string>").alias("out"))

    def step(acc, t):
        return (
            F.when(t == "(", F.struct((acc["d"] + 1).alias("d"), acc["out"].alias("out")))
            .when(t == ")", F.struct(F.greatest(acc["d"] - 1, F.lit(0)).alias("d"), acc["out"].alias("out")))
            .when(acc["d"] == 0, F.struct(acc["d"].alias("d"), F.array_append(acc["out"], t).alias("out")))
            .otherwise(acc)
        )

    folded = F.aggregate(tokens, init, step, lambda acc: acc["out"])
    has_paren = F.array_contains(tokens, "(") | F.array_contains(tokens, ")")
    return F.when(has_paren, folded).otherwise(tokens)


def closing_result(mainline_tokens: Column) -> Column:
    """The termination marker that ends the movetext, or NULL."""
    last = F.try_element_at(mainline_tokens, F.lit(-1))
    return F.when(last.isin(*RESULTS), last)


def san_moves(mainline_tokens: Column) -> Column:
    """Mainline SAN moves: the tokens without the termination marker."""
    return F.filter(mainline_tokens, lambda t: ~t.isin(*RESULTS))


def mainline(movetext) -> Column:
    """array<string> of the moves actually played, in order."""
    return san_moves(drop_variations(movetext_tokens(movetext)))


def move_summary(moves: Column) -> tuple[Column, Column]:
    """(moves joined by single spaces, number of plies). No moves gives '' and 0."""
    return F.array_join(moves, " "), F.size(moves).cast("int")


def record_parts(record) -> list[Column]:
    """First stage of parsing: the header's tag pairs and the movetext's top-level tokens.

    Kept as separate columns so the tokens are computed once and reused by
    both the moves and the closing result.
    """
    header, movetext = split_header(record)
    return [
        header_tags(header).alias("_tags"),
        drop_variations(movetext_tokens(movetext)).alias("_top"),
    ]


def fields_from_parts(tags: str = "_tags", top: str = "_top") -> list[Column]:
    """Second stage: the parser's thirteen fields from the columns of record_parts.

    Absent tags take the defaults of HEADER_TAGS; a Result that is absent or
    '*' takes the movetext's closing result.
    """
    t = F.col(tags)
    mainline_tokens = F.col(top)
    moves = san_moves(mainline_tokens)
    joined, plies = move_summary(moves)
    cols = []
    for out, tag, default in HEADER_TAGS:
        v = tag_value(t, tag)
        if tag == "Result":
            v = F.when(v.isNull() | (v == "*"), F.coalesce(closing_result(mainline_tokens), F.lit(default))).otherwise(v)
        else:
            v = F.coalesce(v, F.lit(default))
        cols.append(v.alias(out))
    cols.append(joined.alias("moves"))
    cols.append(plies.alias("num_moves"))
    return cols
