"""A slow, character-by-character PGN reader used only to check the Spark parser.

It walks the text once with an explicit state machine (header, movetext,
brace comment, line comment, variation depth) instead of regular
expressions, so it shares no logic with the parser under test.
"""

from __future__ import annotations

import io

import zstandard

MAGIC = bytes.fromhex("28B52FFD")
TAGS = [("event", "Event", "?"), ("white", "White", "?"), ("black", "Black", "?"),
        ("result", "Result", "*"), ("eco", "ECO", "?"), ("opening", "Opening", "?"),
        ("time_control", "TimeControl", "?"), ("date", "Date", "????.??.??"),
        ("white_elo", "WhiteElo", "?"), ("black_elo", "BlackElo", "?"),
        ("termination", "Termination", "?")]
RESULTS = {"1-0", "0-1", "1/2-1/2", "*"}


def decode(content: bytes) -> str:
    if content[:4] == MAGIC:
        out = io.BytesIO()
        reader = zstandard.ZstdDecompressor().stream_reader(io.BytesIO(content), read_across_frames=True)
        try:
            while True:
                chunk = reader.read(1)
                if not chunk:
                    break
                out.write(chunk)
        except zstandard.ZstdError:
            pass
        content = out.getvalue()
    text = content.decode("utf-8", errors="replace")
    if text.startswith("\ufeff"):
        text = text[1:]
    return text.replace("\r\n", "\n")


def _tag_line(line: str):
    s = line.strip()
    if not (s.startswith("[") and s.endswith("]")):
        return None
    body = s[1:-1].strip()
    name_end = 0
    while name_end < len(body) and not body[name_end].isspace():
        name_end += 1
    name, rest = body[:name_end], body[name_end:].strip()
    if not name or not rest.startswith('"') or not rest.endswith('"') or len(rest) < 2:
        return None
    raw = rest[1:-1]
    value, i = [], 0
    while i < len(raw):
        if raw[i] == "\\" and i + 1 < len(raw) and raw[i + 1] in '"\\':
            value.append(raw[i + 1])
            i += 2
        else:
            value.append(raw[i])
            i += 1
    return name, "".join(value)


def _in_comment_after(line: str, inside: bool) -> bool:
    """Whether a brace comment is open at the end of a line of movetext."""
    for i, c in enumerate(line):
        if inside:
            inside = c != "}"
        elif c == ";" or (c == "%" and i == 0):
            return False
        else:
            inside = c == "{"
    return inside


def split_games(text: str) -> list[str]:
    """A game ends where its movetext is followed by a tag line outside every comment."""
    games, cur, played, inside = [], [], True, False
    for line in text.split("\n"):
        if not inside and _tag_line(line) is not None:
            if played and any(x.strip() for x in cur):
                games.append("\n".join(cur))
                cur = []
            played = False
        else:
            inside, played = _in_comment_after(line, inside), True
        cur.append(line)
    if any(x.strip() for x in cur):
        games.append("\n".join(cur))
    return games


def parse_game(record: str) -> dict:
    lines = record.split("\n")
    i = 0
    tags = {}
    while i < len(lines) and (lines[i].strip() == "" or lines[i].lstrip().startswith("[")):
        t = _tag_line(lines[i])
        if t:
            tags[t[0]] = t[1]
        i += 1
    movetext = "\n".join(lines[i:])
    tokens, depth, j, n = [], 0, 0, len(movetext)
    at_line_start = True
    while j < n:
        c = movetext[j]
        if c == "{":
            k = movetext.find("}", j + 1)
            j = n if k < 0 else k + 1
            at_line_start = False
            continue
        if c == ";" or (c == "%" and at_line_start):
            k = movetext.find("\n", j)
            j = n if k < 0 else k
            continue
        if c == "\n":
            at_line_start = True
            j += 1
            continue
        at_line_start = False
        if c.isspace():
            j += 1
            continue
        if c == "(":
            depth += 1
            j += 1
            continue
        if c == ")":
            depth = max(depth - 1, 0)
            j += 1
            continue
        k = j
        while k < n and not movetext[k].isspace() and movetext[k] not in "(){;":
            k += 1
        tok = movetext[j:k]
        j = k
        if depth == 0:
            tokens.append(tok)
    moves, closing = [], None
    for tok in tokens:
        if tok.startswith("$") and tok[1:].isdigit():
            continue
        t = tok
        while t and t[0].isdigit():
            t = t[1:]
        if t.startswith(".") and tok[0].isdigit():
            t = t.lstrip(".")
        else:
            t = tok
        while t and t[-1] in "!?":
            t = t[:-1]
        if t in RESULTS:
            closing = t
            continue
        if tok in RESULTS:
            closing = tok
            continue
        if not t:
            continue
        if "$" in t:
            t = t.split("$")[0]
            if not t:
                continue
        if t.startswith("0-0-0"):
            t = "O-O-O" + t[5:]
        elif t.startswith("0-0"):
            t = "O-O" + t[3:]
        moves.append(t)
    row = {}
    for out, tag, default in TAGS:
        v = tags.get(tag)
        if tag == "Result" and (v is None or v == "*"):
            v = closing if closing else default
        row[out] = default if v is None else v
    row["moves"] = " ".join(moves)
    row["num_moves"] = len(moves)
    return row


def scan(files) -> list[dict]:
    """files: iterable of (file_name, content bytes)."""
    rows = []
    for name, content in files:
        for no, rec in enumerate(split_games(decode(content or b"")), start=1):
            row = {"file_name": name, "game_no": no}
            row.update(parse_game(rec))
            rows.append(row)
    return rows
