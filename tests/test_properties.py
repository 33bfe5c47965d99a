"""Properties: annotations never change the mainline; report counts add up."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pawnstorm.operators import report
from pawnstorm.sources import archive
from tests.tiny import tiny_games

SQUARES = [f"{f}{r}" for f in "abcdefgh" for r in "12345678"]
MOVE = st.one_of(
    st.sampled_from(SQUARES),
    st.builds(lambda p, s: p + s, st.sampled_from(["N", "B", "R", "Q", "K"]), st.sampled_from(SQUARES)),
    st.sampled_from(["O-O", "O-O-O", "exd5", "Nxe4+", "e8=Q#"]),
)
# Text that may be put between moves without changing them: comments, NAGs
# and side variations (which may nest and hold comments).
NOISE = st.sampled_from([
    "{ a comment (with parens) ; and a semicolon }", "$1", "$14", "(1... c5 2. Nf3)",
    "(2. c3 (2. d4 d5) d5)", "{ [%clk 0:01:00] }", ";line comment { not opened\n", "(3... Qh4 { note })",
])
SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _movetext(moves, noise):
    out = []
    for i, m in enumerate(moves):
        if i % 2 == 0:
            out.append(f"{i // 2 + 1}.")
        out.append(m)
        if noise and noise[i % len(noise)] is not None:
            out.append(noise[i % len(noise)])
    return " ".join(out)


@SETTINGS
@given(moves=st.lists(MOVE, min_size=0, max_size=30),
       noise=st.lists(st.one_of(st.none(), NOISE), min_size=1, max_size=6))
def test_annotations_never_change_the_mainline(spark, moves, noise):
    plain = f'[Event "P"]\n\n{_movetext(moves, None)} *\n'
    noisy = f'[Event "P"]\n\n{_movetext(moves, noise)} *\n'
    df = spark.createDataFrame([("p.pgn", plain.encode()), ("q.pgn", noisy.encode())], "file_name string, content binary")
    got = {r.file_name: (r.moves, r.num_moves) for r in archive.scan_archives(df).collect()}
    assert got["p.pgn"] == got["q.pgn"] == (" ".join(moves), len(moves))


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["casual", "professional", None]),
                          st.one_of(st.none(), st.sampled_from(["A00", "B20", "?", "", "b20", "C50 "])),
                          st.one_of(st.none(), st.integers(min_value=-3, max_value=500))),
                min_size=1, max_size=40))
def test_histogram_and_phases_add_up_to_cohort_totals(spark, games):
    g = tiny_games(spark, [(c, e, e, n) for c, e, n in games])
    t = report.report_tables(g)
    phases = {}
    for r in t["report_phases"].collect():
        phases[r.game_type] = phases.get(r.game_type, 0) + r["count"]
    assert phases == {c: sum(1 for x in games if x[0] == c) for c in {x[0] for x in games} if c is not None}
    hist = {}
    for r in t["length_histogram"].collect():
        hist[r.game_type] = hist.get(r.game_type, 0) + r["count"]
        assert r.bin_end > r.bin_start
    expected = {}
    for c, _, n in games:
        if c is not None and n is not None:
            expected[c] = expected.get(c, 0) + 1
    assert hist == expected
    bins = {r.bin_start for r in t["length_histogram"].collect()}
    assert len(bins) <= 50
