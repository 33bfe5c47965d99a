"""Files read block by block give the same games as files read whole; all texts are made up for these tests."""

import io
import random
import tracemalloc

import zstandard

from pawnstorm.sources import game_stream

MOVES = ["1. e4 e5 *", "1. d4 { a\n[%clk 1] } d5 *", "1. c4 ; see {\n*", "1. f4 } *", "1. Nf3 { a { b } *", "*", "{\n\n[Event \"no\"]\n} 1. b3 *"]


def random_file(seed: int) -> bytes:
    rng = random.Random(seed)
    games = [f'[Event "{i}"]{" " * rng.choice((0, 0, 3))}\n[Site "{rng.choice(("x", "{", "é"))}"]\n'
             + rng.choice(("\n", "", "\n \n")) + rng.choice(MOVES) + "\n" * rng.randint(1, 3) for i in range(rng.randint(0, 60))]
    text = rng.choice(("", "\ufeff", "\n\n", "lead\n")) + "".join(games)
    return text.replace("\n", rng.choice(("\n", "\r\n"))).encode()


def games(data: bytes, size: int) -> list[bytes]:
    """The games without their comments, which a block may lose."""
    def bare(game: bytes) -> bytes:
        return b" ".join(game_stream.TAG_LINE_OR_COMMENT.sub(lambda m: m[1] or b" ", game).split())
    return [bare(g) for block in game_stream.game_blocks(io.BytesIO(data), size) for g in block]


def test_block_size_compression_and_frames_do_not_change_the_games(monkeypatch):
    for seed in range(150):
        data = random_file(seed)
        names = [g.split(b'"')[1] for g in games(data, 1 << 30) if g.startswith(b"[Event")]
        assert len(names) == len(set(names))
        for step in (7, 100, 1 << 16):
            monkeypatch.setattr(game_stream, "STEP_BYTES", step)
            half = len(data) // 2
            packed = zstandard.compress(data[:half]) + zstandard.compress(data[half:])
            for size in (50, 700):
                got = games(data, size)
                assert [g.split(b'"')[1] for g in got if g.startswith(b"[Event")] == names
                assert games(packed, size) == got or not data


def test_memory_does_not_grow_with_the_file():
    def peak(n: int) -> int:
        packer = zstandard.ZstdCompressor().compressobj()
        rng = random.Random(1)
        game = b'[Event "%d"]\n[White "%d"]\n\n1. e4 { [%%clk 0:01:00] } e5 *\n\n'
        data = b"".join(packer.compress(game % (i, rng.getrandbits(200))) for i in range(n)) + packer.flush()
        tracemalloc.start()
        assert sum(map(len, game_stream.game_blocks(io.BytesIO(data)))) == n
        most = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return most
    assert peak(100_000) < 1.5 * peak(20_000)


def test_condition_tells_cut_streams_and_bad_text():
    packed = zstandard.compress("é".encode() * 100_000)
    assert [game_stream.condition(c) for c in (None, b"", b"a\xe9b", "é".encode()[:1], packed, packed[:-3])] == [
        (True, True), (True, True), (True, False), (True, False), (True, True), (False, True)]
