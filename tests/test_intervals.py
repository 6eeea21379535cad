"""Chunked ordered scans give the same answer whatever the chunk size."""

from convoy.operators import intervals as iv


def _intervals(spark):
    rows = [  # made-up intervals: nested, touching, repeated starts, spanning chunks
        ("a", 0, 10), ("a", 5, 7), ("a", 10, 20), ("a", 30, 31), ("a", 30, 45), ("a", 100, 100),
        ("a", 101, 250), ("b", 3, 4), ("b", 50, 60), ("c", 7, 7),
    ]
    return spark.createDataFrame(rows, "vehicleId string, start bigint, end bigint")


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_overlaps_independent_of_chunk(spark):
    df = _intervals(spark)
    want = _rows(iv.overlaps(df, "vehicleId", chunk_ms=10_000))
    for chunk in (1, 3, 7, 40):
        assert _rows(iv.overlaps(df, "vehicleId", chunk_ms=chunk)) == want
    got = {r[0]: r for r in want}
    assert got["a"][1:] == (7, 5, 2)
    assert got["b"][1:] == (2, 0, 1)


def test_idle_gaps_and_sessions_independent_of_chunk(spark):
    df = _intervals(spark)
    want_gaps = _rows(iv.idle_gaps(df, "vehicleId", chunk_ms=10_000))
    want_sessions = _rows(iv.sessions(df, "vehicleId", 5, chunk_ms=10_000))
    for chunk in (1, 4, 9):
        assert _rows(iv.idle_gaps(df, "vehicleId", chunk_ms=chunk)) == want_gaps
        assert _rows(iv.sessions(df, "vehicleId", 5, chunk_ms=chunk)) == want_sessions
    assert [r[1:] for r in want_sessions if r[0] == "a"] == [
        (1, 3, 22, 0, 20), (2, 2, 16, 30, 45), (3, 2, 149, 100, 250)]
