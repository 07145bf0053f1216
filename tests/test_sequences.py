"""Frequent song sequences equal counting all sequences of all sessions."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from playlake.operators.sequences import song_sequences
from tests.helpers import bag

PLAYS = "event_id long, sessionId long, userId string, ts long, itemInSession long, artist string, song string, more string"
RECORDS = "artist_name string, title string, song_id string"


@pytest.mark.parametrize("sessions,percent", [(40, 5), (140, 5), (60, 20)])
def test_sequences_equal_counting_them_all(spark, sessions, percent):
    rng = np.random.default_rng(sessions)
    records = [("A", s, f"id-{s}") for s in "abcdefgh"] + [("A", "a", "id-later"), ("A", "a", "id-a"), (None, "a", "id-0"), ("A", None, "id-0")]
    rows = []
    for session in range(sessions):
        for place in range(int(rng.integers(1, 7))):
            song = str(rng.choice([*"abcdefghx"], p=[0.3, 0.2, 0.1, 0.1, 0.05, 0.05, 0.05, 0.05, 0.1]))
            rows.append((len(rows), session // 2, [None, "7"][session % 2], int(rng.integers(0, 4)), place, "A", song, "x"))
    odd = [(9001, 1, "7", None, 0, "A", "a", None), (9002, 1, "7", 1, 0, None, "a", None), (9003, 9999, "8", 1, 0, "A", "unknown", None)]
    in_order = defaultdict(list)
    for _, session, user, _, _, _, song, _ in sorted(rows, key=lambda r: (r[3], r[4], r[0])):
        if song != "x":
            in_order[session, user].append(f"id-{song}")
    counts = Counter()
    for songs in in_order.values():
        counts.update({s for n in range(2, len(songs) + 1) for s in combinations(songs, n)})
    want = [(list(s), n) for s, n in counts.items() if n * 100 >= percent * len(in_order)]
    found = song_sequences(spark.createDataFrame(rows + rows[::3] + odd, PLAYS), spark.createDataFrame(records, RECORDS), percent)
    assert want and bag((tuple(r.songs), r.sessions) for r in found.collect()) == bag((tuple(s), n) for s, n in want)


def test_no_plays(spark):
    assert song_sequences(spark.createDataFrame([], PLAYS), spark.createDataFrame([("A", "a", "1")], RECORDS)).count() == 0
