"""Raw JSON landings: malformed input stays visible, types are enforced, folders are walked."""

from __future__ import annotations

import os

# Made-up log lines covering the dirt the log shippers produce.
LINES = [
    ("log_data/2025/01/01/events-000.json", 1, '{"event_id": 1, "userId": 42, "page": "NextSong", "ts": 1735689600000}'),
    ("log_data/2025/01/01/events-000.json", 2, '{"event_id": 2, "userId": "7", "ts": "1735689600000"}'),
    ("log_data/2025/01/01/events-000.json", 3, '{"event_id": 3, "userId": "7", "page": "Ho'),
    ("log_data/2025/01/01/events-000.json", 4, "   "),
    ("log_data/2025/01/01/events-000.json", 5, '{"event_id": 5, "extra": {"a": 1}, "artist": "Bj\\u00f6rk"}'),
    ("log_data/2025/01/01/events-000.json", 6, "[1, 2]"),
]


def test_json_scans_with_schema_and_inference(spark, scratch):
    from playlake.sources import json_files

    root = os.path.join(scratch, "song_data", "A", "B")
    os.makedirs(root)
    # Made-up catalog lines: one good record, one cut off.
    with open(os.path.join(root, "TR1.json"), "w") as out:
        out.write('{"song_id": "SO1", "title": "X", "year": 2001, "artist_id": "AR1"}\n')
    with open(os.path.join(root, "TR2.json"), "w") as out:
        out.write('{"song_id": "SO2", "title": \n')
    top = os.path.join(scratch, "song_data")
    typed = {r.song_id: r for r in json_files.scan_song_json(spark, top).collect()}
    assert typed["SO1"].year == 2001 and typed["SO1"].corrupt_record is None
    assert typed[None].corrupt_record.startswith('{"song_id": "SO2"')
    inferred = json_files.scan_song_json(spark, os.path.join(top, "*", "*", "*.json"), schema=None)
    assert "song_id" in inferred.columns and inferred.count() == 2
    logs = os.path.join(scratch, "log_data")
    os.makedirs(logs)
    with open(os.path.join(logs, "e.json"), "w") as out:
        out.write('{"event_id": 1, "userId": 5, "page": "NextSong"}\n{"event_id": 2, "page": "Home"}\n')
    rows = sorted((r.event_id, r.userId) for r in json_files.scan_log_json(spark, logs).collect())
    assert rows == [(1, "5"), (2, None)]


# Deliberately malformed text; none of it is one complete JSON object.
MALFORMED = ['{"song_id":"A","year":1}{"song_id":"B"}', '{"song_id":"A","year":1} junk', "{'song_id':'A'}", '{"duration":NaN}', "", "  ", "[]", '{"song_id":"A"',
             '{"song_id":"A","year":1}] junk', '{"song_id":"A"}]', '{"song_id":"A"}}', '{"song_id":"A"},', '{"song_id":"A"},"B"]', '{"song_id":"A"},{"song_id":"B"}',
             '{"song_id":"A","year":tru,"title":"x"}', '{"song_id":"A",}', '[{"song_id":"A"}']
