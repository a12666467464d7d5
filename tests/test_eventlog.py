import pytest

from skirmish.plans import eventlog as e
from tests.compare import assert_same

CASES = [
    (e.ingest_protocol_log, e.INGEST_PROTOCOL_LOG_SQL),
    (e.assign_turns, e.ASSIGN_TURNS_SQL),
    (e.battle_headers, e.BATTLE_HEADERS_SQL),
    (e.player_tally, e.PLAYER_TALLY_SQL),
    (e.decode_event_fields, e.DECODE_EVENT_FIELDS_SQL),
    (e.normalize_move_keys, e.NORMALIZE_MOVE_KEYS_SQL),
    (e.move_history, e.MOVE_HISTORY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, sf001, odd_dir, job, sql):
    for data_dir in (sf001, odd_dir):
        assert_same(job(spark, data_dir), data_dir, sql)
