"""Battle-state jobs over stored protocol frames (``frames``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skirmish.operators import battlestate as bs
from skirmish.operators import boxscores as box
from skirmish.operators import eventlog as el
from skirmish.operators import evidence as evd
from skirmish.operators import matchups as mu
from skirmish.operators import snapshots as sn
from skirmish.operators.game import moves_as_of
from skirmish.session import shared_table
from skirmish.sources import dex
from skirmish.sources.protocol import events
from skirmish.sources.tables import read_table


def _path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return shared_table(spark, "events", [_path(data_dir, "frames")],
                        lambda: events(read_table(spark, data_dir, "frames")), by="battle_id")


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The events without the requests. Their JSON is over nine tenths of a log, and only the observer's own team is read from it."""
    return shared_table(spark, "log_lines", [_path(data_dir, "frames")],
                        lambda: _events(spark, data_dir).where("tag <> 'request'"), by="battle_id")


def _snapshot_table(spark: SparkSession, data_dir: str, name: str, build) -> DataFrame:
    """A step of the turn snapshots, stored for the jobs that share it."""
    return shared_table(spark, name, [_path(data_dir, "frames"), _path(data_dir, "dex_files")], build, by="battle_id")


def _own_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    return _snapshot_table(spark, data_dir, "own_teams", lambda: sn.own_teams(_events(spark, data_dir)))


def _member_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _snapshot_table(spark, data_dir, "member_facts",
                           lambda: sn.member_facts(_lines(spark, data_dir), _own_teams(spark, data_dir)))


def _turn_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """The active members at every turn."""
    def build() -> DataFrame:
        ev = _lines(spark, data_dir)
        stints = _snapshot_table(spark, data_dir, "stint_facts", lambda: sn.stint_facts(ev))
        return sn.turn_states(ev, _species_by_gen(spark, data_dir), stints, _member_facts(spark, data_dir))
    return _snapshot_table(spark, data_dir, "active_members", build)


def _team_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return _snapshot_table(spark, data_dir, "team_snapshots", lambda: sn.team_snapshots(
        _lines(spark, data_dir), _species_by_gen(spark, data_dir), _turn_states(spark, data_dir), _own_teams(spark, data_dir),
        _member_facts(spark, data_dir)))


def turn_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """The state a bot decides on at every turn: both active members and the conditions around them."""
    return _turn_states(spark, data_dir).select(*sn.TURN_STATE_COLUMNS)


def team_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both whole teams at every turn, reserves included."""
    return _team_snapshots(spark, data_dir).select(*sn.TEAM_COLUMNS)


def effective_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Effective speed of both active members at every turn, and which acts first at equal priority."""
    return sn.effective_speeds(_turn_states(spark, data_dir))


def ingest_protocol_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Protocol frames split into ordered, tagged events."""
    return _events(spark, data_dir).select("battle_id", "frame_no", "line_no", "seq", "tag", "side", "args")


def decode_event_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed species, level, HP and status of switch and HP-change events."""
    return el.decode_fields(_lines(spark, data_dir)).select(
        "battle_id", "frame_no", "line_no", "tag", "species", "level", "hp", "max_hp", "status")


def ingest_request_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """The observer's own team from every request snapshot, one row per member."""
    return el.request_snapshots(_events(spark, data_dir)).drop("nickname", "stats", "seq", "side")


def normalize_move_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join keys of the move names seen in the logs."""
    return el.move_keys(read_table(spark, data_dir, "frames"))


def assign_turns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current turn number on every event."""
    return el.assign_turns(_events(spark, data_dir))


def battle_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """One header per battle: observer, opponent, generation, mode, preview roster and result."""
    return el.battle_headers(_events(spark, data_dir)).select(*el.HEADER_COLUMNS)


def player_tally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Win and loss record of each observing bot account."""
    return el.player_tally(el.battle_headers(_events(spark, data_dir)))


def move_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revealed moves per member with first use, uses and remaining PP."""
    moves = F.broadcast(dex.moves(read_table(spark, data_dir, "dex_files")))
    return el.move_history(_lines(spark, data_dir), moves)


def boost_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stat stages of the active members after every boost change or reset."""
    return el.boost_timeline(_lines(spark, data_dir))


def _damage(spark: SparkSession, data_dir: str) -> DataFrame:
    return shared_table(spark, "damage", [_path(data_dir, "frames")], lambda: el.attribute_damage(_lines(spark, data_dir)), by="battle_id")


def attribute_damage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each move linked to the damage it did and whether it was a critical hit."""
    return _damage(spark, data_dir).drop("hp_left")


def battle_box_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each member of either side did in every battle, from turns on the field to knockouts."""
    ev = _lines(spark, data_dir)
    return box.box_scores(ev, _damage(spark, data_dir), _turn_states(spark, data_dir), _species(spark, data_dir))


def incomplete_battles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Battles whose stored frames have gaps or no winner."""
    return box.incomplete_battles(read_table(spark, data_dir, "frames"), _lines(spark, data_dir))


def _species(spark: SparkSession, data_dir: str) -> DataFrame:
    return F.broadcast(dex.species(read_table(spark, data_dir, "dex_files")))


def _species_by_gen(spark: SparkSession, data_dir: str) -> DataFrame:
    return F.broadcast(dex.species_by_generation(read_table(spark, data_dir, "dex_files")))


def track_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stints of every member: who was active on each side from which event to which."""
    return bs.track_roster(_lines(spark, data_dir))


def hp_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """HP and max HP of each member after every HP-bearing event."""
    return bs.hp_timeline(_lines(spark, data_dir), _species(spark, data_dir))


def revealed_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest revealed item and ability of every member."""
    return bs.revealed_attributes(_lines(spark, data_dir))


def status_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Major and volatile status changes of every member."""
    return bs.status_timeline(_lines(spark, data_dir))


def condition_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather, terrain, trick room and side conditions with their counters."""
    return bs.condition_timeline(_lines(spark, data_dir))


def form_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form changes, transforms, type changes and mega evolution per member."""
    return bs.form_timeline(_lines(spark, data_dir), _species(spark, data_dir))


def _moves_by_gen(spark: SparkSession, data_dir: str) -> DataFrame:
    """The move table of every generation, with the flags of the newest."""
    files = read_table(spark, data_dir, "dex_files")
    moves = dex.moves(files)
    return F.broadcast(moves_as_of(moves, dex.move_patches(files)).join(moves.select("id", "flags"), "id"))


def _known_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    return mu.known_moves(_turn_states(spark, data_dir), move_history(spark, data_dir))


def _damage_modifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    chart = dex.type_chart(read_table(spark, data_dir, "dex_files"))
    return mu.damage_modifiers(_turn_states(spark, data_dir), _known_moves(spark, data_dir), _moves_by_gen(spark, data_dir), chart)


def damage_modifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Factor on each known move's damage between the active members at every turn."""
    return _damage_modifiers(spark, data_dir).select("battle_id", "turn", "side", "move", "factor")


def damage_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Damage rolls of every known move of each active member against the member it faces, per turn."""
    return mu.damage_matchups(_damage_modifiers(spark, data_dir))


def strongest_move(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each attacker and defender per turn, the move with the highest average damage."""
    return mu.strongest_move(damage_matchups(spark, data_dir))


def speed_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which side should act first each turn, against which side did."""
    return mu.speed_order(_lines(spark, data_dir), _turn_states(spark, data_dir), _moves_by_gen(spark, data_dir))


def position_advantage(spark: SparkSession, data_dir: str) -> DataFrame:
    """The observer's position score minus the opponent's at every turn."""
    random = el.battle_headers(_lines(spark, data_dir)).select("battle_id", "random")
    return mu.position_advantage(_team_snapshots(spark, data_dir), _turn_states(spark, data_dir), _known_moves(spark, data_dir),
                                 _moves_by_gen(spark, data_dir), random)


def _dims(spark: SparkSession, data_dir: str):
    files = read_table(spark, data_dir, "dex_files")
    return tuple(F.broadcast(table(files)) for table in (dex.species, dex.moves, dex.type_chart, dex.natures))


def _evidence_inputs(data_dir: str) -> list[str]:
    return [_path(data_dir, "frames"), _path(data_dir, "dex_files")]


def item_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items ruled out for each opponent member by its move choices."""
    def build() -> DataFrame:
        species, moves, _, _ = _dims(spark, data_dir)
        return evd.item_exclusions(_lines(spark, data_dir), moves, species)
    return shared_table(spark, "item_exclusions", _evidence_inputs(data_dir), build, by="battle_id")


def _extreme_states(spark: SparkSession, data_dir: str) -> DataFrame:
    def build() -> DataFrame:
        formats = _lines(spark, data_dir).groupBy("battle_id").agg(F.min("format").alias("format"))
        return evd.extreme_states(_turn_states(spark, data_dir).join(formats, "battle_id"), _species_by_gen(spark, data_dir))
    return _snapshot_table(spark, data_dir, "extreme_states", build)


def _extreme_rolls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Damage rolls of the moves that hit, for the opponent's most extreme spread."""
    def build() -> DataFrame:
        _, _, chart, _ = _dims(spark, data_dir)
        hits = evd.moves_that_hit(_lines(spark, data_dir), _damage(spark, data_dir))
        return mu.damage_matchups(mu.damage_modifiers(_extreme_states(spark, data_dir), hits, _moves_by_gen(spark, data_dir), chart))
    return _snapshot_table(spark, data_dir, "extreme_rolls", build)


def infer_speed_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choice scarves inferred from opponents outspeeding their best possible speed."""
    def build() -> DataFrame:
        _, moves, _, _ = _dims(spark, data_dir)
        return evd.infer_speed_item(_lines(spark, data_dir), _extreme_states(spark, data_dir), moves)
    return shared_table(spark, "speed_items", _evidence_inputs(data_dir), build, by="battle_id")


def infer_power_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choice band or specs inferred or ruled out from damage against computed bounds."""
    def build() -> DataFrame:
        _, moves, _, _ = _dims(spark, data_dir)
        return evd.infer_power_item(_lines(spark, data_dir), _damage(spark, data_dir), _extreme_rolls(spark, data_dir), moves,
                                    item_exclusions(spark, data_dir))
    return shared_table(spark, "power_items", _evidence_inputs(data_dir), build, by="battle_id")


def infer_hazard_boots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heavy-duty boots inferred or ruled out at switch-ins onto entry hazards."""
    def build() -> DataFrame:
        species, _, _, _ = _dims(spark, data_dir)
        return evd.infer_hazard_boots(_lines(spark, data_dir), species)
    return shared_table(spark, "hazard_boots", _evidence_inputs(data_dir), build, by="battle_id")


def item_beliefs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item beliefs of opponent members (shared by the belief, mega and candidate jobs)."""
    def build() -> DataFrame:
        evidence = [infer_speed_item(spark, data_dir), infer_power_item(spark, data_dir),
                    infer_hazard_boots(spark, data_dir)]
        return evd.resolved_beliefs(_lines(spark, data_dir), item_exclusions(spark, data_dir), evidence)
    return shared_table(spark, "item_beliefs", _evidence_inputs(data_dir), build, by="battle_id")


def resolved_item_beliefs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final item belief per opponent member from revealed items and all evidence in event order."""
    return item_beliefs(spark, data_dir)


# Expected results as DuckDB SQL.
_KEY = "trim(regexp_replace(regexp_replace(lower({x}), '[ .''%*:-]', '', 'g'), '[^\\x00-\\x7F]', '', 'g'))"

INGEST_PROTOCOL_LOG_SQL = """
WITH f AS (SELECT battle_id, frame_no, arg_min(text, frame_id) AS text FROM frames GROUP BY battle_id, frame_no),
l AS (SELECT battle_id, frame_no, unnest(string_split(text, chr(10))) AS line,
             generate_subscripts(string_split(text, chr(10)), 1) - 1 AS line_no FROM f),
p AS (SELECT battle_id, frame_no, CAST(line_no AS INTEGER) AS line_no, string_split(line, '|') AS fs FROM l)
SELECT battle_id, frame_no, line_no,
       CAST(row_number() OVER (PARTITION BY battle_id ORDER BY frame_no, line_no) AS BIGINT) AS seq,
       fs[2] AS tag,
       CASE WHEN starts_with(fs[3], 'p1') THEN 'p1' WHEN starts_with(fs[3], 'p2') THEN 'p2' END AS side,
       fs[3:] AS args
FROM p WHERE len(fs) >= 2
"""

ASSIGN_TURNS_SQL = f"""
WITH e AS ({INGEST_PROTOCOL_LOG_SQL}),
t AS (SELECT *, CASE WHEN tag = 'turn' THEN TRY_CAST(args[1] AS INTEGER) END AS tv FROM e)
SELECT battle_id, seq, tag,
       CAST(coalesce(last_value(tv IGNORE NULLS) OVER (PARTITION BY battle_id ORDER BY seq
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS INTEGER) AS turn
FROM t
"""

BATTLE_HEADERS_SQL = f"""
WITH e AS ({INGEST_PROTOCOL_LOG_SQL}),
b AS (SELECT battle_id, any_value(observer) AS observer, any_value(observer_side) AS observer_side,
             any_value(format) AS format,
             CASE WHEN any_value(observer_side) = 'p1' THEN 'p2' ELSE 'p1' END AS opponent_side
      FROM frames GROUP BY battle_id),
x AS (SELECT b.battle_id,
             arg_min(e.args[2], e.seq) FILTER (WHERE e.tag = 'player' AND e.args[1] = b.opponent_side) AS opponent,
             list(split_part(e.args[2], ',', 1) ORDER BY e.seq)
               FILTER (WHERE e.tag = 'poke' AND e.args[1] = b.opponent_side) AS preview,
             arg_min(e.args[1], e.seq) FILTER (WHERE e.tag = 'win') AS winner,
             coalesce(bool_or(e.tag = 'tie'), false) AS tie
      FROM b JOIN e USING (battle_id) GROUP BY b.battle_id)
SELECT battle_id, observer, observer_side, opponent, opponent_side, left(format, 4) AS gen,
       contains(format, 'random') AS random, coalesce(preview, []) AS preview, winner, tie,
       winner IS NOT NULL AS finished
FROM b JOIN x USING (battle_id)
"""

PLAYER_TALLY_SQL = f"""
WITH h AS ({BATTLE_HEADERS_SQL})
SELECT observer, CAST(count(*) AS BIGINT) AS battles,
       CAST(count(*) FILTER (WHERE winner = observer) AS BIGINT) AS wins,
       CAST(count(*) - count(*) FILTER (WHERE winner = observer) AS BIGINT) AS losses
FROM h WHERE finished OR tie GROUP BY observer
"""

INCOMPLETE_BATTLES_SQL = f"""
WITH e AS ({INGEST_PROTOCOL_LOG_SQL}),
r AS (SELECT battle_id, CASE WHEN bool_or(tag = 'win') THEN 'win' WHEN bool_or(tag = 'tie') THEN 'tie' ELSE 'open' END AS result
      FROM e GROUP BY battle_id),
f AS (SELECT battle_id, max(frame_no) AS last_frame, list(DISTINCT frame_no) AS found, max(received_at) AS last_received
      FROM frames GROUP BY battle_id)
SELECT battle_id, last_frame, list_filter(range(last_frame + 1), lambda n: NOT list_contains(found, n)) AS missing,
       coalesce(result, 'open') AS result, last_received
FROM f LEFT JOIN r USING (battle_id)
WHERE coalesce(result, 'open') <> 'win' OR len(found) <= last_frame
"""

DECODE_EVENT_FIELDS_SQL = f"""
WITH e AS ({INGEST_PROTOCOL_LOG_SQL}),
d AS (SELECT battle_id, frame_no, line_no, tag, args,
             CASE WHEN tag IN ('switch', 'drag') THEN args[3] ELSE args[2] END AS cond
      FROM e WHERE tag IN ('switch', 'drag', '-damage', '-heal'))
SELECT battle_id, frame_no, line_no, tag,
       CASE WHEN tag IN ('switch', 'drag') THEN split_part(args[2], ',', 1) END AS species,
       CASE WHEN tag IN ('switch', 'drag')
            THEN coalesce(TRY_CAST(regexp_extract(args[2], ',\\s*L(\\d+)\\s*(,|$)', 1) AS INTEGER), 100) END AS level,
       CASE WHEN contains(cond, 'fnt') THEN 0 ELSE TRY_CAST(regexp_extract(cond, '^(\\d+)/\\d+', 1) AS INTEGER) END AS hp,
       CASE WHEN contains(cond, 'fnt') THEN 0 ELSE TRY_CAST(regexp_extract(cond, '^\\d+/(\\d+)', 1) AS INTEGER) END
         AS max_hp,
       CASE WHEN contains(cond, 'fnt') THEN NULL ELSE nullif(regexp_extract(cond, '^\\S+\\s+(\\S+)', 1), '') END
         AS status
FROM d
"""

NORMALIZE_MOVE_KEYS_SQL = f"""
WITH l AS (SELECT TRY_CAST(regexp_extract(format, 'gen(\\d)', 1) AS INTEGER) AS gen,
                  unnest(string_split(text, chr(10))) AS line FROM frames),
m AS (SELECT gen, string_split(line, '|') AS f FROM l),
d AS (SELECT DISTINCT gen, f[4] AS raw FROM m WHERE len(f) >= 4 AND f[2] = 'move'),
k AS (SELECT gen, raw, {_KEY.format(x="raw")} AS k FROM d)
SELECT gen, raw, CASE WHEN starts_with(k, 'hiddenpower') THEN k || CASE WHEN gen IN (3, 4, 5) THEN '70' ELSE '60' END
                      ELSE k END AS key
FROM k
"""

MOVE_HISTORY_SQL = f"""
WITH e AS ({INGEST_PROTOCOL_LOG_SQL}),
mv AS (SELECT unnest(json_keys(body)) AS id, body FROM dex_files WHERE file_path = 'data/moves.json'),
mp AS (SELECT id, CAST(json_extract(body, '$."' || id || '".pp') AS INTEGER) AS pp FROM mv),
u AS (SELECT battle_id, seq,
             CASE WHEN regexp_matches(args[1], '^p[12]') THEN left(args[1], 2) END AS side,
             CASE WHEN position(': ' IN args[1]) > 0 THEN substr(args[1], position(': ' IN args[1]) + 2) END
               AS nickname,
             {_KEY.format(x="args[2]")} AS move
      FROM e WHERE tag = 'move' AND NOT contains(coalesce(args[-1], ''), '[from]')),
g AS (SELECT battle_id, side, nickname, move, min(seq) AS first_seq, count(*) AS uses, any_value(pp) AS pp
      FROM u JOIN mp ON mp.id = u.move GROUP BY battle_id, side, nickname, move)
SELECT battle_id, side, nickname, move, first_seq,
       CAST(row_number() OVER (PARTITION BY battle_id, side, nickname ORDER BY first_seq) AS INTEGER) AS ord,
       CAST(uses AS BIGINT) AS uses, CAST(floor(pp * 1.6) - uses AS INTEGER) AS pp_left
FROM g
"""

INGEST_REQUEST_SNAPSHOTS_SQL = f"""
WITH e AS ({INGEST_PROTOCOL_LOG_SQL}),
r AS (SELECT battle_id, frame_no, array_to_string(args, '|') AS j FROM e WHERE tag = 'request'),
ok AS (SELECT * FROM r WHERE json_valid(j) AND json_type(j) = 'OBJECT'
                         AND coalesce(json_extract(j, '$.wait')::VARCHAR, 'false') <> 'true'),
p AS (SELECT battle_id, frame_no, j, unnest(range(CAST(json_array_length(j, '$.side.pokemon') AS BIGINT))) AS i
      FROM ok WHERE json_type(j, '$.side.pokemon') = 'ARRAY'),
m AS (SELECT battle_id, frame_no, j, i, json_extract(j, '$.side.pokemon[' || i || ']') AS pm FROM p),
c AS (SELECT *, json_extract_string(pm, '$.condition') AS cond FROM m)
SELECT battle_id, frame_no, CAST(json_extract(j, '$.rqid') AS BIGINT) AS rqid, CAST(i + 1 AS INTEGER) AS slot,
       split_part(json_extract_string(pm, '$.details'), ',', 1) AS species,
       CASE WHEN contains(cond, 'fnt') THEN 0 ELSE TRY_CAST(regexp_extract(cond, '^(\\d+)/\\d+', 1) AS INTEGER) END
         AS hp,
       CASE WHEN contains(cond, 'fnt') THEN 0 ELSE TRY_CAST(regexp_extract(cond, '^\\d+/(\\d+)', 1) AS INTEGER) END
         AS max_hp,
       CASE WHEN contains(cond, 'fnt') THEN NULL ELSE nullif(regexp_extract(cond, '^\\S+\\s+(\\S+)', 1), '') END
         AS status,
       CAST(json_extract(pm, '$.active') AS BOOLEAN) AS active,
       nullif(json_extract_string(pm, '$.item'), '') AS item,
       json_extract_string(pm, '$.baseAbility') AS ability,
       CAST(json_extract(pm, '$.moves') AS VARCHAR[]) AS moves,
       coalesce(CASE WHEN json_type(j, '$.forceSwitch') = 'ARRAY'
                     THEN list_contains(CAST(json_extract(j, '$.forceSwitch') AS BOOLEAN[]), true)
                     ELSE TRY_CAST(json_extract(j, '$.forceSwitch') AS BOOLEAN) END, false) AS force_switch
FROM c
"""

ATTRIBUTE_DAMAGE_SQL = f"""
WITH e AS ({INGEST_PROTOCOL_LOG_SQL}),
s AS (SELECT *, sum(CASE WHEN tag IN ('move', 'switch', 'upkeep', '') THEN 1 ELSE 0 END)
                  OVER (PARTITION BY battle_id, frame_no ORDER BY line_no ROWS UNBOUNDED PRECEDING) AS seg,
             CASE WHEN tag = 'move' THEN args[3] ELSE args[1] END AS who
      FROM e),
m AS (SELECT *, CASE WHEN regexp_matches(who, '^p[12]') THEN left(who, 2) END AS m_side,
             CASE WHEN position(': ' IN who) > 0 THEN substr(who, position(': ' IN who) + 2) END AS m_nick
      FROM s),
h AS (SELECT battle_id, seq, tag, m_side, m_nick,
             CASE WHEN tag IN ('switch', 'drag') THEN args[3] ELSE args[2] END AS cond
      FROM m WHERE tag IN ('switch', 'drag', '-damage', '-heal')),
f AS (SELECT *, CASE WHEN contains(cond, 'fnt') THEN 0.0
                     WHEN TRY_CAST(regexp_extract(cond, '^\\d+/(\\d+)', 1) AS INTEGER) > 0
                     THEN TRY_CAST(regexp_extract(cond, '^(\\d+)/\\d+', 1) AS DOUBLE)
                          / TRY_CAST(regexp_extract(cond, '^\\d+/(\\d+)', 1) AS DOUBLE)
                     WHEN TRY_CAST(regexp_extract(cond, '^(\\d+)/\\d+', 1) AS INTEGER) = 0 THEN 0.0 END AS frac
      FROM h),
d AS (SELECT battle_id, seq, frac,
             coalesce(lag(frac) OVER (PARTITION BY battle_id, m_side, m_nick ORDER BY seq), 1.0) AS prev, tag
      FROM f),
mv AS (SELECT battle_id, frame_no, seg, seq, m_side, m_nick, args[1] AS attacker, args[3] AS defender,
              args[2] AS move
       FROM m WHERE tag = 'move' AND m_nick IS NOT NULL),
ev AS (SELECT battle_id, frame_no, seg, m_side, m_nick, seq AS e_seq, tag AS e_tag FROM m
       WHERE tag IN ('-damage', '-crit')),
l AS (SELECT mv.battle_id, mv.seq, attacker, defender, move,
             min(e_seq) FILTER (WHERE e_tag = '-damage') AS hit_seq,
             list(e_seq) FILTER (WHERE e_tag = '-crit') AS crits
      FROM mv JOIN ev ON mv.battle_id = ev.battle_id AND mv.frame_no = ev.frame_no AND mv.seg = ev.seg
                     AND mv.m_side = ev.m_side AND mv.m_nick = ev.m_nick
      GROUP BY mv.battle_id, mv.seq, attacker, defender, move)
SELECT l.battle_id, l.seq, attacker, defender, move, round(d.prev - d.frac, 4) AS percent_damage,
       coalesce(list_bool_or(list_transform(crits, lambda c: c < hit_seq)), false) AS crit
FROM l JOIN d ON d.battle_id = l.battle_id AND d.seq = l.hit_seq AND d.tag = '-damage'
"""

_BOOST_TIMELINE_TEMPLATE = """
WITH e AS ({ingest}),
st AS (SELECT *, sum(CASE WHEN tag IN ('switch', 'drag') AND side = 'p1' THEN 1 ELSE 0 END)
                   OVER (PARTITION BY battle_id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS s1,
                 sum(CASE WHEN tag IN ('switch', 'drag') AND side = 'p2' THEN 1 ELSE 0 END)
                   OVER (PARTITION BY battle_id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS s2
       FROM e),
d AS (SELECT battle_id, side, CASE WHEN side = 'p1' THEN s1 ELSE s2 END AS stint, args[2] AS stat, seq,
             'delta' AS kind,
             CASE WHEN tag = '-boost' THEN TRY_CAST(args[3] AS INTEGER) ELSE -TRY_CAST(args[3] AS INTEGER) END AS amount
      FROM st WHERE tag IN ('-boost', '-unboost') AND side IS NOT NULL AND TRY_CAST(args[3] AS INTEGER) IS NOT NULL),
touched AS (SELECT battle_id, side, stint, stat, min(seq) AS first_seq FROM d GROUP BY ALL),
ca AS (SELECT battle_id, seq, 'p1' AS side, s1 AS stint, 'clear' AS kind FROM st WHERE tag = '-clearallboost'
       UNION ALL SELECT battle_id, seq, 'p2', s2, 'clear' FROM st WHERE tag = '-clearallboost'
       UNION ALL SELECT battle_id, seq, side, CASE WHEN side = 'p1' THEN s1 ELSE s2 END, 'clearneg' FROM st
                 WHERE tag = '-clearnegativeboost' AND side IS NOT NULL),
r AS (SELECT ca.battle_id, ca.side, ca.stint, t.stat, ca.seq, ca.kind, 0 AS amount
      FROM ca JOIN touched t ON t.battle_id = ca.battle_id AND t.side = ca.side AND t.stint = ca.stint
      WHERE t.first_seq < ca.seq),
ops AS (SELECT * FROM d UNION ALL SELECT * FROM r),
f AS (SELECT battle_id, side, stint, stat,
             list_reduce(list({{'seq': seq, 'kind': kind, 'amount': amount}} ORDER BY seq),
               lambda acc, o: CASE
                 WHEN o.kind = 'delta' THEN {{'stage': least(greatest(acc.stage + o.amount, -6), 6),
                   'out': list_append(acc.out, {{'seq': o.seq, 'stage': least(greatest(acc.stage + o.amount, -6), 6)}})}}
                 WHEN o.kind = 'clear' OR (o.kind = 'clearneg' AND acc.stage < 0)
                   THEN {{'stage': 0, 'out': list_append(acc.out, {{'seq': o.seq, 'stage': 0}})}}
                 ELSE acc END,
               {{'stage': 0, 'out': []::STRUCT(seq BIGINT, stage INTEGER)[]}}) AS folded
      FROM ops GROUP BY ALL)
SELECT battle_id, o.seq AS seq, side, stat, CAST(o.stage AS INTEGER) AS stage
FROM (SELECT battle_id, side, stat, unnest(folded.out) AS o FROM f)
"""

BOOST_TIMELINE_SQL = _BOOST_TIMELINE_TEMPLATE.format(ingest=INGEST_PROTOCOL_LOG_SQL)
