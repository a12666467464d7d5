"""Snapshots of every turn: a plain replay of whole battles, and small made-up battles for rare events."""

import json
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from skirmish.operators import matchups as mu
from skirmish.operators import snapshots as sn
from skirmish.operators.eventlog import attribute_damage
from skirmish.plans import eventlog
from skirmish.session import materialize
from skirmish.sources.protocol import events
from skirmish.sources.tables import read_table
from skirmish.sources.usage import report_rows
from tests.test_battle_state import _frames

STATS = ["atk", "def", "spa", "spd", "spe"]
BASE = dict(zip(["hp", *STATS], ["hp", "attack", "defense", "special-attack", "special-defense", "speed"]))


def key(name):
    return re.sub(r"[^\x00-\x7f]|[ .'%*:-]", "", name.lower()).strip()


class Dex:
    def __init__(self, files):
        body = {f.file_path: json.loads(f.body) for f in files}
        self.base = body["data/pokedex.json"]
        self.patches = {gen: body.get(f"data/mods/gen{gen}_pokedex_mods.json", {}) for gen in range(4, 8)}

    def resolve(self, name):
        return name if name in self.base else next((k for k in self.base if name.startswith(k)), None)

    def field(self, gen, species, name):
        for g in range(gen, 8) if gen > 3 else ():
            if name in self.patches[g].get(species, {}):
                return self.patches[g][species][name]
        return self.base[species][name]

    def stat(self, gen, species, level, stat):
        core = (2 * self.field(gen, species, "baseStats")[BASE[stat]] + 31 + 21) * level // 100
        return (1 if species == "shedinja" else core + level + 10) if stat == "hp" else core + 5


def replay(dex, gen, own, lines):
    """States and teams at every turn of one battle, line by line."""
    other = "p2" if own == "p1" else "p1"
    active, team, preview, seen = {}, [], [], {}
    hp, status, item, ability, form = {}, {}, {}, {}, {}
    boosts, hazards = defaultdict(Counter), defaultdict(Counter)
    weather, states, teams = None, {}, {}
    full = lambda m: dex.stat(gen, dex.resolve(form[m][0]), form[m][1], "hp")
    for line in lines:
        tag, *args = line.split("|")[1:]
        if tag == "request":
            request = json.loads("|".join(args))
            if not request.get("wait"):
                team = request["side"]["pokemon"]
                names = [m["ident"].split(": ", 1)[1] for m in team]
                for name, m in reversed(list(zip(names, team))):
                    item[own, name], ability[own, name] = m["item"] or None, m["baseAbility"]
        if tag == "poke" and args[0] == other:
            level = re.search(r", L(\d+)", args[1])
            preview.append((key(args[1].split(",")[0]), int(level[1]) if level else 100))
        if tag == "-weather":
            weather = None if args[0] == "none" else key(args[0])
        if tag == "-sidestart":
            hazards[args[0][:2]][key(args[1].removeprefix("move: "))] += 1
        if args and re.match(r"p[12]a: ", args[0]):
            member = side, name = args[0][:2], args[0].split(": ", 1)[1]
            if tag == "switch":
                level = re.search(r", L(\d+)", args[1])
                active[side], boosts[side] = name, Counter()
                form[member] = key(args[1].split(",")[0]), int(level[1]) if level else 100
                if side == other:
                    seen.setdefault(name, form[member][0])
            if tag in ("switch", "-damage", "-heal"):
                now = args[2] if tag == "switch" else args[1]
                now, top = (0, hp.get(member, (0, None))[1]) if "fnt" in now else map(int, now.split(" ")[0].split("/"))
                hp[member] = now, top
            if tag in ("-boost", "-unboost"):
                amount = int(args[2]) * (1 if tag == "-boost" else -1)
                boosts[side][args[1]] = max(-6, min(6, boosts[side][args[1]] + amount))
            if tag == "-status":
                status[member] = args[1]
            if tag == "-enditem":
                item[member] = None
            if tag == "-heal" and "[from] item: " in line:
                if item.get(member, "unknown_item") is not None:
                    item[member] = key(args[2].removeprefix("[from] item: "))
        if tag == "-weather" and "[from] ability: " in line and "[of] " in line:
            of = re.search(r"\[of\] (p[12])a: ([^|]*)", line)
            ability[of[1], of[2]] = key(args[1].removeprefix("[from] ability: "))
        if tag == "turn" and args[0].isdigit() and int(args[0]) not in teams:
            turn = int(args[0])
            teams[turn] = []
            for side, name in active.items():
                m, species = (side, name), dex.resolve(form[side, name][0])
                stats = [dex.stat(gen, species, form[m][1], s) for s in STATS]
                top, now = full(m), hp[m][0] / (hp[m][1] or 1) * full(m)
                if side == own:
                    stats, (now, top) = [team[names.index(name)]["stats"][s] for s in STATS], hp[m]
                states[turn, side] = (name, species, form[m][1], dex.field(gen, species, "types"), round(now, 6), top, stats,
                                      [boosts[side][s] for s in sn.BOOSTS], status.get(m), item.get(m, "unknown_item"), ability.get(m),
                                      sorted(hazards[side].items()), weather)
            free = dict(enumerate(preview, 1))
            slots = {}
            for name, species in seen.items():
                slots[name] = next((i for i, p in free.items() if p[0] == species), None)
                free.pop(slots[name], None)
            later = len(preview)
            for name, slot in slots.items():
                later += slot is None
                teams[turn].append((other, slot or later, states[turn, other][1] if active[other] == name else dex.resolve(form[other, name][0]),
                                    active[other] == name))
            teams[turn] += [(other, i, dex.resolve(p[0]), False) for i, p in free.items()]
            teams[turn] += [(own, i, states[turn, own][1] if names.index(n) == i - 1 and active[own] == n else dex.resolve(key(m["details"].split(",")[0])),
                             names.index(n) == i - 1 and active[own] == n) for i, (n, m) in enumerate(zip(names, team), 1)]
    return states, teams


@pytest.fixture(scope="module")
def replayed(spark, sf0001):
    dex = Dex(read_table(spark, sf0001, "dex_files").collect())
    frames = {}
    for f in read_table(spark, sf0001, "frames").orderBy("frame_id").collect():
        frames.setdefault(f.battle_id, {}).setdefault(f.frame_no, f)
    states, teams = {}, {}
    for battle, parts in frames.items():
        first = next(iter(parts.values()))
        lines = [line for n in sorted(parts) for line in parts[n].text.split("\n") if line.count("|")]
        s, t = replay(dex, min(8, int(first.format[3])), first.observer_side, lines)
        states |= {(battle, *k): v for k, v in s.items()}
        teams |= {(battle, k): sorted(v) for k, v in t.items()}
    return states, teams


def test_turn_states_match_a_plain_replay(spark, sf0001, replayed):
    found = {(r.battle_id, r.turn, r.side): (
        r.nickname, r.species, r.level, r.types, round(r.hp, 6), r.max_hp, [r[s] for s in STATS], list(r.boosts), r.status, r.item,
        r.ability, [tuple(c) for c in r.conditions], r.weather) for r in eventlog.turn_states(spark, sf0001).collect()}
    assert len(found) > 100 and found == replayed[0]


def test_teams_match_a_plain_replay_and_agree_with_the_states(spark, sf0001, replayed):
    teams = eventlog.team_snapshots(spark, sf0001)
    found = defaultdict(list)
    for r in teams.collect():
        found[r.battle_id, r.turn].append((r.side, r.slot, r.species, r.active))
    assert {k: sorted(v) for k, v in found.items()} == replayed[1]
    values = ["battle_id", "turn", "side", "species", "hp", "max_hp", "status", "item", "ability"]
    assert teams.where("active").select(values).exceptAll(eventlog.turn_states(spark, sf0001).select(values)).count() == 0


REQUEST = '|request|' + json.dumps({"rqid": 1, "side": {"name": "bot", "id": "p2", "pokemon": [
    {"ident": "p2: Own", "details": "Leaf, L50", "condition": "100/100", "active": True, "stats": dict(zip(STATS, [50, 60, 70, 80, 90])),
     "moves": ["quake"], "baseAbility": "prankster", "item": "choicescarf"},
    {"ident": "p2: Own", "details": "Leaf, L50", "condition": "0 fnt", "active": False, "stats": dict(zip(STATS, [1, 1, 1, 1, 1])),
     "moves": [], "baseAbility": "other", "item": ""}]}})


def made_up_species(spark):
    rows = [(gen, name, i, types, 100, 100, 100, 100, 100, 100) for gen in range(3, 9)
            for i, (name, types) in enumerate([("leaf", ["grass"]), ("leafmega", ["grass", "steel"]), ("copycat", ["normal"])])]
    return spark.createDataFrame(rows, "gen int, id string, ord int, types array<string>, hp int, attack int, defense int, spa int, spd int, spe int")


def made_up_events(spark, *lines, turns=1):
    # A made-up battle: the opponent p1 sends out a copycat, the observer p2 its leaf.
    frames = [REQUEST, "\n".join(["|switch|p1a: Cat|Copycat, L50|100/100", "|switch|p2a: Own|Leaf, L50|100/100", *lines, f"|turn|{turns}"])]
    return materialize(events(_frames(spark, "made-up", frames)))


def made_up_states(spark, *lines, turns=1):
    ev = made_up_events(spark, *lines, turns=turns)
    return ev, materialize(sn.turn_states(ev, made_up_species(spark)))


def test_transform_typechange_and_form_last_until_the_switch(spark):
    _, states = made_up_states(spark, "|-transform|p1a: Cat|p2a: Own", "|-start|p2a: Own|typechange|Water/Fairy", "|-start|p2a: Own|move: Leech Seed",
                               "|-start|p2a: Own|Substitute", "|-end|p2a: Own|Substitute", "|turn|1",
                               "|switch|p1a: Cat|Copycat, L50|40/100", "|detailschange|p2a: Own|Leaf-Mega, L50", "|-status|p2a: Own|brn", "|-curestatus|p2a: Own|brn",
                               "|-fieldstart|move: Trick Room", "|-fieldstart|move: Electric Terrain", "|-fieldstart|move: Gravity", "|turn|2", "|-fieldend|move: Trick Room",
                               "|-fieldend|move: Electric Terrain", "|-sidestart|p1: foe|Spikes", "|-sidestart|p1: foe|Spikes", "|-sidestart|p1: foe|Reflect",
                               "|-sideend|p1: foe|Reflect", turns=3)
    rows = {(r.turn, r.side): r for r in states.collect()}
    assert (rows[1, "p1"].species, rows[1, "p1"].types) == ("leaf", ["grass"])
    assert (rows[1, "p2"].types, rows[1, "p2"].volatiles) == (["water", "fairy"], ["leechseed", "typechange"])
    assert (rows[2, "p1"].species, rows[2, "p1"].hp / rows[2, "p1"].max_hp) == ("copycat", 0.4)
    assert (rows[2, "p2"].species, rows[2, "p2"].status, rows[2, "p2"].trick_room, rows[2, "p2"].terrain) == ("leafmega", None, True, "electricterrain")
    assert (rows[3, "p2"].trick_room, rows[3, "p2"].terrain) == (False, None)
    assert [tuple(c) for c in rows[3, "p1"].conditions] == [("spikes", 2)]
    assert (rows[3, "p2"].spe, rows[3, "p2"].item, rows[3, "p2"].ability) == (90, "choicescarf", None)


SPEED_CASES = [
    ("|", (135, 131), True),
    ("|-fieldstart|move: Trick Room", (135, 131), False),
    ("|-sidestart|p1: foe|move: Tailwind", (135, 262), False),
    ("|-status|p2a: Own|par", (67, 131), False),
    ("|-boost|p1a: Cat|spe|1", (135, 196), False),
    ("|-enditem|p2a: Own|Choice Scarf", (90, 131), False),
]


def test_effective_speeds(spark):
    # One turn for each case, after which fresh members come in and the field is cleared.
    undo = ["|-fieldend|move: Trick Room", "|-sideend|p1: foe|move: Tailwind", "|-curestatus|p2a: Own|par", "|switch|p1a: Cat|Copycat, L50|100/100",
            "|-item|p2a: Own|Choice Scarf"]
    lines = [line for i, case in enumerate(SPEED_CASES, 1) for line in (case[0], f"|turn|{i}", *undo)]
    _, states = made_up_states(spark, *lines, turns=99)
    states = states.withColumn("spe", F.when(F.col("side") == "p1", 131).otherwise(F.col("spe")))
    rows = {(r.turn, r.side): r for r in sn.effective_speeds(states).collect()}
    for i, (_, speeds, own_first) in enumerate(SPEED_CASES, 1):
        assert (rows[i, "p2"].speed, rows[i, "p1"].speed) == speeds
        assert (rows[i, "p2"].moves_first, rows[i, "p1"].moves_first) == (own_first, not own_first)


def test_each_nickname_takes_one_previewed_member(spark):
    frames = ["\n".join(f"|poke|p1|{s}, L50|" for s in ("Leaf", "Cat-*", "Leaf", "Dog")),
              "|switch|p1a: A|Cat-Red|100/100\n|switch|p1a: B|Leaf|100/100\n|switch|p1a: C|Bird|100/100\n|switch|p1a: D|Leaf|100/100\n|switch|p1a: E|Leaf|9/100"]
    rows = sn.opponent_teams(events(_frames(spark, "made-up", frames))).orderBy("slot").collect()
    assert [(r.slot, r.nickname) for r in rows] == [(1, "B"), (2, "A"), (3, "D"), (4, "C"), (5, "E")]


def test_damage_factors_and_rolls(spark):
    _, states = made_up_states(spark, "|-sidestart|p1: foe|Reflect", "|-status|p2a: Own|brn", "|-fieldstart|move: Grassy Terrain")
    moves = spark.createDataFrame([(8, "quake", "ground", "physical", 100, 0), (8, "vine", "grass", "special", 50, 0), (8, "rest", "grass", "status", 0, 0)],
                                  "gen int, id string, type string, category string, base_power int, priority int")
    chart = spark.createDataFrame([("ground", "normal", 2.0), ("grass", "normal", 1.0)], "attack string, defend string, mult double")
    known = spark.createDataFrame([("made-up", 1, "p2", m, i) for i, m in enumerate(["quake", "vine", "rest", "unheard"])],
                                  "battle_id string, turn int, side string, move string, ord int")
    factors = mu.damage_modifiers(states, known, moves, chart)
    assert {r.move: r.factor for r in factors.collect()} == {"quake": 2 * 0.5 * 0.5, "vine": 1.5 * 1.3, "rest": None}
    rolls = {r.move: r.rolls for r in mu.damage_matchups(factors).collect()}
    # Level 50, stats 50 and 70 against 131: floor(floor(22 * power * attack / 131) / 50) + 2.
    defense = states.where("side = 'p1'").first()["def"]
    assert rolls["quake"] == [int(((22 * 100 * 50 // defense) // 50 + 2) * 0.5 * r) for r in (0.85, 0.925, 1)]
    assert rolls["rest"] is None


def test_only_chosen_actions_count(spark):
    ev = made_up_events(spark, "|turn|1", "|move|p1a: Cat|Quake|p2a: Own", "|faint|p2a: Own", "|switch|p2a: Two|Leaf|100/100", "|turn|2",
                           "|switch|p2a: Own|Leaf|100/100", "|move|p1a: Cat|Quake|p2a: Own|[from]Dancer", "|upkeep", "|switch|p1a: Dog|Leaf|1/100", turns=3)
    rows = mu.chosen_actions(ev).orderBy("turn", "side").collect()
    assert [(r.turn, r.side, r.kind, r.move) for r in rows] == [(1, "p1", "move", "quake"), (2, "p2", "switch", None)]


def test_whole_number_shares_are_read(spark):
    # A made-up usage report with one species.
    rule = " +-----+ "
    text = "\n".join(["", rule, rule, " | Leaf | ", rule, " | Abilities | ", " | Levitate 100% | ", rule, " | Items | ", " | Leftovers 61.5% | ", rule])
    reports = spark.createDataFrame([(1, "gen8ou", "2026-03", text)], "report_id long, tier string, month string, text string")
    assert [(r.value, r.pct) for r in report_rows(reports).orderBy("kind").collect()] == [("levitate", 100.0), ("leftovers", 61.5)]
