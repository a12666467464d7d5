import pytest


def test_text_fields_of_another_kind_are_null(spark):
    from skirmish.sources.records import parse_records
    # Made-up record: numbers and booleans where text belongs.
    odd = '{"name":"umbrok","ability":12,"item":false,"types":["dark"],"moves":["snarl"],"win":0}'
    good = '{"name":"fennick","ability":"levitate","item":"orb","types":["fire"],"moves":["ember"],"win":0}'
    value = '{"battle":[{"bid":4,"player":31,"type":"gen8ou","turns":9}],"pokemon":[%s]}' % ",".join([odd] + [good] * 5)
    row = parse_records(spark.createDataFrame([(1, value)], "feed_offset long, value string")).first()
    assert (row.valid, row.player, row.format, row.turns) == (True, None, "gen8ou", 9)
    assert [(m.ability, m.item) for m in row.members] == [(None, None)] + [("levitate", "orb")] * 5


def test_validity_rules(spark):
    from skirmish.sources.records import parse_records
    six = ",".join(['{"name":"a","types":["x"],"win":1.0}'] + ['{"name":" ","types":" ","moves":" "}'] * 5)
    rows = [
        (1, '{"battle":[{"bid":1,"turns":false}],"pokemon":[%s]}' % six),            # valid, turns false
        (2, '{"battle":[],"pokemon":[%s]}' % six),                                  # empty battle
        (3, '{"battle":[{"bid":1}],"pokemon":[%s]}' % six.replace('"a"', "5")),      # numeric name
        (4, '{"battle":[{"bid":1}],"pokemon":[%s' % six),                            # truncated
        (5, 'INFO battle finished'),                                                # log text
        (6, '{"battle":[{"bid":1}],"pokemon":[%s]}' % ",".join(six.split(",{")[:1])),  # one member
    ]
    feed = spark.createDataFrame(rows, "feed_offset long, value string")
    got = {x.feed_offset: x for x in parse_records(feed).collect()}
    assert [k for k, v in sorted(got.items()) if v.valid] == [1]
    one = got[1]
    assert one.turns is None and one.members[1].types is None and one.members[0].win == 1.0
    assert got[2].members is None and got[2].bid is None
