"""Battle records as they arrive on the record topic.

A record is one JSON object per finished battle::

    {"battle": [{"bid", "player", "type", "turns"}],
     "pokemon": [six {"name", "ability", "types", "item", "moves", "win"}]}

It describes the opponent's team, and ``win`` is 1.0 when the opponent won.
Short teams are padded with members whose fields are the string ``" "``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PADDING_NAME = " "

MEMBER_TYPE = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("ability", T.StringType()),
    T.StructField("types", T.ArrayType(T.StringType())),
    T.StructField("item", T.StringType()),
    T.StructField("moves", T.ArrayType(T.StringType())),
    T.StructField("win", T.DoubleType()),
])

HEADER_TYPE = T.StructType([
    T.StructField("bid", T.LongType()),
    T.StructField("player", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("turns", T.LongType()),
])

RECORD_SCHEMA = T.StructType([
    T.StructField("battle", T.ArrayType(HEADER_TYPE)),
    T.StructField("pokemon", T.ArrayType(MEMBER_TYPE)),
])

# Validity needs JSON token kinds (a numeric name is not a name), which the
# variant parser keeps and from_json does not.
_VALID_SQL = """
coalesce(
  schema_of_variant({v}) LIKE 'OBJECT%'
  AND size(try_variant_get({v}, '$.battle', 'array<variant>')) >= 1
  AND size(try_variant_get({v}, '$.pokemon', 'array<variant>')) = 6
  AND forall(try_variant_get({v}, '$.pokemon', 'array<variant>'),
             e -> e IS NOT NULL AND schema_of_variant(e) LIKE 'OBJECT%'
                  AND schema_of_variant(variant_get(e, '$.name')) = 'STRING'),
  false)
"""


def is_valid_record(variant_col: str) -> Column:
    """True when the parsed variant column holds a JSON object with a non-empty
    ``battle`` array and exactly six member objects, each with a string ``name``."""
    return F.expr(_VALID_SQL.format(v=variant_col))


def _if_text(record: Column, path: str, value: Column) -> Column:
    """``value`` if the JSON value at ``path`` is a string; ``from_json`` also turns numbers and booleans into text."""
    return F.when(F.schema_of_variant(F.variant_get(record, path, "variant")) == "STRING", value)


def parse_records(feed: DataFrame, value_col: str = "value", keep: tuple[str, ...] = ("feed_offset",)) -> DataFrame:
    """Decode each message into header fields and the member list.

    Returns one row per input row with the ``keep`` columns, ``valid`` and, for
    valid rows, ``bid, player, format, turns, members``; invalid rows carry
    nulls there and keep their raw ``value`` for a reject output. Fields whose
    JSON value has the wrong kind (``types: " "`` on padding, ``turns: false``)
    are null rather than failing the record.
    """
    staged = feed.select(*keep, F.col(value_col).alias("value"),
                         F.try_parse_json(F.col(value_col)).alias("__record_variant"))
    staged = staged.select(*keep, "value", "__record_variant", is_valid_record("__record_variant").alias("valid"))
    rec = F.when(F.col("valid"), F.from_json("value", RECORD_SCHEMA))
    head = F.get(rec.getField("battle"), 0)
    parsed = F.col("__record_variant")
    members = F.zip_with(rec.getField("pokemon"), F.try_variant_get(parsed, "$.pokemon", "array<variant>"), lambda m, v: (
        m.withField("ability", _if_text(v, "$.ability", m.getField("ability"))).withField("item", _if_text(v, "$.item", m.getField("item")))))
    return staged.select(
        *keep,
        "valid",
        head.getField("bid").alias("bid"),
        _if_text(parsed, "$.battle[0].player", head.getField("player")).alias("player"),
        _if_text(parsed, "$.battle[0].type", head.getField("type")).alias("format"),
        head.getField("turns").alias("turns"),
        members.alias("members"),
        "value",
    )


def valid_records(feed: DataFrame, keep: tuple[str, ...] = ("feed_offset",)) -> DataFrame:
    """Parsed rows of valid messages only, without the raw text."""
    return parse_records(feed, keep=keep).where("valid").drop("valid", "value")


def rejected_records(feed: DataFrame, keep: tuple[str, ...] = ("feed_offset",)) -> DataFrame:
    """Messages that are not valid records, with their raw text."""
    return parse_records(feed, keep=keep).where(~F.col("valid")).select(*keep, "value")


def real_members(members: Column) -> Column:
    """Members that are not padding, in slot order."""
    return F.filter(members, lambda m: m.getField("name") != F.lit(PADDING_NAME))


def team_sentence(members: Column) -> Column:
    """The six names joined by single spaces in slot order, padding included."""
    return F.array_join(F.transform(members, lambda m: m.getField("name")), " ")


def first_win(members: Column) -> Column:
    """The first member's ``win``: 1.0 when the opponent won."""
    return F.get(members, 0).getField("win").cast("float")
