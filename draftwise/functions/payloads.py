"""JSON schemas of the stored API responses and per-row parsing helpers.

Schemas are narrow: only the fields the jobs read are declared, so parsing
skips the rest of each body. Numeric ids are parsed as 64-bit integers, which
stays exact above 2^53.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ACCOUNT_SCHEMA = "struct<id:string, accountId:string, name:string>"

MATCHLIST_SCHEMA = (
    "struct<matches:array<struct<gameId:bigint, queue:int, timestamp:bigint, champion:int,"
    " role:string, lane:string>>>"
)

MATCH_SCHEMA = (
    "struct<gameId:bigint, gameCreation:bigint, gameVersion:string, queueId:int,"
    " teams:array<struct<teamId:int, win:string>>,"
    " participants:array<struct<participantId:int, teamId:int, championId:int,"
    " timeline:struct<lane:string, role:string>>>,"
    " participantIdentities:array<struct<participantId:int, player:struct<summonerId:string>>>>"
)

MASTERY_SCHEMA = "struct<championId:int, championLevel:int, championPoints:double, summonerId:string>"

MASTERY_LIST_SCHEMA = f"array<{MASTERY_SCHEMA}>"

PARSE_OPTIONS = {"mode": "PERMISSIVE"}


def is_json_object(body: Column) -> Column:
    """True when the text is well-formed JSON whose outermost value is an object."""
    return F.json_object_keys(body).isNotNull()


def is_json_array(body: Column) -> Column:
    """True when the text is well-formed JSON whose outermost value is an array."""
    return F.json_array_length(body).isNotNull()


def is_json(body: Column) -> Column:
    """True when the text is complete JSON of any kind."""
    return F.coalesce(is_json_object(body) | is_json_array(body) | F.try_parse_json(body).isNotNull(), F.lit(False))


def parse(body: Column, schema: str) -> Column:
    return F.from_json(body, schema, PARSE_OPTIONS)


def failed(status: Column, body: Column) -> Column:
    """A request that did not return a usable response."""
    return (status != 200) | status.isNull() | body.isNull()

