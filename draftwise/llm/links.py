"""Links between similar rows: comparing large groups in tiles, and joining links to components.

Tasks report how many rows each row is linked with and a few edges that hold
the linked rows together, never all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from draftwise.llm import files

TILE_ROWS = 512
TILE = ["group", "low", "high"]


def tiled(rows: DataFrame, folder: str) -> DataFrame:
    """Deal rows with a ``group`` and an ``id`` into tiles in which all pairs of a group meet.

    A group of up to ``TILE_ROWS`` rows is one tile. A larger one is cut into
    blocks by a hash of ``id``, and each pair of blocks is a tile (``low``,
    ``high``); ``block`` tells a row's own. Groups of one row are left out where
    they are seen to be such in a tile.
    """
    large = rows.groupBy("group").count().where(F.col("count") > TILE_ROWS)
    large = files.written(large.select("group", F.ceil(F.col("count") / TILE_ROWS).alias("blocks")), folder)
    dealt = rows.join(large, "group", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64("id", F.lit("block")), "blocks"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
    return dealt.drop("blocks", "other").repartition(*TILE).sortWithinPartitions(*TILE)


def whole_tiles(batches) -> Iterator[pa.Table]:
    """Tiles of at least two rows, from batches sorted by tile."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if rest is None else pa.concat_tables([rest, table]).combine_chunks()
        keys = np.stack([table.column(c).to_numpy() for c in TILE])
        edges = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(0)) + 1).tolist()]
        for a, b in zip(edges, edges[1:]):
            if b - a > 1:
                yield table.slice(a, b - a)
        rest = table.slice(edges[-1])
    if rest is not None and len(rest) > 1:
        yield rest


def fresh_pairs(tile: pa.Table) -> np.ndarray:
    """Pairs of a tile's rows that meet in no other tile, both ways, as a matrix."""
    blocks = tile.column("block").to_numpy()
    pairs = blocks[:, None] != blocks if tile.column("low")[0] != tile.column("high")[0] else np.ones((len(tile),) * 2, bool)
    np.fill_diagonal(pairs, False)
    return pairs


def roots(linked: np.ndarray) -> np.ndarray:
    """For every row of a symmetric link matrix the first row that links lead to."""
    found = np.arange(len(linked))
    while True:
        near = np.where(linked, found, len(linked)).min(1)
        new = np.minimum(found, near)
        new = np.minimum(new, new[new])
        if (new == found).all():
            return found
        found = new


def components(edges: DataFrame, folder: str) -> DataFrame:
    """``id`` and ``component`` (one of its ids) of every row that has an edge ``a``, ``b``.

    In each round every row moves to its least neighbour, by a new random order,
    and edges follow; the number of rounds grows with the logarithm of the
    longest chain.
    """
    edges = files.written(edges.where("a != b").distinct(), f"{folder}/edges")
    moves, done = [], False
    while not done:
        step = len(moves)
        rank = lambda c: F.xxhash64(F.lit(step), c) if step else F.col(c)
        order = lambda c: F.struct(rank(c).alias("rank"), F.col(c).alias("id"))
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min(order("b")).alias("near"))
        move = least.select(F.col("a").alias("id"), F.least("near", order("a"))["id"].alias("to"))
        move = files.written(move, f"{folder}/move{step}")
        moves.append(move)
        for side in ("a", "b"):
            edges = edges.join(move.withColumnRenamed("id", side), side).drop(side).withColumnRenamed("to", side)
        edges = files.written(edges.where("a != b").distinct(), f"{folder}/edges{step}")
        done = edges.isEmpty()
    found = moves[0]
    for move in moves[1:]:
        further = move.select(F.col("id").alias("to"), F.col("to").alias("further"))
        found = found.join(further, "to", "left").select("id", F.coalesce("further", "to").alias("to"))
    return found.withColumnRenamed("to", "component")


def report(rows: DataFrame, found: DataFrame, folder: str) -> DataFrame:
    """Join every row with its links and its component.

    ``rows`` has ``row`` (an orderable value) and ``id``, shared by equal rows
    and null for rows that link with nothing. ``found`` has what tasks found:
    ``a`` with ``links``, and edges ``a``, ``b``. The result adds ``n_links``
    and ``first``, the least ``row`` of the component.
    """
    found = files.written(found, f"{folder}/found")
    counts = found.where("links > 0").groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
    classes = rows.where("id is not null").groupBy("id").agg(F.min("row").alias("least"), F.count("*").alias("copies"))
    joined = components(found.where("b is not null").select("a", "b"), f"{folder}/components")
    classes = classes.join(joined, "id", "left").join(counts, "id", "left")
    classes = files.written(classes.withColumn("component", F.coalesce("component", "id")), f"{folder}/classes")
    firsts = classes.groupBy("component").agg(F.min("least").alias("first"))
    classes = classes.join(firsts, "component").select("id", "first", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    joined = rows.join(classes, "id", "left")
    return joined.withColumns({"n_links": F.coalesce("n_links", F.lit(0)), "first": F.coalesce("first", "row")})
