"""Tree of the openings that conversations share, and the tokens that sharing them saves.

Each node is a sequence of turns with which at least one conversation starts.
Equal conversations are one weighted sequence from the start, so only distinct
sequences are spread over their openings. Those that open no longer one are the
leaves. Turns travel as hashes and lengths; texts stay where they are read.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from draftwise.llm import files

PIECE_BYTES = 1 << 20
_NODE = ["depth", "key1", "key2"]


def _openings(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """A row per conversation and opening: its ``depth``, two keys, the characters ``before`` its last turn and in it."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    turns = turns.select(
        "conv_id", "turn", F.xxhash64(role, text).alias("hash1"), F.xxhash64(F.lit(1), text, role).alias("hash2"), F.length(text).alias("chars")
    )
    ordered = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "hash1", "hash2")
    so_far = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # A turn's hash depends on its place, so that the combined hashes tell sequences apart.
    turns = turns.withColumn("depth", F.row_number().over(ordered))
    turns = turns.withColumns({f"key{i}": F.bit_xor(F.xxhash64("depth", f"hash{i}")).over(so_far) for i in (1, 2)})
    turns = turns.withColumn("before", F.sum("chars").over(so_far) - F.col("chars"))
    columns = ["conv_id", *_NODE, *(F.lag(f"key{i}", 1, 0).over(ordered).alias(f"parent{i}") for i in (1, 2)), "before", "chars"]
    zero = F.lit(0).cast("bigint")
    roots = turns.select("conv_id") if conversations is None else turns.select("conv_id").union(conversations.select("conv_id"))
    roots = roots.distinct().select(
        "conv_id", F.lit(0).alias("depth"), *(zero.alias(c) for c in ("key1", "key2", "parent1", "parent2", "before")), F.lit(0).alias("chars")
    )
    return turns.select(columns).union(roots)


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The nodes of the tree, and the conversations that end at each.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; turns are taken
    in the order of ``turn``, null first, and those of equal number in an order
    that depends only on their content. Null roles and texts count as empty.
    ``conversations`` may name further conversations by ``conv_id``, which have
    no turns and end at the root. Without any conversation there are no nodes.

    Nodes have the keys ``depth``, ``key1`` and ``key2``, and ``conv_id``, the
    least of their conversations; ``parent_conv_id``, the same of the parent;
    ``n_convs``, ``n_children``, ``n_leaves`` and ``saved_tokens``: the
    characters of all turns in the subtree that need not be stored again.
    Ends have the same keys and ``conv_id``.
    """
    folder = files.new_folder(turns.sparkSession, "prefixes")
    openings = files.written(_openings(turns, conversations), f"{folder}/openings")
    last = F.max(F.struct(*_NODE)).alias("last")
    ends = openings.groupBy("conv_id").agg(last, F.sum("chars").alias("total")).select("conv_id", "last.*", "total")
    ends = files.written(ends, f"{folder}/ends")
    sequences = ends.groupBy(_NODE).agg(F.count("*").alias("weight"), F.min("conv_id").alias("conv_id"), F.min("total").alias("total"))
    sequences = sequences.withColumnRenamed("depth", "turns")

    spread = openings.join(sequences.drop("key1", "key2"), "conv_id")
    spread = files.written(spread, f"{folder}/spread")
    inner = spread.where("depth < turns").select(F.col("depth").alias("turns"), "key1", "key2").distinct()
    leaves = sequences.join(inner, ["turns", "key1", "key2"], "left_anti").select("conv_id", F.lit(1).alias("leaf"))
    # Each node's own text is stored once, for the sequence of its least
    # conversation. That sequence then stores all that follows, too.
    firsts = spread.groupBy(_NODE).agg(F.min(F.struct("conv_id", "before")).alias("first")).select("first.*")
    firsts = firsts.groupBy("conv_id").agg(F.min("before").alias("stored_from"))
    spread = spread.join(firsts, "conv_id", "left").join(leaves, "conv_id", "left")
    stored = F.col("total") - F.greatest("before", F.coalesce("stored_from", "total"))
    nodes = spread.groupBy(_NODE).agg(
        F.min("conv_id").alias("conv_id"),
        F.min("parent1").alias("parent1"),
        F.min("parent2").alias("parent2"),
        F.sum("weight").alias("n_convs"),
        F.coalesce(F.sum("leaf"), F.lit(0)).alias("n_leaves"),
        F.sum(F.col("weight") * (F.col("total") - F.col("before")) - stored).alias("saved_tokens"),
    )
    nodes = files.written(nodes, f"{folder}/nodes")
    above = [(F.col("depth") - 1).alias("depth"), F.col("parent1").alias("key1"), F.col("parent2").alias("key2")]
    children = nodes.where("depth > 0").groupBy(above).agg(F.count("*").alias("n_children"))
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("key1").alias("parent1"), F.col("key2").alias("parent2"), F.col("conv_id").alias("parent_conv_id"))
    nodes = nodes.join(parents, ["depth", "parent1", "parent2"], "left").join(children, _NODE, "left")
    nodes = nodes.withColumn("n_children", F.coalesce("n_children", F.lit(0)))
    columns = [*_NODE, "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    return nodes.select(columns), ends.select(*_NODE, "conv_id")


def end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending decimal ids, joined by commas, that end at each node.

    A node may have any number of ends: they are sorted over all tasks and
    printed in pieces, and only the pieces of a node meet, read one by one.
    """
    key = "depth int, key1 bigint, key2 bigint"

    def printed(batches):
        """Pieces of consecutive ids of one node, each with its least id."""
        node, first, ids, size = None, None, [], 0
        row = lambda: pa.record_batch(
            [pa.array([node[0]], pa.int32()), *([x] for x in node[1:]), [first], [",".join(ids)]], ["depth", "key1", "key2", "first", "ids"]
        )
        for batch in batches:
            for *here, conv_id in zip(*(column.to_pylist() for column in batch.columns)):
                if ids and (here != node or size > PIECE_BYTES):
                    yield row()
                    ids, size = [], 0
                if not ids:
                    node, first = here, conv_id
                ids.append(str(conv_id))
                size += len(ids[-1]) + 1
        if ids:
            yield row()

    def hashed(batches):
        node, state = None, None
        row = lambda: pa.record_batch(
            [pa.array([node[0]], pa.int32()), *([x] for x in node[1:]), [state.hexdigest()]], ["depth", "key1", "key2", "ends_sha256"]
        )
        for batch in batches:
            for *here, _, ids in zip(*(column.to_pylist() for column in batch.columns)):
                if here == node:
                    state.update(b"," + ids.encode())
                    continue
                if node:
                    yield row()
                node, state = here, hashlib.sha256(ids.encode())
        if node:
            yield row()

    order = [*_NODE, "conv_id"]
    pieces = ends.select(order).repartitionByRange(*order).sortWithinPartitions(*order)
    pieces = pieces.mapInArrow(printed, f"{key}, first bigint, ids string")
    pieces = pieces.repartition(*_NODE).sortWithinPartitions(*_NODE, "first")
    return pieces.mapInArrow(hashed, f"{key}, ends_sha256 string")


def prefix_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of the tree with a digest of the conversations that end at each."""
    nodes, ends = prefix_tree(turns, conversations)
    found = nodes.join(end_digests(ends), _NODE, "left").drop("key1", "key2")
    return found.select(
        "conv_id", F.col("depth").cast("bigint").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
