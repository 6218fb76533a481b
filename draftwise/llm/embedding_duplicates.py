"""Near-duplicate vectors: spherical k-means cells, and cosine products in blocks within them.

A vector goes to the cell of its nearest centre and visits every cell whose
border is so near that a linked vector may live beyond it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from draftwise.llm import files
from draftwise.llm.arrays import list_parts
from draftwise.llm.links import TILE, report, whole_tiles
from draftwise.sources.tables import read_table

LEAST_COSINE = 0.95
CELL_ROWS = 2000  # vectors that a cell holds on average
MOST_CELLS = 8192  # beyond them cells grow, and are compared in more tiles
SAMPLE_ROWS = 20_000  # the most vectors that centres are fitted on
HOME_ROWS, VISITOR_ROWS = 2048, 8192  # of a cell, in one tile
BATCH_ROWS = 20_000  # the most placed vectors in one batch
PLACED_AT_ONCE = 1 << 20  # distances from vectors to centres that a task holds

FOUND = "a bigint, b bigint, links bigint"


def _parts(rows: np.ndarray, cells: int) -> list[np.ndarray]:
    """Rows in parts whose distances to all cells take little memory, however many cells there are."""
    count = max(1, PLACED_AT_ONCE // max(1, cells))
    return [rows[i : i + count] for i in range(0, len(rows), count)]


def visited(rows: np.ndarray, middle: np.ndarray, width: float) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Which unit ``rows`` are in which cells, and whether these are their homes, for some rows at a time.

    A row visits each cell whose border with its home is nearer than ``width``.
    """
    start = 0
    for part in _parts(rows, len(middle)):
        near = part @ middle.T
        home = near.argmax(1)
        lengths = (middle**2).sum(1)
        apart = np.sqrt(np.maximum(lengths[home, None] + lengths - 2 * (middle[home] @ middle.T), 0)) + 1e-7  # for rounding
        mine = np.arange(len(home))
        visits = near[mine, home][:, None] - near <= width * apart
        visits[mine, home] = True
        row, cell = np.nonzero(visits)
        yield start + row, cell, home[row] == cell
        start += len(part)


def centres(rows: np.ndarray, count: int, rounds: int = 8) -> np.ndarray:
    """Unit centres of ``count`` cells by spherical k-means."""
    draw = np.random.default_rng(11)
    found = rows[draw.choice(len(rows), min(count, len(rows)), replace=False)]
    for _ in range(rounds):
        cells = np.concatenate([(part @ found.T).argmax(1) for part in _parts(rows, len(found))])
        sums = np.zeros_like(found)
        np.add.at(sums, cells, rows)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        found = np.where(norms > 0, sums / np.maximum(norms, 1e-12), found)
    return found


def border_width(least: float) -> float:
    """How far from a border a vector may lie and still link with one beyond it.

    That is the sine of the widest angle of a link, in any number of dimensions;
    a little is added for rounding.
    """
    return np.sqrt(1 - least**2) + 1e-9


def _unit(vectors: pa.Array) -> np.ndarray:
    rows = list_parts(vectors)[0].reshape(len(vectors), -1).astype(np.float64)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _dealt(placed: DataFrame, folder: str) -> DataFrame:
    """Deal the rows of each cell into tiles: blocks of its own vectors against blocks of all that are in it."""
    cells = placed.groupBy("group").agg(
        F.ceil(F.count_if("home") / HOME_ROWS).alias("homes"), F.ceil(F.count("*") / VISITOR_ROWS).alias("all")
    )
    rows = placed.join(files.written(cells, folder), "group")
    spread = lambda count: F.sequence(F.lit(0), F.greatest(F.col(count), F.lit(1)) - 1)
    block = lambda count: F.pmod(F.xxhash64("id", F.lit(count)), F.greatest(F.col(count), F.lit(1)))
    tile = lambda low, high, home: F.struct(low.alias("low"), high.alias("high"), F.lit(home).alias("as_home"))
    own = F.when(F.col("home"), F.transform(spread("all"), lambda i: tile(block("homes"), i, True)))
    seen = F.transform(spread("homes"), lambda i: tile(i, block("all"), False))
    tiles = F.when(F.col("home"), F.concat(own, seen)).otherwise(seen)
    rows = rows.select("group", "id", "copies", "embedding", F.inline(tiles))
    return rows.repartition(*TILE).sortWithinPartitions(*TILE)


def _compare(mine: pa.Table, others: pa.Table, least: float):
    """Links of a tile's own vectors, and edges from all linked vectors to the least of those that links lead to."""
    ids, seen = mine.column("id").to_numpy(), others.column("id").to_numpy()
    unit, against = (_unit(t.column("embedding").combine_chunks()) for t in (mine, others))
    parts = [slice(i, i + 256) for i in range(0, len(ids), 256)]
    linked = np.concatenate([(unit[p] @ against.T >= least) & (ids[p, None] != seen) for p in parts])
    rows, columns = linked.any(1), linked.any(0)
    if not rows.any():
        return
    linked = linked[rows][:, columns]
    links = linked @ others.column("copies").to_numpy()[columns]
    ids, seen = ids[rows], seen[columns]
    root, far, last = ids.copy(), seen.copy(), np.iinfo(np.int64).max
    while True:
        before = root.copy(), far.copy()
        for p in (slice(i, i + 256) for i in range(0, len(ids), 256)):
            root[p] = np.minimum(root[p], np.where(linked[p], far, last).min(1))
            far = np.minimum(far, np.where(linked[p], root[p, None], last).min(0))
        if (before[0] == root).all() and (before[1] == far).all():
            break
    yield pa.record_batch([pa.array(x) for x in (ids, root, links)], ["a", "b", "links"])
    yield pa.record_batch([pa.array(x) for x in (seen, far, np.zeros(len(seen), np.int64))], ["a", "b", "links"])


def linked_vectors(vectors: DataFrame, least: float = LEAST_COSINE) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of every row with an ``embedding``.

    Vectors that are null, empty or zero, or hold null or non-finite values, and
    vectors of different lengths link with nothing. Repeated rows are linked as
    copies. A row without ``vec_id`` takes part, but names no component.
    """
    spark = vectors.sparkSession
    folder = files.new_folder(spark, "vectors")
    size = F.size("embedding")
    sound = (size > 0) & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound = F.coalesce(sound & F.exists("embedding", lambda x: x != 0), F.lit(False))
    rows = vectors.select("vec_id", "embedding", F.when(sound, F.xxhash64("embedding")).alias("id"))
    distinct = rows.where("id is not null").groupBy("id").agg(F.any_value("embedding").alias("embedding"), F.count("*").alias("copies"))
    distinct = files.written(distinct, f"{folder}/distinct")

    common = distinct.groupBy(size.alias("size")).count().orderBy(F.desc("count"), "size").first()
    dimensions, count = common or (1, 0)
    cells = min(MOST_CELLS, count // CELL_ROWS + 1)
    drawn = distinct.where(size == dimensions)
    if count > SAMPLE_ROWS:
        drawn = drawn.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < int(1.1 * SAMPLE_ROWS / count * (1 << 30)))
    sample = drawn.select("embedding").limit(SAMPLE_ROWS).toArrow().column(0).combine_chunks()
    middle = centres(_unit(sample), cells) if count else np.zeros((1, dimensions))
    width = border_width(least)

    def place(batches):
        for batch in batches:
            sizes = batch.column("embedding").value_lengths().to_numpy()
            for length in np.unique(sizes):
                part = batch.take(pa.array(np.flatnonzero(sizes == length)))
                if length == dimensions:
                    places = visited(_unit(part.column("embedding")), middle, width)
                else:  # rare lengths have a cell of their own
                    places = [(np.arange(part.num_rows), np.full(part.num_rows, -length), np.ones(part.num_rows, bool))]
                for row, cell, at_home in places:
                    for i in range(0, len(row), BATCH_ROWS):
                        some = slice(i, i + BATCH_ROWS)
                        out = part.take(pa.array(row[some]))
                        columns = [pa.array(cell[some].astype(np.int64)), out["id"], out["copies"], pa.array(at_home[some]), out["embedding"]]
                        yield pa.record_batch(columns, ["group", "id", "copies", "home", "embedding"])

    kinds = f"group bigint, id bigint, copies bigint, home boolean, embedding {dict(distinct.dtypes)['embedding']}"

    def compare(batches):
        for tile in whole_tiles(batches):
            as_home = tile.column("as_home").to_numpy()
            mine, others = tile.filter(pa.array(as_home)), tile.filter(pa.array(~as_home))
            if len(mine) and len(others):
                yield from _compare(mine, others, least)

    placed = distinct.mapInArrow(place, kinds)
    placed = files.written(placed, f"{folder}/placed")
    found = _dealt(placed, f"{folder}/cells").mapInArrow(compare, FOUND)
    result = report(rows.select(F.col("vec_id").alias("row"), "id"), found, folder)
    return result.select(
        F.col("row").alias("vec_id"), "n_links", F.col("first").alias("component_id"),
        F.coalesce(F.col("row") == F.col("first"), F.lit(False)).alias("kept"),
    )


def duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and components of all embeddings."""
    return linked_vectors(read_table(spark, data_dir, "embeddings"))
