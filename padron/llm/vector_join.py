"""Near-duplicate vectors: an exact range join in the angular metric.

Two vectors are linked if their cosine reaches a limit, that is, if their angle is small enough.
Some vectors serve as pivots, and each vector's home is the cell of its nearest pivot. The triangle
inequality tells which vectors may have a partner in another cell: a vector visits a cell only if
its angle to the cell's pivot exceeds neither the cell's widest angle by more than the limit, nor
its angle to its own pivot by more than twice the limit. Each pair then meets in exactly one cell,
and cells are joined independently. No pair is missed, whatever the pivots.

Equal vectors count as one with a weight. A large cell is cut into blocks, and each pair of blocks is
a task of its own, so no task grows with a cell. Tasks return one row per linked vector, with its
number of links and a neighbour that connects it, never all pairs.

How much pivots save depends on the data: vectors that spread evenly over many dimensions are nearly
as far from each other as from any pivot, and then most vectors visit most cells.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from padron.operators.components import connected_components
from padron.session import checkpoint_root

MIN_COSINE = 0.95
# Distinct vectors of a cell or of its visitors that one task takes.
BLOCK_ROWS = 8_192
# Pivots at most; there is one per block of vectors up to that. Every task holds them.
MAX_PIVOTS = 512
# Slack for rounding when angles are compared; it can only add visits.
SLACK = 1e-6
ROWS_AT_ONCE = 1_024


def _usable(vector: str) -> F.Column:
    """Whether a vector has a direction: components that are all there and finite, not all zero."""
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(sound & F.exists(vector, lambda x: x != 0), F.lit(False))


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors as bytes of doubles in the place of arrays."""
    for batch in batches:
        vectors = batch.column(1)
        values = vectors.flatten().to_numpy(zero_copy_only=False).astype("<f8") + 0.0
        sizes = np.concatenate([[0], np.cumsum(vectors.value_lengths().to_numpy(zero_copy_only=False))])
        data = [values[a:b].tobytes() for a, b in zip(sizes[:-1], sizes[1:], strict=True)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(data, pa.binary())], names=["id", "vector"])


def _directions(column: pa.Array) -> np.ndarray:
    """Packed vectors of one length as rows of length one. Scaling first keeps squares in range."""
    rows = np.frombuffer(b"".join(column.to_pylist()), dtype="<f8").reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def _angles(rows: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(rows @ pivots.T, -1, 1))


def _placed(vectors: DataFrame, pivots: np.ndarray, limit: float, widest: np.ndarray | None) -> DataFrame:
    """Each vector with its home cell and angle or, once ``widest`` angles are known, its visits."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                angles = _angles(_directions(part.column("vector")), pivots)
                home = angles.argmin(axis=1)
                own = angles[np.arange(len(home)), home]
                if widest is None:
                    visits = [[]] * len(home)
                else:
                    near = (angles <= widest + limit + SLACK) & (angles <= own[:, None] + 2 * limit + SLACK)
                    near &= np.arange(len(pivots)) < home[:, None]
                    visits = [np.flatnonzero(x).tolist() for x in near]
                columns = [*part.columns, pa.array(home.astype(np.int32)), pa.array(own), pa.array(visits, pa.list_(pa.int32()))]
                yield pa.RecordBatch.from_arrays(columns, names=["vector", "node", "copies", "cell", "angle", "visits"])

    return vectors.select("vector", "node", "copies").mapInArrow(
        place, "vector binary, node bigint, copies bigint, cell int, angle double, visits array<int>"
    )


def _union(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Joins the groups of linked items; a label is the first item of a group."""
    while True:
        x, y = labels[a], labels[b]
        apart = x != y
        if not apart.any():
            return
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(labels, np.maximum(x, y), np.minimum(x, y))
        while (labels[labels] != labels).any():
            labels[:] = labels[labels]


def _joined(least: float):
    def join(tile: pa.Table) -> pa.Table:
        """Links between the left and the right rows of a tile, or among all if it has one side."""
        tile = tile.combine_chunks()
        right = tile["right"].to_numpy()
        tile = tile.take(np.argsort(right, kind="stable"))
        rows, copies = _directions(tile["vector"]), tile["copies"].to_numpy()
        n_left = int((~right).sum())
        alone = n_left == len(rows)
        others = 0 if alone else n_left
        links, labels = np.zeros(len(rows), dtype=np.int64), np.arange(len(rows))
        for at in range(0, n_left, ROWS_AT_ONCE):
            end = min(at + ROWS_AT_ONCE, n_left)
            start = at if alone else others
            near = rows[at:end] @ rows[start:].T >= least
            if alone:
                near[:, : end - at] &= np.triu(np.ones((end - at, end - at), dtype=bool), 1)
            a, b = np.nonzero(near)
            a, b = a + at, b + start
            links += np.bincount(a, weights=copies[b], minlength=len(rows)).astype(np.int64)
            links += np.bincount(b, weights=copies[a], minlength=len(rows)).astype(np.int64)
            _union(labels, a, b)
        linked, nodes = np.flatnonzero(links), tile["node"].to_numpy()
        return pa.table({"node": nodes[linked], "links": links[linked], "near": nodes[labels[linked]]})

    return join


def _tiles(vectors: DataFrame, pivots: np.ndarray, limit: float) -> DataFrame:
    """Each vector once for every tile in which it is compared: ``tile`` and ``right`` (its side)."""
    cells = _placed(vectors, pivots, limit, None).groupBy("cell").agg(F.count("*").alias("n"), F.max("angle").alias("widest")).collect()
    widest, home = np.full(len(pivots), -10.0), np.zeros(len(pivots), dtype=int)
    for c in cells:
        widest[c.cell], home[c.cell] = c.widest, -(-c.n // BLOCK_ROWS)
    placed = _placed(vectors, pivots, limit, widest)
    guests = np.zeros(len(pivots), dtype=int)
    for c in placed.select(F.explode("visits").alias("cell")).groupBy("cell").count().collect():
        guests[c.cell] = -(-c["count"] // BLOCK_ROWS)
    blocks = lambda sizes, cell: F.element_at(F.array(*[F.lit(int(x)) for x in sizes]), cell + 1)
    spread = F.abs(F.xxhash64("node"))
    tile = lambda cell, kind, a, b, right: F.struct(
        F.concat_ws("/", cell, F.lit(kind), a, b).alias("tile"), right.alias("right")
    )
    upto = lambda n: F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))
    rows = placed.withColumn("own", (spread % blocks(home, F.col("cell"))).cast("int"))
    at_home = F.transform(upto(blocks(home, F.col("cell"))), lambda j: tile(
        F.col("cell"), "home", F.least("own", j), F.greatest("own", j), F.col("own") > j))
    host = F.transform(upto(blocks(guests, F.col("cell"))), lambda j: tile(F.col("cell"), "visit", F.col("own"), j, F.lit(False)))
    visit = F.flatten(F.transform("visits", lambda cell: F.transform(upto(blocks(home, cell)), lambda i: tile(
        cell, "visit", i, (spread % blocks(guests, cell)).cast("int"), F.lit(True)))))
    return rows.select("vector", "node", "copies", F.explode(F.concat(at_home, host, visit)).alias("t")).select("vector", "node", "copies", "t.*")


def near_vectors(table: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", min_cosine: float = MIN_COSINE) -> DataFrame:
    """Per row of ``table`` its ``id``, ``links``, ``component`` and ``kept``.

    ``links`` counts the other rows whose cosine with this one is at least ``min_cosine``, in double
    precision; ``component`` is the smallest id that can be reached over links, the row's own
    included; ``kept`` tells whether that is its own. A vector that is null, empty or zero, or has a
    null or non-finite component, links with nothing, nor do vectors of different lengths with each
    other. A row without an id links with nothing and has no component.
    """
    checkpoint_root(table.sparkSession)
    limit = math.acos(min_cosine)
    rows = table.select(F.col(vec_id).cast("bigint").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    usable = F.col("id").isNotNull() & _usable("vector")
    packed = rows.where(usable).mapInArrow(_pack, "id bigint, vector binary").checkpoint()
    distinct = packed.groupBy("vector").agg(F.min("id").alias("node"), F.count("*").alias("copies")).checkpoint()
    found = None
    for size, n in sorted((r[0], r[1]) for r in distinct.groupBy(F.octet_length("vector")).count().collect()):
        same = distinct.where(F.octet_length("vector") == size)
        n_pivots = min(MAX_PIVOTS, -(-n // BLOCK_ROWS))
        pivots = _directions(same.orderBy(F.xxhash64("vector"), "vector").limit(n_pivots).select("vector").toArrow()["vector"].combine_chunks())
        tiles = _tiles(same, pivots, limit)
        # A tile is one task's work, so tiles are dealt out as evenly as they come.
        links = tiles.groupBy("tile").applyInArrow(_joined(min_cosine), "node bigint, links bigint, near bigint")
        found = links if found is None else found.unionByName(links)
    if found is None:
        return rows.select("id", F.lit(0).cast("bigint").alias("links"), F.col("id").alias("component"), F.col("id").isNotNull().alias("kept"))
    found = found.checkpoint()
    groups = connected_components(found.select("node", "near"), "node", "near").select("node", F.col("root").alias("component"))
    sums = found.groupBy("node").agg(F.sum("links").alias("links"))
    classes = (
        distinct.join(sums, "node", "left").join(groups, "node", "left")
        .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "node").alias("component"))
        .checkpoint()
    )
    linked = packed.join(classes, "vector").select("id", "links", "component")
    alone = rows.where(~usable).select("id", F.lit(0).cast("bigint").alias("links"), F.col("id").alias("component"))
    return linked.unionByName(alone).withColumn("kept", F.coalesce(F.col("id") == F.col("component"), F.lit(False)))
