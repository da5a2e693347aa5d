"""Near-duplicate embeddings by lattice hashing.

Vectors are projected to eight random directions and rounded to the nearest
point of the E8 lattice, the densest packing of that space; vectors at a small
angle tend to round to the same or a neighbouring point.  Every vector enters
its own cell and the nearest neighbouring cells, in several independent tables,
and vectors that meet in a cell are compared by their cosine.

The grid is scaled to the number of vectors so that a cell holds about as many
unrelated vectors at any size, and the number of tables follows from the
wanted recall at the threshold, where links are hardest to find.  Comparing is
cheap and moving vectors between machines is not, so cells are large, which
needs fewer tables, and a vector is sent to each of its cells once.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import combinations, product

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crossline.llm.components import connected_components
from crossline.llm.corpus import Scratch

#: Unrelated vectors that a cell holds on average.
CELL_ROWS = 1000
#: Cells beyond this size are compared part by part.
PART_ROWS = 4000
#: Pairs of one cell that are compared at once.
BLOCK_PAIRS = 500_000
#: Cells that a vector enters in each table, its own included.
PROBES = 5


def _neighbours() -> np.ndarray:
    """The 240 shortest vectors of the lattice, from each point to its neighbours."""
    whole = [np.eye(8)[i] * a + np.eye(8)[j] * b for i, j in combinations(range(8), 2) for a, b in product((1, -1), repeat=2)]
    halves = [np.array(signs) / 2 for signs in product((1, -1), repeat=8) if signs.count(-1) % 2 == 0]
    return np.array(whole + halves)


NEIGHBOURS = _neighbours()


def nearest_point(points: np.ndarray) -> np.ndarray:
    """The nearest E8 lattice point of each row.

    The lattice is made of the whole-number points with an even sum and of the
    same points shifted by one half.
    """
    def even(x: np.ndarray) -> np.ndarray:
        found = np.rint(x)
        error = x - found
        worst = np.abs(error).argmax(axis=1)
        rows = np.nonzero(found.sum(axis=1) % 2)[0]
        found[rows, worst[rows]] += np.where(error[rows, worst[rows]] >= 0, 1, -1)
        return found

    plain, shifted = even(points), even(points - 0.5) + 0.5
    nearer = ((points - shifted) ** 2).sum(axis=1) < ((points - plain) ** 2).sum(axis=1)
    return np.where(nearer[:, None], shifted, plain)


@dataclass
class Grid:
    """Scale of the projections and number of tables."""

    scale: float
    tables: int
    seed: int = 11

    def cells(self, unit: np.ndarray) -> np.ndarray:
        """Codes of 32 bits of the cells that each unit vector enters, table by table."""
        draw = np.random.default_rng((self.seed, unit.shape[1]))
        mix = draw.integers(-2**62, 2**62, 8) | 1
        found = []
        for _ in range(self.tables):
            points = unit @ draw.normal(size=(unit.shape[1], 8)) * self.scale + draw.uniform(0, 2, 8)
            salt = draw.integers(-2**62, 2**62)
            own = nearest_point(points)
            nearest = np.argsort(-(points - own) @ NEIGHBOURS.T, axis=1)[:, :PROBES - 1]
            entered = np.concatenate([own[:, None], own[:, None] + NEIGHBOURS[nearest]], axis=1)
            found.append(((((entered * 2).astype(np.int64) * mix).sum(axis=2) + salt) >> 32).astype(np.int32))
        return np.concatenate(found, axis=1)


def plan_grid(rows: int, threshold: float, recall: float) -> Grid:
    """A grid for a number of vectors: the denser the space, the finer the cells.

    The chance that two vectors at the threshold meet in one table is measured
    on random pairs; the tables make up for the rest.
    """
    scale = math.sqrt(max(rows / CELL_ROWS, 4.0) ** 0.25 / (4 * math.pi))
    draw = np.random.default_rng(5)
    a = draw.normal(size=(4000, 64))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b = draw.normal(size=a.shape)
    b -= (a * b).sum(axis=1, keepdims=True) * a
    b = threshold * a + math.sqrt(1 - threshold ** 2) * b / np.linalg.norm(b, axis=1, keepdims=True)
    one = Grid(scale, 1)
    met = (one.cells(a)[:, :, None] == one.cells(b)[:, None, :]).any(axis=(1, 2)).mean()
    return Grid(scale, max(2, math.ceil(math.log(1 - recall) / math.log(1 - min(met, 0.999)))))


def _unit(vectors: pa.Array) -> np.ndarray:
    """Rows of equal length as unit vectors in double precision."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows = flat.reshape(len(vectors), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _cells_of(grid: Grid):
    @F.arrow_udf("array<int>")
    def cells(vectors: pa.Array) -> pa.Array:
        sizes = np.array([len(v) for v in vectors])
        found: list = [None] * len(vectors)
        for size in np.unique(sizes):
            rows = np.flatnonzero(sizes == size)
            for row, codes in zip(rows, grid.cells(_unit(vectors.take(pa.array(rows))))):
                found[row] = codes
        return pa.array(found, pa.list_(pa.int32()))
    return cells


def _join_groups(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Root of every row, its group's first row, once the rows ``a`` are linked with ``b``."""
    while True:
        apart = roots[a] != roots[b]
        if not apart.any():
            return roots
        a, b = a[apart], b[apart]
        np.minimum.at(roots, np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b]))
        while (roots[roots] != roots).any():
            roots = roots[roots]


def _first_met_in(cell: int, mine: np.ndarray, theirs: np.ndarray) -> np.ndarray:
    """Whether ``cell`` is the first one that pairs of vectors share, given the cells that both enter."""
    table, code = cell >> 32, np.int64(cell & 0xFFFFFFFF).astype(np.int32)
    first = np.ones(len(mine), bool)
    for at in range(table + 1):
        ours = mine[:, at * PROBES:(at + 1) * PROBES]
        shared = (ours[:, :, None] == theirs[:, None, at * PROBES:(at + 1) * PROBES]).any(axis=2)
        first &= ~(shared & (ours < code)).any(axis=1) if at == table else ~shared.any(axis=1)
    return first


def _links_in_cell(cell: pa.Table, threshold: float) -> pd.DataFrame | None:
    """Links found in one cell: per vector, their number and the smallest vector they lead to.

    A pair that also meets in an earlier cell of its list is counted there only.
    """
    cell = cell.sort_by("node")
    column = lambda name: cell[name].combine_chunks()
    ids, copies, part = (column(name).to_numpy() for name in ("node", "copies", "part"))
    lengths = column("embedding").value_lengths().to_numpy()
    if len(ids) < 2 or (lengths != lengths[0]).any():
        return None
    unit = _unit(column("embedding"))
    visits = column("cells").flatten().to_numpy().reshape(len(ids), -1)
    here, apart = cell["cell"][0].as_py(), cell["low"][0].as_py() != cell["high"][0].as_py()
    roots, found, any_link = np.arange(len(ids)), np.zeros(len(ids), np.int64), np.zeros(len(ids), bool)
    step = max(1, BLOCK_PAIRS // len(ids))
    for start in range(0, len(ids), step):
        a, b = np.nonzero(unit[start:start + step] @ unit[start:].T >= threshold)
        a, b = a[a < b] + start, b[a < b] + start
        if apart:
            a, b = a[part[a] != part[b]], b[part[a] != part[b]]
        if len(a):
            roots = _join_groups(roots, a, b)
            any_link[a] = any_link[b] = True
            first = _first_met_in(here, visits[a], visits[b])
            np.add.at(found, a[first], copies[b[first]])
            np.add.at(found, b[first], copies[a[first]])
    if not any_link.any():
        return None
    return pd.DataFrame({"node": ids[any_link], "root": ids[roots[any_link]], "found": found[any_link]})


def _links(threshold: float):
    """Walk through rows sorted by cell; a cell may go on in the next batch."""
    def walk(batches):
        rest = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = rows if rest is None else pa.concat_tables([rest, rows])
            keys = np.column_stack([rows[k].to_numpy() for k in ("cell", "low", "high")])
            cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            borders = [0, *cuts.tolist()]
            rest = rows.slice(borders[-1])
            yield from _found(rows, borders, threshold)
        if rest is not None:
            yield from _found(rest, [0, len(rest)], threshold)
    return walk


def _found(rows: pa.Table, borders: list[int], threshold: float):
    found = [_links_in_cell(rows.slice(a, b - a), threshold) for a, b in zip(borders, borders[1:])]
    found = [x for x in found if x is not None]
    if found:
        yield pa.RecordBatch.from_pandas(pd.concat(found), preserve_index=False)


def _comparable(vector: Column) -> Column:
    """Whether a vector has a direction: no null or non-finite part and not all zero."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return vector.isNotNull() & ~F.exists(vector, bad) & F.exists(vector, lambda x: x != 0)


def near_duplicates(vectors: DataFrame, threshold: float = 0.9, recall: float = 0.9999) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of every row.

    Two rows are linked when their cosine is at least ``threshold``.
    ``component_id`` is the smallest id that links reach, the row's own
    included, and ``kept`` marks the rows that have that id.  Equal vectors are
    compared once and count with their number.  Vectors that are null, zero or
    hold null or non-finite parts link with nothing, nor do vectors of
    different length.  Each repeated row counts as a vector of its own.

    The search isn't exhaustive: it misses about ``1 - recall`` of the links right
    at the threshold, and fewer the closer the vectors are.  In a simulation with
    the default settings, of 60,000 random pairs at a cosine of 0.90 none was missed
    among 10,000 vectors and 6 among 1,000,000.  A missed link isn't counted in
    ``n_links``, and a vector without another link is then a group of its own.
    """
    scratch = Scratch(vectors.sparkSession, "embeddings")
    rows = vectors.select("vec_id", "embedding")
    usable = rows.where(_comparable(F.col("embedding")) & F.col("vec_id").isNotNull())
    distinct = scratch.save(usable.groupBy("embedding").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")))
    grid = plan_grid(distinct.count(), threshold, recall)

    entered = scratch.save(distinct.select("node", "copies", "embedding", _cells_of(grid)("embedding").alias("cells")))
    # A cell is named by its table and its code in that table.
    cell = F.expr(f"shiftleft(cast(pos div {PROBES} as bigint), 32) | (cast(col as bigint) & 4294967295)").alias("cell")
    sizes = entered.select(F.posexplode("cells")).groupBy(cell).count()
    large = scratch.save(sizes.where(F.col("count") > PART_ROWS).select("cell", F.ceil(F.col("count") / PART_ROWS).cast("int").alias("parts")))
    visits = entered.select("*", F.posexplode("cells")).select("node", "copies", "embedding", "cells", cell)
    # Few cells are large, at most one for PART_ROWS visits: sent to all tasks, they spare the vectors a shuffle.
    parted = visits.join(F.broadcast(large), "cell", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    parted = parted.withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))
    paired = parted.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select(
        "cell", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"),
        "part", "node", "copies", "embedding", "cells")
    keys = ("cell", "low", "high")
    links = scratch.save(paired.repartition(*keys).sortWithinPartitions(*keys)
                         .mapInArrow(_links(threshold), "node long, root long, found long"))

    roots = connected_components(links.select("node", "root"), scratch)
    counts = links.groupBy("node").agg(F.sum("found").alias("found"))
    groups = (distinct.join(counts, "node", "left").join(roots, "node", "left")
              .select("embedding", (F.coalesce("found", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("root", "node").alias("component_id")))
    linked = usable.join(groups, "embedding").select("vec_id", "n_links", "component_id")
    alone = rows.where(~_comparable(F.col("embedding")) | F.col("vec_id").isNull()).select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.union(alone).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
