"""Exact k-nearest-neighbour join on vector columns.

1. A few reference rows are pivots, at most half as many as the square root of
   the rows, and fewer for wide vectors: a query is sent to every cell that it
   visits. Every reference row belongs to the cell of its nearest pivot.
2. The distances from a pivot to its nearest rows bound how far a query's k-th
   neighbour can be. A query visits only cells that reach into that bound, so
   clustered rows meet few others, and nothing is missed.
3. Large cells are dealt out as pairs of blocks of bounded size; every task
   returns its k best for each query, and a window merges them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from squall.operators.ordering import checkpointed

# Bytes of the largest array in a NumPy step; steps take fewer rows for large blocks. So much stays in a core's cache.
_STEP_BYTES = 1024 * 1024
# A query's vector takes at most so many bytes in all cells that it visits.
VISIT_BYTES = 1024
# Rows of a block: more for large tables, whose rows would otherwise be sent to very many blocks.
BLOCK_ROWS, MOST_BLOCK_ROWS = 4000, 40_000
_FOUND = pa.schema({"qid": pa.int64(), "part": pa.string(), "rid": pa.int64(), "d": pa.float64()})
_REFERENCE = "id long, v array<double>, part string, cell int, away double"
_VISITS = "id long, v array<double>, part string, cell int, bound double"


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def distances(a: np.ndarray, b: np.ndarray, metric: str) -> Iterator[tuple[int, np.ndarray]]:
    """(first row, distances of some rows of ``a`` to all of ``b``), in steps of bounded size."""
    step, columns = max(1, _STEP_BYTES // max(1, len(b) * 8)), np.ascontiguousarray(b.T)
    for start in range(0, len(a), step):
        some = a[start:start + step]
        total = np.zeros((len(some), len(b)))
        for mine, other in zip(some.T, columns):
            apart = mine[:, None] - other
            total += np.abs(apart, out=apart) if metric == "manhattan" else np.multiply(apart, apart, out=apart)
        yield start, total if metric == "manhattan" else np.sqrt(total, out=total)


def smallest(found: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of the ``k`` smallest finite values of each row, in order; of equal ones, the first columns."""
    bound = np.inf if k >= found.shape[1] else np.partition(found, k - 1, axis=1)[:, k - 1:k]
    row, column = np.nonzero((found <= np.nan_to_num(bound, nan=np.inf, posinf=np.inf)) & (found < np.inf))
    order = np.lexsort((found[row, column], row))  # keeps the columns' order where values are equal
    row, column = row[order], column[order]
    first = np.arange(len(row)) - np.searchsorted(row, row) < k
    return row[first], column[first]


def nearest_rows(a: np.ndarray, b: np.ndarray, k: int, metric: str, own: tuple[np.ndarray, np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(rows of ``a``, rows of ``b``, distances) of the ``k`` nearest rows, in steps; ties by row of ``b``.

    ``own``: first and end of the rows of ``b`` that each row of ``a`` leaves out. Euclidean distances are first estimated by a matrix
    product. Those that may be among the ``k`` smallest, rounding errors included, are then worked out in full.
    """
    most = int((own[1] - own[0]).max(initial=0))

    def leave_out(found: np.ndarray, start: int) -> None:
        first, end = own[0][start:start + len(found)], own[1][start:start + len(found)]
        for i in range(most):
            some = np.flatnonzero(first + i < end)
            found[some, first[some] + i] = np.inf

    if metric == "manhattan":
        for start, found in distances(a, b, metric):
            leave_out(found, start)
            query, row = smallest(found, k)
            yield start + query, row, found[query, row]
        return
    known, finite = np.isfinite(a).all(axis=1), np.isfinite(b).all(axis=1)
    centre = b[finite].mean(axis=0) if finite.any() else np.zeros(b.shape[1])
    near, far = np.where(known[:, None], a - centre, 0.0), np.where(finite[:, None], b - centre, 0.0)
    size, other = (near * near).sum(axis=1), (far * far).sum(axis=1)
    rounding = 16 * np.finfo(float).eps * (a.shape[1] + 2) * (size + other.max(initial=0))
    other[~finite], rounding[~known] = np.inf, np.nan  # such rows have no neighbours and are none
    turned = np.ascontiguousarray(far.T) * -2
    groups = min(len(b), max(64, 16 * k))
    step = max(1, 4 * _STEP_BYTES // (len(b) * 8))
    for start in range(0, len(a), step):
        found = near[start:start + step] @ turned
        found += other
        leave_out(found, start)
        # The k-th smallest of the minima of separate groups is no less than the k-th smallest value.
        least = found[:, :len(b) // groups * groups].reshape(len(found), -1, groups).min(axis=1)
        bound = np.partition(least, k - 1, axis=1)[:, k - 1] if k <= groups else np.full(len(found), np.inf)
        query, row = np.divmod(np.flatnonzero(found <= (bound + rounding[start:start + step])[:, None]), len(b))
        some = found[query, row] < np.inf
        query, row = query[some], row[some]
        apart = a[start + query] - b[row]
        exact = np.zeros(len(row))
        for column in apart.T:
            exact += column * column
        exact = np.sqrt(exact)
        order = np.lexsort((exact, query))  # keeps the rows' order where distances are equal
        query, row, exact = query[order], row[order], exact[order]
        first = (np.arange(len(query)) - np.searchsorted(query, query) < k) & (exact < np.inf)
        yield start + query[first], row[first], exact[first]


def _assigned(reference: DataFrame, pivots: np.ndarray, metric: str) -> DataFrame:
    """Reference rows with the cell of their nearest pivot and the distance to it."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell, away = np.zeros(batch.num_rows, dtype=np.int32), np.zeros(batch.num_rows)
            if batch.num_rows:
                for start, found in distances(_matrix(batch["v"]), pivots, metric):
                    nearest = found.argmin(axis=1)
                    cell[start:start + len(found)], away[start:start + len(found)] = nearest, found[np.arange(len(found)), nearest]
            yield pa.record_batch([batch["id"], batch["v"], batch["part"], cell, away], names=["id", "v", "part", "cell", "away"])

    return reference.mapInArrow(assign, _REFERENCE)


def _visits(query: DataFrame, cells: dict[str, dict], pivots: np.ndarray, k: int, metric: str) -> DataFrame:
    """Each query once for every cell that may hold one of its ``k`` nearest rows, none of which is farther than ``bound``.

    ``cells``: for each part the cells' distances from the pivot to its nearest rows (infinite where there are fewer) and to the farthest.
    """
    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = np.array(batch["within"].to_pylist(), dtype=object)
            vectors = _matrix(batch["v"]) if batch.num_rows else np.zeros((0, pivots.shape[1]))
            for part, cell in cells.items():
                rows = np.flatnonzero(wanted == part.split("\0")[0])
                room = max(1, 16 * _STEP_BYTES // (cell["near"].size * 8))  # fewer rows would make very small batches
                for start, found in distances(vectors[rows], pivots, metric):
                    for first in range(0, len(found), room):
                        some = found[first:first + room]
                        upper = (some[:, :, None] + cell["near"]).reshape(len(some), -1)
                        bound = np.partition(upper, k - 1, axis=1)[:, k - 1]
                        bound = bound * (1 + 1e-9) + 1e-9
                        at, target = np.nonzero(some - cell["far"] <= bound[:, None])
                        taken = batch.take(pa.array(rows[start + first + at]))
                        yield pa.record_batch([taken["id"], taken["v"], pa.array([part] * len(at), pa.string()), target.astype(np.int32), bound[at]],
                                              names=["id", "v", "part", "cell", "bound"])

    return query.mapInArrow(visit, _VISITS)


def visited_cells(query: DataFrame, reference: DataFrame, k: int, metric: str, exclude_self: bool) -> tuple[DataFrame, DataFrame]:
    """Queries with the cells that each must visit, and the reference rows with their cells."""
    found = reference.agg(F.count("*").alias("rows"), F.count_distinct("part").alias("parts")).first()
    first = reference.select("v").first()
    widest = VISIT_BYTES // (8 * max(1, len(first["v"]))) if first else 0
    pivots = max(1, min(math.ceil(math.sqrt(found["rows"] / max(found["parts"], 1)) / 2), widest))
    chosen = reference.orderBy(F.xxhash64("id"), "id").select("v").limit(pivots).collect()
    if not chosen:
        return query.select("id", "v", F.col("within").alias("part"), F.lit(0).alias("cell"), F.lit(0.0).alias("bound")).limit(0), reference.withColumn("cell", F.lit(0))
    pivots = np.unique(np.array([row["v"] for row in chosen], dtype=float), axis=0)
    held = checkpointed(_assigned(reference, pivots, metric))
    wanted = k + 1 if exclude_self else k
    nearest = Window.partitionBy("part", "cell").orderBy("away", "id")
    near = held.withColumn("at", F.row_number().over(nearest)).where(F.col("at") <= wanted).select("part", "cell", "at", "away")
    cells: dict[str, dict] = {}
    for part, cell, at, away in near.collect():  # a few rows for each cell
        of = cells.setdefault(part, {"near": np.full((len(pivots), wanted), np.inf), "far": np.full(len(pivots), -np.inf)})
        of["near"][cell, at - 1] = away
    for part, cell, far in held.groupBy("part", "cell").agg(F.max("away")).collect():  # one row for each cell
        cells[part]["far"][cell] = far
    return _visits(query, cells, pivots, wanted, metric), held


def _best(k: int, metric: str, exclude_self: bool):
    def run(queries: pa.Table, rows: pa.Table) -> pa.Table:
        tables = [_FOUND.empty_table()]
        if queries.num_rows and rows.num_rows:
            rows = rows.sort_by("id")
            qid, rid, part = queries["id"].to_numpy(), rows["id"].to_numpy(), queries["part"][0].as_py()
            bound = queries["bound"].to_numpy()
            # Rows are in id order, so ties are broken by id.
            own = np.searchsorted(rid, qid), np.searchsorted(rid, qid, "right" if exclude_self else "left")
            for query, row, away in nearest_rows(_matrix(queries["v"]), _matrix(rows["v"]), k, metric, own):
                some = away <= bound[query]
                query, row, away = query[some], row[some], away[some]
                tables.append(pa.table([qid[query], pa.array([part] * len(query), pa.string()), rid[row], away], schema=_FOUND))
        return pa.concat_tables(tables)
    return run


def knn(query: DataFrame, reference: DataFrame, k: int, id_col: str = "id", vec_col: str = "v", metric: str = "euclidean",
        exclude_self: bool = True, block_rows: int | None = None, within: str | None = None, each: str | None = None) -> DataFrame:
    """(qid, rid, d, rank) for the k nearest references of every query row, ties by smaller id.

    With ``within``, a column of both tables, neighbours share its value with the query. With ``each``, a column of ``reference``, the
    result holds the k nearest references for each of its values, which it returns as text in a column of that name.
    """
    own = F.col(within).cast("string") if within else F.lit("")
    of = F.col(each).cast("string") if each else F.lit("")
    queries = query.select(F.col(id_col).cast("long").alias("id"), F.col(vec_col).cast("array<double>").alias("v"), own.alias("within"))
    rows = reference.select(F.col(id_col).cast("long").alias("id"), F.col(vec_col).cast("array<double>").alias("v"),
                            F.concat(own, F.lit("\0"), of).alias("part"))
    visits, held = visited_cells(queries, rows, k, metric, exclude_self)
    block_rows = block_rows or min(MOST_BLOCK_ROWS, max(BLOCK_ROWS, held.count() // 32))

    def blocks(table: DataFrame, name: str) -> DataFrame | None:
        """Numbers of blocks of the cells that hold more than one; fewer cells than pivots times parts."""
        found = table.groupBy("part", "cell").count().where(F.col("count") > block_rows).collect()
        return F.broadcast(table.sparkSession.createDataFrame([(part, cell, -(-n // block_rows)) for part, cell, n in found],
                                                              f"part string, cell int, {name} int")) if found else None

    sizes = {"q": blocks(visits, "q_blocks"), "r": blocks(held, "r_blocks")}

    def dealt(table: DataFrame, mine: str, other: str, *more: str) -> DataFrame:
        """Each row in one block of its own side, beside every block of the other side."""
        for side, size in sizes.items():
            table = table.join(size, ["part", "cell"], "left").fillna(1, [f"{side}_blocks"]) if size else table.withColumn(f"{side}_blocks", F.lit(1))
        return (table.withColumn(mine, F.pmod(F.xxhash64("id"), F.col(f"{mine}_blocks")).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(f"{other}_blocks") - 1))).select("part", "cell", "q", "r", "id", "v", *more))

    key = ["part", "cell", "q", "r"]
    found = (dealt(visits, "q", "r", "bound").groupBy(*key).cogroup(dealt(held.select("id", "v", "part", "cell"), "r", "q").groupBy(*key))
             .applyInArrow(_best(k, metric, exclude_self), "qid long, part string, rid long, d double"))
    order = Window.partitionBy("qid", "part").orderBy("d", "rid")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    value = [F.substring_index("part", "\0", -1).alias(each)] if each else []
    return ranked.select("qid", "rid", "d", "rank", *value)
