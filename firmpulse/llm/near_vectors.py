"""Near-duplicate embeddings: spherical k-means cells, compared in blocks.

Equal vectors are merged first. Each of the others goes to the cell of its
nearest centroid and, unless that is out of reach of any link, to the second
nearest. Two vectors are compared in the cells they share, by one matrix
product per block, so each vector travels at most twice however large the table
is; a pair can be missed only if its two ends share neither cell. On tables
made of groups of near copies more than 99.9 % of the links are found.

A block reports how many links each vector has and one link to its group's
smallest id, never the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from firmpulse.llm.components import components
from firmpulse.llm.storage import use_checkpoints
from firmpulse.llm.text import mix

SAMPLE_ROWS = 40_000  # vectors from which centroids are learned
CELL_ROWS = 2000
MAX_CELLS = 4096
BLOCK_NUMBERS = 1 << 22  # numbers in one block of a cell: 32 MB as doubles
_STRIP_PRODUCTS = 1 << 22


def unit_rows(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``column`` that are vectors of ``width`` finite numbers, not all zero: places, and unit vectors."""
    right = pc.fill_null(pc.equal(pc.list_value_length(column), width), False)
    at = np.flatnonzero(right.to_numpy(zero_copy_only=False))
    flat = column.take(pa.array(at)).flatten().to_numpy(zero_copy_only=False)
    raw = np.asarray(flat, dtype=np.float64).reshape(len(at), width)
    largest = np.abs(raw).max(axis=1, initial=0.0)
    good = np.isfinite(largest) & (largest > 0)
    raw = raw[good] / largest[good, None]
    return at[good], raw / np.linalg.norm(raw, axis=1, keepdims=True)


def spherical_kmeans(units: np.ndarray, cells: int, rounds: int = 12, seed: int = 3) -> np.ndarray:
    """``cells`` unit centroids of unit vectors."""
    rng = np.random.default_rng(seed)
    centres = units[rng.choice(len(units), min(cells, len(units)), replace=False)]
    for _ in range(rounds):
        home = (units @ centres.T).argmax(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, home, units)
        norm = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norm > 1e-9, sums / np.maximum(norm, 1e-9), centres)
    return np.unique(centres, axis=0)


def cells_of(units: np.ndarray, centres: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Nearest cell of each vector, and the second nearest or -1.

    The second is left out if its border is so far away that the other end of
    any link across it would be close enough to come here.
    """
    home, second = np.zeros(len(units), np.int32), np.full(len(units), -1, np.int32)
    if len(centres) < 2:
        return home, second
    margin = np.sqrt(2 - 2 * threshold) / 2 + 1e-9  # of two linked vectors, one is that close to the border between them
    for at in range(0, len(units), 4096):
        part = slice(at, at + 4096)
        near = units[part] @ centres.T
        rows = np.arange(len(near))
        home[part] = near.argmax(1)
        best = near[rows, home[part]]
        near[rows, home[part]] = -np.inf
        other = near.argmax(1)
        apart = np.linalg.norm(centres[home[part]] - centres[other], axis=1)
        second[part] = np.where(best - near[rows, other] <= margin * apart, other, -1)
    return home, second


def smallest_reachable(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each of ``n`` nodes the smallest node reachable over the links ``i, j``."""
    label = np.arange(n)
    while True:
        new = label.copy()
        np.minimum.at(new, i, label[j])
        np.minimum.at(new, j, label[i])
        new = new[new]
        if (new == label).all():
            return label
        label = new


def block_links(units: np.ndarray, copies: np.ndarray, other: np.ndarray, side: np.ndarray, cell: int, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Links of each vector (copies counted) and the first vector of its group, between both sides or within one.

    ``other`` is each vector's other cell, -1 if it has none. Two vectors that
    share both cells are linked in the lower one only.
    """
    n, label = np.zeros(len(units), np.int64), np.arange(len(units))
    within = not side.any()
    left, right = np.flatnonzero(side == 0), np.arange(len(units)) if within else np.flatnonzero(side == 1)
    strip = max(1, _STRIP_PRODUCTS // max(1, len(right)))
    for at in range(0, len(left), strip):
        rows = left[at : at + strip]
        columns = right[at + 1 :] if within else right
        hit = units[rows] @ units[columns].T >= threshold
        if within:
            hit &= columns > rows[:, None]
        some = hit.any(1)
        rows, hit = rows[some], hit[some]
        some = hit.any(0)
        columns, hit = columns[some], hit[:, some]
        hit &= (other[rows][:, None] != other[columns]) | (other[columns] < 0) | (other[columns] > cell)
        weight = hit.astype(float)
        n[rows] += (weight @ copies[columns]).astype(np.int64)
        n[columns] += (copies[rows] @ weight).astype(np.int64)
        i, j = np.nonzero(hit & (label[rows][:, None] != label[columns]))
        if len(i):
            label = smallest_reachable(len(units), label[rows[i]], label[columns[j]])[label]
    return n, label


def _vectors_by_width(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each length of vectors in ``column``: the length, places of the usable ones and their unit vectors."""
    widths = pc.list_value_length(column).to_numpy(zero_copy_only=False)
    for width in np.unique(widths[widths > 0]).astype(int):
        at, units = unit_rows(column, int(width))
        if len(at):
            yield int(width), at, units


def learn_cells(sample: pa.Array, n_rows: int) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Centroids for each length of vectors, and the number of blocks of each cell, from a sample of ``n_rows`` vectors."""
    found = {}
    for width, _, units in _vectors_by_width(sample):
        share = n_rows / len(sample)
        centres = spherical_kmeans(units, min(MAX_CELLS, 1 + int(len(units) * share) // CELL_ROWS))
        rows = np.zeros(len(centres))
        for cells in cells_of(np.unique(units, axis=0), centres, 0.0):
            rows += np.bincount(cells[cells >= 0], minlength=len(centres)) * share
        found[width] = centres, np.maximum(1, np.ceil(rows * width / BLOCK_NUMBERS)).astype(np.int64)
    return found


def near_vectors(vectors: DataFrame, threshold: float = 0.95, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Links of cosine ``threshold`` or more among all rows, in double precision.

    Returns ``id_column``, ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest id reachable) and ``kept`` (true for that one)
    for every row. Rows whose id or vector is null, whose vector is empty, zero
    or holds null or non-finite numbers link with nothing; vectors of different
    length never link. Rows that repeat an id and its vector count as vectors of
    their own. Centroids come from about ``SAMPLE_ROWS`` vectors; every vector is compared.
    """
    use_checkpoints(vectors.sparkSession)
    vectors = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector"))
    if vectors.schema["vector"].dataType != T.ArrayType(T.FloatType()):
        vectors = vectors.withColumn("vector", F.col("vector").cast("array<double>"))
    id_type, item = vectors.schema["id"].dataType, np.float32 if "float" in vectors.schema["vector"].dataType.simpleString() else np.float64
    usable = vectors.where(F.col("id").isNotNull() & (F.size("vector") > 0))
    n_rows = usable.count()
    slot = F.pmod(F.xxhash64("id", "vector"), F.lit(1 << 30))
    sample = usable.where(slot < int(min(1.0, SAMPLE_ROWS / max(n_rows, 1)) * (1 << 30))).limit(2 * SAMPLE_ROWS).select("vector").toArrow()
    cells = learn_cells(sample["vector"].combine_chunks(), n_rows) if len(sample) else {}

    # Two hashes name a vector where the vector itself would have to travel.
    names = [F.xxhash64("vector").alias("name_a"), F.xxhash64(F.lit(1), "vector").alias("name_b")]
    merged = usable.groupBy("vector").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"))
    merged = merged.select("vector", "id", "copies", *[F.when(F.col("copies") > 1, name).alias(f"name_{k}") for k, name in zip("ab", names)])
    dealt = T.StructType.fromDDL("width int, cell int, low int, high int, side int, other int, home boolean, copies long, name_a long, name_b long, raw binary")
    dealt.add(T.StructField("id", id_type))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Send each vector to its cells, there to every pair of blocks that has its own."""
        for batch in batches:
            for width, at, units in _vectors_by_width(batch.column(0)):
                centres, blocks = cells.get(width, (units[:0], np.ones(1, np.int64)))
                home, second = cells_of(units, centres, threshold)
                flat = batch.column(0).take(pa.array(at)).flatten().to_numpy().astype(item)
                offsets = np.arange(len(at) + 1, dtype=np.int32) * (width * flat.itemsize)
                raw = pa.Array.from_buffers(pa.binary(), len(at), [None, pa.py_buffer(offsets), pa.py_buffer(flat)])
                row = np.concatenate([np.arange(len(at)), np.flatnonzero(second >= 0)])
                cell = np.concatenate([home, second[second >= 0]])
                other = np.concatenate([second, home[second >= 0]])
                is_home = np.arange(len(row)) < len(at)
                times = blocks[cell]
                spread = (mix(units.view(np.uint64).sum(1)) >> np.uint64(1)).astype(np.int64)  # like vectors fall into different blocks
                own = np.repeat(spread[row] % times, times)
                partner = np.arange(len(own)) - np.repeat(np.cumsum(times) - times, times)
                row, cell, other, is_home = (np.repeat(x, times) for x in (row, cell, other, is_home))
                source = pa.array(at[row])
                columns = [np.full(len(row), width, np.int32), cell, np.minimum(own, partner), np.maximum(own, partner), own > partner, other]
                arrays = [pa.array(np.asarray(c, np.int32)) for c in columns] + [pa.array(is_home)]
                arrays += [batch.column(k).take(source) for k in (2, 3, 4)] + [raw.take(pa.array(row)), batch.column(1).take(source)]
                yield pa.RecordBatch.from_arrays(arrays, names=dealt.names)

    found = T.StructType([T.StructField("id", id_type), T.StructField("n", T.LongType()), T.StructField("least", id_type)])
    for name in ("copies", "name_a", "name_b"):
        found.add(name, T.LongType())

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        units = np.frombuffer(b"".join(table["raw"].to_pylist()), dtype=item).reshape(len(table), -1).astype(float)
        units /= np.abs(units).max(1, keepdims=True)
        units /= np.linalg.norm(units, axis=1, keepdims=True)
        copies, side, other = (table[c].to_numpy() for c in ("copies", "side", "other"))
        across = table["low"][0].as_py() != table["high"][0].as_py()
        if across and side.min() == side.max():  # one of the two blocks is empty
            n, least = np.zeros(len(table), np.int64), np.arange(len(table))
        else:
            n, least = block_links(units, copies, other, side, table["cell"][0].as_py(), threshold)
        # Merged copies are reported once, where their vector is at home and its block meets itself.
        told = (copies > 1) & table["home"].to_numpy() & (not across)
        rows = pa.array(np.flatnonzero((n > 0) | told))
        columns = {"id": table["id"].take(rows), "n": pa.array(n).take(rows), "least": table["id"].take(pa.array(least).take(rows))}
        mask = pa.array(~told).take(rows)
        for name in ("copies", "name_a", "name_b"):
            columns[name] = pc.if_else(mask, pa.scalar(None, pa.int64()), table[name].combine_chunks().take(rows))
        return pa.table(columns)

    links = merged.mapInArrow(deal, dealt).groupBy("width", "cell", "low", "high").applyInArrow(compare, found).checkpoint()
    counts = links.groupBy(F.col("id").alias("counted")).agg(F.sum("n").alias("n"))
    groups = components(links.where("n > 0").select("id", "least"))
    groups = counts.join(groups, F.col("counted") == F.col("node"), "left").select("counted", "n", F.coalesce("component", "counted").alias("component"))
    copied = links.where("copies > 1").select(F.col("id").alias("first_id"), "copies", F.col("name_a").alias("a"), F.col("name_b").alias("b"))
    named = vectors.select("id", *names).join(copied, (F.col("name_a") == F.col("a")) & (F.col("name_b") == F.col("b")) & F.col("id").isNotNull(), "left")
    named = named.select("id", F.coalesce("first_id", "id").alias("stands_for"), F.coalesce(F.col("copies") - 1, F.lit(0)).alias("own_copies"))
    component = F.coalesce("component", "stands_for")
    return named.join(groups, F.col("stands_for") == F.col("counted"), "left").select(
        F.col("id").alias(id_column),
        (F.coalesce("n", F.lit(0)) + F.col("own_copies")).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"),
    )
