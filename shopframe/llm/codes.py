"""Vectors as short codes: each part of a vector is replaced by the nearest entry of a codebook.

The nearest entry is found exactly by slicing and intersecting. For every coordinate the
entries are sorted, and each place in that order carries a mask of all entries before it. The
entries within a radius of a value are then the difference of two masks; the
intersection over all coordinates leaves few candidates, and only these are measured. An entry
found within the radius can't be beaten from outside it. Where none lies that near, the
radius grows.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopframe.llm.joins import group_key, join_groups
from shopframe.session import fresh_dir

PARTS, ENTRIES, ROUNDS, SCALE = 4, 256, 4, 1024
#: Whole numbers beyond this count as this, so that squared distances fit 64 bits.
LARGEST = 1 << 26
#: Vectors measured at a time; bounds the memory for candidates.
BLOCK = 1024


class Codebook:
    """The entries of one part position, sorted by each coordinate."""

    def __init__(self, entries: np.ndarray):
        self.entries, (n, width) = entries, entries.shape
        order = np.argsort(entries, axis=0, kind="stable").T
        self.values = np.take_along_axis(entries.T, order, 1)
        bits = np.zeros((width, n + 1, -(-n // 64)), np.uint64)
        places = np.arange(width)[:, None], np.arange(1, n + 1)[None, :], order // 64
        bits[places] = np.uint64(1) << (order % 64).astype(np.uint64)
        #: before[d, i]: the i entries that are smallest in coordinate d.
        self.before = np.bitwise_or.accumulate(bits, axis=1)
        self.squares = (entries**2).sum(1)
        #: A first radius: the entries' mean distance from zero.
        self.radius = 1 + int(np.sqrt(self.squares.mean())) if n else 1

    def within(self, vectors: np.ndarray, radius: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (row, entry) that differ by at most the row's radius in every coordinate, in order."""
        masks = np.full((len(vectors), self.before.shape[2]), ~np.uint64(0))
        for values, before, x in zip(self.values, self.before, vectors.T, strict=True):
            masks &= before[np.searchsorted(values, x + radius, "right")] ^ before[np.searchsorted(values, x - radius, "left")]
        return np.nonzero(np.unpackbits(masks.view(np.uint8), axis=1, count=len(self.entries), bitorder="little"))

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of each vector, the lowest of equals, and its squared distance."""
        best, error = np.zeros(len(vectors), np.int64), np.zeros(len(vectors), np.int64)
        for start in range(0, len(vectors), BLOCK):
            open_ = np.arange(start, min(start + BLOCK, len(vectors)))
            radius = np.full(len(open_), self.radius)
            while len(open_):
                row, entry = self.within(vectors[open_], radius)
                here = vectors[open_]
                away = (here**2).sum(1)[row] + self.squares[entry] - 2 * (here @ self.entries.T)[row, entry]
                found, first = np.unique(row, return_index=True)
                least = np.full(len(open_), -1)
                if len(found):
                    least[found] = np.minimum.reduceat(away, first)
                    hit = np.flatnonzero(away == least[row])
                    rows, first = np.unique(row[hit], return_index=True)
                    best[open_[rows]], error[open_[rows]] = entry[hit[first]], least[rows]
                # No entry outside the radius is nearer than the radius.
                left = (least < 0) | (least > radius**2)
                radius = np.where(least < 0, 2 * radius, np.ceil(np.sqrt(np.maximum(least, 0))).astype(np.int64) + 1)[left]
                open_ = open_[left]
        return best, error


def _whole(column: pa.Array, width: int) -> np.ndarray:
    """floor(SCALE * x) of every vector as (vector, part, position); shorter vectors end in zeros."""
    sizes = pc.list_value_length(column).to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(column), PARTS * width), np.int64)
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    row = np.repeat(np.arange(len(column)), sizes)
    at = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out[row, at] = np.clip(np.floor(values * SCALE), -LARGEST, LARGEST)
    return out.reshape(len(column), PARTS, width)


def usable(vectors: DataFrame) -> DataFrame:
    """Rows whose ``embedding`` is not null and has only finite components."""
    finite = F.forall("embedding", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))), F.lit(False)))
    return vectors.where(F.col("embedding").isNotNull() & finite)


def fit_codebooks(vectors: DataFrame, width: int) -> np.ndarray:
    """Codebooks (part, entry, position), refined from the parts of the vectors with the smallest ids.

    In each round every task adds up the parts nearest to each entry; Spark adds up the tasks' sums.
    Only the sums, one row per entry, reach the driver.
    """
    first = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").limit(ENTRIES).toArrow()["embedding"].combine_chunks()
    books = _whole(first, width).transpose(1, 0, 2).copy()

    def add_up(batches: Iterator[pa.RecordBatch], books: np.ndarray) -> Iterator[pa.RecordBatch]:
        index = [Codebook(book) for book in books]
        sums, counts = np.zeros_like(books), np.zeros(books.shape[:2], np.int64)
        for batch in batches:
            rows = _whole(batch["embedding"], width)
            for part, book in enumerate(index):
                best, _ = book.nearest(rows[:, part])
                np.add.at(sums[part], best, rows[:, part])
                np.add.at(counts[part], best, 1)
        part, entry = np.nonzero(counts)
        yield pa.record_batch(
            {"part": part, "entry": entry, "n": counts[part, entry], "sums": pa.array(list(sums[part, entry]), pa.list_(pa.int64()))}
        )

    for _ in range(ROUNDS):
        now = books.copy()
        sums = vectors.select("embedding").mapInArrow(lambda b, now=now: add_up(b, now), "part long, entry long, n long, sums array<long>")
        total = [F.sum(F.col("sums")[i]) for i in range(width)]
        for row in sums.groupBy("part", "entry").agg(F.sum("n").alias("n"), F.array(*total).alias("sums")).collect():
            books[row.part, row.entry] = [value // row.n for value in row.sums]
    return books


def compress(vectors: DataFrame) -> DataFrame:
    """vec_id, code, error, label_error and codebooks_sha256 of every usable vector.

    ``vectors`` has vec_id, embedding and label; other columns are left out. Components become whole
    numbers, floor(1024 * x), and vectors are cut in four equal parts. ``code`` names each
    part's entry in two hex digits, ``error`` is the squared distance to the entries, and label_error adds it up over a
    label, null being one. Vectors that are null or hold a null or non-finite component are dropped.
    Vectors shorter than the longest one end in zeros. Repeated and null ids are kept. An empty table
    gives an empty result. Components beyond 65,536 count as that.
    """
    rows = usable(vectors).select("vec_id", "label", "embedding")
    width = max(1, -(-(rows.agg(F.max(F.size("embedding"))).first()[0] or 0) // PARTS))
    books = fit_codebooks(rows, width)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = [Codebook(book) for book in books]
        for batch in batches:
            parts = _whole(batch["embedding"], width)
            found = [book.nearest(parts[:, i]) for i, book in enumerate(index)]
            codes = np.stack([best for best, _ in found], 1).astype(np.uint8)
            yield pa.record_batch(
                {
                    "vec_id": batch["vec_id"], "label": batch["label"],
                    "code": pa.array([code.tobytes().hex() for code in codes], pa.string()),
                    "error": sum(error for _, error in found),
                }
            )

    path = fresh_dir(vectors.sparkSession, "codes")
    named = rows.withColumn("label", group_key("label"))
    named.mapInArrow(encode, f"vec_id {rows.schema['vec_id'].dataType.simpleString()}, label string, code string, error long").write.parquet(path)
    coded = vectors.sparkSession.read.parquet(path)
    digest = sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return join_groups(coded, coded.groupBy("label").agg(F.sum("error").alias("label_error")), "label").select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
