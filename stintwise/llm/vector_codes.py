"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

Entries are found by following lists of neighbours. Each entry has the others in order of
their distance from it. A search walks along the list of the nearest entry so far, goes over
to the list of any entry that proves nearer, and ends where the list is farther than twice
the distance to the best: by the triangle inequality nothing behind can be nearer.
Components are whole numbers, so codebooks and errors don't depend on the order of the rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stintwise.llm.frames import stored

SCALE = 4096
LARGEST = 1 << 26


@dataclass(frozen=True)
class Codebooks:
    """``entries[part, entry, position]`` as whole numbers of ``1 / SCALE``."""
    entries: np.ndarray

    def sha256(self) -> str:
        """Hash of all components in decimal, joined by commas."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def whole_vectors(batch: pa.RecordBatch, width: int) -> np.ndarray:
    """Column ``embedding`` of a batch in whole numbers, one row for each vector."""
    values = batch.column("embedding").flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    whole = np.floor(values * SCALE)
    if len(whole) and np.abs(whole).max() > LARGEST:
        raise ValueError(f"components must lie within {LARGEST // SCALE} of 0")
    return whole.astype(np.int64).reshape(-1, width)


def nearest(vectors: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each vector and part, the nearest entry and its squared distance.

    Of entries at the same distance the lower number wins. All searches go on side by side.
    """
    n_parts, n_entries, width = entries.shape
    between = ((entries[:, :, None] - entries[:, None]) ** 2).sum(axis=-1)
    lists = np.argsort(between, axis=-1, kind="stable")
    along = np.take_along_axis(between, lists, axis=-1)

    x = vectors.reshape(-1, width)
    part = np.tile(np.arange(n_parts), len(vectors))
    best = np.zeros(len(x), np.int64)
    error = ((x - entries[part, 0]) ** 2).sum(axis=1)
    visited = np.zeros((len(x), n_entries), bool)
    visited[:, 0] = True
    place = np.zeros(len(x), np.int64)
    open_ = np.arange(len(x) if n_entries > 1 else 0)
    while len(open_):
        at = part[open_], best[open_], place[open_]
        within = along[at] <= 4 * error[open_]  # squares: twice the distance
        open_, entry = open_[within], lists[at][within]
        place[open_] += 1
        new = ~visited[open_, entry]
        some, entry = open_[new], entry[new]
        visited[some, entry] = True
        off = ((x[some] - entries[part[some], entry]) ** 2).sum(axis=1)
        nearer = (off < error[some]) | ((off == error[some]) & (entry < best[some]))
        moved = some[nearer]
        best[moved], error[moved], place[moved] = entry[nearer], off[nearer], 0
        open_ = open_[place[open_] < n_entries]
    return best.reshape(-1, n_parts), error.reshape(-1, n_parts)


def usable(vectors: DataFrame) -> DataFrame:
    """Rows whose vector is neither null nor holds a null, NaN or infinite component."""
    return vectors.where(F.col("embedding").isNotNull() & ~F.coalesce(F.exists(
        "embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))), F.lit(True)))


def train(vectors: DataFrame, n_parts: int = 8, n_entries: int = 16,
          n_rounds: int = 6) -> Codebooks | None:
    """Codebooks for the usable rows of (vec_id, embedding); None if there are none.

    They begin as the vectors with the smallest ids and move to the mean of their parts in
    each round over all rows. Entries that no part is nearest to stay. What reaches the
    driver has the size of the codebooks.
    """
    kept = usable(vectors).select("vec_id", "embedding")
    first = kept.orderBy("vec_id", "embedding").limit(n_entries).toArrow()
    if not len(first):
        return None
    width = len(first["embedding"][0])
    if width % n_parts:
        raise ValueError(f"vectors of {width} components don't have {n_parts} equal parts")
    entries = whole_vectors(first.combine_chunks().to_batches()[0], width).reshape(
        -1, n_parts, width // n_parts).transpose(1, 0, 2)
    shape = entries.shape

    def summed(batches: Iterator[pa.RecordBatch], entries: np.ndarray) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros(shape, np.int64), np.zeros(shape[:2], np.int64)
        for batch in batches:
            whole = whole_vectors(batch, width)
            code, _ = nearest(whole, entries)
            at = np.arange(n_parts), code
            np.add.at(sums, at, whole.reshape(len(whole), n_parts, -1))
            np.add.at(counts, at, 1)
        if counts.any():
            yield pa.RecordBatch.from_pydict({
                "cell": np.arange(sums.size), "total": sums.ravel(),
                "n": np.repeat(counts.ravel(), shape[2])})

    for _ in range(n_rounds):
        cells = (kept.select("embedding")
                 .mapInArrow(lambda batches, e=entries: summed(batches, e),
                             "cell long, total long, n long")
                 .groupBy("cell").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
                 .toArrow().sort_by("cell"))
        total, n = (cells[c].to_numpy().reshape(shape) for c in ("total", "n"))
        entries = np.where(n > 0, total // np.maximum(n, 1), entries)
    return Codebooks(entries)


def encode(vectors: DataFrame, codebooks: Codebooks | None) -> DataFrame:
    """(vec_id, label, code, error) for the usable rows of (vec_id, embedding, label).

    ``code`` has two hexadecimal digits for each part, ``error`` is the squared distance
    from the vector to its entries. Repeated rows stay.
    """
    kept = usable(vectors).select("vec_id", "label", "embedding")

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches if codebooks else []:
            n_parts, _, width = codebooks.entries.shape
            code, error = nearest(whole_vectors(batch, n_parts * width), codebooks.entries)
            yield pa.RecordBatch.from_pydict({
                "vec_id": batch.column("vec_id"), "label": batch.column("label"),
                "code": [row.tobytes().hex() for row in code.astype(np.uint8)],
                "error": error.sum(axis=1)})

    ids, labels = (kept.schema[c].dataType.simpleString() for c in ("vec_id", "label"))
    return kept.mapInArrow(coded, f"vec_id {ids}, label {labels}, code string, error long")


def compress(vectors: DataFrame, n_parts: int = 8, n_entries: int = 16,
             n_rounds: int = 6) -> DataFrame:
    """(vec_id, code, error, label_error, codebooks_sha256) for every usable vector.

    ``label_error`` adds up the errors of all vectors with the same label; those without a
    label count as one group. Vectors that are null or hold null or non-finite components
    are left out, repeated rows and null ids stay, ties go to the lower entry, and an empty
    table gives no rows. All vectors have the same length, a multiple of ``n_parts``.
    """
    codebooks = train(vectors, n_parts, n_entries, n_rounds)
    codes = stored(encode(vectors, codebooks), "vector-codes")
    totals = codes.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed(
        "label", "_label")
    return codes.join(totals, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", "code", "error", "label_error",
        F.lit(codebooks.sha256() if codebooks else None).cast("string").alias("codebooks_sha256"))
