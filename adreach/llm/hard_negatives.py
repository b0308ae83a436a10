"""Hard negatives by exact inner-product search over R-trees packed by sort-tile-recursive (STR) order.

Vectors are dealt to tasks by ranges of their labels and first components.
Each task tiles its rows into leaves, sorting by one coordinate after the
other, and a leaf and each group of leaves get the smallest box around their
rows. A box bounds every coordinate, and so the inner product of an anchor
with anything inside. Anchors visit the tree through a queue, most promising
box first; boxes whose scores lie outside an anchor's windows, or strictly
below the worst result it keeps, are passed over.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adreach.llm.storage import stored

LEAF_ROWS = 256
FAN_OUT = 16  # leaves in a group
TREE_ROWS = 1 << 17  # rows in one tree: what a task holds at a time
QUEUE_ANCHORS = 1024  # anchors that share one queue
ROUND_ANCHORS = 1 << 15  # anchors sent to all tasks at a time, however many there are
LARGEST = 1 << 26  # of a scaled component, so that scores stay whole numbers below 2^63
NONE = np.iinfo(np.int64).min
HITS = "anchor_id long, slot int, score long, vec_id long"


def whole_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """Usable rows (vec_id, label, codes), the components scaled and rounded down in ``codes``.

    Rows in which the id, the label, the vector or a component is missing or
    a component is not finite are left out. Of several rows with one id the
    one with the least label and vector counts. Shorter vectors are filled up
    with zeros. Scaled components beyond 2^26 count as that.
    """
    length = vectors.agg(F.max(F.size("embedding"))).first()[0] or 0
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite)
    bound = F.lit(float(LARGEST))
    codes = F.transform("embedding", lambda x: F.greatest(F.least(x.cast("double") * scale, bound), -bound))
    codes = F.transform(codes, lambda x: F.floor(x).cast("int"))
    codes = F.concat(codes, F.array_repeat(F.lit(0), F.lit(length) - F.size("embedding")))
    row = F.struct(F.col("label").cast("long").alias("label"), codes.alias("codes"))
    return usable.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min(row).alias("row")).select("vec_id", "row.*")


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Lists of equal length as the rows of a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1 if len(column) and len(column[0]) else 0)


def _trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Consecutive batches, put together to tables of about ``TREE_ROWS`` rows."""
    waiting, size = [], 0
    for batch in batches:
        waiting.append(batch)
        size += len(batch)
        if size >= TREE_ROWS:
            yield pa.Table.from_batches(waiting)
            waiting, size = [], 0
    if size:
        yield pa.Table.from_batches(waiting)


def tiles(rows: np.ndarray, coordinates: list[np.ndarray]) -> Iterator[np.ndarray]:
    """Deal ``rows`` to leaves: sort by the first coordinate, cut into slabs, and tile each slab by the others."""
    leaves = math.ceil(len(rows) / LEAF_ROWS)
    if leaves <= 1:
        yield rows
        return
    slabs = math.ceil(leaves ** (1 / len(coordinates)))
    size = math.ceil(leaves / slabs) * LEAF_ROWS if len(coordinates) > 1 else LEAF_ROWS
    rows = rows[np.argsort(coordinates[0][rows], kind="stable")]
    for start in range(0, len(rows), size):
        slab = rows[start : start + size]
        yield from tiles(slab, coordinates[1:]) if len(coordinates) > 1 else [slab]


def packed(vectors: DataFrame) -> DataFrame:
    """The rows of :func:`whole_vectors`, stored leaf by leaf with the leaf's number."""

    def tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = 0
        for table in _trees(batches):
            codes = _matrix(table["codes"])
            widest = np.argsort(-codes.std(axis=0), kind="stable")[:3]
            found = list(tiles(np.arange(len(codes)), [table["label"].to_numpy(), *codes[:, widest].T]))
            leaf = np.repeat(np.arange(last, last + len(found)), [len(rows) for rows in found])
            last += len(found)
            yield from table.take(pa.array(np.concatenate(found))).append_column("leaf", pa.array(leaf)).to_batches()

    near = ["label", *[F.get("codes", F.lit(i)) for i in (0, 1)], "vec_id"]
    dealt = vectors.repartitionByRange(*near).mapInArrow(tile, "vec_id long, label long, codes array<int>, leaf long")
    return stored(dealt, "packed_vectors")


def _exact(largest: int) -> type:
    """The fastest type that holds whole numbers up to ``largest`` exactly."""
    return np.float32 if largest < 1 << 24 else np.float64 if largest < 1 << 53 else np.int64


class Search:
    """The best ``k`` rows of each anchor in each of its score windows (``low`` to ``high``, a column for each slot).

    Rows of the anchor's own label count if ``same``, else those of other
    labels. Higher scores come first, then smaller ids.
    """

    def __init__(self, ids, labels, codes, low, high, k: int, same: bool):
        self.ids, self.labels, self.codes, self.high = ids, labels, codes, high
        self.k, self.same = k, same
        self.worst = np.where(low > high, np.iinfo(np.int64).max, low)  # a score must reach it to count
        self.found = [np.empty((3, 0), np.int64)]  # query, score and id
        self.waiting = 0

    def visit(self, ids: np.ndarray, labels: np.ndarray, codes: np.ndarray, leaf: np.ndarray) -> None:
        """Search one tree, given its rows in the order of their leaves."""
        starts = np.flatnonzero(np.concatenate(([True], leaf[1:] != leaf[:-1])))
        largest = int(np.abs(self.codes).max(initial=0)) * int(np.abs(codes).max(initial=0)) * codes.shape[1]
        kind = _exact(largest)
        anchors, rows = self.codes.astype(kind), codes.astype(kind)
        boxes = (
            np.minimum.reduceat(rows, starts), np.maximum.reduceat(rows, starts),
            np.minimum.reduceat(labels, starts), np.maximum.reduceat(labels, starts),
        )  # fmt: off
        firsts = np.arange(0, len(starts), FAN_OUT)
        groups = [(np.minimum, np.maximum)[i % 2].reduceat(side, firsts) for i, side in enumerate(boxes)]
        ends = np.append(starts[1:], len(ids))
        positive, negative = np.maximum(anchors, 0), np.minimum(anchors, 0)

        def bounds(low, high, *_):
            return positive @ high.T + negative @ low.T, positive @ low.T + negative @ high.T

        queue: list[tuple[float, int, int]] = []  # least negated bound first, then group (0) or leaf (1) and its number
        known: dict[tuple[int, int], tuple] = {}

        def add(level: int, numbers: range, sides) -> None:
            upper, lower = bounds(*sides)
            for i, number in enumerate(numbers):
                box = (upper[:, i], lower[:, i], sides[2][i], sides[3][i])
                wanting = self._wanting(*box)
                if len(wanting):
                    known[level, number] = box
                    heapq.heappush(queue, (-float(box[0][wanting].max()), level, number))

        add(0, range(len(firsts)), groups)
        while queue:
            _, level, number = heapq.heappop(queue)
            wanting = self._wanting(*known.pop((level, number)))
            if not len(wanting):
                continue
            if level == 0:
                inside = slice(number * FAN_OUT, min((number + 1) * FAN_OUT, len(starts)))
                add(1, range(inside.start, inside.stop), [side[inside] for side in boxes])
            else:
                part = slice(starts[number], ends[number])
                self._score(wanting, anchors[wanting] @ rows[part].T, ids[part], labels[part])

    def _wanting(self, upper, lower, first_label, last_label) -> np.ndarray:
        """Anchors for which something in a box may count."""
        if self.same:
            fits = (self.labels >= first_label) & (self.labels <= last_label)
        else:
            fits = (self.labels != first_label) | (self.labels != last_label)
        return np.flatnonzero(fits & (upper >= self.worst.min(axis=1)) & (lower <= self.high.max(axis=1)))

    def _score(self, anchors, scores, ids, labels) -> None:
        scores = scores.astype(np.int64)
        own = self.labels[anchors, None] == labels
        fits = own & (self.ids[anchors, None] != ids) if self.same else ~own
        for slot in range(self.high.shape[1]):
            inside = fits & (scores >= self.worst[anchors, slot, None]) & (scores <= self.high[anchors, slot, None])
            if ids.size > self.k:
                # More than k rows of this leaf may fit; those below the k-th best of them cannot stay.
                crowded = np.flatnonzero(inside.sum(axis=1) > self.k)
                best = np.where(inside[crowded], scores[crowded], NONE)
                inside[crowded] &= scores[crowded] >= np.partition(best, -self.k, axis=1)[:, -self.k, None]
            a, r = np.nonzero(inside)
            if len(a):
                self.found.append(np.stack([anchors[a] * self.high.shape[1] + slot, scores[a, r], ids[r]]))
                self.waiting += len(a)
        if self.waiting > self.high.size * self.k // 4:
            self._settle()

    def _settle(self) -> None:
        """Keep the best ``k`` of each query, and raise its mark to the worst of them."""
        query, score, ids = np.concatenate(self.found, axis=1)
        order = np.lexsort((ids, -score, query))
        query, score, ids = query[order], score[order], ids[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        last = rank == self.k - 1
        self.worst.reshape(-1)[query[last]] = score[last]
        self.found, self.waiting = [np.stack([query, score, ids])[:, rank < self.k]], 0

    def results(self) -> pa.RecordBatch:
        self._settle()
        query, score, ids = self.found[0]
        anchor, slot = np.divmod(query, self.high.shape[1])
        columns = [self.ids[anchor], slot.astype(np.int32), score, ids]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor_id", "slot", "score", "vec_id"])


def search(tree: DataFrame, anchors: pa.Table, low: np.ndarray, high: np.ndarray, k: int, same: bool) -> DataFrame:
    """The best ``k`` rows of the whole tree for each anchor and slot, with their rank from 1.

    ``anchors`` go to every task, so there may be ``ROUND_ANCHORS`` at most.
    """
    arrays = (anchors["vec_id"].to_numpy(), anchors["label"].to_numpy(), _matrix(anchors["codes"]), low, high)
    sent = tree.sparkSession.sparkContext.broadcast(arrays)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = range(0, len(sent.value[0]), QUEUE_ANCHORS)
        searches = [Search(*[a[i : i + QUEUE_ANCHORS] for a in sent.value], k, same) for i in parts]
        for rows in _trees(batches):
            leaves = rows["vec_id"].to_numpy(), rows["label"].to_numpy(), _matrix(rows["codes"]), rows["leaf"].to_numpy()
            for one in searches:
                one.visit(*leaves)
        for one in searches:
            yield one.results()

    best = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id")
    found = tree.select("vec_id", "label", "codes", "leaf").mapInArrow(run, HITS)
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 10, window: tuple[int, int] = (30, 90), scale: int = 256
) -> DataFrame:
    """For each anchor and each of its positives, the best rows of other labels that are not too close.

    ``vectors`` has vec_id, embedding and label; rows that satisfy ``anchor``
    are the anchors. An anchor's positives are its best ``positives`` other
    rows of the same label. Negatives are rows of other labels whose score is
    between the two percentages of ``window`` of the positive's. The score is
    the inner product of the vectors as whole numbers, see
    :func:`whole_vectors`, which also says what becomes of unusable and
    repeated rows; ties go to the smaller id. Returns anchor_id, positive_id,
    rank, negative_id, positive_score and negative_score. Positives without a
    negative in their window have no row.

    Anchors are searched in rounds of bounded size, each against all rows.
    """
    spark = vectors.sparkSession
    tree = packed(whole_vectors(vectors, scale))
    chosen = tree.where(anchor)
    rounds = max(1, math.ceil(chosen.count() / (0.9 * ROUND_ANCHORS)))
    done = []
    for number in range(rounds):
        block = chosen.where(F.pmod(F.xxhash64("vec_id"), F.lit(rounds)) == number).select("vec_id", "label", "codes").toArrow()
        whole = np.full((len(block), 1), NONE + 1), np.full((len(block), 1), np.iinfo(np.int64).max - 1)
        near = stored(search(tree, block, *whole, positives, same=True), "positives")
        near = near.select("anchor_id", (F.col("rank") - 1).alias("slot"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
        low, high = _windows(near.toArrow(), block["vec_id"].to_numpy(), positives, window)
        far = search(tree, block, low, high, negatives, same=False)
        far = far.withColumnsRenamed({"vec_id": "negative_id", "score": "negative_score"})
        columns = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
        done.append(stored(far.join(near, ["anchor_id", "slot"]).select(*columns), "hard_negatives"))
    return reduce(DataFrame.unionByName, done)


def _windows(near: pa.Table, anchors: np.ndarray, positives: int, window: tuple[int, int]) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest score of a negative for each anchor and positive; an empty window where there is none."""
    low, high = np.ones((len(anchors), positives), np.int64), np.zeros((len(anchors), positives), np.int64)
    order = np.argsort(anchors)
    at = order[np.searchsorted(anchors, near["anchor_id"].to_numpy(), sorter=order)], near["slot"].to_numpy()
    score = near["positive_score"].to_numpy()
    low[at], high[at] = -(-window[0] * score // 100), window[1] * score // 100
    return low, high
