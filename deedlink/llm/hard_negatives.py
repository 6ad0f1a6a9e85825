"""Hard negatives: for an anchor and a near row of its label, rows of other labels that come almost as close.

Scores are inner products of whole numbers, searched by Fagin's threshold
algorithm. A block of rows is sorted once for each dimension. Rows are taken in
the order in which they appear in any of the sorted lists, from both ends, and
their scores computed in full. The values that the lists have reached, from the
end that an anchor's sign prefers, bound the score of every row not yet seen. An
anchor stops when that bound falls strictly below the last score it needs in
each of its windows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deedlink.sinks.intermediate import stored

SCALE = 256
POSITIVES = NEGATIVES = 5
# Negatives score between these shares, in percent, of their positive's score.
LOW, HIGH = 80, 100
# Rows and anchors that meet in one task, at most on average.
BLOCK_ROWS = 131_072
BLOCK_ANCHORS = 65_536
# Rows scored between two looks at the bound, and anchors scored together.
STEP_ROWS = 4_096
ANCHORS_AT_ONCE = 128

# Whole numbers up to this size are exact as floating-point numbers.
LARGEST = 2.0**53

FOUND_SCHEMA = "anchor_id long, positive_id long, positive_score long, found_id long, score long"


def whole_vectors(column: pa.ChunkedArray, size: int) -> np.ndarray:
    """Vectors scaled to whole numbers, one per row; short ones end in zeros."""
    vectors = column.combine_chunks()
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(vectors), size))
    out[np.repeat(np.arange(len(lengths)), lengths), np.arange(lengths.sum()) - np.repeat(
        np.cumsum(lengths) - lengths, lengths)] = vectors.flatten().to_numpy(zero_copy_only=False)
    return np.clip(np.floor(SCALE * out), -LARGEST, LARGEST)


def best_first(found: list[np.ndarray], k: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``k`` (window, id, score) columns of each window, with their ranks: highest score, then smallest id."""
    window, ids, scores = np.concatenate(found, axis=1)
    order = np.lexsort((ids, -scores, window))
    window = window[order]
    rank = np.arange(len(window)) - np.searchsorted(window, window)
    return np.stack([window, ids[order], scores[order]])[:, rank < k], rank[rank < k]


def threshold_search(vectors: np.ndarray, ids: np.ndarray, labels: np.ndarray, anchors: np.ndarray,
                     anchor_ids: np.ndarray, anchor_labels: np.ndarray, low: np.ndarray, high: np.ndarray,
                     same_label: bool, k: int) -> np.ndarray:
    """The best ``k`` rows of each window, as columns (window, id, score).

    Every anchor is searched with as many windows (columns of ``low`` and
    ``high``, both included; NaN in unused ones). Window j of anchor i has the
    number i * windows + j. Only rows of the anchor's label, without itself, or
    only rows of other labels take part.
    """
    n, windows = len(vectors), low.shape[1]
    largest = np.abs(vectors).max(initial=0) * np.abs(anchors).max(initial=0) * vectors.shape[1]
    exact = np.float32 if largest < 2**24 else np.float64
    by_value = np.argsort(vectors, axis=0, kind="stable")
    lists = np.take_along_axis(vectors, by_value, axis=0)
    places = np.empty(vectors.shape, np.int32)
    np.put_along_axis(places, by_value, np.arange(n, dtype=np.int32)[:, None], axis=0)
    depth = np.minimum(places, n - 1 - places).min(axis=1)
    order = np.argsort(depth, kind="stable")
    depth, ids, labels, vectors = depth[order], ids[order], labels[order], vectors[order].astype(exact)
    results = [np.empty((3, 0), np.int64)]
    for first in range(0, len(anchors), ANCHORS_AT_ONCE):
        part = slice(first, first + ANCHORS_AT_ONCE)
        searched, own, alike = anchors[part], anchor_ids[part, None], anchor_labels[part, None]
        rising, falling = np.maximum(searched, 0), np.minimum(searched, 0)
        active, needed = np.arange(len(searched)), np.where(np.isnan(low[part]), np.inf, low[part])
        found = results[0]
        for start in range(0, n, STEP_ROWS):
            bound = rising @ lists[n - 1 - depth[start]] + falling @ lists[depth[start]]
            active = active[(bound[active, None] >= needed[active]).any(axis=1)]
            if not len(active):
                break
            rows = slice(start, start + STEP_ROWS)
            scores = searched[active].astype(exact) @ vectors[rows].T
            fits = (labels[rows] == alike[active]) == same_label
            if same_label:
                fits &= ids[rows] != own[active]
            news = [found]
            for j in range(windows):
                inside = fits & (scores >= needed[active, j, None]) & (scores <= high[part][active, j, None])
                if np.count_nonzero(inside) > 10 * k * len(active):
                    # Ties with the last score stay, since their ids decide.
                    inside &= scores >= np.partition(np.where(inside, scores, -np.inf), -k, axis=1)[:, -k, None]
                who, row = np.nonzero(inside)
                score = np.clip(scores[who, row].astype(np.float64), -(2.0**63), 2.0**63 - 1024)
                news.append(np.stack([active[who] * windows + j, ids[rows][row], score.astype(np.int64)]))
            found, rank = best_first(news, k)
            last = found[:, rank == k - 1]
            needed.reshape(-1)[last[0]] = last[2]
        results.append(found + np.array([[first * windows], [0], [0]]))
    return np.concatenate(results, axis=1)


def searcher(same_label: bool, k: int):
    """A function of a block of rows and a block of anchors that returns what ``threshold_search`` finds."""
    def search(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        schema = pa.schema([(c.split()[0], pa.int64()) for c in FOUND_SCHEMA.split(", ")])
        if not len(rows) or not len(anchors):
            return schema.empty_table()
        size = max(1, *[pc.max(pc.list_value_length(t["vector"])).as_py() for t in (rows, anchors)])
        windows = anchors["windows"].to_pylist()
        most = max(map(len, windows))
        low, high = np.full((2, len(windows), most), np.nan)
        for i, w in enumerate(windows):
            low[i, :len(w)] = [-np.inf if x["low"] is None else x["low"] for x in w]
            high[i, :len(w)] = [np.inf if x["high"] is None else x["high"] for x in w]
        window, ids, scores = threshold_search(
            whole_vectors(rows["vector"], size), rows["id"].to_numpy(), rows["label"].to_numpy(),
            whole_vectors(anchors["vector"], size), anchors["id"].to_numpy(), anchors["label"].to_numpy(),
            low, high, same_label, k)
        anchor = anchors["id"].to_numpy()[window // most]
        positives = [windows[w // most][w % most] for w in window]
        return pa.table([anchor, [p["positive_id"] for p in positives], [p["positive_score"] for p in positives],
                         ids, scores], schema=schema)
    return search


def best_matches(rows: DataFrame, anchors: DataFrame, same_label: bool, k: int) -> DataFrame:
    """The best ``k`` rows in each window of each anchor, with their ``rank``.

    Rows and anchors are dealt into blocks by their ids, and every block of
    anchors meets every block of rows in one task.
    """
    n, searched = rows.count(), anchors.count()
    row_blocks = max(-(-n // BLOCK_ROWS), min(rows.sparkSession.sparkContext.defaultParallelism, -(-n // STEP_ROWS)), 1)
    anchor_blocks = max(-(-searched // BLOCK_ANCHORS), 1)

    def dealt(df: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        return df.withColumns({own: F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"),
                               other: F.explode(F.sequence(F.lit(0), F.lit(others - 1)))})

    left = dealt(rows, "row_block", row_blocks, "anchor_block", anchor_blocks).groupBy("row_block", "anchor_block")
    right = dealt(anchors, "anchor_block", anchor_blocks, "row_block", row_blocks).groupBy("row_block", "anchor_block")
    found = left.cogroup(right).applyInArrow(searcher(same_label, k), FOUND_SCHEMA)
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label", positives: int = POSITIVES, negatives: int = NEGATIVES) -> DataFrame:
    """Hard negatives for each row that meets ``is_anchor`` and each of its nearest rows of the same label.

    Components are scaled by 256 and rounded down; a score is the inner product
    of two rows, exact up to 2^53. An anchor's positives are the ``positives``
    best rows of its label; each gets the best ``negatives`` rows of other labels
    that score 80 to 100% of the positive's score. Equal scores go by the smaller
    id. Rows with a null id, label or vector, or with a component that is null or
    not finite, take no part; vectors shorter than others count as ending in
    zeros. Ids must be unique. ``vectors`` is read several times, so it should be
    a stored table. No rows in, no rows out.
    """
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.filter(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.coalesce(finite, F.lit(False)))
    columns = [F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector")]
    rows, anchors = usable.select(*columns), usable.filter(is_anchor).select(*columns)
    nothing = F.lit(None).cast("long")
    anywhere = F.array(F.struct(*[nothing.alias(c) for c in ("positive_id", "positive_score", "low", "high")]))
    nearest = stored(best_matches(rows, anchors.withColumn("windows", anywhere), True, positives), "positives")
    score = F.col("score").cast("decimal(20,0)")
    window = F.struct(F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score"),
                      F.ceil(score * LOW / 100).cast("long").alias("low"), F.floor(score * HIGH / 100).cast("long").alias("high"))
    windows = nearest.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(window).alias("windows"))
    found = best_matches(rows, anchors.join(windows, "id"), False, negatives)
    return found.select("anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score",
                        F.col("score").alias("negative_score"))
