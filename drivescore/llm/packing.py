"""Pack texts into batches of like length with the least padding.

A batch is padded to one length.  The lengths to pad to are chosen for the
whole table at once: a dynamic program over the histogram of lengths finds the
bucket boundaries with the smallest total padding.  Inside a bucket, texts in
random order fill batches up to a budget of tokens.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drivescore.llm.text import number_rows, word_count
from drivescore.operators.sequence import rank_by_hash
from drivescore.session import checkpointed

BUCKETS = 32
BATCH_TOKENS = 65_536


def best_boundaries(lengths: Sequence[int], counts: Sequence[int], buckets: int) -> list[int]:
    """At most ``buckets`` lengths to pad to, which together need the least padding.

    ``lengths`` are distinct and ascending; the last one is always a boundary.
    Padding lengths i+1..j to length j costs ``length[j] * n - tokens``, a line
    in ``length[j]`` for every i, so each layer of the program is a lower
    envelope of lines and takes time in proportion to the lengths.
    """
    x = [int(v) for v in lengths]
    docs = [0, *np.cumsum(np.asarray(counts, object)).tolist()]
    tokens = [0, *np.cumsum(np.asarray(lengths, object) * np.asarray(counts, object)).tolist()]
    n = len(x)
    cost = [0] + [None] * n
    came_from: list[list[int]] = []
    for _ in range(min(buckets, n)):
        hull: list[tuple[int, int, int]] = []
        at, new, source = 0, [None] * (n + 1), [0] * (n + 1)
        for j in range(1, n + 1):
            if cost[j - 1] is not None:
                slope, base = -docs[j - 1], cost[j - 1] + tokens[j - 1]
                while len(hull) > 1 and ((base - hull[-2][1]) * (hull[-2][0] - hull[-1][0])
                                         <= (hull[-1][1] - hull[-2][1]) * (hull[-2][0] - slope)):
                    hull.pop()
                hull.append((slope, base, j - 1))
            if hull:
                at = min(at, len(hull) - 1)
                value = lambda k: hull[k][0] * x[j - 1] + hull[k][1]
                while at + 1 < len(hull) and value(at + 1) <= value(at):
                    at += 1
                new[j], source[j] = value(at) + x[j - 1] * docs[j] - tokens[j], hull[at][2]
        cost = new
        came_from.append(source)
    bounds, j = [], n
    for source in reversed(came_from):
        bounds.append(x[j - 1])
        j = source[j]
    return bounds[::-1]


def pack(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
         length: Column | None = None, buckets: int = BUCKETS, batch_tokens: int = BATCH_TOKENS,
         seed: int = 0) -> DataFrame:
    """One row per row of ``docs`` with its place in a batch.

    ``length`` defaults to the number of words; pass a column of token counts
    for a tokenizer of your own.  All texts of a batch are padded to its
    ``padded_length``, and texts times padded length stay within
    ``batch_tokens``; a text longer than that is a batch of its own.  Empty
    and NULL texts have length 0 and share batches as if they had length 1.
    Repeated rows each take a place.  The driver holds the histogram, one row
    per distinct length.

    Columns: ``row`` (see ``number_rows``), ``doc_id``, ``length``,
    ``padded_length``, ``batch`` (from 0, gapless), ``slot`` (from 0 in the batch).
    """
    rows = checkpointed(number_rows(docs, "_row").select(
        F.col("_row").alias("row"), F.col(doc_id).alias("doc_id"),
        (word_count(text) if length is None else length).cast("long").alias("length"),
        F.xxhash64(F.lit(seed), F.col(doc_id), F.col(text)).alias("order")))
    histogram = sorted((r["length"], r["count"]) for r in rows.groupBy("length").count().collect())
    if not histogram:
        return rows.select("row", "doc_id", "length", F.col("length").alias("padded_length"),
                           F.col("length").alias("batch"), F.col("length").alias("slot"))
    bounds = best_boundaries(*zip(*histogram, strict=True), buckets)
    first_batch, batches, low = [], 0, -1
    for bound in bounds:
        first_batch.append(batches)
        texts = sum(n for length_, n in histogram if low < length_ <= bound)
        batches += -(-texts // _texts(bound, batch_tokens))
        low = bound

    def of_bucket(values: Sequence[int]) -> Column:
        return F.element_at(F.array(*[F.lit(v).cast("long") for v in values]), F.col("bucket"))

    number = sum(((F.col("length") > b).cast("int") for b in bounds), F.lit(1))
    ranked = rank_by_hash(rows.withColumn("bucket", number), ["bucket"], "order",
                          ["doc_id", "row"], "place")
    texts = of_bucket([_texts(b, batch_tokens) for b in bounds])
    return ranked.select(
        "row", "doc_id", "length", of_bucket(bounds).alias("padded_length"),
        (of_bucket(first_batch) + F.floor(F.col("place") / texts)).alias("batch"),
        (F.col("place") % texts).alias("slot"))


def _texts(padded_length: int, batch_tokens: int) -> int:
    return max(1, batch_tokens // max(1, padded_length))
