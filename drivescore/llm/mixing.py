"""Mix sources to target weights, fitting each source's budget exactly.

A source gives whole passes over its documents as long as the budget allows.
What then remains is a subset-sum problem over document lengths: documents are
counted by exact length, every length gives its share, and a bounded knapsack
over the lengths closes the gap that rounding leaves.  Which documents of a
length are taken is decided by a seeded hash.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drivescore.llm.text import number_rows, word_count
from drivescore.operators.sequence import rank_by_hash
from drivescore.session import checkpointed

MAX_PASSES = 3
# Words left for the knapsack after shares and large documents are placed.
KNAPSACK_WORDS = 4096


def targets(sizes: Mapping[str | None, int], weights: Sequence[float],
            max_passes: float = MAX_PASSES) -> dict[str | None, float]:
    """Words to take from each source, all sizes in sum.

    Sources in code-point order, NULL last, take ``weights`` in turn.  A
    source stops at ``max_passes`` times its size; what it can't take goes to
    the others by weight until none is above its limit.
    """
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, out = float(sum(sizes.values())), {}
    while weight:
        total = sum(weight.values())
        full = [s for s in weight if left * weight[s] / total > max_passes * sizes[s]]
        if not full:
            return out | {s: left * w / total for s, w in weight.items()}
        for s in full:
            out[s] = float(max_passes * sizes[s])
            del weight[s]
        left = float(sum(sizes.values())) - sum(out.values())
    return out


def fit_budget(sizes: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each size to take so that their sum comes closest below ``budget``."""
    total = int(sizes @ counts)
    if budget >= total:
        return counts.copy()
    # Python's integers: a length's count times the budget may need more than 64 bits.
    share = max(0, budget - KNAPSACK_WORDS)
    picked = np.array([int(n) * share // total for n in counts], np.int64)
    gap = budget - int(sizes @ picked)
    for i in np.argsort(-sizes):
        if sizes[i] and gap > KNAPSACK_WORDS:
            more = min(int(counts[i] - picked[i]), (gap - KNAPSACK_WORDS) // int(sizes[i]))
            picked[i] += more
            gap -= more * int(sizes[i])
    # Bit s of a set tells whether items so far can sum to s.
    items, reached = [], [1]
    limit = (1 << (gap + 1)) - 1
    for i in np.argsort(sizes):
        size, spare, step = int(sizes[i]), int(counts[i] - picked[i]), 1
        while size and spare and size * min(step, spare) <= gap and not reached[-1] >> gap & 1:
            n = min(step, spare)
            items.append((i, n))
            reached.append((reached[-1] | reached[-1] << size * n) & limit)
            spare, step = spare - n, step * 2
    best = reached[-1].bit_length() - 1
    for (i, n), before in zip(reversed(items), reversed(reached[:-1]), strict=True):
        if not before >> best & 1:
            picked[i] += n
            best -= n * int(sizes[i])
    return picked


def mix_sources(docs: DataFrame, weights: Sequence[float], doc_id: str = "doc_id",
                text: str = "text", source: str = "source", size: Column | None = None,
                max_passes: int = MAX_PASSES, seed: int = 0) -> DataFrame:
    """One row per row of ``docs`` with how often the mix takes it.

    ``size`` defaults to the number of words (0 for NULL).  NULL is a source
    like any other.  The sources' sizes are held by the driver, one number per
    source.  Rows that are repeated whole count each; an empty table gives an
    empty result.

    Columns: ``row`` (see ``number_rows``), ``doc_id``, ``source``, ``size``,
    ``source_size``, ``target``, ``copies``, ``taken`` (``size * copies``).
    """
    rows = number_rows(docs, "_row").select(
        F.col("_row").alias("row"), F.col(doc_id).alias("doc_id"), F.col(source).alias("source"),
        (word_count(text) if size is None else size).alias("size"),
        F.xxhash64(F.lit(seed), F.col(doc_id), F.col(text)).alias("order"))
    rows = checkpointed(rows)
    lengths = checkpointed(rows.groupBy("source", "size").agg(F.count(F.lit(1)).alias("n")))
    sizes = {r[0]: int(r[1]) for r in lengths.groupBy("source")
             .agg(F.sum(F.col("size") * F.col("n"))).collect()}
    goals = targets(sizes, weights, max_passes)

    def plan(key: tuple, lengths: pd.DataFrame) -> pd.DataFrame:
        name = None if pd.isna(key[0]) else key[0]
        total, goal = sizes[name], goals[name]
        passes = min(int(goal // total), max_passes) if total else 0
        extra = fit_budget(lengths["size"].to_numpy(), lengths["n"].to_numpy(),
                           round(goal) - passes * total) if passes < max_passes else 0
        return pd.DataFrame({"of_source": name, "of_size": lengths["size"], "source_size": total,
                             "target": goal, "passes": passes, "extra": extra})

    plans = lengths.groupBy("source").applyInPandas(
        plan, "of_source string, of_size long, source_size long, target double, passes long, extra long")
    ranked = rank_by_hash(rows, ["source", "size"], "order", ["doc_id", "row"], "place")
    copies = F.col("passes") + (F.col("place") < F.col("extra")).cast("long")
    return (ranked.join(plans, F.col("source").eqNullSafe(F.col("of_source"))
                        & (F.col("size") == F.col("of_size")))
            .select("row", "doc_id", "source", "size", "source_size", "target",
                    copies.alias("copies"), (F.col("size") * copies).alias("taken")))
