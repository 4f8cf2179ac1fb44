"""Draw the documents that look most like a target text, with some chance for the others.

Texts become counts of hashed features: runs of consecutive words, each put in
one of a fixed number of buckets.  A bucket's gain is the logarithm of how much
more frequent it is in the target than in the corpus.  A document's weight is
the mean gain of its features, and the draw takes the highest sums of weight
and Gumbel noise, which samples without replacement by weight.  The noise comes
from a seeded hash of the document's id, so a draw can be repeated.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from drivescore.llm.text import number_rows
from drivescore.session import checkpointed

BUCKETS = 10_000
MIN_WORDS = 20
# All ASCII characters but digits and lower-case letters part words.
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_HASHES = 1 << 32


@cache
def _splitter() -> Split:
    return Split(Regex(_BETWEEN_WORDS), "removed")


def bucket_features(text: str | None, max_run: int = 1, buckets: int = BUCKETS
                    ) -> tuple[int, np.ndarray]:
    """Number of words, and the bucket of every run of 1 to ``max_run`` words.

    Only A to Z are lower-cased.  The words of a run are joined by one space.
    """
    lowered = text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "replace") if text else ""
    found = _splitter().pre_tokenize_str(lowered)
    tokens = [word.encode() for word, _ in found]
    runs = [np.fromiter(map(zlib.crc32, tokens), np.uint32, len(tokens))]
    if max_run > 1 and tokens:
        joined = b" ".join(tokens)
        ends = np.cumsum([len(t) + 1 for t in tokens]) - 1
        starts = [0, *(ends[:-1] + 1).tolist()]
        ends = ends.tolist()
        for n in range(2, min(max_run, len(tokens)) + 1):
            windows = zip(starts, ends[n - 1:], strict=False)
            runs.append(np.array([zlib.crc32(joined[s:e]) for s, e in windows], np.uint32))
    return len(tokens), np.concatenate(runs) % np.uint32(buckets)


def features_of(text: str | Column, max_run: int = 1, buckets: int = BUCKETS) -> Column:
    """Struct of ``n_words``, ``n_features`` and the features' buckets, packed in ``packed``."""

    @F.pandas_udf("n_words long, n_features long, packed binary")
    def features(texts: pd.Series) -> pd.DataFrame:
        found = [bucket_features(t, max_run, buckets) for t in texts]
        return pd.DataFrame({"n_words": [n for n, _ in found],
                             "n_features": [len(b) for _, b in found],
                             "packed": [_pack(b, buckets) for _, b in found]})

    return features(text)


def _width(buckets: int) -> type:
    return np.uint16 if buckets <= 1 << 16 else np.uint32


def _pack(found: np.ndarray, buckets: int) -> bytes:
    return found.astype(_width(buckets)).tobytes()


def histogram(packed: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all rows (``packed``) fall in each bucket.

    Every task sums its rows first, and one number a bucket reaches the driver.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for row in batch["packed"]:
                total += np.bincount(np.frombuffer(row, _width(buckets)), minlength=buckets)
        used = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": used, "n": total[used]})

    out = np.zeros(buckets, np.int64)
    sums = (packed.select("packed").mapInPandas(count, "bucket long, n long")
            .groupBy("bucket").agg(F.sum("n")))
    for bucket, n in sums.collect():
        out[bucket] = n
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of a natural logarithm by which a bucket is more frequent in the target.

    One is added to every count, so that buckets without features have a gain too.
    """
    in_corpus = float(int(corpus.sum()) + len(corpus))
    in_target = float(int(target.sum()) + len(target))
    return np.array([
        math.floor(1000 * math.log((int(t) + 1) * in_corpus / ((int(s) + 1) * in_target)))
        for s, t in zip(corpus, target, strict=True)], np.int64)


def weight_of(packed: str | Column, gains: np.ndarray) -> Column:
    """Mean gain of a row's features, rounded down; 0 without features."""
    width = _width(len(gains))

    @F.pandas_udf("long")
    def weight(rows: pd.Series) -> pd.Series:
        found = [gains[np.frombuffer(row, width)] for row in rows]
        return pd.Series([int(g.sum()) // len(g) if len(g) else 0 for g in found], dtype="int64")

    return weight(packed)


def gumbel_noise(doc_id: str | Column, seed: int) -> Column:
    """Thousandths of a Gumbel-distributed number, from a hash of seed and id."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit("")))
    h = F.conv(F.left(F.sha2(name, 256), F.lit(8)), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / F.lit(float(_HASHES)))))


def resample(docs: DataFrame, target: DataFrame, percent: int, seed: int, doc_id: str = "doc_id",
             text: str = "text", max_run: int = 1, buckets: int = BUCKETS,
             min_words: int = MIN_WORDS) -> DataFrame:
    """One row per row of ``docs`` with its weight, score and place in the draw.

    ``percent`` of the documents with at least ``min_words`` words are drawn
    (rounded down), those of the highest scores, ties by smallest id (NULL
    last), then by place in the table.  ``rank`` counts them from 1 and is NULL
    for all others.  NULL and empty texts have no words, weight 0 and are never
    drawn.  An empty target gives every bucket of the corpus a gain all the
    same; an empty table gives an empty result.

    Columns: ``row`` (see ``number_rows``), ``doc_id``, ``n_words``,
    ``n_features``, ``weight``, ``score``, ``rank``.
    """
    rows = number_rows(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), "row")
    known = checkpointed(rows.select(
        "row", "doc_id", features_of("text", max_run, buckets).alias("f")).select(
        "row", "doc_id", "f.*"))
    wanted = target.select(features_of(F.col(text), max_run, buckets).alias("f")).select("f.packed")
    gains = bucket_gains(histogram(known, buckets), histogram(wanted, buckets))
    scored = checkpointed(
        known.select("row", "doc_id", "n_words", "n_features",
                     weight_of("packed", gains).alias("weight"))
        .withColumn("score", F.col("weight") + gumbel_noise("doc_id", seed))
        .withColumn("_fit", F.col("n_words") >= min_words))
    return _with_rank(scored, percent)


def _with_rank(scored: DataFrame, percent: int) -> DataFrame:
    """Rank the rows that are ``_fit`` by score.

    Rows are numbered among those of the same score, and the counts of all
    higher scores are added.  Scores are whole numbers of a narrow range, so
    there are few of them at any number of rows.
    """
    counts = scored.filter("_fit").groupBy("score").agg(F.count(F.lit(1)).alias("_n"))
    higher = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    above = counts.select(F.col("score").alias("_of"),
                          F.coalesce(F.sum("_n").over(higher), F.lit(0)).alias("_above"))
    drawn = scored.filter("_fit").count() * percent // 100
    same = Window.partitionBy("_fit", "score").orderBy(F.asc_nulls_last("doc_id"), "row")
    place = F.col("_above") + F.col("_in")
    return (scored.withColumn("_in", F.row_number().over(same))
            .join(above, F.col("score") == F.col("_of"), "left")
            .withColumn("rank", F.when(F.col("_fit") & (place <= drawn), place))
            .select("row", "doc_id", "n_words", "n_features", "weight", "score", "rank"))
