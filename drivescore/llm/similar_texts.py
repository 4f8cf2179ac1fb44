"""Link texts whose sets of word shingles are nearly equal, without comparing all pairs.

Two sets that link share most of their shingles, so they share some among each
one's rarest: its prefix.  A longer prefix costs more to compare, but then the
two have to share that many more shingles in it, which leaves fewer pairs to
verify.  Every text takes the length with the least estimated cost.

Most shingles occur in one text only.  They count toward a text's size, but
can't be shared, and are dropped as soon as all shingles have been counted.

Many near copies of one text would form pairs by the square of their number.
Therefore each prefix shingle first links its texts to the most central one.
What remains to be compared are pairs that these links don't connect.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from drivescore.llm.components import connected_components
from drivescore.llm.text import hash_words, mix, number_rows, shingle_hashes
from drivescore.session import checkpointed

SHINGLE_WORDS = 3
MIN_PERCENT = 90
# A prefix may ask for up to this many shared shingles.
MAX_MATCHES = 4
# Verifying a pair costs as much as reading this many entries of shared shingles.
VERIFY_COST = 8
# Shingles that are counted together in one task, about.
RANGE_SHINGLES = 1 << 21
# Shingles that this many texts have, or more, are alike in rarity, and need not be counted in one place.
FREQUENT_TEXTS = (1 << 15) - 1
# To find these, a shingle's texts are added up where so many of them come together.
MIN_REPEATS = 4

_WORD = re.compile(rb"[^\x20\x09-\x0D]+")
_CHARS_PER_WORD = 6
# Characters of text that are dealt at a time.
_DEAL_CHARS = 1 << 22
# Hashes have 48 bits; the number of texts with a shingle, up to FREQUENT_TEXTS, goes above them.
_HASH_BITS = 48
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SECOND = np.uint64(0xD6E8FEB86659FD93)


def shingle_set(text: str | None, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """Hashes of the distinct shingles, sorted; a text of fewer words is one shingle.

    Only A to Z are lower-cased.  NULL and texts without words have none.
    """
    tokens = _WORD.findall(text.encode("utf-8", "surrogatepass").lower()) if text else []
    if not tokens:
        return np.empty(0, np.uint64)
    hashes = shingle_hashes(hash_words(tokens), min(shingle_words, len(tokens)))
    return np.unique(hashes >> np.uint64(64 - _HASH_BITS))


def _pack(hashes: np.ndarray) -> bytes:
    return hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :_HASH_BITS // 8].tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    short = np.frombuffer(packed, np.uint8).reshape(-1, _HASH_BITS // 8)
    out = np.zeros((len(short), 8), np.uint8)
    out[:, :_HASH_BITS // 8] = short
    return out.view("<u8").ravel()


def _parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows of all batches, in runs of about ``_DEAL_CHARS`` characters of text."""
    for batch in batches:
        part = batch["text"].str.len().fillna(0).cumsum() // _DEAL_CHARS
        for _, texts in batch.groupby(part.to_numpy()):
            yield texts


def _frequent_shingles(rows: DataFrame, n_rows: int, shingle_words: int) -> np.ndarray:
    """Shingles that at least ``FREQUENT_TEXTS`` texts have, sorted; those just above may be missing.

    All texts are read.  A run of texts reports its shingles that
    ``MIN_REPEATS`` of them have.  These numbers add up to no more than the
    true one, and lack less than ``MIN_REPEATS`` for each run.
    """
    if n_rows < FREQUENT_TEXTS:
        return np.empty(0, np.uint64)
    min_repeats = MIN_REPEATS

    def repeated(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for texts in _parts(batches):
            found, times = np.unique(np.concatenate([shingle_set(t, shingle_words) for t in texts["text"]]),
                                     return_counts=True)
            often = times >= min_repeats
            yield pd.DataFrame({"shingle": found[often].view(np.int64), "texts": times[often]})

    counts = (rows.select("text").mapInPandas(repeated, "shingle long, texts long")
              .groupBy("shingle").agg(F.sum("texts").alias("texts")).filter(F.col("texts") >= FREQUENT_TEXTS))
    return np.sort(counts.toPandas()["shingle"].to_numpy(np.int64).view(np.uint64))


def _deal(ranges: int, frequent: np.ndarray, shingle_words: int) -> Callable:
    """Deal the shingles of all texts to ranges of hashes, packed, and frequent ones to any range."""

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for texts in _parts(batches):
            yield pack(texts)

    def pack(texts: pd.DataFrame) -> pd.DataFrame:
        sets = [shingle_set(t, shingle_words) for t in texts["text"]]
        ids, sizes = texts["row"].to_numpy(np.int64), np.array([len(s) for s in sets], np.int64)
        shingles, owners = np.concatenate(sets), np.repeat(ids, sizes)
        to = shingles % np.uint64(ranges)
        common = np.isin(shingles, frequent)
        to[common] = mix(owners[common].view(np.uint64)) % np.uint64(ranges)
        order = np.argsort(to, kind="stable")
        used, starts = np.unique(to[order], return_index=True)
        parts = np.split(order, starts[1:]) if len(used) else []
        # Sums of hashes identify a set in whatever order its shingles are added.
        totals = [(int(mix(s).sum()), int(mix(s ^ _SECOND).sum())) for s in sets]
        about = np.column_stack([ids, sizes, np.array(totals, np.uint64).view(np.int64)])
        return pd.DataFrame({
            "range": [int(ids[0]) % ranges, *map(int, used)],
            "owners": [b"", *(owners[p].tobytes() for p in parts)],
            "shingles": [b"", *(_pack(shingles[p]) for p in parts)],
            "texts": [about.tobytes(), *[b""] * len(parts)]})

    return deal


def _count(frequent: np.ndarray) -> Callable:
    """Return the shingles that more than one text has, each with its number of texts up to the largest."""
    most = FREQUENT_TEXTS

    def count(packed: pd.DataFrame) -> pd.DataFrame:
        owners = np.frombuffer(b"".join(packed["owners"]), np.int64)
        shingles = _unpack(b"".join(packed["shingles"]))
        texts = np.frombuffer(b"".join(packed["texts"]), np.int64).reshape(-1, 4)
        _, place, times = np.unique(shingles, return_inverse=True, return_counts=True)
        df = np.where(np.isin(shingles, frequent), most, np.minimum(times[place], most))
        shared = df > 1
        entries = (df[shared] << _HASH_BITS) | shingles[shared].view(np.int64)
        none = np.full(len(entries), -1)
        return pd.DataFrame({
            "row": np.concatenate([texts[:, 0], owners[shared]]),
            "n": np.concatenate([texts[:, 1], none]),
            "a": np.concatenate([texts[:, 2], entries]),
            "b": np.concatenate([texts[:, 3], none])})

    return count


def shared_shingles(rows: DataFrame, shingle_words: int, min_percent: int) -> DataFrame:
    """(row, n, set_a, set_b, shared) for rows of (row, text).

    ``n`` is the size of the text's set; ``set_a`` and ``set_b`` identify it.
    ``shared`` holds its shingles that other texts have too, rarest first.  It
    is NULL where they are too few to link with another text.
    """
    n_rows, chars = rows.agg(F.count(F.lit(1)), F.sum(F.length("text"))).first()
    ranges = 1 + (chars or 0) // (_CHARS_PER_WORD * RANGE_SHINGLES)
    frequent = _frequent_shingles(rows, n_rows, shingle_words)
    counted = (rows.mapInPandas(_deal(ranges, frequent, shingle_words),
                                "range long, owners binary, shingles binary, texts binary")
               .groupBy("range").applyInPandas(_count(frequent),
                                               "row long, n long, a long, b long"))
    is_text = F.col("n") >= 0
    shared = F.sort_array(F.collect_list(F.when(~is_text, F.col("a"))))
    texts = counted.groupBy("row").agg(F.max(F.when(is_text, F.struct("n", "a", "b"))).alias("set"),
                                       shared.alias("shared"))
    enough = F.size("shared") * 100 >= F.col("set.n") * min_percent
    return texts.select("row", "set.n", F.col("set.a").alias("set_a"), F.col("set.b").alias("set_b"),
                        F.when(enough, F.col("shared")).alias("shared"))


@contextmanager
def _exchanges_dropped(spark: SparkSession) -> Iterator[None]:
    """Free the disk that holds a query's exchanged rows when the query ends.

    All shingles of all texts are exchanged once, and never read again when
    their counts are stored.
    """
    before = spark.conf.get(_CLEANUP)
    spark.conf.set(_CLEANUP, True)
    try:
        yield
    finally:
        spark.conf.set(_CLEANUP, before)


def _ceil_div(a: Column, b: int) -> Column:
    return F.floor((a + (b - 1)) / b)


def prefixes(sets: DataFrame, min_percent: int) -> DataFrame:
    """The entries (shingle, node, n, at, matches) of every set's prefix that others may share.

    A set of ``n`` shingles links with none that lacks more than ``room`` of
    them.  Of the ``room + matches`` rarest, two sets that link share as many
    as the smaller ``matches`` says.  The number of pairs to verify is
    estimated by the shingles' frequencies over the matches that a pair needs.
    """
    needed = _ceil_div(F.col("n") * min_percent, 100)
    alone = F.col("n") - F.size("shared")
    sized = sets.select("node", "n", "shared", alone.alias("alone"), needed.alias("needed"),
                        (F.col("n") - needed - alone).alias("room"))

    def cost(matches: Column) -> Column:
        entries = F.slice("shared", F.lit(1), F.greatest(F.col("room") + matches, F.lit(0)).cast("int"))
        read = F.aggregate(entries, F.lit(0.0), lambda total, x: total + F.shiftright(x, _HASH_BITS))
        return F.struct((read * (1 + F.lit(VERIFY_COST) / matches)).alias("cost"),
                        matches.alias("matches"))

    choices = F.transform(F.sequence(F.lit(1), F.least(F.lit(MAX_MATCHES), "needed").cast("int")), cost)
    chosen = sized.withColumn("matches", F.array_min(choices)["matches"])
    length = F.greatest(F.col("room") + F.col("matches"), F.lit(0)).cast("int")
    return (chosen.select("node", "n", "alone", "matches",
                          F.posexplode(F.slice("shared", F.lit(1), length)))
            .select(F.col("col").alias("shingle"), "node", "n", "alone", "matches",
                    (F.col("alone") + F.col("pos")).alias("at")))


def similar_pairs(pairs: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    """The pairs (a, b) of nodes whose sets are similar enough."""

    def side(name: str) -> DataFrame:
        return sets.select(F.col("node").alias(name), F.col("n").alias(f"n_{name}"),
                           F.col("shared").alias(f"of_{name}"))

    both = F.size(F.array_intersect("of_a", "of_b"))
    return (pairs.join(side("a"), "a").join(side("b"), "b")
            .filter(both * 100 >= (F.col("n_a") + F.col("n_b") - both) * min_percent)
            .select("a", "b"))


def _unconnected_pairs(entries: DataFrame, central: DataFrame, groups: DataFrame,
                       min_percent: int) -> DataFrame:
    """Pairs that share enough of their prefixes and that no link connects yet.

    In a shingle's entries, only texts outside the group of its central text
    look for partners, so a large group is not compared with itself.  A pair
    meets first by one shingle of the shortest prefixes, and then has to share
    as many as its own prefixes ask for.
    """
    placed = entries.join(groups, "node", "left").withColumn("group", F.coalesce("component", "node"))
    heart = groups.select(F.col("node").alias("hub"), F.col("component").alias("hub_group"))
    central = central.join(heart, "hub", "left").select(
        "shingle", F.coalesce("hub_group", "hub").alias("hub_group"))
    placed = checkpointed(placed.join(central, "shingle")
                          .withColumn("inside", F.col("group") == F.col("hub_group"))
                          .select("shingle", "node", "n", "alone", "at", "matches", "group", "inside"))
    # A similar pair has at least so many shingles in common, and none that only one text has.
    common = _ceil_div((F.col("a.n") + F.col("b.n")) * min_percent, 100 + min_percent)

    def within(side: str, matches: int | Column) -> Column:
        room = F.col(f"{side}.n") - common
        return (F.col(f"{side}.alone") <= room) & (F.col(f"{side}.at") < room + matches)

    a, b = placed.filter(~F.col("inside")).alias("a"), placed.alias("b")
    first = (a.join(b, (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.group") != F.col("b.group"))
                    & (F.col("b.inside") | (F.col("a.node") < F.col("b.node")))
                    & within("a", 1) & within("b", 1))
             .select(F.least("a.node", "b.node").alias("low"), F.greatest("a.node", "b.node").alias("high"))
             .distinct())
    matches = F.least("a.matches", "b.matches")
    return (first.join(placed.alias("a"), F.col("low") == F.col("a.node"))
            .join(placed.alias("b"), (F.col("high") == F.col("b.node"))
                  & (F.col("a.shingle") == F.col("b.shingle")) & within("a", matches) & within("b", matches))
            .groupBy(F.col("low").alias("a"), F.col("high").alias("b"))
            .agg(F.count(F.lit(1)).alias("met"), F.first(matches).alias("matches"))
            .filter("met >= matches").select("a", "b"))


def similar_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                   shingle_words: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT) -> DataFrame:
    """One row per row of ``docs`` with the group of texts that links reach.

    Two texts link if their sets of shingles have an intersection of at least
    ``min_percent`` of their union.  Texts of equal sets link; a text without
    words, or NULL, links with none, not even with its like.

    Shingles are compared by 48-bit hashes.  Columns: ``row`` (see
    ``number_rows``), ``doc_id``, ``n_shingles``, ``component_id`` (smallest id
    of the group, NULL last).
    """
    rows = number_rows(docs.select(F.col(text).alias("text")), "row")
    with _exchanges_dropped(docs.sparkSession):
        known = checkpointed(shared_shingles(rows, shingle_words, min_percent))
    same = ["n", "set_a", "set_b"]
    firsts = checkpointed(known.filter("n > 0").groupBy(*same).agg(F.min("row").alias("node")))
    sets = checkpointed(known.filter("shared is not null").join(firsts, same)
                        .filter("row = node").select("node", "n", "shared"))

    entries = checkpointed(prefixes(sets, min_percent))
    central = checkpointed(entries.groupBy("shingle").agg(
        F.min(F.struct("alone", "node"))["node"].alias("hub"), F.count(F.lit(1)).alias("met"))
        .filter("met > 1").select("shingle", "hub"))
    spokes = entries.join(central, "shingle").filter("node <> hub").select(
        F.col("node").alias("a"), F.col("hub").alias("b")).distinct()
    links = checkpointed(similar_pairs(spokes, sets, min_percent))
    rest = _unconnected_pairs(entries, central, connected_components(links), min_percent)
    groups = connected_components(links.union(similar_pairs(rest, sets, min_percent)))

    ids = number_rows(docs.select(F.col(doc_id).alias("doc_id")), "row")
    placed = checkpointed(
        ids.join(known.select("row", *same), "row").join(firsts, same, "left")
        .join(groups, "node", "left")
        .select("row", "doc_id", "n", F.coalesce("component", "node", "row").alias("group")))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id"))["doc_id"]
    named = checkpointed(placed.groupBy("group").agg(first.alias("component_id")))
    return placed.join(named, "group").select("row", "doc_id", F.col("n").alias("n_shingles"),
                                              "component_id")
