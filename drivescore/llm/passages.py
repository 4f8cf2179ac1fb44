"""Remove repeated passages, word for word, keeping each one's first occurrence.

A window of 20 words is anchored at its 8-word phrase of smallest hash, so
equal windows have equal anchors wherever they stand.  Only anchors that occur
more than once can belong to a repeated passage.  The words around each of
those are sent to the shard of the anchor, once per distinct text.  Where an
anchor is very frequent, each window around it is sent alone instead, to the
shard of its own hash, so that no shard has to hold a popular phrase with all
its surroundings.  A shard confirms the passages that recur, compiles them into an Aho-Corasick automaton
and runs all its texts through it, which gives every occurrence and so the
first.  At last every document is read again, and the words of its later
occurrences are left out.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drivescore.llm.text import hash_words, number_rows, shingle_hashes
from drivescore.session import checkpointed

WINDOW = 20
ANCHOR = 8
# An anchor that occurs more often has its windows spread by their own hashes.
ANCHOR_TEXTS = 1000
# Texts of one automaton, about; all texts of a shard key go to the same one.
AUTOMATON_TEXTS = 20_000
# Sorted texts are taken in such steps.  An automaton then has at most 25,000
# texts of 32 words, each of which may need a character of its own.
_STEP = 5000

# An anchor serves at most this many windows in a row, so their flags fit in 16 bits.
_FLAGS = WINDOW - ANCHOR + 1
_LAST_ID = 2**63 - 1


def _words(text: str | None) -> list[bytes]:
    """The text's words in UTF-8, which split at the same characters as ``text.words``."""
    return text.encode().split() if text else []


def window_anchors(tokens: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """For each window, where its anchor starts and the anchor's hash (signed)."""
    n = len(tokens) - WINDOW + 1
    if n < 1:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    hashes = shingle_hashes(hash_words(tokens), ANCHOR)
    place = np.arange(n) + sliding_window_view(hashes, _FLAGS).argmin(axis=1)
    return place, hashes[place].view(np.int64)


def _runs(place: np.ndarray) -> np.ndarray:
    """First window of each run that shares one anchor, and the number of windows."""
    return np.concatenate([[0], np.flatnonzero(np.diff(place)) + 1, [len(place)]])


def _anchors(texts: pd.Series) -> pd.Series:
    out = []
    for text in texts:
        place, hashes = window_anchors(_words(text))
        out.append(hashes[_runs(place)[:-1]] if len(place) else hashes)
    return pd.Series(out, dtype=object)


def _surroundings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The words that the windows of each recurring anchor cover, by shard key.

    The windows of an anchor in ``frequent`` come one by one, keyed by their
    own hashes.  Of equal texts in a batch, the first place alone is given, so
    a passage in very many documents leaves few rows.
    """
    for batch in batches:
        places: dict[tuple[int, str], tuple[int, int, int]] = {}
        for doc, row, text, shared, frequent in batch.itertuples(index=False):
            tokens = _words(text)
            place, hashes = window_anchors(tokens)
            runs = _runs(place)
            spread = np.isin(hashes, frequent) if len(frequent) else np.zeros(len(hashes), bool)
            found = [(hashes[runs[i]], int(runs[i]), int(runs[i + 1])) for i in
                     np.flatnonzero(np.isin(hashes[runs[:-1]], shared) & ~spread[runs[:-1]])]
            if spread.any():
                own = shingle_hashes(hash_words(tokens), WINDOW).view(np.int64)
                found += [(own[i], i, i + 1) for i in np.flatnonzero(spread).tolist()]
            for shard, start, end in found:
                key = shard, b" ".join(tokens[start:end + WINDOW - 1]).decode()
                places[key] = min(places.get(key, (doc, row, start)), (doc, row, start))
        yield pd.DataFrame([(*key, *place) for key, place in places.items()],
                           columns=["shard", "text", "doc", "row", "start"])


def first_windows(texts: list[str], firsts: list[tuple[int, int, int]]) -> list[int]:
    """For each text, flags of the windows that occur nowhere before its first place.

    ``firsts`` has that place for each text: document, row, start.  Equal texts
    may come with several places.  Each distinct word becomes one character, so
    that the automaton steps from word to word.
    """
    letters: dict[str, str] = {}
    lines = []
    for text in texts:
        # Code points from 0xE000 on, past the surrogates.
        lines.append("".join([letters.setdefault(w, chr(0xE000 + len(letters)))
                              for w in text.split(" ")]))
    seen = Counter(line[i:i + WINDOW] for line in lines for i in range(len(line) - WINDOW + 1))
    automaton = ahocorasick.Automaton()
    for passage, n in seen.items():
        if n > 1:
            automaton.add_word(passage, passage)
    flags = [(1 << len(line) - WINDOW + 1) - 1 for line in lines]
    if not len(automaton):
        return flags
    automaton.make_automaton()
    first: dict[str, tuple[tuple[int, int, int], int, int]] = {}
    for k, (line, (doc, row, start)) in enumerate(zip(lines, firsts, strict=True)):
        for end, passage in automaton.iter(line):
            at = end - WINDOW + 1
            found = ((doc, row, start + at), k, at)
            earlier = first.get(passage)
            if earlier is None or found[0] < earlier[0]:
                first[passage], found = found, earlier
            if found is not None:
                flags[found[1]] &= ~(1 << found[2])
    return flags


def _distinct(rows: pd.DataFrame) -> pd.DataFrame:
    """The first place of each text; the same text may come from several batches."""
    return rows.sort_values(["doc", "row", "start"]).drop_duplicates(["shard", "text"])


def _first_places(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Run ``first_windows`` over whole shard keys; the rows come sorted by key."""

    def confirmed(rows: pd.DataFrame) -> pd.DataFrame:
        rows = _distinct(rows)
        places = list(zip(rows["doc"], rows["row"], rows["start"], strict=True))
        flags = np.array(first_windows(list(rows["text"]), places), np.int64)
        out = pd.DataFrame({"row": rows["row"], "first": rows["start"] * (1 << 16) + flags})
        return out[flags > 0]

    held = pd.DataFrame()
    for batch in batches:
        for i in range(0, len(batch), _STEP):
            held = pd.concat([held, batch[i:i + _STEP]], ignore_index=True)
            if len(held) >= AUTOMATON_TEXTS:
                last = held["shard"] == held["shard"].iloc[-1]
                if not last.all():
                    yield confirmed(held[~last])
                held = _distinct(held[last])
    if len(held):
        yield confirmed(held)


def _without_repeats(texts: pd.Series, shared: pd.Series, firsts: pd.Series) -> pd.DataFrame:
    out = []
    for text, anchors, first in zip(texts, shared, firsts, strict=True):
        tokens = _words(text)
        removed = np.zeros(len(tokens), bool)
        if anchors is not None:
            _, hashes = window_anchors(tokens)
            repeated = np.isin(hashes, anchors)
            for code in first if first is not None else ():
                start, flags = int(code) >> 16, int(code) & 0xFFFF
                for i in range(flags.bit_length()):
                    if flags >> i & 1:
                        repeated[start + i] = False
            change = np.zeros(len(tokens) + 1, np.int64)
            change[:len(repeated)] += repeated
            change[WINDOW:WINDOW + len(repeated)] -= repeated
            removed = np.cumsum(change)[:-1] > 0
        kept = [w for w, gone in zip(tokens, removed.tolist(), strict=True) if not gone]
        out.append((len(tokens), int(removed.sum()), b" ".join(kept).decode()))
    return pd.DataFrame(out, columns=["n_words", "n_removed", "kept"])


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs`` with its text less the passages that occur earlier.

    A word goes if it lies in 20 words that also start earlier: in a document
    with a smaller id (NULL last), in an earlier row of the same id, or earlier
    in the same text.  Windows are those of the input.  Texts under 20 words
    stay whole; NULL counts as empty.  ``docs`` has to be a stored table.

    Columns: ``row`` (see ``number_rows``), ``doc_id``, ``n_words``,
    ``n_removed``, ``kept`` (words joined by one space).
    """
    rows = number_rows(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), "row")
    anchors = checkpointed(rows.select(
        "row", F.pandas_udf(_anchors, "array<long>")("text").alias("anchors")))
    each = anchors.select("row", F.explode("anchors").alias("anchor"))
    # Kept, so that the planner can split the occurrences of a frequent anchor in the join.
    recurring = checkpointed(each.groupBy("anchor").count().filter("count > 1").select(
        "anchor", (F.col("count") > ANCHOR_TEXTS).alias("frequent")))
    shared = (each.join(recurring, "anchor").groupBy("row").agg(
        F.collect_set("anchor").alias("shared"),
        F.collect_set(F.when(F.col("frequent"), F.col("anchor"))).alias("frequent")))
    read = rows.join(shared, "row", "left")
    texts = (read.filter(F.col("shared").isNotNull())
             .select(F.coalesce("doc_id", F.lit(_LAST_ID)).alias("doc"), "row", "text", "shared",
                     "frequent")
             .mapInPandas(_surroundings, "shard long, text string, doc long, row long, start long"))
    firsts = (texts.repartition("shard").sortWithinPartitions("shard")
              .mapInPandas(_first_places, "row long, first long")
              .groupBy("row").agg(F.collect_list("first").alias("firsts")))
    cut = F.pandas_udf(_without_repeats, "n_words long, n_removed long, kept string")
    return (read.join(firsts, "row", "left")
            .select("row", "doc_id", cut("text", "shared", "firsts").alias("out"))
            .select("row", "doc_id", "out.*"))
