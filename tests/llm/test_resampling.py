"""The draw against a plain version over a few made-up texts."""

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from drivescore.llm import resampling

SCHEMA = "doc_id long, text string"


def features(text, max_run):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    runs = [" ".join(found[i:i + n]) for n in range(1, max_run + 1)
            for i in range(len(found) - n + 1)]
    return len(found), [zlib.crc32(r.encode()) % 50 for r in runs]


def plain(docs, target, percent, max_run, min_words):
    found = {i: features(t, max_run) for i, t in docs}
    s = Counter(b for _, fs in found.values() for b in fs)
    t = Counter(b for x in target for b in features(x, max_run)[1])
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + 50) / ((s[b] + 1) * (t.total() + 50))))
            for b in range(50)]
    out = {}
    for i, (n, fs) in found.items():
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in fs) // len(fs) if fs else 0
        out[i] = [n, len(fs), weight, weight + math.floor(-1000 * math.log(-math.log((h + .5) / 2**32))), None]
    fit = sorted((-o[3], i) for i, o in out.items() if o[0] >= min_words)
    for place, (_, i) in enumerate(fit[:percent * len(fit) // 100], 1):
        out[i][4] = place
    return out


@pytest.mark.parametrize("max_run", [1, 3])
def test_draw_equals_plain_version(spark, max_run):
    texts = ["Red cat, red CAT", "éÉ ½ and\x00zero", "", None, "!?", "one", "blue dog " * 3000]
    docs = [(i, f"{texts[i % len(texts)]} {i % 5}" if texts[i % len(texts)] else texts[i % len(texts)])
            for i in range(60)]
    target = ["red dog", None, "the red cat"]
    got = resampling.resample(
        spark.createDataFrame(docs, SCHEMA), spark.createDataFrame([(t,) for t in target], "t string")
        .withColumnRenamed("t", "text"), 40, 7, max_run=max_run, buckets=50, min_words=2)
    want = plain(docs, target, 40, max_run, 2)
    assert {r["doc_id"]: list(r)[2:] for r in got.collect()} == want
    assert any(w[4] for w in want.values())


def test_odd_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    target = spark.createDataFrame([(1, "a b")], SCHEMA)
    assert resampling.resample(empty, target, 50, 1).count() == 0
    same = spark.createDataFrame([(None, "a b"), (None, "a b"), (2, "a b")], "doc_id long, text string")
    drawn = resampling.resample(same.withColumn("rank", same["text"]), empty, 100, 1, min_words=1)
    assert sorted(r["rank"] for r in drawn.collect()) == [1, 2, 3]
