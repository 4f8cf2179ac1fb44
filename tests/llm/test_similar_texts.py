"""Groups of similar texts against a comparison of all pairs; all texts are made up."""

import random

import pytest

from drivescore.llm import similar_texts

SCHEMA = "doc_id long, text string, n int"


def shingles(text):
    found = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
    return {tuple(found[i:i + 3]) for i in range(max(1, len(found) - 2))} if found else set()


def plain_groups(docs):
    group = {i: i for i, _ in docs}
    sets = [(i, shingles(t)) for i, t in docs]
    for i, a in sets:
        for j, b in sets:
            if i < j and a and 100 * len(a & b) >= 90 * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    return {i: (len(s), group[i]) for i, s in sets}


def edited(rng, words, edits):
    """A copy with some words replaced, left out or added."""
    out = list(words)
    for _ in range(edits):
        at = rng.randrange(len(out))
        out[at:at + 1] = rng.choice([[f"new{rng.random()}"], [], [out[at], f"more{rng.random()}"]])
    return out


@pytest.mark.parametrize("frequent_at", [similar_texts.FREQUENT_TEXTS, 2])
def test_groups_equal_comparison_of_all_pairs(spark, monkeypatch, frequent_at):
    monkeypatch.setattr(similar_texts, "FREQUENT_TEXTS", frequent_at)
    monkeypatch.setattr(similar_texts, "MIN_REPEATS", 2)
    monkeypatch.setattr(similar_texts, "RANGE_SHINGLES", 2000)  # several ranges
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(300)]
    passage = rng.choices(vocabulary, k=60)  # shared by otherwise different texts
    texts = [None, "", " \t", "one", "One", "one two", "ONE  two\n", "a b c", "ab c", "É b c", "é b c"]
    for size in (12, 40, 150, 150):
        words = rng.choices(vocabulary, k=size)
        copies = [words]
        for _ in range(40):  # copies of copies make chains of links
            copies.append(edited(rng, rng.choice(copies), rng.choice([0, 1, 1, 2, 3])))
        texts += [" ".join(c) for c in copies]
    texts += [" ".join(passage + rng.choices(vocabulary, k=rng.choice([3, 6, 30]))) for _ in range(40)]
    docs = list(enumerate(texts, 100))
    rng.shuffle(docs)
    got = similar_texts.similar_groups(spark.createDataFrame([(*d, 0) for d in docs], SCHEMA))
    want = plain_groups(docs)
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got.collect()} == want
    assert 5 < len({g for _, g in want.values()}) < len(docs) - 40


def test_numbers_of_texts_are_exact(spark):
    most = similar_texts.FREQUENT_TEXTS
    n = most + 5_000
    texts = spark.range(n).selectExpr("id as row", """
        concat('in every text ', id, if(id % 3 = 0, ' in each third text', ''), if(id % 500 = 0, ' but seldom this', ''))
        as text""")
    entries = similar_texts.shared_shingles(texts, 3, 1).selectExpr("explode(shared) as entry")
    got = {r["shingle"]: (r["count"], r["texts"]) for r in entries.selectExpr(
        f"entry & {(1 << 48) - 1} as shingle", "shiftright(entry, 48) as texts")
        .groupBy("shingle", "texts").count().collect()}

    def of(text):
        return got[int(similar_texts.shingle_set(text)[0])]

    assert of("in every text") == (n, most)
    assert of("in each third") == (-(-n // 3), -(-n // 3))
    assert of("but seldom this") == (-(-n // 500), -(-n // 500))


def test_odd_rows(spark):
    assert similar_texts.similar_groups(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(None, "a b c d", 1), (7, "a b c d", 1), (7, "a b c d", 1), (None, None, 1)]
    got = similar_texts.similar_groups(spark.createDataFrame(rows, SCHEMA))
    assert sorted((r["n_shingles"], r["component_id"]) for r in got.collect() if r["n_shingles"]) == [(2, 7)] * 3
    assert got.filter("n_shingles = 0 and component_id is null").count() == 1
