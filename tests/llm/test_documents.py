"""Text operators against plain versions on small rows made up for the tests."""

import hashlib
import random
import re
from collections import Counter
from itertools import islice

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from drivescore.llm import (
    exact_dedup,
    fingerprints,
    jobs,
    language,
    mixing,
    packing,
    passages,
    quality,
    sharding,
    simhash,
)
from drivescore.llm.components import connected_components
from drivescore.llm.text import hash_words, number_rows, shingle_hashes

SPACE = re.compile(r"[\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, size string, row string"


def stored(spark, tmp_path, texts, ids=None, sources=None):
    """A stored table whose extra columns bear names that the operators use themselves."""
    ids = ids or range(len(texts))
    rows = [(i, t, "en", s, "x", "y")
            for i, t, s in zip(ids, texts, sources or ["a"] * len(texts), strict=True)]
    path = str(tmp_path / "docs.parquet")
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(path)
    return spark.read.parquet(path)


def sample_texts(seed=1, n=60):
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    shared = " ".join(rng.choices(vocabulary, k=45))
    texts = []
    for i in range(n):
        words = rng.choices(vocabulary, k=rng.choice([3, 19, 20, 60, 200]))
        if i % 4 == 0:
            words.insert(rng.randrange(len(words)), shared)
        texts.append(" ".join(words))
    return [*texts, texts[3], texts[7] + " \n", texts[9].replace(" ", "\t"), "", None, " \n ",
            " ".join(["again"] * 50), "ünïcode " * 30, texts[20] + " end",
            " ".join(rng.choices(vocabulary, k=30_000))]


def test_exact_groups_equal_texts_without_white_space(spark, tmp_path):
    texts = sample_texts()
    ids = [*range(len(texts) - 1), None]
    docs = stored(spark, tmp_path, texts, ids)
    plain = [SPACE.sub("", t or "") for t in texts]
    for options in ({}, {"block_chars": 7}, {"hash_block": lambda b: F.length(b).cast("long")}):
        got = {r["doc_id"]: r for r in exact_dedup.exact_groups(docs, **options).collect()}
        assert len(got) == len(texts)
        for i, text in zip(ids, plain, strict=True):
            group = [j for j, other in enumerate(plain) if other == text]
            keep = min(group, key=lambda j: (-len(texts[j] or ""), j))
            assert got[i]["keep_id"] == ids[keep]
            assert got[i]["group_size"] == len(group)
            assert got[i]["kept"] == (i == ids[keep])
            assert got[i]["text_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def test_of_rows_repeated_whole_one_stays(spark, tmp_path):
    docs = stored(spark, tmp_path, ["a b"] * 5, ids=[4] * 5)
    for groups in (exact_dedup.exact_groups(docs), simhash.near_groups(docs)):
        assert groups.filter("kept").count() == 1
        assert groups.count() == 5


def test_row_numbers_stay_when_cores_are_lost(spark, tmp_path):
    path = str(tmp_path / "rows.parquet")
    spark.range(160).repartition(16).write.parquet(path)
    session = spark.newSession()  # a session whose settings no other test has changed
    numbered = number_rows(session.read.parquet(path), "row")
    before = {r["id"]: r["row"] for r in numbered.collect()}
    settings = spark.sparkContext._jsc.sc().conf()
    settings.set("spark.default.parallelism", "2")
    try:
        again = number_rows(session.read.parquet(path), "row")
        assert {r["id"]: r["row"] for r in again.collect()} == before
    finally:
        settings.remove("spark.default.parallelism")


def plain_simhash(text):
    words = [w for w in SPACE.split(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_counts_bits_of_shingles():
    for text in [*sample_texts()[:70], "One", "ONE two", "É É é é"]:
        assert simhash.simhash(text) == plain_simhash(text)


def plain_components(nodes, linked):
    label = {n: n for n in nodes}
    for a in nodes:
        for b in nodes:
            if label[a] != label[b] and linked(a, b):
                low, high = sorted((label[a], label[b]))
                label = {n: low if x == high else x for n, x in label.items()}
    return label


@pytest.mark.parametrize("radius", [1, 2])
def test_covering_tables_lose_no_link(spark, radius):
    rng = random.Random(radius)
    prints = {0, (1 << 64) - 1, 1 << 63}
    for _ in range(25):
        x = rng.getrandbits(64)
        for _ in range(rng.randrange(6)):
            prints.add(x)
            for _ in range(rng.randrange(1, 5)):
                x ^= 1 << rng.randrange(64)
        prints.add(x)
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    frame = spark.createDataFrame([(p,) for p in signed], "print long")
    links = simhash.close_links(frame, radius)
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    expected = plain_components(signed, lambda a, b: ((a ^ b) % (1 << 64)).bit_count() <= radius)
    assert {p: found.get(p, p) for p in signed} == expected


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (200, 200)]
    got = {r["node"]: r["component"] for r in
           connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)}


def test_near_groups_keep_the_smallest_id(spark, tmp_path):
    texts = sample_texts()
    docs = stored(spark, tmp_path, texts)
    prints = [plain_simhash(t) for t in texts]
    label = plain_components(range(len(texts)),
                             lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    got = simhash.near_groups(docs).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == label
    assert {r["doc_id"] for r in got if r["kept"]} == set(label.values())


def plain_removal(texts):
    seen, out = set(), []
    for text in texts:
        words = [w for w in SPACE.split(text or "") if w]
        gone = set()
        for i in range(len(words) - 19):
            window = tuple(words[i:i + 20])
            if window in seen:
                gone.update(range(i, i + 20))
            seen.add(window)
        out.append((len(words), len(gone),
                    " ".join(w for i, w in enumerate(words) if i not in gone)))
    return out


def test_repeated_passages_go_after_their_first_place(spark, tmp_path):
    texts = sample_texts()
    got = {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept"])
           for r in passages.remove_repeats(stored(spark, tmp_path, texts)).collect()}
    assert [got[i] for i in range(len(texts))] == plain_removal(texts)
    assert sum(removed for _, removed, _ in got.values()) > 500


def test_a_phrase_may_stand_in_any_number_of_contexts(spark, tmp_path):
    # The phrase of smallest hash is the anchor of all windows around it.
    phrases = [[f"p{i}", *"bcdefgh"] for i in range(20_000)]
    phrase = " ".join(min(phrases, key=lambda p: shingle_hashes(hash_words(p), 8)[0]))
    new = map(str, range(10**9))
    texts = [" ".join([*islice(new, 12), phrase, *islice(new, 12)]) for _ in range(50_000)]
    texts += [texts[5], texts[9] + " end", " ".join(texts[7].split()[3:]) + " " + texts[8]]
    got = {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept"])
           for r in passages.remove_repeats(stored(spark, tmp_path, texts)).collect()}
    assert [got[i] for i in range(len(texts))] == plain_removal(texts)


def test_fingerprints_estimate_shared_shingles(spark):
    rng = random.Random(5)
    words = [str(rng.random()) for _ in range(9000)]
    whole, part, other = " ".join(words[:6000]), " ".join(words[:600]), " ".join(words[3000:])
    frame = spark.createDataFrame([(whole, part, other)], "a string, b string, c string").select(
        *[fingerprints.sketch_of(c).alias(c) for c in "abc"])
    near = frame.select(fingerprints.containment("b", "a"), fingerprints.containment("a", "b"),
                        fingerprints.resemblance("a", "c"), fingerprints.resemblance("a", "a"),
                        fingerprints.merge(F.array("a", "c")) == fingerprints.sketch_of(
                            F.lit(" ".join(words)))).first()
    assert near[0] == 1 and near[3] == 1 and near[4]
    assert near[1] == pytest.approx(0.1, abs=0.03) and near[2] == pytest.approx(1 / 3, abs=0.05)
    assert fingerprints.sketch(None) == fingerprints.sketch(" \n") == ""
    assert len(fingerprints.sketch("one two")) == 8


def test_short_texts_are_compared_by_all_their_shingles(spark):
    texts = [[f"{i}-{k}" for k in range(8 + i % 50)] for i in range(200)]
    rows = [(" ".join(t), " ".join([*t[:-1], "other"]), len(t) - 4) for t in texts]
    a, b = fingerprints.sketch_of("a"), fingerprints.sketch_of("b")
    got = spark.createDataFrame(rows, "a string, b string, n int").select(
        "n", fingerprints.resemblance(a, b), fingerprints.containment(a, b)).collect()
    for n, alike, within in got:
        assert alike == pytest.approx((n - 1) / (n + 1)) and within == pytest.approx((n - 1) / n)


def test_language_is_learned_from_labelled_rows(spark):
    rng = random.Random(2)
    syllables = {"xx": ["ka", "lo", "mi"], "yy": ["str", "ung", "ech"], "zz": ["ñes", "cié", "ora"]}

    def text(name, n=30):
        return " ".join("".join(rng.choices(syllables[name], k=3)) for _ in range(n))

    rows = [(text(n), n) for n in syllables for _ in range(40)] + [(None, "xx"), ("lone", None)]
    filters = language.train(spark.createDataFrame(rows, "text string, lang string"))
    for name in syllables:
        predicted, score = filters.predict(text(name) + " 12 %%")
        assert predicted == name and 0.8 < score <= 1
    assert filters.predict(None) == filters.predict("12 % _") == filters.predict("½ ①") == ("und", 0.0)
    assert filters.predict("a")[0] in syllables
    with pytest.raises(ValueError):
        language.train(spark.createDataFrame([(None, "xx")], "text string, lang string"))


def test_targets_reshare_what_small_sources_cannot_take():
    got = mixing.targets({"a": 10, "b": 1000, None: 500}, [5, 2, 1])
    assert got["a"] == 30
    assert sum(got.values()) == pytest.approx(1510)
    assert got["b"] == pytest.approx(2 * got[None])


def test_budget_is_met_exactly_where_lengths_allow():
    import numpy as np
    sizes, counts = np.array([7, 11, 400, 0]), np.array([50, 40, 9, 5])
    for budget in (0, 18, 500, 1803, 3333):
        picked = mixing.fit_budget(sizes, counts, budget)
        assert (picked <= counts).all() and (picked >= 0).all()
        assert sizes @ picked == budget
    assert (mixing.fit_budget(sizes, counts, 10**6) == counts).all()
    assert np.array([10, 20]) @ mixing.fit_budget(np.array([10, 20]), np.array([3, 3]), 57) == 50


def test_budget_of_a_source_of_a_trillion_words():
    sizes = np.array([100, 300, 1000, 5000])
    counts = np.array([4_000_000_000, 2_000_000_000, 800_000_000, 100_000_000])
    total = int(sizes @ counts)
    assert total > 2e12
    for percent in (30, 60):
        budget = total * percent // 100 + 100
        picked = mixing.fit_budget(sizes, counts, budget)
        assert int(sizes @ picked) == budget // 100 * 100
        assert (abs(picked / counts - percent / 100) < 1e-6).all()


@pytest.fixture()
def small_partitions(spark):
    """Settings under which Spark splits a join's partitions that are large next to a few kilobytes."""
    small = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.shuffle.partitions": "20",
             "spark.sql.adaptive.coalescePartitions.enabled": "false",
             "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
             "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k"}
    before = {k: spark.conf.get(k) for k in small}
    for k, v in small.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


@pytest.mark.parametrize("group", [exact_dedup.exact_groups, simhash.near_groups])
def test_a_large_group_is_split_between_tasks(spark, tmp_path, small_partitions, group):
    docs = stored(spark, tmp_path, ["same text"] * 6000 + [f"text {i}" for i in range(300)])
    docs = docs.repartition(40)
    docs.write.parquet(str(tmp_path / "spread"))
    groups = group(spark.read.parquet(str(tmp_path / "spread")))
    assert groups.filter("kept").count() == 301
    groups.collect()
    assert "skew=true" in groups._jdf.queryExecution().executedPlan().toString()


def test_pipeline_keeps_all_columns_of_a_labelled_corpus(spark, tmp_path):
    """Texts of two made-up languages with exact and near copies, and columns of clashing names."""
    rng = random.Random(9)
    words = {"xx": [f"{a}{b}o" for a in "bdfgk" for b in "aeiu"], "yy": [f"{a}{b}sh" for a in "lmnrt" for b in "aeiu"]}
    rows = []
    for i in range(200):
        lang = "xx" if i % 2 else "yy"
        rows.append((i, " ".join(rng.choices(words[lang], k=400)), lang, "ab"[i % 2], i))
    exact = [(200 + i, rows[i][1] + " ", rows[i][2], rows[i][3], i) for i in range(20)]
    near = [(300 + i, rows[i][1] + " end", rows[i][2], rows[i][3], i) for i in range(20, 30)]
    junk = [(400 + i, t, None, "a", i) for i, t in enumerate(["12 ½", "", None])]
    names = ["row", "copies", "found", "_row", "_copies", "Row_"]
    schema = "doc_id long, text string, lang string, source string, n long"
    docs = spark.createDataFrame(rows + exact + near + junk, schema).select(
        "*", *[F.concat(F.lit(n), "n").alias(n) for n in names])
    folder = str(tmp_path / "corpus")
    docs.write.parquet(f"{folder}/documents.parquet")
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        columns = docs.columns
        stage(spark, docs, folder).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
        assert docs.columns == columns
        assert docs.filter(" or ".join(f"{n} <> concat('{n}', n)" for n in names)).count() == 0
        kept.append({r["doc_id"] for r in docs.select("doc_id").collect()})
    known, distinct, apart, _ = kept
    assert known == {r[0] for r in rows + exact + near}
    assert len(distinct) == 210 and len(distinct & {r[0] for r in rows + near}) == 190
    assert {r[0] for r in rows[30:]} <= apart <= distinct
    assert corpus_pipeline.run(spark, folder).count() > 0


def test_mix_takes_each_source_to_its_target(spark, tmp_path):
    texts = ["word " * (i % 23) for i in range(300)]
    sources = [None if i % 10 == 0 else "abc"[min(i % 10 // 4, 2)] for i in range(300)]
    docs = stored(spark, tmp_path, texts, sources=sources)
    got = mixing.mix_sources(docs, (5, 2, 1)).collect()
    assert len(got) == 300
    taken, target = Counter(), {}
    for r in got:
        assert r["taken"] == r["copies"] * r["size"] <= 3 * r["size"]
        taken[r["source"]] += r["taken"]
        target[r["source"]] = r["target"]
    assert all(abs(taken[s] - target[s]) <= 1 for s in target)
    again = {r["doc_id"]: r["taken"] for r in mixing.mix_sources(docs, (5, 2, 1)).collect()}
    assert again == {r["doc_id"]: r["taken"] for r in got}


def test_boundaries_have_the_least_padding():
    rng = random.Random(3)
    lengths = sorted(rng.sample(range(200), 9))
    counts = [rng.randrange(1, 9) for _ in lengths]

    def padding(bounds):
        return sum(n * (min(b for b in bounds if b >= x) - x)
                   for x, n in zip(lengths, counts, strict=True))

    from itertools import combinations
    for k in (1, 2, 4, 9, 12):
        bounds = packing.best_boundaries(lengths, counts, k)
        best = min(padding((*c, lengths[-1]))
                   for c in combinations(lengths[:-1], min(k, len(lengths)) - 1))
        assert len(bounds) == min(k, len(lengths)) and padding(bounds) == best


def test_batches_stay_within_their_budget(spark, tmp_path):
    docs = stored(spark, tmp_path, ["w " * (i % 37) for i in range(400)] + [None, "w " * 900])
    got = packing.pack(docs, buckets=4, batch_tokens=200).collect()
    batches = {}
    for r in got:
        assert r["length"] <= r["padded_length"]
        batches.setdefault(r["batch"], []).append(r)
    assert len(got) == 402 and sorted(batches) == list(range(len(batches)))
    for rows in batches.values():
        assert len({r["padded_length"] for r in rows}) == 1
        assert sorted(r["slot"] for r in rows) == list(range(len(rows)))
        assert len(rows) == 1 or len(rows) * rows[0]["padded_length"] <= 200


def test_shards_are_equal_in_bytes_and_keep_copies_together(spark, tmp_path):
    rng = random.Random(4)
    texts = ["x" * rng.randrange(200) + str(i) for i in range(3000)] + ["copy"] * 8 + ["hot " * 20] * 3000
    got = sharding.assign_shards(stored(spark, tmp_path, texts), 8).collect()
    shards = {}
    for r in got:
        assert r["size"] == len(texts[r["doc_id"]]) + 1
        shards.setdefault(r["shard"], []).append(r)
    total = sum(r["size"] for r in got)
    assert len(got) == len(texts) and sorted(shards) == list(range(8))
    for rows in shards.values():
        assert sorted(r["slot"] for r in rows) == list(range(len(rows)))
        assert abs(sum(r["size"] for r in rows) - total / 8) <= 0.05 * total / 8
    assert len({r["shard"] for r in got if texts[r["doc_id"]] == "copy"}) == 1


def test_quality_follows_junk_lines(spark):
    rng = random.Random(6)

    def text(good):
        lines = [" ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(12)) + "."
                 for _ in range(6)]
        return "\n".join(lines if good else lines[:2] + ["### $$ | || %% " * 8] * 4)

    rows = [(i, text(i % 3 > 0), int(i % 3 > 0)) for i in range(300)] + [(None, "x", 1), (301, None, 0)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.train(frame.drop("quality"), frame.drop("text"))
    new = [text(True), text(False), "", None]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in new], "text string")
           .select(quality.quality_of(model, "text")).collect()]
    assert got[0] > 0.8 and got[1] < 0.2 and got[2] == got[3] and 0 <= got[2] <= 1


def test_empty_tables_give_empty_results(spark, tmp_path):
    docs = stored(spark, tmp_path, ["a"]).filter("false")
    for result in (exact_dedup.exact_groups(docs), simhash.near_groups(docs),
                   passages.remove_repeats(docs), mixing.mix_sources(docs, (1,)),
                   packing.pack(docs), sharding.assign_shards(docs, 4)):
        assert result.count() == 0


@pytest.mark.parametrize("texts", [[], ["one two", "12 %", None]])
def test_jobs_that_learn_run_without_labelled_documents(spark, tmp_path, texts):
    rows = [(i, t, None, "a") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string") \
        .write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    languages = jobs.identify_languages(spark, str(tmp_path)).collect()
    assert [(r["lang_pred"], r["score"]) for r in languages] == [("und", 0.0)] * len(texts)
    scores = jobs.score_quality(spark, str(tmp_path)).collect()
    assert [(r["score"], r["predicted"]) for r in scores] == [(0.5, 1)] * len(texts)
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r["text"] for r in packed} == set(texts[:1])
