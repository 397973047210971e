"""Similarity, decontamination, quality, URLs, sharding and neighbours against brute force on small rows."""

import random
import re

import numpy as np
import pyarrow.parquet as pq
import pytest

from bazaar.llm import decontamination, nearest, quality, sharding, similarity, url_filter
from bazaar.llm.tables import stored


def texts(count, seed=0):
    """Made-up texts: random ones, copies and near copies, some very short."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdefgh", k=3))
    base = [[word() for _ in range(rng.choice([3, 8, 60, 200]))] for _ in range(count // 6)]
    out = [None, "", " \n "]
    while len(out) < count:
        words = list(rng.choice(base))
        for _ in range(rng.choice([0, 0, 1, 2, 5])):
            words[rng.randrange(len(words))] = word()
        out.append(" ".join(words))
    return out


def groups(rows):
    sets = {i: set(similarity.shingles(text).tolist()) for i, text in rows}
    label = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 80 * len(sets[a] | sets[b]) and label[b] < label[a]:
                    label[a], changed = label[b], True
    return {i: (len(sets[i]), label[i]) for i in sets}


def test_similar_documents_equal_brute_force(spark, monkeypatch):
    # Blocks of so few documents that large groups are searched in parts.
    monkeypatch.setattr(similarity, "PART", 4)
    rows = list(enumerate(texts(150)))
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id bigint, text string, component_id string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similarity.similar_documents(docs).collect()}
    assert found == groups(rows)
    kept = similarity.distinct_documents(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, (_, c) in found.items() if i == c}


def test_similarity_of_empty_table(spark):
    assert similarity.similar_documents(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []


def test_contaminated_words_equal_brute_force(spark):
    docs = [(1, "a b c d e f g h i j k"), (2, "x " + "er " * 20 + "y"), (3, None), (4, ""), (5, "É one TWO three"),
            (6, "é one two three"), (None, "b c d e f g h i j k l m n o p q r s"), (6, "é one two three")]
    items = [("1", "b c d e f g h i j k l m n o p"), ("2", "er " * 14), ("3", "one two"), ("4", None), ("5", "..."),
             ("6", "é one"), ("7", "One two!")]
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda c: c[0].lower(), t or ""))
    expected = set()
    for doc, text in docs:
        words, hit, named = split(text), set(), set()
        for item, wanted in items:
            wanted = split(wanted)
            n = min(10, len(wanted))
            for k in range(len(wanted) - n + 1 if n else 0):
                for i in range(len(words) - n + 1):
                    if words[i:i + n] == wanted[k:k + n]:
                        hit.update(range(i, i + n))
                        named.add(item)
        if hit:
            expected.add((doc, len(hit), tuple(sorted(named))))
    frame = spark.createDataFrame(docs, "doc_id bigint, text string")
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    found = decontamination.contaminated_words(frame, benchmark)
    keyed = frame.withColumn("doc_key", decontamination.doc_key()).join(found, "doc_key")
    assert {(r.doc_id, r.n_hit, tuple(r["items"])) for r in keyed.collect()} == expected
    assert decontamination.clean_documents(frame, benchmark).count() == 2
    assert decontamination.clean_documents(frame, benchmark.limit(0)).count() == len(docs)


def test_quality_on_held_out_texts(spark):
    rng = random.Random(1)
    # Made-up prose, and the same with noise after each word.
    good = [" ".join("".join(rng.choices("etaoin", k=4)) for _ in range(40)) + "." for _ in range(200)]
    bad = [text.replace(" ", "### ") for text in good[:100]]
    rows = [(i, text, int(i < 200)) for i, text in enumerate(good + bad)]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, quality int")
    model = quality.learn(frame.select("doc_id", "text").where("doc_id % 3 > 0"), frame.select("doc_id", "quality"))
    scored = frame.where("doc_id % 3 = 0").withColumn("score", quality.quality_score(frame["text"], model)).collect()
    assert all((r.score >= quality.GOOD) == bool(r.quality) for r in scored)
    odd = spark.createDataFrame([(None,), ("",)], "text string")
    assert all(0 <= r[0] <= 1 for r in odd.select(quality.quality_score(odd["text"], model)).collect())
    nothing = quality.learn(frame.select("doc_id", "text"), frame.select("doc_id", "quality").limit(0))
    assert nothing.score(np.array([quality.features("x")]))[0] == pytest.approx(quality.GOOD)


def test_longest_rule_decides(spark):
    urls = [None, "no host", "http://Blog.Example.org/en/12?q", "http://example.org", "http://xexample.org/es/1",
            "https://a.b.com/de/x#y", "https://a.b.com/fr/", "http://example.org/es/1", "http://org/x"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    rules = spark.createDataFrame(url_filter.RULES, "rule string, verdict string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, rules).collect()}
    assert found == {
        0: ("", "", None, "allow"), 1: ("", "", None, "allow"),
        2: ("blog.example.org", "/en/12", "example.org/en/1", "block"), 3: ("example.org", "", None, "allow"),
        4: ("xexample.org", "/es/1", "org/", "allow"), 5: ("a.b.com", "/de/x", "com/de/", "block"),
        6: ("a.b.com", "/fr/", "com/fr/", "allow"), 7: ("example.org", "/es/1", "example.org/es/", "block"),
        8: ("org", "/x", "org/", "allow")}


def test_every_shard_has_the_mixture(spark):
    rows = [(i, None if i % 9 == 0 else f"text {i}", [None, "a", "b", "b", "b"][i % 5]) for i in range(803)]
    placed = sharding.interleave(spark.createDataFrame(rows, "doc_id bigint, text string, source string"), 7).toPandas()
    assert sorted(placed.doc_id) == list(range(803))
    sizes = placed.groupby("shard").slot.agg(["count", "max"])
    assert set(sizes["count"]) <= {114, 115} and (sizes["max"] + 1 == sizes["count"]).all()
    mixture = placed.fillna({"source": ""}).groupby(["source", "shard"]).size().unstack()
    assert (mixture.max(axis=1) - mixture.min(axis=1)).max() <= 2


def test_shards_hold_whole_rows_in_slot_order(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sharding, "FILE", 200)
    # Made-up rows with null and repeated ids, and some that are equal in all columns.
    rows = [(None if i % 5 == 0 else i % 40, None if i % 7 == 0 else f"text {i % 90}", "ab"[i % 2], [None, str(i % 3)])
            for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, tags array<string>")
    found = sharding.write_shards(docs, f"{tmp_path}/shards", 4).collect()
    assert sorted(map(repr, rows)) == sorted(repr((r.doc_id, r.text, r.source, r.tags)) for r in found)
    for shard in range(4):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        slots = [slot for file in files for slot in pq.ParquetFile(file).read(["slot"])["slot"].to_pylist()]
        assert len(files) > 1 and slots == list(range(75))
    assert sharding.interleave(docs.limit(0)).count() == 0


def test_shards_keep_values_that_look_alike(spark):
    # Made-up rows that differ only in how their lists are cut, and a column named like an inner one.
    tags = [["a, b"], ["a", "b"], [None], ["null"], [], None, ["a", None], [None, "a"], ['a", "b']]
    rows = [(1, "text", "x", value, "k") for value in tags]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, tags array<string>, _key string")
    found = sharding.interleave(docs, 2)
    assert found.columns == [*docs.columns, "slot", "shard"]
    assert sorted(repr(tuple(r)[:5]) for r in found.collect()) == sorted(map(repr, rows))


def test_neighbours_equal_brute_force(spark):
    rng = np.random.default_rng(0)
    vectors = [rng.normal(size=4).round(1).tolist() for _ in range(60)] + [[1.0, 0.0, 0.0, 0.0]] * 30
    rows = list(enumerate(vectors)) + [(90, None), (91, [0.0] * 4), (92, [float("nan"), 1.0]), (93, [None, 1.0])]
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    found = nearest.nearest(frame, frame["vec_id"] % 10 == 0, 5).toPandas()
    x = np.array(vectors)
    for query in range(0, 90, 10):
        scores = (x * x[query]).sum(1)
        order = [i for i in np.lexsort((np.arange(90), -scores)) if i != query][:5]
        assert found[found.query_id == query].sort_values("rank").vec_id.tolist() == order
    assert set(found.query_id) == set(range(0, 90, 10))


def test_quality_weighs_all_pairs_of_labelled_documents(spark):
    """Made-up texts whose labels overlap: at the learnt weights, the loss over all pairs is least."""
    rng = np.random.default_rng(3)
    rows = [(i, " ".join(rng.choice(["one", "Two", "3", "|", "four!"], int(rng.integers(5, 40)))), int(rng.random() < 0.4))
            for i in range(300)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.learn(frame.select("doc_id", "text"), frame.select("doc_id", "quality"), penalty=0.01)
    x = np.array([quality.features(text) for _, text, _ in rows])
    scale, good = x.std(0) + 1e-6, np.array([label for *_, label in rows]) == 1
    ahead = ((x[good][:, None] - x[~good][None]) / scale).reshape(-1, x.shape[1])
    slope = ahead.T @ (1 / (1 + np.exp(ahead @ (model.weights * scale)))) / len(ahead) - 0.01 * model.weights * scale
    assert np.abs(slope).max() < 1e-3
    assert model.cut == pytest.approx(np.quantile(model.strength(x), (~good).mean()))


def test_quality_features_are_written_before_they_are_summed(spark, monkeypatch):
    # Otherwise each task of the first sum holds two Python workers.
    written = []
    monkeypatch.setattr(quality, "stored", lambda df, name: written.append(stored(df, name)) or written[-1])
    frame = spark.createDataFrame([(i, "made up " * i + "!" * (i % 2), i % 2) for i in range(20)],
                                  "doc_id long, text string, quality int")
    quality.learn(frame.select("doc_id", "text"), frame.select("doc_id", "quality"))
    plan = written[0]._jdf.queryExecution().executedPlan().toString()
    assert len(written) == 1 and "Scan parquet" in plan and "Python" not in plan and "MapInPandas" not in plan


def test_quality_is_learnt_with_data_frames_alone(spark, monkeypatch):
    """An RDD would leave executors with idle Python workers of a second kind."""
    frame = spark.createDataFrame([(i, "Plain words. " * 9 if i % 2 else "<<a|b>> " * 9, i % 2) for i in range(12)],
                                  "doc_id long, text string, quality int")
    monkeypatch.setattr(type(frame), "rdd", property(lambda self: pytest.fail("an RDD was used")))
    model = quality.learn(frame.select("doc_id", "text"), frame.select("doc_id", "quality"))
    good, bad = model.score(np.array([quality.features(text) for text in ("Plain words. " * 9, "<<a|b>> " * 9)]))
    assert bad < quality.GOOD <= good
