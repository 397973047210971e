"""The toxicity score on held-out made-up texts."""

import random

from bazaar.llm import toxicity


def frame(spark, count=600):
    """Made-up texts in a made-up language; the toxic ones hold words that start with glork or name a zump."""
    rng = random.Random(2)
    word = lambda: "".join(rng.choices("etaoin", k=4))
    rows = []
    for i in range(count):
        words, toxic = [word() for _ in range(rng.choice([10, 60, 300]))], i % 4 == 0
        if toxic:
            for _ in range(4):
                words.insert(rng.randrange(len(words)), rng.choice(["Zump!", "glork" + word()]))
        rows.append((i, " ".join(words), int(toxic)))
    return spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")


def test_held_out_texts_are_told_apart(spark):
    docs = frame(spark)
    model = toxicity.learn(docs.select("doc_id", "text").where("doc_id % 5 > 0"), docs.select("doc_id", "toxic"))
    assert 0 < len(model.weights) < 5000
    scored = docs.where("doc_id % 5 = 0").withColumn("score", toxicity.toxicity_score(docs["text"], model)).collect()
    right = sum((r.score >= toxicity.TOXIC) == bool(r.toxic) for r in scored)
    assert right >= 0.97 * len(scored)


def test_odd_texts_and_labels(spark):
    docs = frame(spark, 40)
    odd = spark.createDataFrame([(None,), ("",), ("zump " * 200_000,), ("!!",)], "text string")
    for labels in (docs.selectExpr("doc_id", "toxic"), docs.selectExpr("doc_id", "cast(null as int) as toxic"),
                   docs.selectExpr("doc_id", "0 as toxic").limit(0)):
        model = toxicity.learn(docs.select("doc_id", "text"), labels)
        scores = [r[0] for r in odd.select(toxicity.toxicity_score(odd["text"], model)).collect()]
        assert len(scores) == 4 and all(0 <= score <= 1 for score in scores)
    assert max(scores) < 0.01
    assert odd.limit(0).select(toxicity.toxicity_score(odd["text"], model)).collect() == []
