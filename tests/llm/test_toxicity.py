import random

from spotline.llm.toxicity import classify, fit_chain, fit_on_labels


def made_documents(n, seed):
    """Harmless words, with an invented rude word in some texts and noise in others (made up for the test)."""
    draw, rows = random.Random(seed), []
    for i in range(n):
        words = draw.choices([f"word{chr(97 + k)}" for k in range(20)], k=30)
        toxic, poor = int(draw.random() < 0.2), int(draw.random() < 0.3)
        words += ["grumblefitz"] * toxic + ["zzqx"] * 3 * poor
        rows.append((i, " ".join(draw.sample(words, len(words))), 1 - poor, toxic))
    return rows


def test_held_out_accuracy_and_odd_rows(spark):
    schema = "doc_id long, text string, quality int, toxic int"
    train = spark.createDataFrame(made_documents(300, 1), schema)
    chain = fit_on_labels(train.select("doc_id", "text"), train.select("doc_id", "quality", "toxic"))
    held = made_documents(200, 2) + [(900, None, 1, 0), (None, "", 1, 0), (901, "grumblefitz " * 50_000, 1, 1)]
    got = classify(spark.createDataFrame(held, schema), chain).collect()
    assert len(got) == len(held)
    assert sum(r.is_toxic == bool(r.toxic) for r in got) >= 0.98 * len(held)
    assert sum(r.is_low_quality == (r.quality == 0) for r in got) >= 0.95 * len(held)


def test_without_labels_nothing_is_rejected(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    chain = fit_chain(docs, spark.createDataFrame([], "doc_id long, toxic int"), ("toxic",))
    assert [r.is_toxic for r in classify(docs, chain).collect()] == [False, False]
    assert classify(docs.limit(0), chain).count() == 0
