import time

from spotline.llm.substring_dedup import drop_repeated_passages, span_hashes

PASSAGE = "The first of three sentences stands here. The second one follows it at once. The third one ends it."


def test_later_copies_of_a_passage_go(spark):
    rows = [(3, f"Own words begin this text. {PASSAGE} Own words end it."), (1, f"{PASSAGE} A tail."),
            (2, "Nothing in here repeats. It has three sentences. All of them are its own."),
            (4, None), (5, ""), (6, f"{PASSAGE} {PASSAGE}"), (None, "short")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, removed string").repartition(3)
    got = {r.doc_id: r for r in drop_repeated_passages(docs).collect()}
    assert len(got) == len(rows)
    assert got[1].text == rows[1][1] and got[2].text == rows[2][1]
    assert got[3].text == "Own words begin this text. Own words end it."
    cut = got[3].removed[0]
    assert rows[0][1][cut.begin:cut.end].strip() == PASSAGE
    assert got[4].text is None and got[5].text == "" and got[6].text == "" and got[None].text == "short"
    assert drop_repeated_passages(docs.limit(0)).count() == 0


def test_long_passage_without_full_stops(spark):
    words = " ".join(f"word{k}" for k in range(60))
    docs = spark.createDataFrame([(1, words), (2, words)], "doc_id long, text string")
    assert {r.doc_id: r.text for r in drop_repeated_passages(docs).collect()} == {1: words, 2: ""}


def test_passages_of_short_sentences(spark):
    """Dialogue, a long sentence with short ones after it, and a script without spaces (made up for the test)."""
    passages = ["Stop! Who? Me. Yes, you. Why? Run! Now! Where? Home. Go!",
                "This one sentence has more than ten words all by itself. So. It. Is. Over. Now.",
                "今天天气很好。我们去公园。花都开了！"]
    rows = [(k, f"Start {k} here.\n{p}\nFinal {k} words.") for k, p in enumerate(p for p in passages for _ in "ab")]
    got = {r.doc_id: r.text for r in drop_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {k: text if k % 2 == 0 else f"Start {k} here.\nFinal {k} words." for k, text in rows}


def test_blanks_at_the_end_take_little_time():
    began = time.process_time()
    assert len(span_hashes("One two three. " * 9 + " " * 1_000_000)) and len(span_hashes(" " * 1_000_000)) == 0
    assert time.process_time() - began < 5
