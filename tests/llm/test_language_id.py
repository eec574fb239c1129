import random

import numpy as np

from spotline.llm import language_id


def made_text(draw, lang, words):
    """Words of an invented language (made up for the test)."""
    syllables = {"aa": ["ka", "lo", "mi", "te"], "bb": ["scho", "nen", "gr", "ei"], "cc": ["ñu", "çi", "la", "oué"]}[lang]
    return " ".join("".join(draw.choices(syllables, k=draw.randrange(1, 4))) for _ in range(words))


def made_documents(seed, n):
    draw = random.Random(seed)
    langs = draw.choices(["aa", "bb", "cc"], [8, 2, 1], k=n)
    return [(i, made_text(draw, lang, draw.randrange(3, 60)), lang) for i, lang in enumerate(langs)]


def test_held_out_accuracy_and_odd_rows(spark):
    schema = "doc_id long, text string, lang string"
    odd = [(None, "ka lo", None), (1001, None, "aa"), (1002, "", "bb"), (1003, "12 34!", "cc")]
    model = language_id.fit_languages(spark.createDataFrame(made_documents(1, 600) + odd, schema))
    held = made_documents(2, 300) + odd + [(2000, "scho nen " * 100_000, "bb")]
    docs = spark.createDataFrame(held, schema).selectExpr("*", "0 as score", "lang as `a.b`")
    got = language_id.detect_languages(docs, model)
    assert got.columns == ["doc_id", "lang", "a.b", "lang_pred", "score", "is_reliable"]
    rows = got.collect()
    assert len(rows) == len(held)
    known = [r for r in rows if r.doc_id is not None and not 1000 < r.doc_id < 2000]
    assert sum(r.lang_pred == r.lang for r in known) >= 0.98 * len(known)
    assert all(0 <= r.score <= 1 for r in rows) and any(r.is_reliable for r in rows)
    assert {(r.lang_pred, r.score, r.is_reliable) for r in rows if 1000 < (r.doc_id or 0) < 2000} == {("und", 0.0, False)}


def test_nothing_learned_from_no_languages(spark):
    docs = spark.createDataFrame([(1, "ka lo", None)], "doc_id long, text string, lang string")
    model = language_id.fit_languages(docs)
    assert language_id.detect_languages(docs, model).first().lang_pred == "und"


def test_long_texts_have_the_subwords_of_the_whole(monkeypatch):
    letters = language_id.unpacked(language_id.letter_table())
    text = made_text(random.Random(3), "cc", 200)
    whole = np.sort(np.concatenate(list(language_id.subword_buckets(text, letters))))
    for piece in (5, 64, len(text)):
        monkeypatch.setattr(language_id, "PIECE", piece)
        assert np.array_equal(np.sort(np.concatenate(list(language_id.subword_buckets(text, letters)))), whole)
