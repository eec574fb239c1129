import pytest

from spotline.llm.source_mixing import leaf_budgets, mix_sources


def test_shortage_goes_to_siblings_before_other_parents(spark):
    leaves = spark.createDataFrame([("a", "x", 10), ("a", "y", 1000), ("b", "z", 1000)], "domain string, source string, tokens long")
    weights = {"a": 1.0, "b": 1.0, "a/x": 1.0, "a/y": 1.0, "b/z": 1.0}
    got = leaf_budgets(leaves, ("domain", "source"), 400.0, weights, 0.5, 1.0).collect()
    assert {r.source: r.budget for r in got} == pytest.approx({"x": 10.0, "y": 190.0, "z": 200.0})


def test_mixture_fills_its_budget_with_whole_epochs(spark):
    rows = [(k, "one two three four", "d", "en", "big" if k % 10 else "small", "x") for k in range(2000)]
    rows += [(None, "a b", "d", None, None, "x"), (5000, None, "d", "en", "big", "x"), (5001, "", "d", "en", "big", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, domain string, lang string, source string, epoch string")
    got = mix_sources(docs, share=0.8, seed=1).collect()
    assert abs(sum(r.n_tokens for r in got) - 0.8 * 8002) < 20
    assert len({(r.doc_id, r.epoch) for r in got}) == len(got)
    assert {5000, 5001} <= {r.doc_id for r in got}
    small = [r.epoch for r in got if r.source == "small"]
    assert max(small) >= 1 and small.count(0) == 200  # its weight is above its share of the tokens
    assert mix_sources(docs.limit(0)).count() == 0


def test_long_documents_do_not_end_a_selection(spark):
    """Many short texts and one that is too long for the budget: whatever the seed, the short ones fill it."""
    rows = [(k, "word " * 20, "d", "en", "web") for k in range(50)] + [(50, "word " * 1500, "d", "en", "web")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, domain string, lang string, source string")
    for seed in range(4):
        got = mix_sources(docs, share=0.4, epochs=1, seed=seed).collect()
        assert 980 <= sum(r.n_tokens for r in got) <= 1000
