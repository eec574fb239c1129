import random
import re

import pytest

from spotline.llm.components import connected_components
from spotline.llm.ngram_join import near_duplicate_groups, one_of_each_group


def shingle_set(text):
    low = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", low)
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def roots(nodes, links):
    parent = {n: n for n in nodes}

    def find(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        parent[b] = a
    return {n: find(n) for n in nodes}


def expected(rows):
    sets = {i: shingle_set(t) for i, t in rows}
    ids, holders = sorted(sets), {}
    for i in ids:
        for s in sets[i]:
            holders.setdefault(s, []).append(i)
    near = {(a, b) for h in holders.values() for k, a in enumerate(h) for b in h[k + 1:]}
    links = [(a, b) for a, b in near if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    found = roots(ids, links)
    return sorted((i, len(sets[i]), found[i]) for i in ids)


def made_texts():
    """Random word texts with exact copies, chains of edits, short and empty texts (made up for the test)."""
    draw = random.Random(3)
    words = [f"w{k}" for k in range(300)]
    texts = [None, "", " \n ", "one", "One", "two words", "a b c d e", "A B c d e", "a b c d"]
    for _ in range(25):
        base = draw.choices(words, k=draw.choice((8, 30, 60, 200)))
        for _ in range(draw.randint(1, 12)):
            texts.append(" ".join(base))
            if draw.random() < 0.8:  # each copy differs a little from the one before, so ends of a chain are far apart
                base = list(base)
                base[draw.randrange(len(base))] = draw.choice(words)
    shared = " ".join(draw.choices(words, k=40))
    texts += [shared + " " + " ".join(draw.choices(words, k=draw.randint(1, 60))) for _ in range(60)]
    return texts


def test_groups_match_brute_force(spark):
    rows = list(enumerate(made_texts(), 5))
    random.Random(4).shuffle(rows)
    got = near_duplicate_groups(spark.createDataFrame(rows, "doc_id bigint, text string").repartition(4))
    assert sorted(map(tuple, got.collect())) == expected(rows)


def test_odd_rows(spark):
    schema = "doc_id bigint, text string, component_id string"
    assert near_duplicate_groups(spark.createDataFrame([], schema)).count() == 0
    rows = [(None, "a b c", "x"), (1, "a b c", "x"), (1, "a b c", "x"), (2, "a B c", "y")]
    got = near_duplicate_groups(spark.createDataFrame(rows, schema))
    assert sorted(map(tuple, got.collect()), key=repr) == [(1, 1, 1), (1, 1, 1), (2, 1, 1), (None, 1, None)]
    assert [tuple(r) for r in one_of_each_group(spark.createDataFrame(rows[2:], schema)).collect()] == [(1, "a b c", "x")]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_tables(spark, folder, request):
    docs = spark.read.parquet(f"{request.getfixturevalue(folder)}/documents.parquet").select("doc_id", "text")
    assert sorted(map(tuple, near_duplicate_groups(docs).collect())) == expected(docs.collect())


def test_components(spark):
    draw = random.Random(5)
    edges = [(k, k + 1) for k in range(0, 40)] + [(draw.randrange(100, 300), draw.randrange(100, 300)) for _ in range(120)]
    got = {r[0]: r[1] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    nodes = {n for a, b in edges for n in (a, b) if a != b}
    assert got == {n: r for n, r in roots({n for e in edges for n in e}, edges).items() if n in nodes}


def test_many_copies_of_one_text(spark):
    """Copies with few to many edits: some link with the original, some only with each other (made up for the test)."""
    draw = random.Random(6)
    base = [f"w{k}" for k in range(120)]
    rows = []
    for k in range(150):
        words = list(base)
        for _ in range(draw.randint(0, 6)):
            at = draw.randrange(len(words))
            words[at:at + draw.randint(0, 2)] = [f"x{draw.randrange(12)}"] * draw.randint(0, 2)
        rows.append((k * 7 % 150, " ".join(words)))
        if k % 5 == 0:  # a further edit of a text that may itself be far from the original
            words[draw.randrange(len(words))] = "y"
            rows.append((150 + k, " ".join(words)))
    got = sorted(map(tuple, near_duplicate_groups(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()))
    assert got == expected(rows)
    assert 1 < len({component for _, _, component in got}) < len(got)


def test_near_copies_that_share_less_with_a_third_text(spark):
    """Pairs one word apart, both with a third of a shorter text (made up for the test)."""
    draw = random.Random(7)
    rows = []
    for k in range(0, 450, 3):
        x = [f"w{draw.randrange(10 ** 6)}" for _ in range(200)]
        y = list(x)
        y[draw.randrange(len(y))] = "other"
        b = x[:66] + [f"w{draw.randrange(10 ** 6)}" for _ in range(124)]
        rows += [(k + n, " ".join(words)) for n, words in enumerate((b, x, y))]
    got = near_duplicate_groups(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert sorted(map(tuple, got.collect())) == expected(rows)
