import hashlib
import re

import pytest

from spotline.llm import exact_dedup
from spotline.llm.exact_dedup import ContentTable, bucket_starts, drop_equal_texts, equal_text_groups

SCHEMA = "doc_id bigint, text string, kept boolean"


def expected(rows):
    groups = {}
    for i, text, *_ in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), i is None, i or 0, i))
    out = []
    for i, text, *_ in rows:
        key = re.sub(r"[\x20\x09-\x0D]", "", text or "")
        keep = min(groups[key])[-1]
        out.append((i, keep, len(groups[key]), i == keep, hashlib.sha256(key.encode()).hexdigest()))
    return sorted(out, key=repr)


def test_groups_match_brute_force(spark):
    texts = [None, "", " \n", "a b", "ab ", "a\u00a0b", "ä b", "äb", "a" * 50_000, "A b"]
    rows = [(i, texts[i % len(texts)] if i % 7 else "common text", True) for i in range(400)] + [(None, "a b", True)]
    got = equal_text_groups(spark.createDataFrame(rows, SCHEMA).repartition(5))
    assert sorted(map(tuple, got.collect()), key=repr) == expected(rows)


def test_kept_rows_keep_their_columns(spark):
    rows = [(1, "x y", None), (2, "xy", None), (3, "z", True)]
    got = drop_equal_texts(spark.createDataFrame(rows, SCHEMA))
    assert got.columns == ["doc_id", "text", "kept"] and {r[0] for r in got.collect()} == {1, 3}


def test_one_row_stays_whatever_the_ids(spark):
    rows = [(1, "x y", None), (1, "x y", None), (1, "xy", True), (2, "xy", None), (None, "q", None), (None, "q", None),
            (3, "other", None), (3, "x y", None), (None, "q ", None), (4, None, None), (5, "", None)]
    got = drop_equal_texts(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert sorted((tuple(r)[:2] for r in got), key=str) == [(1, "x y"), (3, "other"), (4, None), (None, "q ")]


def test_empty_table(spark):
    assert equal_text_groups(spark.createDataFrame([], SCHEMA)).count() == 0


def test_large_buckets_are_split(spark):
    docs = spark.range(3000).selectExpr("id", "repeat(cast(id as string), 50) as text")
    prints = docs.mapInArrow(exact_dedup._fingerprints, exact_dedup._PRINTS)
    few, many = bucket_starts(prints, 1 << 30), bucket_starts(prints, 10_000)
    assert few[0] == many[0] == 0 and len(many) > len(few) and len(set(many)) == len(many)
    got = equal_text_groups(docs.withColumnRenamed("id", "doc_id"), bucket_bytes=10_000)
    assert got.count() == 3000 and got.where("not kept").count() == 0


def test_a_task_takes_several_buckets(spark):
    rows = [(i, "word " * (i % 500), None) for i in range(2000)]
    got = equal_text_groups(spark.createDataFrame(rows, SCHEMA).repartition(5), bucket_bytes=10_000, tasks=3)
    assert sorted(map(tuple, got.collect()), key=repr) == expected(rows)


def test_table_tells_equal_hashes_apart():
    table = ContentTable()
    assert [table.entry(5, c) for c in (b"a", b"b", b"a")] == [0, 1, 0]
    assert [table.entry(k, b"%d" % k) for k in range(3000)][-1] == table.entry(2999, b"2999")


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_tables(spark, folder, request):
    docs = spark.read.parquet(f"{request.getfixturevalue(folder)}/documents.parquet").select("doc_id", "text")
    assert sorted(map(tuple, equal_text_groups(docs).collect()), key=repr) == expected(docs.collect())
