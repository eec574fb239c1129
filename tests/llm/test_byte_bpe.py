import os
import random

import pytest
import tiktoken

from spotline.llm.byte_bpe import SPLIT_PATTERN, PrefixEncoder, decode_ids, encode_text, read_ranks

RANKS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_multi_50k.tiktoken")
pytestmark = pytest.mark.skipif(not os.path.exists(RANKS), reason="TOKENIZER_DIR names no vocabulary")

TEXTS = ["", None, "Hello world, it's 42!", "  two  spaces \n\n\t x ", "naïve Übergröße 漢字かな", "a\x1cb\x85c\u2003d\u00a0e",
         "👩‍👩‍👧 emoji", "x" * 5000, "abc " * 4000, "|---|---| ===== ", "ﬁ ½ ٣٤ ǅ", "\u200b\ufeff", "   ", "don't we'll I'D"]


def reference():
    return tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(RANKS), special_tokens={})


def test_ids_and_bytes(spark, small_dir):
    docs = [(i, t, "old") for i, t in enumerate(TEXTS)]
    docs += [(100 + r[0], r[1], "old") for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect()]
    got = decode_ids(encode_text(spark.createDataFrame(docs, "doc_id long, text string, decoded string"), RANKS), RANKS)
    own = reference()
    assert {r["doc_id"]: (r["ids"], bytes(r["decoded"])) for r in got.collect()} == {
        i: (own.encode_ordinary(t or ""), (t or "").encode()) for i, t, _ in docs}


def test_no_rows(spark):
    assert encode_text(spark.createDataFrame([], "doc_id long, text string"), RANKS).count() == 0


def test_appends_and_edits():
    encoder, own, draw = PrefixEncoder(read_ranks(RANKS)), reference(), random.Random(1)
    raw = b""
    last = []
    for _ in range(60):
        raw += bytes(draw.choices(b"aeinrst ", k=draw.randint(1, 5)))
        encoder.extend(raw, last)
        assert encoder.ids(last) == own._core_bpe.encode_single_piece(raw)
    for _ in range(40):
        at = draw.randrange(len(raw))
        new = raw[:at] + bytes(draw.choices(b"aeinrst", k=draw.randint(0, 3))) + raw[at + draw.randint(0, 3):]
        last = encoder.edited(raw, last, new)
        raw = new
        assert encoder.ids(last) == own._core_bpe.encode_single_piece(raw)
