"""Token counts and the codec against the tokenizers library."""

import hashlib
import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tidewater.llm import bpe, bpe_codec, token_counts

FOLDER = os.environ["TOKENIZER_DIR"]
ODD = [None, "", " ", "a", "İstanbul ΣΑΣ ǅ ½²", "e\u0301 é", "x<|endoftext|>y <|endoftext|>", "a" * 30_000, " \n\t" * 999,
       "don't DON'T we'll", "漢字かな 👩‍👩‍👧 \x85\x1c", "ab" * 5_000 + "=" * 1_500]


@pytest.fixture(scope="module")
def codec():
    path = os.path.join(FOLDER, "word_bpe_49k.json")
    return bpe_codec.build_tables(bpe.load_vocabulary(path)), Tokenizer.from_file(path)


@settings(max_examples=300, deadline=None)
@given(text=st.text(st.characters(codec="utf-8", max_codepoint=0x52F), max_size=60))
def test_codec_equals_library_on_any_text(codec, text):
    tables, library = codec
    ids = bpe_codec.encode(text, tables)
    assert ids.tolist() == library.encode(text, add_special_tokens=False).ids
    assert bpe_codec.decode(ids, tables) == library.decode(ids.tolist(), skip_special_tokens=False)


def test_encoded_rows(spark, codec):
    rows = spark.createDataFrame([(i, t, 7) for i, t in enumerate(ODD)] + [(1, "", 7)],
                                 "doc_id long, text string, n_tokens int")
    path = os.path.join(FOLDER, "word_bpe_49k.json")
    found = bpe_codec.encode_documents(rows, path).collect()
    assert len(found) == len(ODD) + 1
    for row in found:
        ids = codec[1].encode(ODD[row.doc_id] or "", add_special_tokens=False).ids
        text = codec[1].decode(ids, skip_special_tokens=False)
        assert row.token_ids == ids and row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_token_counts(spark):
    path = os.path.join(FOLDER, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(ODD)], "doc_id long, text string, n_bytes string")
    found = token_counts.count_tokens(rows, path, limit=4).collect()
    assert len(found) == len(ODD)
    for row in found:
        text = ODD[row.doc_id] or ""
        assert row.n_tokens == len(library.encode(text, add_special_tokens=False).ids)
        assert row.n_bytes == len(text.encode()) and row.over_limit == (row.n_tokens > 4)
    assert token_counts.count_tokens(rows.limit(0), path).count() == 0


def test_whole_tokens_are_one_token():
    path = os.path.join(FOLDER, "byte_bpe_50k.json")
    library, proven = Tokenizer.from_file(path), list(token_counts.whole_tokens(bpe.load_vocabulary(path)))
    assert len(proven) > 40_000
    assert all(len(e.ids) == 1 for e in library.encode_batch(proven, add_special_tokens=False))
