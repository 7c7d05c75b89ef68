"""Encoding, counting and token files against the tokenizers library."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from crease.llm import bpe, flat, token_counts, token_files

# Made-up texts with odd white space, contractions, special strings and scripts.
TEXTS = ["", None, " ", "a  b", "a \n b", "don't we'll 're'reader I'M x''s '", "'", "\t's", "a'", "s b", "<|endoftext|>",
         "x <|endoftext|>  y<|endoftext|><|endoftext|>'s", "<|startoftext|>Hi", "naïve ÉTÉ ΣΑΣ ΑΣ İstanbul", "éá", "́abc",
         "日本語 テスト 123 ٣٤٥ ½²", "😀😀👩‍👩‍👧", "a" * 1000, "ab" * 700, "x y　z\u0085q", "\x1c\x1da\x00b \x1f c", "aaa aaaa aaaaa", "a"]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@pytest.mark.parametrize("limit", [1 << 20, 40])
def test_ids_equal_the_librarys(name, limit):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    library, own = Tokenizer.from_file(path), bpe.codec(path)
    for chunk in flat.chunks(pa.array(TEXTS), limit):
        ids, counts = own.encode(chunk)
        assert own.count(chunk).tolist() == counts.tolist()
        for k, found in enumerate(np.split(ids, np.cumsum(counts)[:-1])):
            assert found.tolist() == library.encode(TEXTS[chunk.first + k] or "", add_special_tokens=False).ids


def test_jobs_keep_rows_and_round_trip(spark, scratch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = [(k % 20 if k else None, t) for k, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    decoded = bpe.decode_ids(bpe.encode_texts(docs, path), path).collect()
    assert sorted((r.doc_id or -1, r.decoded) for r in decoded) == sorted((d or -1, t or "") for d, t in rows)
    library = Tokenizer.from_file(path)
    size = {t: len(library.encode(t or "", add_special_tokens=False).ids) for t in TEXTS}
    assert {r.text: r.n_tokens for r in token_counts.count_tokens(docs, path).collect()} == size
    token_files.write_token_files(docs, path, f"{scratch}/files")
    at = 0
    for r in sorted(token_files.read_token_files(spark, f"{scratch}/files").collect(), key=lambda r: r.start):
        assert r.start == at and zlib.crc32(r.ids) == r.ids_crc32 and bytes(r.ids[-4:]) == bytes(4)
        at += r.n_tokens
    assert at == sum(size[t] + 1 for t in TEXTS)
    empty = docs.where("false")
    assert bpe.encode_texts(empty, path).count() == token_counts.count_tokens(empty, path).count() == 0


def test_code_lengths_are_limited_and_complete():
    counts = np.array([0] + [2**k for k in range(30)])
    lengths = token_files.code_lengths(counts, 8)
    assert lengths[0] == 0 and lengths.max() == 8 and sum(2.0 ** -int(n) for n in lengths[1:]) == 1
    assert token_files.code_lengths(np.array([0, 5])).tolist() == [0, 1]
