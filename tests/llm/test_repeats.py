"""Suffix arrays, byte removal and quality measures against brute force."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from crease.llm import flat, quality, repeated_bytes, suffix_array


def test_suffix_array_and_prefixes():
    rng = random.Random(2)
    for _ in range(400):
        text = [rng.randrange(rng.choice([1, 2, 3, 8])) for _ in range(rng.randrange(60))] * rng.choice([1, 1, 3])
        order = sorted(range(len(text)), key=lambda i: text[i:])
        found = suffix_array.suffix_array(np.array(text, np.int64))
        assert found.tolist() == order
        common = suffix_array.neighbour_prefixes(np.array(text, np.int64), found) if text else []
        for i, j in zip(order[1:], order):
            same = 0
            while max(i, j) + same < len(text) and text[i + same] == text[j + same]:
                same += 1
            assert common[i] == same


@pytest.mark.parametrize("shard_fragments", [4000, 5])
def test_repeated_strings_go_wherever_they_stand(spark, scratch, shard_fragments, length=40):
    rng = random.Random(5)
    base, texts = "".join(rng.choice("abcdé \n") for _ in range(500)), [None, "", "a" * 300, "short"]
    for _ in range(150):
        at = rng.randrange(400)
        text = base[at:at + rng.randrange(200)]
        cut = rng.randrange(len(text) + 1)
        texts.append(text[:cut] + rng.choice(["", "x", "yz"]) + text[cut:])
    data = [(t or "").encode() for t in texts]
    places = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    want = []
    for k, d in enumerate(data):
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if places[d[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        want.append((k, len(d), sum(gone), len(re.findall(b"\1+", gone)), bytes(x for x, g in zip(d, gone) if not g)))
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    got = repeated_bytes.remove_repeats(docs, f"{scratch}/t", length=length, shard_fragments=shard_fragments).collect()
    assert sorted((*r[:4], bytes(r[4])) for r in got) == want


def test_quality_measures():
    rng = random.Random(1)
    texts = ["", None, " ", "\n", "a\na", "\n\na \na \n a", "a " * 100, "é" * 5, "# < |"]
    texts += [" ".join(rng.choice("abc") for _ in range(rng.randrange(60))) + rng.choice(["", "\n"]) for _ in range(100)]
    for limit in (1 << 20, 100):
        for chunk in flat.chunks(pa.array(texts), limit):
            found = quality.measure(chunk)
            for k in range(len(chunk)):
                text = texts[chunk.first + k] or ""
                words = text.split()
                windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
                often = Counter(windows)
                again = {j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + 8)}
                lines = [x for x in text.split("\n") if x.strip()]
                assert [found[m][k] for m in quality.MEASURES[:5]] == [
                    len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again)]


def test_quality_keeps_other_columns(spark):
    docs = spark.createDataFrame([(1, "x", " ".join(map(str, range(30)))), (None, None, None)], "doc_id long, kept string, text string")
    assert sorted((r.doc_id or 0, r.base_failed, r.kept) for r in quality.score_quality(docs).collect()) == [(0, True, False), (1, False, True)]
