"""The search for benchmark passages in one batch of texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from crease.llm import decontaminate, flat


def _terms(texts):
    return decontaminate.terms_of(next(flat.chunks(pa.array(texts, pa.string()))))


def _found(texts, items):
    terms, counts = _terms(texts)
    batch = pa.RecordBatch.from_arrays(
        [pa.array(range(len(texts))), flat.binary_array(terms.view(np.uint8), 2 * np.concatenate(([0], np.cumsum(counts))))],
        names=["key", "terms"])
    vectors = np.random.default_rng(1).normal(size=(decontaminate.TERMS, 8)).astype(np.float32)
    wanted = [(k, _terms([t])[0]) for k, t in enumerate(items)]
    return [(r["key"], r["item"], r["overlap"]) for out in decontaminate._matches(iter([batch]), vectors, wanted) for r in out.to_pylist()]


def test_passages_are_found_in_empty_short_long_and_cut_texts():
    # Made-up words; the last text holds the first 27 of the item's 30 words.
    words = [f"word{i}" for i in range(30)]
    item = " ".join(words)
    texts = ["", None, "one two", item, "x " * 500 + item + " y" * 9, "", " ".join(words[:27])]
    assert _found(texts, [item, "one two"]) == [(2, 1, 1.0), (3, 0, 1.0), (4, 0, 1.0), (6, 0, 0.9)]
    assert _found(texts, []) == []
    assert _found(["one"], [item]) == []


@pytest.mark.parametrize("n", [1, 3, 5, 8, 9, 12, 20])
def test_items_of_any_length_are_found_at_every_word(n):
    # Made-up words; every text holds its own item, the first one at the first word of a block.
    items = [" ".join(f"item{k}x{i}" for i in range(n)) for k in range(8)]
    texts = [" ".join([*(f"before{k}x{i}" for i in range(16 + k)), items[k], *(f"after{k}x{i}" for i in range(20))]) for k in range(8)]
    assert [f for f in _found(texts, items) if f[0] == f[1]] == [(k, k, 1.0) for k in range(8)]
