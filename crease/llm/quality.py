"""Quality rules for texts: length and repetition."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from crease.llm import flat, repeats

MIN_WORDS = 20
WINDOW = 8
MAX_REPEATED_PERCENT = 30
# The repetition verdict looks at repeats of at least this many words.
MIN_REPEAT = 5
MAX_COVERED_PERCENT = 30
MAX_LONGEST_PERCENT = 20
SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_covered_words", "longest_repeat")


def _sum(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.concatenate(([0], np.cumsum(values, dtype=np.int64)))
    return np.diff(total[offsets])


def measure(chunk: flat.Chunk) -> dict[str, np.ndarray]:
    """The measures of every text of a chunk."""
    data, offsets = chunk.data, chunk.offsets
    starts, ends = flat.word_spans(data, offsets)
    texts = flat.owners(starts, offsets)
    n_words = np.bincount(texts, minlength=len(chunk))
    words = np.concatenate(([0], np.cumsum(n_words)))
    out = {"n_words": n_words,
           "word_chars": _sum(~flat.IS_SPACE[data] & ((data & 0xC0) != 0x80), offsets),
           "n_symbols": _sum(SYMBOLS[data], offsets)}

    breaks = np.flatnonzero(data == 10)
    line_starts = np.union1d(breaks + 1, offsets[:-1][offsets[:-1] < len(data)])
    line_starts = line_starts[line_starts < len(data)]
    has_word = np.diff(np.searchsorted(starts, np.append(line_starts, len(data)))) > 0
    line_ends = np.append(line_starts, len(data))[1:]
    line_ends = line_ends - (data[line_ends - 1] == 10)
    line_starts, line_ends = line_starts[has_word], line_ends[has_word]
    line_texts = flat.owners(line_starts, offsets)
    lines = flat.span_hashes(data, line_starts, line_ends)
    _, first = np.unique(flat.scramble(lines + line_texts.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)), return_index=True)
    out["n_dup_lines"] = (np.bincount(line_texts, minlength=len(chunk))
                          - np.bincount(line_texts[first], minlength=len(chunk)))

    longest = repeats.longest_repeats(flat.span_hashes(data, starts, ends), texts, words[1:])
    out["n_repeat_words"] = _sum(repeats.covered(longest, WINDOW), words)
    out["n_covered_words"] = _sum(repeats.covered(longest, MIN_REPEAT), words)
    out["longest_repeat"] = np.zeros(len(chunk), np.int64)
    np.maximum.at(out["longest_repeat"], texts, longest)
    return out


def score_quality(df: DataFrame, text: str = "text") -> DataFrame:
    """Add quality measures and two verdicts to every text.

    Words are runs of anything but ASCII white space.  ``base_failed``: fewer
    than 20 words, or over 30 % of the words lie in 8-word windows found twice or
    more in the text.  ``kept`` also limits the words covered by maximal repeats
    of 5 words or more (30 %) and the longest single repeat (20 % of the text,
    once it has 5 words).  A null or empty text has zero measures and fails.
    Rows stay as they are and in number; columns of the same names are replaced.
    """
    df = df.drop(*MEASURES, "base_failed", "kept")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in flat.chunks(batch.column(batch.schema.get_field_index(text))):
                m = measure(chunk)
                failed = (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEATED_PERCENT * m["n_words"])
                repetitive = ((100 * m["n_covered_words"] > MAX_COVERED_PERCENT * m["n_words"])
                              | ((m["longest_repeat"] >= MIN_REPEAT)
                                 & (100 * m["longest_repeat"] > MAX_LONGEST_PERCENT * m["n_words"])))
                rows = batch.slice(chunk.first, len(chunk))
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, *(pa.array(m[k].astype(np.int64)) for k in MEASURES), pa.array(failed), pa.array(~failed & ~repetitive)],
                    names=[*rows.schema.names, *MEASURES, "base_failed", "kept"])

    added = [*(StructField(name, LongType()) for name in MEASURES), *(StructField(name, BooleanType()) for name in ("base_failed", "kept"))]
    return df.mapInArrow(run, StructType([*df.schema, *added]))
