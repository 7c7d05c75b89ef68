"""Token counts of texts without making their ids."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.llm import flat
from crease.llm.bpe import codec, with_column


def count_tokens(df: DataFrame, tokenizer: str, text: str = "text", into: str = "n_tokens") -> DataFrame:
    """Add the number of tokens that a vocabulary file gives each text.

    A worker counts the pieces of each distinct pre-token once, joins that count
    to the pre-tokens of every text, and sums.  Nothing is shuffled and no ids
    are made.  A null or empty text has 0 tokens.  Special strings inside a text
    count as one token each.  Other columns and repeated rows stay as they are;
    ``into`` must not name a column of ``df``.
    """
    if into in df.columns:
        raise ValueError(f"column {into} exists already")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(batch.schema.get_field_index(text))
            counts = [codec(tokenizer).count(chunk) for chunk in flat.chunks(column)]
            yield with_column(batch, into, pa.array(np.concatenate(counts or [np.zeros(0, np.int64)])))

    return df.mapInArrow(run, df.withColumn(into, F.lit(0).cast("long")).schema)
