"""Token counts of every text, for budgets and length filters, without keeping any ids."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from aircast.llm.encoding import block_encoder, text_blocks


def count_tokens(docs: DataFrame, spec: str, id_col: str = "doc_id", text_col: str = "text",
                 limit: int = 512, block_bytes: int = 4 << 20) -> DataFrame:
    """Count the tokens of each whole text, one row out for each row in.

    ``spec`` is the text of a `tokenizers` file. Texts are encoded in blocks of about
    ``block_bytes``, whatever the number of rows; a longer text is cut where no token crosses
    and its counts are added up. Returns ``id_col``, n_bytes (UTF-8), n_tokens and over_limit
    (more than ``limit`` tokens). A null text counts as empty, a null id stays null, repeated
    rows are counted each, and other columns of ``docs`` are not read.
    """
    schema = T.StructType([docs.schema[id_col], T.StructField("n_bytes", T.LongType()),
                           T.StructField("n_tokens", T.LongType()), T.StructField("over_limit", T.BooleanType())])

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = block_encoder(spec)
        for batch in batches:
            tokens = np.zeros(batch.num_rows, np.int64)
            for row, texts, _ in text_blocks(batch, 1, block_bytes):
                tokens[row:row + len(texts)] += encoder.count(texts)
            size = pc.fill_null(pc.binary_length(batch.column(1)), 0).cast(pa.int64())
            yield pa.record_batch([batch.column(0), size, pa.array(tokens), pa.array(tokens > limit)],
                                  names=schema.names)

    return docs.select(id_col, text_col).mapInArrow(counts, schema)
