"""Token counts per document by rank-synchronous merging (see ``byte_bpe``)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from loanbook.llm import byte_bpe
from loanbook.llm.ragged import text_batches


def token_counts(docs: DataFrame, tokenizer: str, limit: int) -> DataFrame:
    """UTF-8 bytes and tokens of every text, and whether it has more than ``limit`` tokens.

    ``tokenizer`` is the path of a byte-level BPE ``tokenizer.json`` on every machine.  One row per
    input row: a null or empty text has 0 bytes and 0 tokens, repeated rows and null ids are kept.
    Columns other than ``doc_id`` and ``text`` are not read.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_bpe.load(tokenizer)
        for rows, data, offsets in text_batches(batches):
            n = encoder.count(data, offsets)
            yield pa.record_batch([rows.column("doc_id"), np.diff(offsets), n, n > limit], ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(count, f"doc_id {kind}, n_bytes long, n_tokens long, over_limit boolean")
