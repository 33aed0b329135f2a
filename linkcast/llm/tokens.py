"""Tokenize documents into token ids."""

import os
from functools import partial
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, make_valid_utf8, octet_length

from linkcast.llm.kernels import bpe

ID_BYTES = 4
DEFAULT_TOKENIZER = "byte_bpe_50k.json"


def tokenize(
    docs: DataFrame, tokenizer_file: str | None = None, eos_id: int = 0
) -> DataFrame:
    """Tokenize each row's full ``text``, append ``eos_id``, and return ``doc_id`` and ``ids``.

    ``ids`` is binary, with one little-endian unsigned 32-bit integer per token. Null text is
    treated as empty and yields only ``eos_id``. ``tokenizer_file`` is a ``tokenizers`` model and
    defaults to ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``. It is read once on the driver and
    broadcast, so executors do not need a local copy.
    """
    path = Path(tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    model = docs.sparkSession.sparkContext.broadcast(
        {"definition": path.read_text("utf-8")}
    )
    texts = docs.select(
        col("doc_id").cast("long"), make_valid_utf8("text").alias("text")
    )
    return texts.mapInArrow(
        partial(bpe.encode_batches, model, eos_id), "doc_id long, ids binary"
    )


def token_count(ids: Column) -> Column:
    """Return the number of tokens in a binary ``ids`` value."""
    return (octet_length(ids) / ID_BYTES).cast("long")
