"""BPE encoding and decoding of documents with a compiled tokenization automaton.

The automaton is compiled once and broadcast; its size depends only on the vocabulary. No shuffle is
needed. Token IDs are stored as one binary value per text, in the format that training code
memory-maps: little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.types import StructType

from votegaps.llm.batches import broadcast_from_factory, in_slices
from votegaps.llm.documents import texts
from votegaps.llm.word_tokenizer import WordTokenizer

ID_BYTES = 4

# Each distinct word is encoded once per slice, so larger slices avoid more repeated work.
_SLICE_BYTES = 6 * 2**20


def default_tokenizer() -> str:
    """Return the path of the default tokenizer file under ``TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(
            "set TOKENIZER_DIR to the folder that holds word_bpe_49k.json"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def encode(docs: DataFrame, tokenizer_path: str, decoded: bool = False) -> DataFrame:
    """Tokenize documents, returning ``doc_id``, ``ids`` and optionally the ``decoded`` text.

    No special tokens are added, but any that appear literally in a text are recognised. Null, empty
    and blank texts produce no IDs. Rows are encoded independently and are not deduplicated.
    """
    tokenizer_bc = _broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, _SLICE_BYTES):
            columns = {
                "doc_id": batch["doc_id"],
                "ids": tokenizer_bc.value.encode(batch["text"]),
            }
            if decoded:
                columns["decoded"] = tokenizer_bc.value.decode(columns["ids"])
            yield pa.record_batch(columns)

    schema = StructType([docs.schema["doc_id"]]).add("ids", "binary")
    return texts(docs).mapInArrow(
        encode_batches, schema.add("decoded", "string") if decoded else schema
    )


def decode(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode ``ids``, returning ``doc_id`` and the ``decoded`` text (empty for null ``ids``).

    As defined by the tokenizer, tokens keep their end-of-word markers and are joined with spaces.
    """
    tokenizer_bc = _broadcast_tokenizer(encoded_df.sparkSession, tokenizer_path)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, _SLICE_BYTES, "ids"):
            text = tokenizer_bc.value.decode(batch["ids"])
            yield pa.record_batch({"doc_id": batch["doc_id"], "decoded": text})

    df = encoded_df.select("doc_id", coalesce("ids", lit(b"")).alias("ids"))
    return df.mapInArrow(
        decode_batches, StructType([df.schema["doc_id"]]).add("decoded", "string")
    )


@lru_cache(maxsize=2)
def _broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    tokenizer = WordTokenizer(Path(path).read_text(encoding="utf-8"))
    return broadcast_from_factory(spark, lambda: tokenizer)
