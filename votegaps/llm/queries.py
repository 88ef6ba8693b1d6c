"""Predefined queries that apply each corpus operator to a full table with default settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    sha2,
    sort_array,
    struct,
    transform,
    when,
)

from votegaps.llm import bpe, lm_scoring
from votegaps.llm.batches import limit_arrow_batch_size
from votegaps.llm.exact_dedup import exact_copies
from votegaps.llm.html_extraction import extract_main_text
from votegaps.llm.jaccard_join import near_duplicates
from votegaps.llm.license_scan import scan_licenses
from votegaps.llm.line_dedup import deduplicate_lines
from votegaps.llm.packing import tokenize_and_chunk, pack_chunks
from votegaps.llm.quality_rules import judge_quality
from votegaps.llm.secret_scan import scan_secrets

MAX_SEQUENCE_TOKENS = 2048


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table, which has at least the ``doc_id`` and ``text`` columns."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def packing_layout(docs: DataFrame) -> DataFrame:
    """Return each chunk's position in the training sequences and a checksum of its token ids."""
    chunks_df = tokenize_and_chunk(docs, bpe.default_tokenizer(), MAX_SEQUENCE_TOKENS)
    with limit_arrow_batch_size(docs.sparkSession):
        return pack_chunks(
            chunks_df.withColumn("ids_crc32", crc32("ids")).drop("ids"),
            MAX_SEQUENCE_TOKENS,
        )


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences, heuristically minimizing their number."""
    return packing_layout(read_documents(spark, data_dir))


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing boilerplate."""
    pages_df = extract_main_text(spark.read.parquet(f"{data_dir}/pages.parquet"))
    return pages_df.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of both forms."""
    encoded_df = bpe.encode(
        read_documents(spark, data_dir), bpe.default_tokenizer(), decoded=True
    )
    return encoded_df.select(
        "doc_id",
        (length("ids") / bpe.ID_BYTES).cast("long").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that differ only in whitespace, and identify the one to keep per group."""
    groups_df = exact_copies(read_documents(spark, data_dir))
    return groups_df.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all license text matches in each document."""
    return scan_licenses(read_documents(spark, data_dir))


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Give every document its group of near duplicates."""
    return near_duplicates(read_documents(spark, data_dir))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a model trained on 6/7 of them. Null ids are never held out."""
    docs = read_documents(spark, data_dir)
    is_held_out = (crc32(col("doc_id").cast("string")) % 7).eqNullSafe(2)
    model = lm_scoring.train(docs.filter(~is_held_out))
    return lm_scoring.score(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.unigrams.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "bits_per_byte",
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's strong findings by kind, and list all its spans as kind:start:end.

    A strong finding spans its full match, so an assignment starts at the variable name.
    """

    def to_sortable_span(span: Column, index: Column) -> Column:
        start = when(span["strong"], span["match_start"]).otherwise(span["start"])
        sort_keys = (
            start.alias("start"),
            (~span["strong"]).alias("weak"),
            index.alias("number"),
        )
        return struct(*sort_keys, span["kind"].alias("kind"), span["end"].alias("end"))

    def format_spans(spans: Column) -> Column:
        spans = sort_array(transform(spans, to_sortable_span))
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    def count_spans(kind: str) -> Column:
        return array_size(F.filter("spans", lambda span: span["kind"] == kind)).cast(
            "long"
        )

    return scan_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")),
        sha2(format_spans(F.filter("spans", lambda span: span["strong"])), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the chunks of lines that occur earlier in the corpus."""
    return deduplicate_lines(read_documents(spark, data_dir))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics, with flags for failing a base rule and passing all rules."""
    metric_names = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    n_words = col("n_words")
    return judge_quality(read_documents(spark, data_dir), report=metric_names).select(
        "doc_id",
        *metric_names,
        ((n_words < 20) | (100 * col("n_repeat_words") > 30 * n_words)).alias(
            "base_failed"
        ),
        col("rejected_by").isNull().alias("kept"),
    )
