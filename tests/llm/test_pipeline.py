import corpus_pipeline
from tests.llm.corpus import (
    collect_by_doc_id,
    create_docs_df,
    replace_random_words,
    generate_text,
)
from votegaps.llm import bpe
from votegaps.scratch import materialize

BASE_TEXT = generate_text("story", 200)

# The low-quality text and the token are synthetic test data.
TEXTS = {
    1: BASE_TEXT,
    2: BASE_TEXT + "\n",
    3: replace_random_words(BASE_TEXT, 1, 2),
    4: generate_text("junk", 80).replace(" ", " ### "),
    5: None,
    6: generate_text("leak", 50) + ' token = "madeup-123"',
    7: generate_text("long", 2_000),
}


def test_each_cleaning_stage_produces_expected_output(spark):
    docs = create_docs_df(spark, TEXTS.items())
    outputs = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, "unused"))
        outputs[name] = collect_by_doc_id(docs, "text")
    assert outputs["quality_rules"] == {n: TEXTS[n] for n in (1, 2, 3, 6, 7)}
    assert outputs["exact_dedup"] == {n: TEXTS[n] for n in (2, 3, 6, 7)}
    assert outputs["jaccard_join"] == {n: TEXTS[n] for n in (2, 6, 7)}
    redacted = TEXTS[6].replace("madeup-123", "[REDACTED]")
    assert outputs["secret_scan"] == outputs["jaccard_join"] | {6: redacted}


def test_tokenizer_input_batch_size_is_bounded(spark, monkeypatch):
    def check_batch_sizes(batches, max_bytes):
        for batch in batches:
            if batch.nbytes > 3 * 2**20:
                raise MemoryError(f"a batch of {batch.nbytes} bytes")
            yield batch

    monkeypatch.setattr(bpe, "in_slices", check_batch_sizes)
    rows = spark.range(1_000, numPartitions=1)
    docs = rows.selectExpr("id AS doc_id", "repeat('word ', 1000) AS text")
    chunks = corpus_pipeline.best_fit_packing(spark, docs, "unused")
    assert collect_by_doc_id(chunks, "length") == dict.fromkeys(range(1_000), 1_001)
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch", None) is None


def test_pipeline_packs_documents_that_pass_all_filters(spark, tmp_path):
    create_docs_df(spark, TEXTS.items()).write.parquet(f"{tmp_path}/documents.parquet")
    chunks = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted((row.doc_id, row.piece) for row in chunks) == [
        (2, 0),
        (6, 0),
        (7, 0),
        (7, 1),
    ]
    assert len({row.sequence_id for row in chunks}) <= 3
