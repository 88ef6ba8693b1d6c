"""Test every operator on empty tables and on tables with nulls, duplicates and colliding column names."""

from collections import Counter

import pytest
from pyspark.sql.functions import create_map, lit

from tests.llm.corpus import create_docs_df, generate_text
from votegaps.llm import bpe, lm_scoring
from votegaps.llm.exact_dedup import drop_exact_copies, exact_copies
from votegaps.llm.jaccard_join import drop_near_duplicates, near_duplicates
from votegaps.llm.license_scan import scan_licenses
from votegaps.llm.line_dedup import deduplicate_lines, drop_repeated_chunks
from votegaps.llm.quality_rules import drop_low_quality, judge_quality
from votegaps.llm.queries import packing_layout
from votegaps.llm.secret_scan import redact_secrets, scan_secrets

# The password is a fake test value.
TEXT = generate_text("odd", 60) + "\nAll rights reserved. password=madeup123"
ROWS = [
    (1, TEXT),
    (1, TEXT),
    (None, generate_text("no id", 40)),
    (2, None),
    (3, ""),
    (None, None),
]
ALL_IDS = [doc_id for doc_id, _ in ROWS]

COLLIDING_COLUMNS = (
    "row id_key text_key _key _word _bits _hash digest length kept node label size count spans "
    "hidden rest removed edit number ids piece start offset word shard rejected_by"
).split()

# Each operator with its expected output doc IDs for ``ROWS``.
REPORTS = {
    "packing": (packing_layout, ALL_IDS),
    "encoding": (
        lambda docs: bpe.encode(docs, bpe.default_tokenizer(), decoded=True),
        ALL_IDS,
    ),
    "exact copies": (exact_copies, ALL_IDS),
    "licences": (scan_licenses, [1, 1]),
    "near duplicates": (near_duplicates, ALL_IDS),
    "scores": (lambda docs: lm_scoring.score(docs, lm_scoring.train(docs)), ALL_IDS),
    "secrets": (scan_secrets, ALL_IDS),
    "lines": (deduplicate_lines, ALL_IDS),
    "quality": (judge_quality, ALL_IDS),
}
FILTERS = {
    drop_low_quality: [1, 1, None],
    drop_exact_copies: [1, None, 2],
    drop_near_duplicates: [1, None, 2, 3, None],
    redact_secrets: ALL_IDS,
    drop_repeated_chunks: ALL_IDS,
}


@pytest.fixture(params=["odd", "empty"])
def table(request, spark, tmp_path):
    docs = create_docs_df(spark, ROWS if request.param == "odd" else [])
    extra_columns = {
        name: lit(None if len(name) % 2 else name).cast("string")
        for name in COLLIDING_COLUMNS
    }
    docs = docs.withColumns(extra_columns).withColumn(
        "a.map", create_map(lit(1), lit(2))
    )
    docs.write.parquet(str(tmp_path / "docs"))
    return spark.read.parquet(str(tmp_path / "docs"))


@pytest.mark.parametrize("name", REPORTS)
def test_reports_return_expected_doc_ids(table, name):
    operator, expected_ids = REPORTS[name]
    actual = Counter(row.doc_id for row in operator(table).collect())
    assert actual == Counter([] if table.isEmpty() else expected_ids)


@pytest.mark.parametrize("operator", FILTERS)
def test_filters_preserve_schema_and_extra_columns(table, operator):
    result = operator(table)
    rows = result.collect()
    assert result.dtypes == table.dtypes
    expected = [] if table.isEmpty() else FILTERS[operator]
    assert Counter(row.doc_id for row in rows) == Counter(expected)
    assert all(row[2:] == table.first()[2:] for row in rows)
