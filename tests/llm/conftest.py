import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import edge_case_texts, create_docs_df
from votegaps.llm import bloom, context_tables, jaccard_join, lm_scoring, packing


@pytest.fixture
def as_if_huge(as_if_large, monkeypatch):
    """Simulate a very large corpus by lowering Bloom filter, shard and broadcast table limits."""
    monkeypatch.setattr(bloom, "FILTER_WORDS", 2)
    monkeypatch.setattr(jaccard_join, "SHARD_SETS", 3)
    monkeypatch.setattr(lm_scoring, "COMMON_WORDS", 20)
    monkeypatch.setattr(context_tables, "COMMON_SLOTS", 200)
    monkeypatch.setattr(context_tables, "SHARD_BYTES", 2**16)
    monkeypatch.setattr(context_tables, "BLOCK_BYTES", 2**14)
    monkeypatch.setattr(packing, "LEAST_GROUP_ROWS", 2)


@pytest.fixture(scope="session")
def awkward_corpus(spark, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("corpus")
    create_docs_df(spark, enumerate(edge_case_texts())).write.parquet(
        f"{output_dir}/documents.parquet"
    )
    return str(output_dir)


@pytest.fixture(params=["sample_dir", "awkward_corpus"])
def corpus_dir(request):
    """Return a directory with ``documents``: the sample, or edge cases with large-data settings."""
    if request.param == "awkward_corpus":
        request.getfixturevalue("as_if_huge")
    return request.getfixturevalue(request.param)


@pytest.fixture
def corpus(corpus_dir):
    """Return the texts in ``corpus_dir`` keyed by ``doc_id``, with nulls as empty strings."""
    rows = pq.read_table(f"{corpus_dir}/documents.parquet").to_pylist()
    return {row["doc_id"]: row["text"] or "" for row in rows}
