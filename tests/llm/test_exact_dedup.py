from collections import Counter, defaultdict
from hashlib import sha256

from pyspark.sql.functions import xxhash64

from tests.llm.corpus import collect_by_doc_id, create_docs_df, split_words
from votegaps.llm import queries
from votegaps.llm.bloom import BloomFilter
from votegaps.llm.exact_dedup import drop_exact_copies, exact_copies


def test_duplicate_groups_match_reference(spark, corpus_dir, corpus):
    groups = defaultdict(list)
    for doc_id, text in corpus.items():
        groups["".join(split_words(text))].append(doc_id)
    expected = {}
    for normalized_text, ids in groups.items():
        keep_id = min(ids, key=lambda doc_id: (-len(corpus[doc_id]), doc_id))
        digest = sha256(normalized_text.encode()).hexdigest()
        expected |= {
            doc_id: (keep_id, len(ids), doc_id == keep_id, digest) for doc_id in ids
        }

    result = queries.exact_dedup(spark, corpus_dir)
    assert (
        collect_by_doc_id(result, "keep_id", "group_size", "kept", "text_sha256")
        == expected
    )
    deduplicated = drop_exact_copies(queries.read_documents(spark, corpus_dir))
    assert collect_by_doc_id(deduplicated, "text").keys() == {
        keep_id for keep_id, *_ in expected.values()
    }


def test_prefers_non_null_ids_on_ties_and_removes_duplicate_rows(spark):
    rows = [
        (None, "a b"),
        (5, "ab "),
        (1, "x"),
        (1, "x"),
        (1, "y"),
        (None, "z"),
        (None, "z"),
    ]
    docs = create_docs_df(spark, rows)
    group_assignments = Counter(map(tuple, exact_copies(docs).drop("digest").collect()))
    assert group_assignments == {
        (None, 5, 2, False): 1,
        (5, 5, 2, True): 1,
        (1, 1, 2, True): 2,
        (1, 1, 1, True): 1,
        (None, None, 2, True): 2,
    }
    deduplicated = Counter(map(tuple, drop_exact_copies(docs).collect()))
    assert deduplicated == Counter([(5, "ab "), (1, "x"), (1, "y"), (None, "z")])


def test_bloom_filter_flags_all_duplicate_keys_with_few_false_positives(spark):
    df = spark.range(50_000).union(spark.range(1_000))
    key = xxhash64("id")
    unique_rows, candidates = BloomFilter.of_repeated(df, key).split(df, key)
    assert candidates.filter("id < 1000").count() == 2_000
    assert 48_900 <= unique_rows.count() == 51_000 - candidates.count()
    assert (
        "hashpartitioning"
        not in unique_rows._jdf.queryExecution().executedPlan().toString()
    )
