import cProfile
import math
import random
from collections import Counter
from dataclasses import replace
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    ascii_lower,
    collect_by_doc_id,
    create_docs_df,
    generate_text,
    split_words,
)
from votegaps.llm import context_mixing, context_tables, lm_scoring, queries, varints
from votegaps.llm.context_mixing import Mixer, Predictors
from votegaps.llm.words import Words

PHRASES = [generate_text(seed, 5).lower() for seed in range(150)]


def generate_phrase_text(seed):
    return " ".join(random.Random(seed).choices(PHRASES, k=20))


@pytest.fixture(scope="module")
def model(spark):
    return lm_scoring.train(
        create_docs_df(
            spark, [(seed, generate_phrase_text(seed)) for seed in range(1_500)]
        )
    )


def code_lengths(model, texts, mixer=None):
    lines = model.coding.lines(Words(pa.array(texts)))
    return (mixer or model.mixer).code_lengths(
        Predictors(model.coding, model.tables), lines
    )


def test_baseline_matches_reference_unigram_model(spark, corpus_dir, corpus):
    tokens = {
        doc_id: [*split_words(ascii_lower(text)), None]
        for doc_id, text in corpus.items()
    }
    held_out = {doc_id: crc32(str(doc_id).encode()) % 7 == 2 for doc_id in corpus}
    counts = Counter(
        token for doc_id in corpus if not held_out[doc_id] for token in tokens[doc_id]
    )
    total = counts.total() + len(counts) + 1

    rows = queries.language_model_scores(spark, corpus_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(corpus)
    for row in rows:
        token_counts = [counts[token] for token in tokens[row.doc_id]]
        assert row[1:5] == (
            held_out[row.doc_id],
            len(token_counts),
            np.count_nonzero(token_counts),
            counts.total(),
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((n + 1) / total) for n in token_counts), 1e-9
        )
        assert -math.inf < row.score < 0 < row.bits_per_byte


def test_model_outperforms_baseline_on_held_out_texts(spark, sample_dir):
    held_out = queries.language_model_scores(spark, sample_dir).filter("held_out")
    score, base_score = held_out.groupBy().sum("score", "base_score").first()
    assert score > 0.97 * base_score


def test_passage_repeated_within_a_document_costs_fewer_bits(spark):
    repetitive_rows = [(seed, f"{generate_text(seed, 30)} " * 2) for seed in range(500)]
    model = lm_scoring.train(create_docs_df(spark, repetitive_rows))
    passage = generate_text("recalled", 300).lower()
    single_bits, doubled_bits, next_doc_bits = code_lengths(
        model, [passage, f"{passage} {passage}", passage]
    )
    assert doubled_bits < 1.6 * single_bits
    assert next_doc_bits == pytest.approx(single_bits, rel=1e-5)


def test_table_bits_scale_with_corpus_size_up_to_limit(spark, model):
    docs = create_docs_df(
        spark, [(seed, generate_phrase_text(seed)) for seed in range(20)]
    )
    small_model = lm_scoring.train(docs, {"word_pair": 9})
    assert (
        small_model.coding.bits[-1]
        == 9
        < small_model.coding.bits[-2]
        < model.coding.bits[-2]
    )
    for invalid_bits in ({"sentence": 9}, {"word": 0}, {"word": 40}):
        with pytest.raises(ValueError, match="table_bits"):
            lm_scoring.train(docs, invalid_bits)


def test_unseen_text_scores_better_than_shuffled_variants(spark, model):
    # The texts are deliberately shuffled for the test: first by word, then by character.
    text = generate_phrase_text("unseen")
    rng = random.Random(0)
    words = rng.sample(text.split(), len(text.split()))
    variants = [
        text,
        " ".join(words),
        "".join(rng.sample(text, len(text))),
        text.upper().lower(),
    ]
    actual = collect_by_doc_id(
        lm_scoring.score(create_docs_df(spark, enumerate(variants)), model),
        "bits_per_byte",
    )
    assert actual[0] < 0.6 and 2 * actual[0] < actual[1] < actual[2] / 2
    assert actual[3] == pytest.approx(actual[0])


def test_mixer_training_and_adaptation_both_reduce_code_length(model, monkeypatch):
    unseen = [generate_phrase_text(-seed) + " end" for seed in range(2_000, 2_020)]
    out_of_domain = [generate_text("new", 3_000)]
    assert (
        code_lengths(model, unseen).sum()
        < 0.9 * code_lengths(model, unseen, Mixer()).sum()
    )
    adapted_bits = code_lengths(model, out_of_domain)
    monkeypatch.setattr(context_mixing, "_TEXT_RATE", 0)
    assert adapted_bits < 0.95 * code_lengths(model, out_of_domain)


def test_score_is_independent_of_other_texts_in_batch(model):
    texts = [
        "",
        "a",
        generate_phrase_text("one"),
        generate_text(1, 900),
        "😀",
        " spaced \t out\n",
    ]
    unbatched = [code_lengths(model, [text])[0] for text in texts]
    assert code_lengths(model, texts) == pytest.approx(unbatched, rel=1e-5)
    assert unbatched[-1] == code_lengths(model, ["spaced out"])[0]


@pytest.mark.parametrize("place", [0, 1, 17, 64, 300])
def test_next_digit_probabilities_sum_to_one(model, place):
    predictors = Predictors(model.coding, model.tables)
    lines = model.coding.lines(Words(pa.array([generate_phrase_text("sum")])))

    def compute_prefix_bits(n_digits):
        mask = np.arange(lines.live.size).reshape(lines.live.shape) < n_digits
        return model.mixer.code_lengths(predictors, lines._replace(live=mask))[0]

    prefix_bits = compute_prefix_bits(place)
    total = 0.0
    for digit in range(16):
        lines.cells.flat[place] = lines.cells.flat[place] // 16 * 16 + digit
        total += 2 ** (prefix_bits - compute_prefix_bits(place + 1))
    assert total == pytest.approx(1, abs=1e-3)


def test_contexts_depend_only_on_preceding_digits(model):
    texts = "the same bab", "the same bad o"
    left, right = (model.coding.lines(Words(pa.array([text]))) for text in texts)
    first_diff = np.flatnonzero(left.cells != right.cells)[0]
    for left_slots, right_slots in zip(left.slots, right.slots):
        assert (
            left_slots.flat[: first_diff + 1] == right_slots.flat[: first_diff + 1]
        ).all()


def test_tables_are_independent_of_partitioning(spark, model, as_if_huge, monkeypatch):
    docs = create_docs_df(
        spark, [(seed, generate_phrase_text(seed)) for seed in range(1_500)]
    )
    retrained = lm_scoring.train(docs.repartition(7))
    assert retrained.mixer.parameters == pytest.approx(model.mixer.parameters, abs=1e-4)

    # Joining the counts gives the same scores as broadcasting them.
    assert 0 < len(retrained.tables) <= 200 < len(model.tables)
    texts = [
        "",
        generate_text("joined", 4_000).lower(),
        *(generate_phrase_text(seed) for seed in range(1_450, 1_550)),
    ]
    actual = collect_by_doc_id(
        lm_scoring.score(create_docs_df(spark, enumerate(texts)), retrained), "score"
    )
    expected = code_lengths(model, texts) * -math.log10(2)
    assert actual == pytest.approx(dict(enumerate(expected)), rel=1e-5)

    monkeypatch.setattr(context_tables, "COMMON_SLOTS", len(model.tables))
    assert (context_tables.get_frequent_slots(retrained.counts) == model.tables).all()


def test_multi_pass_counts_and_scores_match_single_pass(spark, model, monkeypatch):
    train_docs = create_docs_df(
        spark, [(seed, generate_phrase_text(seed)) for seed in range(1_500)]
    )
    texts = [(seed, generate_phrase_text(seed)) for seed in range(1_000, 2_000)]
    eval_docs = create_docs_df(spark, [*texts, *texts[:9], (None, None)]).coalesce(2)
    expected = lm_scoring.score(eval_docs, model).orderBy("doc_id").collect()

    monkeypatch.setattr(lm_scoring, "COMMON_WORDS", 20)
    monkeypatch.setattr(context_tables, "COMMON_SLOTS", 200)
    monkeypatch.setattr(context_tables, "SHARD_BYTES", 2**17)
    monkeypatch.setattr(context_tables, "BLOCK_BYTES", 2**16)
    monkeypatch.setattr(context_tables, "_PASS_BLOCKS", 3)
    retrained = lm_scoring.train(train_docs.coalesce(2))
    actual = lm_scoring.score(eval_docs, retrained).orderBy("doc_id").collect()
    assert [tuple(row) for row in actual] == [
        pytest.approx(tuple(row)) for row in expected
    ]
    assert (
        len(
            context_tables.split_into_passes(
                eval_docs.toDF("block", "text"), retrained.counts
            )
        )
        > 2
    )

    monkeypatch.setattr(context_tables, "COMMON_SLOTS", len(model.tables))
    assert (context_tables.get_frequent_slots(retrained.counts) == model.tables).all()


@pytest.mark.parametrize("n_tokens", [0, 10**4, 10**10])
def test_pass_boundaries_align_with_shard_boundaries(n_tokens):
    coding = context_mixing.CodingScheme(np.ones(256), n_tokens, {})
    lower_bounds = np.array(
        [context_tables._shard_lower_bound(n, coding, 7) for n in range(8)], np.uint64
    )
    for entries in (lower_bounds[:-1], lower_bounds[1:] - 1):
        assert context_tables._partition_by_shard(entries, coding, 7)[
            0
        ].tolist() == list(range(7))


def test_scoring_cleans_up_context_shuffle_files(spark, model):
    manager = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()

    def list_shuffle_files():
        folders = [Path(folder.getPath()) for folder in manager.localDirs()]
        return {file for folder in folders for file in folder.glob("*/shuffle_*.data")}

    texts = [generate_text(seed, 300) for seed in range(100)]
    docs = create_docs_df(spark, enumerate(texts))
    files_before = list_shuffle_files()
    scored = lm_scoring.score(docs, model)
    assert (
        sum(file.stat().st_size for file in list_shuffle_files() - files_before)
        < len("".join(texts)) / 10
    )
    assert scored.count() == len(texts)


def test_join_does_not_shuffle_count_shards(spark, model):
    blocks = create_docs_df(spark, [(0, "two words")]).selectExpr(
        "doc_id block", "text", "false tuning"
    )
    counts = context_tables.count_contexts(
        blocks, model.coding, 9 * context_tables.SHARD_BYTES
    )
    joined = context_tables.apply_with_counts(
        blocks, counts, "final", None, None, "n long"
    )
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(shard") == 1
    assert not [
        table
        for table in spark.catalog.listTables()
        if table.name.startswith("votegaps_")
    ]


def test_large_corpus_contexts_map_to_distinct_slots(model):
    assert min(model.coding.bits) > 24
    coding = context_mixing.CodingScheme(model.unigrams.byte_counts, 10**10, {})
    assert 2 ** min(coding.bits) > 100 * 10**10
    lines = coding.lines(Words(pa.array([f"w{n} x" for n in range(5_000)])))
    before_last_space = (
        lines.live.sum(axis=1) - coding.lines(Words(pa.array([""]))).live.sum() - 1
    )
    assert len(set(lines.slots[-1][np.arange(5_000), before_last_space])) == 5_000


def test_plain_and_delta_varints_round_trip():
    values = np.array([0, 127, 128, 2**14, 2**63, 2**64 - 1, 5, 2**35], np.uint64)
    offsets = np.array([0, 0, 1, 6, 6, 8, 8])
    plain = varints.decode_varints(varints.encode_varints(values, offsets))
    for decoded in (
        plain,
        varints.decode_delta_varints(varints.encode_delta_varints(values, offsets)),
    ):
        assert [part.tolist() for part in decoded] == [
            values.tolist(),
            offsets.tolist(),
        ]


def test_shard_lookup_call_count_does_not_scale_with_block_count():
    rng = np.random.default_rng(0)
    entries, lookup_keys = (
        np.unique(rng.integers(2**16, size=5_000, dtype="u8")) for _ in range(2)
    )
    counts = rng.integers(12, size=len(entries))
    offsets = np.array([0, len(entries)])
    stored = [
        varints.encode_delta_varints(entries, offsets),
        varints.encode_varints(counts, offsets),
    ]
    expected = Predictors(
        None, context_tables._summarise_slots(entries, counts)
    ).look_up(lookup_keys)

    def count_calls(n_blocks):
        encoded_keys = varints.encode_delta_varints(
            lookup_keys, np.linspace(0, len(lookup_keys), n_blocks + 1, dtype=int)
        )
        requests = pa.table(
            {"block": range(n_blocks), "shard": [0] * n_blocks, "wanted": encoded_keys}
        )
        with cProfile.Profile() as profile:
            responses = context_tables._process_lookup_requests(
                requests, pa.table(stored, ["entries", "counts"])
            )
        fetched, _ = varints.decode_varints(responses["answers"])
        assert (
            context_tables._expand_responses(fetched, lookup_keys) == expected
        ).all()
        return sum(stat.callcount for stat in profile.getstats())

    assert 2 * count_calls(1) > count_calls(2_000)


def test_scoring_encodes_each_text_once_for_lookup_and_once_for_mixing(spark, model):
    encode_count = spark.sparkContext.accumulator(0)

    class CountingCodingScheme(context_mixing.CodingScheme):
        def lines(self, words):
            encode_count.add(len(words.counts))
            return super().lines(words)

    coding = CountingCodingScheme(
        model.unigrams.byte_counts, model.unigrams.n_tokens, {}
    )
    instrumented_model = replace(
        model, coding=coding, counts=replace(model.counts, coding=coding)
    )
    docs = create_docs_df(
        spark, [(seed, generate_text(seed, 40)) for seed in range(30)]
    )
    assert lm_scoring.score(docs, instrumented_model).count() == 30
    assert encode_count.value == 2 * 30


@pytest.mark.parametrize("most_bits", [{}, {"two_digits": 1, "word_pair": 9}])
@pytest.mark.parametrize("cached", [slice(0), slice(0, None, 3), slice(None)])
def test_cache_predictions_match_full_tables_after_filling_misses(
    model, most_bits, cached
):
    coding = context_mixing.CodingScheme(model.unigrams.byte_counts, 10**10, most_bits)
    train_table = pa.table({"text": [generate_phrase_text(seed) for seed in range(50)]})
    entries = context_tables._entries_in_range(
        train_table, coding, 0, 2 ** (64 - coding.spare_bits)
    )
    slots = context_tables._summarise_slots(*np.unique(entries, return_counts=True))
    full_predictors = Predictors(coding, slots)
    cache = context_mixing.SlotCache(coding, slots[cached])
    texts = [
        "",
        generate_text("long", 9_000),
        "😀",
        *(generate_phrase_text(seed) for seed in range(40, 90)),
    ]
    lines = coding.lines(Words(pa.array(texts)))
    assert len(list(lines.in_parts())) > 1

    predictions, cache_misses, missing_keys = cache.begin(lines)
    assert missing_keys.tolist() == np.concatenate(list(cache.missing(lines))).tolist()
    assert (len(missing_keys) < 5 * lines.live.sum()) == (len(slots[cached]) > 0)
    predictions.fill(cache_misses, full_predictors.look_up(missing_keys))
    expected = model.mixer.code_lengths(full_predictors, lines)
    assert model.mixer.code_lengths(predictions, lines).tolist() == expected.tolist()


@pytest.mark.parametrize("gap", [1, 2**63])
def test_sorts_entries_with_or_without_spare_bits_for_indices(gap):
    entries = np.random.default_rng(0).integers(3_000, size=5_000, dtype="u8")
    entries[::2] += gap
    actual, order = context_tables._sort_with_indices(entries)
    assert actual.tolist() == entries[order].tolist() == sorted(entries.tolist())
    assert sorted(order) == list(range(len(entries)))


@pytest.mark.parametrize("long_share", [0, 0.02, 1])
def test_varints_round_trip_with_any_fraction_of_multibyte_values(long_share):
    rng, size = np.random.default_rng(0), 70_000
    values = rng.integers(2**64, size=size, dtype="u8") >> rng.integers(
        64, size=size, dtype="u8"
    )
    values[rng.random(size) >= long_share] &= 127
    offsets = np.array([0, 0, 9, 40_000, size, size])
    decoded = varints.decode_varints(varints.encode_varints(values, offsets))
    assert [part.tolist() for part in decoded] == [values.tolist(), offsets.tolist()]


def test_tuning_share_controls_mixer_training_split(spark):
    docs = create_docs_df(
        spark, [(seed, generate_phrase_text(seed)) for seed in range(12)]
    )
    initial_params = Mixer().parameters
    assert (
        lm_scoring.train(docs, tuning_share=10**9).mixer.parameters == initial_params
    ).all()
    assert (
        lm_scoring.train(docs, tuning_share=2).mixer.parameters != initial_params
    ).any()
    with pytest.raises(ValueError, match="tuning_share"):
        lm_scoring.train(docs, tuning_share=1)


def test_model_trained_on_empty_corpus_can_score(spark):
    untrained = lm_scoring.train(create_docs_df(spark, []))
    row = lm_scoring.score(create_docs_df(spark, [(1, "two words")]), untrained).first()
    assert row[:4] == (1, 3, 0, 0.0) and row.bits_per_byte == pytest.approx(8)
