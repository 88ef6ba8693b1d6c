import itertools
import random
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import collect_by_doc_id, create_docs_df
from votegaps.llm import bpe, queries
from votegaps.llm.batches import unpack_segments
from votegaps.llm.token_automaton import Merge, Token, TokenAutomaton
from votegaps.llm.word_tokenizer import WordTokenizer
from votegaps.session import create_local_dataframe


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(bpe.default_tokenizer())


@pytest.fixture(scope="module")
def assert_like_the_library(library):
    tokenizer = WordTokenizer(Path(bpe.default_tokenizer()).read_text(encoding="utf-8"))

    def assert_matches_reference(texts):
        encoded = tokenizer.encode(pa.array(texts, pa.string()))
        expected = [
            encoding.ids
            for encoding in library.encode_batch(texts, add_special_tokens=False)
        ]
        assert [
            np.frombuffer(ids, "<u4").tolist() for ids in encoded.to_pylist()
        ] == expected
        decoded = library.decode_batch(expected, skip_special_tokens=False)
        assert tokenizer.decode(encoded).to_pylist() == decoded

    return assert_matches_reference


def test_digests_match_reference_tokenizer(spark, corpus_dir, corpus, library):
    expected = {}
    for doc_id, text in corpus.items():
        ids = library.encode(text, add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False).encode()
        digests = (
            sha256(payload).hexdigest()
            for payload in (np.array(ids, "<u4").tobytes(), decoded)
        )
        expected[doc_id] = (len(ids), *digests)
    result = queries.bpe_round_trip(spark, corpus_dir)
    assert (
        collect_by_doc_id(result, "n_tokens", "ids_sha256", "decoded_sha256")
        == expected
    )


def test_unicode_blocks_match_reference(assert_like_the_library):
    characters = map(
        chr, [*range(0x600), *range(0x1E00, 0x2200), *range(0x3000, 0x3100)]
    )
    assert_like_the_library([f"{c} a{c}b {c}{c}'S 1{c}. '{c}" for c in characters])


def test_single_and_concatenated_tokens_match_reference(
    assert_like_the_library, library
):
    words = sorted(token.removesuffix("</w>") for token in library.get_vocab())
    suffixes = random.Random(0).sample(words, len(words))
    assert_like_the_library(
        [f"{word} {word}{suffix}" for word, suffix in zip(words, suffixes)]
    )


def test_repeated_patterns_around_lockstep_limit_match_reference(
    assert_like_the_library,
):
    repeat_counts = [*range(1, 40), 255, 256, 257, 1001]
    assert_like_the_library(
        [pattern * n for pattern in ("a", "!", "ha", "😂", "-=") for n in repeat_counts]
    )


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text() | st.text("<|endoftx>'sS ")))
def test_arbitrary_text_matches_reference(assert_like_the_library, texts):
    assert_like_the_library(texts)


@pytest.mark.parametrize("seed", range(25))
def test_automaton_matches_sequential_merges(seed):
    rng = random.Random(seed)
    vocab = [bytes([byte]) for byte in range(256)]
    merges = []
    while len(merges) < 14:
        left, right = rng.choices([*b"abab", *range(256, len(vocab))], k=2)
        if vocab[left] + vocab[right] not in vocab:
            merges.append(Merge(left, right, len(vocab)))
            vocab.append(vocab[left] + vocab[right])

    def apply_merges(word):
        ids = list(word)
        for left, right, merged_id in merges:
            for i in range(len(ids)):
                if ids[i : i + 2] == [left, right]:
                    ids[i : i + 2] = [merged_id]
        return ids

    words = [
        bytes(word) for n in range(10) for word in itertools.product(b"ab", repeat=n)
    ]
    automaton = TokenAutomaton(
        [Token(token_bytes, False) for token_bytes in vocab], merges
    )
    ids, offsets = automaton.encode(*unpack_segments(pa.array(words), "u1"))
    assert [
        ids[start:end].tolist() for start, end in itertools.pairwise(offsets)
    ] == list(map(apply_merges, words))


def test_decodes_serialized_token_ids(spark):
    path = bpe.default_tokenizer()
    encoded = bpe.encode(create_docs_df(spark, [(1, "Hello, World"), (2, None)]), path)
    edge_cases = create_local_dataframe(
        spark, [(3, None), (4, b"\xff" * 4 + b"\0" * 4)], "doc_id long, ids binary"
    )
    decoded = collect_by_doc_id(bpe.decode(encoded.union(edge_cases), path), "decoded")
    assert decoded == {1: "hello</w> ,</w> world</w>", 2: "", 3: "", 4: "!"}


def test_rejects_unsupported_tokenizer():
    unsupported_path = Path(bpe.default_tokenizer()).with_name("byte_bpe_50k.json")
    with pytest.raises(ValueError, match="word ends"):
        WordTokenizer(unsupported_path.read_text(encoding="utf-8"))
