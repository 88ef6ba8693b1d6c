"""A BPE tokenizer with end-of-word suffixes for Arrow batches, loaded from ``tokenizer.json``."""

from __future__ import annotations

import json
import re
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from votegaps.llm.batches import sizes_to_offsets, pack_segments, unpack_segments
from votegaps.llm.token_automaton import Merge, Token, TokenAutomaton

# Byte-level vocabularies map these bytes to the same code point, and all others to U+0100 onwards.
_PRINTABLE_BYTES = {*range(33, 127), *range(161, 173), *range(174, 256)}

# Characters unchanged by NFC, with the same category and lowercase form in all Unicode versions.
_PLAIN_LATIN_PATTERN = r"^[!-~\x{A1}-\x{12F}\x{2010}-\x{2027}]*$"

# The supported normalizers and pre-tokenizers. The words they produce never span whitespace.
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]


class WordTokenizer:
    """Splits texts into words and encodes each distinct word with a ``TokenAutomaton``.

    Plain Latin text is pre-tokenized with Arrow. Other text goes through the normalizer and
    pre-tokenizer of the ``tokenizers`` library, whose Unicode tables define the result. The
    library's BPE model is never used.
    """

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        model = config["model"]
        _check_supported(config)
        extra_code_points = count(256)
        self._byte_of = {
            byte if byte in _PRINTABLE_BYTES else next(extra_code_points): byte
            for byte in range(256)
        }
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        alternatives = map(re.escape, sorted(self._added, key=len, reverse=True))
        self._added_pattern = re.compile(f"({'|'.join(alternatives) or ' '})")
        empty_model_config = {
            "added_tokens": [],
            "model": model | {"vocab": {}, "merges": []},
        }
        self._splitter = Tokenizer.from_str(json.dumps(config | empty_model_config))

        vocab = model["vocab"]
        suffix = model["end_of_word_suffix"]
        labels = {token_id: label for label, token_id in (vocab | self._added).items()}
        self._labels = pa.array([labels[token_id] for token_id in range(len(labels))])
        tokens = [
            Token(
                self._bytes(labels[token_id].removesuffix(suffix)),
                labels[token_id].endswith(suffix),
            )
            for token_id in range(len(vocab))
        ]
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merges = [
            Merge(vocab[left], vocab[right], vocab[left + right])
            for left, right in pairs
        ]
        self.automaton = TokenAutomaton(tokens, merges)

    def encode(self, texts: pa.Array) -> pa.BinaryArray:
        """Return each text's token ids, packed as little-endian unsigned 32-bit integers."""
        chunks = pc.ascii_split_whitespace(texts)
        dict_encoded = chunks.flatten().dictionary_encode()
        distinct = dict_encoded.dictionary
        is_plain = pc.and_not(
            pc.match_substring_regex(distinct, _PLAIN_LATIN_PATTERN),
            pc.match_substring_regex(distinct, self._added_pattern.pattern),
        ).to_numpy(zero_copy_only=False)
        plain_chunks = distinct.filter(is_plain)
        other_chunks = distinct.filter(~is_plain)
        encoded = pa.concat_arrays(
            [self._encode_plain(plain_chunks), self._encode_any(other_chunks)]
        )
        encoded_indices = (
            np.where(is_plain, is_plain.cumsum(), is_plain.sum() + (~is_plain).cumsum())
            - 1
        )
        ids, offsets = unpack_segments(
            encoded.take(encoded_indices[dict_encoded.indices.to_numpy()]), "<u4"
        )
        return pack_segments(ids, offsets[chunks.offsets.to_numpy()])

    def decode(self, encoded: pa.Array) -> pa.StringArray:
        """Return each row's token strings joined by spaces, skipping unknown ids."""
        ids, offsets = unpack_segments(encoded, "<u4")
        is_known = ids < len(self._labels)
        if not is_known.all():
            ids = ids[is_known]
            offsets = sizes_to_offsets(is_known)[offsets]
        labels = pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), self._labels.take(ids)
        )
        return pc.binary_join(labels, " ")

    def _encode_plain(self, chunks: pa.Array) -> pa.BinaryArray:
        lowercased = pc.utf8_lower(chunks)
        needs_split = pc.invert(pc.utf8_is_alpha(lowercased))
        delimited = pc.replace_substring_regex(
            lowercased.filter(needs_split), _WORD_PATTERN, r"\0 "
        )
        words = pc.ascii_split_whitespace(
            pc.replace_with_mask(lowercased, needs_split, delimited)
        )
        ids, offsets = self.automaton.encode(*unpack_segments(words.flatten(), "u1"))
        return pack_segments(ids, offsets[words.offsets.to_numpy()])

    def _encode_any(self, chunks: pa.Array) -> pa.BinaryArray:
        words: list[bytes] = []
        added_token_ids: dict[int, int] = {}
        word_offsets = [0]
        for chunk in chunks.to_pylist():
            for part in self._added_pattern.split(chunk):
                if part in self._added:
                    # Use an arbitrary single byte as a placeholder for the added token.
                    added_token_ids[len(words)] = self._added[part]
                    words.append(b" ")
                else:
                    normalized = self._splitter.normalizer.normalize_str(part)
                    pre_tokens = self._splitter.pre_tokenizer.pre_tokenize_str(
                        normalized
                    )
                    words.extend(self._bytes(word) for word, _ in pre_tokens)
            word_offsets.append(len(words))
        ids, offsets = self.automaton.encode(
            *unpack_segments(pa.array(words, pa.binary()), "u1")
        )
        ids[offsets[list(added_token_ids)]] = list(added_token_ids.values())
        return pack_segments(ids, offsets[word_offsets])

    def _bytes(self, byte_level_text: str) -> bytes:
        return byte_level_text.translate(self._byte_of).encode("latin-1")


def _check_supported(config: dict) -> None:
    model = config["model"]
    unsupported_model_options = (
        "dropout",
        "continuing_subword_prefix",
        "ignore_merges",
    )
    unsupported_token_options = ("single_word", "lstrip", "rstrip", "normalized")
    if (
        (config["normalizer"] or {}).get("normalizers") != _NORMALIZERS
        or (config["pre_tokenizer"] or {}).get("pretokenizers") != _PRE_TOKENIZERS
        or config["decoder"]
        or not model.get("end_of_word_suffix")
        or any(model.get(option) for option in unsupported_model_options)
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in unsupported_token_options
        )
    ):
        raise ValueError(
            "only lower-casing, byte-level BPE with word ends is supported"
        )
