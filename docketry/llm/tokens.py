"""Encode chunks of text as token ids using a `tokenizers` vocabulary file."""

import json
import os
import re
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, WhitespaceSplit

from docketry.llm.ragged import Ragged

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
# Above this cache size, a worker evicts its newest words. Overlong words are never cached.
REMEMBERED_WORDS = 600_000
MAX_CACHED_WORD_LENGTH = 32
WORDS_PER_CALL = 256
# Inserted between words that are encoded in one call, so that their ids can be split afterwards.
WORD_SEPARATOR = "~"
# A tokenizer is assumed to drop whitespace if it encodes this the same whole and word by word.
WHITESPACE_PROBE = " A  few\twords,\n\n it's 1 234 . é\u0301 \u0301 <a b> \r\n"

# CLIP's normalisation and pre-tokenization steps: lowercase, then split out each run of letters.
LETTER_RUN_NORMALISERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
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
# Latin, Greek and Cyrillic letters, which those steps process independently of adjacent letters.
# The dotted capital I is excluded because its lowercase form ends in a combining mark.
LETTER_RUN_PATTERN = re.compile("[A-Za-zÀ-ÖØ-öø-įı-ſΑ-ΡΣ-ώЀ-џ]+")
MAX_LETTER = "џ"
TRAILING_PUNCTUATION = '.,;:!?")'


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(directory or os.environ[TOKENIZER_DIR_ENV_VAR], name)


class LetterRunEncoder:
    """Fast path that passes runs of letters directly to the tokenizer's model.

    Normalising and pre-tokenizing a word costs more than its BPE merges, so those steps are
    precomputed once per letter.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._merger = Tokenizer(tokenizer.model)
        self._merger.pre_tokenizer = WhitespaceSplit()
        self._spellings = [*map(chr, range(ord(MAX_LETTER) + 1))]
        for code_point, letter in enumerate(self._spellings):
            if LETTER_RUN_PATTERN.match(letter):
                normalised = tokenizer.normalizer.normalize_str(letter)
                self._spellings[code_point] = tokenizer.pre_tokenizer.pre_tokenize_str(
                    normalised
                )[0][0]
        vocabulary = tokenizer.get_vocab()
        suffix = tokenizer.model.end_of_word_suffix
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[[*vocabulary.values()]] = [
            token.endswith(suffix) for token in vocabulary
        ]

    @staticmethod
    def suit(tokenizer_config: dict) -> bool:
        """Return whether the fast path is guaranteed to produce the same ids as this tokenizer."""
        model = tokenizer_config["model"]
        added_tokens = tokenizer_config["added_tokens"]
        steps = [
            *(tokenizer_config["normalizer"] or {}).get("normalizers", []),
            *(tokenizer_config["pre_tokenizer"] or {}).get("pretokenizers", []),
        ]
        return (
            steps == LETTER_RUN_NORMALISERS
            and model.get("end_of_word_suffix") == "</w>"
            and all(
                f"{symbol}</w>" in model["vocab"] for symbol in ByteLevel.alphabet()
            )
            and all("<" in token["content"] for token in added_tokens)
        )

    @staticmethod
    def cut(words: pa.Array) -> pa.Array:
        """Split each word into (letters, trailing punctuation), or (word, "") for other forms."""
        is_letter_run = pc.match_substring_regex(
            words, f"^{LETTER_RUN_PATTERN.pattern}[{TRAILING_PUNCTUATION}]*$"
        )
        words = pc.if_else(is_letter_run, pc.ascii_lower(words), words).cast(
            pa.large_string()
        )
        runs = pc.if_else(
            is_letter_run, pc.ascii_rtrim(words, TRAILING_PUNCTUATION), words
        )
        _, offsets, data = words.buffers()
        starts = np.frombuffer(offsets, np.int64, len(words) + 1, 8 * words.offset)
        bounds = starts.repeat(2)[:-1]
        bounds[1::2] += pc.binary_length(runs).to_numpy()
        return pa.LargeStringArray.from_buffers(
            2 * len(words), pa.py_buffer(bounds), data
        )

    def encode(self, runs: list[str]) -> list[bytes]:
        pretokenized = " ".join(runs).translate(self._spellings)
        ids = np.array(_ids(self._merger, pretokenized), np.uint32)
        id_bytes = ids.tobytes()
        ends = (4 * np.flatnonzero(self._ends_word[ids]) + 4).tolist()
        return [id_bytes[start:end] for start, end in zip([0, *ends], ends)]


class Encoder:
    """Produces the ids of `Tokenizer.encode(text, add_special_tokens=False)`, without truncation.

    If the tokenizer drops whitespace, each distinct word is encoded once and cached. If
    `LetterRunEncoder` supports it, a word's capitalised and punctuated forms share its cache entry.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known: dict[str, bytes] = {}
        self._divider_ids = self._ids(WORD_SEPARATOR)
        self.largest_id = max(self._tokenizer.get_vocab().values())
        per_word_ids = [
            token for word in WHITESPACE_PROBE.split() for token in self._ids(word)
        ]
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        no_whitespace_in_added = all(
            token.content.split() == [token.content] for token in added_tokens
        )
        self.drops_spaces = no_whitespace_in_added and per_word_ids == self._ids(
            WHITESPACE_PROBE
        )
        supports_letter_runs = LetterRunEncoder.suit(
            json.loads(self._tokenizer.to_str())
        )
        self._runs = LetterRunEncoder(self._tokenizer) if supports_letter_runs else None

    def encode(self, texts: pa.Array) -> Ragged:
        if not self.drops_spaces:
            rows = [np.array(self._ids(text), np.uint32) for text in texts.to_pylist()]
            return Ragged.of_sizes(np.concatenate(rows), np.array([*map(len, rows)]))
        words = pc.ascii_split_whitespace(texts)
        dict_encoded = words.flatten().dictionary_encode()
        if self._runs:
            parts = self._runs.cut(dict_encoded.dictionary).dictionary_encode()
            ids_by_part = _take_rows(
                self._encode_words(parts.dictionary), parts.indices
            )
            ids_by_distinct_word = Ragged(ids_by_part.values, ids_by_part.bounds[::2])
        else:
            ids_by_distinct_word = self._encode_words(dict_encoded.dictionary)
        ids_by_word = _take_rows(ids_by_distinct_word, dict_encoded.indices)
        return Ragged(ids_by_word.values, ids_by_word.bounds[words.offsets.to_numpy()])

    def _ids(self, text: str) -> list[int]:
        return _ids(self._tokenizer, text)

    def _encode_words(self, distinct_words: pa.Array) -> Ragged:
        words = distinct_words.to_numpy(zero_copy_only=False).tolist()
        if len(self._known) > REMEMBERED_WORDS:
            for _ in range(len(self._known) // 4):
                self._known.popitem()
        encoded = [*map(self._known.get, words)]
        cache_misses = [index for index, ids in enumerate(encoded) if ids is None]

        def encode_and_cache(
            indices: list[int], encode: Callable[[list[str]], list[bytes]]
        ) -> None:
            for start in range(0, len(indices), WORDS_PER_CALL):
                batch_indices = indices[start : start + WORDS_PER_CALL]
                batch_words = [words[index] for index in batch_indices]
                for index, word, ids in zip(
                    batch_indices, batch_words, encode(batch_words)
                ):
                    encoded[index] = ids
                    if len(word) <= MAX_CACHED_WORD_LENGTH:
                        self._known[word] = ids

        if self._runs:
            encode_and_cache(
                [i for i in cache_misses if LETTER_RUN_PATTERN.fullmatch(words[i])],
                self._runs.encode,
            )
        encode_and_cache(
            [i for i in cache_misses if encoded[i] is None], self._encode_new
        )
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded)) // 4
        return Ragged.of_sizes(np.frombuffer(b"".join(encoded), np.uint32), sizes)

    def _encode_new(self, words: list[str]) -> list[bytes]:
        """Encode the words in one call, or individually if their ids collide with the separator."""
        ids = np.array(self._ids(f" {WORD_SEPARATOR} ".join([*words, ""])), np.uint32)
        ends = (4 * np.flatnonzero(np.isin(ids, self._divider_ids))).tolist()
        if len(ends) != len(words):
            return [np.array(self._ids(word), np.uint32).tobytes() for word in words]
        id_bytes = ids.tobytes()
        return [
            id_bytes[prev_end + 4 : end] for prev_end, end in zip([-4, *ends], ends)
        ]


@lru_cache(maxsize=1)
def encoder_for(tokenizer_json: str) -> Encoder:
    """Return the per-process encoder, so that its word cache is reused across tasks."""
    return Encoder(tokenizer_json)


def _ids(tokenizer: Tokenizer, text: str) -> list[int]:
    """Return the token ids of `text`. Uses the batch API because it skips computing offsets."""
    return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids


def _take_rows(rows: Ragged, indices: pa.Array) -> Ragged:
    row_indices = indices.to_numpy()
    return Ragged.gather(
        rows.values, rows.bounds.take(row_indices), rows.sizes.take(row_indices)
    )
