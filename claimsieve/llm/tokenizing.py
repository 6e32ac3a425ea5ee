"""Encode Arrow batches of text into token ids using a `tokenizers` file."""

import itertools
import json
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from claimsieve.llm.memory import release_memory

# Token ids are serialized as little-endian uint32.
ID_TYPE = np.dtype("<u4")

_DEFAULT_FILE = "byte_bpe_50k.json"
_BYTES_AT_ONCE = 16 * 2**20
_WORDS_PER_CALL = 256

# Sample size per chunk and maximum text size for checking per-word against full-text encoding.
_CHECKED_TEXTS = 4
_CHECKED_BYTES = 2**14

# Bytes that never start a whitespace character in UTF-8.
_IS_VISIBLE_LEAD_BYTE = np.array(
    [byte > 0x20 and byte not in b"\xc2\xe1\xe2\xe3" for byte in range(256)]
)

_PUNCTUATION = ".,!?;:"
_IS_PUNCTUATION = np.array([chr(byte) in _PUNCTUATION for byte in range(256)])
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Send a tokenizer file, by default `$TOKENIZER_DIR/byte_bpe_50k.json`, to the executors."""
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], _DEFAULT_FILE)
    return spark.sparkContext.broadcast(file.read_text(encoding="utf-8"))


class BatchEncoder:
    """Batched `Tokenizer.encode(text, add_special_tokens=False)`, without truncation or padding.

    A plain byte-level tokenizer never merges earlier text with the whitespace before a word, or a
    letter with punctuation. For such tokenizers, texts are split at those boundaries and each
    distinct word is encoded once. A sample of each chunk is checked against full-text encoding,
    and a mismatch raises an error.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(tokenizer_json)
        self._token_bytes = _bytes_per_token(config)
        # The tokenizer ends a text segment before an added token, so it must not count as a word.
        self._starts_word = _IS_VISIBLE_LEAD_BYTE.copy()
        for token in config["added_tokens"]:
            self._starts_word[token["content"].encode()[0]] = False

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Encode non-null texts in chunks, yielding concatenated ids and per-text token counts."""
        _, offsets = _to_buffers(texts)
        chunk_starts = np.flatnonzero(
            np.diff(offsets[:-1] // _BYTES_AT_ONCE, prepend=-1)
        )
        encode = (
            self._encode_whole if self._token_bytes is None else self._encode_by_word
        )
        for start, stop in itertools.pairwise([*chunk_starts, len(texts)]):
            yield encode(texts[start:stop])
        release_memory()

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encode = self._tokenizer.encode_batch_fast
        ids = [
            np.array(encode([text.as_py()], add_special_tokens=False)[0].ids, ID_TYPE)
            for text in texts
        ]
        return np.concatenate([np.empty(0, ID_TYPE), *ids]), np.array(
            [len(text_ids) for text_ids in ids]
        )

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = _to_buffers(texts)
        is_boundary = _word_boundary_mask(data, self._starts_word)
        # Trailing whitespace in one text is not a prefix of the next text's first word.
        is_boundary[offsets - 1] = False
        punctuation_idx = np.flatnonzero(_IS_PUNCTUATION[data])
        is_boundary[punctuation_idx[_IS_LETTER[data[punctuation_idx - 1]]]] = (
            is_boundary[offsets]
        ) = True
        word_offsets = np.flatnonzero(is_boundary)
        words = _from_buffers(pa.large_string(), data, word_offsets).dictionary_encode()
        id_bytes, id_offsets = _to_buffers(
            self._encode_words(words.dictionary).take(words.indices)
        )
        counts = (
            np.diff(id_offsets[np.searchsorted(word_offsets, offsets)])
            // ID_TYPE.itemsize
        )
        ids = id_bytes.view(ID_TYPE)
        ends = counts.cumsum()
        short_rows = np.flatnonzero(np.diff(offsets) <= _CHECKED_BYTES)
        for row in short_rows[:: len(short_rows) // _CHECKED_TEXTS + 1]:
            expected, _ = self._encode_whole(texts[row : row + 1])
            if not np.array_equal(ids[ends[row] - counts[row] : ends[row]], expected):
                raise RuntimeError(
                    "this tokenizer gives other ids for a text than for its words"
                )
        return ids, counts

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return each word's ids as bytes, concatenating words into one tokenizer call where safe."""
        data, offsets = _to_buffers(words)
        can_concat = _word_boundary_mask(data, self._starts_word)[offsets]
        can_concat &= np.diff(offsets, append=0) > 1
        can_concat[::_WORDS_PER_CALL] = False
        ids, _ = self._encode_whole(
            _from_buffers(pa.large_string(), data, offsets[~can_concat])
        )
        id_offsets = np.searchsorted(
            self._token_bytes[ids].cumsum(), offsets, side="right"
        )
        return _from_buffers(pa.large_binary(), ids, id_offsets * ID_TYPE.itemsize)


def _bytes_per_token(config: dict) -> np.ndarray | None:
    """Return the byte length of each token by id, or None unless the tokenizer is plain byte-level."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    added_tokens = config["added_tokens"]
    unsupported_options = (
        "dropout",
        "unk_token",
        "continuing_subword_prefix",
        "end_of_word_suffix",
    )
    is_plain_byte_level = (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and model.get("type") == "BPE"
        and not any(model.get(option) for option in unsupported_options)
        and sum(len(token) == 1 for token in model["vocab"]) >= 256
        and not any(
            token[flag]
            for token in added_tokens
            for flag in ("lstrip", "rstrip", "single_word")
        )
        and not any(
            set(token["content"]) & set(f" \n{_PUNCTUATION}") for token in added_tokens
        )
    )
    if not is_plain_byte_level:
        return None
    sizes = {token_id: len(token) for token, token_id in model["vocab"].items()}
    sizes |= {token["id"]: len(token["content"].encode()) for token in added_tokens}
    return np.array([sizes.get(token_id, 0) for token_id in range(max(sizes) + 1)])


def _word_boundary_mask(data: np.ndarray, starts_word: np.ndarray) -> np.ndarray:
    """Mark each space or newline directly before a word. The mask includes the end offset."""
    mask = np.zeros(len(data) + 1, bool)
    whitespace_idx = np.flatnonzero((data[:-1] == ord(" ")) | (data[:-1] == ord("\n")))
    mask[whitespace_idx] = starts_word[data[whitespace_idx + 1]]
    return mask


def _to_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the values' concatenated bytes and zero-based offsets, including the end offset."""
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[values.offset :][
        : len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _from_buffers(kind: pa.DataType, data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(np.asarray(offsets, np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(kind, len(offsets) - 1, buffers)
