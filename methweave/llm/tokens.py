"""Locate public tokenizer files and bulk-encode text, tokenizing each distinct word only once."""

import json
import os
import re

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from methweave.llm.batches import (
    to_binary_array,
    get_bytes_and_offsets,
    iter_text_slices,
)

# The size limit of the word cache in bytes, and the maximum bytes and words per tokenizer call.
_MAX_CACHED_BYTES = 1 << 23
_BYTES_AT_ONCE, _WORDS_AT_ONCE = 1 << 13, 512

_UNKNOWN, _SPACE, _BREAK, _ALPHANUMERIC, _PUNCTUATION, _OTHER_VISIBLE = range(6)
_BYTE_CLASSES = np.full(256, _UNKNOWN, np.uint8)
_BYTE_CLASSES[0x21:0x7F] = [
    _ALPHANUMERIC if chr(code).isalnum() else _PUNCTUATION for code in range(0x21, 0x7F)
]
_BYTE_CLASSES[0x20], _BYTE_CLASSES[0x09:0x0E] = _SPACE, _BREAK
# No UTF-8 whitespace character starts with one of these bytes.
_BYTE_CLASSES[0xC3:0xE1] = _BYTE_CLASSES[0xE4:0xF5] = _OTHER_VISIBLE


def get_tokenizer_path(name: str) -> str:
    """Return the path of a file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class BulkEncoder:
    """Produces the same token ids as a ``tokenizers`` definition without special tokens, but several times faster.

    A byte-level tokenizer never merges across word boundaries, so texts are split at boundaries that can be determined
    from the bytes alone, and each word's token ids are cached. Other tokenizer types fall back to encoding whole texts.
    """

    def __init__(self, definition: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.vocabulary_size = self._tokenizer.get_vocab_size()
        config = json.loads(definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        model = config["model"]
        added_tokens = config["added_tokens"]
        self._by_word = (
            config["normalizer"] is None
            and (pre_tokenizer.get("type"), pre_tokenizer.get("add_prefix_space"))
            == ("ByteLevel", False)
            and pre_tokenizer.get("use_regex", True)
            and model["type"] == "BPE"
            and not (model["continuing_subword_prefix"] or model["end_of_word_suffix"])
            and set(ByteLevel.alphabet()) <= model["vocab"].keys()
            and not any(
                token["lstrip"] or token["rstrip"] or token["single_word"]
                for token in added_tokens
            )
        )
        self._added = [
            re.compile(re.escape(token["content"].encode())) for token in added_tokens
        ]
        self._words = self._ids = pa.array([], pa.binary())
        if self._by_word:
            # A byte-level vocabulary represents each byte as one character.
            token_sizes = {
                token_id: len(token) for token, token_id in model["vocab"].items()
            }
            token_sizes |= {
                token["id"]: len(token["content"].encode()) for token in added_tokens
            }
            self._token_bytes = np.bincount(
                list(token_sizes), list(token_sizes.values())
            ).astype(np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's start offset, plus the end offset. Nulls count as empty."""
        if not self._by_word:
            encodings = self._tokenizer.encode_batch_fast(
                texts.fill_null("").to_pylist(), add_special_tokens=False
            )
            id_lists = pa.array(
                [encoding.ids for encoding in encodings], pa.large_list(pa.uint32())
            )
            return id_lists.values.to_numpy(), id_lists.offsets.to_numpy()
        data, text_offsets = get_bytes_and_offsets(texts)
        word_offsets = self._cuts(data, text_offsets)
        ids, byte_offsets = get_bytes_and_offsets(
            self._ids_of(to_binary_array(data, word_offsets))
        )
        return (
            ids.view(np.uint32),
            byte_offsets[np.searchsorted(word_offsets, text_offsets)] // 4,
        )

    def _cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        byte_classes = _BYTE_CLASSES.take(data)
        lookahead = np.append(byte_classes, np.uint8(_UNKNOWN))
        lookahead[text_offsets] = _UNKNOWN
        # The last whitespace character before a word starts a token. Unless it is a space, it also ends that token.
        is_leading_whitespace = (
            (byte_classes == _SPACE) | (byte_classes == _BREAK)
        ) & (lookahead[1:] >= _ALPHANUMERIC)
        is_boundary = np.append(is_leading_whitespace, False)
        is_boundary[1:] |= (is_leading_whitespace & (byte_classes == _BREAK)) | (
            (byte_classes == _ALPHANUMERIC) & (lookahead[1:] == _PUNCTUATION)
        )
        for pattern in self._added:
            for match in pattern.finditer(data):
                is_boundary[max(match.start() - 1, 0) : match.end()] = False
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids as bytes. Cached words come first in the dictionary, so their indices are stable."""
        if self._words.nbytes > _MAX_CACHED_BYTES:
            self._words = self._ids = pa.array([], pa.binary())
        n_cached = len(self._words)
        dict_encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        new_words = dict_encoded.dictionary[n_cached:]
        new_ids = [
            self._tokenize(new_words[batch_slice])
            for batch_slice in iter_text_slices(
                new_words, _BYTES_AT_ONCE, _WORDS_AT_ONCE
            )
        ]
        self._words, self._ids = dict_encoded.dictionary, pa.concat_arrays(
            [self._ids, *new_ids]
        )
        return self._ids.take(dict_encoded.indices[n_cached:])

    def _tokenize(self, words: pa.Array) -> pa.Array:
        """Encode a batch of words in one call, then split the ids by word using each token's byte length."""
        strings = words.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        [encoding] = self._tokenizer.encode_batch_fast(
            [strings], is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoding.ids, np.uint32)
        return to_binary_array(
            ids,
            np.searchsorted(
                np.cumsum(self._token_bytes[ids]),
                get_bytes_and_offsets(words)[1],
                "right",
            ),
        )
