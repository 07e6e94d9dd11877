"""Batch encoding of texts to token ids with the ``tokenizers`` library.

Byte-level BPE never merges across word boundaries, so texts are pre-tokenized at those boundaries
and each distinct piece is encoded once. This produces the same ids several times faster. All other
tokenizers encode whole texts.
"""

import json
import os
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from loanlens.llm.common.words import chunk_slices, counts_to_offsets

# The cache of encoded pieces is cleared once it exceeds this size.
MEMORY_BYTES = 1 << 25

_TOKEN_IDS_TYPE = pa.list_(pa.int32())

# Byte classes. 0xC2 and 0xE1-0xE3 can start Unicode whitespace, so they are treated as unknown.
_UNKNOWN, _SPACE, _BREAK, _LETTER, _STOP, _VISIBLE = range(6)
_PUNCTUATION = ".,;:!?"
_BYTE_CLASSES = np.zeros(256, np.uint8)
_BYTE_CLASSES[[*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]] = _VISIBLE
_BYTE_CLASSES[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = (
    _LETTER
)
(
    _BYTE_CLASSES[list(_PUNCTUATION.encode())],
    _BYTE_CLASSES[ord(" ")],
    _BYTE_CLASSES[ord("\n")],
) = (_STOP, _SPACE, _BREAK)


class TextEncoder:
    """Encodes whole texts on one core, without truncation, padding or added special tokens.

    ``tokenizer_json`` is the serialized tokenizer. Broadcast a fresh encoder so that each Python
    worker reuses its cache of encoded pieces across tasks.
    """

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json
        config = json.loads(tokenizer_json)
        self._by_word = _preserves_word_boundaries(config)
        # An added token terminates the preceding text, so whitespace before it is not a word prefix.
        self._kinds = _BYTE_CLASSES.copy()
        self._kinds[
            [token["content"].encode()[0] for token in config["added_tokens"]]
        ] = _UNKNOWN
        self.n_ids = max(Tokenizer.from_str(tokenizer_json).get_vocab().values()) + 1
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text token counts. Texts must be non-null."""
        if self._by_word:
            pieces, piece_offsets = _pretokenize(texts, self._kinds)
            dict_encoded = pc.dictionary_encode(pieces)
            ids = self._recall(dict_encoded.dictionary).take(dict_encoded.indices)
        else:
            ids = self._ids_of(texts)
            piece_offsets = slice(None)
        return ids.flatten().to_numpy(), np.diff(ids.offsets.to_numpy()[piece_offsets])

    def _recall(self, pieces: pa.Array) -> pa.Array:
        if self._known.nbytes + self._known_ids.nbytes > MEMORY_BYTES:
            self._forget()
        matches = pc.index_in(self._known, pieces).fill_null(-1).to_numpy()
        cache_indices = np.full(len(pieces), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        cache_misses = pieces.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(
            len(cache_misses)
        )
        self._known = pa.concat_arrays([self._known, cache_misses])
        self._known_ids = pa.concat_arrays(
            [self._known_ids, self._ids_of(cache_misses)]
        )
        return self._known_ids.take(cache_indices)

    def _forget(self) -> None:
        self._known, self._known_ids = pa.array([], pa.large_string()), pa.array(
            [], _TOKEN_IDS_TYPE
        )

    def _ids_of(self, texts: pa.Array) -> pa.Array:
        batches = (
            self._tokenizer.encode_batch_fast(
                texts[chunk].to_pylist(), add_special_tokens=False
            )
            for chunk in chunk_slices(texts, 1 << 15)
        )
        return pa.concat_arrays(
            [
                pa.array([encoding.ids for encoding in batch], _TOKEN_IDS_TYPE)
                for batch in batches
            ]
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def _preserves_word_boundaries(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and not config["model"].get("dropout")
        and not any(
            set(token["content"]) & set(f" \n{_PUNCTUATION}")
            or any(token[flag] for flag in ("lstrip", "rstrip", "single_word"))
            for token in config["added_tokens"]
        )
    )


def _pretokenize(
    texts: pa.Array, byte_classes: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split texts into pieces, returning the pieces and the offset of each text's first piece.

    A space is attached to the following word. A newline before a word becomes its own piece, and
    punctuation after a letter starts a new piece.
    """
    text_offsets = counts_to_offsets(pc.binary_length(texts).to_numpy())
    data = np.frombuffer(
        pa.concat_arrays([texts]).buffers()[2] or b"", np.uint8, text_offsets[-1]
    )
    classes = byte_classes.take(data)
    classes[text_offsets[text_offsets < len(data)]] = _UNKNOWN
    prev_class, next_class = classes[:-1], classes[1:]
    is_line_start = (prev_class == _BREAK) & (next_class >= _LETTER)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = is_line_start | (prev_class == _SPACE) & (next_class >= _LETTER)
    is_boundary[1:-1] |= is_line_start | (prev_class == _LETTER) & (next_class == _STOP)
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    pieces = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return pieces, np.searchsorted(boundaries, text_offsets)
