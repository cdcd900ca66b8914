"""Encode batches of texts with the ``tokenizers`` library, caching previously encoded words."""

import json
import re
from codecs import charmap_decode
from itertools import chain, count

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from stayfold.llm.kernels.ragged import (
    Ragged,
    SegmentEncoder,
    flatten_bytes,
    flatten,
    lengths_to_offsets,
    unflatten,
)

# Byte-to-character mapping used by byte-level models. Printable bytes map to themselves.
_UNPRINTABLE = [*range(33), *range(127, 161), 173]
_ALPHABET = (
    bytes(range(256)).decode("latin-1").translate(dict(zip(_UNPRINTABLE, count(256))))
)
_LATIN_WORD = re.compile(rb" ?(?:[A-Za-z]++|\xc3[^\x97\xb7])++")


def _build_byte_mask(pattern: bytes) -> np.ndarray:
    return np.array([bool(re.match(pattern, bytes([byte]))) for byte in range(256)])


_IS_LETTER = _build_byte_mask(rb"[A-Za-z]")
# No ASCII or Unicode whitespace character starts with one of these bytes.
_IS_VISIBLE = _build_byte_mask(rb"[^\x00-\x20\xc2\xe1-\xe3]")


def splits_at_words(tokenizer_json: str) -> bool:
    """Return True if no token can cross the word boundaries that ``TextEncoder`` splits on."""
    config = json.loads(tokenizer_json)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer["add_prefix_space"] or config.get("normalizer"))
        and not config["model"].get("dropout")
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in config["added_tokens"]
        )
    )


class TextEncoder:
    """Encoder equivalent to ``Tokenizer.encode`` without special tokens, truncation or padding."""

    def __init__(self, tokenizer_json: str, by_word: bool):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._added = [token.content.encode() for token in added_tokens]
        self._words = SegmentEncoder(self._encode_words) if by_word else None

    def __call__(self, texts: pa.Array) -> Ragged:
        if self._words is None:
            return self._encode_whole(texts.to_pylist())
        data, offsets = flatten_bytes(texts)
        ids, token_offsets = self._words(
            data, offsets, _find_word_starts(data, offsets)
        )
        raw_texts = texts.cast(pa.large_binary()).to_pylist()
        # Added tokens are extracted before pre-tokenization, changing how adjacent text is split.
        fallback_rows = [
            row
            for row, text in enumerate(raw_texts)
            if any(token in text for token in self._added)
        ]
        if not fallback_rows:
            return ids, token_offsets
        rows = unflatten(ids, token_offsets)
        for row in fallback_rows:
            rows[row] = self._encode_whole([raw_texts[row].decode()])[0]
        return flatten(rows)

    def _encode_whole(self, texts: list[str]) -> Ragged:
        rows = [
            self._tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        return np.fromiter(chain(*rows), np.int32), lengths_to_offsets(
            [len(row) for row in rows]
        )

    def _encode_words(self, segments: list[bytes]) -> Ragged:
        """Encode segments. A run of Latin letters is one word, so it skips pre-tokenization."""
        tokenize = self._tokenizer.model.tokenize
        split = self._tokenizer.pre_tokenizer.pre_tokenize_str
        ids, token_offsets = [], [0]
        for segment in segments:
            if _LATIN_WORD.fullmatch(segment):
                ids += [
                    token.id
                    for token in tokenize(charmap_decode(segment, None, _ALPHABET)[0])
                ]
            else:
                ids += [
                    token.id
                    for word, _ in split(segment.decode())
                    for token in tokenize(word)
                ]
            token_offsets.append(len(ids))
        return np.array(ids, np.int32), np.array(token_offsets)


def _find_word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes where the byte-level split pattern is guaranteed to start a word.

    The last space before a word belongs to that word, the last newline before a word is a separate
    segment, and a period or comma is always split from the preceding letters.
    """
    before_word = np.append(_IS_VISIBLE[data], False)
    before_word[offsets] = False
    is_last_newline = (data == ord("\n")) & before_word[1:]
    starts = is_last_newline | (data == ord(" ")) & before_word[1:]
    starts[1:] |= is_last_newline[:-1]
    before_punctuation = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(",")))
    starts[before_punctuation[_IS_LETTER[data[before_punctuation]]] + 1] = True
    return starts
