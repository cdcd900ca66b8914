"""Find many phrases in one pass over a text, with an Aho-Corasick automaton."""

from collections.abc import Iterator, Mapping
from typing import Any

import ahocorasick


def join_and_pad_words(words: bytes) -> str:
    """Join ``words`` with single spaces, pad both ends with a space, and decode as Latin-1."""
    return b" ".join([b"", *words.split(), b""]).decode("latin-1")


class PhraseFinder:
    """Multi-phrase matcher for patterns and texts normalised with ``join_and_pad_words``.

    A pattern without its trailing space matches its last word as a prefix.
    """

    def __init__(self, patterns: Mapping[str, Any]):
        self._automaton = ahocorasick.Automaton()
        for pattern, payload in patterns.items():
            self._automaton.add_word(pattern, (pattern.count(" ", 0, -1), payload))
        self._automaton.make_automaton()

    def find(self, text: str) -> Iterator[tuple[int, int, Any]]:
        """Yield each match's first and last word index and its payload, ordered by end position."""
        last_word, prev_end = -1, 0
        for end, (n_words, payload) in (
            self._automaton.iter(text) if self._automaton else ()
        ):
            last_word = last_word + text.count(" ", prev_end, end)
            prev_end = end
            yield last_word - n_words + 1, last_word, payload
