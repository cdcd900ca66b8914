"""Normalize words obfuscated with homoglyphs, leetspeak or invisible characters."""

import re
import unicodedata
from collections.abc import Iterator
from itertools import product

from stayfold.llm.kernels.phrases import join_and_pad_words

# Latin letters mapped to their Cyrillic, Greek and phonetic homoglyphs.
HOMOGLYPHS = {
    "a": "аαɑАΑ",
    "b": "вьВΒ",
    "c": "сϲС",
    "d": "ԁ",
    "e": "еεЕΕ",
    "g": "ɡ",
    "h": "һнНΗ",
    "i": "іιıІΙ",
    "j": "јЈ",
    "k": "кκКΚ",
    "l": "ӏ",
    "m": "мМΜ",
    "n": "ηΝ",
    "o": "оοОΟ",
    "p": "рρРΡ",
    "s": "ѕЅ",
    "t": "тτТΤ",
    "u": "υ",
    "v": "ν",
    "w": "ԝω",
    "x": "хχХΧ",
    "y": "уУΥ",
    "z": "Ζ",
}
# Map leetspeak digits and symbols to letters. 1 is left unchanged because it can mean i or l.
LEET_TRANSLATION = bytes.maketrans(b"0345789@$!", b"oeastbgas1")

# Each i or l that may be written as 1 doubles the number of patterns for an entry.
_MAX_AMBIGUOUS_LETTERS = 8
_NON_LATIN_RUN = re.compile("[^\x00-\x7f\xc0-\xff]+")
_LEET_RUN = re.compile(rb"[0-9@$!][0-9@$!]*")
_NON_WORD_TO_SPACE = bytes(
    b if b > 127 or chr(b).isalnum() else ord(" ") for b in range(256)
)
_HOMOGLYPH_TO_LATIN = {
    ord(glyph): letter for letter, glyphs in HOMOGLYPHS.items() for glyph in glyphs
}


def fold(text: str) -> str:
    """Deobfuscate and lowercase ``text``, keeping accents and numbers.

    The resulting words are formatted with ``join_and_pad_words``.
    """
    latin = _NON_LATIN_RUN.sub(_replace_homoglyphs, unicodedata.normalize("NFKC", text))
    return join_and_pad_words(
        _LEET_RUN.sub(_decode_leetspeak, latin.lower().encode()).translate(
            _NON_WORD_TO_SPACE
        )
    )


def generate_patterns(entry: str) -> Iterator[str]:
    """Yield the normalized variants of a word or phrase. A trailing ``*`` means a prefix match."""
    normalized = fold(entry)
    if normalized == " ":
        return
    letters = normalized[:-1] if entry.endswith("*") else normalized
    ambiguous = [i for i, letter in enumerate(letters) if letter in "il"][
        :_MAX_AMBIGUOUS_LETTERS
    ]
    choices = (
        f"{letter}1" if i in ambiguous else letter for i, letter in enumerate(letters)
    )
    yield from map("".join, product(*choices))


def _replace_homoglyphs(run: re.Match) -> str:
    for codepoint in set(map(ord, run[0])).difference(_HOMOGLYPH_TO_LATIN):
        category = unicodedata.category(chr(codepoint))
        _HOMOGLYPH_TO_LATIN[codepoint] = (
            "" if category == "Cf" else chr(codepoint) if category[0] in "LMN" else " "
        )
    return run[0].translate(_HOMOGLYPH_TO_LATIN)


def _decode_leetspeak(run: re.Match) -> bytes:
    """Decode a run of up to three leetspeak characters adjacent to a letter.

    Trailing ``!`` and runs such as ``$$$`` are treated as punctuation and left unchanged.
    """
    text, (start, end) = run.string, run.span()
    neighbours = text[start - 1 : start], text[end : end + 1]
    letter_before, letter_after = (
        byte.isalpha() or byte > b"\x7f" for byte in neighbours
    )
    body = run[0] if letter_after else run[0].rstrip(b"!")
    if (
        not (letter_before or letter_after)
        or len(body) > 3
        or len(body) == 3
        and not body.strip(b"@$!")
    ):
        return run[0]
    return body.translate(LEET_TRANSLATION) + run[0][len(body) :]
