"""Token ids from a ``tokenizers`` vocabulary file, inside a task."""

from __future__ import annotations

import re
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from footfall.llm.batches import WordSpans, counts_to_offsets
from footfall.llm.word_cache import WordCache

# Latin and Cyrillic letters, no two of which combine into one character, and marks that often close a word.
_LETTERS = [
    letter
    for letter in map(chr, (*range(0x41, 0x250), *range(0x400, 0x480)))
    if letter.isalpha()
]
_PUNCTUATION = ".,;:!?"


class TextEncoder:
    """Gives exactly the ids of ``Tokenizer.encode(text, add_special_tokens=False)``; a null text has none.

    A tokenizer that splits at white space and drops it encodes a word alike wherever it stands, so its words go
    through a cache. Any other tokenizer is given whole texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cache = (
            WordCache(WordEncoder(self._tokenizer).encode)
            if _drops_white_space(self._tokenizer)
            else None
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the offsets at which each text's ids begin and end."""
        if self._cache:
            return self._cache.encode(WordSpans.of(texts))
        ids, counts = _flatten_with_lengths(
            [_ids(self._tokenizer, text or "") for text in texts.to_pylist()]
        )
        return ids, counts_to_offsets(counts)


class WordEncoder:
    """Encodes single words, and hands those of plain letters straight to the tokenizer's model.

    Most of a tokenizer's time goes into normalising and splitting. For such a word, that only replaces each letter
    by a fixed spelling and sets a closing mark apart, and the tokenizer is asked beforehand how it does both.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._tokenize = tokenizer.model.tokenize
        self._spellings = {
            ord(letter): spelled
            for letter in _LETTERS
            if (spelled := _normalize_letter(tokenizer, letter))
        }
        alone = {mark: _ids(tokenizer, mark) for mark in ("", *_PUNCTUATION)}
        letter = _ids(tokenizer, "a")
        self._marks = {
            mark: ids
            for mark, ids in alone.items()
            if _ids(tokenizer, f"a{mark}") == letter + ids
        }
        letters = "".join(map(chr, self._spellings))
        marks = "|".join(map(re.escape, self._marks))
        may_hide_added = any(
            set(token) <= {*letters, *_PUNCTUATION}
            for token in _added_tokens(tokenizer)
        )
        self._plain = re.compile(
            f"([{letters}]+)({marks})" if letters and not may_hide_added else "(?!)"
        )

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All the words' ids in a row, and how many each word has."""
        return _flatten_with_lengths([self._ids_of(word) for word in words])

    def _ids_of(self, word: str) -> list[int]:
        if plain := self._plain.fullmatch(word):
            return [
                token.id
                for token in self._tokenize(plain[1].translate(self._spellings))
            ] + self._marks[plain[2]]
        return _ids(self._tokenizer, word)


def _ids(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode(text, add_special_tokens=False).ids


def _flatten_with_lengths(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    return np.fromiter(chain.from_iterable(lists), np.uint32), np.fromiter(
        map(len, lists), np.int64
    )


def _added_tokens(tokenizer: Tokenizer) -> list[str]:
    return [token.content for token in tokenizer.get_added_tokens_decoder().values()]


def _normalize_letter(tokenizer: Tokenizer, letter: str) -> str | None:
    """What the model is given for ``letter`` inside a word; None if the tokenizer splits or marks the word."""
    word = (
        tokenizer.normalizer.normalize_str(f"a{letter}a")
        if tokenizer.normalizer
        else f"a{letter}a"
    )
    parts = (
        tokenizer.pre_tokenizer.pre_tokenize_str(word)
        if tokenizer.pre_tokenizer
        else []
    )
    spelled = re.fullmatch("a(.+)a", parts[0][0]) if len(parts) == 1 else None
    return spelled and spelled[1]


def _drops_white_space(tokenizer: Tokenizer) -> bool:
    samples = ("The", "cat's", "42", "?!", "é")
    return all(len(token.split()) == 1 for token in _added_tokens(tokenizer)) and all(
        _ids(tokenizer, f"{blank}{left}{blank}{right}{blank * 2}")
        == _ids(tokenizer, left) + _ids(tokenizer, right)
        for blank in " \t\n\v\f\r"
        for left in samples
        for right in samples
    )
