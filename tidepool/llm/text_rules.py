"""Rule statistics of whole texts and of their lines, for many texts at once."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tidepool.llm.words import SPACED, Words, find_words, mix, window_hashes

REPEAT_WORDS = 5
SYMBOLS = b"#*$%&|<>"


def one_of(characters: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(characters))


IS_SYMBOL = one_of(SYMBOLS)
IS_UPPER = one_of(bytes(range(65, 91)))
IS_MARK = one_of(b"!?")
IS_DIGIT = one_of(b"0123456789")
IS_SPACE = one_of(b" \t\n\v\f\r")
STARTS_CHARACTER = (np.arange(256) & 0xC0) != 0x80


def running(flags: np.ndarray) -> np.ndarray:
    """How many flags are set before each place."""
    return np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))


@dataclass
class Lines:
    """The lines of consecutive texts: text i has those from ``first[i]`` to ``first[i + 1]``; each has one at least."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    text: np.ndarray
    first_word: np.ndarray
    n_words: np.ndarray
    repeated: np.ndarray


def find_lines(words: Words) -> Lines:
    """Lines, each with its words and whether it has any and equals an earlier line of its text."""
    breaks, n_texts = np.flatnonzero(words.data == 10), len(words.offsets) - 1
    text = np.concatenate((np.arange(n_texts), np.searchsorted(words.offsets, breaks, side="right") - 1))
    starts = np.concatenate((words.offsets[:-1], breaks + 1))
    order = np.lexsort((starts, text))
    text, starts = text[order], starts[order]
    first = np.searchsorted(text, np.arange(n_texts + 1))
    ends = np.append(starts[1:] - 1, 0)
    ends[first[1:] - 1] = words.offsets[1:]
    first_word = np.searchsorted(words.starts, starts)
    n_words = np.searchsorted(words.starts, ends) - first_word
    keys = mix(words.span_hashes(starts, ends) + text.astype(np.uint64))
    filled = np.flatnonzero(n_words > 0)
    earliest = filled[np.unique(keys[filled], return_index=True)[1]]
    repeated = n_words > 0
    repeated[earliest] = False
    return Lines(starts, ends, first, text, first_word, n_words, repeated)


def repeated_words(words: Words, length: int = REPEAT_WORDS) -> np.ndarray:
    """For each word, whether it stands in a run of so many words that occurs twice or more in its text."""
    n = np.diff(words.first)
    text = np.repeat(np.arange(len(n)), n)
    grams = window_hashes(words.hashes, length)
    inside = text[:len(grams)] == text[length - 1:] if len(grams) else np.zeros(0, bool)
    at = np.flatnonzero(inside)
    keys = mix(grams[at] + text[at].astype(np.uint64))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    twice = np.zeros(len(at), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    cover = np.zeros(len(text) + length + 1, np.int64)
    np.add.at(cover, at[twice], 1)
    np.add.at(cover, at[twice] + length, -1)
    return np.cumsum(cover)[:len(text)] > 0


def text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Counts per text: words, their characters, symbols, repeated lines and words, and further marks of style."""
    words = find_words(texts, SPACED)
    lines = find_lines(words)
    data, cut, at = words.data, words.offsets, words.first
    starts_character = STARTS_CHARACTER[data]

    def count(flags: np.ndarray, cuts: np.ndarray = cut) -> np.ndarray:
        return np.diff(running(flags)[cuts])

    return {
        "n_words": np.diff(at), "word_chars": count(starts_character & ~IS_SPACE[data]),
        "n_symbols": count(IS_SYMBOL[data]), "n_dup_lines": count(lines.repeated, lines.first),
        "n_repeat_words": count(repeated_words(words), at), "n_upper": count(IS_UPPER[data]),
        "n_marks": count(IS_MARK[data]), "n_lines": np.diff(lines.first),
        "n_echoes": count(np.append(words.hashes[1:] == words.hashes[:-1], False)[:len(words.hashes)], at),
    }
