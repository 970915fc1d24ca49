"""Hashed letter features of words, computed for many words at once."""

from __future__ import annotations

import re

import numpy as np

WORD_LETTERS = 32

#: A run of letters, or one mark that ends a sentence.
TOKEN = re.compile(r"[^\W\d_]+|[.!?\n。！？]")
#: Letters of scripts that put no space between words: Thai, Lao, Burmese,
#: Khmer, Japanese and Chinese.
_UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\U00020000-\U0003ffff]")


def whole_runs(text: str, tokens: list[str], size: int, step: int, unspaced: int | None = None) -> list[str]:
    """The ``tokens`` of ``text``, where runs of letters that hold many words, or
    more than ``WORD_LETTERS`` letters, give way to overlapping windows of
    ``size`` letters (``unspaced`` in the scripts without spaces), one every
    ``step``. So no part of a run is left out."""
    if not _UNSPACED.search(text) and max(map(len, tokens), default=0) <= WORD_LETTERS:
        return tokens
    found: list[str] = []
    for token in tokens:
        many = len(token) > 2 and _UNSPACED.search(token)
        if many or len(token) > WORD_LETTERS:
            width = unspaced if many and unspaced else size
            found += [token[at : at + width] for at in range(0, len(token) - 1, step)]
        else:
            found.append(token)
    return found


def letter_codes(words: list[str], width: int = WORD_LETTERS) -> tuple[np.ndarray, np.ndarray]:
    """Code points of the first ``width`` letters (0 beyond a word's end), and
    each word's length up to that."""
    cut = np.array([w[:width] for w in words], dtype=f"U{width}")
    codes = cut.view(np.uint32).reshape(len(words), width).astype(np.uint64)
    return codes, (codes != 0).sum(axis=1)


def prefix_hashes(codes: np.ndarray, seed: int) -> np.ndarray:
    """Column j: a 64-bit hash of the first j + 1 letters."""
    out = np.empty_like(codes)
    h = np.full(len(codes), seed, np.uint64)
    for j in range(codes.shape[1]):
        h = (h ^ codes[:, j]) * np.uint64(0x9E3779B97F4A7C15)
        h ^= h >> np.uint64(29)
        out[:, j] = h
    return out


class WordTable(dict):
    """Values of words, computed in bulk for words not seen before. It starts
    anew beyond ``most`` words, so its memory is bounded."""

    def __init__(self, values, most: int = 400_000):
        super().__init__()
        self.values_of, self.most = values, most

    def learn(self, words: list[str]) -> None:
        new = set(words).difference(self)
        if len(self) + len(new) > self.most:
            self.clear()
            new = set(words)
        new = list(new)
        if new:
            self.update(zip(new, self.values_of(new), strict=True))
