"""Token ids of words by public tokenizers, each distinct word encoded once per Python worker.

The tokenizers used here never merge across white space, so the ids of a text are the ids of its
words in a row. Text has far fewer distinct words than words, and encoding is the slow part.
"""

from __future__ import annotations

import os
from collections.abc import Callable

import numpy as np

from leadsift.llm.words import FOLD, Texts, Words, range_sums, words_of

#: Distinct words kept per Python worker; beyond it the memory starts afresh.
MEMORY_WORDS = 2_000_000


class WordTokens:
    """Remembers the token ids of words by their hash."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]]):
        self.encode = encode
        self.forget()

    def forget(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.entry = np.zeros(0, np.int64)
        self.begin = np.zeros(1, np.int64)
        self.ids = np.zeros(0, np.int32)

    def _learn(self, texts: Texts, words: Words, hashes: np.ndarray, at: np.ndarray) -> None:
        raw = texts.data.tobytes()
        found = self.encode([raw[a:b].decode("utf-8", "replace") for a, b in zip(words.starts[at].tolist(), words.ends[at].tolist(), strict=True)])
        size = np.fromiter(map(len, found), np.int64, len(found))
        new = np.fromiter((x for ids in found for x in ids), np.int32, int(size.sum()))
        entry = np.arange(len(size)) + len(self.begin) - 1
        self.begin = np.concatenate([self.begin, self.begin[-1] + np.cumsum(size)])
        self.ids = np.concatenate([self.ids, new])
        place = np.searchsorted(self.keys, hashes)
        self.keys = np.insert(self.keys, place, hashes)
        self.entry = np.insert(self.entry, place, entry)

    def of(self, texts: Texts, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Number of tokens of each word, and all token ids in order."""
        unique, first, back = np.unique(words.hashes, return_index=True, return_inverse=True)
        if len(self.keys) + len(unique) > MEMORY_WORDS:
            self.forget()
        place = np.minimum(np.searchsorted(self.keys, unique), max(len(self.keys) - 1, 0))
        new = self.keys[place] != unique if len(self.keys) else np.ones(len(unique), bool)
        if new.any():
            self._learn(texts, words, unique[new], first[new])
        if not len(unique):
            return np.zeros(0, np.int64), np.zeros(0, np.int32)
        entry = self.entry[np.searchsorted(self.keys, unique)]
        begin, size = self.begin[entry][back], np.diff(self.begin)[entry][back]
        shift = np.cumsum(size) - size
        return size, self.ids[np.repeat(begin - shift, size) + np.arange(int(size.sum()))]


_kept: dict[tuple[str, str], WordTokens] = {}


class TextTokens:
    """Token ids of whole texts by a ``tokenizers`` JSON file, made from the ids of their word parts.

    For tokenizers that fold case, drop white space and split runs of letters from all else, which
    makes the parts independent of each other. Plain lower-case parts go straight to the merges. A text
    that spells out one of the tokenizer's special tokens is encoded whole.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.parts, self.plain = bpe_words(path), Tokenizer.from_file(path)
        self.special = [t.content.encode() for t in self.plain.get_added_tokens_decoder().values()]

    def of(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Number of tokens of each text, and all token ids in order."""
        # Letters before a non-ASCII byte stay as they are: a mark that follows may combine with capitals only.
        after = np.append(texts.data[1:], 0)[: len(texts.data)]
        folded = np.where(after < 128, FOLD[texts.data], texts.data)
        words = words_of(Texts(texts.rows, folded, texts.offsets), stems=True)
        size, ids = self.parts.of(Texts(texts.rows, folded, texts.offsets), words)
        n = range_sums(size, words.offsets)
        raw = texts.data.tobytes()
        if any(s in raw for s in self.special):
            each = np.split(ids, np.cumsum(n)[:-1])
            for i in range(len(texts)):
                if any(s in (text := texts.text(i)) for s in self.special):
                    each[i] = np.array(self.plain.encode(text.decode("utf-8", "replace"), add_special_tokens=False).ids, np.int32)
            n, ids = np.array([len(x) for x in each]), np.concatenate(each)
        return n, ids


def bpe_words(path: str) -> WordTokens:
    """Parts of words (see ``words_of(..., stems=True)``) by a ``tokenizers`` JSON file."""
    if ("bpe", path) not in _kept:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        tokenizer.encode_special_tokens = True
        merges = tokenizer.model

        def encode(parts: list[str]) -> list[list[int]]:
            plain = [x.isascii() and x.isalpha() and x.islower() for x in parts]
            rest = iter(tokenizer.encode_batch_fast([x for x, p in zip(parts, plain, strict=True) if not p], add_special_tokens=False))
            return [[t.id for t in merges.tokenize(x)] if p else next(rest).ids for x, p in zip(parts, plain, strict=True)]

        _kept["bpe", path] = WordTokens(encode)
    return _kept["bpe", path]


def piece_words(path: str) -> tuple[WordTokens, np.ndarray]:
    """Words by a ``sentencepiece`` model, and for each id whether it stands for a single byte."""
    from sentencepiece import SentencePieceProcessor

    if ("piece", path) not in _kept:
        model = SentencePieceProcessor(model_file=path)
        _kept["piece", path] = WordTokens(lambda words: model.encode(words, num_threads=1))
        _kept["piece", path].bytes = np.array([model.is_byte(i) for i in range(model.get_piece_size())])
    return _kept["piece", path], _kept["piece", path].bytes
