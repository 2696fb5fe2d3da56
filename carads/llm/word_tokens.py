"""Token ids of whole texts, encoding each different word only once.

Made for byte-pair vocabularies whose words end at white space: a text's ids are then those
of its words in a row. The merges are run by ``tiktoken``, with a zero byte in place of the
end-of-word mark; normalisation, word pattern and vocabulary are those of the tokenizer file.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer

#: Different words that a process remembers; beyond that it starts afresh.
REMEMBERED = 1_000_000

#: Words of Latin letters and common signs take the quick way; for others the tokenizer's own
#: tables of letters decide.
_USUAL = re.compile("[!-~\u00c0-\u024f]+")


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: printable Latin-1
    characters for themselves, and for other bytes the characters from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


class WordTokens(dict):
    """Maps words to their place in the arrays of token ids."""

    def __init__(self, tokenizer_file: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        with open(tokenizer_file, encoding="utf-8") as file:
            spec = json.load(file)
        self.pattern = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        suffix, letters = spec["model"]["end_of_word_suffix"], byte_letters()
        self.special = [token["content"] for token in spec["added_tokens"]]
        ranks = {}
        for token, rank in spec["model"]["vocab"].items():
            if token not in self.special:
                word = token.removesuffix(suffix)
                ranks[bytes(letters[c] for c in word) + b"\0" * (word != token)] = rank
        self.merges = tiktoken.Encoding("words", pat_str=r"[^\x00]*\x00", mergeable_ranks=ranks, special_tokens={})
        self.ends = np.zeros(max(ranks.values()) + 1, dtype=bool)
        self.ends[[rank for token, rank in ranks.items() if token[-1] == 0 and len(token) > 1]] = True
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.new: list[str] = []
        self.starts, self.sizes, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def __missing__(self, word: str) -> int:
        self.new.append(word)
        self[word] = at = len(self)
        return at

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of every text."""
        if len(self) > REMEMBERED:
            self.forget()
        places = []
        for text in texts:
            words = text.replace("\n", " ").split(" ")
            places.append(np.fromiter(map(self.__getitem__, words), np.int64, len(words)))
        if self.new:
            self._add(self.new)
            self.new = []
        return [self._joined(at) for at in places]

    def _add(self, words: list[str]) -> None:
        usual = np.array([_USUAL.fullmatch(word) is not None for word in words])
        if any(token in word for word in words if "<" in word for token in self.special):
            usual[:] = False
        quick, rest = ([word for word, u in zip(words, usual) if u == side] for side in (True, False))
        ids, sizes = self._merged(quick)
        found = [e.ids for e in self.tokenizer.encode_batch(rest, add_special_tokens=False)]
        both = np.zeros(len(words), np.int64)
        both[usual], both[~usual] = sizes, [len(x) for x in found]
        order = np.argsort(~usual, kind="stable")
        starts = np.zeros(len(words), np.int64)
        starts[order] = len(self.ids) + np.cumsum(both[order]) - both[order]
        self.starts, self.sizes = np.append(self.starts, starts), np.append(self.sizes, both)
        self.ids = np.concatenate([self.ids, ids, np.array([i for x in found for i in x], np.uint32)])

    def _merged(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and how many each word has."""
        if not words:
            return np.zeros(0, np.uint32), np.zeros(0, np.int64)
        parts = [self.pattern.findall(word) for word in self.tokenizer.normalizer.normalize_str("\n".join(words)).split(" ")]
        ids = np.array(self.merges.encode_ordinary("".join([part + "\0" for word in parts for part in word])), np.uint32)
        # Ids up to the last part of each word.
        ends = np.append(0, np.flatnonzero(self.ends[ids]) + 1)[np.cumsum([len(word) for word in parts])]
        return ids, np.diff(ends, prepend=0)

    def _joined(self, at: np.ndarray) -> np.ndarray:
        sizes = self.sizes[at]
        ends = np.cumsum(sizes)
        return self.ids[np.repeat(self.starts[at] - (ends - sizes), sizes) + np.arange(ends[-1])]


@lru_cache(maxsize=1)
def word_tokens(tokenizer_file: str) -> WordTokens:
    """One memory per process, so that later tasks find the words of earlier ones."""
    return WordTokens(tokenizer_file)
