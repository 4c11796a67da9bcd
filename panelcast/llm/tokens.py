"""Token ids of whole texts, from a tokenizer file with lower-cased words.

Results equal those of ``tokenizers`` with the same file. Words are encoded
once and remembered, and new ones in one call for many: that takes a fraction
of the time of encoding every text. Texts with characters that the split into words could
treat differently go through ``tokenizers`` itself.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache
from unicodedata import category, normalize

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer

PIECE = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# White space for Python's split() alone, the mark used here for a word's end, a capital sigma,
# which lower() treats by its place, and the start of special tokens.
_UNUSUAL = re.compile("[\x00\x1c-\x1f\x85\u03a3]|<\\|")
_END = "\x00"
_REMEMBERED = 600_000


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the vocabulary: printable ones for themselves."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}


class WordTokenizer:
    """Encodes texts with the vocabulary in ``path``."""

    def __init__(self, path: str):
        self.whole = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            vocabulary = json.load(file)["model"]["vocab"]
        letters, ranks = byte_letters(), {}
        special = {x.content for x in self.whole.get_added_tokens_decoder().values()}
        for token, i in vocabulary.items():
            if token not in special:
                word = token.removesuffix("</w>")
                ends = _END.encode() if word != token else b""
                ranks[bytes(letters[c] for c in word) + ends] = i
        self.pairs = tiktoken.Encoding(
            "words", pat_str=f"[^{_END}]+{_END}", mergeable_ranks=ranks, special_tokens={}
        )
        size = max(ranks.values()) + 1
        self.ends = np.zeros(size, bool)
        self.stops = np.zeros(size, bool)
        for token, i in ranks.items():
            self.ends[i] = token.endswith(_END.encode()) and len(token) > 1
            self.stops[i] = self.ends[i] and token[-2:-1] in (b".", b"!", b"?")
        self.piece = regex.compile(PIECE)
        self.known: dict[str, bytes] = {}

    def _learn(self, words: list[str]) -> None:
        # Libraries disagree on whether characters of later Unicode versions are letters.
        newer = {w for w in words if not w.isascii() and "Cn" in map(category, w)}
        for word in newer:
            ids = self.whole.encode(word, add_special_tokens=False).ids
            self.known[word] = np.array(ids, "<u4").tobytes()
        words = [w for w in words if w not in newer]
        if not words:
            return
        pieces: list[str] = []
        counts = []
        for word in words:
            found = (word,) if word.isalpha() else self.piece.findall(word)
            pieces += found
            counts.append(len(found))
        ids = self.pairs.encode_to_numpy(_END.join([*pieces, ""]), disallowed_special=())
        ends = np.r_[0, np.flatnonzero(self.ends[ids]) + 1]
        ends = (4 * ends[np.r_[0, np.cumsum(counts)]]).tolist()
        data = ids.astype("<u4").tobytes()
        self.known.update(zip(words, [data[a:b] for a, b in zip(ends, ends[1:])]))

    def encode(self, text: str) -> np.ndarray:
        """The text's ids, without special tokens around them."""
        if _UNUSUAL.search(text):
            ids = self.whole.encode(text, add_special_tokens=False).ids
            return np.array(ids, "<u4")
        words = normalize("NFC", text).lower().split()
        if len(self.known) > _REMEMBERED:
            self.known.clear()
        new = set(words).difference(self.known)
        if new:
            self._learn(list(new))
        return np.frombuffer(b"".join(map(self.known.__getitem__, words)), "<u4")


@lru_cache(maxsize=1)
def load(path: str) -> WordTokenizer:
    """The tokenizer of this Python process."""
    return WordTokenizer(path)
