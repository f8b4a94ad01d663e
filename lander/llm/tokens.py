"""Byte-level BPE ids of texts, as the ``tokenizers`` library gives them for a JSON file."""

from __future__ import annotations

import json
import re

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# How byte-level BPE vocabularies of this kind split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# The fast encoder fails on runs of white space of about a million characters.
LONGEST_BLANK = 100_000
_BLANKS = re.compile(r"\s{1000,}")


def _has_long_blank(text: str) -> bool:
    return len(text) > LONGEST_BLANK and any(m.end() - m.start() > LONGEST_BLANK for m in _BLANKS.finditer(text))


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in the vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Encoder:
    """Encodes whole texts; the vocabulary's merges run in ``tiktoken``, which is faster.

    Texts that hold one of the file's added tokens, such as an end mark, go through
    ``tokenizers`` itself, which gives such a string its own id.  So do texts with a very
    long run of white space.
    """

    def __init__(self, definition: str):
        model = json.loads(definition)
        self.added = [t["content"] for t in model.get("added_tokens", [])]
        letters = _byte_letters()
        self.ranks = {bytes(letters[c] for c in t): i for t, i in model["model"]["vocab"].items() if t not in self.added}
        self.fast = tiktoken.Encoding("bpe", pat_str=SPLIT, mergeable_ranks=self.ranks, special_tokens={})
        self.full = Tokenizer.from_str(definition)
        self.plain = Tokenizer.from_str(definition)
        self.plain.encode_special_tokens = True

    def ids(self, text: str) -> np.ndarray:
        if any(t in text for t in self.added) or _has_long_blank(text):
            found = self.full.encode(text, add_special_tokens=False).ids
        else:
            found = self.fast.encode_ordinary(text)
        return np.array(found, np.dtype("<u4"))

    def plain_ids(self, text: str) -> list[int]:
        """Ids of a text in which the names of added tokens are ordinary text."""
        if _has_long_blank(text):
            return self.plain.encode(text, add_special_tokens=False).ids
        return self.fast.encode_ordinary(text)

    def token_bytes(self) -> list[bytes]:
        """The bytes of each id; ids of added tokens have none."""
        tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, i in self.ranks.items():
            tokens[i] = token
        return tokens
