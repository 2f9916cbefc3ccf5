"""Byte-level BPE ids of any text, as the tokenizer file gives them."""

from __future__ import annotations

import re

import numpy as np

#: How the vocabulary splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: tiktoken's matcher fails on runs of white space about ten times as long.
LONG_SPACE = re.compile(r"\s{100000}")


class ByteBpe:
    """Encodes with tiktoken, several times as fast as tokenizers, and with tokenizers where tiktoken can't.

    ``tokenizer_json`` is the text of the tokenizer file.  Each of ``special_tokens`` in a text is
    one id; without them, such strings are ordinary text.
    """

    def __init__(self, ranks: dict[bytes, int], tokenizer_json: str = "", special_tokens: dict[str, int] | None = None):
        import tiktoken

        self._fast = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special_tokens or {})
        self._json, self._special, self._slow = tokenizer_json, bool(special_tokens), None

    def ids(self, text: str) -> np.ndarray:
        if len(text) >= 100_000 and LONG_SPACE.search(text):
            return np.array(self._tokenizer().encode(text, add_special_tokens=False).ids, "<u4")
        return self._fast.encode_to_numpy(text, allowed_special="all").astype("<u4")

    def _tokenizer(self):
        if self._slow is None:
            from tokenizers import Tokenizer

            self._slow = Tokenizer.from_str(self._json)
            self._slow.encode_special_tokens = not self._special
        return self._slow
