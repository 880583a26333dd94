"""Cut texts into chunks that byte-level tokenizers encode independently of each other.

The tokenizers' split pattern always starts a new piece at a space or newline that begins
a run of white space or ends one before another character. Texts repeat such chunks (a
word with its space and punctuation), so their ids are worth keeping.
"""

from __future__ import annotations

import re
from collections.abc import Callable

#: A space or newline inside a longer run of white space or at the end of one that ends the
#: text, where no piece starts.
INNER_SPACE = re.compile(r"\s[ \n](?:\s|\Z)")


class ChunkIds(dict):
    """Ids of a text as little-endian bytes, put together from its chunks' ids.

    `encode` gives the bytes for any string. Chunks are kept by the word behind their
    leading space; at `limit` chunks the store starts afresh, which bounds its memory.
    """

    def __init__(self, encode: Callable[[str], bytes], limit: int = 400_000):
        super().__init__()
        self.encode, self.limit = encode, limit

    def __missing__(self, word: str) -> bytes:
        if len(self) >= self.limit:
            self.clear()
        ids = self.encode(word if word[:1] == "\n" else f" {word}")
        if len(word) <= 64:
            self[word] = ids
        return ids

    def of(self, text: str) -> bytes:
        if INNER_SPACE.search(text):
            return self.encode(text)
        first, *rest = text.replace("\n", " \n").split(" ")
        return b"".join([self.encode(first) if first else b"", *map(self.__getitem__, rest)])
