"""Token ids of whole texts by a tokenizers file, each word encoded once.

Byte-level vocabularies split a text before merging, and always between a
visible character and white space. So a text is the chain of its chunks
(leading white space and the word after it), and equal chunks have equal ids.
"""

from __future__ import annotations

import re
import struct
from functools import lru_cache

from tokenizers import Tokenizer

#: White space by the Unicode property, as the vocabulary's split pattern has it.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
split_chunks = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+").findall

#: Chunks that a process remembers; longer ones than this are never kept.
MEMO_ENTRIES, MEMO_CHARS = 1_000_000, 64


#: White space before a space. Without it, every space but the first character begins a chunk.
WIDE = tuple(c + " " for c in "\t\n\v\f\r \x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000" + "".join(
    map(chr, range(0x2000, 0x200B))))
ASCII_WIDE = WIDE[:6]


class ChunkIds(dict):
    """chunk -> its ids as little-endian 32-bit integers, filled on demand."""

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their names in a text are plain text
        self.after_space = AfterSpace(self)

    def new(self, chunk: str) -> bytes:
        ids = self.tokenizer.encode(chunk, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def __missing__(self, chunk: str) -> bytes:
        return remember(self, chunk, self.new(chunk))

    def by_chunks(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, split_chunks(text)))

    def encode(self, text: str | None) -> bytes:
        text = text or ""
        if any(pair in text for pair in (ASCII_WIDE if text.isascii() else WIDE)):
            return self.by_chunks(text)
        first, *words = text.split(" ")  # much faster than the pattern
        return self.by_chunks(first) + b"".join(map(self.after_space.__getitem__, words))


class AfterSpace(dict):
    """What stands between two spaces -> its ids, with those of the first space."""

    def __init__(self, chunks: ChunkIds):
        super().__init__()
        self.chunks = chunks

    def __missing__(self, words: str) -> bytes:
        text = " " + words
        if len(split_chunks(text)) > 1:  # holds other white space, as a line feed
            return self.chunks.by_chunks(text)
        return remember(self, words, self.chunks.new(text))


def remember(memo: dict[str, bytes], key: str, ids: bytes) -> bytes:
    if len(key) <= MEMO_CHARS:
        if len(memo) >= MEMO_ENTRIES:
            memo.clear()
        memo[key] = ids
    return ids


@lru_cache(maxsize=2)
def chunk_ids(path: str) -> ChunkIds:
    """The memo of this process; Spark's Python workers keep it between tasks."""
    return ChunkIds(path)
