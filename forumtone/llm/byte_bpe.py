"""Exact byte-level BPE in linear time, by longest matches and backtracking.

A token sequence is the one that the merges give if and only if each pair of
neighbours is what the merges make of the pair's own bytes. So the encoder
walks a word from left to right, takes the longest token that matches, checks
it against the token before, and takes shorter ones or steps back where the
two don't go together. An automaton finds the matches; it works on strings,
so each byte is mapped to the Latin-1 character of the same number.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumtone.llm.token_ids import MEMO_CHARS, split_chunks

#: How a text is split before merging; white space by its Unicode property.
SPLIT = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
#: Entries that a process remembers of chunks, and of pairs.
CHUNKS, PAIRS = 500_000, 1_000_000


class BytePairEncoder:
    """Encoder and decoder for a rank file: base64 of a token's bytes and its
    id on each line, ids in the order of the merges."""

    def __init__(self, lines: Iterator[bytes]):
        self.ranks = {base64.b64decode(t): int(i) for t, i in map(bytes.split, lines)}
        self.tokens = {i: t for t, i in self.ranks.items()}
        self.matches = ahocorasick.Automaton()
        for token in self.ranks:
            self.matches.add_word(token.decode("latin-1"), len(token))
        self.matches.make_automaton()
        self.together: dict[tuple[bytes, bytes], bool] = {}
        self.chunks: dict[str, str] = {}

    def merge(self, data: bytes) -> list[bytes]:
        """The merges one by one: of all neighbours that form a token, those
        of the lowest rank first, the leftmost first."""
        parts = [data[i:i + 1] for i in range(len(data))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(a + b, len(self.ranks)), i)
                           for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == len(self.ranks):
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def fits(self, a: bytes, b: bytes) -> bool:
        """Whether the merges leave b after a when only the two are there."""
        known = self.together.get((a, b))
        if known is None:
            if len(self.together) >= PAIRS:
                self.together.clear()
            known = self.together[a, b] = self.merge(a + b) == [t for t in (a, b) if t]
        return known

    def longest(self, word: bytes) -> list[int]:
        """Length of the longest token that starts at each byte."""
        best = [1] * len(word)
        for end, length in self.matches.iter(word.decode("latin-1")):
            start = end - length + 1
            if length > best[start]:
                best[start] = length
        return best

    def encode_word(self, word: bytes) -> list[int]:
        """Ids of one piece of the split text."""
        whole = self.ranks.get(word)
        if whole is not None:
            return [whole]
        best = self.longest(word)
        ranks, fits = self.ranks, self.fits
        path: list[bytes] = []
        dead = bytearray(len(word) + 1)  # places that no valid sequence goes on from
        at, length = 0, best[0]
        while at < len(word):
            before = path[-1] if path else None
            while length:
                token = word[at:at + length]
                if (token in ranks and not dead[at + length]
                        and (before is None and self._alone(token)
                             or before is not None and fits(before, token))):
                    break
                length -= 1
            if length:
                path.append(token)
                at += length
                length = best[at] if at < len(word) else 0
            else:
                dead[at] = 1
                last = path.pop()
                at -= len(last)
                length = len(last) - 1
        return [ranks[t] for t in path]

    def _alone(self, token: bytes) -> bool:
        """Whether the merges can make the token at all."""
        return self.fits(b"", token)

    def encode_chunk(self, chunk: str) -> str:
        """Ids of a chunk as decimal text, joined by commas."""
        known = self.chunks.get(chunk)
        if known is None:
            known = ",".join(str(i) for word in SPLIT.findall(chunk)
                             for i in self.encode_word(word.encode()))
            if len(chunk) <= MEMO_CHARS:
                if len(self.chunks) >= CHUNKS:
                    self.chunks.clear()
                self.chunks[chunk] = known
        return known

    def encode(self, text: str) -> list[int]:
        joined = ",".join(map(self.encode_chunk, split_chunks(text)))
        return [int(i) for i in joined.split(",")] if joined else []

    def decode(self, ids) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=2)
def encoder(path: str) -> BytePairEncoder:
    """The encoder of this process; Python workers keep it between tasks."""
    with open(path, "rb") as lines:
        return BytePairEncoder(lines)


def encode_digests(docs: DataFrame, ranks_file: str) -> DataFrame:
    """One row per input row: doc_id, n_tokens, ids_sha256 (of the decimal ids
    joined by commas) and decoded_sha256 (of the bytes decoded from the ids).

    docs: doc_id and text; other columns are ignored. Null and empty texts
    have no ids. Repeated rows and null doc_ids are kept; an empty table gives
    no rows.
    """

    def digest(text: str | None, bpe: BytePairEncoder) -> tuple[int, str, str]:
        ids = ",".join(map(bpe.encode_chunk, split_chunks(text or "")))
        tokens = ids.split(",") if ids else []
        return (len(tokens), hashlib.sha256(ids.encode()).hexdigest(),
                hashlib.sha256(bpe.decode(map(int, tokens))).hexdigest())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(ranks_file)
        for batch in batches:
            rows = [digest(t, bpe) for t in batch.column(1).to_pylist()]
            n, ids, decoded = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n, pa.int64()), pa.array(ids, pa.string()),
                 pa.array(decoded, pa.string())],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
