"""Pack tokenised documents into training sequences of a fixed length.

Bounded-space online best-fit: a piece goes to the open sequence whose free
space it fills best. The open sequences are counted by free space, and a
bitset marks the spaces that occur, so the best fit is one shift and one
lowest-bit test. When too many are open, the fullest is closed.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumtone.llm.token_ids import chunk_ids

SCHEMA = ("doc_id long, piece int, start long, length long, ids_crc32 long, "
          "sequence_id long, offset long")


class OpenSequences:
    """The open sequences of one task. ``place`` returns (sequence, offset)."""

    def __init__(self, size: int, most_open: int, first: int = 0):
        self.size, self.most_open, self.next = size, most_open, first
        self.by_space: list[list[int]] = [[] for _ in range(size + 1)]
        self.spaces = 0  # bit s is set if a sequence with s free places is open
        self.open = 0

    def _take(self, space: int) -> int:
        sequence = self.by_space[space].pop()
        if not self.by_space[space]:
            self.spaces &= ~(1 << space)
        self.open -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        fitting = self.spaces >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(space)
        else:
            space, sequence = self.size, self.next
            self.next += 1
        left = space - length
        if left:
            self.by_space[left].append(sequence)
            self.spaces |= 1 << left
            self.open += 1
            if self.open > self.most_open:  # the new one may be the fullest itself
                self._take((self.spaces & -self.spaces).bit_length() - 1)
        return sequence, self.size - space


def pieces(n_tokens: int, size: int) -> Iterator[tuple[int, int]]:
    """(start, length) of a document's pieces: whole if it fits one sequence,
    else full pieces after a first one that takes the remainder."""
    start, length = 0, (n_tokens - 1) % size + 1
    while start < n_tokens:
        yield start, length
        start, length = start + length, size


def pack_documents(
    docs: DataFrame, vocabulary: str, size: int = 1024, end_id: int = 2, most_open: int = 256
) -> DataFrame:
    """One row per piece of a document: where it starts in the document, its
    length and checksum, and its sequence and offset there.

    docs: doc_id and text; other columns are ignored. Every document ends with
    ``end_id``, so a null or empty text is one piece of one token. Repeated
    rows are packed as often as they occur, a null doc_id is kept, and an
    empty table gives no rows. Sequences are filled within a task and numbered
    by it, so no rows are shuffled and each task leaves at most ``most_open``
    sequences partly filled.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo, end = chunk_ids(vocabulary), struct.pack("<I", end_id)
        sequences = OpenSequences(size, most_open, TaskContext.get().partitionId() << 36)
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = memo.encode(text) + end
                for number, (start, length) in enumerate(pieces(len(ids) // 4, size)):
                    crc = zlib.crc32(ids[4 * start:4 * (start + length)])
                    rows.append((doc, number, start, length, crc, *sequences.place(length)))
            columns = list(zip(*rows)) or [()] * 7
            kinds = [pa.int64(), pa.int32(), *[pa.int64()] * 5]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds)],
                names=["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"],
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, SCHEMA)
