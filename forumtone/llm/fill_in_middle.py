"""Rearrange texts for fill-in-the-middle training.

A text is cut at two random places into prefix, middle and suffix, and the
middle moves to the end, so a model that reads from left to right learns to
fill gaps. Cuts fall between words or between characters.

The work is done on UTF-8 bytes, a batch of texts at a time. Places in bytes
and in characters differ only by the bytes that characters beyond ASCII have in
excess of one. ``CharIndex`` records just these characters, so text that is
mostly ASCII costs next to nothing, and any cut is converted by a search in
that short list.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumtone.llm.common import utf8_batch

#: What stands before the prefix, the suffix and the middle in an output.
MARKS = ("<P>", "<S>", "<M>")
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

RESULT = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output binary"


class CharIndex:
    """Converts places in UTF-8 bytes to places in characters and back."""

    def __init__(self, data: np.ndarray):
        self.places = np.flatnonzero(data >= 0xC0)
        lead = data[self.places]
        self.excess = np.concatenate([[0], np.cumsum(1 + (lead >= 0xE0) + (lead >= 0xF0))])
        self.numbers = self.places - self.excess[:-1]

    def to_chars(self, cuts: np.ndarray) -> np.ndarray:
        """Characters before each place between two characters, given in bytes."""
        return cuts - self.excess[np.searchsorted(self.places, cuts)]

    def to_bytes(self, cuts: np.ndarray) -> np.ndarray:
        """Bytes before each place, given in characters."""
        return cuts + self.excess[np.searchsorted(self.numbers, cuts)]


def _word_cuts(data: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, Callable]:
    """How many units each text has, and a function that gives the place after
    so many of them. A unit is a word with the white space before it; white
    space at a text's end is one more."""
    inside = ~_IS_SPACE[data]
    goes_on = np.append(inside[1:], False)
    goes_on[begins[1:][begins[1:] > 0] - 1] = False
    ends = np.flatnonzero(inside & ~goes_on) + 1
    first, last = (np.searchsorted(ends, at, "right") for at in (begins[:-1], begins[1:]))
    words, filled = last - first, begins[1:] > begins[:-1]
    loose = np.zeros(len(words), bool)
    loose[filled] = ~inside[begins[1:][filled] - 1]
    ends = np.append(ends, 0)

    def place(units: np.ndarray) -> np.ndarray:
        after = np.where(units > words, begins[1:], ends[np.minimum(first + units, last) - 1])
        return np.where(units == 0, begins[:-1], after)

    return words + loose, place


def _char_cuts(index: CharIndex, begins: np.ndarray) -> tuple[np.ndarray, Callable]:
    """The same where each character is a unit."""
    numbers = index.to_chars(begins)
    return np.diff(numbers), lambda units: index.to_bytes(numbers[:-1] + units)


def _draws(seed: int, doc_ids: list[int | None]) -> np.ndarray:
    """Four numbers below 2**32 for each document, decided by seed and id."""
    digests = (sha256(f"{seed}:{'' if i is None else i}".encode()).digest()[:16] for i in doc_ids)
    return np.frombuffer(b"".join(digests), ">u4").reshape(-1, 4).astype(np.int64).T


def _rearrange(seed: int, percent: int, suffix_first: int, unit: str) -> Callable:
    marks = [m.encode() for m in MARKS]
    prefix_mark, suffix_mark, middle_mark = marks

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_pylist()
            data, begins = utf8_batch(batch.column(1))
            index = CharIndex(data)
            n, place = _word_cuts(data, begins) if unit == "words" else _char_cuts(index, begins)
            one, two, whether, order = _draws(seed, ids)
            one, two = one % (n + 1), two % (n + 1)
            cuts = np.stack([begins[:-1], place(np.minimum(one, two)), place(np.maximum(one, two)), begins[1:]])
            chars = np.diff(index.to_chars(cuts), axis=0)
            forms, outputs, text = [], [], data.tobytes()
            for i, (begin, first, second, end) in enumerate(cuts.T.tolist()):
                whole = text[begin:end]
                if not whole or whether[i] % 100 >= percent or any(m in whole for m in marks):
                    forms.append(PLAIN)
                    outputs.append(whole)
                    continue
                prefix = prefix_mark + text[begin:first]
                suffix = suffix_mark + text[second:end]
                ahead = order[i] % 100 < suffix_first
                forms.append(SUFFIX_FIRST if ahead else PREFIX_FIRST)
                outputs.append((suffix + prefix if ahead else prefix + suffix) + middle_mark + text[first:second])
            plain = np.array([f == PLAIN for f in forms], bool)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(n), pa.array(forms, pa.string()), pa.array(chars[0], mask=plain),
                 pa.array(chars[1], mask=plain), pa.array(outputs, pa.binary())],
                names=[f.split()[0] for f in RESULT.split(", ")])

    return run


def fill_in_middle(docs: DataFrame, percent: int = 50, suffix_first: int = 80, seed: int = 42,
                   unit: str = "words") -> DataFrame:
    """Rearrange ``percent`` of the texts, of these ``suffix_first`` percent
    with the suffix before the prefix.

    docs: doc_id and text; other columns are ignored. ``unit`` is what cuts
    never divide: "words" (with the white space before them) or "characters".
    Returns doc_id, n (units of the text), form (plain, psm or spm), prefix_chars
    and middle_chars (null for plain) and output, the new text. The choice of
    texts and cuts depends on seed and doc_id alone, so repeated ids are cut at
    the same draws. A null text counts as empty. Empty texts, and those that
    contain a mark, stay plain. Texts of any length are handled whole; an empty
    table gives no rows.
    """
    if unit not in ("words", "characters"):
        raise ValueError(f"unknown unit: {unit}")
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).cast("binary"))
    found = texts.mapInArrow(_rearrange(seed, percent, suffix_first, unit), RESULT)
    return found.withColumn("output", F.col("output").cast("string"))


def restore(output: Column, form: Column) -> Column:
    """The text that an output was made from."""
    parts = F.split(output, "|".join(MARKS))
    prefix, suffix = F.when(form == SUFFIX_FIRST, 2).otherwise(1), F.when(form == SUFFIX_FIRST, 1).otherwise(2)
    return F.when(form == PLAIN, output).otherwise(
        F.concat(F.get(parts, prefix), F.get(parts, F.lit(3)), F.get(parts, suffix)))
