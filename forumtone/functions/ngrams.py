"""Tokens and n-grams of whole Arrow batches.

A batch of texts is handled as one array of bytes, and a batch of tokens as one
array of strings, so no step runs once per row or per token in Python.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

STOP_MARKS = (".", "!", "?", ":", ";", ",")

_OTHER, _SPACE, _STOP, _WORD, _DELETED = range(5)
_KINDS = np.full(256, _DELETED, np.uint8)
_KINDS[ord(" "):ord("~") + 1] = _OTHER
_KINDS[ord(" ")] = _SPACE
_KINDS[[ord(c) for c in STOP_MARKS]] = _STOP
_KINDS[[ord(c) for c in "abcdefghijklmnopqrstuvwxyz0123456789"]] = _WORD


def _lists(offsets: np.ndarray, values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), values)


def tokens(texts: pa.Array) -> pa.Array:
    """Words and stop marks of each lower-case text, in order; none for NULL.

    Characters outside printable ASCII are deleted first. A word reaches from the
    first to the last letter or digit between two spaces. Stop marks outside
    words are tokens too.
    """
    ended = pc.binary_join_element_wise(pc.fill_null(texts, ""), "", " ")  # no word reaches into the next text
    _, places, data = ended.buffers()
    places = np.frombuffer(places, np.int32)[ended.offset:ended.offset + len(ended) + 1]
    data = np.frombuffer(data, np.uint8)[places[0]:places[-1]] if data else np.zeros(0, np.uint8)
    places = places - places[0]
    kinds = _KINDS[data]
    deleted = np.flatnonzero(kinds == _DELETED)
    if len(deleted):
        kept = kinds != _DELETED
        data, kinds, places = data[kept], kinds[kept], places - np.searchsorted(deleted, places)
    spaces, letters, stops = (np.flatnonzero(kinds == kind) for kind in (_SPACE, _WORD, _STOP))
    upto = np.searchsorted(letters, spaces)
    since = np.concatenate(([0], upto[:-1])) if len(upto) else upto
    filled = upto > since
    first, end = letters[since[filled]], letters[upto[filled] - 1] + 1
    word = np.searchsorted(first, stops, "right") - 1
    alone = stops[(word < 0) | (stops >= end[word])] if len(end) else stops
    starts, ends = np.concatenate((first, alone)), np.concatenate((end, alone + 1))
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], ends[order]
    edges = np.zeros(len(data) + 1, np.int8)
    edges[starts] += 1
    edges[ends] -= 1
    cut = np.concatenate(([0], np.cumsum(ends - starts))).astype(np.int32)
    inside = data[np.cumsum(edges[:-1], dtype=np.int8).view(bool)]
    found = pa.StringArray.from_buffers(len(starts), pa.py_buffer(cut), pa.py_buffer(inside))
    return _lists(np.searchsorted(starts, places), found)


def _runs(lists: pa.Array, sizes: tuple[int, ...]) -> tuple[pa.Array, np.ndarray]:
    """All runs of n adjacent words, joined by '_', for each n of ``sizes`` in turn,
    and the number of the list that each is from. No run spans a stop mark."""
    words, counts = lists.flatten(), pc.fill_null(pc.list_value_length(lists), 0).to_numpy()
    rows = np.repeat(np.arange(len(lists), dtype=np.int32), counts)
    at = np.flatnonzero(~pc.is_in(words, pa.array(STOP_MARKS)).to_numpy(zero_copy_only=False))
    whole = np.zeros(len(words) + 1, bool)
    whole[at] = True
    runs, parts, owners = words.take(pa.array(at)), [], []
    for n in range(1, max(sizes) + 1):
        if n > 1:  # longer runs are those of n - 1 words that another word of the row follows
            after = at + n - 1
            on = whole[after]
            on[on] = rows[after[on]] == rows[at[on]]
            runs = pc.binary_join_element_wise(runs.filter(pa.array(on)), words.take(pa.array(after[on])), "_")
            at = at[on]
        if n in sizes:
            parts.append(runs)
            owners.append(rows[at])
    return pa.concat_arrays(parts), np.concatenate(owners)


def ngrams(lists: pa.Array, sizes: tuple[int, ...]) -> pa.Array:
    """For each list of tokens its runs of n adjacent words, joined by '_', for
    each n of ``sizes`` in turn. No run spans a stop mark; NULL stays NULL."""
    runs, owner = _runs(lists, sizes)
    order = np.argsort(owner, kind="stable")
    ends = np.cumsum(np.bincount(owner, minlength=len(lists)))
    found = _lists(np.concatenate(([0], ends)), runs.take(pa.array(order)))
    return pc.if_else(lists.is_valid(), found, None) if lists.null_count else found


@dataclass(frozen=True)
class Known:
    """Terms as runs of numbered words, so that a run is followed word by word
    without building its text.

    ``steps[n]`` holds, for runs of n + 2 words, the numbers of the run without its
    last word and of that word as one key each; a run's number is its key's place.
    ``ends[n]`` has for each run of n + 1 words the place of its term, or -1.
    """

    words: pa.Array
    steps: tuple[pa.Array, ...]
    ends: tuple[np.ndarray, ...]


def _readings(term: str, longest: int) -> Iterator[tuple[str, ...]]:
    """The runs of up to ``longest`` words that give ``term``. A word can hold '_' itself."""
    yield (term,)
    if longest > 1:
        for i, c in enumerate(term):
            if c == "_":
                yield from ((term[:i], *rest) for rest in _readings(term[i + 1:], longest - 1))


def known_terms(terms: Iterable[str], longest: int = 3) -> Known:
    """``terms`` to be looked up among runs of up to ``longest`` words."""
    words: dict[str, int] = {}
    steps: list[dict[int, int]] = [{} for _ in range(longest - 1)]
    ends: list[dict[int, int]] = [{} for _ in range(longest)]
    number = lambda seen, key: seen.setdefault(key, len(seen))
    runs = []
    for place, term in enumerate(terms):
        for run in _readings(term, longest):
            if not any(word in STOP_MARKS for word in run):
                runs.append((place, [number(words, word) for word in run]))
    for place, (at, *rest) in runs:
        for seen, word in zip(steps, rest):
            at = number(seen, at * len(words) + word)
        ends[len(rest)].setdefault(at, place)
    found = []
    for size, end in zip(map(len, (words, *steps)), ends):
        places = np.full(size, -1, np.int64)
        places[list(end)] = list(end.values())
        found.append(places)
    return Known(pa.array(words, pa.string()), tuple(pa.array(seen, pa.int64()) for seen in steps), tuple(found))


def _places(values: pa.Array, among: pa.Array) -> np.ndarray:
    """The place of each value ``among`` others, or -1."""
    return pc.fill_null(pc.index_in(values, value_set=among), -1).to_numpy()


def weigh(lists: pa.Array, known: Known, weights: np.ndarray) -> pa.Array:
    """For each list of tokens one sum for each row of ``weights``: what its distinct
    runs weigh that are known terms, added up in the order of the terms."""
    counts = pc.fill_null(pc.list_value_length(lists), 0).to_numpy()
    rows = np.repeat(np.arange(len(lists)), counts)
    words = _places(lists.flatten(), known.words)
    at = np.flatnonzero(words >= 0)
    runs, keys, terms = words[at], [], max(weights.shape[1], 1)
    for n, ends in enumerate(known.ends):
        if n:
            on = at + n < len(words)
            at, runs = at[on], runs[on]
            on = (words[at + n] >= 0) & (rows[at + n] == rows[at])
            at = at[on]
            runs = _places(pa.array(runs[on] * np.int64(len(known.words)) + words[at + n]), known.steps[n - 1])
            at, runs = at[runs >= 0], runs[runs >= 0]
        places = ends[runs]
        keys.append((rows[at] * terms + places)[places >= 0])
    found = np.sort(np.concatenate(keys))  # np.unique would take many times longer
    row, term = np.divmod(found[np.diff(found, prepend=-1) > 0], terms)
    sums = np.stack([np.bincount(row, each[term], len(lists)) for each in weights], axis=1)
    return _lists(np.arange(len(lists) + 1) * len(weights), pa.array(sums.ravel()))
