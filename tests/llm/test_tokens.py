"""Token ids, packing and token files against the tokenizers and tiktoken libraries."""

from __future__ import annotations

import base64
import hashlib
import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from forumtone.llm import byte_bpe, packing, token_files
from forumtone.llm.common import tokenizer_file
from forumtone.llm.token_ids import ChunkIds
from forumtone.sources import storage

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ALPHABET = ["a", "the", " ", "  ", "\n", "\t", "'s", "'", "é", "漢", "😀", "1", "23", ".", "--", " ", "\x85",
            "\x1c", "ing", "Q", "<|endoftext|>", "​", "　", "ß"]


@pytest.fixture(scope="module")
def ids_of():
    """The library's ids of a text, with the end id."""
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return lambda text: np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")


@pytest.fixture(scope="module")
def texts(spark, documents, odd_docs, noise):
    noisy = spark.createDataFrame([(10**6 + i, t) for i, t in enumerate(noise(ALPHABET, 1500, 40))],
                                  "doc_id long, text string")
    odd = odd_docs.dropDuplicates(["doc_id"]).selectExpr("doc_id + 100000 as doc_id", "text")
    return documents.select("doc_id", "text").union(odd).union(noisy).where("doc_id is not null").cache()


def test_byte_pairs(texts):
    with open(tokenizer_file("byte_bpe_multi_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    sha = lambda data: hashlib.sha256(data).hexdigest()
    got = {r.doc_id: r for r in byte_bpe.encode_digests(texts, tokenizer_file("byte_bpe_multi_50k.tiktoken")).collect()}
    for doc, text in texts.collect():
        ids = library.encode_ordinary(text or "")
        row = got[doc]
        assert (row.n_tokens, row.ids_sha256, row.decoded_sha256) == (
            len(ids), sha(",".join(map(str, ids)).encode()), sha((text or "").encode())), text


@pytest.mark.parametrize("text", ["", " ", "a b", " a ", "a\nb c\n", "a  b", "a\xa0 b c", "é b\u3000c d"])
def test_words_after_a_space_are_remembered(text, ids_of):
    memo = ChunkIds(tokenizer_file("byte_bpe_50k.json"))
    for _ in range(2):
        assert np.array_equal(np.frombuffer(memo.encode(text), "<u4"), ids_of(text)[:-1])
    assert ("b" in memo.after_space) == (text == "a b")  # elsewhere b has other white space beside it


def test_packing(texts, ids_of):
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(texts.repartition(2), tokenizer_file("byte_bpe_50k.json")).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    total = 0
    for doc, text in texts.collect():
        ids, at = ids_of(text), 0
        total += len(ids)
        rows = sorted(pieces[doc], key=lambda r: r.piece)
        assert len(rows) == -(-len(ids) // 1024) and [r.piece for r in rows] == list(range(len(rows)))
        for r in rows:
            assert r.start == at and r.ids_crc32 == zlib.crc32(ids[at:at + r.length].tobytes()), text
            at += r.length
        assert at == len(ids)
    for places in sequences.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= 1024
    assert len(sequences) <= total / 1024 * 1.05 + 3


@pytest.mark.parametrize("most_open", [1, 2, 7])
def test_pieces_go_to_the_best_fit_and_the_fullest_closes(most_open):
    sequences, free = packing.OpenSequences(100, most_open), {}
    for number, length in enumerate(np.random.default_rng(3).integers(1, 101, 500).tolist()):
        best = min((space for space in free.values() if space >= length), default=None)
        sequence, offset = sequences.place(length)
        assert free.get(sequence) == best, number
        assert offset == (0 if best is None else 100 - best)
        free.pop(sequence, None)
        if offset + length < 100:
            free[sequence] = 100 - offset - length
        if len(free) > most_open:  # of equally full ones, the last to become so closes
            fullest = min(free.values())
            del free[[s for s, space in free.items() if space == fullest][-1]]


def test_token_files(spark, texts, ids_of):
    path = storage.fresh_dir(spark, "token-files")
    token_files.write_token_files(texts, path, tokenizer_file("byte_bpe_50k.json"), shard_ids=30_000)
    assert spark.read.parquet(path).where("length(left) > 0").count()  # rules were found
    for shard in spark.read.parquet(path).collect():
        for number, (_, ids) in enumerate(token_files.read_shard(shard.asDict())):
            assert (token_files.read_document(shard.asDict(), number) == ids).all()
    got, start = {r.doc_id: r for r in token_files.read_token_files(spark, path).collect()}, 0
    for doc, text in sorted(texts.collect()):
        ids = ids_of(text)
        row = got[doc]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes())), text
        start += len(ids)


def test_long_repeated_passages_are_compressed_whole():
    """Made-up ids: copies of one long passage, a long run of one id, and noise."""
    draw = np.random.default_rng(7)
    passage = draw.permutation(5000)[:1000]
    docs = [*(np.append(passage, 2) for _ in range(40)), np.full(10_001, 7), draw.integers(0, 90, 30_000)]
    ids = np.concatenate(docs).astype(np.uint32)
    ends = np.zeros(len(ids), bool)
    ends[np.cumsum([len(d) for d in docs]) - 1] = True
    symbols, ends, left, right, expands = token_files.compress(ids, ends, 5000)
    assert (token_files.expand(symbols, left.astype(int), right.astype(int), expands, 5000) == ids).all()
    sizes = np.diff(np.flatnonzero(ends), prepend=-1)
    assert sizes[:40].max() == 1 and sizes[40] < 40
    pairs = Counter((a, b) for a, b, end in zip(symbols.tolist(), symbols[1:].tolist(), ends.tolist()) if not end)
    assert max(pairs.values()) < token_files.LEAST


def test_odd_rows(spark, odd_docs, no_docs):
    vocabulary, ranks = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("byte_bpe_multi_50k.tiktoken")
    for docs in (odd_docs, no_docs):
        path = storage.fresh_dir(spark, "token-files")
        token_files.write_token_files(docs, path, vocabulary)
        assert token_files.read_token_files(spark, path).count() == docs.count()
        assert packing.pack_documents(docs, vocabulary).where("piece = 0").count() == docs.count()
        assert byte_bpe.encode_digests(docs, ranks).count() == docs.count()
    assert os.path.basename(vocabulary) == "byte_bpe_50k.json"
