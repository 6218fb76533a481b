"""Token counts, ids and files against the libraries that define them, on made-up odd texts."""

import base64
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tiktoken

from draftwise.llm import byte_bpe, prefix_counts, token_files

PARTS = [
    "a", "b", " ", "  ", "   ", "\n", "\t", "'s", "é", "ñ", "1", "٣", "!", "\xa0", "　", "😀", "the", "ing", "Tion", ".",
    "\x01", "\x1c", "\x85", "​", "̈", "<|endoftext|>", "<s>", "<0x0A>", "▁", "ab" * 9, "Σ", "İ", "00", "==",
]


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(1)
    odd = ["", None, " ", "a ", " a", "  a", "a" * 700, "ab c" * 300, "\n\n a"]
    return odd + ["".join(draw.choices(PARTS, k=draw.randint(1, 30))) for _ in range(4000)]


def test_byte_bpe_encodes_and_decodes_like_the_library(texts):
    path = byte_bpe.default_ranks()
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    codec = byte_bpe.load(path)
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == [library.encode_ordinary(t or "") for t in texts]
    data, edges = codec.decode(ids)
    assert [data[a:b].tobytes().decode() for a, b in zip(edges, edges[1:])] == [t or "" for t in texts]


def test_prefix_counts_equal_a_fresh_encoding_of_every_prefix(spark, texts):
    path = prefix_counts.default_model()
    library, counter = sentencepiece.SentencePieceProcessor(model_file=path), prefix_counts.load(path)
    assert counter.totals(pa.array(texts)).tolist() == [len(library.encode(t or "")) for t in texts]
    few = [t for t in texts[:200] if t is None or len(t) < 200]
    want = [[len(library.encode(t[:i])) for i in range(1, len(t or "") + 1)] for t in few]
    assert counter.prefixes(pa.array(few)).to_pylist() == want

    docs = spark.createDataFrame(list(enumerate(few)), "doc_id bigint, text string")
    counted = prefix_counts.prefix_token_counts(docs)
    fits = {r[0]: r[1] for r in counted.select("doc_id", prefix_counts.longest_prefix("counts", 5)).collect()}
    assert fits == {i: max([n + 1 for n, c in enumerate(counts) if c <= 5], default=0) for i, counts in enumerate(want)}


def test_direct_codes_give_any_value():
    draw = np.random.default_rng(0)
    values = np.concatenate([draw.integers(0, 2**bits, 3000) for bits in (6, 9, 17, 32)]).astype(np.uint32)
    draw.shuffle(values)
    codes, places = token_files.DirectCodes.of(values), draw.integers(0, len(values), 5000)
    assert (codes.all() == values).all() and (codes.at(places) == values[places]).all()
    assert len(token_files.DirectCodes.of(values[:0]).all()) == 0


def test_token_files_hold_the_ids_of_the_library_in_order(spark, texts, scratch_dir):
    library = token_files.load(token_files.default_tokenizer()).tokenizer
    docs = spark.createDataFrame([(7 * i % 4009, t) for i, t in enumerate(texts)], "doc_id bigint, text string")
    found = sorted(token_files.read_token_files(token_files.write_token_files(docs, scratch_dir)).collect())
    start = 0
    for row, (doc_id, text) in zip(found, sorted(docs.collect(), key=lambda r: r[0]), strict=True):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, token_files.END_ID]
        assert tuple(row) == (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    none = docs.limit(0)
    assert token_files.read_token_files(token_files.write_token_files(none, os.path.join(scratch_dir, "none"))).count() == 0
