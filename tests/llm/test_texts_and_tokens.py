"""Numpy helpers, tokens, packing and token files against plain Python."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from pipecast.llm import packing, token_files
from pipecast.llm.queries import tokenizer_file
from pipecast.llm.texts import NOT_SPACE, hash_spans, to_texts
from pipecast.llm.tokens import Encoder

# Made-up texts of characters that tokenizers treat in special ways.
PARTS = ["a", "é", "É", "×", " ", "  ", "\n", "\t", "'s", "'", ".", ",", "|", "9", "́", " ", "　", "中", "!", "<|endoftext|>", "<|startoftext|>", "<|endof", "word", "don't", "😀", "Σ", "İ"]


def odd_texts(count: int) -> list:
    pick = random.Random(3)
    return ["".join(pick.choice(PARTS) for _ in range(pick.randrange(25))) for _ in range(count)] + [None, "", " "]


def test_words_do_not_cross_texts_and_equal_words_hash_alike():
    texts = to_texts(pa.array(["ab", "cd ab", None, "", "x" * 300 + " " + "x" * 300]))
    starts, ends, before = texts.words(NOT_SPACE)
    assert before.tolist() == [0, 1, 3, 3, 3, 5]
    hashes = hash_spans(texts.data, starts, ends)
    assert hashes[0] == hashes[2] != hashes[1] and hashes[3] == hashes[4]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_pieces_give_the_ids_of_whole_texts(name):
    encoder, texts = Encoder(tokenizer_file(name)), odd_texts(4000)
    ids, before = encoder.encode(to_texts(pa.array(texts)))
    whole = Tokenizer.from_str(tokenizer_file(name)).encode_batch([t or "" for t in texts], add_special_tokens=False)
    assert [ids[a:b].tolist() for a, b in zip(before, before[1:])] == [x.ids for x in whole]


def test_numbers_of_every_size_come_back():
    numbers = np.array([0, 255, 256, 65535, 65536, 2**24, 2**32 - 1, 7, 8], np.uint32)
    for count in range(len(numbers) + 1):
        control, data = token_files.encode_numbers(numbers[:count])
        assert token_files.decode_numbers(control, data, count).tolist() == numbers[:count].tolist()


def test_packing_fills_sequences_without_gaps():
    pick = np.random.default_rng(1)
    for count in (1, 2, 50, 400):
        lengths = pick.integers(1, 5000, count)
        pieces = list(packing.balance(lengths))
        filled, used = {}, np.zeros(count, int)
        for doc, start, length, sequence, offset in pieces:
            assert length > 0 and offset == filled.get(sequence, 0)
            filled[sequence] = offset + length
            used[doc] += length
        assert used.tolist() == lengths.tolist()
        assert all(n == 2048 or n & (n - 1) == 0 for n in filled.values())


@pytest.fixture
def docs(spark):
    texts = odd_texts(60) + ["word " * 6000]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(None, "no id", "x"), (3, texts[3], "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, Start string").repartition(3)


def test_pieces_of_packed_documents_hold_each_id_once(docs):
    spec = tokenizer_file("word_bpe_49k.json")
    whole = Tokenizer.from_str(spec)
    got = {}
    for row in packing.pack_documents(docs, spec, 1, group_tokens=5000).collect():
        got.setdefault(row.doc_id, []).append((row.start, np.frombuffer(row.ids, "<u4").tolist(), row.doc_tokens))
    for row in docs.where("doc_id != 3").collect():
        pieces = sorted(got[row.doc_id])
        ids = [i for _, part, _ in pieces for i in part]
        assert ids == whole.encode(row.text or "", add_special_tokens=False).ids + [1]
        assert all(n == len(ids) for _, _, n in pieces)
    assert packing.pack_documents(docs.limit(0), spec, 1).count() == 0


def test_token_files_give_back_all_ids_in_order(spark, docs, tmp_path):
    spec = tokenizer_file("byte_bpe_50k.json")
    whole, path = Tokenizer.from_str(spec), os.path.join(tmp_path, "files")
    token_files.write_token_files(docs, path, spec, 0)
    rows = sorted(token_files.token_file_report(token_files.read_token_files(spark, path)).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == sorted((r.doc_id for r in docs.collect()), key=lambda i: (i is not None, i))
    texts, start = {r.doc_id: r.text for r in docs.collect()}, 0
    for row in rows:
        ids = np.array(whole.encode(texts[row.doc_id] or "", add_special_tokens=False).ids + [0], "<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_token_files_of_an_empty_table(spark, docs, tmp_path):
    path = os.path.join(tmp_path, "none")
    token_files.write_token_files(docs.limit(0), path, tokenizer_file("byte_bpe_50k.json"), 0)
    assert token_files.read_token_files(spark, path).count() == 0
