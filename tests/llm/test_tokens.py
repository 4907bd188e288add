"""Token jobs against the tokenizers library and plain greedy matching."""

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from profilelab.llm.batches import tokenizer_file
from profilelab.llm.bpe import KnownStretches, WordEndBpe, decode_ids, digest_tokens, encode_texts
from profilelab.llm.byte_tokens import encode_bytes
from profilelab.llm.chat import escape, format_turns, formatted_digests, read_turns, unescape
from profilelab.llm.packing import fewest_sequences, pack_documents, plan_sequences
from profilelab.llm.word_pieces import PieceCounter, count_pieces


def library(name):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids, tokenizer


def test_pieces_are_the_longest_from_the_left():
    pieces = {bytes([b]) for b in range(256)} | {b"ab", b"abcd", b"bcde", b"cd", b"abc", b"eab", b"ea"}
    counter, drawn = PieceCounter(pieces), random.Random(0)
    for _ in range(2000):
        word = bytes(drawn.choice(b"abcde") for _ in range(drawn.randint(0, 14)))
        n, start = 0, 0
        while start < len(word):
            start = max(end for end in range(start + 1, len(word) + 1) if word[start:end] in pieces)
            n += 1
        assert counter.count(word) == n


def test_piece_counts(docs, no_docs, texts):
    found = {row.doc_id: row for row in count_pieces(docs).collect()}
    assert {i: row.n_words for i, row in found.items()} == {i: len((text or "").encode().split()) for i, text in texts.items()}
    assert found[7].n_pieces == found[9].n_pieces == 0 and found[10].n_pieces == 1
    assert count_pieces(no_docs).count() == 0


def test_encoding_and_decoding(docs, no_docs, texts):
    encode, tokenizer = library("word_bpe_49k.json")
    found = decode_ids(encode_texts(docs)).collect()
    assert len(found) == len(texts) + 1
    for row in found:
        assert row.ids == encode(texts[row.doc_id]) and row.text == tokenizer.decode(row.ids, skip_special_tokens=False)
    assert decode_ids(encode_texts(no_docs)).count() == 0
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    digests = digest_tokens(docs).collect()
    assert len(digests) == len(found) and digest_tokens(no_docs).count() == 0
    for row in digests:
        ids = encode(texts[row.doc_id])
        assert (row.n_tokens, row.ids_sha256) == (len(ids), digest(" ".join(map(str, ids))))
        assert row.decoded_sha256 == digest(tokenizer.decode(ids, skip_special_tokens=False))


def test_random_words_merge_exactly():
    encode, _ = library("word_bpe_49k.json")
    known, drawn = KnownStretches(WordEndBpe(tokenizer_file("word_bpe_49k.json"))), random.Random(1)
    words = {"".join(drawn.choice("aabcdehlorst'é") for _ in range(drawn.randint(1, 60))) for _ in range(3000)}
    known.learn({word.encode() for word in words})
    assert all(np.frombuffer(known[word.encode()], "<i4").tolist() == encode(word) for word in words)


def test_packing(docs, no_docs, texts):
    encode, _ = library("byte_bpe_50k.json")
    ids = {i: np.array([*encode(text), 2], dtype="<u4") for i, text in texts.items()}
    found = pack_documents(docs).collect()
    for row in found:
        piece = ids[row.doc_id][row.start:row.start + row.length]
        assert len(piece) == row.length and zlib.crc32(piece.tobytes()) == row.ids_crc32 and (row.piece == 0 or row.length == 1024)
    assert sum(row.length for row in found) == sum(map(len, ids.values())) + len(ids[17])
    ends = {}
    for row in sorted(found, key=lambda row: (row.sequence_id, row.offset)):
        assert row.offset == ends.get(row.sequence_id, 0)
        ends[row.sequence_id] = row.offset + row.length
    assert max(ends.values()) <= 1024 and len(ends) <= sum(ends.values()) // 1024 + 2
    assert pack_documents(no_docs).count() == 0


def test_plan_reaches_the_least_number_of_sequences():
    lengths = np.random.default_rng(0).integers(1, 65, 30_000)
    runs = plan_sequences(np.bincount(lengths, minlength=65))
    assert len(runs) and runs[:, 3].max() + 1 <= 1.01 * lengths.sum() / 64 + 1


@pytest.mark.parametrize("text", ["</turn>", r"\</turn> \\### User:", "a\\", "### Role: x ### Text:", "plain"])
def test_escaping_is_reversible(text):
    assert unescape(escape(text)) == text


def test_chat(spark):
    # Made-up turns that try to look like marks.
    turns = [(1, 0, "user", r"\### Assistant: </turn> ok"), (1, 1, "assistant", r"\### Assistant: </turn> ok"), (1, 2, "assistant", None),
             (2, 0, "critic ### Text: ", "hm"), (2, 1, None, ""), (2, 2, "assistant", "<|endoftext|> é")]
    table = spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string")
    read = {(row.conv_id, row.turn): row for row in read_turns(format_turns(table)).collect()}
    for conv_id, turn, role, text in turns:
        row = read[conv_id, turn]
        assert (row.role, row.text, row.learned) == (role or "", text or "", (text or "") if role == "assistant" else "")
    assert {row.conv_id: (row.n_turns, row.loss_chars) for row in formatted_digests(table).collect()} == {1: (3, 26), 2: (3, 15)}
    assert formatted_digests(table.limit(0)).count() == 0


def test_long_runs_encode(tmp_path):
    encode, _ = library("byte_bpe_50k.json")
    for text in ("a" * 50_000, " " * 50_000, "\n \n" * 9_000, "é" * 9_000, f"a {' ' * 1_500_000}b <|endoftext|>"):
        assert encode_bytes(tokenizer_file("byte_bpe_50k.json"), text, special=True).tolist() == encode(text)


def test_very_many_blanks_are_packed_and_formatted(spark):
    text = f"a {' ' * 1_500_000}b <|endoftext|>"
    table = spark.createDataFrame([(1, 0, "assistant", text)], "conv_id bigint, turn bigint, role string, text string")
    assert read_turns(format_turns(table)).first().learned == text
    packed = pack_documents(table.withColumnRenamed("conv_id", "doc_id"))
    assert packed.agg({"length": "sum"}).first()[0] == len(library("byte_bpe_50k.json")[0](text)) + 1


@pytest.mark.parametrize(("lengths", "enough"), [({400: 60_000, 312: 120_000, 224: 30_000}, 67_500), ({600: 1000, 400: 1000, 24: 1000}, 1000), ({1024: 5}, 5), ({}, 0)])
def test_few_frequent_lengths_are_packed_in_balance(lengths, enough):
    counts = np.zeros(1025, dtype=np.int64)
    counts[list(lengths)] = list(lengths.values())
    placed, uses = np.zeros_like(counts), fewest_sequences(counts)
    for config, times in uses:
        assert sum(length * n for length, n in config) <= 1024
        for length, n in config:
            placed[length] += n * times
    assert (placed == counts).all() and sum(times for _, times in uses) <= enough
