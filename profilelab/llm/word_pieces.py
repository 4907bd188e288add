"""Counting word pieces of whole texts in linear time, without building the pieces.

A word, with the space before it, is cut greedily into the longest pieces that
the vocabulary has.  The automaton is a trie of the vocabulary.  When a word
leaves the trie, the node's failure link says where the rest of what was read
continues, and its count says how many pieces that closes; so no letter is read
twice.
"""

from __future__ import annotations

import functools
import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profilelab.llm.batches import map_batches, text_groups, tokenizer_file
from profilelab.llm.byte_tokens import byte_letters
from profilelab.sources.tables import read_table

#: Longer words are counted each time; counts of others are remembered for this many words at most.
WORD_BYTES, KNOWN_WORDS = 64, 500_000


class PieceCounter:
    """Counts the greedy longest-match pieces of words of bytes.

    Every single byte must be a piece, so that each word can be cut.
    """

    def __init__(self, pieces: set[bytes]):
        if missing := 256 - sum(len(piece) == 1 for piece in pieces):
            raise ValueError(f"{missing} single bytes are no pieces of this vocabulary")
        self.next: list[dict[int, int]] = [{}]
        whole = [False]
        for piece in pieces:
            node = 0
            for byte in piece:
                if byte not in self.next[node]:
                    self.next[node][byte] = len(self.next)
                    self.next.append({})
                    whole.append(False)
                node = self.next[node][byte]
            whole[node] = True
        self.link, self.closed = [0] * len(whole), [0] * len(whole)
        level = [(0, byte, child) for byte, child in self.next[0].items()]
        while level:  # by depth, since a link leads to a node that is less deep
            for parent, byte, node in level:
                if whole[node]:
                    self.closed[node] = 1
                else:
                    start, closed = self._leave(self.link[parent], byte)
                    self.link[node], self.closed[node] = self.next[start][byte], self.closed[parent] + closed
            level = [(node, byte, child) for _, _, node in level for byte, child in self.next[node].items()]

    def _leave(self, node: int, byte: int) -> tuple[int, int]:
        """Follow links until ``byte`` can be read; the node reached and the pieces closed on the way."""
        closed = 0
        while byte not in self.next[node]:
            closed += self.closed[node]
            node = self.link[node]
        return node, closed

    def count(self, word: bytes) -> int:
        node = total = 0
        for byte in word:
            if byte not in self.next[node]:
                node, closed = self._leave(node, byte)
                total += closed
            node = self.next[node][byte]
        while node:
            total += self.closed[node]
            node = self.link[node]
        return total


class KnownWords(dict):
    """Piece counts by word; a new word is counted when it is first looked up."""

    def __init__(self, counter: PieceCounter):
        super().__init__()
        self.counter = counter

    def __missing__(self, word: bytes) -> int:
        count = self.counter.count(b" " + word)
        if len(word) <= WORD_BYTES:
            self[word] = count
        return count


@functools.lru_cache(maxsize=2)
def known_words(tokenizer_json: str) -> KnownWords:
    """One automaton and table per worker process and vocabulary."""
    letters, vocabulary = byte_letters(), json.loads(tokenizer_json)["model"]["vocab"]
    return KnownWords(PieceCounter({bytes(map(letters.__getitem__, piece)) for piece in vocabulary if all(map(letters.__contains__, piece))}))


def count_pieces(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Per document the number of words (between ASCII white space) and of their pieces in a byte-level vocabulary.

    A null or empty text has no words and no pieces.  Repeated rows are counted
    each, a null doc_id stays null, and other columns are ignored.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(tokenizer_file("byte_bpe_50k.json", tokenizer))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = known_words(shipped.value)
        for batch in batches:
            words, pieces = [], []
            for group in text_groups(text.as_py() for text in batch.column(1)):
                for text in group:
                    found = text.encode().split() if text else []
                    words.append(len(found))
                    pieces.append(sum(map(known.__getitem__, found)))
                if len(known) > KNOWN_WORDS:
                    known.clear()
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(words, pa.int64()), pa.array(pieces, pa.int64())],
                                             names=["doc_id", "n_words", "n_pieces"])

    return map_batches(docs.select(F.col("doc_id").cast("bigint"), "text"), count, "doc_id bigint, n_words bigint, n_pieces bigint")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the word pieces of every document."""
    return count_pieces(read_table(spark, data_dir, "documents"))
