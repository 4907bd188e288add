"""BPE encoding and decoding of whole texts with a lower-casing, word-end tokenizer.

Tokens are first proposed by greedy longest match.  A row of tokens is what
merging by rank would give exactly when each two neighbours are compatible:
replaying the merges that built both, no merge across their border would have
come earlier.  All neighbours of a batch are tested at once; only the words that
fail are merged step by step.
"""

from __future__ import annotations

import functools
import hashlib
import heapq
import json
import unicodedata
from array import array
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profilelab.llm.batches import in_parts, map_batches, text_groups, tokenizer_file
from profilelab.llm.byte_tokens import byte_letters
from profilelab.sources.tables import read_table

NEVER = np.iinfo(np.int64).max
NO_MERGE, SHORT_WORD = (NEVER, -1), 40
#: Longer stretches are encoded each time; the ids of others are remembered for this many stretches at most.
STRETCH_BYTES, KNOWN_STRETCHES = 64, 1_000_000


class WordEndBpe:
    """A tokenizer file of the kind "BPE with word ends", read from its text."""

    def __init__(self, tokenizer_json: str):
        described = json.loads(tokenizer_json)
        model, self.special = described["model"], {t["content"]: t["id"] for t in described["added_tokens"]}
        self.end, vocab = model["end_of_word_suffix"], model["vocab"]
        self.ids = vocab
        self.letters = {byte: letter for letter, byte in byte_letters().items()}
        self.words = regex.compile(described["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"].replace(r"\s", r"\p{White_Space}"))
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None

        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        size = max([*vocab.values(), *self.special.values()]) + 1
        #: The merge that makes each token (-1: none), and its two parts.
        self.made, self.parts = np.full(size, -1), np.zeros((2, size), dtype=np.int64)
        self.merge_of: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, (a, b) in enumerate(merges):
            token = vocab[a + b]
            self.merge_of[vocab[a], vocab[b]] = rank, token
            if self.made[token] < 0:
                self.made[token], self.parts[:, token] = rank, (vocab[a], vocab[b])
        keys = np.array([a * size + b for a, b in self.merge_of], dtype=np.int64)
        ranks = np.array([rank for rank, _ in self.merge_of.values()], dtype=np.int64)
        order = keys.argsort()
        self.size, self.keys, self.ranks = size, np.append(keys[order], NEVER), np.append(ranks[order], NEVER)
        #: Tokens for greedy matching: inside a word, and at its end.  One that merging would never give is left out.
        whole = {text: i for text, i in vocab.items() if self.made[i] < 0 or self._sound(i)}
        self.inner = {text: i for text, i in whole.items() if not text.endswith(self.end)}
        self.final = {text[:-len(self.end)]: i for text, i in whole.items() if text.endswith(self.end)}
        self.longest = max(map(len, [*self.inner, *self.final]))

    def _sound(self, token: int) -> bool:
        """Whether merging the letters of a token gives this token again."""
        letters, todo = [], [token]
        while todo:
            t = todo.pop()
            if self.made[t] < 0:
                letters.append(t)
            else:
                todo += [int(self.parts[1, t]), int(self.parts[0, t])]
        return self.merged(letters) == [token]

    def merged(self, tokens: list[int]) -> list[int]:
        """Exact merging: again and again the pair of lowest rank, the leftmost of equals.

        Looking at all pairs each time is fastest for usual words; a heap keeps very long ones from taking quadratic time.
        """
        if len(tokens) <= SHORT_WORD:
            while len(tokens) > 1:
                found = [self.merge_of.get(pair, NO_MERGE) for pair in pairwise(tokens)]
                if (least := min(found)) is NO_MERGE:
                    break
                i = found.index(least)
                tokens = [*tokens[:i], least[1], *tokens[i + 2:]]
            return tokens
        tokens, after, before = list(tokens), [*range(1, len(tokens)), -1], list(range(-1, len(tokens) - 1))
        waiting = [(*self.merge_of[pair], i) for i, pair in enumerate(zip(tokens, tokens[1:])) if pair in self.merge_of]
        waiting = [(rank, i, token, tokens[i], tokens[i + 1]) for rank, token, i in waiting]
        heapq.heapify(waiting)
        while waiting:
            _, i, token, left, right = heapq.heappop(waiting)
            j = after[i]
            if tokens[i] != left or j < 0 or tokens[j] != right:
                continue  # one of the two has merged with another meanwhile
            tokens[i], tokens[j], after[i] = token, -1, after[j]
            if after[j] >= 0:
                before[after[j]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b >= 0 and (found := self.merge_of.get((tokens[a], tokens[b]))):
                    heapq.heappush(waiting, (found[0], a, found[1], tokens[a], tokens[b]))
        return [token for token in tokens if token >= 0]

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """For each pair of tokens, whether merging would keep them apart.

        Goes back in time from the finished tokens.  At each step ``x`` and
        ``y`` touch at the border until the merge ``until``, when the younger of
        the two was made into what was looked at before.
        """
        good, todo = np.ones(len(left), dtype=bool), np.arange(len(left))
        x, y, until = left.copy(), right.copy(), np.full(len(left), NEVER)
        while len(todo):
            keys = x * self.size + y
            at = np.searchsorted(self.keys, keys)
            crossing = np.where(self.keys[at] == keys, self.ranks[at], NEVER)
            good[todo[crossing < until]] = False
            made_x, made_y = self.made[x], self.made[y]
            on = (crossing >= until) & ((made_x >= 0) | (made_y >= 0))
            back_x = made_x > made_y
            # A merge further left goes first among equals: within x before the border, the border before within y.
            until = np.where(back_x, made_x, made_y + 1)[on]
            x, y = np.where(back_x, self.parts[1, x], x)[on], np.where(back_x, y, self.parts[0, y])[on]
            todo = todo[on]
        return good

    def proposed(self, word: str) -> list[int]:
        """Greedy longest match over the letters of a word."""
        tokens, start, end = [], 0, len(word)
        while start < end:
            stop = min(end, start + self.longest)
            if stop == end and (token := self.final.get(word[start:])) is not None:
                tokens.append(token)
                break
            stop -= stop == end
            while (token := self.inner.get(word[start:stop])) is None:
                stop -= 1
            tokens.append(token)
            start = stop
        return tokens

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """Ids of words written in byte letters."""
        found = [self.proposed(word) for word in words]
        flat = np.fromiter((token for tokens in found for token in tokens), dtype=np.int64)
        owner = np.repeat(np.arange(len(found)), [len(tokens) for tokens in found])
        inside = np.flatnonzero(owner[1:] == owner[:-1])
        pairs, where = np.unique(flat[inside] * self.size + flat[inside + 1], return_inverse=True)
        for i in set(owner[inside[~self.compatible(pairs // self.size, pairs % self.size)[where]]].tolist()):
            letters = list(words[i])
            letters[-1] += self.end
            found[i] = self.merged([self.ids[letter] for letter in letters])
        return found

    def split(self, stretch: str) -> list[str | int]:
        """The words of a stretch of text in byte letters, and special tokens as their ids."""
        out: list[str | int] = []
        for part in self.specials.split(stretch) if self.specials else [stretch]:
            if part in self.special:
                out.append(self.special[part])
            elif part:
                part = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                out += ["".join(map(self.letters.__getitem__, word.encode())) for word in self.words.findall(part)]
        return out


class KnownStretches(dict):
    """Ids, as 32-bit numbers, of the stretches between ASCII white space."""

    def __init__(self, bpe: WordEndBpe):
        super().__init__()
        self.bpe = bpe

    def learn(self, stretches: set[bytes]) -> list[bytes]:
        """Encode new stretches together; returns those that are too long to be kept."""
        new = [stretch for stretch in stretches if stretch not in self]
        split = [self.bpe.split(stretch.decode()) for stretch in new]
        words = list({word for parts in split for word in parts if isinstance(word, str)})
        ids = dict(zip(words, self.bpe.encode_words(words), strict=True))
        for stretch, parts in zip(new, split, strict=True):
            tokens = [token for part in parts for token in (ids[part] if isinstance(part, str) else [part])]
            self[stretch] = array("i", tokens).tobytes()
        return [stretch for stretch in new if len(stretch) > STRETCH_BYTES]


@functools.lru_cache(maxsize=2)
def known_stretches(tokenizer_json: str) -> KnownStretches:
    """One tokenizer and table per worker process."""
    return KnownStretches(WordEndBpe(tokenizer_json))


@functools.lru_cache(maxsize=2)
def token_texts(tokenizer_json: str) -> np.ndarray:
    """The text of every token, by id."""
    described = json.loads(tokenizer_json)
    tokens = {i: text for text, i in described["model"]["vocab"].items()} | {t["id"]: t["content"] for t in described["added_tokens"]}
    texts = np.empty(max(tokens) + 1, dtype=object)
    texts[list(tokens)] = list(tokens.values())
    return texts


def encode_texts(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``doc_id`` and ``ids``: the tokens of every whole text, as the tokenizers library gives them.

    A null or empty text gives an empty array.  Repeated rows are encoded each,
    a null doc_id stays null, and other columns are ignored.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(tokenizer_file("word_bpe_49k.json", tokenizer))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = known_stretches(shipped.value)
        for batch in in_parts(batches):
            encoded = []
            for group in text_groups(text.as_py() for text in batch.column(1)):
                stretches = [text.encode().split() if text else [] for text in group]
                long = known.learn(set().union(*stretches))
                encoded += [b"".join(map(known.__getitem__, found)) for found in stretches]
                for stretch in long:
                    del known[stretch]
                if len(known) > KNOWN_STRETCHES:
                    known.clear()
            ends = np.cumsum([0, *(len(ids) // 4 for ids in encoded)], dtype=np.int32)
            ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(encoded), dtype="<i4")))
            yield pa.RecordBatch.from_arrays([batch.column(0), ids], names=["doc_id", "ids"])

    return map_batches(docs.select(F.col("doc_id").cast("bigint"), "text"), encode, "doc_id bigint, ids array<int>")


def decode_ids(encoded: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Add ``text`` to rows of ``doc_id`` and ``ids``: the tokens' texts with a space between, special ones included.

    Tokenizer files of this kind name no decoder, so that word ends stay
    visible.  Null ids give an empty text.
    """
    shipped = encoded.sparkSession.sparkContext.broadcast(tokenizer_file("word_bpe_49k.json", tokenizer))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = token_texts(shipped.value)
        for batch in in_parts(batches):
            decoded = [" ".join(texts[ids.values.to_numpy()]) if ids.is_valid else "" for ids in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(decoded, pa.string())], names=[*batch.schema.names, "text"])

    return map_batches(encoded.select("doc_id", "ids"), decode, "doc_id bigint, ids array<int>, text string")


class WrittenStretches(dict):
    """What the digests are made of: a stretch's ids in decimal, or its decoded text."""

    def __init__(self, known: KnownStretches, write: Callable[[np.ndarray], str]):
        super().__init__()
        self.known, self.write = known, write

    def __missing__(self, stretch: bytes) -> bytes:
        written = self.write(np.frombuffer(self.known[stretch], dtype="<i4")).encode()
        if len(stretch) <= STRETCH_BYTES:
            self[stretch] = written
        return written


def digest_tokens(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Per document its number of tokens, and SHA-256 digests of its ids in decimal and of the text decoded from them.

    Gives what hashing the columns of ``encode_texts`` and ``decode_ids`` would,
    but the tokens never leave the task that makes them.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(tokenizer_file("word_bpe_49k.json", tokenizer))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, texts = known_stretches(shipped.value), token_texts(shipped.value)
        decimal = WrittenStretches(known, lambda ids: " ".join(map(str, ids.tolist())))
        decoded = WrittenStretches(known, lambda ids: " ".join(texts[ids]))
        for batch in in_parts(batches):
            counts, digests = [], ([], [])
            for group in text_groups(text.as_py() for text in batch.column(1)):
                stretches = [text.encode().split() if text else [] for text in group]
                long = known.learn(set().union(*stretches))
                for found in stretches:
                    # A stretch may have no tokens; then it adds no space either.
                    ids = b" ".join(filter(None, map(decimal.__getitem__, found)))
                    counts.append(ids.count(b" ") + 1 if ids else 0)
                    digests[0].append(hashlib.sha256(ids).hexdigest())
                    digests[1].append(hashlib.sha256(b" ".join(filter(None, map(decoded.__getitem__, found)))).hexdigest())
                for stretch in long:
                    del known[stretch]
                if len(known) > KNOWN_STRETCHES:
                    for table in (known, decimal, decoded):
                        table.clear()
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), *(pa.array(column, pa.string()) for column in digests)],
                                             names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return map_batches(docs.select(F.col("doc_id").cast("bigint"), "text"), digest, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document; digests show whether two runs agree without keeping their tokens."""
    return digest_tokens(read_table(spark, data_dir, "documents"))
