"""Token ids of whole texts under a byte-level BPE tokenizer file."""

from __future__ import annotations

import functools
import json

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: How this family of tokenizers cuts a text into words.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_letters() -> dict[str, int]:
    """The letter that tokenizer files write for each byte: printable ones stand for themselves, the rest follow from 256 on."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


@functools.lru_cache(maxsize=2)
def byte_tokenizer(tokenizer_json: str) -> tiktoken.Encoding:
    """The tokenizer of a tokenizer file's text, one per worker process; ids follow the order of its merges."""
    described, letters = json.loads(tokenizer_json), byte_letters()
    special = {token["content"]: token["id"] for token in described["added_tokens"]}
    ranks = {bytes(letters[c] for c in token): rank
             for token, rank in described["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("bytes", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special)


@functools.lru_cache(maxsize=2)
def patient_tokenizer(tokenizer_json: str) -> Tokenizer:
    """The same tokenizer in the tokenizers library, which is slower but takes any text."""
    return Tokenizer.from_str(tokenizer_json)


def encode_bytes(tokenizer_json: str, text: str, special: bool) -> np.ndarray:
    """The ids that the tokenizers library gives for a text, in about a quarter of its time.

    With ``special``, the strings of special tokens become these tokens.  A
    run of very many blanks is more than the faster library can look through;
    such a text is left to the other one.
    """
    try:
        return byte_tokenizer(tokenizer_json).encode_to_numpy(text, **{"allowed_special": "all"} if special else {"disallowed_special": ()})
    except ValueError:
        tokenizer = patient_tokenizer(tokenizer_json)
        tokenizer.encode_special_tokens = not special
        return np.array(tokenizer.encode(text, add_special_tokens=False).ids, dtype=np.uint32)
