"""Fast encoding with the vocabulary of a byte-level BPE ``tokenizer.json``."""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: The split pattern that goes with byte-level BPE vocabularies of this format.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the file: printable bytes stand for
    themselves, the others for the letters from U+0100 on, in order."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


@lru_cache(maxsize=2)
def load_encoding(path: str) -> tiktoken.Encoding:
    """Read ``path`` once per process.

    The ids equal those that the ``tokenizers`` library gives without added
    special tokens, at several times its speed. A vocabulary whose merges are
    not in the order of their ids is refused, because ranks could not express it.
    """
    with open(path, encoding="utf-8") as file:
        data = json.load(file)
    letters = _byte_letters()
    special = {token["content"]: token["id"] for token in data["added_tokens"]}
    vocabulary = data["model"]["vocab"]
    pairs = (merge.split(" ") if isinstance(merge, str) else merge for merge in data["model"]["merges"])
    merged = [vocabulary[left + right] for left, right in pairs]
    if merged != sorted(merged):
        raise ValueError(f"{path}: the ids do not follow the order of the merges")
    ranks = {bytes(letters[c] for c in token): i for token, i in vocabulary.items() if token not in special}
    return tiktoken.Encoding("byte-bpe", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special)


@lru_cache(maxsize=4)
def _slower_encoder(path: str, special: bool) -> Tokenizer:
    encoder = Tokenizer.from_file(path)
    encoder.encode_special_tokens = not special
    return encoder


def encode_text(path: str, text: str, special: bool) -> np.ndarray:
    """The ids (uint32) of a whole text by the vocabulary in ``path``.

    ``special`` says whether the strings of special tokens stand for these tokens; else
    they are text like any other. A very long run of white space is more than the fast
    encoder's patterns can take; the ``tokenizers`` library then encodes the text.
    """
    try:
        return load_encoding(path).encode_to_numpy(
            text, allowed_special="all" if special else set(), disallowed_special=()
        )
    except ValueError:
        return np.array(_slower_encoder(path, special).encode(text, add_special_tokens=False).ids, np.uint32)
