"""Byte-level pair encoding with the vocabulary of a ``tokenizers`` model file."""

from __future__ import annotations

import json
import os
import re
from functools import cached_property, lru_cache

import numpy as np

# How these vocabularies split a text before pairs of bytes are merged.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The fast encoder's pattern engine gives up on longer runs of white space.
LONG_BLANKS = re.compile(r"\s{10000}")


def default_vocabulary() -> str:
    """The 50,257-token byte-level model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def read_model(path: str) -> bytes:
    with open(path, "rb") as f:
        return f.read()


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the vocabulary: itself where it is visible, else the next one from 256."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(visible)]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class BytePairs:
    """Encodes texts to the ids that ``tokenizers`` gives, without special tokens, at a fifth of its cost."""

    def __init__(self, model: bytes):
        import tiktoken

        self._model = model
        spec = json.loads(model)
        special = {t["content"] for t in spec["added_tokens"]}
        letters = _byte_letters()
        self.ranks = {bytes(letters[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
        self._fast = tiktoken.Encoding("byte pairs", pat_str=SPLIT, mergeable_ranks=self.ranks, special_tokens={})

    @cached_property
    def _plain(self):
        from tokenizers import Tokenizer

        whole = Tokenizer.from_str(self._model.decode())
        whole.encode_special_tokens = True
        return whole

    @cached_property
    def byte_lengths(self) -> np.ndarray:
        """Bytes of each token, by id."""
        out = np.zeros(max(self.ranks.values()) + 1, np.int64)
        for token, i in self.ranks.items():
            out[i] = len(token)
        return out

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text; strings of special tokens in it are ordinary text."""
        if len(text) >= 10_000 and LONG_BLANKS.search(text):
            return np.array(self._plain.encode(text, add_special_tokens=False).ids, dtype=np.uint32)
        return np.asarray(self._fast.encode_to_numpy(text, disallowed_special=()), dtype=np.uint32)

    def decode(self, ids: np.ndarray) -> bytes:
        return self._fast.decode_bytes(ids.tolist())


@lru_cache(maxsize=2)
def byte_pairs(model: bytes) -> BytePairs:
    """The encoder of a model file's content, built once per Python process."""
    return BytePairs(model)
