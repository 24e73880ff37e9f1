"""Token ids of whole texts under a byte-level BPE vocabulary."""

from __future__ import annotations

import json

import numpy as np

#: How a byte-level vocabulary splits text before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_vocabulary(path: str) -> dict[bytes, int]:
    """Token bytes -> id of a byte-level BPE file whose ids follow the order of its merges.

    The file writes each byte as one printable character: printable Latin-1 characters stand for
    themselves, the other bytes for the characters from code point 256 on. Special tokens are left out.
    """
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    special = {t["content"] for t in content["added_tokens"]}
    return {bytes(byte_of[c] for c in t): i for t, i in content["model"]["vocab"].items() if t not in special}


class Encoder:
    """Ids of whole texts; strings of special tokens count as ordinary text."""

    def __init__(self, ranks: dict[bytes, int]):
        import tiktoken

        bpe = tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._encode = bpe.encode_to_numpy

    def encode(self, texts: list[str], end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after another, each followed by ``end_id``, and the texts' offsets."""
        end = np.array([end_id], np.uint32)
        parts = [p for text in texts for p in (self._encode(text), end)]
        sizes = np.fromiter(map(len, parts[::2]), np.int64, len(texts)) + 1
        return np.concatenate(parts).astype(np.uint32, copy=False), np.concatenate(([0], np.cumsum(sizes)))
