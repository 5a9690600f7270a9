"""Byte-pair vocabularies read from ``tokenizer.json`` or rank files, and an encoder for texts of any length."""

from __future__ import annotations

import base64
import json
import re

import numpy as np

#: How the byte-pair vocabularies of this kind split text into pieces.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Runs of white space that the split pattern, which looks back through them, can't take whole.
LONG_BLANKS = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")


def load_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary of a rank file: one base64 token and its id per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies: printable Latin-1 for itself, others from U+0100 on."""
    plain = [b for b in range(256) if chr(b).isprintable() and b not in (0x20, 0xA0, 0xAD)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def load_vocabulary(path: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """``(ranks, special tokens)`` of a byte-level ``tokenizer.json``.

    Ids serve as merge priorities, so the file must number its merged tokens in the order of its merges.
    """
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    special = {token["content"]: token["id"] for token in content["added_tokens"] if token["special"]}
    vocabulary = content["model"]["vocab"]
    merged = [vocabulary["".join(m) if isinstance(m, list) else m.replace(" ", "")] for m in content["model"]["merges"]]
    if merged != sorted(merged):
        raise ValueError(f"{path}: merged tokens aren't numbered in the order of their merges")
    letters = _byte_letters()
    return {bytes(map(letters.__getitem__, token)): i for token, i in vocabulary.items() if token not in special}, special


class Encoder:
    """Token ids of whole texts. Special tokens' strings are ordinary text unless ``special`` names them."""

    def __init__(self, ranks: dict[bytes, int], special: dict[str, int] | None = None):
        import tiktoken

        self.special = set(special or ())
        self.pieces = tiktoken.Encoding("pieces", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special or {})
        self.whole = tiktoken.Encoding("whole", pat_str=r"(?s:.+)", mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> np.ndarray:
        """Long runs of white space are encoded on their own. Of a run inside a text, the last character belongs
        to what follows, as the split pattern has it."""
        ids, at = [], 0
        for run in LONG_BLANKS.finditer(text):
            end = run.end() if run.end() == len(text) or self._special_at(text, run.end()) else run.end() - 1
            ids += self._encode(text[at: run.start()]) + self.whole.encode_ordinary(text[run.start(): end])
            at = end
        return np.array(ids + self._encode(text[at:]) if at else self._encode(text), np.uint32)

    def _special_at(self, text: str, at: int) -> bool:
        return any(text.startswith(token, at) for token in self.special)

    def _encode(self, text: str) -> list[int]:
        if self.special:
            return self.pieces.encode(text, allowed_special=self.special, disallowed_special=())
        return self.pieces.encode_ordinary(text)
