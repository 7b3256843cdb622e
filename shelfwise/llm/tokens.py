"""Exact byte-pair encoding of many texts, in Spark tasks."""

from __future__ import annotations

import json
import os
import re

import tiktoken

# The pre-token pattern of byte-level BPE vocabularies.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

def tokenizer_file(path: str | None = None) -> str:
    """``path``, or the byte-level BPE vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _byte_letters() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary: itself if printable, else one from 256 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


class Encoder:
    """Token ids of whole texts, equal to those of the ``tokenizers`` library.

    Reads a byte-level BPE file of that library whose merges are numbered in
    order of rank, and merges with ``tiktoken``, which is several times faster.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        letters = _byte_letters()
        ranks = {bytes(letters[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
        self._special = special
        self.pieces = {i: token for token, i in ranks.items()}
        self._merge = tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self._split = re.compile("|".join(map(re.escape, sorted(special, key=len, reverse=True))) or "(?!)")

    def encode(self, text: str) -> list[int]:
        """The ids of a text; special tokens written in it count as such, and the text beside them stands alone."""
        ids, at = [], 0
        for m in self._split.finditer(text):
            ids += [*self._merge(text[at : m.start()]), self._special[m.group()]]
            at = m.end()
        return ids + self._merge(text[at:]) if at else self._merge(text)

    def encode_plain(self, text: str) -> list[int]:
        """The ids of a text in which special tokens are ordinary text."""
        return self._merge(text)


_ENCODERS: dict[str, Encoder] = {}


def encoder(path: str) -> Encoder:
    """The worker's encoder for a vocabulary file, loaded once."""
    if path not in _ENCODERS:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        _ENCODERS[path] = Encoder(path)
    return _ENCODERS[path]
