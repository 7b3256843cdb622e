"""Token counts that follow edits: a segment tree of pre-token runs for each document."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.tables import workers_ready
from shelfwise.llm.tokens import encoder, tokenizer_file

# Characters of a leaf at least; it ends at the next place where a pre-token surely begins.
LEAF_CHARS = 256
# A space between two other characters always begins a pre-token, whatever stands around them.
_CUT = re.compile(r"(?<=\S) (?=\S)").search

TREE = "struct<chars:array<int>,tokens:array<int>>"
EDITED = "tokens long, encoded_chars long"


def leaves(text: str) -> list[str]:
    """The text in runs of whole pre-tokens, which can be encoded apart from each other."""
    out, at = [], 0
    while cut := _CUT(text, at + LEAF_CHARS):
        out.append(text[at : cut.start()])
        at = cut.start()
    return [*out, text[at:]]


def tree_sums(values: list[int]) -> np.ndarray:
    """A segment tree as one array: node ``i`` is the sum of nodes ``2i`` and ``2i + 1``, leaves fill the second half."""
    size = 1 << max(0, len(values) - 1).bit_length()
    tree = np.zeros(2 * size, dtype=np.int32)
    tree[size : size + len(values)] = values
    for low in (1 << k for k in range(size.bit_length() - 2, -1, -1)):
        tree[low : 2 * low] = tree[2 * low : 4 * low].reshape(-1, 2).sum(axis=1)
    return tree


def _set(tree: np.ndarray, leaf: int, value: int) -> None:
    node = len(tree) // 2 + leaf
    change = value - int(tree[node])
    while node and change:
        tree[node] += change
        node //= 2


def _find(tree: np.ndarray, at: int) -> tuple[int, int]:
    """The leaf that holds character ``at`` and where that leaf begins."""
    node, start, size = 1, 0, len(tree) // 2
    while node < size:
        node *= 2
        if at >= start + tree[node]:
            start += int(tree[node])
            node += 1
    return node - size, start


def apply_edits(text: str, chars: np.ndarray, tokens: np.ndarray, edits: list, encode) -> tuple[str, int]:
    """Apply ``(start, length, replacement)`` edits in turn, updating both trees; returns the text and the characters encoded.

    Only the leaves that an edit touches are encoded again, and the leaf of the
    character before it, whose last pre-token may grow into the edit. Positions
    beyond the end count as the end.
    """
    encoded = 0
    for start, length, new in edits:
        start = min(max(start or 0, 0), len(text))
        end = min(start + max(length or 0, 0), len(text))
        if text:
            first, low = _find(chars, max(start - 1, 0))
            last, high = _find(chars, max(end - 1, start - 1, 0))
            high += int(chars[len(chars) // 2 + last])
        else:
            first = last = low = high = 0
        part = text[low:start] + (new or "") + text[end:high]
        text = text[:low] + part + text[high:]
        encoded += len(part)
        for leaf in range(first, last + 1):
            _set(chars, leaf, len(part) if leaf == first else 0)
            _set(tokens, leaf, len(encode(part)) if leaf == first else 0)
    return text, encoded


def with_token_trees(documents: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``documents`` with ``token_tree``: the sums of characters and of tokens over each whole text.

    Node 1 holds the total. A null text counts as empty, with no tokens. Keep the column with the
    documents and pass both to :func:`count_edited`; an existing column of that name is replaced.
    """
    workers_ready(documents)
    path = tokenizer_file(tokenizer)

    @F.pandas_udf(TREE)
    def build(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encode = encoder(path).encode
        for texts in batches:
            runs = [leaves(t or "") for t in texts]
            yield pd.DataFrame(
                {
                    "chars": [tree_sums([len(x) for x in r]) for r in runs],
                    "tokens": [tree_sums([len(encode(x)) for x in r]) for r in runs],
                }
            )

    return documents.withColumn("token_tree", build("text"))


def count_edited(documents: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``documents`` with ``edited``: the ``tokens`` after their edits and the ``encoded_chars`` it took.

    Needs ``text``, ``token_tree`` and ``edits``, an array of structs ``start``,
    ``length`` and ``replacement`` applied in order, in characters. Null or no
    edits leave the count as it was; a null start is 0, a null length deletes
    nothing, a null replacement inserts nothing.
    """
    workers_ready(documents)
    path = tokenizer_file(tokenizer)

    @F.pandas_udf(EDITED)
    def update(batches: Iterator[tuple[pd.Series, pd.DataFrame, pd.Series]]) -> Iterator[pd.DataFrame]:
        encode = encoder(path).encode
        for texts, trees, edits in batches:
            rows = []
            for text, chars, tokens, changes in zip(texts, trees["chars"], trees["tokens"], edits, strict=True):
                chars, tokens = np.array(chars), np.array(tokens)
                steps = [(e["start"], e["length"], e["replacement"]) for e in (changes if changes is not None else [])]
                _, encoded = apply_edits(text or "", chars, tokens, steps, encode)
                rows.append((int(tokens[1]), encoded))
            yield pd.DataFrame(rows, columns=["tokens", "encoded_chars"])

    return documents.withColumn("edited", update("text", "token_tree", "edits"))
