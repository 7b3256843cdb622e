"""Aligning the tokens of two tokenizers by the places where both end a token, and scoring the links this makes."""

from __future__ import annotations

import hashlib
import os
import re
import uuid
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.tables import corpus_table, cut, workers_ready
from shelfwise.llm.tokens import encoder, tokenizer_file
from shelfwise.sources.versioned import shared_dir

# Text aligned at once: bounds the temporary arrays, not the texts. A longer text forms a slice of its own.
SLICE_CHARS = 1 << 18
# Links of a group up to which each is written down; beyond, equal ones are counted first.
PLAIN_LINKS = 1 << 12
# Words whose tokens a worker remembers; beyond, it starts anew.
KNOWN_WORDS = 1 << 18
# The most frequent id pairs, whose counts are broadcast (16 bytes each). All others are in few documents and are joined.
BROADCAST_PAIRS = 1_000_000

ALIGNED = """row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, `groups` string,
    pairs array<long>, times array<long>"""


class Aligner:
    """Encodes texts with a byte-level vocabulary and a piece model, and groups the tokens of both.

    A space after another character always begins a new token for both, so texts
    are encoded word by word, and a word that comes up again isn't encoded anew.
    """

    def __init__(self, byte_file: str, piece_file: str):
        self._first = encoder(byte_file)
        self._second = sentencepiece.SentencePieceProcessor(model_file=piece_file)
        pieces = {}
        for i in range(self._second.get_piece_size()):
            piece = self._second.id_to_piece(i)
            pieces[i] = bytes([int(piece[3:5], 16)]) if self._second.is_byte(i) else piece.replace("▁", " ").encode()
        # A model with pieces that go on after a space needs whole texts.
        self._by_word = not any(b" " in p.lstrip(b" ") for p in pieces.values())
        self._pieces = _Pieces(self._first.pieces), _Pieces(pieces)
        self._forget()

    def _forget(self) -> None:
        self._words = _Words()
        self._ids = _Lists(), _Lists()
        self._fine = np.zeros(0, dtype=bool)

    def align(self, texts: list[str | None]) -> Aligned:
        """The tokens of each text in both vocabularies; none where either does not spell out a space and the text."""
        if len(self._words) > KNOWN_WORDS:
            self._forget()
        words = [_split(t) if t and self._by_word else [t] if t else [] for t in texts]
        sizes = np.array([len(w) for w in words], dtype=np.int64)
        at = np.fromiter(map(self._words.__getitem__, chain.from_iterable(words)), dtype=np.int64, count=sizes.sum())
        if self._words.new:
            self._learn(self._words.new)
            self._words.new = []
        text = np.repeat(np.arange(len(texts)), sizes)
        fine = np.ones(len(texts), dtype=bool)
        fine[text[~self._fine[at]]] = False
        at, stops = at[fine[text]], np.cumsum(np.where(fine, sizes, 0))
        return Aligned(*(ids.take(at, stops) for ids in self._ids), *(p.lengths for p in self._pieces))

    def _learn(self, words: list[str]) -> None:
        first = _flat([self._first.encode_plain(" " + w) for w in words])
        second = _flat(self._second.encode(words, num_threads=1))
        whole = [(" " + w).encode() for w in words]
        fine = self._pieces[0].spell(*first, whole) & self._pieces[1].spell(*second, whole)
        self._fine = np.concatenate([self._fine, fine])
        self._ids[0].add(*first)
        self._ids[1].add(*second)


# A space after white space may belong to a token that began before it, and a last space has no word to go with.
_WIDE = re.compile(r"\s |^ | $").search
_WORD = re.compile(r"(?<=\S) (?!\Z)")


def _split(text: str) -> list[str]:
    """The words of a text, each of which follows a space that begins a token; the first follows the space put before the text."""
    return _WORD.split(text) if _WIDE(text) else text.split(" ")


class _Words(dict):
    """Numbers words as they first come up."""

    def __init__(self):
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        self.new.append(word)
        return number


class _Lists:
    """Lists of ids in one growing array."""

    def __init__(self):
        self._ids, self._stops = np.zeros(1 << 16, dtype=np.int64), np.zeros(1, dtype=np.int64)

    def add(self, ids: np.ndarray, sizes: np.ndarray) -> None:
        end = self._stops[-1]
        if end + len(ids) > len(self._ids):
            self._ids = np.concatenate([self._ids[:end], np.zeros(end + 2 * len(ids), dtype=np.int64)])
        self._ids[end : end + len(ids)] = ids
        self._stops = np.concatenate([self._stops, end + np.cumsum(sizes)])

    def take(self, at: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The lists of numbers ``at`` one after the other, and how many ids there are up to each of ``stops``, less those before."""
        sizes = self._stops[at + 1] - self._stops[at]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        places = np.repeat(self._stops[at] - ends[:-1], sizes) + np.arange(ends[-1])
        return self._ids[places], np.diff(ends[stops], prepend=0)


def _flat(lists: list) -> tuple[np.ndarray, np.ndarray]:
    """All ids in one array, and how many each list has."""
    sizes = np.array([len(x) for x in lists], dtype=np.int64)
    return np.fromiter(chain.from_iterable(lists), dtype=np.int64, count=sizes.sum()), sizes


class Aligned:
    """The tokens of several texts, cut into groups wherever both tokenizers end a token.

    ``first`` and ``second`` hold the ids of all texts, ``n_first`` and ``n_second`` how many each text has.
    """

    def __init__(
        self, first: tuple[np.ndarray, np.ndarray], second: tuple[np.ndarray, np.ndarray], first_lengths: np.ndarray, second_lengths: np.ndarray
    ):
        (self.first, self.n_first), (self.second, self.n_second) = first, second
        # All texts lie on one line of bytes, where each text ends for both.
        own, other = np.cumsum(first_lengths[self.first]), np.cumsum(second_lengths[self.second])
        ends = np.cumsum(self.n_first)[self.n_first > 0] - 1
        inner = shared_ends(own, other, (np.concatenate([[-1], ends[:-1]])[: len(ends)], ends))
        # Where each group ends in either list of tokens.
        self.first_ends = np.sort(np.concatenate([inner[0], ends])) + 1
        self.second_ends = np.sort(np.concatenate([inner[1], np.cumsum(self.n_second)[self.n_second > 0] - 1])) + 1
        self.in_first, self.in_second = (np.diff(e, prepend=0) for e in (self.first_ends, self.second_ends))
        bounds = np.searchsorted(self.first_ends, np.cumsum(self.n_first), side="right")
        self.n_groups = np.diff(bounds, prepend=0)
        self.n_links = np.diff(np.concatenate([[0], np.cumsum(self.in_first * self.in_second)])[bounds], prepend=0)

    def groups(self) -> list[bytes]:
        """Each text's groups written as ``1,2|3;4|5,6``: ids of the first vocabulary, then of the second."""
        width = len(str(max(self.first.max(initial=0), self.second.max(initial=0)))) + 1
        table, digits = _decimals(width)
        letters = np.empty((len(self.first) + len(self.second), width), dtype=np.uint8)
        sizes = np.empty(len(letters), dtype=np.int64)
        for ids, ends, within, before, last in (
            (self.first, self.first_ends, self.in_first, self.second_ends - self.in_second, "|"),
            (self.second, self.second_ends, self.in_second, self.first_ends, ";"),
        ):
            places = np.arange(len(ids)) + np.repeat(before, within)
            letters[places], sizes[places] = table[ids], digits[ids] + 1
            letters[places[ends - 1], digits[ids[ends - 1]]] = ord(last)
        shown = letters[letters > 0].tobytes()
        stops = np.concatenate([[0], np.cumsum(sizes)])[np.cumsum(self.n_first + self.n_second)].tolist()
        return [shown[a : max(a, b - 1)] for a, b in zip([0, *stops], stops)]

    def links(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The distinct linked id pairs of each text: pairs (the first id in the upper half), how often each, and the texts' bounds."""
        every = self.in_first * self.in_second
        sizes = np.where(every > PLAIN_LINKS, 0, every)
        group = np.repeat(np.arange(len(sizes)), sizes)
        k = np.arange(len(group)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        across = self.in_second[group]
        own = self.first[(self.first_ends - self.in_first)[group] + k // across]
        other = self.second[(self.second_ends - self.in_second)[group] + k % across]
        codes, counts = own << 32 | other, np.ones(len(group), dtype=np.int64)
        text = np.repeat(np.arange(len(self.n_groups)), self.n_groups)
        texts = text[group]
        for g in np.flatnonzero(every > PLAIN_LINKS):
            a, n = np.unique(self.first[self.first_ends[g] - self.in_first[g] : self.first_ends[g]], return_counts=True)
            b, m = np.unique(self.second[self.second_ends[g] - self.in_second[g] : self.second_ends[g]], return_counts=True)
            codes = np.concatenate([codes, (a[:, None] << 32 | b[None, :]).ravel()])
            counts = np.concatenate([counts, (n[:, None] * m[None, :]).ravel()])
            texts = np.concatenate([texts, np.full(len(a) * len(b), text[g])])
        order = np.lexsort((codes, texts))
        codes, counts, texts = codes[order], counts[order], texts[order]
        starts = np.flatnonzero(np.concatenate([[True], (codes[1:] != codes[:-1]) | (texts[1:] != texts[:-1])])[: len(codes)])
        counts = np.add.reduceat(counts, starts) if len(starts) else counts
        return codes[starts], counts, np.searchsorted(texts[starts], np.arange(len(self.n_groups) + 1))


@lru_cache(maxsize=4)
def _decimals(width: int) -> tuple[np.ndarray, np.ndarray]:
    """Every number of fewer than ``width`` digits as ASCII digits, a comma and zero bytes, and its number of digits."""
    numbers = [b"%d" % n for n in range(10 ** (width - 1))]
    texts = np.array([n + b"," for n in numbers], dtype=f"S{width}")
    return texts.view(np.uint8).reshape(-1, width), np.array([len(n) for n in numbers])


class _Pieces:
    """The bytes of every token of a vocabulary."""

    def __init__(self, pieces: dict[int, bytes]):
        listed = [pieces.get(i, b"") for i in range(max(pieces) + 1)]
        self.lengths = np.array([len(p) for p in listed], dtype=np.int64)
        self._starts = np.cumsum(self.lengths) - self.lengths
        self._bytes = np.frombuffer(b"".join(listed), dtype=np.uint8)

    def spell(self, ids: np.ndarray, sizes: np.ndarray, texts: list[bytes]) -> np.ndarray:
        """Whether the tokens of each list together have exactly the bytes of its text."""
        lengths = self.lengths[ids]
        wanted = np.array([len(t) for t in texts], dtype=np.int64)
        fine = np.diff(np.concatenate([[0], np.cumsum(lengths)])[np.cumsum(sizes)], prepend=0) == wanted
        if not fine.all():  # only texts of the right length can be laid side by side
            ids, texts = ids[np.repeat(fine, sizes)], [t for t, f in zip(texts, fine, strict=True) if f]
            lengths = self.lengths[ids]
        places = np.repeat(self._starts[ids] - (np.cumsum(lengths) - lengths), lengths) + np.arange(lengths.sum())
        wrong = np.flatnonzero(self._bytes[places] != np.frombuffer(b"".join(texts), dtype=np.uint8))
        fine[np.flatnonzero(fine)[np.searchsorted(np.cumsum(wanted[fine]), wrong, side="right")]] = False
        return fine


def shared_ends(first: np.ndarray, second: np.ndarray, spans: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indexes of the equal numbers of two ascending arrays, by divide and conquer.

    ``spans`` holds pairs of indexes of ``first`` between which to look. Each
    step takes the middle of every open span and finds it in ``second`` by
    bisection; where it isn't there, the next nearest one is tried. A shared
    end splits its span into two halves to go on with, and a span without any
    is done. All open spans of a step are handled together.
    """
    low, high = spans
    tried = np.zeros(len(low), dtype=np.int64)
    left, right = [], []
    while len(low):
        open_ = tried < high - low - 1
        low, high, tried = low[open_], high[open_], tried[open_]
        # The middle, then one to its right, one to its left, two to its right and so on.
        away = (tried + 1) >> 1
        at = ((low + high) >> 1) + np.where(tried & 1, away, -away)
        found = np.searchsorted(second, first[at])
        equal = second[np.minimum(found, len(second) - 1)] == first[at]
        left.append(at[equal])
        right.append(found[equal])
        halves = np.stack([low[equal], at[equal]], axis=1).ravel(), np.stack([at[equal], high[equal]], axis=1).ravel()
        low, high = np.concatenate([low[~equal], halves[0]]), np.concatenate([high[~equal], halves[1]])
        tried = np.concatenate([tried[~equal] + 1, np.zeros(len(halves[0]), dtype=np.int64)])
    none = np.zeros(0, dtype=np.int64)
    return np.sort(np.concatenate([*left, none])), np.sort(np.concatenate([*right, none]))


def piece_file(path: str | None = None) -> str:
    """``path``, or the piece model in the folder that ``TOKENIZER_DIR`` names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _slices(texts: list[str | None]) -> Iterator[tuple[int, int]]:
    first = size = 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size >= SLICE_CHARS:
            yield first, i + 1
            first, size = i + 1, 0
    if first < len(texts):
        yield first, len(texts)


def _align(byte_file: str, model_file: str, with_groups: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(byte_file, model_file)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for a, b in _slices(texts):
                found = aligner.align(texts[a:b])
                groups = found.groups()
                pairs, times, bounds = found.links()
                numbers = (found.n_first, found.n_second, found.n_groups, found.n_links)
                yield pa.record_batch(
                    [
                        batch.column("row")[a:b],
                        batch.column("doc_id")[a:b],
                        *map(pa.array, numbers),
                        pa.array([hashlib.sha256(g).hexdigest() if g else "" for g in groups]),
                        pa.array([g.decode() if with_groups else None for g in groups], pa.string()),
                        pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(pairs)),
                        pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(times)),
                    ],
                    names=["row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "groups", "pairs", "times"],
                )

    return run


def align_tokens(documents: DataFrame, byte_file: str | None = None, model_file: str | None = None, with_groups: bool = True) -> DataFrame:
    """Align each text's tokens in a byte-level vocabulary (A) and a piece model (B), and score their links.

    Both encode a space and the text; special tokens written in it are ordinary
    text. Wherever both end a token, a group ends, and all A and B tokens of a
    group are linked. Returns ``doc_id, n_a, n_b, n_groups, n_links, n_best,
    count_sum, groups_sha256`` and, with ``with_groups``, the groups as text
    (``1,2|3;4|5,6``). An id pair's count is the number of documents that link
    it; ``count_sum`` adds it up over a document's links, and ``n_best`` counts
    the links whose pair no other pair of the same A id exceeds.

    A null or empty text, or one that either vocabulary does not spell out, has
    no tokens: all numbers are 0 and both group columns empty. Repeated rows and
    rows without ``doc_id`` are documents of their own. Other columns are
    ignored, and no rows give no rows.

    Texts are encoded once; the links of each document are stored in the shared
    folder and read again when the counts are known.
    """
    workers_ready(documents)
    spark = documents.sparkSession
    texts = documents.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text")
    run = _align(tokenizer_file(byte_file), piece_file(model_file), with_groups)
    folder = f"{shared_dir(spark)}/alignments/{uuid.uuid4().hex}"
    texts.mapInArrow(run, ALIGNED).write.option("compression", "zstd").parquet(folder)
    stored = spark.read.schema(ALIGNED).parquet(folder)
    sums = _scores(stored)
    shown = ["groups"] if with_groups else []
    return stored.join(sums, "row", "left").select(
        "doc_id",
        *("n_a", "n_b", "n_groups", "n_links"),
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_best", "count_sum")],
        "groups_sha256",
        *shown,
    )


def _scores(stored: DataFrame) -> DataFrame:
    """``row, n_best, count_sum`` of every document with links."""
    counts = cut(stored.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("documents")))
    own = F.shiftright("pair", 32)
    most = counts.groupBy(own.alias("a")).agg(F.max("documents").alias("most"))
    known = counts.withColumn("a", own).join(most, "a").select("pair", "documents", (F.col("documents") == F.col("most")).alias("best"))
    links = stored.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("row", "link.pairs", "link.times")

    def summed(scored: DataFrame) -> DataFrame:
        return scored.groupBy("row").agg(
            F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("documents") * F.col("times")).alias("count_sum")
        )

    least = _least_broadcast(counts)
    frequent = F.broadcast(known.where(F.col("documents") >= least))
    sums = summed(links.join(frequent, F.col("pairs") == F.col("pair")))
    rare = known.where(F.col("documents") < least)
    if rare.isEmpty():
        return sums
    others = links.join(F.broadcast(frequent.select("pair")), F.col("pairs") == F.col("pair"), "left_anti")
    both = sums.unionByName(summed(others.join(rare, F.col("pairs") == F.col("pair"))))
    return both.groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))


def _least_broadcast(counts: DataFrame) -> int:
    """The smallest count that no more than ``BROADCAST_PAIRS`` pairs reach."""
    size = counts.count()
    if size <= BROADCAST_PAIRS:
        return 0
    # Powers of two are few; whole classes stay together.
    classes = counts.groupBy(F.floor(F.log2("documents")).cast("int").alias("power")).count().orderBy(F.desc("power")).collect()
    reached, least = 0, 1 << 62
    for power, n in classes:
        reached += n
        if reached > BROADCAST_PAIRS:
            break
        least = 1 << power
    return least


def token_alignment(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of both vocabularies line up in every document, with a digest of the groups."""
    return align_tokens(corpus_table(spark, root, "documents"), with_groups=False)
