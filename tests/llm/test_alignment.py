"""Token alignment against brute force over small made-up texts."""

import hashlib
import random
from collections import Counter
from functools import lru_cache

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from shelfwise.llm import alignment, tokens


def _texts():
    rng = random.Random(2)
    pool = ["the", " cat", "  ", "\n", "\t", "naïve", "漢字", "😀", "<|endoftext|>", "</s>", "x9#", "aaaaaaaaaaaaaaaa", "don't", ".", "　", "\x85", "ab\n c"]
    odd = [None, "", " ", "  ", "▁", "a▁b", "\x00", "-" * 3000, "QxZ7" * 900, " lead", "trail ", "a \n b"]
    return odd + ["".join(rng.choices(pool, k=rng.randrange(1, 14))) for _ in range(120)] + ["the cat"] * 3


@lru_cache
def _libraries():
    first = Tokenizer.from_file(tokens.tokenizer_file())
    first.encode_special_tokens = True
    return first, sentencepiece.SentencePieceProcessor(model_file=alignment.piece_file())


def _tokens(text):
    """Ids and byte lengths from the two libraries themselves."""
    if not text:
        return None
    first, second = _libraries()
    whole, letters = " " + text, tokens._byte_letters()
    a = first.encode(whole, add_special_tokens=False).ids
    b = second.encode(text)
    spelled = [bytes(letters[c] for c in first.id_to_token(i)) for i in a]
    pieces = [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
    if b"".join(spelled) != whole.encode() or b"".join(pieces) != whole.encode():
        return None
    return a, np.cumsum([len(x) for x in spelled]).tolist(), b, np.cumsum([len(x) for x in pieces]).tolist()


def _expected(texts):
    out, documents = [], Counter()
    for text in texts:
        links, groups = Counter(), []
        found = _tokens(text)
        if found:
            a, a_ends, b, b_ends = found
            i = j = 0
            for end in sorted(set(a_ends) & set(b_ends)):
                k, m = a_ends.index(end) + 1, b_ends.index(end) + 1
                groups.append((a[i:k], b[j:m]))
                links.update((x, y) for x in a[i:k] for y in b[j:m])
                i, j = k, m
        documents.update(links.keys())
        out.append((len(found[0]) if found else 0, len(found[2]) if found else 0, groups, links))
    best = {}
    for (x, _), n in documents.items():
        best[x] = max(n, best.get(x, 0))
    rows = []
    for n_a, n_b, groups, links in out:
        shown = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        scores = [(n if documents[p] == best[p[0]] else 0, n * documents[p]) for p, n in links.items()]
        digest = hashlib.sha256(shown.encode()).hexdigest() if shown else ""
        rows.append((n_a, n_b, len(groups), sum(links.values()), sum(s[0] for s in scores), sum(s[1] for s in scores), digest, shown))
    return rows


@pytest.mark.parametrize("held", [1_000_000, 40])
def test_alignment_equals_brute_force(spark, monkeypatch, held):
    monkeypatch.setattr(alignment, "BROADCAST_PAIRS", held)
    texts = _texts()
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 as `row`", "'x' as pairs")
    got = {r.doc_id: tuple(r)[1:] for r in alignment.align_tokens(table).collect()}
    assert [got[i] for i in range(len(texts))] == _expected(texts)
    assert alignment.align_tokens(table.where("false")).isEmpty()


def test_forgetting_words_and_long_groups_change_nothing(monkeypatch):
    aligner = alignment.Aligner(tokens.tokenizer_file(), alignment.piece_file())
    whole = aligner.align(_texts())
    monkeypatch.setattr(alignment, "KNOWN_WORDS", 3)
    monkeypatch.setattr(alignment, "PLAIN_LINKS", 1)
    parts = [aligner.align([t]) for t in _texts()]
    assert whole.groups() == [p.groups()[0] for p in parts]
    pairs, times, bounds = whole.links()
    for i, part in enumerate(parts):
        own, n, _ = part.links()
        assert own.tolist() == pairs[bounds[i] : bounds[i + 1]].tolist() and n.tolist() == times[bounds[i] : bounds[i + 1]].tolist()


def test_shared_ends_equal_an_intersection():
    rng = np.random.default_rng(4)
    for _ in range(200):
        line = np.arange(1, rng.integers(2, 60))
        a, b = (np.append(line[:-1][rng.random(len(line) - 1) < rng.random()], line[-1]) for _ in range(2))
        left, right = alignment.shared_ends(a, b, (np.array([-1]), np.array([len(a) - 1])))
        assert a[left].tolist() == b[right].tolist() == np.intersect1d(a[:-1], b[:-1]).tolist()
