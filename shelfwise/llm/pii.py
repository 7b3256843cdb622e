"""Personal data and secrets in text: exact patterns, and a semi-Markov conditional random field for secrets."""

from __future__ import annotations

import math
import random
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.tables import corpus_table, workers_ready

KINDS = ("email", "ip", "card", "phone", "secret")
SPANS = "array<struct<kind:string,start:int,end:int,exact:boolean>>"
# Longest span the model considers at any place, in atoms: it bounds the work per character.
# Right after a cue word it also considers the whole unbroken run, however long.
MAX_ATOMS = 12

_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match never begins inside a run of digits, which keeps long runs linear.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost matches, looked for only around each ``@``."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and (text[start - 1].isascii() and (text[start - 1].isalnum() or text[start - 1] in "._%+-")):
            start -= 1
        if start < at and (m := _EMAIL.match(text, start)):
            yield m.span()
            done = m.end()
        at = text.find("@", max(at + 1, done))


def exact_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of all e-mail and IP addresses, card and phone numbers, per kind without overlap."""
    found = [(a, 0, b) for a, b in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m.group().split(".")):
            found.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14 and 14 <= len(d := _digits(m.group())) <= 19 and _luhn(d):
            found.append((m.start(), 2, m.end()))
    for m in _PHONE.finditer(text):
        if 10 <= len(_digits(m.group())) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


# --- the model ---

_ATOM = re.compile(r"[^\W_]+|\s+|.", re.S)
# Words that announce a secret.
_CUE = r"(?:pass(?:word|wd|phrase)?|pwd|token|secret|key|auth|bearer|credential)s?"
_CUES = re.compile(rf"(?i){_CUE}\W{{0,4}}\Z")
# A cue word and a sign that gives it a value.
_ASSIGNS = re.compile(rf"(?i){_CUE}[\"']?\s?[=:]\W{{0,2}}\Z")
_CLOSED = re.compile(r"[.,;!?]?(?:[\s\"'<]|\Z)")
# What keys, web tokens and encoded bytes are written in.
_RUN = re.compile(r"[\w.~+/=-]+")
_CHANGES = re.compile(r"(?<=[A-Za-z])(?=[0-9])|(?<=[0-9])(?=[A-Za-z])")


def span_features(text: str, start: int, end: int) -> list[float]:
    """What the model sees of a whole candidate span: its make-up, length, edges and the words before it."""
    s = text[start:end]
    digits = sum("0" <= c <= "9" for c in s)
    letters = sum(map(str.isalpha, s))
    solid = s.isalnum()
    changes = len(_CHANGES.findall(s))
    cued = bool(_CUES.search(text, max(0, start - 24), start))
    assigned = cued and bool(_ASSIGNS.search(text, max(0, start - 24), start))
    cased = digits == 0 and s[1:].lower() != s[1:] and not s.isupper()
    # Only white space, a quote or the end follows, perhaps after a punctuation mark.
    closed = cued and bool(_CLOSED.match(text, end))
    return [
        1.0,
        digits == len(s),
        digits < 4,
        4 <= digits < 10,
        10 <= digits < 14,
        14 <= digits <= 19,
        len(s) < 8,
        8 <= len(s) < 16,
        16 <= len(s) < 32,
        len(s) >= 32,
        "@" in s,
        s.count("@") == 1 and "." in s.partition("@")[2] and s[-1].isalnum(),
        s.count(".") == 3 and digits == len(s) - 3,
        s[0] == "+",
        " " in s,
        "\n" in s,
        letters > 0,
        solid,
        solid and changes >= 2,
        solid and changes >= 4,
        cued and len(s) >= 16 and not solid and bool(_RUN.fullmatch(s)),
        solid and s.isupper() and letters > 0 and digits > 0,
        cued,
        start > 0 and text[start - 1].isalnum(),
        end < len(text) and text[end].isalnum(),
        14 <= digits <= 19 and letters == 0 and _luhn(_digits(s)),
        letters == 0 and any(c in "()-" for c in s),
        assigned,
        digits == 0,
        digits == 0 and assigned,
        digits == 0 and (cased or len(s) >= 16),
        cued and s[0].isalnum(),
        closed,
        closed and digits == 0 and s[0].isalnum() and s[-1].isalnum() and " " not in s,
    ]


class _Lattice:
    """All candidate spans of a short text.

    These are the spans of at most ``MAX_ATOMS`` atoms that hold a digit or ``@`` or follow a cue word, and
    the longer unbroken runs after a cue word.
    """

    def __init__(self, text: str):
        self.edges = [m.start() for m in _ATOM.finditer(text)] + [len(text)]
        blank = [text[a].isspace() for a in self.edges[:-1]]
        marked = [any("0" <= c <= "9" or c == "@" for c in text[a:b]) for a, b in zip(self.edges, self.edges[1:])]
        cued = [not b and bool(_CUES.search(text, max(0, a - 24), a)) for a, b in zip(self.edges, blank)]
        self.spans = [
            (i, j)
            for j in range(1, len(self.edges))
            if not blank[j - 1]
            for i in range(max(0, j - MAX_ATOMS), j)
            if not blank[i] and (cued[i] or any(marked[i:j]))
        ]
        at = {edge: i for i, edge in enumerate(self.edges)}
        for i in np.flatnonzero(cued).tolist():
            if run := _RUN.match(text, self.edges[i]):
                # A full stop at its end belongs to the sentence.
                j = at[self.edges[i] + len(run.group().rstrip("."))]
                if j - i > MAX_ATOMS:
                    self.spans.append((i, j))
        self.features = np.array([span_features(text, self.edges[i], self.edges[j]) for i, j in self.spans], dtype=float)

    def best(self, weights: np.ndarray) -> list[tuple[int, int, int]]:
        """The highest-scoring way to cut the text into spans and single outside atoms: (start, kind number, end)."""
        if not self.spans:
            return []
        scores = self.features @ weights
        kinds, tops = scores.argmax(axis=1).tolist(), scores.max(axis=1).tolist()
        by_end: dict[int, list[int]] = {}
        for n, (_, j) in enumerate(self.spans):
            by_end.setdefault(j, []).append(n)
        total, back = [0.0], [None]
        for j in range(1, len(self.edges)):
            value, step = total[j - 1], None
            for n in by_end.get(j, ()):
                if tops[n] > 0 and (v := total[self.spans[n][0]] + tops[n]) > value:
                    value, step = v, n
            total.append(value)
            back.append(step)
        out, j = [], len(self.edges) - 1
        while j:
            if back[j] is None:
                j -= 1
            else:
                i = self.spans[back[j]][0]
                out.append((self.edges[i], kinds[back[j]], self.edges[j]))
                j = i
        return out[::-1]

    def gradient(self, weights: np.ndarray, truth: dict[tuple[int, int], int]) -> np.ndarray:
        """Gradient of the log likelihood of the true spans, by sums over all ways to cut the text."""
        scores = self.features @ weights
        rows = np.logaddexp.reduce(scores, axis=1)
        last = len(self.edges) - 1
        ahead, behind = np.full(last + 1, -np.inf), np.full(last + 1, -np.inf)
        ahead[0] = behind[last] = 0.0
        order = sorted(range(len(self.spans)), key=lambda n: self.spans[n][1])
        at = 0
        for j in range(1, last + 1):
            ahead[j] = ahead[j - 1]
            while at < len(order) and self.spans[order[at]][1] == j:
                n = order[at]
                ahead[j] = np.logaddexp(ahead[j], ahead[self.spans[n][0]] + rows[n])
                at += 1
        order = sorted(range(len(self.spans)), key=lambda n: -self.spans[n][0])
        at = 0
        for i in range(last - 1, -1, -1):
            behind[i] = behind[i + 1]
            while at < len(order) and self.spans[order[at]][0] == i:
                n = order[at]
                behind[i] = np.logaddexp(behind[i], behind[self.spans[n][1]] + rows[n])
                at += 1
        starts, ends = np.array(self.spans).T
        chance = np.exp(scores + (ahead[starts] + behind[ends] - ahead[last])[:, None])
        seen = np.zeros_like(chance)
        for n, (i, j) in enumerate(self.spans):
            if (kind := truth.get((self.edges[i], self.edges[j]))) is not None:
                seen[n, kind] = 1
        return self.features.T @ (seen - chance)


def _example(rng: random.Random) -> tuple[str, dict[tuple[int, int], int]]:
    """A made-up sentence for the fit with at most one piece of made-up personal data, and where it stands."""

    def some(alphabet: str, low: int, high: int) -> str:
        return "".join(rng.choices(alphabet, k=rng.randint(low, high)))

    letters, digits = "abcdefghijklmnoprstuvwz", "0123456789"

    def word() -> str:
        return some(letters, 2, 9)

    number = some(digits, 15, 15)
    card = next(number + d for d in digits if _luhn(number + d))
    # Beyond the kinds: ordinary words after a cue word, secrets without any digit, and those of several parts.
    kind = rng.randrange(-4, len(KINDS) + 2)
    before = ""
    if kind == 0:
        value = f"{word()}{rng.choice(['.', '', '_'])}{some(digits, 0, 2)}@{word()}{some(digits, 0, 1)}.{rng.choice(['com', 'org', 'example.net'])}"
    elif kind == 1:
        value = ".".join(str(rng.randrange(256)) for _ in range(4))
    elif kind == 2:
        value = card if rng.random() < 0.6 else " ".join(card[i : i + 4] for i in range(0, 16, 4))
    elif kind == 3:
        value = f"+{rng.randint(1, 99)} ({some(digits, 3, 3)}) {some(digits, 3, 3)}-{some(digits, 4, 4)}"
    elif kind == 4:
        style = rng.randrange(4)
        value = [some("abcdef" + digits, 16, 40), some("ABCDEFGHIJKLMNOPQRSTUVWXYZ" + digits, 16, 24), some(letters + digits, 10, 24)][style % 3]
        if value.isalpha():  # those without a digit are made below
            value = value[:-2] + "7" + value[-1]
        # Unannounced secrets must be long to count.
        if style or len(value) < 16:
            before = rng.choice(["password=", "password: ", 'token = "', "api_key=", "secret: ", "key "])
    elif kind == 5:
        kind = 4
        mixed = letters + letters.upper()
        value = rng.choice([some(letters, 4, 14), some(mixed, 6, 14), some(letters, 16, 40), some(letters.upper(), 16, 24), some(mixed, 16, 40),
                            f"{word()}{rng.choice('-_!$%&*@@')}{word()}", f"{word()}{rng.choice('-_$')}{word()}{rng.choice('-_$')}{word()}"])
        # A plain word is a secret only where a sign assigns it.
        signs = ["password=", "password: ", 'token = "', "api_key=", "secret: ", "pwd: ", 'passwd": "', "passphrase = "]
        before = rng.choice(signs + ["key ", "token ", "Bearer "] * (value.isalpha() and len(value) >= 16))
    elif kind == 6:
        kind = 4
        every = letters + letters.upper() + digits
        value = rng.choice([
            ".".join(some(every + "_-", 12, 40) for _ in range(3)),
            "/".join(some(every, 4, 14) for _ in range(rng.randint(2, 5))) + rng.choice(["", "=", "=="]),
            "+".join(some(every, 4, 14) for _ in range(rng.randint(2, 5))),
            rng.choice("-._").join(some(letters, 1, 6) for _ in range(rng.randint(4, 12))),
        ])
        before = rng.choice(["password=", "password: ", 'token = "', "api_key=", "secret: "] + ["Bearer "] * (len(value) >= 30))
    elif kind == -4:
        before = rng.choice(["key ", "keys ", "secret ", "token ", "tokens, ", "password ", "passwords. ", "pass ", "credentials ", "monkey "])
        value = word()
    else:  # ordinary numbers, dates, versions, prices and codes
        value = rng.choice(
            [some(digits, 1, 13), f"{rng.randint(1, 9)}.{rng.randint(0, 9)}", f"20{some(digits, 2, 2)}-{some('01', 2, 2)}-{some('12', 2, 2)}",
             f"{some(digits, 1, 3)},{some(digits, 2, 3)}", word() + some(digits, 1, 3), some(digits, 1, 2) + ":" + some(digits, 2, 2),
             f"{word()}{some(digits, 1, 2)}{word()}", number, some(digits, 20, 30), f"{some(digits, 2, 4)}-{some(digits, 2, 4)}"]
        )
    head = " ".join(word() for _ in range(rng.randint(0, 3)))
    head = (head + " " if head else "") + before
    tail = rng.choice(["", ".", ",", '"'] if before.endswith('"') else ["", ".", ","]) + " " + " ".join(word() for _ in range(rng.randint(0, 3)))
    return head + value + tail, {(len(head), len(head) + len(value)): kind} if kind >= 0 else {}


@lru_cache(maxsize=1)
def fit_spans(examples: int = 400, passes: int = 12, seed: int = 7) -> np.ndarray:
    """Weights of every feature and kind, fitted on ``examples`` made-up sentences by adaptive gradient steps."""
    rng = random.Random(seed)
    made = [(_Lattice(text), truth) for text, truth in (_example(rng) for _ in range(examples))]
    made = [m for m in made if m[0].spans]
    weights = np.zeros((made[0][0].features.shape[1], len(KINDS)))
    steps = np.full_like(weights, 1e-6)
    for _ in range(passes):
        rng.shuffle(made)
        for lattice, truth in made:
            slope = lattice.gradient(weights, truth) - 1e-3 * weights
            steps += slope**2
            weights += 0.5 * slope / np.sqrt(steps)
    return weights


_MARK = re.compile(r"[0-9@]")
_MARK_OR_CUE = re.compile(rf"(?i)[0-9@]|{_CUE}")
# One of these is in every cue word. Looking for them is much cheaper than the pattern, which few texts need.
_CUE_PARTS = ("pass", "pwd", "token", "secret", "key", "auth", "bearer", "credential")
# Characters of context on either side of a digit, ``@`` or the end of a cue word.
_AROUND = 32


def _regions(text: str) -> Iterator[tuple[int, int]]:
    """The stretches around digits, ``@`` and cue words; all other text can hold no span."""
    low = high = None
    lowered = text.lower()
    for m in (_MARK_OR_CUE if any(part in lowered for part in _CUE_PARTS) else _MARK).finditer(text):
        at = m.end() - 1
        if high is not None and at <= high + _AROUND:
            high = at
            continue
        if low is not None:
            yield low, high
        low = high = at
    if low is not None:
        yield low, high


def find_spans(text: str, weights: np.ndarray) -> list[tuple[int, int, int, bool]]:
    """(start, kind number, end, exact) of everything found in a text, in order.

    The exact patterns settle the first four kinds. The model labels all kinds
    jointly, so that an address or number is not taken for a secret, and adds the
    secrets that overlap no exact span.
    """
    exact = exact_spans(text)
    found = [(*span, True) for span in exact]
    done = taken = 0
    for low, high in _regions(text):
        if high < done:  # within a run that an earlier stretch went through
            continue
        start, end = max(0, low - _AROUND), min(len(text), high + _AROUND)
        # Whole runs are judged, however long; what an earlier stretch covered is not gone through again.
        while start > done and text[start].isalnum() and text[start - 1].isalnum():
            start -= 1
        if end < len(text) and _RUN.match(text[end - 1]) and (run := _RUN.match(text, end)):
            end = run.end()
        for a, kind, b in _Lattice(text[start:end]).best(weights):
            a, b = a + start, b + start
            if kind == 4 and a >= taken and not any(x < b and a < y for x, _, y in exact):
                found.append((a, kind, b, False))
                taken = b
        done = end
    return sorted(found)


def find_personal_data(documents: DataFrame) -> DataFrame:
    """``documents`` with ``spans``: kind, start and end (exclusive, in characters) and whether a pattern matched exactly.

    Kinds are e-mail and IP addresses, payment-card and phone numbers, and
    secrets such as passwords, tokens and keys. Whole texts are searched; a
    null or empty one has no spans. An existing column ``spans`` is replaced.
    """
    workers_ready(documents)
    weights = fit_spans()

    @F.pandas_udf(SPANS)
    def search(texts: pd.Series) -> pd.Series:
        return pd.Series(
            [[{"kind": KINDS[k], "start": a, "end": b, "exact": e} for a, k, b, e in find_spans(t or "", weights)] for t in texts]
        )

    return documents.withColumn("spans", search("text"))


def redact(documents: DataFrame) -> DataFrame:
    """``documents`` with each found span of ``text`` replaced by its kind in angle brackets, such as ``<email>``.

    Spans that overlap become one, named after the first. All other text stays as it is, and so does a null text.
    """
    workers_ready(documents)
    weights = fit_spans()

    def clean(text: str | None) -> str | None:
        if text is None:
            return None
        out, at = [], 0
        for a, kind, b, _ in find_spans(text, weights):
            if a >= at:
                out += [text[at:a], f"<{KINDS[kind]}>"]
            at = max(at, b)
        return "".join([*out, text[at:]]) if out else text

    @F.pandas_udf("string")
    def replace(texts: pd.Series) -> pd.Series:
        return texts.map(clean)

    return documents.withColumn("text", replace("text"))


def _listed(spans: str | Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_report(spark: SparkSession, root: str) -> DataFrame:
    """Personal data of every document: counts of the exact kinds, a digest of the exact spans, and all spans."""
    found = find_personal_data(corpus_table(spark, root, "documents").select("doc_id", "text"))
    exact = F.filter("spans", lambda s: s["exact"])
    counts = [F.expr(f"cast(size(filter(exact, s -> s.kind = '{kind}')) as long)").alias(f"n_{kind}") for kind in KINDS[:4]]
    return (
        found.select("doc_id", "spans", exact.alias("exact"))
        .select("doc_id", *counts, F.sha2(_listed("exact").cast("binary"), 256).alias("base_sha256"), _listed("spans").alias("spans"))
    )
