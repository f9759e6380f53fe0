"""Secrets in text: three fixed patterns, and a small convolutional network for what they miss.

The network looks at the characters of a candidate and of its surroundings, at a
long one in overlapping windows, as a key may follow a name or path. It is
trained on labelled findings; its threshold is the highest that still finds the
wanted share of held-out secrets.
"""

from __future__ import annotations

import hashlib
import random
import re
import string
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

# Kind, pattern, the group whose length counts, and the length a match needs.
PATTERNS = [
    ("assign", re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII), 2, 6),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile(r"[0-9a-f]{24,}"), 0, 24),
]
#: Texts without this hold no match of any pattern.
_ANY = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]|AKIA[A-Z0-9]|[0-9a-f]{24}"""
#: What the network judges: long runs that mix letters and digits.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{16,}")
_RUN = r"[A-Za-z0-9+/_=-]{16}"

BEFORE, INSIDE, AFTER = 24, 40, 8
WINDOW = BEFORE + INSIDE + AFTER
#: Characters from one window of a long candidate to the next, and the fewest that its last window holds.
STEP, LEAST = 4, 16
_SETS = [string.ascii_lowercase[6:], string.ascii_uppercase[6:], "abcdef", "ABCDEF", string.digits, "_", "-", "=", ":", "\"'`", "/+", " \t", "\n\r", ".,;!?", "@#$%&*"]


def _codes(text: str, start: int, end: int) -> np.ndarray:
    """Character classes around a candidate: what stands before it, its first characters, what follows."""
    table = {c: i for i, chars in enumerate(_SETS, 1) for c in chars}
    parts = (text[max(0, start - BEFORE) : start].rjust(BEFORE, "\0"), text[start:end][:INSIDE].ljust(INSIDE, "\0"), text[end : end + AFTER].ljust(AFTER, "\0"))
    return np.array([table.get(c, 0) for part in parts for c in part], np.int64)


def _windows(start: int, end: int) -> range:
    """Where the windows over a candidate begin; together they show all its characters."""
    return range(start, end - LEAST + 1 if end - start > INSIDE else start + 1, STEP)


class CharacterNetwork:
    """Filters over five characters, their strongest answers inside and around the candidate, and one output."""

    WIDTH, FILTERS = 5, 24

    def __init__(self, seed: int = 11):
        draw = np.random.default_rng(seed)
        self.weights = {
            "filters": draw.normal(0, 0.3, (self.WIDTH, len(_SETS) + 1, self.FILTERS)),
            "bias": np.zeros(self.FILTERS),
            "out": draw.normal(0, 0.3, 3 * self.FILTERS),
            "shift": np.zeros(1),
        }
        self.scale, self.offset, self.threshold = 1.0, 0.0, 0.5
        #: Share of secrets among the held-out findings that reach the threshold.
        self.precision = 1.0

    def _forward(self, codes: np.ndarray) -> tuple[np.ndarray, ...]:
        w = self.weights
        length = WINDOW - self.WIDTH + 1
        answers = w["bias"] + sum(w["filters"][k][codes[:, k : k + length]] for k in range(self.WIDTH))
        inside = slice(BEFORE, BEFORE + INSIDE - self.WIDTH + 1)
        outside = answers.copy()
        outside[:, inside] = -1e9
        best = np.concatenate([answers[:, inside].max(1), outside.max(1), answers[:, inside].mean(1)], 1)
        places = np.concatenate([answers[:, inside].argmax(1) + BEFORE, outside.argmax(1)], 1)
        return np.maximum(best, 0) @ w["out"] + w["shift"][0], best, places

    def fit(self, codes: np.ndarray, labels: np.ndarray, recall: float, epochs: int = 12, seed: int = 5) -> CharacterNetwork:
        """Train on four fifths of the findings; calibrate and set the threshold on the rest."""
        draw = np.random.default_rng(seed)
        order = draw.permutation(len(codes))
        held, order = order[: len(order) // 5], order[len(order) // 5 :]
        moments = {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in self.weights.items()}
        f, step = self.FILTERS, 0
        for _ in range(epochs):
            for rows in np.array_split(draw.permutation(order), max(1, len(order) // 64)):
                x, y = codes[rows], labels[rows]
                score, best, places = self._forward(x)
                error = (1 / (1 + np.exp(-score)) - y) / len(rows)
                grads = {k: np.zeros_like(v) for k, v in self.weights.items()}
                grads["out"], grads["shift"] = np.maximum(best, 0).T @ error, np.array([error.sum()])
                back = error[:, None] * self.weights["out"] * (best > 0)
                grads["bias"] = back[:, :f].sum(0) + back[:, f : 2 * f].sum(0) + back[:, 2 * f :].sum(0)
                filters = np.arange(f)
                for k in range(self.WIDTH):
                    for part in (0, 1):
                        at = places[:, part * f : part * f + f] + k
                        np.add.at(grads["filters"][k], (np.take_along_axis(x, at, 1), filters), back[:, part * f : part * f + f])
                    seen = x[:, BEFORE + k : BEFORE + k + INSIDE - self.WIDTH + 1]
                    shares = np.stack([(seen == c).mean(1) for c in range(len(_SETS) + 1)], 1)
                    grads["filters"][k] += shares.T @ back[:, 2 * f :]
                step += 1
                for k, g in grads.items():
                    m, v = moments[k]
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    self.weights[k] -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
        score, y = self._forward(codes[held])[0], labels[held]
        for _ in range(500):  # one slope and one shift turn scores into probabilities
            error = 1 / (1 + np.exp(-np.clip(self.scale * score + self.offset, -30, 30))) - y
            self.scale -= 0.05 * float((error * score).mean())
            self.offset -= 0.05 * float(error.mean())
        sure = self.probability(codes[held])
        found = np.sort(sure[y == 1])
        self.threshold = float(found[int((1 - recall) * len(found))]) if len(found) else 1.0
        self.precision = float(y[sure >= self.threshold].mean()) if len(found) else 1.0
        return self

    def probability(self, codes: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.scale * self._forward(codes)[0] + self.offset, -30, 30)))


def example_findings(count: int = 4000, seed: int = 23) -> list[tuple[str, int, int, int]]:
    """Made-up labelled findings (text, start, end, secret): random keys, and harmless names, numbers and addresses."""
    draw = random.Random(seed)
    word = lambda: "".join(draw.choices(string.ascii_lowercase, k=draw.randint(2, 9)))
    chars = lambda alphabet, low, high: "".join(draw.choices(alphabet, k=draw.randint(low, high)))
    digits, letters = string.digits, string.ascii_letters
    out = []
    for i in range(count):
        secret = i % 2
        if secret:
            value = draw.choice(["", "", "ghx_", "sk-live-", "key-", "xoxq-"]) + draw.choice(
                [lambda: chars(letters + digits, 24, 48), lambda: chars(letters + digits + "+/", 32, 60) + "==", lambda: chars("0123456789abcdef", 32, 64), lambda: chars(string.ascii_uppercase + digits, 20, 32)]
            )()
            before = draw.choice([" ", ' key="', ' auth: "', " credential=", "\n", " Bearer ", f" {word()} "])
        else:
            value = draw.choice(
                [
                    lambda: "-".join([word(), word(), word(), chars(digits, 1, 4)]),
                    lambda: "_".join([word(), word(), word(), chars(digits, 1, 2)]),
                    lambda: word() + word().title() + word().title() + chars(digits, 1, 3),
                    lambda: "/" + "/".join([word(), word(), word(), chars(digits, 1, 6)]),
                    lambda: word() + word() + word() + chars(digits, 1, 4),
                    lambda: f"{draw.randint(1990, 2030)}-{draw.randint(10, 12)}-{draw.randint(10, 28)}T{chars(digits, 6, 6)}Z",
                    lambda: (word() + word() + word()).upper() + chars(digits, 1, 3),
                ]
            )().ljust(16, "x")
            before = draw.choice([" ", "\n", " (", f" {word()} ", f" {word()}: ", " id="])
        start = " ".join(word() for _ in range(5)) + before
        at = len(start)
        if i % 8 > 3:  # within a long run: after a name or path, from a few characters before the value on
            mark, shape = draw.choice([("_", str.upper), ("_", str), ("-", str), ("/", str), ("/", str.title)])
            parts = [shape(word()) for _ in range(draw.randint(3, 9))]
            start += mark.join(parts) + draw.choice(["=", mark])
            at = max(at, len(start) - draw.randint(0, STEP)) if secret else draw.randint(at, len(start))
        out.append((f"{start}{value} {word()} {word()}", at, len(start) + len(value), secret))
    return out


def train_network(findings: Sequence[tuple[str, int, int, int]], recall: float = 0.98) -> CharacterNetwork:
    """A network for labelled findings (text, start, end, 1 if secret)."""
    codes = np.stack([_codes(text, start, end) for text, start, end, _ in findings])
    return CharacterNetwork().fit(codes, np.array([f[3] for f in findings], float), recall)


def fixed_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of the patterns' matches in order; a match that is too short is dropped, not shortened."""
    found = []
    for kind, (_, pattern, group, least) in enumerate(PATTERNS):
        found += [(m.start(), kind, m.end()) for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    return sorted(found)


def _uncovered(text: str, covered: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Where the text holds candidates outside the covered spans, which are in order. What is left of one may be one itself."""
    parts, first = [], 0
    for a, b in (m.span() for m in CANDIDATE.finditer(text)):
        while first < len(covered) and covered[first][1] <= a:
            first += 1
        for start, end in covered[first:]:
            if start >= b:
                break
            parts.append((a, start))
            a = max(a, end)
        parts.append((a, b))
    return [(a, b) for a, b in parts if CANDIDATE.fullmatch(text[a:b])]


def _text(spans: Iterable[tuple[int, int, int]]) -> str:
    names = [p[0] for p in PATTERNS] + ["network"]
    return ",".join(f"{names[k]}:{a}:{b}" for a, k, b in spans)


def _scan(network: CharacterNetwork) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    nothing = hashlib.sha256(b"").hexdigest()

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, hashes, spans = np.zeros((4, batch.num_rows), np.int64), [nothing] * batch.num_rows, [""] * batch.num_rows
            texts = batch.column(1).fill_null("")
            likely = pc.or_(pc.match_substring_regex(texts, _ANY), pc.match_substring_regex(texts, _RUN))
            for i in np.flatnonzero(likely.to_numpy(zero_copy_only=False)):
                text = texts[i].as_py()
                found = fixed_spans(text)
                base = _text(found)
                loose = _uncovered(text, [(a, b) for a, _, b in found])
                windows, sure = ((a, b, at) for a, b in loose for at in _windows(a, b)), set()
                while part := list(islice(windows, 1024)):
                    likely_secret = network.probability(np.stack([_codes(text, at, b) for _, b, at in part])) >= network.threshold
                    sure |= {(a, len(PATTERNS), b) for (a, b, _), s in zip(part, likely_secret, strict=True) if s}
                found += sure
                for _, kind, _ in found:
                    counts[kind, i] += 1
                hashes[i], spans[i] = hashlib.sha256(base.encode()).hexdigest(), _text(sorted(found))
            columns = [batch.column(0), *(pa.array(c) for c in counts), pa.array(hashes), pa.array(spans)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_assign", "n_access", "n_hex", "n_network", "base_sha256", "spans"])

    return scan


def find_secrets(docs: DataFrame, network: CharacterNetwork | None = None) -> DataFrame:
    """Per document: doc_id, n_assign, n_access, n_hex, n_network, base_sha256, spans.

    ``spans`` lists kind:start:end in code points, by start and then kind, joined
    by commas; ``base_sha256`` is the hash of that list without the network's. The
    network adds spans that touch no match of a pattern. A NULL text is empty and
    has none. Without a ``network``, one is trained on made-up findings.
    """
    network = network or train_network(example_findings())
    schema = "doc_id long, n_assign long, n_access long, n_hex long, n_network long, base_sha256 string, spans string"
    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(_scan(network), schema)


def mask_secrets(docs: DataFrame, network: CharacterNetwork | None = None) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``[secret]``, and ``n_chars`` brought up to date."""
    network = network or train_network(example_findings())
    scan, names = _scan(network), docs.columns

    def mask(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            found = next(scan([pa.RecordBatch.from_arrays([texts, texts], ["doc_id", "text"])])).column("spans")
            out, chars = texts.to_pylist(), batch.column("n_chars").to_pylist()
            for i in np.flatnonzero(pc.not_equal(found, "").to_numpy(zero_copy_only=False)):
                pieces, end = [], 0
                for a, b in (map(int, s.split(":")[1:]) for s in found[i].as_py().split(",")):
                    if b > end:
                        pieces += [out[i][end:a], "[secret]"] if a >= end else []
                        end = b
                out[i] = "".join([*pieces, out[i][end:]])
                chars[i] = len(out[i])
            columns = {**dict(zip(names, batch.columns, strict=True)), "text": pa.array(out, pa.string()), "n_chars": pa.array(chars, batch.schema.field("n_chars").type)}
            yield pa.RecordBatch.from_arrays([columns[n] for n in names], names)

    return docs.mapInArrow(mask, docs.schema)
