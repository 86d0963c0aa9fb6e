"""Finding secrets with fixed patterns and a linear-chain conditional random field.

The patterns catch assignments, access keys and long hex strings. The field
tags tokens as beginning, inside or outside a secret, from their shape, the
words around them and the kind of file, and Viterbi decoding picks the best
tags. It looks at every token that is long, of mixed case or has letters and
digits, and at any token after a keyword such as "password", up to the end of
the value if one is assigned. The others are plain words and numbers with
nothing about secrets before them; they are outside and cut the chain, so each
run of eligible tokens can be decoded on its own with the same result.
"""

from __future__ import annotations

import bisect
import hashlib
import random
import re
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from . import common

KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")

_PART = r"[A-Za-z0-9+/_=~.-]"
TOKEN = re.compile(rf"{_PART}+")
#: Tokens to look at wherever they stand: with a letter and a digit, with a capital after a small letter, or long.
SHAPED = re.compile(
    rf"(?<!{_PART})(?=[0-9+/_=~.-]*+[A-Za-z])"
    rf"(?:(?=[A-Za-z+/_=~.-]*+[0-9]){_PART}{{8,}}|(?={_PART}*?[a-z][A-Z]){_PART}{{8,}}|{_PART}{{16,}})"
)
KEYWORD = re.compile(r"pass|pwd|secret|token|key|auth|bearer|credential|private|signature", re.I)
#: A keyword and what is assigned to it, up to the closing quote or the end of the line.
VALUE = re.compile(rf"(?:{KEYWORD.pattern})\w*[\"']?\x20*[:=]\x20*(?:\"[^\"\n]*|'[^'\n]*|[^\"'\n]*)", re.I)
#: What tells the value of a keyword, just before it.
TOLD = re.compile(rf"(?:{KEYWORD.pattern})\w*[\"']?\s*(?:\sis|\swas|:|=)\s*[\"']?$", re.I)
#: How far before a token the field looks.
CONTEXT = 24
COUNTED = re.compile(r"version|release|order|invoice|item|page|isbn|build|ref|model|chapter|room", re.I)
CODE = re.compile(r"[{};=<>]")
PREFIX = re.compile(r"[A-Za-z]{2,6}[_-]")

OUTSIDE, BEGIN, INSIDE = range(3)
#: Made-up labelled lines the field is fitted on.
TRAINING_LINES = 3000
STEPS = 200


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of every pattern match, leftmost and non-overlapping per kind."""
    spans = []
    if "=" in text or ":" in text:
        spans += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= 12]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(spans)


def features(
    text: str, start: int, end: int, code: bool, follows: bool, assigned: bool, quoted: bool
) -> list[float]:
    """What the field sees of one eligible token."""
    token, before, after = text[start:end], text[max(0, start - CONTEXT) : start], text[end : end + 1]
    letters = sum(c.isalpha() for c in token)
    digits = sum(c.isdigit() for c in token)
    turns = sum(a.isdigit() != b.isdigit() for a, b in pairwise(token))
    size = len(token)
    cases = sum(a.islower() != b.islower() for a, b in pairwise(token) if a.isalpha() and b.isalpha())
    plain = digits == 0 and cases <= 1
    # Names made of words have a capital a word; random letters have far more.
    jumbled = digits == 0 and cases >= 4 and 10 * sum(c.isupper() for c in token) >= 3 * size
    keyword = bool(KEYWORD.search(before))
    told = keyword and bool(TOLD.search(before))
    return [
        1.0,
        size >= 12,
        size >= 16,
        size >= 20,
        size >= 32,
        digits / size,
        turns >= 3,
        turns >= 6,
        len(set(token)) >= 10,
        len(set(token)) >= 14,
        letters > 0 and token.upper() == token,
        token.lower() != token and token.upper() != token,
        "." in token,
        token.count("-") >= 2,
        "/" in token,
        bool(PREFIX.match(token)),
        keyword,
        bool(COUNTED.search(before)),
        before.rstrip(" \"'")[-1:] in ("=", ":"),
        "@" in (before[-1:], after),
        "://" in before or before.endswith(("/", ".")),
        code,
        follows,
        digits == 0,
        letters == 0,
        plain,
        plain and keyword,
        plain and assigned,
        assigned,
        size < 8,
        cases >= 4,
        jumbled,
        bool(KEYWORD.search(token)),
        told,
        told and digits > 0 and letters > 0,
        quoted,
        quoted and plain,
    ]


def assigned_values(text: str) -> list[tuple[int, int]]:
    """Where values assigned to keywords stand, with the keywords."""
    return [m.span() for m in VALUE.finditer(text)] if "=" in text or ":" in text else []


def eligible_tokens(text: str) -> list[tuple[int, int]]:
    """Every token that the field looks at, in order."""
    found = {m.span() for m in SHAPED.finditer(text)}
    areas = [(m.end(), m.end() + CONTEXT) for m in KEYWORD.finditer(text)] + assigned_values(text)
    done = 0
    for start, end in sorted(areas):
        at = max(start, done)
        while (m := TOKEN.search(text, at)) and m.start() < end:
            # The rest of a word that a keyword begins is no token of its own.
            if m.start() == 0 or not TOKEN.match(text[m.start() - 1]):
                if not KEYWORD.fullmatch(m[0]):
                    found.add(m.span())
            at = m.end()
        done = max(done, at)
    return sorted(found)


def eligible_runs(text: str) -> Iterator[list[tuple[int, int]]]:
    """Runs of eligible tokens with nothing but white space between them."""
    run: list[tuple[int, int]] = []
    for start, end in eligible_tokens(text):
        if run and text[run[-1][1] : start].strip():
            yield run
            run = []
        run.append((start, end))
    if run:
        yield run


def run_features(text: str, run: list[tuple[int, int]], values: list[tuple[int, int]]) -> np.ndarray:
    """One row for each token of the run; ``values`` are the text's assigned values."""
    near = text[max(0, run[0][0] - 2000) : run[0][0] + 2000]
    code = 50 * len(CODE.findall(near)) > len(near)
    rows = []
    for n, (start, end) in enumerate(run):
        before = bisect.bisect_right(values, (start, len(text))) - 1
        assigned = before >= 0 and start < values[before][1]
        quoted = assigned and text[values[before][1] : values[before][1] + 1] in ("'", '"')
        rows.append(features(text, start, end, code, n > 0, assigned, quoted))
    return np.array(rows, float)


def viterbi(scores: np.ndarray, moves: np.ndarray) -> list[int]:
    """The best tags for one run; it starts after an outside token."""
    best, back = moves[OUTSIDE] + scores[0], []
    for row in scores[1:]:
        options = best[:, None] + moves
        back.append(options.argmax(0))
        best = options.max(0) + row
    tags = [int(best.argmax())]
    for choice in reversed(back):
        tags.append(int(choice[tags[-1]]))
    return tags[::-1]


def made_up_line(rng: random.Random) -> tuple[str, list[tuple[int, int]]]:
    """An invented line of text or code, with the spans of the invented secrets in it."""

    def pick(letters: str, low: int, high: int) -> str:
        return "".join(rng.choices(letters, k=rng.randint(low, high)))

    def words() -> str:
        return " ".join(pick(lower, 2, 9) for _ in range(rng.randint(1, 5))) + " "

    lower, upper, digits = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
    mixed = lower + upper + digits * 2
    parts, secrets, size = [], [], 0

    def add(text: str, secret: bool = False) -> None:
        nonlocal size
        if secret:
            secrets.append((size, size + len(text)))
        parts.append(text)
        size += len(text)

    add(words())
    if rng.random() < 0.1:
        # A passphrase of plain words ends with its quote or line.
        mark = rng.choice(['"', "'", "\n"])
        add(rng.choice(["password", "passphrase", "secret", "pwd"]) + rng.choice([": ", " = ", "="]) + mark.strip())
        for n in range(rng.randint(1, 6)):
            add(" " * (n > 0))
            add(pick(lower, 3, 9) if rng.random() < 0.8 else pick("0123456789abcdef", 8, 20), True)
        add(mark)
    elif rng.random() < 0.2:
        # People choose short passwords, and write about passwords without giving them away.
        add(rng.choice(["my password", "the password", "password", "pwd", "secret", "passwd", "login token"]))
        harmless = rng.random() < 0.5
        add(rng.choice([" is ", " was "] if harmless else [" is ", " was ", ": ", " = ", "="]))
        short = pick(lower, 3, 8) + pick(digits, 1, 4) + rng.choice(["", "", pick(lower, 1, 3)])
        if not harmless:
            add(rng.choice([short, short.title(), pick(mixed, 6, 12) + pick(digits, 1, 1)]), True)
        else:
            add(rng.choice([pick(lower, 2, 11), pick(lower, 2, 9) + ".", pick(digits, 1, 2), pick(lower, 3, 9).title()]))
    elif rng.random() < 0.5:
        key = rng.choice(["password", "client_secret", "auth token", "api key", "Bearer", "private key", pick(lower, 3, 8)])
        add(key + rng.choice([" ", "=", ": ", ' = "', "='"]))
        kinds = [
            lambda: pick("0123456789abcdef", 16, 48),
            lambda: pick(mixed, 16, 44),
            lambda: pick(lower, 2, 4) + rng.choice("_-") + pick(mixed, 16, 40),
            lambda: pick(upper + digits, 16, 24),
            lambda: pick(mixed + "+/", 20, 60) + "=",
            lambda: pick(lower + upper, 16, 40),
        ]
        make = rng.choice(kinds)
        for n in range(rng.choice([1, 1, 1, 2, 3])):
            add("\n" * (n > 0))
            add(make(), True)
    else:
        add(rng.choice(["", "", "the key ", "a secret ", "reset the password ", "token ", "authors "]))
        add(rng.choice(["", "version ", "order ", "page ", "https://", "ref: ", "see "]))
        add(
            rng.choice(
                [
                    lambda: f"{pick(lower, 4, 9)}.{pick(digits, 2, 2)}@mail{pick(digits, 1, 1)}.{pick(lower, 4, 8)}.com",
                    lambda: f"{rng.randint(1990, 2030)}-{pick(digits, 2, 2)}-{pick(digits, 2, 2)}T{pick(digits, 2, 2)}",
                    lambda: pick(lower, 5, 12) + pick(digits, 1, 4),
                    lambda: f"{pick(lower, 4, 9)}-{pick(digits, 1, 2)}.{pick(digits, 1, 2)}.{pick(digits, 1, 2)}",
                    lambda: f"{pick(lower, 3, 8)}.example.org/{pick(lower, 3, 9)}/{pick(digits, 1, 6)}",
                    lambda: pick(upper, 2, 3) + "-" + pick(digits, 5, 9),
                    lambda: pick(lower, 3, 8) + "".join(pick(lower, 3, 8).title() for _ in range(rng.randint(1, 3))),
                    lambda: "-".join(pick(lower, 3, 9) for _ in range(rng.randint(2, 4))),
                    lambda: pick(lower, 12, 22),
                ]
            )()
        )
    add(" " + words() + rng.choice(["", "", "{x = 1; y = 2;} <b> {z};"]))
    return "".join(parts), secrets


def fit(lines: int = TRAINING_LINES, steps: int = STEPS, seed: int = 11) -> tuple[np.ndarray, np.ndarray]:
    """Weights (features x tags) and moves (tag x tag) of the field.

    Maximises the likelihood of the tags of ``lines`` made-up lines by gradient
    steps; the forward and backward sums run over all lines at once.
    """
    rng = random.Random(seed)
    runs = []
    for _ in range(lines):
        text, secrets = made_up_line(rng)
        values = assigned_values(text)
        for run in eligible_runs(text):
            inside = [any(s < e2 and s2 < e for s2, e2 in secrets) for s, e in run]
            tags = [OUTSIDE if not now else INSIDE if n and inside[n - 1] else BEGIN for n, now in enumerate(inside)]
            runs.append((run_features(text, run, values), tags))
    longest, count = max(len(t) for _, t in runs), len(runs)
    x = np.zeros((count, longest, runs[0][0].shape[1]))
    gold, there = np.zeros((count, longest, 3)), np.zeros((count, longest), bool)
    for i, (rows, tags) in enumerate(runs):
        x[i, : len(tags)], there[i, : len(tags)] = rows, True
        gold[i, np.arange(len(tags)), tags] = 1
    weights, moves = np.zeros((x.shape[2], 3)), np.zeros((3, 3))
    forbidden = np.zeros((3, 3))
    forbidden[OUTSIDE, INSIDE] = -50.0
    before = np.concatenate([np.tile([1.0, 0, 0], (count, 1, 1)), gold[:, :-1]], axis=1)
    seen_moves = np.einsum("nta,ntb,nt->ab", before, gold, there)
    squares = [np.full_like(weights, 1e-6), np.full_like(moves, 1e-6)]
    for _ in range(steps):
        potential = np.where(there[..., None], x @ weights, 0.0)
        step = np.exp(moves + forbidden)
        emit = np.exp(potential - potential.max(-1, keepdims=True))
        forward = np.zeros((count, longest + 1, 3))
        forward[:, 0, OUTSIDE] = 1
        for t in range(longest):
            row = forward[:, t] @ step * emit[:, t]
            forward[:, t + 1] = row / row.sum(-1, keepdims=True)
        backward = np.ones((count, 3))
        tag_sums, move_sums = np.zeros_like(gold), np.zeros((3, 3))
        for t in range(longest - 1, -1, -1):
            backward = np.where(there[:, t, None], backward, 1.0)
            joint = forward[:, t, :, None] * step * (emit[:, t] * backward)[:, None, :]
            joint /= joint.sum((1, 2), keepdims=True)
            joint *= there[:, t, None, None]
            tag_sums[:, t], move_sums = joint.sum(1), move_sums + joint.sum(0)
            backward = (emit[:, t] * backward) @ step.T
            backward /= backward.sum(-1, keepdims=True)
        slopes = (
            np.einsum("ntf,nta->fa", x, gold - tag_sums) / count - 1e-4 * weights,
            (seen_moves - move_sums) / count - 1e-4 * moves,
        )
        for value, slope, square in zip((weights, moves), slopes, squares, strict=True):
            square += slope**2
            value += 0.5 * slope / np.sqrt(square)
    return weights, moves + forbidden


def field_spans(text: str, weights: np.ndarray, moves: np.ndarray) -> list[tuple[int, int]]:
    """Spans of the secrets that the field finds."""
    spans: list[tuple[int, int]] = []
    values = assigned_values(text)
    for run in eligible_runs(text):
        for (start, end), tag in zip(run, viterbi(run_features(text, run, values) @ weights, moves), strict=True):
            if tag == BEGIN:
                spans.append((start, end))
            elif tag == INSIDE:
                spans[-1] = (spans[-1][0], end)
    return spans


def scanner() -> Callable[[str], tuple[list[tuple[int, int, int]], list[tuple[int, int]]]]:
    """A function from a text to its pattern spans and the field's further spans.

    A span of the field inside a pattern's adds nothing and is left out. One that
    reaches further stays whole: the pattern then found only a part of the secret.
    """
    weights, moves = fit()

    def scan(text: str) -> tuple[list[tuple[int, int, int]], list[tuple[int, int]]]:
        base = base_spans(text)
        found = field_spans(text, weights, moves)
        return base, [(s, e) for s, e in found if not any(s2 <= s and e <= e2 for s2, _, e2 in base)]

    return scan


def scan_secrets(docs: DataFrame) -> DataFrame:
    """The secrets of every whole text.

    Returns doc_id, n_assign, n_access, n_hex, base_sha256 (of the pattern
    spans) and spans, with the field's own as kind ``field``. Offsets are code
    points, ends exclusive. A null or empty text has none.
    """
    scan = scanner()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text in batch.column(1):
                base, more = scan(text.as_py() or "")
                counts = [sum(k == kind for _, k, _ in base) for kind in range(3)]
                digest = hashlib.sha256(",".join(f"{KINDS[k]}:{s}:{e}" for s, k, e in base).encode()).hexdigest()
                every = sorted(base + [(s, 3, e) for s, e in more])
                out.append((*counts, digest, ",".join(f"{(*KINDS, 'field')[k]}:{s}:{e}" for s, k, e in every)))
            columns = [pa.array([r[i] for r in out], t) for i, t in enumerate([pa.int64()] * 3 + [pa.string()] * 2)]
            names = ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names)

    schema = "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
    return docs.select(docs["doc_id"].cast("long"), docs["text"]).mapInArrow(run, schema)


def redact_secrets(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """The documents with every secret replaced by ``mark`` and n_chars to match; other columns unchanged."""
    scan = scanner()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, sizes = batch.schema.get_field_index("text"), batch.schema.get_field_index("n_chars")
            texts, counts = [], batch.column(sizes).to_pylist()
            for n, value in enumerate(batch.column(at)):
                text = value.as_py()
                base, more = scan(text or "")
                if base or more:
                    kept, end = [], 0
                    for s, e in sorted([(s, e) for s, _, e in base] + more):
                        if s >= end:
                            kept += [text[end:s], mark]
                        end = max(end, e)
                    text = "".join([*kept, text[end:]])
                    counts[n] = len(text)
                texts.append(text)
            columns = list(batch.columns)
            columns[at] = pa.array(texts, batch.column(at).type)
            columns[sizes] = pa.array(counts, batch.column(sizes).type)
            yield pa.RecordBatch.from_arrays(columns, schema=batch.schema)

    return docs.mapInArrow(run, docs.schema)


def find_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The secrets of every document; see ``scan_secrets``. An empty table gives no rows."""
    return scan_secrets(common.read_table(spark, tables_dir, "documents"))
