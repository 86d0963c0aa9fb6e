"""Personal data found by fixed patterns and by boosted trees over candidates.

Generators propose every span that might be personal data, overlapping and
with many false alarms. Boosted trees score each from its format and the words
before it, and a threshold calibrated on held-out lines selects. The trees are
small and become one SQL expression, so that texts never leave Spark's engine.

Patterns use possessive repeats, which match the same here as greedy ones and
need no stack on long runs of characters.
"""

from __future__ import annotations

import math
import random
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import common

KINDS = ("email", "ip", "card", "phone")
# A match starts where a run of its characters does, or where the match before it ended.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_NUMBER = r"(?:\+[0-9]{1,3}[\x20.-]?)?\(?[0-9]{3}\)?[\x20.-]{1,2}[0-9]{2,3}[\x20.-][0-9]{4}"
#: What the generators propose: long groups of digits, spelt-out addresses, bank accounts, and each
#: well-formed number by itself, also where others stand beside it.
CANDIDATES = (
    r"[0-9(](?:[\x20().-]{0,2}[0-9]){6,}+",
    r"(?<![A-Za-z0-9._-])[A-Za-z0-9._-]++(?:\x20?[(\[]at[)\]]\x20?[A-Za-z0-9.-]++|\x20at\x20[A-Za-z0-9-]++(?:\x20dot\x20[A-Za-z0-9-]++)++)",
    r"[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30}+",
    rf"(?<![0-9]){_NUMBER}(?![0-9])",
)
#: What the trees take each generator's candidates for.
CANDIDATE_KINDS = (0, 1, 2, 0)
CONTEXT = 24
TRAINING_LINES = 2000
ROUNDS = 25
#: The least precision on held-out lines that the threshold must reach.
PRECISION = 0.98

_ABOUT_PEOPLE = r"(?i)\b(?:tele)?phone|\btel\b|\bcall\b|\bring\b|\breach\b|mobile|\bcell|\bfax|ssn|social|iban|account|passport|contact|mail|write"
_ABOUT_THINGS = r"(?i)order|invoice|version|isbn|item|\bref|page|build|part|serial|price|total|ticket|ratio|score|result|measure|row|table"


def spans(text: Column, pattern: str) -> Column:
    """Every match as (start, end, match) in code points, or null if there is none.

    The text between the matches comes from splitting at them; adding up the
    lengths gives the places.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.arrays_zip(found.alias("match"), F.split(text, pattern, -1).alias("gap"))
    none = F.lit(None).cast("array<struct<start:int,end:int,match:string>>")
    empty = F.array().cast("array<struct<start:int,end:int,match:string>>")

    def step(done: Column, pair: Column) -> Column:
        start = F.coalesce(F.try_element_at(done, F.lit(-1))["end"], F.lit(0)) + F.char_length(pair["gap"])
        one = F.struct(start.alias("start"), (start + F.char_length(pair["match"])).alias("end"), pair["match"].alias("match"))
        return F.when(pair["match"].isNull(), done).otherwise(F.concat(done, F.array(one)))

    return F.when(F.rlike(text, F.lit(pattern)), F.aggregate(pairs, empty, step)).otherwise(none)


def digits_of(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """Whether up to 19 digits pass the Luhn check."""
    padded = F.lpad(digits, 20, "0")
    total = F.lit(0)
    for place in range(1, 21):
        digit = F.substring(padded, place, 1).cast("int")
        total = total + (digit if place % 2 == 0 else F.floor(digit / 5) + (2 * digit) % 10)
    return total % 10 == 0


def is_valid(kind: str, match: Column) -> Column:
    """What a match must fulfil beyond its pattern."""
    n = F.char_length(digits_of(match))
    if kind == "ip":
        part = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
        return F.rlike(match, F.lit(rf"^{part}(?:\.{part}){{3}}$"))
    if kind == "card":
        return F.when(n.between(12, 19), luhn(digits_of(match))).otherwise(False)
    return n.between(9, 15) if kind == "phone" else F.lit(True)


def features(kind: int, match: Column, before: Column) -> list[Column]:
    """What the trees see of a candidate, as numbers."""
    n = F.char_length(digits_of(match))
    return [
        F.lit(float(kind)),
        n.cast("double"),
        F.char_length(match).cast("double"),
        F.char_length(F.regexp_replace(match, r"[^\x20().-]", "")).cast("double"),
        F.rlike(match, F.lit(f"^{_NUMBER}$")).cast("double"),
        F.rlike(before, F.lit(_ABOUT_PEOPLE)).cast("double"),
        F.rlike(before, F.lit(_ABOUT_THINGS)).cast("double"),
        F.rlike(match, F.lit(r"(\.|\x20dot\x20)[a-z]{2,6}$")).cast("double"),
    ]


def made_up_candidates(lines: int, seed: int) -> list[tuple[int, str, str, int]]:
    """Invented candidates: generator, match, words before it, and 1 if it is personal data.

    Phone numbers of many countries and harmless numbers share their shapes, so
    that the words before them decide.
    """
    rng = random.Random(seed)

    def number(shape: str) -> str:
        return "".join(str(rng.randint(0, 9)) if c == "9" else c for c in shape)

    people = ["phone ", "call me at ", "call ", "mobile: ", "SSN ", "fax ", "my account ", "contact ", "reach me on ", "tel. ", "and then "]
    things = ["order ", "invoice no. ", "version ", "ISBN ", "item ", "total of ", "ticket ", "the ratio ", "results: "]
    neither = ["and then ", "in ", "the ", "with about ", "", "these are ", "of "]
    shapes = [
        "999-999-9999", "(999) 999-9999", "999.999.9999", "999-99-9999", "+9 (999) 999-9999", "999 9999 9999", "99999 999999",
        "99 99 99 99 99", "9999 999999", "999 999 9999", "9999-999-999", "99999999999",
    ]
    others = ["99999999", "9999-99-99 99", "9999999999999", "9.99.999.99", "999 999 999 999 999"]
    rows = []
    for _ in range(lines):
        personal = rng.random() < 0.5
        kind = rng.choice([0, 0, 0, 1, 2])
        if kind == 0:
            match = number(rng.choice(shapes if personal or rng.random() < 0.5 else others))
        elif kind == 1:
            name, host = rng.choice(["jo.do", "a_b", "kim7", "jane"]), rng.choice(["mail", "example", "site-1"])
            spelt = [f"{name} (at) {host}.example.org", f"{name}[at]{host}.net", f"{name} at {host} dot org"]
            match = rng.choice(spelt) if personal else name + rng.choice([" (at) ", "[at]"]) + rng.choice(["noon", "home", "the"])
        else:
            match = number("DE99 9999 9999 9999 9999 99" if personal else "AB99CD99EF99GH99XY")
        rows.append((kind, match, rng.choice(people if personal else things + neither), int(personal)))
    return rows


def boost(x: np.ndarray, y: np.ndarray, rounds: int = ROUNDS, rate: float = 0.4) -> list[tuple]:
    """Trees of depth two for the log-odds of ``y``: (feature, cut, left branch, right branch).

    A branch is (feature, cut, value at or below, value above). Each tree takes
    the split with the largest gain on the logistic loss, then the best split
    of either side.
    """

    def best_split(g: np.ndarray, h: np.ndarray, rows: np.ndarray) -> tuple:
        best = (-1.0, 0, 0.0)
        for f in range(x.shape[1]):
            for cut in np.unique(x[rows, f])[:-1]:
                left = rows[x[rows, f] <= cut]
                gl, hl, gt, ht = g[left].sum(), h[left].sum(), g[rows].sum(), h[rows].sum()
                best = max(best, (gl**2 / (hl + 1) + (gt - gl) ** 2 / (ht - hl + 1), f, float(cut)))
        return best[1:]

    trees, scores, everyone = [], np.zeros(len(y)), np.arange(len(y))
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-scores))
        g, h = y - p, p * (1 - p)
        feature, cut = best_split(g, h, everyone)
        branches = []
        for rows in (everyone[x[:, feature] <= cut], everyone[x[:, feature] > cut]):
            f, c = best_split(g, h, rows)
            values = []
            for leaf in (rows[x[rows, f] <= c], rows[x[rows, f] > c]):
                values.append(float(rate * g[leaf].sum() / (h[leaf].sum() + 1)))
                scores[leaf] += values[-1]
            branches.append((f, c, *values))
        trees.append((feature, cut, *branches))
    return trees


def score(trees: list[tuple], x: list[Column]) -> Column:
    """The trees' summed log-odds as one expression."""
    total = F.lit(0.0)
    for feature, cut, *branches in trees:
        low, high = (F.when(x[f] <= c, F.lit(a)).otherwise(F.lit(b)) for f, c, a, b in branches)
        total = total + F.when(x[feature] <= cut, low).otherwise(high)
    return total


def fit(spark: SparkSession, lines: int = TRAINING_LINES, seed: int = 5) -> tuple[list[tuple], float]:
    """The trees, fitted on half of ``lines`` made-up candidates, and the threshold from the other half.

    The threshold is the least score from which on PRECISION of the held-out
    candidates are personal data.
    """
    rows = spark.createDataFrame(made_up_candidates(lines, seed), "kind int, match string, before string, personal int")
    seen = features(0, F.col("match"), F.col("before"))
    seen[0] = F.col("kind").cast("double")
    table = np.array(rows.select(*seen, "personal").collect(), float)  # ``lines`` rows at most
    half = len(table) // 2
    trees = boost(table[:half, :-1], table[:half, -1])
    held = table[half:]
    scores = np.array([
        sum((b := t[2] if r[t[0]] <= t[1] else t[3])[2 if r[b[0]] <= b[1] else 3] for t in trees) for r in held
    ])
    order = np.argsort(-scores, kind="stable")
    precision = np.cumsum(held[order, -1]) / np.arange(1, len(held) + 1)
    last_of_score = np.append(np.diff(scores[order]) != 0, True)  # equal scores stand or fall together
    enough = np.flatnonzero((precision >= PRECISION) & last_of_score)
    return trees, float(scores[order[enough[-1]]]) if len(enough) else math.inf


def find(docs: DataFrame) -> DataFrame:
    """Personal data in every whole text: doc_id, base and more, arrays of (start, kind, end).

    ``base`` holds the pattern matches, kinds numbered as in KINDS; ``more`` the
    selected candidates that touch none of them, as kind 4; of those that
    overlap, a well-formed number goes before a long group of digits, then the
    best score counts. A null or empty
    text has neither.
    """
    trees, threshold = fit(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    none = F.array().cast("array<struct<start:int,kind:int,end:int>>")
    columns = {f"found_{kind}": spans(F.col("text"), pattern) for kind, pattern in PATTERNS.items()}
    columns |= {f"candidates_{n}": spans(F.col("text"), pattern) for n, pattern in enumerate(CANDIDATES)}
    found = docs.select(docs["doc_id"], text.alias("text")).withColumns(columns)

    def valid(number: int, kind: str) -> Column:
        kept = F.filter(f"found_{kind}", lambda s: is_valid(kind, s["match"]))
        return F.coalesce(F.transform(kept, lambda s: _span(s, number)), none)

    def scored(number: int) -> Column:
        def rated(s: Column) -> Column:
            start = F.greatest(s["start"] - CONTEXT, F.lit(0))
            before = F.substring(F.col("text"), start + 1, s["start"] - start)
            value = score(trees, features(CANDIDATE_KINDS[number], s["match"], before))
            return F.struct(F.lit(number == 0).alias("loose"), (-value).alias("rank"), s["start"].alias("start"), s["end"].alias("end"))

        free = F.filter(f"candidates_{number}", lambda s: ~F.exists("base", lambda b: _overlap(b, s)))
        empty = F.array().cast("array<struct<loose:boolean,rank:double,start:int,end:int>>")
        return F.coalesce(F.filter(F.transform(free, rated), lambda s: s["rank"] <= -threshold), empty)

    def add_free(kept: Column, s: Column) -> Column:
        taken = F.exists(kept, lambda k: _overlap(k, s))
        return F.when(taken, kept).otherwise(F.concat(kept, F.array(_span(s, len(KINDS)))))

    based = found.withColumn("base", F.array_sort(F.concat(*[valid(n, k) for n, k in enumerate(KINDS)])))
    ranked = based.withColumn("ranked", F.sort_array(F.concat(*[scored(n) for n in range(len(CANDIDATES))])))
    return ranked.select("doc_id", "base", F.aggregate("ranked", none, add_free).alias("more"))


def _overlap(a: Column, b: Column) -> Column:
    return (a["start"] < b["end"]) & (b["start"] < a["end"])


def _span(s: Column, kind: int) -> Column:
    return F.struct(s["start"].alias("start"), F.lit(kind).alias("kind"), s["end"].alias("end"))


def _of_kind(number: int) -> Callable[[Column], Column]:
    return lambda s: s["kind"] == number


def span_text(found: Column) -> Column:
    """Spans as kind:start:end, comma-joined by start, then kind."""
    names = F.array(*[F.lit(k) for k in (*KINDS, "other")])

    def written(s: Column) -> Column:
        return F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))

    return F.array_join(F.transform(F.sort_array(found), written), ",")


def find_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document.

    Returns doc_id, n_email, n_ip, n_card, n_phone, base_sha256 (of the pattern
    spans) and spans, which adds the selected candidates as kind ``other``. An
    empty table gives no rows.
    """
    found = find(common.read_table(spark, tables_dir, "documents"))
    counts = [
        F.size(F.filter("base", _of_kind(n))).cast("long").alias(f"n_{kind}")
        for n, kind in enumerate(KINDS)
    ]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(span_text(F.col("base")), 256).alias("base_sha256"),
        span_text(F.concat("base", "more")).alias("spans"),
    )
