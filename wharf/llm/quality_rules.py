"""Learned quality rules: an ordered list of readable threshold conditions over text statistics.

Sequential covering learns one rule at a time from labelled documents: a rule
grows by the condition that best separates poor documents from good ones, is
pruned on documents it has not seen, and those it covers are set aside before
the next rule is learned. The list becomes one conditional Spark expression.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wharf.llm.text import map_texts

WHITE = " \t\n\r\x0b\x0c"
SYMBOLS = "#*$%&|<>"
UPPER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
WINDOW = 5
STATISTICS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_upper long, " \
             "n_bars long, n_exclamations long"
FEATURES = {
    "words": "n_words",
    "chars_per_word": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "repeated_share": "n_repeat_words / greatest(n_words, 1)",
    "repeated_lines": "n_dup_lines",
    "upper_share": "n_upper / greatest(word_chars, 1)",
    "bars_per_word": "n_bars / greatest(n_words, 1)",
    "exclamations_per_word": "n_exclamations / greatest(n_words, 1)",
}
#: Too short, or more than a fifth of the words in passages that repeat.
BASE_FAILED = "n_words < 10 or 100 * n_repeat_words > 20 * n_words"
FIT_ROWS = 8_000
MAX_RULES = 12
LEAST_PRECISION = 0.9
LEAST_COVERED = 5


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words that lie in a run of ``window`` words found twice or more in the list."""
    if len(words) <= window:
        return 0
    index: dict[bytes, int] = {}
    codes = np.fromiter((index.setdefault(w, len(index)) for w in words), np.int64, len(words))
    runs = codes
    for k in range(1, window):
        if (int(runs.max()) + 1) * len(index) >= 1 << 62:  # number the runs anew before they outgrow 64 bits
            runs = np.unique(runs, return_inverse=True)[1]
        runs = runs[:-1] * len(index) + codes[k:]
    _, runs, uses = np.unique(runs, return_inverse=True, return_counts=True)
    inside = np.zeros(len(words) + 1, np.int64)
    twice = np.flatnonzero(uses[runs] > 1)
    np.add.at(inside, twice, 1)
    np.add.at(inside, twice + window, -1)
    return int((np.cumsum(inside) > 0).sum())


def text_statistics(text: str) -> tuple[int, ...]:
    """The ``STATISTICS`` of one text; words are runs without ASCII white space."""
    data = text.encode()
    words = data.split()
    lines = [line for line in text.split("\n") if line.strip(WHITE)] if "\n" in text else []
    return (len(words), len(text) - sum(map(text.count, WHITE)), sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)),
            repeated_words(words), len(data) - len(data.translate(None, UPPER)), text.count("|"), text.count("!"))


def with_statistics(docs: DataFrame, keep: list[str], text_col: str = "text") -> DataFrame:
    """The ``keep`` columns and the statistics of each whole text; a null text has none but zeros."""

    def work(texts: list[str]) -> list[pa.Array]:
        return [pa.array(column, pa.int64()) for column in zip(*map(text_statistics, texts))]

    return map_texts(docs, keep, text_col, STATISTICS, lambda: work)


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(self, table: dict[str, np.ndarray]) -> np.ndarray:
        values = table[self.feature]
        return values > self.threshold if self.above else values <= self.threshold

    def sql(self) -> str:
        return f"{FEATURES[self.feature]} {'>' if self.above else '<='} {self.threshold!r}D"


Rule = tuple[Condition, ...]


def covers(rule: Rule, table: dict[str, np.ndarray]) -> np.ndarray:
    return np.logical_and.reduce([c.holds(table) for c in rule])


def grow(table: dict[str, np.ndarray], poor: np.ndarray) -> Rule:
    """Add the condition with the largest information gain until only poor documents are covered."""
    rule: list[Condition] = []
    inside = np.ones(len(poor), bool)
    while poor[inside].any() and not poor[inside].all():
        p0, n0 = poor[inside].sum(), (~poor[inside]).sum()
        best = (0.0, None)
        for name, column in table.items():
            order = np.argsort(column[inside], kind="stable")
            values, p = column[inside][order], np.cumsum(poor[inside][order])
            cut = np.flatnonzero(values[1:] > values[:-1])
            for above in (True, False):
                hits, size = (p0 - p[cut], len(values) - cut - 1) if above else (p[cut], cut + 1)
                gain = hits * (np.log2(np.maximum(hits, 0.5) / size) - np.log2(p0 / (p0 + n0)))
                if len(cut) and gain.max() > best[0] + 1e-9:
                    at = cut[gain.argmax()]
                    best = (float(gain.max()), Condition(name, above, float((values[at] + values[at + 1]) / 2)))
        if best[1] is None:
            break
        rule.append(best[1])
        inside &= best[1].holds(table)
    return tuple(rule)


def prune(rule: Rule, table: dict[str, np.ndarray], poor: np.ndarray) -> tuple[Rule, float]:
    """The leading conditions that separate best on unseen documents, and the share of poor ones they cover there."""
    best, worth, precision = (), -1.0, 0.0
    for size in range(1, len(rule) + 1):
        hit = poor[covers(rule[:size], table)]
        if len(hit) >= LEAST_COVERED and (hit.sum() - (~hit).sum()) / len(hit) > worth:
            best, worth, precision = rule[:size], (hit.sum() - (~hit).sum()) / len(hit), float(hit.mean())
    return best, precision


def learn(table: dict[str, np.ndarray], poor: np.ndarray, max_rules: int = MAX_RULES,
          least_precision: float = LEAST_PRECISION) -> list[Rule]:
    """An ordered list of rules that cover poor documents."""
    rules: list[Rule] = []
    pick = np.random.default_rng(0)
    while len(rules) < max_rules and poor.any():
        held = pick.random(len(poor)) < 1 / 3
        some = lambda where: {k: v[where] for k, v in table.items()}
        rule, precision = prune(grow(some(~held), poor[~held]), some(held), poor[held])
        if not rule or precision < least_precision:
            break
        rules.append(rule)
        rest = ~covers(rule, table)
        table, poor = some(rest), poor[rest]
    return rules


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
        rows: int = FIT_ROWS) -> list[Rule]:
    """Learn rules from at most ``rows`` labelled documents (label 0: poor), picked by a hash of the id.

    Documents that the base rules reject teach nothing and are left out, as are
    labels or documents without a partner. Of several texts with one id, one
    teaches. With no poor example there is no rule.
    """
    picked = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull()) \
        .select(F.col(id_col).alias("id"), (F.col(label_col) == 0).alias("poor")).distinct().orderBy(F.xxhash64("id"), "poor").limit(rows)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(picked), "id")
    found = with_statistics(texts, ["id", "poor"]).where(f"not ({BASE_FAILED})") \
        .select("id", "poor", F.struct(*[F.expr(f"double({e})").alias(n) for n, e in FEATURES.items()]).alias("features")) \
        .groupBy("id", "poor").agg(F.min("features").alias("features")).orderBy(F.xxhash64("id"), "poor").select("poor", "features.*").toPandas()
    return learn({n: found[n].to_numpy() for n in FEATURES}, found["poor"].to_numpy(bool))


def accepted(rules: list[Rule]) -> Column:
    """The rules as one conditional expression over the statistics columns: false at the first rule that fits."""
    cases = " ".join(f"when {' and '.join(c.sql() for c in rule)} then false" for rule in rules)
    return F.expr(f"case {cases} else true end" if rules else "true")


def judge(docs: DataFrame, rules: list[Rule], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Statistics and verdict per document: ``base_failed``, and ``kept`` if neither base nor learned rules reject it.

    Null, empty and blank texts have no words and fail; repeated rows come back repeated.
    """
    return with_statistics(docs, [id_col], text_col).withColumn("base_failed", F.expr(BASE_FAILED)) \
        .withColumn("kept", ~F.col("base_failed") & accepted(rules))


def keep_good(docs: DataFrame, rules: list[Rule], text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that :func:`judge` keeps, with all their columns."""
    keep = [F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(docs.columns)]
    at = docs.columns.index(text_col)
    found = with_statistics(docs.select(*keep), [f"c{i}" for i in range(len(keep))], f"c{at}")
    return found.where(~F.expr(BASE_FAILED) & accepted(rules)) \
        .select(*[F.col(f"c{i}").alias(c) for i, c in enumerate(docs.columns)])
