"""Quality rules learned as a decision list from labelled documents.

Sequential covering: a rule is a conjunction of thresholds on text statistics, grown
condition by condition until it covers few good documents, then pruned on rows it has not
seen. What it covers is set aside and the next rule is grown, until no rule is precise
enough. The list becomes one ordered conditional expression that Spark evaluates natively.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carads.llm.words import WHITE_SPACE, texts, window_hashes, word_hashes
from carads.session import reliable_checkpoint

#: Labelled documents that rules are learned from, at most.
LABELLED_ROWS = 20_000

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_marks", "n_distinct", "n_top_word")

#: What conditions compare, in Spark SQL over the counts.
MEASURES = {
    "words": "n_words",
    "word_length": "word_chars / n_words",
    "symbols_per_word": "n_symbols / n_words",
    "repeated_lines": "n_dup_lines / n_lines",
    "repeated_words": "n_repeat_words / n_words",
    "capitals": "n_capitals / word_chars",
    "marks_per_word": "n_marks / n_words",
    "distinct_words": "n_distinct / n_words",
    "commonest_word": "n_top_word / n_words",
}


@dataclass(frozen=True)
class Condition:
    measure: str
    above: bool
    threshold: float

    def holds(self, rows: pd.DataFrame) -> np.ndarray:
        return (rows[self.measure] >= self.threshold if self.above else rows[self.measure] <= self.threshold).to_numpy()

    def column(self) -> Column:
        measure = F.expr(MEASURES[self.measure])
        return measure >= self.threshold if self.above else measure <= self.threshold


Rule = list[Condition]


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the :data:`COUNTS` of every row of ``docs`` (``doc_id``, ``text``; null: all 0).

    ``n_repeat_words`` counts the words inside three-word windows that the text holds twice or
    more, ``n_dup_lines`` the lines with a word that equal an earlier line, and
    ``n_top_word`` the commonest word. Other columns are ignored.
    """
    schema = "doc_id long, " + ", ".join(f"{name} long" for name in COUNTS)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_count, schema)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = np.array([_counts(text) for text in texts(batch.column("text"))], dtype=np.int64).reshape(-1, len(COUNTS))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, rows.T.copy())], ["doc_id", *COUNTS])


def _counts(text: bytes) -> tuple[int, ...]:
    words, raw = word_hashes(text), np.frombuffer(text, np.uint8)
    by_byte = np.bincount(raw, minlength=256)
    characters = len(raw) - by_byte[0x80:0xC0].sum()
    lines = [line for line in text.split(b"\n") if line.strip(WHITE_SPACE)]
    repeated = np.zeros(len(words), dtype=bool)
    if len(words) >= 3:
        _, which, times = np.unique(window_hashes(words, 3), return_inverse=True, return_counts=True)
        starts = np.flatnonzero(times[which] > 1)
        for i in range(3):
            repeated[starts + i] = True
    each = np.unique(words, return_counts=True)[1]
    return (len(words), characters - by_byte[list(WHITE_SPACE)].sum(), by_byte[list(b"#*$%&|<>")].sum(), len(lines) - len(set(lines)),
            repeated.sum(), len(lines), by_byte[65:91].sum(), by_byte[list(b"!?")].sum(), len(each), each.max(initial=0))


def labelled_sample(counts: DataFrame, labels: DataFrame, most: int = LABELLED_ROWS) -> pd.DataFrame:
    """Measures of up to ``most`` labelled documents (drawn by a hash of ``doc_id``) with ``bad`` for quality 0."""
    known = labels.filter("quality is not null").select(F.col("doc_id").cast("long"), (F.col("quality") == 0).alias("bad"))
    drawn = known.orderBy(F.xxhash64("doc_id"), "doc_id", "bad").limit(most)
    measures = [F.coalesce(F.expr(e).cast("double"), F.lit(0.0)).alias(name) for name, e in MEASURES.items()]
    return counts.filter("n_words > 0").join(drawn, "doc_id").orderBy("doc_id", "bad").select(*measures, "bad").toPandas()


def learn_rules(rows: pd.DataFrame, precision: float = 0.95, least: int = 3, most_rules: int = 20, seed: int = 0) -> list[Rule]:
    """Rules that cover ``bad`` rows, in order; no rows, or none bad, give no rule.

    A rule must reach ``precision`` and cover ``least`` bad rows on all rows still open, the
    pruning third included.
    """
    rules: list[Rule] = []
    fold = np.random.default_rng(seed).integers(0, 3, len(rows))
    while len(rules) < most_rules:
        grow, prune = rows[fold > 0], rows[fold == 0]
        if not grow["bad"].any():
            break
        rule = _pruned(_grown(grow), prune)
        covered = _covers(rule, rows)
        bad = int(rows["bad"].to_numpy()[covered].sum())
        if not rule or bad < least or bad < precision * covered.sum():
            break
        rules.append(rule)
        rows, fold = rows[~covered], fold[~covered]
    return rules


def _covers(rule: Rule, rows: pd.DataFrame) -> np.ndarray:
    covered = np.ones(len(rows), dtype=bool)
    for condition in rule:
        covered &= condition.holds(rows)
    return covered


def _grown(rows: pd.DataFrame) -> Rule:
    """Add the condition with the largest information gain until only bad rows are covered."""
    rule: Rule = []
    while len(rule) < len(MEASURES) and not rows["bad"].all():
        bad, base, best = rows["bad"].to_numpy(), np.log2(rows["bad"].mean()), (1e-9, None)
        for measure in MEASURES:
            values = rows[measure].to_numpy()
            order = np.argsort(values, kind="stable")
            cuts = np.flatnonzero(np.diff(values[order]) > 0)
            hits = np.cumsum(bad[order])
            for above in (False, True):
                p, n = (hits[-1] - hits[cuts], len(bad) - 1 - cuts) if above else (hits[cuts], cuts + 1)
                gain = np.where(p > 0, p * (np.log2(np.maximum(p, 1) / n) - base), 0)
                if len(gain) and gain.max() > best[0]:
                    at = cuts[gain.argmax()]
                    best = gain.max(), Condition(measure, above, float(values[order[at : at + 2]].mean()))
        if best[1] is None:
            break
        rule.append(best[1])
        rows = rows[best[1].holds(rows)]
    return rule


def _pruned(rule: Rule, rows: pd.DataFrame) -> Rule:
    """The start of the rule that separates unseen rows best."""
    def worth(size: int) -> float:
        bad = rows["bad"].to_numpy()[_covers(rule[:size], rows)]
        return (2 * bad.sum() - len(bad)) / (len(bad) + 1)

    return rule[: max(range(1, len(rule) + 1), key=worth)] if rule else rule


def verdict(rules: list[Rule]) -> Column:
    """The list as one ordered conditional: true (keep) unless a rule applies."""
    out = None
    for rule in rules:
        applies = rule[0].column()
        for condition in rule[1:]:
            applies &= condition.column()
        out = F.when(applies, F.lit(False)) if out is None else out.when(applies, F.lit(False))
    return F.lit(True) if out is None else out.otherwise(F.lit(True))


def apply_quality_rules(docs: DataFrame, labels: DataFrame, most_labelled: int = LABELLED_ROWS) -> DataFrame:
    """The :data:`COUNTS` of every row of ``docs`` with ``base_failed`` and ``kept``.

    ``base_failed``: fewer than 50 words, or more than half of the words repeat (so null,
    empty and blank texts fail). Other rows are judged by the rules learned from ``labels``
    (``doc_id, quality``); without usable labels they are all kept.
    """
    counts = reliable_checkpoint(text_statistics(docs))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    counts = counts.withColumn("base_failed", failed)
    rules = learn_rules(labelled_sample(counts.filter(~F.col("base_failed")), labels, most_labelled))
    return counts.withColumn("kept", F.when(F.col("base_failed"), F.lit(False)).otherwise(verdict(rules)))
