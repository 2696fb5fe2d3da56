"""Document quality with hierarchical empirical Bayes priors from sites.

A classifier reads each document; its evidence is combined with how good the document's host
and the path below it are. A path's rate is shrunk toward its host's and a host's toward the
rate of all documents, the more the fewer documents it has. How strongly follows from how
much hosts differ, and all rates come from grouped sums.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carads.llm.decision_lists import COUNTS, _counts
from carads.llm.words import texts, word_hashes
from carads.session import reliable_checkpoint

#: Labelled documents that the classifier is trained on, at most.
LABELLED_ROWS = 10_000
#: Hashed words that the classifier looks for, at most.
TELLING_WORDS = 300
#: Bytes at the start of a word that are looked for too, as languages inflect its end.
STEM = 4

_BUCKETS = 1 << 18
#: ASCII signs as spaces, so that a word is the same one before a comma.
_LETTERS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


@dataclass(frozen=True)
class TextModel:
    """Logistic regression on text statistics and the presence of telling words."""

    words: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    def log_odds(self, measures: np.ndarray, words: list[np.ndarray]) -> np.ndarray:
        present = np.array([np.isin(self.words, w) for w in words], dtype=float).reshape(len(words), len(self.words))
        rows = np.hstack([np.ones((len(words), 1)), np.clip((measures - self.centre) / self.scale, -5, 5), present])
        return np.clip(rows @ self.weights, -20, 20)


def _features(text: bytes) -> tuple[list[float], np.ndarray]:
    counts = dict(zip(COUNTS, _counts(text)))
    words = max(counts["n_words"], 1)
    measures = [np.log1p(counts["n_words"]), counts["word_chars"] / words, counts["n_dup_lines"] / max(counts["n_lines"], 1)]
    measures += [counts[name] / words for name in ("n_symbols", "n_repeat_words", "n_capitals", "n_marks", "n_distinct", "n_top_word")]
    plain = text.translate(_LETTERS)
    hashes = np.concatenate([word_hashes(plain, lower=True), word_hashes(plain, lower=True, first=STEM)])
    return [float(m) for m in measures], np.unique(hashes % np.uint64(_BUCKETS)).astype(np.int64)


def train(measures: np.ndarray, words: list[np.ndarray], good: np.ndarray, telling: int = TELLING_WORDS, steps: int = 400) -> TextModel:
    """Fit the classifier; words count if good and bad documents differ clearly in using them."""
    sizes = [np.bincount(np.concatenate([w for w, g in zip(words, good) if g == side] or [np.zeros(0, int)]), minlength=_BUCKETS)
             for side in (0, 1)]
    n0, n1 = max((good == 0).sum(), 1), max((good == 1).sum(), 1)
    share = (sizes[0] + sizes[1]) / (n0 + n1)
    apart = np.abs(sizes[0] / n0 - sizes[1] / n1) / np.sqrt(np.maximum(share * (1 - share), 1e-9) * (1 / n0 + 1 / n1))
    best = np.argsort(-apart, kind="stable")[:telling]
    model = TextModel(np.sort(best[apart[best] > 5]), measures.mean(axis=0), measures.std(axis=0) + 1e-6, np.zeros(0))
    rows = np.hstack([np.ones((len(good), 1)), np.clip((measures - model.centre) / model.scale, -5, 5),
                      np.array([np.isin(model.words, w) for w in words], dtype=float).reshape(len(words), len(model.words))])
    weights, penalty = np.zeros(rows.shape[1]), np.full(rows.shape[1], 1e-3)
    penalty[0] = 0
    for _ in range(steps // 20):  # Newton's method
        p = 1 / (1 + np.exp(-np.clip(rows @ weights, -20, 20)))
        slope = rows.T @ (p - good) / len(good) + penalty * weights
        curve = (rows * (p * (1 - p))[:, None]).T @ rows / len(good) + np.diag(penalty + 1e-6)
        weights = weights - np.linalg.solve(curve, slope)
    return TextModel(model.words, model.centre, model.scale, weights)


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [_features(text) for text in texts(batch.column("text"))]
        yield pa.RecordBatch.from_arrays([batch.column("good"), pa.array([m for m, _ in found], pa.list_(pa.float64())),
                                          pa.array([w for _, w in found], pa.list_(pa.int64()))], ["good", "measures", "words"])


def _scored(batches: Iterator[pa.RecordBatch], model: TextModel) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            measures, words = zip(*map(_features, texts(batch.column("text"))))
            odds = model.log_odds(np.array(measures), list(words))
            yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in ("doc_id", "host", "path")), pa.array(odds)],
                                             ["doc_id", "host", "path", "evidence"])


def classify(docs: DataFrame, labels: DataFrame, host: Column, path: Column, most_labelled: int = LABELLED_ROWS) -> DataFrame:
    """``doc_id, host, path, evidence, host_rate, path_rate, probability, kept`` for every row of ``docs``.

    Good means quality 1 and not toxic in ``labels`` (``doc_id, quality, toxic``); ``kept`` marks
    documents that are probably good. ``path`` is a section of ``host``; null is a value of
    both. A null text counts as empty. Without labelled documents of both kinds there is no
    evidence and everything is kept. The rates are those of the site's other documents, so a site's
    only document gets the rate of all. Rows that repeat a ``doc_id`` are classified separately.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text", host.cast("string").alias("host"), path.cast("string").alias("path"))
    good = (F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)
    known = labels.filter("quality is not null").select(F.col("doc_id").cast("long"), good.cast("int").alias("good"))
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id", "good").limit(most_labelled)
    # The sample has at most most_labelled rows.
    sample = docs.join(F.broadcast(known), "doc_id").select("good", "text").mapInArrow(
        _described, "good int, measures array<double>, words array<long>").toPandas()
    if sample["good"].nunique() == 2:
        model = train(np.array(sample["measures"].tolist()), sample["words"].tolist(), sample["good"].to_numpy())
    else:
        model = TextModel(np.zeros(0, int), np.zeros(9), np.ones(9), np.append(5.0, np.zeros(9)))
    scored = reliable_checkpoint(docs.mapInArrow(lambda b: _scored(b, model), "doc_id long, host string, path string, evidence double"))
    return _with_site_rates(scored)


def _with_site_rates(scored: DataFrame) -> DataFrame:
    p = 1 / (1 + F.exp(-F.col("evidence")))
    paths = reliable_checkpoint(scored.groupBy("host", "path").agg(F.count("*").alias("path_n"), F.sum(p).alias("path_sum")))
    hosts = reliable_checkpoint(paths.groupBy("host").agg(F.sum("path_n").alias("host_n"), F.sum("path_sum").alias("host_sum")))
    n, total = hosts.agg(F.sum("host_n"), F.sum("host_sum")).first()
    rate = min(max((total or 0) / (n or 1), 1e-3), 1 - 1e-3)
    host_strength = _strength(hosts, F.lit(rate), "host")
    hosts = hosts.withColumn("host_rate", (F.col("host_sum") + host_strength * rate) / (F.col("host_n") + host_strength))
    known = hosts.select(F.col("host").alias("site"), "host_n", "host_sum", "host_rate")
    paths = paths.join(known, F.col("host").eqNullSafe(F.col("site"))).drop("site")
    path_strength = _strength(paths, F.col("host_rate"), "path")
    paths = paths.drop("host_rate").withColumnsRenamed({"host": "h", "path": "s"})
    out = scored.join(paths, F.col("host").eqNullSafe(F.col("h")) & F.col("path").eqNullSafe(F.col("s")))
    # What a site says about a document comes from its other documents.
    out = out.withColumn("host_rate", (F.col("host_sum") - p + host_strength * rate) / (F.col("host_n") - 1 + host_strength))
    out = out.withColumn("path_rate", (F.col("path_sum") - p + path_strength * F.col("host_rate")) / (F.col("path_n") - 1 + path_strength))
    prior = F.greatest(F.lit(1e-3), F.least(F.lit(1 - 1e-3), F.col("path_rate")))
    odds = F.col("evidence") + F.log(prior / (1 - prior)) - float(np.log(rate / (1 - rate)))
    probability = 1 / (1 + F.exp(-odds))
    return out.select("doc_id", "host", "path", "evidence", "host_rate", "path_rate", probability.alias("probability"),
                      (probability >= 0.5).alias("kept"))


def _strength(groups: DataFrame, expected: Column, level: str) -> float:
    """Documents that the prior counts for, from how far the groups' rates spread beyond chance."""
    n, total = F.col(f"{level}_n"), F.col(f"{level}_sum")
    chance = F.sum(expected * (1 - expected))
    spread = F.sum(n * (total / n - expected) ** 2)
    chance, spread, rows, count = groups.agg(chance, spread, F.sum(n), F.count("*")).first()
    if not count or not rows:
        return 1.0
    between = max((spread - chance) / rows, 1e-6)
    return float(min(max(chance / count / between, 1.0), 1e4))
