"""Quality scores from a sparse ensemble of rules over text statistics.

Small regression trees are grown on labelled documents; each path from a root to a
node is a conjunctive rule over the statistics. A lasso-penalised logistic regression
keeps few rules. The kept rules become one Spark column expression.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopframe.llm.words import blocks, hashed_words, schema_with, text_bytes

STATISTICS = (
    "n_words", "mean_word", "distinct_share", "top_share", "repeat_share", "upper_share",
    "digit_share", "stop_share", "symbol_share", "line_words",
)
#: Most labelled documents that a model is fitted on; a larger set is thinned by hash.
FIT_ROWS = 20_000

_KINDS = np.zeros((4, 256), np.uint8)
_KINDS[0, 65:91] = 1
_KINDS[1, 48:58] = 1
_KINDS[2, [ord(c) for c in ".,;:"]] = 1
_KINDS[3, [b for b in range(33, 127) if not chr(b).isalnum() and chr(b) not in ".,;:'\"-"]] = 1


def _statistics(texts: pa.Array) -> np.ndarray:
    """A row of STATISTICS for each text; all 0 for null, empty and blank texts."""
    out = np.zeros((len(texts), len(STATISTICS)))
    data, offsets = text_bytes(texts)
    for words, (first, last) in zip(hashed_words(texts), blocks(offsets), strict=True):
        part = data[offsets[first] : offsets[last]]
        edges = offsets[first : last + 1] - offsets[first]
        kinds = [np.diff(np.concatenate([[0], np.cumsum(k[part], dtype=np.int64)])[edges]) for k in _KINDS]
        newlines = np.diff(np.concatenate([[0], np.cumsum(part == 10, dtype=np.int64)])[edges])
        n = words.counts
        of = np.repeat(np.arange(last - first, dtype=np.uint64), n)
        keys = np.sort((of << np.uint64(50)) | (words.hashes >> np.uint64(14)))
        new = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
        runs, owner = np.diff(np.append(new, len(keys))), (keys[new] >> np.uint64(50)).astype(np.int64)
        top = np.zeros(last - first)
        np.maximum.at(top, owner, runs)
        again = (words.hashes[1:] == words.hashes[:-1]) & (of[1:] == of[:-1])
        some, size = np.maximum(n, 1), np.maximum(np.diff(edges), 1)
        rows = (
            n, size / some, np.bincount(owner, minlength=last - first) / some, top / some,
            np.bincount(of[1:][again].astype(np.int64), minlength=last - first) / some,
            kinds[0] / size, kinds[1] / size, kinds[2] / some, kinds[3] / size, n / (newlines + 1),
        )
        out[first:last] = np.where(n > 0, np.stack(rows), 0).T
    return out


def with_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with one double column for each of STATISTICS, taken from the whole text."""
    docs = docs.drop(*STATISTICS)
    schema = schema_with(docs, **dict.fromkeys(STATISTICS, "double"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            new = [pa.array(x) for x in _statistics(batch["text"]).T]
            yield pa.record_batch([*batch.columns, *new], names=[*batch.schema.names, *STATISTICS])

    return docs.mapInArrow(run, schema)


@dataclass
class Rule:
    """A conjunction of (statistic, at most?, value) with its weight."""

    tests: tuple[tuple[str, bool, float], ...]
    weight: float = 0.0

    def holds(self, x: np.ndarray) -> np.ndarray:
        out = np.ones(len(x), bool)
        for name, below, value in self.tests:
            column = x[:, STATISTICS.index(name)]
            out &= column <= value if below else column > value
        return out

    def column(self) -> F.Column:
        out = F.lit(True)
        for name, below, value in self.tests:
            out = out & (F.col(name) <= value if below else F.col(name) > value)
        return out


@dataclass
class RuleModel:
    """Probability of good quality: logistic of the base plus the weights of all rules that hold."""

    base: float
    rules: list[Rule] = field(default_factory=list)

    def score(self) -> F.Column:
        total = F.lit(self.base)
        for rule in self.rules:
            total = total + F.when(rule.column(), rule.weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def grow_rules(x: np.ndarray, y: np.ndarray, trees: int = 24, depth: int = 3, seed: int = 0) -> list[Rule]:
    """Rules from all nodes of boosted trees, each grown on half of the rows."""
    rng, rules, guess = np.random.default_rng(seed), {}, np.full(len(y), y.mean())
    cuts = [np.unique(np.quantile(c, np.linspace(0.02, 0.98, 40))) for c in x.T]
    for _ in range(trees):
        sample = rng.random(len(y)) < 0.5
        names = rng.choice(len(STATISTICS), 6, replace=False)
        nodes = [((), np.ones(len(y), bool))]
        for _ in range(depth):
            below = []
            for tests, inside in nodes:
                rows = inside & sample
                gap, best = (y - guess)[rows], (1e-6, None, None)
                for j in names if rows.sum() >= 20 else ():
                    at = np.searchsorted(cuts[j], x[rows, j])
                    n = np.cumsum(np.bincount(at, minlength=len(cuts[j]) + 1))[:-1]
                    s = np.cumsum(np.bincount(at, gap, len(cuts[j]) + 1))[:-1]
                    fair = (n >= 10) & (len(gap) - n >= 10)
                    gain = np.where(fair, s**2 / np.maximum(n, 1) + (gap.sum() - s) ** 2 / np.maximum(len(gap) - n, 1), 0)
                    gain = gain - gap.sum() ** 2 / len(gap)
                    if gain.max() > best[0]:
                        best = gain.max(), j, cuts[j][gain.argmax()]
                if best[1] is None:
                    guess[inside] += 0.3 * (gap.mean() if len(gap) else 0)
                    continue
                for low in (True, False):
                    rule = Rule((*tests, (STATISTICS[best[1]], low, float(best[2]))))
                    rules[rule.tests] = rule
                    below.append((rule.tests, inside & ((x[:, best[1]] <= best[2]) == low)))
            nodes = below
        for _, inside in nodes:
            if (inside & sample).any():
                guess[inside] += 0.3 * (y - guess)[inside & sample].mean()
    return list(rules.values())


def fit_rules(x: np.ndarray, y: np.ndarray, penalty: float = 2e-3, steps: int = 600) -> RuleModel:
    """Choose and weigh rules by logistic regression with an L1 penalty (accelerated proximal steps)."""
    if len(y) < 40 or y.min() == y.max():
        share = (y.sum() + 1) / (len(y) + 2)
        return RuleModel(float(np.log(share / (1 - share))))
    rules = grow_rules(x, y)
    held = np.stack([r.holds(x) for r in rules], 1).astype(np.float64)
    middle, spread = held.mean(0), np.maximum(held.std(0), 0.02)
    z = np.hstack([(held - middle) / spread, np.ones((len(y), 1))])
    step = 4 * len(y) / np.linalg.norm(z.T @ z, 2)
    w = ahead = np.zeros(z.shape[1])
    t = 1.0
    for _ in range(steps):
        moved = ahead - step * (z.T @ (1 / (1 + np.exp(-(z @ ahead))) - y)) / len(y)
        moved[:-1] = np.sign(moved[:-1]) * np.maximum(np.abs(moved[:-1]) - step * penalty, 0)
        after = (1 + np.sqrt(1 + 4 * t * t)) / 2
        ahead, w, t = moved + (t - 1) / after * (moved - w), moved, after
    weights = w[:-1] / spread
    kept = [Rule(r.tests, float(v)) for r, v in zip(rules, weights, strict=True) if v]
    return RuleModel(float(w[-1] - weights @ middle), kept)


def train(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> RuleModel:
    """Fit a model on ``labels`` (doc_id, quality 0 or 1) and the texts of ``docs``.

    About ``fit_rows`` labelled documents are used at most, chosen by a hash of doc_id. Without labels, or with one class only, every text gets the same score.
    """
    usable = labels.where("doc_id is not null and quality in (0, 1)").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    share = min(1.0, fit_rows / max(usable.count(), 1))
    chosen = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1_000_000 * share))
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = with_statistics(texts).select("doc_id", "quality", *STATISTICS).toPandas().sort_values("doc_id")
    return fit_rules(rows[list(STATISTICS)].to_numpy(), rows["quality"].to_numpy(np.float64))


def score_quality(docs: DataFrame, model: RuleModel) -> DataFrame:
    """``docs`` with ``score``, the probability of good quality, from 0 to 1.

    Null, empty and blank texts share the score of all-zero statistics. Repeated rows
    get equal scores. A column ``score`` in the input is replaced.
    """
    columns = [c for c in docs.columns if c != "score"]
    aside = {c: f"_input_{c}" for c in columns if c in STATISTICS}
    scored = with_statistics(docs.drop("score").withColumnsRenamed(aside)).withColumn("score", model.score()).drop(*STATISTICS)
    return scored.withColumnsRenamed({new: old for old, new in aside.items()}).select(*(F.col(f"`{c}`") for c in columns), "score")
