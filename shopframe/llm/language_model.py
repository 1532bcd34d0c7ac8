"""Log-likelihood of whole texts under word counts and under a gated recurrent network."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopframe.llm import gated_network as net
from shopframe.llm.words import Words, hashed_words, signed
from shopframe.session import ensure_work_dir

#: Most frequent words, which the network knows and whose counts every task holds; the counts of others are joined.
FREQUENT = 1 << 16
#: Leading bits by which frequent words are looked up; a few times as many values as there are words.
LEAD = 18
#: The word number of the end of a text.
END = np.int64(0x1E57)
#: Words in a training piece; the network learns from every piece of every text.
PIECE = 128
#: How word numbers are stored in the pieces.
NUMBER = np.int32
#: Training pieces per shard and round. Shards learn side by side, then their weights are averaged.
SHARD_PIECES, MOST_SHARDS, ROUNDS = 16384, 1024, 3
#: Weights are averaged in slices of so many numbers, each slice by one task. Shards send what they changed, in half precision.
SLICE, CHANGE = 1 << 15, np.float16
#: What is known of a whole text when its words have been read; null in the rows of its rarer words.
WHOLE = pa.struct([("n_tokens", pa.int64()), ("n_known", pa.int64()), ("base", pa.float64()), ("score", pa.float64())])


@dataclass
class LanguageModel:
    """Counts of the training words and the trained network."""

    counts: DataFrame
    total: int
    distinct: int
    frequent: np.ndarray
    frequent_counts: np.ndarray
    numbers: np.ndarray
    rare_total: int
    weights: net.Weights

    def with_counts_only(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "counts"}


def _tokens(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Word codes with an END after each text, and the texts' new bounds."""
    bounds = words.bounds + np.arange(len(words.bounds))
    codes = np.full(bounds[-1], END)
    inside = np.ones(len(codes), bool)
    inside[bounds[1:] - 1] = False
    codes[inside] = signed(words.hashes)
    return codes, bounds


class _Finder:
    """Finds codes in a sorted array, from where codes with the same leading bits begin."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.begin = np.searchsorted(self._lead(codes), np.arange(1 << LEAD))
        self.most = int(np.diff(self.begin, append=len(codes)).max())

    @staticmethod
    def _lead(codes: np.ndarray) -> np.ndarray:
        return (codes >> np.int64(64 - LEAD)) + np.int64(1 << (LEAD - 1))

    def __call__(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The position of each code, and whether it is there at all."""
        if not len(self.codes):
            return np.zeros(len(codes), np.int64), np.zeros(len(codes), bool)
        at = self.begin.take(self._lead(codes))
        for _ in range(self.most - 1):
            at += self.codes.take(at, mode="clip") < codes
        at = np.minimum(at, len(self.codes) - 1)
        return at, self.codes.take(at) == codes


def count_words(docs: DataFrame) -> DataFrame:
    """word (code) and n over the whole column ``text``, an end of text counted for each row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [_tokens(words)[0] for words in hashed_words(batch["text"], lower=True)]
            if parts:
                word, n = np.unique(np.concatenate(parts), return_counts=True)
                yield pa.record_batch({"word": word, "n": n})

    return docs.select("text").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _pieces(docs: DataFrame, frequent: np.ndarray, numbers: np.ndarray, rarer: int) -> DataFrame:
    """All texts cut into pieces, as rows of word numbers, dealt in turn to the rounds of training."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, find = 0, _Finder(frequent)
        for batch in batches:
            for words in hashed_words(batch["text"], lower=True):
                codes, bounds = _tokens(words)
                at, known = find(codes)
                number = np.where(known, numbers[at] if len(numbers) else 0, rarer).astype(NUMBER)
                per_text = -(-np.diff(bounds) // PIECE)
                text = np.repeat(np.arange(len(per_text)), per_text)
                first = bounds[text] + PIECE * (np.arange(len(text)) - np.repeat(np.cumsum(per_text) - per_text, per_text))
                # Pieces follow each other without gaps, so their bounds cut the numbers as they are.
                cuts = (np.append(first, bounds[-1]) * number.itemsize).astype(np.int32)
                pieces = pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(cuts), pa.py_buffer(number)])
                yield pa.record_batch({"turn": (seen + np.arange(len(first))) % ROUNDS, "numbers": pieces})
                seen += len(first)

    return docs.select("text").mapInArrow(run, "turn long, numbers binary")


def _flat(weights: net.Weights) -> np.ndarray:
    return np.concatenate([v.ravel() for v in weights.values()])


def _train_network(pieces: DataFrame, weights: net.Weights) -> net.Weights:
    """Rounds of local training on every shard, each followed by averaging."""
    context = pieces.sparkSession.sparkContext
    shards = max(1, min(MOST_SHARDS, round(pieces.count() / (SHARD_PIECES * ROUNDS))))
    shapes = {k: v.shape for k, v in weights.items()}
    for turn in range(ROUNDS):
        shared = context.broadcast(weights)

        def run(batches: Iterator[pa.RecordBatch], shared=shared, turn=turn) -> Iterator[pa.RecordBatch]:
            w, seen = shared.value, 0
            start = _flat(w)
            for batch in batches:
                for at in range(0, batch.num_rows, SHARD_PIECES):
                    rows = [np.frombuffer(x, NUMBER) for x in batch["numbers"][at : at + SHARD_PIECES].to_pylist()]
                    texts = np.full((len(rows), PIECE), -1, NUMBER)
                    for text, row in zip(texts, rows, strict=True):
                        text[: len(row)] = row
                    w, seen = net.train(w, texts, rate=0.01 / (turn + 1), seed=turn), seen + len(rows)
            if seen:
                change = (_flat(w) - start).astype(CHANGE)
                for at in range(0, len(change), SLICE):
                    yield pa.record_batch({"at": [at], "seen": [seen], "flat": pa.array([change[at : at + SLICE].tobytes()], pa.binary())})

        def average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums: dict[int, tuple] = {}
            for batch in batches:
                for at, n, flat in zip(*(batch[c].to_pylist() for c in ("at", "seen", "flat")), strict=True):
                    seen, total = sums.get(at, (0, 0.0))
                    sums[at] = seen + n, total + n * np.frombuffer(flat, CHANGE).astype(np.float64)
            for at, (seen, total) in sums.items():
                yield pa.record_batch({"at": [at], "flat": pa.array([(total / seen).astype(np.float32).tobytes()], pa.binary())})

        # Dealt without a key, so that the pieces of a much repeated text spread over all shards.
        part = pieces.where(F.col("turn") == turn).select("numbers").repartition(shards)
        trained = part.mapInArrow(run, "at long, seen long, flat binary")
        trained = trained.repartition("at").mapInArrow(average, "at long, flat binary").collect()
        if trained:
            flat = _flat(weights) + np.concatenate([np.frombuffer(r.flat, np.float32) for r in sorted(trained, key=lambda r: r["at"])])
            cuts = np.cumsum([int(np.prod(s)) for s in shapes.values()])[:-1]
            weights = {k: x.reshape(s) for (k, s), x in zip(shapes.items(), np.split(flat, cuts), strict=True)}
    return weights


def fit(docs: DataFrame) -> LanguageModel:
    """Learn from the column ``text``: counts of all words, and a network trained across all texts."""
    ensure_work_dir(docs.sparkSession)
    counts = count_words(docs).checkpoint()
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    # Counts above this one belong to about FREQUENT words at most; no task sends more than its part of them.
    least = counts.agg(F.percentile_approx("n", F.lit(1 - FREQUENT / distinct), 100_000)).first()[0] if distinct > FREQUENT else 0
    top = counts.where(F.col("n") > least).toPandas().sort_values(["n", "word"], ascending=[False, True])
    word, n = top["word"].to_numpy(np.int64), top["n"].to_numpy(np.int64)
    order = np.argsort(word)
    # Rarer words share their class's probability by count, one unseen word included.
    rare_total = int(total - n.sum()) + distinct - len(word) + 1
    pieces = _pieces(docs, word[order], order, len(word)).checkpoint()
    weights = _train_network(pieces, net.start_weights(n, rare_total))
    return LanguageModel(counts, total, distinct, word[order], n[order], order, rare_total, weights)


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, n_tokens, n_known, train_tokens, base_score and score of every document.

    Words are runs of characters other than ASCII white space, A-Z lower-cased; the end of
    the text is a token too, so null and empty texts have one. ``base_score`` is the log10
    likelihood under add-one word counts, ``score`` under the network, whose state runs
    through the whole text. Unseen words have count 0. ``doc_id`` must be unique;
    texts without one are left out.
    """
    docs = docs.where("doc_id is not null")
    shared = docs.sparkSession.sparkContext.broadcast(model.with_counts_only())
    space = float(model.total + model.distinct + 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        logs, find = np.log10((m["frequent_counts"] + 1) / space), _Finder(m["frequent"])
        for batch in batches:
            ids = batch["doc_id"].to_numpy(zero_copy_only=False)
            number, sizes = [], []
            base, known = np.zeros(batch.num_rows), np.zeros(batch.num_rows)
            for words in hashed_words(batch["text"], lower=True):
                codes, bounds = _tokens(words)
                n = len(bounds) - 1
                text = np.repeat(np.arange(n), np.diff(bounds))
                at, found = find(codes)
                part = slice(words.first, words.first + n)
                at, owner = at[found], text[found]
                base[part] = np.bincount(owner, logs[at], n)
                known[part] = np.bincount(owner, minlength=n)
                row = np.full(len(codes), len(m["weights"]["input"]) - 1, NUMBER)
                row[found] = m["numbers"][at]
                number.append(row)
                sizes.append(np.diff(bounds))
                # Words outside the shared counts: one row per text and word.
                rare = np.flatnonzero(~found)
                rare = rare[np.lexsort((codes[rare], text[rare]))]
                new = np.flatnonzero(np.concatenate([[True], (np.diff(codes[rare]) != 0) | (np.diff(text[rare]) != 0)])) if len(rare) else rare
                yield pa.record_batch(
                    {
                        "doc_id": ids[words.first + text[rare[new]]], "word": codes[rare[new]],
                        "times": np.diff(np.append(new, len(rare))).astype(np.int64),
                        "whole": pa.nulls(len(new), WHOLE),
                    }
                )
            if not number:
                continue
            sizes = np.concatenate(sizes)
            score = net.score_texts(m["weights"], np.concatenate(number), np.concatenate([[0], np.cumsum(sizes)]))
            whole = [pa.array(x) for x in (sizes, known.astype(np.int64), base, score / np.log(10))]
            yield pa.record_batch(
                {
                    "doc_id": ids, "word": ids, "times": np.zeros(len(ids), np.int64),
                    "whole": pa.StructArray.from_arrays(whole, fields=list(WHOLE)),
                }
            )

    rows = docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, word long, times long, whole struct<n_tokens: long, n_known: long, base: double, score: double>"
    )
    n, times = F.coalesce("n", F.lit(0)), F.col("times")
    return (
        rows.join(model.counts, "word", "left")
        .groupBy("doc_id")
        .agg(
            F.sum("whole.n_tokens").alias("n_tokens"),
            (F.sum("whole.n_known") + F.sum(F.when(n > 0, times).otherwise(0))).alias("n_known"),
            (F.sum("whole.base") + F.sum(times * F.log10((n + 1) / F.lit(space)))).alias("base_score"),
            (F.sum("whole.score") + F.sum(times * F.log10((n + 1) / F.lit(float(model.rare_total))))).alias("score"),
        )
        .withColumn("train_tokens", F.lit(model.total).cast("long"))
    )
