"""Removal of long passages that earlier documents already hold (seed and extend).

Every window of ``window`` words has an anchor: the least code among its runs of
``anchor`` words. Equal windows have equal anchors, so documents that share a passage
meet on its anchors (the seeds). Neighbouring windows with one anchor form a stretch,
which reaches both ways from the anchor as far as it is the least. Stretches that are
equal as a whole are settled at once; where a match ends inside a stretch, its windows
are compared one by one. Matching windows that overlap make up the maximal repeats.
No step pairs the documents that share a passage: each looks up the first holder.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopframe.llm.words import Runs, hashed_words, schema_with, signed
from shopframe.session import ensure_work_dir

WINDOW, ANCHOR = 50, 20


def _sliding_least(x: np.ndarray, width: int) -> np.ndarray:
    """Least of each ``width`` neighbours, by doubling."""
    n, reach = len(x) - width + 1, 1
    while 2 * reach <= width:
        x = np.minimum(x[:-reach], x[reach:])
        reach *= 2
    return np.minimum(x[:n], x[width - reach : width - reach + n])


def _stretches(batch: pa.RecordBatch, window: int, anchor: int) -> Iterator[pa.RecordBatch]:
    """anchor, content, doc_id, first (word) and n (windows) of every stretch."""
    ids = batch["doc_id"].to_numpy(zero_copy_only=False)
    for words in hashed_words(batch["text"]):
        total = len(words.hashes)
        if total < window:
            continue
        at = np.arange(total - anchor + 1)
        least = _sliding_least(Runs(words.hashes).codes(at, at + anchor), window - anchor + 1)
        text = np.repeat(np.arange(len(words.counts)), words.counts)
        whole = np.flatnonzero(text[: total - window + 1] == text[window - 1 :])
        if not len(whole):
            continue
        new = np.flatnonzero(
            np.concatenate([[True], (np.diff(whole) > 1) | (np.diff(least[whole]) != 0) | (np.diff(text[whole]) > 0)])
        )
        first, n = whole[new], np.diff(np.append(new, len(whole)))
        yield pa.record_batch(
            {
                "anchor": signed(least[first]),
                "content": signed(Runs(words.hashes).codes(first, first + n + window - 1, 1)),
                "doc_id": ids[words.first + text[first]],
                "first": (first - words.bounds[text[first]]).astype(np.int32),
                "n": n.astype(np.int32),
            }
        )


def _windows(batch: pa.RecordBatch, window: int) -> Iterator[pa.RecordBatch]:
    """code, check, doc_id and first (word) of every window in the stretches of the column ``open``."""
    ids = batch["doc_id"].to_numpy(zero_copy_only=False)
    opened = batch["open"].to_pylist()
    for words in hashed_words(batch["text"]):
        runs = Runs(words.hashes)
        first, owner = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for i in range(len(words.counts)):
            for stretch in opened[words.first + i]:
                first.append(words.bounds[i] + stretch["first"] + np.arange(stretch["n"]))
                owner.append(np.full(stretch["n"], i))
        first, owner = np.concatenate(first), np.concatenate(owner)
        yield pa.record_batch(
            {
                "code": signed(runs.codes(first, first + window)),
                "check": signed(runs.codes(first, first + window, 1)),
                "doc_id": ids[words.first + owner],
                "first": (first - words.bounds[owner]).astype(np.int32),
            }
        )


def _cut(batch: pa.RecordBatch, added: tuple[str, ...]) -> pa.RecordBatch:
    """Replace text by its words outside ``repeats``, joined by single spaces."""
    texts, n_words, n_removed = [], [], []
    for text, repeats in zip(batch["text"].to_pylist(), batch["repeats"].to_pylist(), strict=True):
        words = (text or "").encode().split()
        kept, at = [], 0
        for repeat in sorted(repeats or [], key=lambda r: r["first"]):
            kept += words[at : repeat["first"]]
            at = max(at, repeat["last"])
        kept += words[at:]
        texts.append(b" ".join(kept).decode())
        n_words.append(len(words))
        n_removed.append(len(words) - len(kept))
    new = {"text": pa.array(texts, pa.string()), added[0]: pa.array(n_words, pa.int64()), added[1]: pa.array(n_removed, pa.int64())}
    names = [n for n in batch.schema.names if n not in ("repeats", *added)] + list(added)
    return pa.record_batch([new[n] if n in new else batch[n] for n in names], names=names)


def repeated_passages(docs: DataFrame, window: int = WINDOW, anchor: int = ANCHOR) -> DataFrame:
    """doc_id, first and last (exclusive) word of runs whose every window starts in an earlier document."""
    # The same filtered columns as in drop_repeated_passages, so that Spark shuffles the texts once.
    texts = docs.select("doc_id", "text").where("doc_id is not null")
    ensure_work_dir(docs.sparkSession)
    stretches = texts.mapInArrow(
        lambda batches: (out for b in batches for out in _stretches(b, window, anchor)),
        "anchor long, content long, doc_id long, first int, n int",
    )
    shared = (
        stretches.groupBy("anchor")
        .agg(*(f(c).alias(f"{f.__name__}_{c}") for f in (F.min, F.max) for c in ("doc_id", "content")))
        .where("min_doc_id < max_doc_id")
        .select("anchor", (F.col("min_content") < F.col("max_content")).alias("several"))
    )
    seeds = stretches.join(shared, "anchor").checkpoint()
    holders = seeds.groupBy("anchor", "content").agg(F.min("doc_id").alias("holder"))
    seeds = (
        seeds.join(holders, ["anchor", "content"])
        .where("holder < doc_id or several")
        .select("doc_id", "first", "n", (F.col("holder") < F.col("doc_id")).alias("settled"))
    )
    opened = seeds.where("not settled").groupBy("doc_id").agg(F.collect_list(F.struct("first", "n")).alias("open"))
    windows = texts.join(opened, "doc_id").mapInArrow(
        lambda batches: (out for b in batches for out in _windows(b, window)), "code long, check long, doc_id long, first int"
    )
    holders = windows.groupBy("code", "check").agg(F.min("doc_id").alias("holder"), F.max("doc_id").alias("latest")).where("holder < latest")
    single = windows.join(holders, ["code", "check"]).where("holder < doc_id")
    return seeds.where("settled").select("doc_id", "first", (F.col("first") + F.col("n") + window - 1).alias("last")).unionByName(
        single.select("doc_id", "first", (F.col("first") + window).alias("last"))
    )


def drop_repeated_passages(docs: DataFrame, window: int = WINDOW, anchor: int = ANCHOR) -> DataFrame:
    """``docs`` without passages of ``window`` or more words that start in a document with a smaller doc_id.

    Words are runs of characters other than ASCII white space. ``text`` becomes the kept
    words joined by one space; n_words and n_removed are added (and replaced if there).
    Windows are judged on the input alone. The first document that holds a passage keeps
    it, also where it repeats the passage itself. Null and empty texts give an empty text.
    A doc_id that names several texts is judged as one document; texts without one stay whole.
    """
    added = ("n_words", "n_removed")
    repeats = repeated_passages(docs, window, anchor).groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("repeats"))
    rows = docs.drop(*added, "repeats").where("doc_id is not null").join(repeats, "doc_id", "left")
    unnamed = docs.drop(*added, "repeats").where("doc_id is null").withColumn("repeats", F.lit(None).cast(repeats.schema["repeats"].dataType))
    rows = rows.unionByName(unnamed)
    return rows.mapInArrow(
        lambda batches: (_cut(b, added) for b in batches), schema_with(rows.drop("repeats"), n_words="long", n_removed="long")
    )
