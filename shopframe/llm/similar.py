"""Documents whose sets of word n-grams are alike (Jaccard), through a token-group matrix.

Documents with equal sets are taken as one. The others are brought into groups of
similar documents: a set is cut into parts by its n-grams' hashes, one part more than
two linked sets can differ in, so linked sets have a whole part in common and meet in
its group. Sketches of the sets then tell which members are too far from all others;
only the rest are compared as texts. Within a group, small bunches of neighbours are stored as the union of
their n-grams (the matrix). The overlap of a document with a union bounds its
similarity to every member; only bunches whose bound reaches the threshold are opened
and compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shopframe.llm.components import components
from shopframe.llm.joins import join_groups, written
from shopframe.llm.words import Runs, hashed_words, mix, signed

#: A set's n-grams carry 50 bits of hash beside the number of their text in its block.
_HASH_BITS = np.uint64(14)
#: Mean texts of one side of a comparison task, and of a bunch in the matrix.
GROUP_BLOCK, BUNCH = 768, 16
#: Columns of the comparison matrix in memory at a time.
COLUMNS = 4096


def _sets(texts: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First text of a block, number of distinct n-grams of its texts, and these (50 bits), by text and value."""
    for words in hashed_words(texts, lower=True):
        n, ends = words.counts, words.bounds[1:]
        per_text = np.where(n >= size, n - size + 1, np.minimum(n, 1))
        text = np.repeat(np.arange(len(n)), per_text)
        first = words.bounds[text] + np.arange(len(text)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
        codes = Runs(words.hashes).codes(first, np.minimum(first + size, ends[text]))
        keys = np.sort((text.astype(np.uint64) << np.uint64(50)) | (codes >> _HASH_BITS))
        keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])] if len(keys) else keys
        counts = np.diff(np.searchsorted(keys, np.arange(len(n) + 1, dtype=np.uint64) << np.uint64(50)))
        yield words.first, counts, keys & np.uint64((1 << 50) - 1)


def _sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    ends = np.cumsum(counts)
    sums = np.concatenate([[np.uint64(0)], np.cumsum(values, dtype=np.uint64)])
    return sums[ends] - sums[ends - counts]


def _sketches(counts: np.ndarray, grams: np.ndarray) -> list[bytes]:
    """Per set, how many n-grams fall in each of 2**k equal ranges of hashes, one or two on average; 255 at most."""
    width = 1 << np.ceil(np.log2(np.maximum(counts, 64) / 2)).astype(np.int64)
    ends = np.cumsum(width)
    at = ((mix(grams) >> np.uint64(32)) * np.repeat(width, counts).astype(np.uint64)) >> np.uint64(32)
    tally = np.bincount(at.astype(np.int64) + np.repeat(ends - width, counts), minlength=int(width.sum()))
    data = np.minimum(tally, 255).astype(np.uint8).tobytes()
    return [data[end - n : end] for n, end in zip(width.tolist(), ends.tolist())]


def may_link(counts: np.ndarray, sketches: list[bytes], percent: int, classes: np.ndarray) -> np.ndarray:
    """Which sets can be linked with one of another class in the group.

    Two sketches never differ by more than the sets do, so no link is ruled out. Sums of
    eight neighbouring ranges tell most pairs apart; only the rest are compared range by range.
    """
    width = min(map(len, sketches))
    fine = np.stack([np.frombuffer(s, np.uint8).reshape(width, -1).sum(1, dtype=np.int16) for s in sketches])
    coarse = fine.reshape(len(fine), -1, 8).sum(2, dtype=np.int16)
    found = np.zeros(len(fine), bool)
    for i in range(len(fine)):
        if not found[i]:
            most = (counts + counts[i]) * (100 - percent)
            near = np.flatnonzero((np.abs(coarse - coarse[i]).sum(1) * (100 + percent) <= most) & (classes != classes[i]))
            near = near[np.abs(fine[near] - fine[i]).sum(1) * (100 + percent) <= most[near]]
            found[near] = True
            found[i] = len(near) > 0
    return found


def _describe(batch: pa.RecordBatch, size: int) -> Iterator[pa.RecordBatch]:
    """doc_id, n_shingles, two codes and the sketch of the whole set."""
    ids = batch["doc_id"].to_numpy(zero_copy_only=False)
    for first, counts, grams in _sets(batch["text"], size):
        codes = [signed(mix(_sums(mix(grams + np.uint64(i)), counts) + counts.astype(np.uint64))) for i in (1, 2)]
        yield pa.record_batch(
            {
                "doc_id": ids[first : first + len(counts)], "n_shingles": counts, "code": codes[0], "check": codes[1],
                "sketch": pa.array(_sketches(counts, grams), pa.binary()),
            }
        )


def size_classes(percent: int, most: int) -> list[tuple[int, int, int]]:
    """(smallest size, parts, spare parts) per class of set sizes.

    Sets of two sizes can be linked only within a class or between neighbours. With D the
    most n-grams by which linked sets of a class or the one below differ, D + 1 parts
    leave one equal part. Spare parts allow for parts that are empty in both sets: a set
    joins groups for empty parts only if it has more of them than that.
    """
    out, low = [], 1
    while low <= most:
        high = max(low, -(-low * 100 // percent) - 1)
        differ = 2 * high * (100 - percent) // (100 + percent)
        spare = 2 + differ // 16
        out.append((low, differ + 1 + spare, spare))
        low = high + 1
    return out


def _parts(batch: pa.RecordBatch, size: int, percent: int, seen: set[int]) -> Iterator[pa.RecordBatch]:
    """part and code (of the whole set) for the parts of every set; a task's later copies of a set are left out."""
    for _, counts, grams in _sets(batch["text"], size):
        whole = mix(_sums(mix(grams + np.uint64(1)), counts) + counts.astype(np.uint64))
        fresh = np.zeros(len(counts), bool)
        fresh[np.unique(whole, return_index=True)[1]] = True
        fresh &= counts > 0
        if seen:
            fresh[fresh] = [w not in seen for w in whole[fresh].tolist()]
        if len(seen) < 1 << 20:
            seen.update(whole[fresh].tolist())
        if not fresh.any():
            continue
        classes = size_classes(percent, int(counts.max()))
        classes.append(size_classes(percent, classes[-1][0] * 100 // percent + 2)[len(classes)])
        lows = np.array([c[0] for c in classes])
        own = np.searchsorted(lows, counts, "right") - 1
        text = np.repeat(np.arange(len(counts)), counts)
        inside = fresh[text]
        text, grams = text[inside], grams[inside]
        mixed = mix(grams)
        for up in (0, 1):
            kind = np.where(fresh, own + up, 0)
            parts = np.array([c[1] for c in classes], np.uint64)[kind]
            spare = np.array([c[2] for c in classes])[kind]
            at = ((grams >> np.uint64(18)) * parts[text]) >> np.uint64(32)
            new = np.flatnonzero(np.concatenate([[True], (text[1:] != text[:-1]) | (at[1:] != at[:-1])]))
            sums = np.add.reduceat(mixed, new)
            label = mix((kind[text[new]].astype(np.uint64) << np.uint64(32)) + at[new])
            codes, owners = [mix(sums + label)], [text[new]]
            full = np.bincount(text[new], minlength=len(counts))
            for i in np.flatnonzero(fresh & (parts.astype(np.int64) - full > spare)):
                # Of the empty parts that two sets share, more than spare ones, the last is never among either's first spare ones.
                empty = np.setdiff1d(np.arange(parts[i], dtype=np.uint64), at[new][text[new] == i])[int(spare[i]) :]
                codes.append(mix((np.uint64(kind[i]) << np.uint64(32)) + empty))
                owners.append(np.full(len(empty), i))
            yield pa.record_batch(
                {"part": signed(np.concatenate(codes)), "code": signed(whole[np.concatenate(owners)])}
            )


def linked(counts: np.ndarray, grams: np.ndarray, percent: int) -> np.ndarray:
    """For each set, the lowest number of a set it reaches by links within the group."""
    n = len(counts)
    owner = np.repeat(np.arange(n), counts)
    values, column, often = np.unique(grams, return_inverse=True, return_counts=True)
    shared = often[column] > 1
    number = np.cumsum(often > 1) - 1
    owner, column = owner[shared], number[column[shared]]
    # Neighbours in a bunch have their least shared n-gram in common or close to it.
    least = np.full(n, len(values))
    np.minimum.at(least, owner, column)
    order = np.argsort(least, kind="stable")
    place = np.empty(n, np.int64)
    place[order] = np.arange(n)
    owner, sizes = place[owner], counts[order].astype(np.float32)
    bunch = np.arange(n) // BUNCH
    starts = np.arange(0, n, BUNCH)
    smallest = np.minimum.reduceat(sizes, starts)
    width = int(often[often > 1].size)
    by_column = np.argsort(column, kind="stable")
    owner, column = owner[by_column], column[by_column]
    cuts = np.searchsorted(column, np.arange(0, width + COLUMNS, COLUMNS))

    def matrices():
        for k in range(len(cuts) - 1):
            x = np.zeros((n, min(COLUMNS, width - k * COLUMNS)), np.float32)
            if x.shape[1]:
                x[owner[cuts[k] : cuts[k + 1]], column[cuts[k] : cuts[k + 1]] - k * COLUMNS] = 1
                yield x

    bound = np.zeros((n, len(starts)), np.float32)
    for x in matrices():
        bound += x @ np.maximum.reduceat(x, starts).T
    # overlap / (a + b - overlap) >= percent / 100, with b the smallest size in the bunch
    open_ = bound * (100 + percent) >= percent * (sizes[:, None] + smallest)
    overlap = np.zeros((n, n), np.float32)
    for x in matrices():
        for b in range(len(starts)):
            rows = np.flatnonzero(open_[:, b])
            if len(rows):
                overlap[rows, starts[b] : starts[b] + BUNCH] += x[rows] @ x[starts[b] : starts[b] + BUNCH].T
    links = (overlap * (100 + percent) >= percent * (sizes[:, None] + sizes)) & open_[:, bunch]
    a, b = np.nonzero(links | links.T)
    label = order.copy()
    while True:
        before = label.copy()
        np.minimum.at(label, a, before[b])
        label = np.minimum(label, label[place[label]])
        if (label == before).all():
            return label[place]


def _first_blocks(groups: DataFrame) -> DataFrame:
    """Blocks (hub, low, high) that hold every set once, in the group with the least hub, and that hub in each."""
    home = groups.groupBy("first").agg(F.min(F.struct("hub", "hub_first")).alias("home")).select("first", "home.*")
    sizes = home.groupBy("hub", "hub_first").agg(F.ceil(F.count("*") / GROUP_BLOCK).cast("int").alias("sides"))
    dealt = join_groups(home.select("first", "hub"), sizes.select("hub", "sides"), "hub")
    low = F.pmod(F.xxhash64("first"), F.col("sides")).cast("int").alias("low")
    hubs = sizes.select("hub", F.explode(F.sequence(F.lit(0), F.col("sides") - 1)).alias("low"), F.col("hub_first").alias("first"))
    blocks = dealt.select("hub", low, "first").unionByName(hubs).distinct()
    return blocks.select("hub", "low", F.lit(0).alias("high"), "first", F.col("first").alias("class"))


def _open_blocks(groups: DataFrame, classes: DataFrame) -> DataFrame:
    """Blocks that bring together the sets of every group that are not in one class yet.

    The members of a group's largest class meet all others, and these meet each other.
    """
    classed = groups.join(classes.select(F.col("node").alias("first"), "component"), "first", "left").select(
        "hub", "first", F.coalesce("component", "first").alias("class")
    )
    sides = lambda n: F.greatest(F.lit(1), F.ceil(n / GROUP_BLOCK)).cast("int")
    sizes = (
        classed.groupBy("hub", "class").agg(F.count("*").alias("n"))
        .groupBy("hub").agg(F.max(F.struct("n", "class")).alias("main"), F.sum("n").alias("n"))
        .where("n > main.n")
        .select("hub", F.col("main.class").alias("main"), sides(F.col("main.n")).alias("mains"), sides(F.col("n") - F.col("main.n")).alias("others"))
    )
    rows = join_groups(classed, sizes, "hub")
    side = lambda n: F.pmod(F.xxhash64("first"), n).cast("int")
    upto = lambda n: F.sequence(F.lit(0), n - 1)
    low, high = F.col("mains"), F.col("others")
    with_main = F.transform(upto(low), lambda i: F.struct(i.alias("low"), side(high).alias("high")))
    with_others = F.transform(
        upto(high), lambda j: F.struct((low + F.least(j, side(high))).alias("low"), F.greatest(j, side(high)).alias("high"))
    )
    places = (
        F.when(F.col("class") == F.col("main"), F.transform(upto(high), lambda j: F.struct(side(low).alias("low"), j.alias("high"))))
        .when(high > 1, F.concat(with_main, with_others)).otherwise(with_main)
    )
    return rows.select("hub", F.explode(places).alias("place"), "first", "class").select("hub", "place.*", "first", "class")


def similar_sets(docs: DataFrame, size: int = 4, percent: int = 85) -> DataFrame:
    """doc_id, n_shingles and component_id of every document.

    A text's set holds its distinct runs of ``size`` words, A-Z lower-cased; a shorter text
    counts as one run. Two documents are linked when their sets' Jaccard similarity is at
    least ``percent`` / 100; component_id is the smallest doc_id reachable by links. Null,
    empty and blank texts have an empty set and no links. No link is lost: candidates come
    from an exact condition, not from samples. ``doc_id`` must be unique; a text without one has
    no component and no part in those of others.

    Every set is compared in one of its groups first. After that only groups whose members are
    still in several classes are opened, so that a large group of near copies is
    not compared pair by pair. Candidates are written before their texts are fetched: Spark
    then knows how many there are and doesn't shuffle all texts for a few.
    """
    def describe(texts: DataFrame) -> DataFrame:
        return texts.mapInArrow(
            lambda batches: (out for b in batches for out in _describe(b, size)),
            "doc_id long, n_shingles long, code long, check long, sketch binary",
        )

    texts = docs.select("doc_id", "text").where("doc_id is not null")
    unnamed = describe(docs.where("doc_id is null").select(F.lit(0).cast("long").alias("doc_id"), "text"))
    sets = describe(texts)
    key = ["code", "check", "n_shingles"]
    found = sets.where("n_shingles > 0").groupBy(*key).agg(F.min("doc_id").alias("first"), F.max("sketch").alias("sketch"))
    distinct = written(found, "sets")

    def all_parts(batches):
        seen: set[int] = set()
        return (out for b in batches for out in _parts(b, size, percent, seen))

    meet = Window.partitionBy("part")
    shared = (
        texts.where("text is not null").mapInArrow(all_parts, "part long, code long")
        .select("code", F.min("code").over(meet).alias("hub"), F.max("code").over(meet).alias("top"))
        .where("hub < top").select("hub", "code").distinct()
    )
    names = distinct.groupBy("code").agg(F.collect_set("first").alias("firsts"))
    hubs = names.select(F.col("code").alias("hub"), F.array_min("firsts").alias("hub_first"))
    groups = written(shared.join(names, "code").join(hubs, "hub").select("hub", "hub_first", F.explode("firsts").alias("first")), "groups")
    block = ["hub", "low", "high"]

    def sift(group: pa.Table) -> pa.Table:
        near = may_link(group["n_shingles"].to_numpy(), group["sketch"].to_pylist(), percent, group["class"].to_numpy())
        return group.select([*block, "first"]).filter(pa.array(near))

    def compare(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        found = [(c, g) for _, c, g in _sets(group["text"].chunk(0), size)]
        label = linked(np.concatenate([c for c, _ in found]), np.concatenate([g for _, g in found]), percent)
        ids = group["first"].to_numpy()
        away = label != np.arange(len(label))
        return pa.table({"a": ids[away], "b": ids[label[away]]})

    def links(blocks: DataFrame) -> DataFrame:
        near = blocks.join(distinct.select("first", "n_shingles", "sketch"), "first").groupBy(*block).applyInArrow(
            sift, "hub long, low int, high int, first long"
        )
        return (
            written(near, "near").join(texts.withColumnRenamed("doc_id", "first"), "first")
            .groupBy(*block).applyInArrow(compare, "a long, b long")
        )

    classes = components(links(_first_blocks(groups)))
    known = classes.select(F.col("node").alias("a"), F.col("component").alias("b"))
    classes = components(known.unionByName(links(_open_blocks(groups, classes))))
    return (
        sets.join(distinct.drop("sketch"), key, "left")
        .join(classes.withColumnRenamed("node", "first"), "first", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "first", "doc_id").alias("component_id"))
        .unionByName(unnamed.selectExpr("cast(null as long) doc_id", "n_shingles", "cast(null as long) component_id"))
    )


def drop_similar(docs: DataFrame, size: int = 4, percent: int = 85) -> DataFrame:
    """``docs`` with one row left of each component, the one with the smallest doc_id.

    Rows are numbered and written once, so a doc_id may be null (it comes last) or repeated.
    """
    rows = written(docs.withColumn("_row", F.monotonically_increasing_id()), "documents")
    sets = similar_sets(rows.select(F.col("_row").alias("doc_id"), "text"), size, percent)
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")
    classes = sets.select(F.col("doc_id").alias("_row"), "component_id").join(rows.select("_row", "doc_id"), "_row")
    best = classes.groupBy("component_id").agg(F.min(place)["_row"].alias("best"), F.count("*").alias("n")).where("n > 1")
    dropped = written(classes.join(best, "component_id").where("_row != best").select("_row"), "dropped")
    return rows.join(dropped, "_row", "left_anti").select(docs.columns)
