"""Merkle proofs against a tree built node by node, on small rows made up here."""

import random
from hashlib import sha256

from pyspark.sql import functions as F

from shopframe.llm import merkle

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, tree string, rank int"


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(doc_id, text, lang, source, n_chars):
    values = [None if v is None else str(v) for v in (doc_id, source, lang, n_chars, text)]
    return h(*("-" if v is None else f"{len(v.encode())}:{v}" for v in values))


def climb(nodes):
    """The root of ``nodes`` and, per node, the (left, right) digests on its way up."""
    paths, above = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, at in zip(paths, above, strict=True):
            run = at - at % 3
            path.append(("".join(nodes[run:at]), "".join(nodes[at + 1 : run + 3])))
        nodes = [h(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)]
        above = [at // 3 for at in above]
    return nodes[0], paths


def expected(rows):
    groups, out = {}, []
    for row in rows:
        groups.setdefault(row[3], []).append((row[0] is not None, row[0] or 0, leaf(*row[:5]), row))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = [climb([g[2] for g in sorted(groups[name], key=lambda g: g[:3])]) for name in names]
    root, upper = climb([t[0] for t in trees])
    for name, (subroot, paths), way in zip(names, trees, upper, strict=True):
        for (*_, own, row), path in zip(sorted(groups[name], key=lambda g: g[:3]), paths, strict=True):
            shown = leaf(row[0], row[1] and row[1].replace("\n", ""), *row[2:5])
            for left, right in path + way:
                shown = h(left, shown, right)
            proof = h(*(left + right for left, right in path + way))
            out.append((row[0], own, subroot, root, proof, shown, shown == root))
    return sorted(out, key=str)


def check(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = merkle.prove_documents(docs, F.translate("text", "\n", "")).collect()
    assert sorted(map(tuple, got), key=str) == expected(rows)


def test_proofs_of_made_up_documents(spark):
    rng = random.Random(3)
    # One source takes more than one record's width, another is a lone leaf; sources may be null or empty.
    sources = ["big"] * 1500 + [None] * 10 + [""] * 4 + ["é", "z"] + [f"s{i % 9}" for i in range(60)]
    rows = [
        (i * 7, rng.choice([None, "", "a\nb", "plain", "ü\n\n" * 20]), rng.choice([None, "en"]), source, rng.choice([None, 5]), "t", 1)
        for i, source in enumerate(sources)
    ]
    rng.shuffle(rows)
    check(spark, rows)


def test_null_and_repeated_doc_ids(spark):
    rows = [(None, "a", None, "s", 1, None, None)] * 2 + [(3, "b\n", "en", "s", 1, None, None)] * 5 + [(3, "c", "en", "s", 1, None, None)]
    check(spark, rows)


def test_one_document_and_none(spark):
    check(spark, [(1, "a\n", "en", None, 2, None, None)])
    assert merkle.prove_documents(spark.createDataFrame([], SCHEMA)).count() == 0
