"""Vector codes against plain loops, on small vectors made up here."""

import math
import random
from hashlib import sha256

import numpy as np

from shopframe.llm import codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string, error string"


def expected(rows):
    kept = [(i, [math.floor(1024 * float(np.float32(x))) for x in v], label) for i, v, label, *_ in rows
            if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort(key=lambda row: (row[0], row[1]))
    size = len(kept[0][1]) // 4
    parts = [[v[p * size : (p + 1) * size] for _, v, _ in kept] for p in range(4)]
    books = [part[:256] for part in parts]
    away = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b, strict=True))
    near = lambda x, book: min((away(x, e), k) for k, e in enumerate(book))
    for _ in range(4):
        for p in range(4):
            chosen = {}
            for x in parts[p]:
                chosen.setdefault(near(x, books[p])[1], []).append(x)
            books[p] = [[sum(c) // len(c) for c in zip(*chosen[k], strict=True)] if k in chosen else e for k, e in enumerate(books[p])]
    digest = sha256(",".join(str(x) for book in books for e in book for x in e).encode()).hexdigest()
    found = [[near(parts[p][i], books[p]) for p in range(4)] for i in range(len(kept))]
    errors = [sum(e for e, _ in f) for f in found]
    total = {}
    for (_, _, label), error in zip(kept, errors, strict=True):
        total[label] = total.get(label, 0) + error
    return sorted((i, "".join(f"{k:02x}" for _, k in f), e, total[label], digest)
                  for (i, _, label), f, e in zip(kept, found, errors, strict=True))


def check(spark, rows):
    got = codes.compress(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert sorted(map(tuple, got)) == expected(rows)


def test_codes_of_made_up_vectors(spark):
    rng = random.Random(1)
    centres = [[rng.gauss(0, 1) for _ in range(8)] for _ in range(20)]
    rows = [(i * 3, [c + rng.gauss(0, 0.2) for c in rng.choice(centres)], rng.choice([None, 1, 1, 2]), "c", "e") for i in range(420)]
    rows += [(5000 + i, rows[0][1], 1, "c", "e") for i in range(30)] + [rows[7]] * 3
    rows += [(1, None, 1, "", ""), (2, [1.0, None] * 4, 1, "", ""), (4, [math.nan] * 8, 1, "", ""), (5, [math.inf] * 8, 2, "", "")]
    rows += [(9001, [3000.0, -3000.0] * 4, None, "", "")]
    check(spark, rows)


def test_few_and_odd_vectors(spark):
    check(spark, [(1, [0.5] * 4, None, "", ""), (2, [0.5] * 4, None, "", ""), (3, [-0.1, 0.0, 9.0, 1.0], 3, "", "")])
    odd = [(None, [1.0, 2.0], 1, "", ""), (1, [], 1, "", ""), (2, [1e30] * 5, None, "", "")]
    assert codes.compress(spark.createDataFrame(odd, SCHEMA)).count() == 3
    assert codes.compress(spark.createDataFrame([], SCHEMA)).count() == 0


def test_nearest_entries_are_exact():
    rng = np.random.default_rng(2)
    for size, spread in ((1, 5), (70, 3), (256, 400)):
        entries, vectors = rng.integers(-spread, spread, (size, 16)), rng.integers(-2 * spread, 2 * spread, (3000, 16))
        away = ((vectors[:, None] - entries[None]) ** 2).sum(-1)
        best, error = codes.Codebook(entries).nearest(vectors)
        assert (best == away.argmin(1)).all() and (error == away.min(1)).all()
