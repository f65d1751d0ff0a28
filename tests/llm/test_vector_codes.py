import math
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from finlake.llm.vector_codes import CoverTree, squared_distances, vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int"


def plain_codes(rows):
    """Lloyd's rounds with every part compared with every entry, in Python's own whole numbers."""
    rows = sorted((r for r in rows if r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])), key=lambda r: r[:2])
    size = len(rows[0][1]) // 4
    vectors = [[math.floor(1024 * x) for x in r[1]] for r in rows]
    cut = [[v[p * size : (p + 1) * size] for v in vectors] for p in range(4)]
    books = [[*part[:256]] for part in cut]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda book, part: min(range(len(book)), key=lambda i: far(book[i], part))
    for _ in range(4):
        for book, parts in zip(books, cut):
            groups = defaultdict(list)
            for part in parts:
                groups[nearest(book, part)].append(part)
            for i, members in groups.items():
                book[i] = [sum(column) // len(members) for column in zip(*members)]
    digest = sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    found, labels = [], defaultdict(int)
    for i, row in enumerate(rows):
        chosen = [nearest(book, parts[i]) for book, parts in zip(books, cut)]
        error = sum(far(book[c], parts[i]) for book, parts, c in zip(books, cut, chosen))
        labels[row[2]] += error
        found.append((row[0], "".join(f"{c:02x}" for c in chosen), error, row[2]))
    return sorted((i, code, error, labels[label], digest) for i, code, error, label in found)


@pytest.mark.parametrize("spread", [0.01, 0.5])
def test_equals_comparing_everything(spark, spread):
    random = np.random.default_rng(4)
    centres = random.normal(size=(40, 16))
    rows = [(i, (centres[i % 40] + random.normal(size=16) * spread).tolist(), [None, 1, 2][i % 3]) for i in range(700)]
    rows += [(1000 + i, rows[5][1], 7) for i in range(300)]
    rows = [(i, np.float32(v).tolist(), label) for i, v, label in rows]
    rows += [(3, None, 1), (4, [None] * 16, 1), (5, [math.inf] * 16, 2), (6, [math.nan] * 16, None)]
    frame = spark.createDataFrame(rows, SCHEMA).withColumn("code", F.lit("x"))
    expected = plain_codes(rows)
    for tasks in (1, 5):
        assert sorted(map(tuple, vector_codes(frame.repartition(tasks)).collect())) == expected


def test_a_tree_assigns_as_plain_comparison_does():
    random = np.random.default_rng(9)
    for n, spread in ((1, 3), (9, 1), (200, 2), (500, 40), (500, 1000)):
        points = random.integers(-spread, spread, size=(n, 3)).astype(float)
        entries = random.integers(-spread, spread, size=(20, 3)).astype(float)
        tree = CoverTree.unpack(CoverTree.build(points).pack())
        assert sorted(tree.order) == list(range(n)) and (tree.points == points[tree.order]).all()
        nearest, sums = tree.assign(entries)
        assert (nearest == squared_distances(tree.points, entries).argmin(1)).all()
        assert all((sums[e, 1:] == tree.points[nearest == e].sum(0)).all() for e in range(20))


def test_few_vectors_other_lengths_and_none(spark):
    rows = [(1, [0.5] * 4, 1), (1, [0.5] * 4, 1), (2, [0.5] * 8, 1), (None, [9000.0] * 4, None), (3, [], 2)]
    found = vector_codes(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.vec_id or 0, r.code, r.error) for r in found) == [(0, "02020202", 0), (1, "00000000", 0), (1, "00000000", 0)]
    assert vector_codes(spark.createDataFrame([(1, None, 1)], SCHEMA)).count() == 0
    with pytest.raises(ValueError):
        vector_codes(spark.createDataFrame([(1, [0.5] * 6, 1)], SCHEMA))
