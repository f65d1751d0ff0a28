import re
from itertools import permutations

from pyspark.sql import functions as F

from finlake.llm.filter_audit import audit_filter_orders, documents_by_failure


def failures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    capitals = len(re.findall("[A-Z]", text))
    return {
        "A": len(words) < 50,
        "B": 100 * len(set(words)) < 65 * len(words),
        "C": 100 * capitals > 5 * len(text),
        "D": bool(re.search(r"[#$%&*|]", text)),
    }


def plain_audit(docs, labels):
    rows = []
    for i, text, source in docs:
        fails = failures(text or "")
        fails["E"] = any((other or "") == (text or "") and j < i for j, other, _ in docs)
        rows.append((source or "", fails, *labels.get(i, (0, 0))))
    expected = {}
    for part in {r[0] for r in rows}:
        removals = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = [r for r in rows if r[0] == part]
            for step, letter in enumerate(order, 1):
                gone = [r for r in left if r[1][letter]]
                left = [r for r in left if not r[1][letter]]
                failing = [r[1] for r in rows if r[0] == part and r[1][letter]]
                removals[letter] += len(gone)
                expected[part, "".join(order), step] = [
                    len(left),
                    len(gone),
                    len(failing) - len(gone),
                    sum(sum(f.values()) == 1 for f in failing),
                    sum(r[2] == 1 for r in gone),
                    sum(r[3] == 1 for r in gone),
                ]
        for (p, order, step), values in expected.items():
            if p == part:
                values.append(removals[order[step - 1]])
    return expected


def audit(docs, labels):
    return audit_filter_orders(documents_by_failure(docs, labels, F.col("source")))


def test_equals_filtering_in_every_order(spark):
    varied = " ".join(f"wörd{i}" for i in range(60))
    texts = [
        varied, varied, varied.upper(), varied + " #", "word " * 70, "WORD " * 70, "WORD| " * 70, "short", "Short", "SHORT &",
        "", None, "  x\x0by", varied, "short", varied.upper() + "|", " ".join(f"w{i}" for i in range(49)), "long text " * 250_000,
    ]
    docs = [(i * 3 % 19, text, (None, "", "a", "b", "a")[i % 5]) for i, text in enumerate(texts)]
    labels = {i: (i % 2, i % 3 // 2) for i in range(0, 19, 2)} | {3: (None, 1), 6: (1, None), 99: (1, 1)}
    frame = spark.createDataFrame(docs, "doc_id long, text string, source string").withColumn("failed", F.lit("x")).repartition(3)
    marks = spark.createDataFrame([(i, *v) for i, v in labels.items()], "doc_id long, quality int, toxic int")
    found = {(r.part, r.filter_order, r.step): list(r[3:]) for r in audit(frame, marks.union(marks)).collect()}
    assert found == plain_audit(docs, labels)


def test_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b", "s")] * 3 + [(None, "a b", "s")], "doc_id long, text string, source string")
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    first = audit(docs, none).where("filter_order = 'EABCD' and step = 1").collect()
    assert [(r.kept, r.removed) for r in first] == [(1, 3)]
    assert audit(docs.where(F.lit(False)), none).count() == 0
