import random

from pyspark.sql import functions as F

from finlake.llm.decontamination import benchmark_items, find_contamination, lay_windows, rare_runs, words


def prose(seed, n):
    pick = random.Random(seed)
    return " ".join(f"w{pick.randrange(4000)}" for _ in range(n))


def test_items_are_found_with_small_changes(spark):
    items = [(i, prose(i, 30 + i)) for i in range(10)] + [(10, "too short"), (11, None), (None, prose(1, 30))]
    changed = items[4][1].split()
    changed[2] = "other"  # three of 30 runs of five words differ
    half = " ".join(items[5][1].split()[:17])
    rows = [
        (1, f"{prose(100, 50)} {items[3][1].upper()}! {prose(101, 50)}", 3),
        (2, items[0][1], 0),
        (3, f"{prose(102, 9)} {' '.join(changed)} {prose(103, 9)}", 4),
        (4, f"{prose(104, 50)} {half} {prose(105, 50)}", None),
        (5, prose(106, 300), None),
        (6, None, None),
        (7, "", None),
        (None, items[0][1], None),
        (2, items[0][1], 0),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, item_id long")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = find_contamination(docs, benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(1, 3), (2, 0), (3, 4)]
    assert all(r.similarity >= 0.8 for r in found)
    assert {r.doc_id: r.first_word for r in found} == {1: 50, 2: 0, 3: 9}


def test_short_question_inside_a_document(spark):
    question = "What is the capital city of France?"
    docs = spark.createDataFrame([(1, f"{prose(1, 50)} {question} {prose(2, 50)}"), (2, prose(3, 90))], "doc_id long, text string")
    found = find_contamination(docs, spark.createDataFrame([(7, question)], "item_id long, text string")).collect()
    assert [(r.doc_id, r.item_id, r.first_word, r.similarity) for r in found] == [(1, 7, 50, 1.0)]


def test_items_whose_end_is_replaced(spark):
    items = [(i, prose(i, 100)) for i in range(60)]  # 86 of 106 runs of five words stay shared
    rows = [(i, f"{prose(200 + i, 20)} {' '.join(text.split()[:90])} {prose(300 + i, 30)}") for i, text in items]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = find_contamination(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(i, i) for i in range(60)]


def test_passage_shared_by_several_items(spark):
    passage = prose(1, 200)
    items = [(i, f"{passage} {prose(10 + i, 10)}") for i in range(5)]
    docs = spark.createDataFrame([(1, f"{prose(2, 50)} {passage} {prose(3, 50)}")], "doc_id long, text string")
    found = find_contamination(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted(r.item_id for r in found) == [0, 1, 2, 3, 4]


def test_equals_every_window_compared_with_every_item(spark):
    pick = random.Random(5)
    items = {i: prose(i, pick.randrange(5, 90)).split() for i in range(60)}
    docs = {}
    for i, item in items.items():
        copy = list(item)
        for _ in range(pick.randrange(4)):
            copy[pick.choice([0, -1, pick.randrange(len(copy))])] = f"x{pick.random()}".replace(".", "")
        docs[i] = prose(500 + i, pick.randrange(30)).split() + copy + prose(600 + i, pick.randrange(30)).split()

    def runs(text):
        return {tuple(text[k : k + 5]) for k in range(len(text) - 4)}

    expected = {}
    for d, text in docs.items():
        for i, item in items.items():
            whole = runs(item)
            windows = [runs(text[at : at + len(item)]) for at in range(len(text) - len(item) + 1) or [0]]
            best = max(len(whole & own) / len(whole | own) for own in windows)
            if best >= 0.8:
                expected[d, i] = round(best, 9)
    table = lambda rows, name: spark.createDataFrame([(i, " ".join(t)) for i, t in rows.items()], f"{name} long, text string")
    found = find_contamination(table(docs, "doc_id"), table(items, "item_id")).collect()
    assert {(r.doc_id, r.item_id): round(r.similarity, 9) for r in found} == expected
    assert 20 < len(expected) < 60


def test_phrase_of_many_items_lays_no_windows(spark):
    phrase = "which of the following is the best answer"
    rows = [(i, f"{phrase} {prose(i, 40)}") for i in range(300)]
    items = benchmark_items(spark.createDataFrame(rows, "item_id long, text string"), "item_id", "text")
    docs = spark.createDataFrame([(1, f"{prose(900, 30)} {phrase} {prose(901, 60)}"), (2, rows[7][1])], "id long, text string")
    windows = lay_windows(docs.select("id", words(F.col("text")).alias("words")), rare_runs(items, 0.8))
    assert [(r.id, r.item_id, r.first_word) for r in windows.collect()] == [(2, 7, 0)]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c d e f")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert find_contamination(docs, none).count() == 0
    assert find_contamination(docs.where("false"), none).count() == 0
