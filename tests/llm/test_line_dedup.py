import random

from finlake.llm.line_dedup import drop_repeated_lines

PASSAGE = "".join(f"Clause number {i} of the shared passage, which goes on. " for i in range(6))


def own(i, n=6):
    return "".join(f"Own sentence {i}-{k} says something else here. " for k in range(n))


def cut(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, removed_lines string")
    out = drop_repeated_lines(docs)
    assert out.columns == ["doc_id", "text", "removed_lines"]
    return out.collect()


def test_later_occurrences_go_and_the_rest_stays(spark):
    rows = [(i, own(i) + PASSAGE + own(i + 100), "x") for i in range(1, 30)]
    rows += [(50, own(50), "x"), (51, "Yes. No. Yes. No. Yes. No.", "x"), (52, own(52) + "\n" + own(52), "x")]
    found = {r.doc_id: r.text for r in cut(spark, rows)}
    assert found[1] == rows[0][1] and found[50] == rows[29][1] and found[51] == rows[30][1]
    assert all(found[i] == own(i) + own(i + 100) for i in range(2, 30))
    assert found[52].count("Own sentence 52-2") == 1


def test_long_lists_of_short_lines_go(spark):
    menu = "Home, News, Shop, Cart, Help, Jobs, Team, Blog, Maps, Mail, "
    found = {r.doc_id: r.text for r in cut(spark, [(i, own(i) + menu + own(i + 10), "x") for i in (1, 2)])}
    assert found == {1: own(1) + menu + own(11), 2: own(2) + own(12)}


def test_no_long_run_without_punctuation_is_left(spark):
    pick = random.Random(3)
    word = lambda: "".join(pick.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(pick.randrange(2, 9)))
    prose = lambda n: " ".join(word() for _ in range(n))
    shared = [prose(60 + 5 * k) for k in range(12)]
    rows = [(i, f"{prose(40)} {shared[i % 12]} {prose(40)}", "x") for i in range(60)]
    rows.append((60, f"{prose(9)}. {shared[0]} {prose(30)}, {shared[1]} {prose(20)}", "x"))
    found = {r.doc_id: r.text.split() for r in cut(spark, rows)}
    seen = set()
    for i, text, _ in rows:
        left = {tuple(found[i][k : k + 50]) for k in range(len(found[i]) - 49)}
        assert not left & seen
        assert found[i][:5] == text.split()[:5] and found[i][-5:] == text.split()[-5:]
        whole = text.split()
        seen |= {tuple(whole[k : k + 50]) for k in range(len(whole) - 49)}


def test_equals_a_plain_search_for_repeated_lines(spark):
    pick = random.Random(4)
    said = [f"Remark {k} is made here and there." for k in range(40)]
    rows = [(i, "".join(pick.choice(said) for _ in range(pick.randrange(25))), "x") for i in range(80)]
    seen, expected = set(), {}
    for i, text, _ in rows:
        own = [f"{line}." for line in text.split(".")[:-1]] + [""]
        gone = set()
        for k in range(len(own) - 2):
            window = tuple(own[k : k + 3])
            gone |= {k, k + 1, k + 2} if window in seen else set()
            seen.add(window)
        expected[i] = "".join(line for k, line in enumerate(own) if k not in gone)
    assert {r.doc_id: r.text for r in cut(spark, rows)} == expected


def test_odd_rows_stay(spark):
    rows = [(1, PASSAGE, "x"), (1, PASSAGE, "x"), (2, PASSAGE, "x"), (None, PASSAGE, "x"), (3, None, "x"), (4, "", None)]
    found = sorted(((r.doc_id, r.text) for r in cut(spark, rows)), key=repr)
    assert found == sorted([(1, PASSAGE), (1, PASSAGE), (2, ""), (None, PASSAGE), (3, None), (4, "")], key=repr)
    assert cut(spark, []) == []
