import re
from collections import Counter

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from finlake.llm.repetition import measures, repetition_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counted(text):
    """The base counts, by plain loops."""
    words, seen, again = WORD.findall(text), set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            again += line in seen
            seen.add(line)
    runs = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    inside = {i + k for i in range(len(words) - 2) if runs[tuple(words[i : i + 3])] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), again, len(inside)


@settings(deadline=None, max_examples=60)
@given(st.lists(st.text(alphabet="ab é#\n\t\x0b𝄞", max_size=60), min_size=1, max_size=5))
def test_counts_equal_plain_loops(texts):
    found = measures(pa.array(texts))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    assert [tuple(int(found[n][i]) for n in names) for i in range(len(texts))] == [counted(t) for t in texts]


def test_verdicts(spark):
    clean = " ".join(f"word{i}" for i in range(80))
    passage = " ".join(f"again{i}" for i in range(12))
    rows = [
        (1, clean),
        (2, clean + "\n" + " ".join([passage] * 3)),  # 24 of 116 words repeat a passage
        (3, "too short"),
        (4, None),
        (None, ""),
        (1, clean),
    ]
    out = repetition_rules(spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as kept")).collect()
    kept = Counter((r.doc_id, r.base_failed, r.kept) for r in out)
    assert kept == {(1, False, True): 2, (2, False, False): 1, (3, True, False): 1, (4, True, False): 1, (None, True, False): 1}


def test_empty_table(spark):
    assert repetition_rules(spark.createDataFrame([], "doc_id long, text string")).count() == 0
