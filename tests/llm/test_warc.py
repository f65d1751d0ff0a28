import hashlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from finlake.llm import warc
from finlake.llm.warc import MAGIC, index_warc, reachable, write_warc


@settings(deadline=None, max_examples=60)
@given(st.lists(st.integers(1, 6), min_size=1, max_size=50))
def test_pointer_jumping_follows_the_chain(steps):
    successor = np.minimum(np.arange(len(steps)) + steps, len(steps))
    at, chain = 0, []
    while at < len(steps):
        chain.append(at)
        at = int(successor[at])
    assert np.flatnonzero(reachable(successor, 0)).tolist() == chain


def test_pages_are_read_back(spark, tmp_path):
    # A page that quotes a whole record, with a length of its own, must not be taken for two.
    quoted = f"<pre>{MAGIC}WARC-Type: response\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n</pre>"
    nested = f"a{MAGIC}WARC-Type: response\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n{MAGIC}Content-Length: 0\r\n\r\n\r\n\r\n"
    large = "<p>é𝄞 long\r\n\r\npage</p>" * 60
    rows = [(1, "http://a.b/ c\r\nd", large), (2, None, large), (5, "u", large), (3, "u", quoted), (4, "u", nested)]
    rows += [(6, "u", None), (7, "u", ""), (8, "u", "small"), (9, "u", "small"), (10, "u", quoted * 20), (11, "u", quoted * 20)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 as value")
    write_warc(pages.repartition(2), str(tmp_path / "warc"))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1500")  # records then span splits
    try:
        found = {r.record_id: r for r in index_warc(spark, str(tmp_path / "warc")).collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(found) == len(rows)
    refers = {1: 5, 2: 5, 10: 11}
    for page, _, html in rows:
        r, payload = found[f"<urn:page:{page}>"], (html or "").encode()
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert r.record_type == ("revisit" if page in refers else "response")
        assert r.refers_to == (f"<urn:page:{refers[page]}>" if page in refers else None)


def test_number_of_cores_changes_between_scans(spark, tmp_path, monkeypatch):
    # Every third page quotes a record, so its payload is put together in a second scan.
    quoted = f"{MAGIC}WARC-Type: response\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    rows = [(i, "u", f"page {i} " * 200 + (quoted if i % 3 == 0 else "") + f"end {i}") for i in range(60)]
    write_warc(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1), str(tmp_path / "warc"))

    def stored_then_more_cores(df, label):
        result = store(df, label)
        spark.conf.set("spark.sql.files.minPartitionNum", "23")
        return result

    store = warc.stored
    monkeypatch.setattr(warc, "stored", stored_then_more_cores)
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    spark.conf.set("spark.sql.files.minPartitionNum", "2")
    try:
        found = {r.record_id: r.payload_digest for r in index_warc(spark, str(tmp_path / "warc")).collect()}
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert found == {f"<urn:page:{i}>": hashlib.sha1(html.encode()).hexdigest() for i, _, html in rows}


def test_empty_table(spark, tmp_path):
    write_warc(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path / "none"))
    assert index_warc(spark, str(tmp_path / "none")).count() == 0
