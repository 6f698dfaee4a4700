"""Fill-in-the-middle examples against the rule written out for one text, and back."""

import hashlib
import re

from themeflow.llm import infilling

# Made-up texts, among them some that hold marks, parts of marks, and characters of several bytes.
ODD = [None, "", "a", "é", "<P>", "x <S> y", "<<P", "P>", "<", ">", "ab12 Cd", "größer als 日本語 <M", "á🎈b" * 30, "one two\n" * 500]


def by_hand(doc_id, text):
    text = text or ""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    cut, end = sorted(x % (len(units) + 1) for x in h[:2])
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    prefix, middle, suffix = ("".join(units[a:b]) for a, b in ((0, cut), (cut, end), (end, None)))
    if h[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_examples_equal_the_rule_and_lead_back(spark, tmp_path, monkeypatch):
    rows = [(i, text, "x", "y") for i, text in enumerate(ODD * 25)] + [(3, "é", "x", "y"), (None, "no id", "x", "y")]
    spark.createDataFrame(rows, "doc_id long, text string, output string, made string").repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    found = infilling.infilled_documents(spark, str(tmp_path)).collect()
    sha = lambda text: hashlib.sha256((text or "").encode()).hexdigest()
    expected = []
    for i, text, _, _ in rows:
        *columns, output = by_hand(i, text)
        expected.append((i, *columns, sha(output), sha(text)))
    key = lambda row: tuple(map(str, row))
    assert sorted(map(tuple, found), key=key) == sorted(expected, key=key)
    assert {r["form"] for r in found} == {"plain", "psm", "spm"}


def test_slices_change_nothing(monkeypatch):
    texts = infilling.pa.array(ODD)
    whole = [(a, b, bytes(c), list(d)) for a, b, c, d in infilling.slices(texts)]
    monkeypatch.setattr(infilling, "SLICE_BYTES", 8)
    parts = [(a, b, bytes(c), list(d)) for a, b, c, d in infilling.slices(texts)]
    assert len(whole) == 1 and len(parts) > 5
    assert b"".join(p[2] for p in parts) == whole[0][2] and [p[1] for p in parts[:-1]] == [p[0] for p in parts[1:]]


def test_an_empty_table_gives_an_empty_result(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert infilling.infilled_documents(spark, str(tmp_path)).count() == 0
