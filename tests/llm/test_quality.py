from __future__ import annotations

from collections import Counter

from millrace.llm.quality_rules import judge, text_statistics

from .support import WORD, documents, prose


def _expected(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    runs = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    often = Counter(runs)
    inside = {i + k for i, run in enumerate(runs) if often[run] > 1 for k in range(8)}
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"),
            len(lines) - len(set(lines)), len(inside))


def test_statistics_equal_a_plain_count(spark):
    line = prose(1, 12)
    texts = [None, "", " \n\n", "a", "é# $ b\nb\nb \x0b", line, f"{line}\n{line}\n{line}",
             f"{line} x {line} y", "a " * 40, prose(2, 400) + " " + line + " z " + line]
    rows = {r["doc_id"]: r for r in text_statistics(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        assert tuple(rows[i])[3:] == _expected(text), text


def test_outliers_go_and_ordinary_documents_of_any_length_stay(spark):
    texts = [prose(i, 30 + 7 * i) for i in range(300)] + [prose(999, 15_000)]
    junk = [" ".join(f"{w}%%%" for w in prose(i, 80).split()) for i in range(20)]
    docs = documents(spark, [*texts, *junk, "few words", prose(5, 20) * 9, None])
    rows = {r["doc_id"]: r for r in judge(docs).collect()}
    assert len(rows) == len(texts) + len(junk) + 3
    assert all(rows[i]["kept"] for i in range(len(texts)))
    assert not any(rows[i]["kept"] for i in range(len(texts), len(rows)))
    assert [rows[i]["base_failed"] for i in range(len(rows) - 3, len(rows))] == [True] * 3


def test_each_group_decides_what_is_unusual(spark):
    even = [prose(i, 90 + i % 21) for i in range(300)]
    long_words = " ".join(f"{w}xx" for w in prose(2000, 300).split())
    odd = [prose(2001, 6000), long_words]
    kept = {r["doc_id"]: r["kept"] for r in judge(documents(spark, even + odd)).collect()}
    assert [i for i, ok in sorted(kept.items()) if not ok] == [300, 301]


def test_missing_groups_and_no_rows(spark):
    docs = documents(spark, [prose(i, 50) for i in range(4)]).selectExpr(
        "doc_id", "text", "string(null) lang", "if(doc_id = 1, 'b', null) source")
    assert judge(docs.union(docs)).filter("kept").count() == 8
    assert judge(docs.limit(0)).count() == 0
