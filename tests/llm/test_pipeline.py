"""Stages keep what they should of an odd little corpus."""

from __future__ import annotations

import pytest
from texts import ODD, prose

corpus_pipeline = pytest.importorskip("corpus_pipeline")


def test_stages_take_effect(spark, tmp_path):
    item, passage = prose(500, 30), prose(501, 45)
    texts = [prose(i, 150) for i in range(12)]
    texts += [texts[0], texts[1] + " end", f"{prose(20, 60)} {item}", f"{prose(21, 90)} {passage}", f"{passage} {prose(22, 90)}", *ODD]
    docs = spark.createDataFrame([(i, t, "xx", "s", 0) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(range(12)) <= set(rows) and not {12, 13, 14, 17, 18, 19} & set(rows)
    assert all(r.exact for r in rows.values())
    assert rows[15].n_chars < len(texts[15]) - len(passage) + 5 and rows[3].n_chars == len(texts[3])


def test_rows_with_equal_or_no_ids_are_judged_one_by_one(spark, tmp_path):
    item = prose(500, 30)
    rows = [(1, prose(1, 90))] * 2 + [(None, prose(2, 90))] * 2 + [(None, prose(3, 90)), (3, prose(3, 90))]
    rows += [(None, f"{prose(4, 60)} {item}"), (5, f"{prose(5, 60)} {item}"), (5, prose(6, 90))]
    docs = spark.createDataFrame([(i, t, "xx", "s", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    left = corpus_pipeline.run(spark, str(tmp_path)).collect()
    expected = [(1, prose(1, 90)), (None, prose(2, 90)), (3, prose(3, 90)), (5, prose(6, 90))]
    assert sorted((r.doc_id or 0, r.n_chars) for r in left) == sorted((i or 0, len(t)) for i, t in expected)


def test_columns_named_like_results_come_back_unchanged(spark, tmp_path):
    names = ["score", "n_words", "decoded", "lang_pred", "n_removed", "place", "exact"]
    docs = spark.createDataFrame([(i, prose(i, 90), "xx", "s", 0) for i in range(4)], "doc_id long, text string, lang string, source string, n_chars long")
    docs = docs.selectExpr("*", *[f"-7 - doc_id as {name}" for name in names])
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, prose(500, 30))], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert len(rows) == 4
    for row in rows:
        assert {row["source_exact" if name == "exact" else name] for name in names} == {-7 - row.doc_id}
        assert row.exact is True and row.n_chars == len(prose(row.doc_id, 90)) and row.lang == "xx"
