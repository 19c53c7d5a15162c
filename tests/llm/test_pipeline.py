"""The corpus pipeline over a small table: each stage does its work and keeps the columns."""

from __future__ import annotations

import corpus_pipeline
from tickerlake.llm import language


def run(spark, scratch, docs, items):
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    return corpus_pipeline.run(spark, scratch).collect()


def test_stages_clean_and_encode(documents, spark, prose, scratch):
    item = prose(9, 40)
    # The address is made up.
    texts = [prose(1, 60), prose(1, 60), f"{prose(2, 60)} {item}", f"{prose(3, 60)} me@mail.example", "123 456", None]
    rows = {r.doc_id: r for r in run(spark, scratch, documents(texts), [(1, item)])}
    assert sorted(rows) == [0, 3]
    assert rows[3].text.endswith("[EMAIL]") and rows[0].text == texts[0] and rows[0].ids


def test_empty_table_gives_an_empty_table_with_all_columns(documents, spark, scratch):
    assert run(spark, scratch, documents(["x"]).limit(0), []) == []


def test_null_ids_and_columns_named_like_results(spark, prose, scratch):
    rows = [(None, prose(1, 60), None), (7, prose(2, 60), "en"), (8, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").selectExpr("*", "'old' as ids", "1 as decoded")
    found = {r.doc_id: r for r in run(spark, scratch, docs, [])}
    assert sorted(found, key=str) == [7, None] and all(r.ids[0] != "o" and r.decoded for r in found.values())


def test_missing_languages_are_filled_in(documents):
    english, german = "the cat and the dog of the house ", "der Hund und die Katze auf dem Haus "
    langs = ["en", "de"] * 40 + [None] * 3
    rows = language.in_known_language(documents([english * 3, german * 3] * 40 + [english, german, "123"], langs)).collect()
    assert [r.lang for r in rows] == [*langs[:80], "en", "de"]
