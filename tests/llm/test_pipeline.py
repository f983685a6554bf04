"""All stages of the corpus pipeline over made-up documents: which rows and which texts stay."""

from __future__ import annotations

import random

import corpus_pipeline


def test_rows_and_texts_that_stay(spark, tmp_path):
    draw = random.Random(4)
    vocabulary = ["".join(draw.choices("bcdfgklmnprst", k=3)) + draw.choice("aeiou") for _ in range(400)]
    story = lambda n=60: " ".join(draw.choices(vocabulary, k=n))
    passage = story(40)
    texts = {i: f"Menu of the site\n{story()}" for i in range(60)}
    texts |= {i: f"{story()} you stupid moron" for i in range(100, 130)}  # insults invented for the test
    texts |= {200: texts[0], 201: f"{story(20)} {passage} {story(20)}", 202: None, 203: "", 204: f"{story()} yesterday"}
    rows = [(i, t, "en", "site" if i < 60 else "other", len(t or "")) for i, t in texts.items()]
    rows += [rows[5], (None, story(), None, None, None)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    folder = str(tmp_path)
    spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(100 <= i < 130)) for i in texts], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, passage), (2, "yes"), (3, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")

    result = corpus_pipeline.run(spark, folder)
    assert result.columns == ["block", "position", "epoch", "doc_id", "text", "lang", "source", "n_chars"]
    kept = {r.doc_id: r for r in result.where("epoch = 0").collect()}
    assert result.where("epoch = 0").count() == len(kept)
    assert set(kept) == {*range(60), 202, 204, None}  # 200 repeats 0, and 203 is as empty as 202
    for i in range(60):
        assert kept[i].text == texts[i].split("\n")[1] and kept[i].n_chars == len(kept[i].text)
    assert kept[204].text == texts[204] and kept[None].source is None


def test_an_empty_table_gives_an_empty_one(spark, tmp_path):
    folder = str(tmp_path)
    for name, schema in {
        "documents": "doc_id long, text string, lang string, source string, n_chars long", "labels": "doc_id long, toxic int",
        "benchmark": "item_id long, text string",
    }.items():
        spark.createDataFrame([], schema).write.parquet(f"{folder}/{name}.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0
