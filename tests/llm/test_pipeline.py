"""Every stage's decisions take effect, and clean documents come through."""

import random

import corpus_pipeline
from corpus import documents, prose


def test_stages_and_run(spark, tmp_path):
    rng = random.Random(9)
    clean = {i: prose(rng, 120) for i in range(40)}
    item = prose(rng, 25)
    made_up = "password=abcdefgh12345678"  # made up for the test
    rows = [*clean.items(), (50, "too short"), (51, clean[3] + " more"), (52, f"{prose(rng, 40)} {item} {prose(rng, 40)}"), (53, f"{prose(rng, 60)} {made_up} {prose(rng, 60)}"), (54, None)]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(20)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = documents(spark, rows)
    left = {"quality rules": {50, 54}, "near duplicates": {51}, "benchmark decontamination": {52}, "secret scan": set()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        new = stage(spark, docs, str(tmp_path))
        assert new.schema.names == docs.schema.names
        gone = {r[0] for r in docs.select("doc_id").collect()} - {r[0] for r in new.select("doc_id").collect()}
        assert gone == left[name], name
        docs = new
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert made_up not in texts[53] and "[secret]" in texts[53]
    assert all(texts[i] == text for i, text in clean.items())
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r[0] for r in packed.select("doc_id").distinct().collect()} == {*clean, 53}


def test_null_and_repeated_ids(spark, tmp_path):
    rng = random.Random(10)
    one, two, three = (prose(rng, 120) for _ in range(3))
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = documents(spark, [(None, one), (1, two), (1, "too short"), (1, two), (2, three), (None, three)])
    good = corpus_pipeline.keep_good(spark, docs, str(tmp_path))
    assert sorted(r.text for r in good.collect()) == sorted([one, two, two, three, three])
    left = corpus_pipeline.keep_one_of_each_group(spark, good, str(tmp_path))
    assert {(r.doc_id, r.text) for r in left.collect()} == {(None, one), (1, two), (2, three)} and left.count() == 3
