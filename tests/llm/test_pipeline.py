"""The five stages in a row, on small invented documents."""

import numpy as np

import corpus_pipeline


def test_stages_keep_clean_documents(spark, tmp_path):
    rng = np.random.default_rng(5)
    sound = {"xx": [f"tha{i}" for i in range(90)], "yy": [f"\u00fcber{i}" for i in range(90)]}
    texts = [(lang, " ".join(rng.choice(sound[lang], 80))) for lang in ["xx", "yy"] * 15]
    leak = " ".join(texts[7][1].split()[20:40])
    texts += [texts[4], ("xx", "123 456"), ("yy", None)]
    rows = [(i, text, lang, f"s{i % 2}", len(text or ""), 0.5, "own") for i, (lang, text) in enumerate(texts)]
    schema = "doc_id long, text string, lang string, source string, n_chars long, score double, shard string"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    gone = {"language": {31, 32}, "near duplicates": {30}, "benchmark": {7}}
    left = set(range(33))
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, str(tmp_path)).cache()
        if name in gone:
            left -= gone[name]
            assert {r.doc_id for r in out.collect()} == left, name
        if name != "shards":
            assert out.columns == docs.columns
            docs = out
    assert out.count() == docs.count() and {r.shard for r in out.collect()} <= set(range(16))
    assert {r.doc_id for r in docs.collect()} <= left


def test_one_of_each_group_drops_looser_copies(spark):
    """One changed word in 50 leaves 84% of the 4-word runs in common, and 80% of the 5-word runs."""
    words = [f"w{i}" for i in range(50)]
    changed = [*words[:25], "other", *words[26:]]
    rows = [(1, " ".join(words)), (2, " ".join(changed)), (3, " ".join(words[::-1]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id for r in corpus_pipeline.one_of_each_group(spark, docs, "").collect()} == {1, 3}
