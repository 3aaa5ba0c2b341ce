"""The corpus pipeline on a few made-up documents, one for what each stage does."""

import numpy as np

import corpus_pipeline


def prose(seed, n):
    rng = np.random.default_rng(seed)
    parts = ["ka", "lo", "mi", "ren", "tu", "sha", "vor", "el"]
    return " ".join("".join(rng.choice(parts, rng.integers(1, 5))) for _ in range(n))


def test_each_stage_acts_on_what_the_one_before_kept(spark, tmp_path):
    base, passage = prose(1, 200), prose(2, 60)
    near = base.split()
    near[100] = "changed"
    texts = {1: base, 2: " ".join(near), 3: base, 4: "spam " * 100, 5: None, 6: f"{prose(3, 90)} {passage}",
             7: f"{passage} {prose(4, 90)}", 8: f"{prose(5, 90)} password=hunter22x", 9: prose(6, 9000)}
    rows = [(i, t, "en", "web", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, 1, 0), (4, 0, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs, after = corpus_pipeline.read_table(spark, str(tmp_path), "documents"), {}
    for name, stage in corpus_pipeline.STAGES:
        columns = docs.columns
        docs = corpus_pipeline.stored(stage(spark, docs, str(tmp_path)), name.replace(" ", "-"))
        if name != "packing":
            assert docs.columns == columns
            after[name] = {r.doc_id: r.text for r in docs.collect()}
    assert set(after["quality rules"]) == {1, 2, 3, 6, 7, 8, 9}
    assert set(after["near duplicates"]) == {1, 6, 7, 8, 9}
    assert {i for i, t in after["repeated passages"].items() if t != texts[i]} == {7} and passage not in after["repeated passages"][7]
    assert after["secrets"][8].endswith(" [secret]") and {i for i, t in after["secrets"].items() if t != after["repeated passages"][i]} == {8}
    pieces = docs.collect()
    assert {r.doc_id for r in pieces} == {1, 6, 7, 8, 9} and max(r.length for r in pieces) == 4096
