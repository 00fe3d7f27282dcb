"""The corpus pipeline's stages on a small corpus made up for the test."""

from __future__ import annotations

import corpus_pipeline
from test_text_operators import prose

LINE = "Read more stories like this one on our front page"


def paragraphs(seed):
    return "\n".join(prose(seed * 7 + k, 40).capitalize() + "." for k in range(4))


def noise(seed):
    return "\n".join(" | ".join(prose(seed * 9 + k, 8).upper().split()) for k in range(6))


def test_each_stage_takes_out_what_it_is_for(spark, tmp_path):
    good = {i: paragraphs(i) for i in range(60)}
    item = prose(5000, 40)
    planted = {100: good[0], 101: good[1].replace(" ba ", " changed ", 1), 102: f"{paragraphs(102)}\n{item}\n{paragraphs(103)}"}
    shared = {i: f"{paragraphs(i)}\n{LINE}" for i in range(110, 114)}
    junk = {i: noise(i) for i in range(200, 240)}
    texts = good | planted | shared | junk | {300: None, 301: ""}
    docs = [(i, t, "en", f"s{i % 2}", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(i < 200), 0) for i in [*range(60), *junk]]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    left, rows = {}, spark.read.parquet(f"{tmp_path}/documents.parquet")
    columns = rows.columns
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, rows, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        rows = spark.read.parquet(f"{tmp_path}/{name}")
        assert name == "mixing" or rows.columns == columns
        left[name] = {r.doc_id: r for r in rows.collect()}
    assert set(good) | set(planted) | set(shared) <= set(left["quality"]) and not set(junk) & set(left["quality"])
    assert [i for i, r in left["line_dedup"].items() if i in shared and LINE in r.text] == [113]
    assert all(r.n_chars == len(r.text) for r in left["line_dedup"].values())
    assert {0, 1, 2, 102} <= set(left["near_dedup"]) and not {100, 101} & set(left["near_dedup"])
    assert set(left["near_dedup"]) - set(left["decontamination"]) == {102}
    assert set(left["mixing"]) <= set(left["decontamination"]) and len(left["mixing"]) > 30
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, spark.read.parquet(f"{tmp_path}/documents.parquet").limit(0), str(tmp_path)).count() == 0
