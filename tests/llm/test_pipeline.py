"""The corpus pipeline from end to end on small made-up documents."""

import random

import corpus_pipeline


def sentence(rng, n):
    return " ".join(rng.choice("the of and to in is that".split()) if rng.random() < 0.5 else "".join(rng.choices("abcdefghij", k=6)) for _ in range(n)) + "."


def test_every_stage_drops_what_it_should(spark, tmp_path):
    rng = random.Random(1)
    own = [" ".join(sentence(rng, 12) for _ in range(10)) for _ in range(70)]
    line, item = sentence(rng, 20), sentence(rng, 15) + " " + sentence(rng, 8)
    rows = [(i, text, "en", "web", len(text)) for i, text in enumerate(own[:60])]
    rows += [(100 + i, f"{line}\n{own[60 + i]}", "en", "web", 0) for i in range(3)]
    rows += [(200, own[0], "en", "web", 0), (202, own[1], "en", "web", 0), (0, own[0], "en", "web", len(own[0])), (201, f"{own[65]} {item}", "en", "web", 0)]
    rows += [(300, "#$% " * 80, "en", "web", 0), (301, None, None, None, None), (302, "", "en", "web", 0)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(7, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = corpus_pipeline.stored(stage(spark, docs, str(tmp_path)), "pipeline-test")
        assert docs.columns == columns
        kept[name] = {row["doc_id"]: row["text"] for row in docs.collect()}
        assert docs.count() == len(kept[name]) + (0 if name.startswith(("near", "benchmark")) else 1)  # the repeated row
    assert set(kept["quality rules"]) == {row[0] for row in rows} - {300, 301, 302}
    lines = kept["line dedup"]
    assert line in lines[100] and line not in lines[101] and line not in lines[102] and lines[5] == own[5]
    # copies of one line each have lost it, and of such documents one stays
    assert lines[200] == lines[202] == ""
    assert set(kept["near-duplicate documents"]) == set(lines) - {202}
    assert set(kept["benchmark decontamination"]) == set(lines) - {201, 202}

    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(doc_id for row in packed for doc_id in set(row["doc_ids"])) == sorted(set(lines) - {200, 201, 202})
