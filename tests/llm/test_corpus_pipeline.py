"""Stages of the corpus pipeline on documents that share an id. All texts are invented."""

import random

import corpus_pipeline


def prose(seed: int, size: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("aeioklmnrst", k=5)) for _ in range(size))


def test_different_texts_with_one_id_are_different_documents(spark, tmp_path):
    item = prose(9, 20)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    kept = [(1, prose(1)), (1, prose(2)), (3, prose(3))]
    leak = (3, f"{prose(4)} {item}")
    rows = [*kept, leak, kept[0], (2, prose(1)), (4, prose(2)), (0, None)]
    # Columns that the stages might use themselves must come back as they were.
    docs = spark.createDataFrame([(i, text, "web", i, "own") for i, text in rows],
                                 "doc_id long, text string, source string, key long, copies string")
    pairs = lambda frame: sorted(((r.doc_id, r.text or "") for r in frame.collect()))
    single = corpus_pipeline.keep_one_of_near_copies(spark, docs, str(tmp_path)).checkpoint()
    assert pairs(single) == sorted([*kept, leak, (0, "")])
    clean = corpus_pipeline.drop_benchmark_leaks(spark, single, str(tmp_path)).checkpoint()
    assert pairs(clean) == sorted([*kept, (0, "")])
    mixed = corpus_pipeline.mix_to_targets(spark, clean.where("text is not null"), str(tmp_path))
    assert pairs(mixed) == sorted(kept)
    assert mixed.columns == docs.columns and {(r.key - r.doc_id, r.copies) for r in mixed.collect()} == {(0, "own")}


def test_documents_without_labels_all_stay(spark, tmp_path):
    docs = spark.createDataFrame([(i, prose(i), "web") for i in range(20)] + [(90, None, None)], "doc_id long, text string, source string")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.keep_good_text(spark, docs, str(tmp_path)).count() == 21
