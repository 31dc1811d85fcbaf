"""The stages from raw documents to training sequences, each against plain Python on a small odd table."""

import os

import pytest

import corpus_pipeline

from .test_documents import made_up


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    # Made-up texts: junk that labels call bad, copies but for spaces, near copies, benchmark text, null and empty ones.
    good = made_up(40, 60)
    words = good[3].split()
    texts = good + ["#### %% 11 22 " * 9 + str(i) for i in range(40)]
    texts += [good[0] + "  ", good[1].replace(" ", "\n"), " ".join([*words[:-1], "changed"]), good[5] + " one two three four five", None, "", good[0], made_up(1, 60, 99)[0] + ". One, two three four FIVE!"]
    rows = [(i, t, "en", "web", len(t or ""), "own") for i, t in enumerate(texts)]
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, score long, _doc string").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, int(i < 40), 0) for i in range(80)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, "One two three, four five"), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_each_stage(spark, folder):
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, folder)
        assert result.columns == docs.columns
        result.write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        kept[name] = {r.doc_id: r.text for r in docs.collect()}
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    assert set(range(40)) | {80, 81, 82, 83, 86, 87} <= set(kept["quality"]) and not set(range(40, 80)) & set(kept["quality"])
    assert all(texts[i] == t for found in kept.values() for i, t in found.items())
    groups = {}
    for i, t in kept["quality"].items():
        groups.setdefault("".join((t or "").split()), []).append((-len(t or ""), i))
    assert set(kept["exact_copies"]) == {min(g)[1] for g in groups.values()}  # the longest, then the smallest id
    assert set(kept["exact_copies"]) - set(kept["near_copies"]) == {82, 83}
    assert set(kept["near_copies"]) - set(kept["benchmark_text"]) == {87}


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a folder of tokenizer files")
def test_whole_run(spark, folder):
    assert corpus_pipeline.run(spark, folder).count() > 0
