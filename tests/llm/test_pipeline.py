"""The pipeline from end to end on a few documents that the test makes up."""

from __future__ import annotations

import random

import corpus_pipeline

KIND = "doc_id long, text string, lang string, source string, n_chars long, `a.b` int, Shard string"
SENTENCES = {
    "en": "the people of the town were sure that this was the way to do it and they said so when they had the time for that",
    "de": "die leute in der stadt waren sicher dass das der richtige weg ist und sie haben es auch gesagt wenn sie zeit hatten",
}


def test_documents_pass_through_every_stage(spark, scratch):
    rng = random.Random(4)

    def text(lang: str) -> str:
        return " ".join(rng.choice(SENTENCES[lang].split()) for _ in range(80))

    item = "which river " + " ".join(f"q{i} runs" for i in range(12))
    texts = [text(("en", "de")[i % 2]) for i in range(60)]
    near = texts[0].rsplit(" ", 1)[0] + " otherwise"
    planted = [texts[0], near, f"{text('en')} {item} {text('en')}", None, "", " \n"]
    rows = [(i, t, ("en", "de")[i % 2], ("a", "b", None)[i % 3], len(t or ""), 1, "old") for i, t in enumerate([*texts, *planted])]
    for name, df in (("documents", spark.createDataFrame(rows, KIND)), ("none", spark.createDataFrame([], KIND))):
        folder = f"{scratch}/{name}"
        df.repartition(3).write.parquet(f"{folder}/documents.parquet")
        spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    kept = corpus_pipeline.run(spark, f"{scratch}/documents").collect()
    ids = {r.doc_id for r in kept}
    # Copies, near copies and holders of benchmark items go.  A text without words follows its source's languages.
    assert not ids & {60, 61, 62} and len(ids & set(range(60))) > 30
    assert all(r.text == [*texts, *planted][r.doc_id] and r["a.b"] == 1 and r.shard.startswith("shard-") for r in kept)
    assert corpus_pipeline.run(spark, f"{scratch}/none").count() == 0
