"""The corpus pipeline from raw documents to sequences, on made-up texts."""

from __future__ import annotations

import random

import corpus_pipeline
from velocam.session import fresh_folder, stored


def test_each_stage_acts_on_what_the_last_one_kept(spark, documents):
    rng = random.Random(6)
    vocabulary = ["".join(rng.choices("aeioulnrst", k=rng.randint(3, 7))) for _ in range(500)]
    text = lambda n=60: " ".join(rng.choices(vocabulary, k=n))
    item = text(15)
    toxic = [(k, text(30) + " grobble snarf wibbly " + text(5)) for k in range(1000, 1200)]
    clean = [(k, text()) for k in range(300)]
    secret = 'token = "made0up1for2the3test4"'
    special = [(400, clean[7][1]), (401, clean[8][1] + " end"), (402, text() + " " + item), (403, f"{text()} {secret}"), (404, None), (405, "")]
    folder = fresh_folder(spark, "pipeline-test")
    docs = documents(toxic + clean + special)
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(k, int(k >= 1000)) for k, _ in toxic + clean], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")

    kept = {k for k, _ in clean + special}
    gone = {"toxicity": set(), "near_duplicates": {400, 401}, "decontamination": {402}, "secrets": set()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), "stage")
        kept -= gone[name]
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        assert sorted(r.doc_id for r in docs.select("doc_id").collect()) == sorted(kept), name
    assert "made0up1" not in docs.where("doc_id = 403").first().text
    assert {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()} == kept


def test_a_repeated_document_stays_once(spark, documents):
    texts = ["one two three four five six seven", "red green blue black white grey pink"]
    docs = documents([(1, texts[0]), (1, texts[0]), (2, texts[0]), (3, texts[1]), (4, None)])
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted((r.doc_id, r.text) for r in kept if r.text) == [(1, texts[0]), (3, texts[1])]
    assert len(kept) == 3
