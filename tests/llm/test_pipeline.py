"""The corpus pipeline on a small corpus made up for the test, with one planted case for each stage."""

from __future__ import annotations

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def corpus() -> tuple[list, str]:
    """Forty clean documents of random words, the planted ones (ids from 100), and a benchmark item."""
    rng = random.Random(4)
    words = ["".join(rng.choices("aeiourstlnmdp", k=rng.randint(3, 8))) for _ in range(3000)]

    def line(length: int = 30) -> str:
        return " ".join(rng.choices(words, k=length))

    texts = {i: "\n".join(line() for _ in range(6)) for i in range(40)}
    item = line(60)
    texts[100] = "12345 67890 !!!"
    texts[101] = texts[1].split("\n")[2] + "\n" + line() + "\n" + line()
    texts[102] = texts[2]
    texts[103] = f"{line()}\n{item}\n{line()}"
    return [(i, t, "en", "web", len(t)) for i, t in texts.items()] + [(104, None, None, None, None)], item


def test_every_stage_takes_effect_and_clean_documents_stay(spark, scratch):
    rows, item = corpus()
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs, kept = spark.read.parquet(f"{scratch}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, scratch).write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
        if name != "packing":
            assert docs.columns == [c.split()[0] for c in SCHEMA.split(", ")]
            kept[name] = {r.doc_id: r.text for r in docs.collect()}
    texts = {r[0]: r[1] for r in rows}
    clean = set(range(40))
    assert set(kept["language"]) == clean | {101, 102, 103}
    assert kept["lines"][101].strip("\n") == "\n".join(texts[101].split("\n")[1:])
    assert not kept["lines"][102].strip()
    assert all(kept["lines"][i] == texts[i] for i in clean)
    assert clean | {101, 103} <= set(kept["near_duplicates"])
    assert set(kept["benchmark"]) == set(kept["near_duplicates"]) - {103}
    assert {r.doc_id for r in docs.collect()} == set(kept["benchmark"])


def test_near_copies_leave_one(spark, scratch):
    rows, _ = corpus()
    long = " ".join(r[1] for r in rows[:20])
    rows = rows[:40] + [(200, long, "en", "web", 1), (201, long + " end", "en", "web", 1), (202, long, "en", "web", 1)]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{scratch}/copies")
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.read.parquet(f"{scratch}/copies"), scratch).collect()
    assert {r.doc_id for r in kept} == {*range(40), 200}
