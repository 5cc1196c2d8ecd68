"""Row numbers that don't depend on how Spark deals out files."""

from __future__ import annotations

from kestrel.llm.frames import number_rows
from kestrel.llm.lines import without_repeated_lines
from kestrel.llm.simhash import keep_one_of_each


def test_numbers_stay_when_the_number_of_cores_changes(spark, scratch):
    path = f"{scratch}/doc uments"
    rows = [(i, f"Number {i % 150} stands in this text, which says {i % 150} times {i % 150 * 7} and no more.") for i in range(400)]
    spark.createDataFrame(rows, "doc_id long, text string").repartition(40).write.parquet(path)
    found = []
    for cores in ("2", "40"):
        spark.conf.set("spark.sql.leafNodeDefaultParallelism", cores)
        try:
            docs = spark.read.parquet(path)
            numbers = {r.row: r.doc_id for r in number_rows(docs, "row").collect()}
            assert number_rows(docs.select("text"), "row").columns == ["text", "row"]
            kept = sorted(r.doc_id for r in keep_one_of_each(docs).collect())
            cut = sorted(tuple(r) for r in without_repeated_lines(docs).collect())
            found.append((docs.rdd.getNumPartitions(), numbers, kept, cut))
        finally:
            spark.conf.unset("spark.sql.leafNodeDefaultParallelism")
    few, many = found
    assert few[0] != many[0] and few[1:] == many[1:]
    assert len(few[1]) == 400
