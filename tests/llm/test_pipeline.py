import random

import corpus_pipeline


def test_all_stages(spark, scratch):
    rnd = random.Random(1)

    def text(n):
        return " ".join("".join(rnd.choices("abcdefghij", k=6)) for _ in range(n))

    passage = text(60)
    rows = [(i, text(80)) for i in range(200)]
    rows += [(300, rows[0][1]), (301, f"{text(50)} {passage}"), (302, f"{text(50)} {passage} {text(9)}")]
    rows += [(400 + i, f"{text(20)} gloober {text(20)}") for i in range(40)]  # a made-up insult
    rows += [(500, None), (501, "short")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, n_words string")
    docs.write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, int(i >= 400)) for i, _ in rows if i < 500]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        got = stage(spark, docs, scratch)
        assert got.schema.simpleString() == docs.schema.simpleString(), name
    packed = corpus_pipeline.run(spark, scratch)
    assert {r.doc_id for r in packed.collect()} == {*range(200), 301, 302}
