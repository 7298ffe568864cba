"""The corpus pipeline: stages keep clean documents and act on the others."""

import os

import corpus_pipeline
from viewlytics.llm import jobs

DATA = os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def test_copies_with_two_changed_words_go(spark):
    """Made-up texts of 100 words: two changes leave 86 of 106 shingles in common, three leave 81 of 111."""
    words = [f"word{i}" for i in range(100)]
    twice, thrice = ([w if i not in at else "changed" for i, w in enumerate(words)] for at in ((30, 60), (20, 50, 80)))
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate((words, twice, thrice))], "doc_id long, text string")
    assert sorted(r.doc_id for r in corpus_pipeline.one_of_each_group(spark, docs, DATA).collect()) == [0, 2]


def test_stages(spark):
    docs = jobs.table(spark, DATA, "documents")
    columns, counts = docs.columns, [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, DATA).checkpoint()
        assert docs.columns == columns
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] > counts[3] == counts[4] > counts[0] / 2
    assert docs.where("text like '%token = \"[a-f0-9]%'").count() == 0
    packed = corpus_pipeline.run(spark, DATA)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
