from corpus_pipeline import STAGES, run
from rentwise.llm.queries import table


def test_stages_keep_columns_and_take_effect(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    docs = table(spark, folder, "documents")
    columns, leaks = docs.columns, [row.text for row in table(spark, folder, "benchmark").collect()]
    counts = [docs.count()]
    for _, stage in STAGES[:-1]:
        docs = stage(spark, docs, folder).cache()
        assert docs.columns == columns
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] > counts[3] == counts[4] > 0.5 * counts[0]
    texts = [row.text for row in docs.collect()]
    assert not any(leak in text for leak in leaks for text in texts)
    assert not any("@mail" in text for text in texts) and any("[EMAIL]" in text for text in texts)


def test_run_with_odd_rows(spark, data_dir):
    rows = run(spark, str(data_dir / "odd")).collect()
    assert rows and all(row.decodes_exactly and row.n_tokens == len(row.ids) for row in rows)
