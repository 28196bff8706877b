from pyspark.sql.functions import length, lit

import corpus_pipeline
from arpent.llm.tasks import stage
from tests.llm.helpers import CONFLICTING_COLUMNS, documents, random_words


def write_corpus(spark, data_dir, rows, labels):
    docs_df = documents(spark, rows).withColumns(
        {"n_chars": length("text").cast("bigint"), "n_words": lit("clash")}
    )
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def test_each_stage_removes_only_its_target_documents(spark, tmp_path):
    # "blorgface" is a synthetic stand-in for a toxic term.
    texts = {i: random_words(200, i) for i in range(60)}
    texts |= {i: [*random_words(30, i), "blorgface"] * 3 for i in range(100, 120)}
    texts[200] = [word.upper() for word in texts[0]]
    texts[201] = [*texts[1][:100], "changed", *texts[1][101:]]
    texts[202] = [*random_words(100, 202), *texts[2][20:80], "end", *texts[3][:40]]
    texts[203] = texts[4][:55]
    rows = [
        *((doc_id, " ".join(text)) for doc_id, text in texts.items()),
        (300, ""),
        (301, None),
    ]
    labels = [(doc_id, int(doc_id >= 100)) for doc_id in [*range(50), *range(100, 115)]]
    docs_df = write_corpus(spark, tmp_path, [*rows, rows[5]], labels)

    remaining_docs, input_dtypes = dict(rows), docs_df.dtypes
    for (_, run_stage), expected_removed_ids in zip(
        corpus_pipeline.STAGES, [set(range(100, 120)), {0, 300}, {201}, {203}]
    ):
        docs_df = stage(run_stage(spark, docs_df, str(tmp_path)))
        output_docs = {row.doc_id: row for row in docs_df.collect()}
        assert (
            docs_df.dtypes == input_dtypes
            and remaining_docs.keys() - output_docs.keys() == expected_removed_ids
        )
        remaining_docs = output_docs
    expected_text = " ".join([*random_words(100, 202), "end", *texts[3][:40]])
    assert tuple(remaining_docs.pop(202)) == (
        202,
        expected_text,
        *CONFLICTING_COLUMNS,
        len(expected_text),
        "clash",
    )
    assert all(row.text == dict(rows)[doc_id] for doc_id, row in remaining_docs.items())

    segments = corpus_pipeline.pack_sequences(spark, docs_df, str(tmp_path)).collect()
    assert sorted(segment.doc_id for segment in segments) == sorted(
        [*remaining_docs, 202]
    )
    assert all(
        segment.ids[-1] == 1 and segment.offset + segment.length <= 2048
        for segment in segments
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    write_corpus(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
