import pytest

import corpus_pipeline
from chargeatlas.llm.__main__ import main
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    random_words,
    table,
    text_of,
    with_conflicting_columns,
)

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_ITEM = text_of("item", 30)
FOOTER = "\n".join(text_of(("footer", line), 5) for line in range(20))
CLEAN_ROWS = [(i, text_of(i, 200)) for i in range(20)]
DIRTY_ROWS = [
    (100, "too short"),
    (101, f"{text_of(101, 300)}\n{FOOTER}"),
    (102, f"{text_of(102, 300)}\n{FOOTER}"),
    (103, text_of(0, 200)),
    (104, " ".join([*random_words(1, 199), "changed"])),
    (105, f"{text_of(105, 100)} {BENCHMARK_ITEM}"),
]


def write_source(spark, source_dir, rows):
    documents = [
        (doc_id, text, None, ["web", "books", None][len(text or "") % 3], None)
        for doc_id, text in rows
    ]
    with_conflicting_columns(table(spark, documents, DOCUMENT_SCHEMA)).write.parquet(
        f"{source_dir}/documents.parquet"
    )
    table(spark, [(1, BENCHMARK_ITEM)], "item_id long, text string").write.parquet(
        f"{source_dir}/benchmark.parquet"
    )
    return str(source_dir)


def test_each_stage_removes_expected_dirty_data(spark, tmp_path, nothing_is_small):
    source = write_source(spark, tmp_path, CLEAN_ROWS + DIRTY_ROWS + EDGE_CASE_ROWS)
    docs_df, dropped_ids = spark.read.parquet(f"{source}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs_df, source).write.parquet(f"{tmp_path}/{name}")
        input_df, docs_df = docs_df, spark.read.parquet(f"{tmp_path}/{name}")
        dropped_ids[name] = {row.doc_id for row in input_df.collect()} - {
            row.doc_id for row in docs_df.collect()
        }
        assert name == "mixing" or docs_df.dtypes == input_df.dtypes
    assert dropped_ids == {
        "quality_rules": {100, 900, 901, 902, 904, 905},
        "line_dedup": set(),
        "near_dedup": {103, 104},
        "decontamination": {105},
        "mixing": set(),
    }
    first_epoch = docs_df.filter("epoch = 0").collect()
    texts = {row.doc_id: row.text for row in first_epoch}
    assert all(texts[doc_id] == text for doc_id, text in CLEAN_ROWS)
    assert texts[101].endswith(FOOTER) and texts[102].count("\n") < 8
    assert all(row.n_chars == len(row.text) for row in first_epoch)
    assert sum(row.doc_id == 903 for row in first_epoch) == 2


@pytest.mark.parametrize("rows", [[], CLEAN_ROWS], ids=["empty", "clean"])
def test_end_to_end_run_outputs_every_clean_document(spark, tmp_path, rows):
    output_rows = corpus_pipeline.run(
        spark, write_source(spark, tmp_path, rows)
    ).collect()
    assert {(row.doc_id, row.text) for row in output_rows} == set(rows)
    assert sorted(row.position for row in output_rows) == list(range(len(output_rows)))


def test_cli_writes_job_output(spark, tmp_path):
    main(
        [
            "quality_verdicts",
            "--source",
            write_source(spark, tmp_path, DIRTY_ROWS),
            "--output",
            f"{tmp_path}/out",
        ]
    )
    assert (
        spark.read.parquet(f"{tmp_path}/out").filter("NOT kept").first().doc_id == 100
    )
