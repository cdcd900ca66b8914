import pytest

import corpus_pipeline
from stayfold.sources.tables import Table
from tests.llm.support import (
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    table,
    collect_sorted_tuples,
)
from tests.support import stopping_at

# Synthetic documents, keyed by the stage expected to filter them out.
BAD_ROWS_BY_STAGE = {
    "quality_rules": [
        *make_edge_case_rows()[:10],
        (100, generate_text(100, 80).upper().replace(" ", "!! ")),
    ],
    "toxicity": [(101, f"{generate_text(101, 80)} you stup1d m0r0n")],
    "simhash_near_dedup": [(102, generate_text(0, 80)), make_edge_case_rows()[-1]],
    "decontamination": [(103, f"{generate_text(103, 80)} {generate_text(104, 30)}")],
}
CLEAN_ROWS = [(n, generate_text(n, 80)) for n in range(40)] + make_edge_case_rows()[
    10:-1
]


def write_inputs(spark, data_dir, rows: list[tuple]) -> str:
    tables = {
        "documents": make_documents_df(spark, rows),
        "labels": table(spark, [(1, 0), (2, None)], "doc_id bigint, toxic int"),
        "benchmark": table(
            spark, [(1, generate_text(104, 30))], "item_id bigint, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_each_stage_filters_expected_rows_and_interrupted_run_resumes(spark, tmp_path):
    remaining = CLEAN_ROWS + sum(BAD_ROWS_BY_STAGE.values(), [])
    data_dir = write_inputs(spark, tmp_path, remaining)
    output_dir = tmp_path / "output"
    with stopping_at("decontamination"):
        corpus_pipeline.run(spark, data_dir, str(output_dir))
    encoded = corpus_pipeline.run(spark, data_dir, str(output_dir))
    for stage, bad_rows in BAD_ROWS_BY_STAGE.items():
        for row in bad_rows:
            remaining.remove(row)
        stage_output = Table(spark, str(output_dir / stage)).read()
        assert stage_output.columns == make_documents_df(spark, []).columns
        assert collect_sorted_tuples(stage_output, "doc_id", "text") == sort_rows(
            remaining
        ), stage
        assert len(list((output_dir / stage).iterdir())) == 1
    assert collect_sorted_tuples(encoded.filter("round_trip"), "doc_id") == sort_rows(
        (n,) for n, _ in CLEAN_ROWS
    )


@pytest.mark.parametrize("rows", [[], [(None, None)]])
def test_empty_or_fully_filtered_corpus_returns_no_rows(spark, tmp_path, rows):
    assert corpus_pipeline.run(spark, write_inputs(spark, tmp_path, rows)).isEmpty()
