"""End-to-end tests for the corpus pipeline on synthetic documents. The password is fake."""

from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    to_multiset,
    with_conflicting_columns,
    documents,
    edge_case_rows,
    generate_text,
)
from tripmill.session import materialize


def test_each_stage_transforms_previous_stage_output(spark):
    text_with_secret = f"{generate_text(3, 99)} password=made-up-for-a-test"
    rows = [
        (1, generate_text(1, 200), "a"),
        (2, generate_text(1, 200) + " again", "a"),
        (3, text_with_secret, "a"),
        (4, "buy now " * 100, "a"),
        *((*row, None) for row in edge_case_rows()),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows, "source", "lang")
    ).withColumn("n_chars", lit(0))
    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        outputs[name] = docs = materialize(stage(spark, docs, ""))
    assert all(
        set(CONFLICTING_COLUMN_NAMES) < set(df.columns)
        for df in list(outputs.values())[:-1]
    )

    def get_doc_ids(stage_name: str) -> list[int]:
        subset_df = outputs[stage_name].filter("doc_id BETWEEN 1 AND 1006")
        return sorted(row.doc_id for row in subset_df.collect())

    assert get_doc_ids("quality_rules") == [1, 2, 3, 1006, 1006, 1006]
    assert get_doc_ids("near_dedup") == get_doc_ids("secret_scan") == [1, 3, 1006, 1006]
    redacted = outputs["secret_scan"].filter("doc_id = 3").first()
    assert redacted.text.endswith("password=[REDACTED]") and redacted.n_chars == len(
        redacted.text
    )
    assert get_doc_ids("source_mix")[:6] == [1, 1, 1, 3, 3, 3]
    assert to_multiset(outputs["bpe_encoding"].select("doc_id")) == to_multiset(
        outputs["source_mix"].select("doc_id")
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    documents(spark, [], "source", "lang").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
