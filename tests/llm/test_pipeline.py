from collections import Counter

import corpus_pipeline
from formbook.sources.scratch import materialize
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    assert_colliding_columns_preserved,
    make_docs_df,
    make_edge_case_rows,
    generate_text,
    with_colliding_columns,
)

SCHEMA = f"{DOCUMENT_SCHEMA}, n_chars long"
FOOTER = generate_text(77, 8)


def with_char_counts(rows: list[tuple]) -> list[tuple]:
    return [(*row, None if row[1] is None else len(row[1])) for row in rows]


def test_each_stage_processes_previous_stage_output(spark):
    footer_rows = [
        (200 + i, f"{generate_text(200 + i, 40)}\n{FOOTER}", "xx", "s0")
        for i in range(3)
    ]
    docs_df = input_df = with_colliding_columns(
        make_docs_df(
            spark, with_char_counts([*make_edge_case_rows(), *footer_rows]), SCHEMA
        )
    )
    results = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        docs_df = materialize(stage(spark, docs_df, ""))
        results.append(docs_df.collect())
    filtered, cleaned, deduplicated, mixed, pieces = results

    def count_ids(rows: list) -> Counter:
        return Counter(row[0] for row in rows)

    assert set(count_ids(make_edge_case_rows()) - count_ids(filtered)) == {
        100,
        101,
        102,
        None,
    }
    assert count_ids(cleaned) == count_ids(filtered) and all(
        row.n_chars == len(row.text) for row in cleaned
    )
    assert [row.doc_id for row in cleaned if FOOTER in row.text] == [202]
    assert count_ids(cleaned) - count_ids(deduplicated) == {3: 1, 106: 1, None: 1, 6: 2}
    assert (
        set(count_ids(mixed)) <= set(count_ids(deduplicated))
        and count_ids(mixed)[103] == 3
    )
    assert count_ids([piece for piece in pieces if piece.start == 0]) == count_ids(
        mixed
    )
    assert_colliding_columns_preserved(mixed)


def test_language_filter_keeps_texts_with_letters_when_unlabelled(spark):
    docs_df = make_docs_df(
        spark, [(1, "word", None, None), (2, "12", None, None), (3, None, None, None)]
    )
    filtered_df = corpus_pipeline.keep_known_languages(spark, docs_df, "")
    assert [row.doc_id for row in filtered_df.collect()] == [1]


def test_empty_input_passes_through_all_stages(spark, tmp_path):
    make_docs_df(spark, [], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
