from collections import Counter

import pytest

from formbook.llm import queries
from formbook.llm.mixing import cycling_weights, mix_sources, named_weights
from tests.helpers import configured, physical_plan
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    make_docs_df,
    make_edge_case_rows,
    with_colliding_columns,
    words_of,
)


def compute_capped_targets(sizes: dict, max_epochs: float = 3) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    capped_targets = {}
    while True:
        budget_per_weight = (sum(sizes.values()) - sum(capped_targets.values())) / sum(
            weights.values()
        )
        over_cap = [
            source
            for source in weights
            if weights[source] * budget_per_weight > max_epochs * sizes[source]
        ]
        if not over_cap:
            return capped_targets | {
                source: weight * budget_per_weight for source, weight in weights.items()
            }
        for source in over_cap:
            capped_targets[source] = max_epochs * sizes[source]
            del weights[source]


def assert_near_targets(documents: list) -> None:
    sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    for row in documents:
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
        max_doc_sizes[row.source] = max(max_doc_sizes[row.source], row.size)
    targets = compute_capped_targets(sizes)
    for row in documents:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert (
            abs(sampled_sizes[row.source] - row.target)
            <= max_doc_sizes[row.source] / 2 + 1e-6
        )
        assert row.taken == row.size * row.copies and row.copies <= 3


def test_edge_cases_are_sampled_to_targets_with_planned_copy_counts(spark):
    rows = make_edge_case_rows()[:-1]
    mix = mix_sources(
        with_colliding_columns(make_docs_df(spark, rows)), cycling_weights([5, 2, 1])
    )
    documents = mix.documents.collect()
    sampled_rows = mix.rows.collect()
    assert Counter((row.doc_id, row.size) for row in documents) == Counter(
        (doc_id, len(words_of(text))) for doc_id, text, *_ in rows
    )
    assert_near_targets(documents)
    expected_copies = Counter(
        (row.doc_id, row.size) for row in documents for _ in range(row.copies)
    )
    assert (
        Counter((row.doc_id, len(words_of(row.text))) for row in sampled_rows)
        == expected_copies
    )
    assert_colliding_columns_preserved(sampled_rows)


def test_excess_budget_is_redistributed_until_no_source_exceeds_cap(spark):
    counts = {"a": 1, "b": 9, "c": 80, "unwanted": 10}
    sources = [source for source, count in counts.items() for _ in range(count)]
    docs_df = make_docs_df(
        spark, [(i, "w", None, source) for i, source in enumerate(sources)]
    )
    weights = named_weights({"a": 5, "b": 2, "c": 1})
    mix = mix_sources(docs_df, weights)
    assert Counter(row.source for row in mix.rows.collect()) == {
        "a": 3,
        "b": 27,
        "c": 70,
    }
    capped_sources = mix_sources(docs_df, weights, budget_share=10).sources.collect()
    assert {row.source: row.epochs for row in capped_sources} == {
        "a": 3,
        "b": 3,
        "c": 3,
        "unwanted": 0,
    }


def test_skewed_source_is_salted_and_sampling_depends_only_on_seed(spark):
    rows = [
        (i, "w " * (i % 7), None, "hot" if i % 2 else f"s{i % 10}") for i in range(4000)
    ]

    def collect_sample(docs_df, seed):
        mix_df = mix_sources(docs_df, cycling_weights([5, 2, 1]), seed=seed).documents
        assert "_salt" in physical_plan(mix_df)
        return sorted(mix_df.collect())

    baseline = collect_sample(make_docs_df(spark, rows), 0)
    assert_near_targets(baseline)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            collect_sample(make_docs_df(spark, rows[::-1]).repartition(3), 0)
            == baseline
        )
    assert collect_sample(make_docs_df(spark, rows), 1) != baseline


def test_empty_input_returns_empty_mix(spark):
    mix = mix_sources(make_docs_df(spark, []), cycling_weights([1]))
    assert mix.documents.isEmpty() and mix.rows.isEmpty() and mix.sources.isEmpty()


def test_query_meets_targets_on_shared_dataset(spark, data_dir):
    assert_near_targets(queries.source_mix(spark, data_dir).collect())
