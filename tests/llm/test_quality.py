import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from formbook.llm import queries
from formbook.llm.quality import score_quality, url_site_levels, with_site_priors
from tests.llm.corpus import (
    make_docs_df,
    make_edge_case_rows,
    generate_text,
    with_colliding_columns,
)

LABEL_SCHEMA = "doc_id long, quality int"


def site() -> tuple:
    return F.col("source"), F.col("lang")


def compute_site_priors(spark, scores_by_site: dict) -> dict:
    """Compute priors from all documents' text scores and return the first row for each site."""
    rows = [
        (site[0], site, score)
        for site, scores in scores_by_site.items()
        for score in scores
    ]
    indexed_rows = [(i, *row) for i, row in enumerate(rows)]
    scored_df = make_docs_df(
        spark, indexed_rows, "row_no long, host string, site string, text_score double"
    )
    return {
        row.site: row
        for row in with_site_priors(scored_df).orderBy(F.desc("row_no")).collect()
    }


def test_priors_match_hand_computed_values(spark):
    # Variance is 1/4 within hosts and 1/16 between them, so the global mean of 1/2 has a pseudo-count of 4.
    priors = compute_site_priors(
        spark, {"a/": [1.0, 1.0, 1.0, 0.0], "b/": [1.0, 0.0, 0.0, 0.0]}
    )
    assert priors["a/"].host_prior == pytest.approx((2 + 2) / (4 + 3))
    assert priors["b/"].host_prior == pytest.approx((2 + 0) / (4 + 3))
    assert priors["b/"].path_prior == pytest.approx(priors["b/"].host_prior)


def test_sparse_site_priors_shrink_toward_parent_level(spark):
    def make_scores(num_good: int, num_bad: int) -> list[float]:
        return [1.0] * num_good + [0.0] * num_bad

    scores_by_site = {
        f"{host}/{path}": make_scores(36, 4) for host in "ab" for path in "123"
    }
    scores_by_site |= {
        f"{host}/{path}": make_scores(4, 36) for host in "cd" for path in "123"
    }
    scores_by_site |= {
        "a/spam": make_scores(1, 39),
        "a/thin": make_scores(1, 1),
        "a/new": [0.0],
        "e/new": [0.0],
    }
    priors = compute_site_priors(spark, scores_by_site)
    global_mean = np.mean(
        [score for scores in scores_by_site.values() for score in scores]
    )
    assert priors["e/new"].path_prior == pytest.approx(global_mean)
    path_priors = [
        priors[site].path_prior for site in ("a/spam", "a/thin", "a/new", "a/1")
    ]
    assert (
        path_priors == sorted(path_priors)
        and path_priors[0] < 0.15
        and path_priors[2] > global_mean
    )


def test_site_prior_improves_accuracy_on_ambiguous_text(spark):
    rng, rows, labels = random.Random(0), [], []
    for i in range(1200):
        is_good = rng.random() < (0.1, 0.9)[i % 2]
        # Deliberate noise: low-quality texts tend to have more symbols, but the two classes overlap.
        num_symbols = rng.randint(0, 14) if is_good else rng.randint(6, 20)
        rows.append(
            (
                i,
                generate_text(0, 30) + "#" * num_symbols,
                f"http://h{i % 6}.example/p/{i}",
            )
        )
        labels.append((i, int(is_good)))
    docs_df = make_docs_df(spark, rows, "doc_id long, text string, url string")
    train_labels_df = make_docs_df(spark, labels[:600], LABEL_SCHEMA)
    scored_df = score_quality(
        docs_df, train_labels_df, *url_site_levels(F.col("url")), max_examples=500
    )
    held_out = scored_df.filter("doc_id >= 600").collect()
    text_only_accuracy = np.mean(
        [(row.text_score >= 0.5) == labels[row.doc_id][1] for row in held_out]
    )
    combined_accuracy = np.mean([row.keep == labels[row.doc_id][1] for row in held_out])
    assert combined_accuracy > text_only_accuracy + 0.05


@pytest.mark.parametrize(
    "labels",
    [[], [(1, 1), (2, 1)], [(1, 1), (1, 0), (2, None), (None, 1), (101, 0), (999, 1)]],
)
def test_scores_every_row_with_edge_case_documents_and_labels(spark, labels):
    docs_df = with_colliding_columns(make_docs_df(spark, make_edge_case_rows()))
    results = score_quality(
        docs_df, make_docs_df(spark, labels, LABEL_SCHEMA), *site()
    ).collect()
    assert Counter(row.doc_id for row in results) == Counter(
        row[0] for row in make_edge_case_rows()
    )
    assert all(0 <= row.score <= 1 and (labels or row.score == 0.5) for row in results)
    assert not any(row.keep for row in results if row.doc_id in (100, 101, 102))


def test_empty_input_returns_no_rows(spark):
    assert score_quality(
        make_docs_df(spark, []), make_docs_df(spark, [(1, 1)], LABEL_SCHEMA), *site()
    ).isEmpty()


def test_predicts_held_out_labels_on_shared_dataset(spark, data_dir):
    docs_df, labels_df = (
        spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "labels")
    )
    scored_df = score_quality(docs_df, labels_df.filter("doc_id % 2 = 0"), *site())
    held_out = scored_df.join(labels_df.filter("doc_id % 2 = 1"), "doc_id").collect()
    assert np.mean([row.keep for row in held_out if row.quality]) > 0.98
    assert np.mean([row.keep for row in held_out if not row.quality]) < 0.15
    assert queries.quality_scores(spark, data_dir).count() == docs_df.count()
