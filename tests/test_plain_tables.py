"""Test training from external tables, and training-step queries only partly expressible in SQL."""

import math
from collections import Counter
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from formbook.errors import MissingInputError, TrainingError
from formbook.markets import PASS_YARDS
from formbook.models.store import ModelStore
from formbook.operators.splits import number_duplicates, seeded_sample_condition
from formbook.plans.history import export_table_path
from formbook.plans.training import read_external_examples, train_from_files
from formbook.queries import training_steps, training_steps_sql
from tests.compare import assert_matches_sql
from tests.helpers import column


def test_malformed_values_become_zero_and_holdout_is_20_percent_despite_duplicates(
    warehouse, tmp_path
):
    # Intentionally malformed values.
    rows = [{"y": "NA", "days_rest": "7d"}] * 2500
    rows += [{"y": str(2 * (i % 9)), "days_rest": f" {i % 9}"} for i in range(501)]

    def train_and_count_splits(rows):
        pq.write_table(
            pa.Table.from_pylist(rows), tmp_path / "train_player_pass_yds.parquet"
        )
        [examples] = train_from_files(warehouse, str(tmp_path), [PASS_YARDS])
        return Counter(examples.rows.select("days_rest", "is_test").collect())

    assert train_and_count_splits(rows) == train_and_count_splits(rows[::-1])
    model = ModelStore.of(warehouse).load(PASS_YARDS)
    assert (model.n_train, model.n_test, model.sigma) == (
        2400,
        601,
        PASS_YARDS.sigma_floor,
    )
    expected = dict.fromkeys(model.linear.terms, 0) | {"days_rest": 2}
    assert model.linear.terms == pytest.approx(expected, abs=0.01)


def test_missing_table_or_label_raises_descriptive_error(warehouse, tmp_path):
    with pytest.raises(MissingInputError, match="train_player_pass_yds.parquet"):
        train_from_files(warehouse, str(tmp_path), [PASS_YARDS])
    pq.write_table(
        pa.table({"days_rest": [7]}), tmp_path / "train_player_pass_yds.parquet"
    )
    with pytest.raises(TrainingError, match="no label"):
        train_from_files(warehouse, str(tmp_path), [PASS_YARDS])


def test_season_split_matches_sql_and_fallback_holds_out_20_percent(spark, data_dir):
    split_df = training_steps.split_with_fallback(spark, data_dir)
    assert_matches_sql(
        split_df.drop("fallback_split"), training_steps_sql.SEASON_SPLIT_SQL, data_dir
    )
    assert split_df.filter("fallback_split = 'test'").count() == math.ceil(
        split_df.count() / 5
    )


def test_model_metadata_matches_sql_and_has_recent_build_timestamp(spark, data_dir):
    metadata_df = training_steps.write_model_metadata(spark, data_dir)
    assert_matches_sql(
        metadata_df.drop("built_at_utc"),
        training_steps_sql.MODEL_METADATA_SQL,
        data_dir,
    )
    for row in metadata_df.collect():
        age = datetime.now(UTC) - datetime.fromisoformat(row.built_at_utc)
        assert timedelta(0) <= age < timedelta(minutes=30)


@pytest.mark.parametrize("keys", [600, 200], ids=["unique", "repeated"])
def test_split_materializes_table_only_when_keys_are_duplicated(spark, tmp_path, keys):
    df = spark.range(600).selectExpr(
        "'current' AS feed", f"id % {keys} AS row_id", "1D AS y"
    )
    path = export_table_path(str(tmp_path), PASS_YARDS)
    df.write.parquet(path)
    examples = read_external_examples(spark, str(tmp_path), PASS_YARDS)
    assert all(path in file for file in examples.rows.inputFiles()) == (keys == 600)

    numbered_df = number_duplicates(df, "_copy")
    expected_df = numbered_df.filter(
        seeded_sample_condition(numbered_df, sorted(numbered_df.columns))
    )
    assert column(examples.test, "row_id") == column(expected_df, "row_id")
