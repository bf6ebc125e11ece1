from pathlib import Path
from urllib.parse import urlparse

from formbook.sources.scratch import staged


def test_unsplittable_source_of_known_size_is_staged_as_one_file_per_core(spark):
    cores = spark.sparkContext.defaultParallelism
    row_count = 60_000 * cores
    with staged(spark.range(row_count, numPartitions=1), row_count) as staged_df:
        files = staged_df.inputFiles()
        assert (len(files), staged_df.distinct().count()) == (cores, row_count)
    assert not any(Path(urlparse(file).path).exists() for file in files)


def test_small_table_is_staged_as_single_file(spark):
    with staged(spark.range(1000, numPartitions=1), 1000) as staged_df:
        assert len(staged_df.inputFiles()) == 1
