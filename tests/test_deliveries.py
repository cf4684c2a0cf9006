"""Test that delivery folders are read as whole files with a bounded number of partitions."""

from tests.support import assert_same_rows
from touchledger.schemas import COSTS
from touchledger.sources.deliveries import read_delivery_folder


def test_partition_count_is_bounded_for_many_small_files(spark, tmp_path):
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    max_partitions = max(shuffle_partitions, spark.sparkContext.defaultParallelism)
    texts = {
        file_id: f"session_id,cost\n{file_id},1"
        for file_id in range(70 * max_partitions)
    }
    for file_id, text in texts.items():
        (tmp_path / f"{file_id}.csv").write_text(text)
    files_df = read_delivery_folder(spark, str(tmp_path), COSTS)
    assert files_df.rdd.getNumPartitions() == max_partitions
    assert_same_rows(files_df.select("file_id", "file_text"), texts.items())
