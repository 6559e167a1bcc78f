import json
from datetime import date
from types import SimpleNamespace
from unittest import mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, raise_error, when

from hiringlake.session import scoped_settings, get_shared_folder
from hiringlake.sources.bronze import BronzeFolder
from hiringlake.sources.dated import DatePartitionedTable
from hiringlake.sources.versioned import MergeOnReadTable, VersionedTable
from tests.samples import dated_records, record, collect_rows, table, collect_values

DAY = date(2026, 1, 5)
COUNT_SCHEMA = "key string, total bigint"


def add_up(rows):
    return rows.groupBy("key").agg(F.sum("total").alias("total"))


def build_failing_df(spark):
    total = when(col("id") == 3, raise_error("lost")).otherwise(col("id"))
    return spark.range(4).withColumns(
        {"day": lit(DAY), "key": lit("a"), "total": total}
    )


def test_failed_write_preserves_previous_version(spark, folder):
    versioned_table = VersionedTable(folder, COUNT_SCHEMA)
    assert collect_rows(versioned_table.read()) == []
    versioned_table.publish(table(spark, COUNT_SCHEMA, [("a", 1)]))
    with pytest.raises(Exception, match="lost"):
        versioned_table.publish(build_failing_df(spark))
    assert collect_rows(versioned_table.read()) == [("a", 1)]
    versioned_table.publish(
        versioned_table.read().withColumn("total", col("total") + 1)
    )
    assert collect_rows(versioned_table.read()) == [("a", 2)]


def test_failed_write_preserves_existing_date_partition(spark, folder):
    partitioned_table = DatePartitionedTable(folder, f"day date, {COUNT_SCHEMA}")
    partitioned_table.replace(build_failing_df(spark).filter("id = 1"))
    with pytest.raises(Exception, match="lost"):
        partitioned_table.replace(build_failing_df(spark), [DAY])
    assert collect_rows(partitioned_table.read()) == [(DAY, "a", 1)]


def test_batches_apply_exactly_once_across_replays_and_compaction(spark, folder):
    totals_table = MergeOnReadTable(folder, COUNT_SCHEMA, add_up, compact_after=2)
    for batch_id in (0, 1, 1, 2, 2, 3):
        totals_table.apply(table(spark, COUNT_SCHEMA, [("a", 10**batch_id)]), batch_id)
    assert collect_rows(totals_table.read()) == [("a", 1111)]
    assert {path.split("/")[-2] for path in totals_table.read().inputFiles()} == {
        "0000000003-snapshot",
        "0000000004-changes",
    }
    with pytest.raises(ValueError, match="ahead of batch 0"):
        totals_table.apply(table(spark, COUNT_SCHEMA, []), 0)


def test_bronze_reads_landed_batches_and_json_array_files(spark, folder, tmp_path):
    bronze = BronzeFolder(folder / "odd [name] 100%")
    text = 'a\n"é"\N{LINE SEPARATOR}'
    bronze.land(dated_records(spark, record(1, text, DAY)), f"jobs_{DAY}T10:00.json")
    json_array = json.dumps([{"id": 2, "text": "b"}, {"id": "3"}], indent=4)
    for name in (f"jobs_{DAY}-11-00-00.json", "old.json", "upload.tmp"):
        (tmp_path / "odd [name] 100%" / name).write_text(json_array)
    (tmp_path / "odd [name] 100%" / f"jobs_{DAY}-cut.json").write_text(json_array[:-1])
    assert collect_values(bronze.unreadable(), "content") == [json_array[:-1]]
    assert bronze.dates() == [DAY, None]
    assert collect_rows(bronze.read([DAY]), "id", "text") == [
        ("1", text),
        ("2", "b"),
        ("3", None),
    ]
    assert collect_values(bronze.read([None]), "file_name") == ["old.json"] * 2
    assert collect_rows(bronze.read([date(2020, 1, 1)])) == []


def test_scoped_settings_restores_previous_values(spark):
    keys = ("spark.sql.shuffle.partitions", "spark.hiringlake.made.up")
    with scoped_settings(spark, dict.fromkeys(keys, "3")):
        assert [spark.conf.get(key) for key in keys] == ["3", "3"]
    assert [spark.conf.get(key, None) for key in keys] == ["8", None]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    context = mock.Mock(master=master, **{"getCheckpointDir.return_value": None})
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
    get_shared_folder(
        SimpleNamespace(sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:/a"})
    )
    context.setCheckpointDir.assert_called_once_with("hdfs:/a")
