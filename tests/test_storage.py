import random
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from hearthline import scratch
from hearthline.concurrency import run_concurrently
from hearthline.plans.exports import export_records
from tests.support import (
    list_data_files,
    make_df,
    read_csv_folder,
    rows,
    sales,
    settings,
)


def test_table_can_be_overwritten_while_reading_from_it(spark, workspace):
    table = workspace.stage("numbers")
    assert not table.exists()
    table.write(spark.range(3))
    for _ in range(3):
        table.write(table.read().selectExpr("id * 2 AS id"))
    assert (table.version(), sorted(rows(table.read()))) == (4, [(0,), (8,), (16,)])


def test_failed_write_preserves_previous_version(spark, workspace):
    table = workspace.stage("numbers")
    table.write(spark.range(1))
    table.write(spark.range(2))
    with pytest.raises((PySparkException, Py4JJavaError)):
        table.write(
            spark.range(100).selectExpr("if(id < 99, id, raise_error('lost')) AS id")
        )
    assert (table.version(), table.read().count()) == (2, 2)


def test_truncated_commit_marker_is_ignored(spark, workspace):
    table = workspace.stage("numbers")
    table.write(spark.range(1))
    Path(table.path, "b").mkdir()
    Path(table.path, "b", "_complete.json").write_text('{"version": 2, "sl')
    assert table.version() == 1


def test_partitioned_table_preserves_column_order_and_types(spark, workspace):
    codes_df = make_df(spark, "code string, homes int", [("007", 1), (None, 2)])
    workspace.stage("codes").write(codes_df, partition_by=["code"])
    reloaded_df = workspace.stage("codes").read()
    assert reloaded_df.dtypes == codes_df.dtypes and set(rows(reloaded_df)) == {
        ("007", 1),
        (None, 2),
    }
    assert (
        workspace.stage("codes").write(codes_df.limit(0), partition_by=["code"]).dtypes
        == codes_df.dtypes
    )


def test_failed_partitioned_write_leaves_all_partitions_unchanged(spark, workspace):
    table = workspace.partitioned("numbers", "id div 10")
    table.write(spark.range(30))
    table.write(table.read([1]).filter("id = 15"), parts=[1, 2])
    with pytest.raises((PySparkException, Py4JJavaError)):
        table.write(
            spark.range(100).selectExpr("if(id < 99, id, raise_error('lost')) AS id")
        )
    assert (table.version(), sorted(rows(table.read()))) == (
        2,
        [(number,) for number in [*range(10), 15]],
    )


def test_rewriting_batch_overwrites_its_rows(spark, workspace):
    table = workspace.batches("log", "id bigint")
    assert table.read().count() == 0
    for batch_id, row_count in [(0, 2), (1, 5), (1, 1)]:
        table.write(spark.range(row_count), batch_id)
    assert sorted(rows(table.read())) == [(0, 0), (0, 1), (1, 0)]
    assert table.read(before=1).count() == 2


def test_export_round_trips_special_characters_and_extreme_numbers(spark, workspace):
    rng = random.Random(4)
    # Synthetic strings chosen to stress CSV quoting, escaping and encoding.
    tokens = [
        '"',
        ",",
        "\n",
        "\r",
        "\r\n",
        "\\",
        " ",
        "\t",
        "#",
        "007",
        "é",
        "NA",
        "null",
        "\U0001f3e0",
        "\x00",
    ]
    texts = [
        *tokens,
        "x" * 30_000,
        *("".join(rng.choices(tokens, k=rng.randrange(1, 6))) for _ in range(500)),
    ]
    input_rows = [
        (text, number, rng.lognormvariate(0, 20), text[::-1])
        for number, text in enumerate(texts)
    ]
    df = make_df(
        spark, "opening string, number int, amount double, closing string", input_rows
    )
    assert (
        sorted(rows(export_records(workspace, "texts", df)), key=lambda row: row[1])
        == input_rows
    )
    csv_rows = read_csv_folder(f"{workspace.folder}/records/texts")
    assert {int(row["number"]): row["opening"] for row in csv_rows} == dict(
        enumerate(texts)
    )


def test_export_writes_iso_dates_decimal_notation_and_empty_fields(spark, workspace):
    sale = {
        "close_date": "2024-03-01 18:30:00",
        "city": "",
        "close_price": 1e7,
        "list_price": 376_188_865.93,
    }
    reloaded_df = export_records(workspace, "sold", sales(spark, [sale]))
    (csv_row,) = read_csv_folder(f"{workspace.folder}/records/sold")
    assert (csv_row["close_date"], csv_row["city"], csv_row["postal_code"]) == (
        "2024-03-01",
        "",
        "01234",
    )
    assert (csv_row["close_price"], csv_row["list_price"]) == (
        "10000000.0",
        "376188865.93",
    )
    assert rows(reloaded_df, "city") == [(None,)]


def test_intermediate_tables_are_written_to_configured_shared_folder(spark, tmp_path):
    session = SimpleNamespace(
        conf={scratch.SHARED_FOLDER_SETTING: "hdfs://shared/work/"}, sparkContext=None
    )
    assert scratch.new_scratch_path(session, "trial").startswith(
        "hdfs://shared/work/hearthline/trial-"
    )
    materialized_df = scratch.materialize(spark.range(3))
    assert all(
        scratch.get_shared_folder(spark).removeprefix("file:") in file
        for file in materialized_df.inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_missing_shared_folder_raises_on_cluster(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(session)


def test_highly_compressed_lookup_with_millions_of_rows_is_not_broadcast(
    spark, tmp_path
):
    spark.range(3_000_000).selectExpr("id % 2 AS key").write.parquet(
        str(tmp_path / "keys")
    )
    assert sum(file.stat().st_size for file in list_data_files(tmp_path)) < 1_000_000
    keys_df = spark.read.parquet(str(tmp_path / "keys"))
    assert not scratch.fits_broadcast(keys_df) and scratch.fits_broadcast(
        keys_df.distinct()
    )


def test_broadcast_check_counts_nested_values_and_rejects_unknown_sizes(spark):
    df = scratch.materialize(
        spark.range(100).selectExpr(
            "map(id, array(struct(repeat('x', 10000)))) AS nested"
        )
    )
    assert scratch.fits_broadcast(df)
    with settings(spark, {scratch.SMALL_TABLE_SETTING: "500000"}):
        assert not scratch.fits_broadcast(df)
    assert not scratch.fits_broadcast(
        spark.createDataFrame([(1,)], "of_unknown_size int")
    )


def test_cleanup_deletes_only_intermediate_files(spark, tmp_path):
    def get_paths(df):
        return [Path(urlparse(file).path) for file in df.inputFiles()]

    spark.range(3).write.parquet(str(tmp_path / "given"))
    source_df = spark.read.parquet(str(tmp_path / "given"))
    temp_df = scratch.materialize(spark.range(3))
    retained_df = scratch.materialize(temp_df)
    scratch.release(source_df, temp_df)
    with scratch.releasing_intermediates():
        (scoped_df,) = run_concurrently(
            spark, [lambda: scratch.materialize(retained_df)]
        )
    step_dfs = []
    result_df = scratch.materialize_and_clean_up(
        lambda: step_dfs.append(scratch.materialize(retained_df)) or step_dfs[0]
    )
    assert all(
        file.exists()
        for file in get_paths(source_df) + get_paths(retained_df) + get_paths(result_df)
    )
    assert not any(
        file.exists()
        for file in get_paths(temp_df) + get_paths(scoped_df) + get_paths(step_dfs[0])
    )
