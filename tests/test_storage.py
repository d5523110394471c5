"""Tests for published outputs, keyed tables, staging storage and CSV readers."""

from datetime import date
from itertools import count
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from rationcast.columns import REQUIRED_MEASURES, MissingColumnsError
from rationcast.operators.panel import clean_panel
from rationcast.sources import files, inputs, outputs, schemas, workspace
from rationcast.sources.keyed_table import KeyedTable, open_table
from tests.builders import make_df, collect_sorted


def with_failing_column(df):
    return df.withColumn("kits", F.raise_error("executor lost").cast("int"))


def test_csv_round_trip_preserves_strings_and_numbers(spark, tmp_path):
    # Synthetic strings covering edge cases that CSV writers often corrupt.
    texts = ["a,b", '"', '""', 'x"y', "\\", '\\"', " x ", "a\nb", "a\r\nb\r"]
    texts += ["#", "null", "é" * 50_000, '"\0', "\t", '\\\\"', ","]
    numbers = [0.1 + 0.2, 1e-300, -1.5e300, 5e-324] * 4
    rows = [
        (text, number, date(2025, 1, 1))
        for text, number in zip(texts, numbers, strict=True)
    ]
    df = make_df(spark, "text string, x double, day date", [*rows, ("", None, None)])
    assert collect_sorted(outputs.publish_csv(df, str(tmp_path))) == [
        *sorted(rows),
        (None, None, None),
    ]
    single_line_df = df.dropna().filter(~F.col("text").contains("\n"))
    assert collect_sorted(
        outputs.publish_csv(single_line_df, str(tmp_path))
    ) == collect_sorted(single_line_df)


def test_publish_overwrites_for_all_readers_and_hides_failed_writes(spark, tmp_path):
    def read_raw_csv():
        return collect_sorted(
            spark.read.csv(path, header=True, recursiveFileLookup=True)
        )

    path = str(tmp_path / "plan")
    first_df, second_df = (make_df(spark, "kits int", [(kits,)]) for kits in (1, 2))
    outputs.publish_csv(first_df, path)
    with pytest.raises(Exception, match="executor lost"):
        outputs.publish_csv(with_failing_column(second_df), path)
    assert read_raw_csv() == [("1",)]
    assert collect_sorted(outputs.read_csv(spark, path, first_df.schema)) == [(1,)]
    assert collect_sorted(outputs.publish_csv(second_df, path)) == [(2,)]
    assert (
        read_raw_csv() == collect_sorted(spark.read.csv(path, header=True)) == [("2",)]
    )
    assert len(list(tmp_path.rglob("part-*.csv"))) == 1


def test_publish_only_deletes_files_written_by_current_run(
    spark, tmp_path, monkeypatch
):
    path = str(tmp_path / "plan")
    df = make_df(spark, "kits int", [(1,)])
    outputs.publish_csv(df, path)
    monkeypatch.setattr(outputs, "_made_here", set())
    outputs.publish_csv(df, path)
    (superseded_dir,) = outputs.superseded_folders(spark, path)
    assert spark.read.csv(superseded_dir).count() == spark.read.csv(path).count() == 2

    with pytest.raises(FileExistsError, match="plan"):
        outputs.publish_csv(df, str(tmp_path))


@pytest.mark.parametrize("moves_before_crash", [0, 1, 3])
def test_next_read_completes_interrupted_swap(
    spark, tmp_path, monkeypatch, moves_before_crash
):
    def publish(kits):
        df = make_df(spark, "reason string, kits int", [("a", kits), ("b", kits)])
        outputs.publish_parquet(df, str(tmp_path), partition_by=["reason"])

    def move_until_crash(*args):
        if next(move_counter) == moves_before_crash:
            raise InterruptedError
        original_move(*args)

    publish(1)
    original_move, move_counter = files.move, count()
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "move", move_until_crash)
        publish(2)
    assert collect_sorted(outputs.read_parquet(spark, str(tmp_path))) == [
        ("a", 2),
        ("b", 2),
    ]


def test_read_csv_rejects_header_schema_mismatch(spark, tmp_path):
    df = make_df(spark, "a int, b int", [(1, 2)])
    reordered_schema = df.select("b", "a").schema
    outputs.publish_csv(df, str(tmp_path / "published"))
    with pytest.raises(ValueError, match="header"):
        outputs.read_csv(spark, str(tmp_path / "published"), reordered_schema)
    (tmp_path / "plain.csv").write_text("a,b\n1,2\n")
    with pytest.raises(Exception, match="header|FAILED_READ_FILE"):
        outputs.read_csv(spark, str(tmp_path / "plain.csv"), reordered_schema).collect()


def test_error_messages_identify_missing_outputs_and_inputs(spark, tmp_path):
    path = str(tmp_path / "nothing")
    with pytest.raises(outputs.MissingOutputError, match="nothing"):
        outputs.read_csv(spark, path, schemas.DISTRICT_PLAN)
    with pytest.raises(inputs.MissingInputError, match="delivery_lines"):
        inputs.read_table(spark, path, "delivery_lines")
    assert outputs.read_json(
        spark, path, schemas.ACCURACY_RECORD, optional=True
    ).isEmpty()


def test_reads_multiline_json_with_missing_metrics(spark, tmp_path):
    (tmp_path / "metrics.json").write_text('{\n  "mae_kits": 2.5\n}')
    metrics_df = outputs.read_json(
        spark, str(tmp_path / "metrics.json"), schemas.ACCURACY_RECORD
    )
    assert collect_sorted(metrics_df, "mae_kits", "rmse_kits") == [(2.5, None)]


def test_source_export_columns_are_resolved_by_header_name(spark, tmp_path):
    measures = [
        name for name in REQUIRED_MEASURES if name != "population_affected_total"
    ]
    header = [
        "Population_affected_Total",
        "timeperiod",
        "district",
        "object_id",
        "Boats (no.)",
    ]
    lines = [
        header + measures,
        ["11", "2025_01", "north", "007", "n/a"] + ["1"] * len(measures),
    ]
    path = tmp_path / "export.csv"
    path.write_text("\r\n".join(map(",".join, lines)))
    panel_df = clean_panel(inputs.read_records(spark, str(path)))
    columns = ["object_id", "kits_required", "`boats_(no.)`", "roads"]
    assert collect_sorted(panel_df, *columns) == [("007", 3, 0, 0)]

    path.write_text(",".join(header))
    with pytest.raises(MissingColumnsError, match="max_rain, mean_rain"):
        inputs.read_records(spark, str(path))


@pytest.mark.parametrize(
    ("remark", "is_split"), [('a, ""b""', True), ("two\nlines", False)]
)
def test_large_export_is_split_unless_multiline_and_keeps_last_duplicate(
    spark, tmp_path, remark, is_split
):
    header = ["object_id", "district", "timeperiod", "dtname", *REQUIRED_MEASURES]
    num_measures = len(REQUIRED_MEASURES)
    lines = [
        [f"c{n % 40}", "x", "2025_01", f'"{remark}"', *[str(n)] * num_measures]
        for n in range(400)
    ]
    path = tmp_path / "export.csv"
    path.write_text("\n".join(map(",".join, [header, *lines])))

    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "7k")
    records_df = inputs.read_records(session, str(path))
    assert (
        records_df.select(F.spark_partition_id()).distinct().count() > 5
    ) == is_split
    expected = [(n, remark.replace('""', '"')) for n in range(360, 400)]
    assert collect_sorted(clean_panel(records_df), "mean_rain", "dtname") == expected


@pytest.mark.parametrize("partition_by", [(), ("date",)])
def test_keyed_table_applies_changes_in_order(spark, tmp_path, partition_by):
    may, june = date(2026, 5, 1), date(2026, 6, 1)

    def make_kits_df(*rows):
        return make_df(spark, "date date, name string, kits int", rows)

    table = KeyedTable(spark, str(tmp_path), ("date", "name"), partition_by)
    table.replace(make_kits_df((may, "a", 1), (june, "a", 2), (june, "b", 3)))
    snapshot_df = table.read()
    table.upsert(
        make_kits_df((june, "a", 20), (june, "c", 4)),
        deleted_keys=make_kits_df((june, "b", None)),
    )
    with pytest.raises(Exception, match="executor lost"):
        table.upsert(with_failing_column(make_kits_df((may, "a", 0))))
    assert collect_sorted(table.read()) == [
        (may, "a", 1),
        (june, "a", 20),
        (june, "c", 4),
    ]

    table.replace_part(
        make_kits_df((june, "b", 30)), lambda df: df.filter(F.col("date") == june)
    )
    assert collect_sorted(table.read()) == [(may, "a", 1), (june, "b", 30)]
    assert collect_sorted(snapshot_df) == [
        (may, "a", 1),
        (june, "a", 2),
        (june, "b", 3),
    ]

    reopened = open_table(spark, str(tmp_path))
    assert reopened == table
    reopened.compact()
    assert len(outputs.live_versions(spark, str(tmp_path))) == 1
    assert collect_sorted(table.read()) == [(may, "a", 1), (june, "b", 30)]


def test_compaction_skips_unchanged_partitions(spark, tmp_path):
    def make_kits_df(kits, *months):
        return make_df(
            spark, "date date, kits int", [(date(2026, n, 1), kits) for n in months]
        )

    def upsert_and_compact(kits, *months):
        table.upsert(make_kits_df(kits, *months))
        table.compact()
        outputs.remove_superseded_versions(spark, table.path)
        return sorted(
            f"{path.parent.name} {path.name}" for path in tmp_path.rglob("date=*")
        )

    table = KeyedTable(spark, str(tmp_path), ("date",), ("date",))
    table.replace(make_kits_df(1, 5, 6))
    assert upsert_and_compact(2, 6)[2:] == ["v000003 date=2026-06-01"]
    assert upsert_and_compact(3, 5) == [
        "v000003 date=2026-06-01",
        "v000005 date=2026-05-01",
    ]
    assert collect_sorted(table.read()) == [
        (date(2026, 5, 1), 3),
        (date(2026, 6, 1), 2),
    ]


def test_staged_tables_remain_in_checkpoint_dir_until_released(spark):
    staged_df = workspace.stage(spark.range(1, numPartitions=1))
    (staged_file,) = staged_df.inputFiles()
    assert staged_file.startswith(Path(spark.conf.get("spark.checkpoint.dir")).as_uri())
    workspace.release_staged(staged_df.select("id"))
    assert files.exists(spark, staged_file)
    workspace.release_staged(staged_df)
    assert not files.exists(spark, staged_file)


def test_staged_step_keeps_result_and_releases_intermediates(spark):
    def run_step():
        intermediate_df = workspace.stage(input_df)
        intermediate_files.extend(intermediate_df.inputFiles())
        return intermediate_df

    input_df = workspace.stage(spark.range(1, numPartitions=1))
    intermediate_files = []
    assert (
        collect_sorted(workspace.stage_and_release_intermediates(run_step))
        == collect_sorted(input_df)
        == [(0,)]
    )
    assert not files.exists(spark, *intermediate_files)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(
            SimpleNamespace(sparkContext=spark_context, conf={})
        )
