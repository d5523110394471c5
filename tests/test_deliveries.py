"""Tests for delivery ingestion, using Python's CSV reader as a reference and malformed files."""

import csv
import re
from datetime import date
from itertools import groupby

import pytest

from rationcast.columns import REQUIRED_MEASURES, REQUIRED_SOURCE_COLUMNS
from rationcast.operators.features import build_feature_table
from rationcast.plans import ingest
from rationcast.queries import deliveries
from rationcast.queries.starting_points_sql import PANEL
from rationcast.sources import outputs
from rationcast.sources.inputs import read_delivery_lines, read_records
from tests.builders import make_df, make_input_df, collect_sorted, month, record
from tests.comparison import run_sql

OTHER_MEASURES = REQUIRED_MEASURES[:-1]
HEADER = ",".join(
    ["object_id,district,timeperiod,Population_affected Total", *OTHER_MEASURES]
)


def line(circle="a", district="north", period="2026_06", people="10"):
    return ",".join([circle, district, period, people, *["1"] * len(OTHER_MEASURES)])


def make_delivery_lines_df(spark, **files):
    rows = [
        (name, n, text)
        for name, lines in files.items()
        for n, text in enumerate(lines, 1)
    ]
    non_null_rows = [row for row in rows if row[2] is not None]
    return make_df(
        spark, "file_name string, line_no int, line_text string", non_null_rows
    )


def _parse_number(text):
    is_decimal = re.fullmatch(
        r"\s*[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?\s*", text, re.IGNORECASE
    )
    return float(text) if is_decimal else 0.0


@pytest.fixture(scope="module")
def sample_rows(sample_dir):
    """Parse the sample deliveries with the standard library and return the accepted rows."""
    accepted = []
    rows = run_sql(
        "FROM delivery_lines ORDER BY file_name, line_no", sample_dir
    ).to_pylist()
    for name, lines in groupby(rows, key=lambda row: row["file_name"]):
        (_, header), *data = [
            (r["line_no"], next(csv.reader([r["line_text"]]))) for r in lines
        ]
        header = [column.lower().replace(" ", "_") for column in header]
        for line_no, fields in data:
            if len(fields) != len(header) or not set(REQUIRED_SOURCE_COLUMNS) <= set(
                header
            ):
                continue
            row = dict(zip(header, fields, strict=True))
            circle = row["object_id"]
            district = row["district"].strip()
            period = row["timeperiod"]
            if (
                circle.strip()
                and district
                and re.fullmatch(r"\d{4}[_-](0[1-9]|1[0-2])", period)
            ):
                keys = (name, line_no, circle, district.upper(), period, month(period))
                accepted.append(
                    (
                        *keys,
                        *(_parse_number(row[measure]) for measure in REQUIRED_MEASURES),
                    )
                )
    return accepted


def test_sample_ingestion_matches_python_csv_reader(spark, sample_dir, sample_rows):
    assert (
        collect_sorted(deliveries.ingest_source_files(spark, sample_dir)) == sample_rows
    )
    for file in deliveries.delivery_manifest(spark, sample_dir).collect():
        rows = [row for row in sample_rows if row[0] == file.file_name]
        assert file.accepted_lines == len(rows) == file.data_lines - file.rejected_lines
        assert file.circles == len({row[2] for row in rows})
        assert file.last_date == max((row[5] for row in rows), default=None)


def test_sample_merge_matches_dict_upsert(spark, sample_dir, sample_rows):
    existing = {
        (row["object_id"], row["date"]): row["kits_required"]
        for row in run_sql(PANEL, sample_dir).to_pylist()
    }
    expected = {key: (kits, kits, "kept", None) for key, kits in existing.items()}
    for name, _, circle, _, _, day, *_, people in sample_rows:
        outcome = "replaced" if (circle, day) in existing else "inserted"
        expected[circle, day] = (
            -(-max(people, 0) // 5),
            existing.get((circle, day)),
            outcome,
            name,
        )
    merged_df = deliveries.merge_delivery_into_panel(spark, sample_dir)
    assert collect_sorted(
        merged_df, "object_id", "date", *merged_df.columns[-4:]
    ) == sorted((*key, *values) for key, values in expected.items())


def test_invalid_lines_and_files_are_quarantined_with_reason(spark, tmp_path):
    # These files are synthetic, and most of their lines are deliberately malformed.
    lines_df = make_delivery_lines_df(
        spark,
        mixed=[
            HEADER,
            line(district='"old, ""town"""', people='"1,000"'),
            "",
            line(district='"open'),
            line(district='"closed"early'),
            line() + ",extra",
            line()[:20],
            HEADER,
            line(circle=" "),
        ],
        twice=[HEADER + ",DISTRICT,Boat Count", line() + ",south,3"],
        lacking=[HEADER.replace("mean_rain", "x").replace("crops", "y"), line()],
        unreadable=['"' + HEADER, line()],
        headless=[None, line()],
    )
    store = ingest.DeliveryStore.under(spark, str(tmp_path))
    accepted_df = ingest.ingest(lines_df, store)
    assert collect_sorted(
        accepted_df, "file_name", "district", "kits_required", "other_columns"
    ) == [
        ("mixed", 'OLD, "TOWN"', 0, {}),
        ("twice", "NORTH", 2, {"boat_count": "3"}),
    ]
    assert collect_sorted(
        store.quarantine.read(), "file_name", "line_no", "reason"
    ) == [
        ("headless", 2, "refused_file"),
        ("lacking", 1, "refused_file"),
        ("lacking", 2, "refused_file"),
        ("mixed", 4, "broken_quoting"),
        ("mixed", 5, "broken_quoting"),
        ("mixed", 6, "wrong_field_count"),
        ("mixed", 7, "wrong_field_count"),
        ("mixed", 8, "bad_timeperiod"),
        ("mixed", 9, "missing_object_id"),
        ("unreadable", 1, "refused_file"),
        ("unreadable", 2, "refused_file"),
    ]
    required_columns = ",".join(sorted(REQUIRED_SOURCE_COLUMNS))
    june = date(2026, 6, 1)
    assert collect_sorted(store.loaded_files.read()) == [
        ("headless", 1, 0, 1, True, required_columns, 0, None, None),
        ("lacking", 1, 0, 1, True, "crops,mean_rain", 0, None, None),
        ("mixed", 7, 1, 6, False, "", 1, june, june),
        ("twice", 1, 1, 0, False, "", 1, june, june),
        ("unreadable", 1, 0, 1, True, required_columns, 0, None, None),
    ]


def test_already_ingested_files_are_skipped_unless_forced(spark, tmp_path):
    store = ingest.DeliveryStore.under(spark, str(tmp_path))
    ingest.ingest(
        make_delivery_lines_df(
            spark, first=[HEADER, "cut short", line("a"), line("b")]
        ),
        store,
    )
    redelivered_df = make_delivery_lines_df(
        spark, first=[HEADER, line("c")], second=[HEADER, line("d")]
    )

    assert collect_sorted(ingest.ingest(redelivered_df, store), "object_id") == [("d",)]
    assert ingest.ingest(redelivered_df, store).isEmpty()
    assert collect_sorted(store.accepted.read(), "object_id") == [
        ("a",),
        ("b",),
        ("d",),
    ]

    ingest.ingest(redelivered_df, store, force=True)
    assert collect_sorted(store.accepted.read(), "object_id") == [("c",), ("d",)]
    assert store.quarantine.read().isEmpty()


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path):
    lines = [f"line {line_no}" if line_no % 7 else "" for line_no in range(1, 301)]
    (tmp_path / "zone 1+2.csv").write_text("\r\n".join(lines))
    (tmp_path / "notes.txt").write_text("not a delivery")
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "500")
    assert collect_sorted(read_delivery_lines(session, str(tmp_path))) == [
        ("zone 1+2.csv", line_no, text) for line_no, text in enumerate(lines, 1)
    ]


def test_merge_writes_only_delivered_months_and_ignores_stale_versions(spark, tmp_path):
    table = ingest.panel_table(spark, str(tmp_path / "panel"))
    existing = [
        record(1, "a", "2026_04", people=5),
        record(2, "a", "2026_05", people=50),
    ]
    table.replace(
        ingest.to_stored_panel(make_input_df(spark, "flood_records", existing))
    )
    lines_df = make_delivery_lines_df(
        spark,
        day1=[HEADER, line(period="2026_05", people="500")],
        day2=[
            HEADER,
            line(people="5"),
            line(people="15"),
            line(period="2026-05", people="n/a"),
        ],
    )
    delivered_df = ingest.ingest(
        lines_df, ingest.DeliveryStore.under(spark, str(tmp_path / "store"))
    )

    merged_df = ingest.merge_deliveries(delivered_df, table)
    assert collect_sorted(
        merged_df, "date", "kits_required", "previous_kits", "outcome", "file_name"
    ) == [
        (month("2026_04"), 1, 1, "kept", None),
        (month("2026_05"), 0, 10, "replaced", "day2"),
        (month("2026_06"), 3, None, "inserted", "day2"),
    ]
    written_df = spark.read.parquet(outputs.current_version(spark, table.path).path)
    assert collect_sorted(written_df, "date") == [
        (month("2026_05"),),
        (month("2026_06"),),
    ]

    after_first_merge = collect_sorted(table.read())
    ingest.merge_deliveries(delivered_df, table)
    ingest.merge_deliveries(delivered_df.filter("file_name = 'day1'"), table)
    assert collect_sorted(table.read()) == after_first_merge

    # The merged panel can replace the source records as input to the next cycle.
    features_df = build_feature_table(read_records(spark, table.path))
    assert collect_sorted(features_df, "month", "kits_required", "kits_lag_2")[-1] == (
        6,
        3,
        1,
    )
