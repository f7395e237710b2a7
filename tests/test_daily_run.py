"""End-to-end tests of the daily run on plain files, covering settings, the CLI and failure handling.

All orders and customers are synthetic.
"""

import json
from dataclasses import replace
from datetime import date
from pathlib import Path

import duckdb
import pytest

from salestrata.cli import main
from salestrata.operators.activity import ACTIVITY_COUNTS
from salestrata.operators.merge import FAR_FUTURE, OnMissing
from salestrata.plans.daily import RunFailedError, open_layer, run_daily
from salestrata.plans.gold_sales import import_history
from salestrata.plans.settings import (
    LAYERS,
    Settings,
    SettingsError,
    example_settings,
    load_settings,
    parse_settings,
)
from salestrata.plans.upsert import REJECTS
from salestrata.quality.gates import QualityGateError
from salestrata.schemas import (
    HISTORY_SCHEMA,
    LANDING_COLUMNS,
    LANDING_HEADERS,
    UPDATE_SCHEMA,
    VALIDITY_COLUMNS,
)
from salestrata.sources.landing import Landing
from salestrata.storage.table import Table
from tests.helpers import (
    assert_same_rows,
    make_df,
    make_landing_record,
    utc,
    write_landing_file,
)

MONDAY = utc(2024, 1, 1, 7)
TUESDAY = utc(2024, 1, 2, 7)
EXPORT_RECORDS = [
    make_landing_record("007", city="Alby"),
    make_landing_record("007", city="Alby"),
    make_landing_record("B", city="Brook", order_date="31/02/2023"),
    make_landing_record(None),
]


@pytest.fixture
def settings(tmp_path) -> Settings:
    write_landing_file(tmp_path / "landing" / "orders 1.csv", EXPORT_RECORDS)
    return Settings.under(str(tmp_path), Landing(str(tmp_path / "landing")))


@pytest.fixture
def settings_file(settings, tmp_path) -> str:
    (tmp_path / "run.toml").write_text(example_settings())
    return str(tmp_path / "run.toml")


def deliver(settings: Settings, records) -> None:
    write_landing_file(Path(settings.landing.folder) / "orders 1.csv", records)


def read_sales_versions(spark, settings: Settings):
    return (
        open_layer(spark, settings, "gold_sales")
        .read()
        .select("order_id", "city", *VALIDITY_COLUMNS)
    )


def test_first_run_populates_every_layer(spark, settings):
    reports = run_daily(spark, settings, MONDAY)
    rows_written = {report.layer: report.counts["rows_written"] for report in reports}
    assert rows_written == {
        "bronze": 4,
        "silver": 4,
        "gold_customer": 1,
        "gold_sales": 2,
    }
    assert reports[1].counts["unreadable_dates"] == 1

    silver = open_layer(spark, settings, "silver")
    lineage_df = (
        silver.read()
        .select("source_file", "file_path", "execution_datetime")
        .distinct()
    )
    assert_same_rows(lineage_df, [("orders 1.csv", silver.location, MONDAY)])
    partition_path = "partition_year=2023/partition_month=12/partition_day=30"
    assert any(partition_path in path for path in silver.read().inputFiles())
    rejects_df = open_layer(spark, settings, "gold_sales").companion(REJECTS).read()
    assert_same_rows(rejects_df.select("side", "order_id"), [("source", None)])


def test_next_run_versions_changed_orders(spark, settings):
    relaxed_tables = settings.tables | {
        "bronze": replace(settings.tables["bronze"], max_shrink=1.0)
    }
    settings = replace(settings, tables=relaxed_tables, on_missing=OnMissing.EXPIRE)
    run_daily(spark, settings, MONDAY)
    deliver(settings, [make_landing_record("007", city="Dale")])
    run_daily(spark, settings, TUESDAY)
    expected = [
        ("007", "Alby", False, MONDAY, TUESDAY),
        ("007", "Dale", True, TUESDAY, FAR_FUTURE),
        ("B", "Brook", False, MONDAY, TUESDAY),
    ]
    assert_same_rows(read_sales_versions(spark, settings), expected)
    with pytest.raises(ValueError, match="holds a later run"):
        run_daily(spark, settings, MONDAY)


def test_run_stops_at_first_failure_and_resumes_from_failed_layer(spark, settings):
    def fail_quality_gate(_):
        raise QualityGateError("not today")

    with pytest.raises(RunFailedError) as exc_info:
        run_daily(spark, settings, MONDAY, gates={"gold_customer": fail_quality_gate})
    assert [report.layer for report in exc_info.value.finished] == ["bronze", "silver"]
    published_layers = [
        layer for layer in LAYERS if open_layer(spark, settings, layer).current
    ]
    assert published_layers == ["bronze", "silver"]

    resumed_reports = run_daily(spark, settings, MONDAY)
    assert [report.skipped for report in resumed_reports] == [True, True, False, False]
    rerun_reports = run_daily(spark, settings, MONDAY)
    assert {(report.skipped, report.edition) for report in rerun_reports} == {(True, 1)}


def test_missing_landing_directory_fails_run(spark, settings, tmp_path):
    with pytest.raises(RunFailedError) as exc_info:
        run_daily(
            spark, replace(settings, landing=Landing(str(tmp_path / "nowhere"))), MONDAY
        )
    assert isinstance(exc_info.value.__cause__, FileNotFoundError)


def test_null_is_current_flag_fails_merge(spark, settings):
    invalid_history_df = make_df(
        spark, HISTORY_SCHEMA, [("A", None, None, None, None, None, MONDAY, TUESDAY)]
    )
    import_history(invalid_history_df, open_layer(spark, settings, "gold_sales"))
    with pytest.raises(RunFailedError, match="gold_sales") as exc_info:
        run_daily(spark, settings, TUESDAY)
    assert "has a row with a null" in str(exc_info.value.__cause__)
    assert open_layer(spark, settings, "gold_sales").current.number == 1


def test_truncated_export_is_rejected(spark, settings_file):
    settings = load_settings(spark, settings_file)
    run_daily(spark, settings, MONDAY)
    write_landing_file(
        Path(settings_file).parent / "landing" / "orders 1.csv", EXPORT_RECORDS[:1]
    )
    with pytest.raises(RunFailedError, match="bronze") as exc_info:
        run_daily(spark, settings, TUESDAY)
    assert isinstance(exc_info.value.__cause__, QualityGateError)
    assert spark.table(settings.tables["bronze"].name).count() == len(EXPORT_RECORDS)


@pytest.mark.parametrize("offered", [0, 3])
def test_missing_or_truncated_export_leaves_tables_unchanged_by_default(
    spark, settings, offered
):
    run_daily(spark, settings, MONDAY)
    deliver(settings, EXPORT_RECORDS[:offered])
    landing = replace(settings.landing, pattern="*.csv" if offered else "*.none")
    with pytest.raises(RunFailedError, match=f"from 4 to {offered} rows"):
        run_daily(spark, replace(settings, landing=landing), TUESDAY)
    assert [open_layer(spark, settings, layer).current.number for layer in LAYERS] == [
        1
    ] * 4


def test_rejects_include_lineage_and_are_not_duplicated(spark, settings):
    deliver(settings, [*EXPORT_RECORDS[:3], make_landing_record(None, row_id="77")])
    for run_at in (MONDAY, TUESDAY):
        run_daily(spark, settings, run_at)
    rejects_df = open_layer(spark, settings, "gold_sales").companion(REJECTS).read()
    lineage_df = rejects_df.select(
        "side", "row_id", "source_file", "execution_datetime"
    )
    assert_same_rows(lineage_df, [("source", 77, "orders 1.csv", TUESDAY)])


def test_inferred_columns_pass_through_to_silver(spark, settings):
    header = [*LANDING_HEADERS[1:10], "Gift Wrap", "Units"]
    record = [*make_landing_record("12")[1:10], "true", "3"]
    write_landing_file(Path(settings.landing.folder) / "orders 1.csv", [record], header)
    inference_settings = replace(
        settings, landing=replace(settings.landing, infer_schema=True)
    )
    run_daily(spark, inference_settings, MONDAY)
    silver_df = open_layer(spark, settings, "silver").read()
    actual_df = silver_df.select("order_id", "order_date", "gift_wrap", "units")
    assert_same_rows(actual_df, [("12", date(2023, 12, 30), True, 3)])


def test_column_name_collision_fails_silver(spark, settings):
    path = Path(settings.landing.folder) / "orders 1.csv"
    write_landing_file(
        path, [[*EXPORT_RECORDS[0], "x"]], [*LANDING_HEADERS, "ship_mode"]
    )
    inference_settings = replace(
        settings, landing=replace(settings.landing, infer_schema=True)
    )
    with pytest.raises(RunFailedError, match="silver") as exc_info:
        run_daily(spark, inference_settings, MONDAY)
    assert "several columns would be named ship_mode" in str(exc_info.value.__cause__)


def test_json_files_are_loaded_and_malformed_lines_quarantined(spark, settings):
    lines = [json.dumps({"Order ID": "J", "City": "Jura"}), "", '{"Order ID": "cut']
    (Path(settings.landing.folder) / "orders.json").write_text("\n".join(lines))
    settings = replace(settings, landing=replace(settings.landing, pattern="*.json"))
    bronze_report, *_ = run_daily(spark, settings, MONDAY)
    assert bronze_report.counts == {
        "rows_read": 2,
        "rows_written": 1,
        "rows_set_aside": 1,
    }
    assert_same_rows(
        read_sales_versions(spark, settings), [("J", "Jura", True, MONDAY, FAR_FUTURE)]
    )
    quarantine_df = open_layer(spark, settings, "bronze").companion("quarantine").read()
    assert_same_rows(quarantine_df, [("orders.json", lines[2])])


def test_relative_locations_resolve_against_settings_directory():
    text = example_settings().replace(
        'location = "silver"', 'location = "hdfs://cluster/silver"'
    )
    settings = parse_settings(text, "/data/sales")
    assert settings.landing.glob == "/data/sales/landing/*.csv"
    assert settings.tables["gold_sales"].location == "/data/sales/gold/sales"
    assert settings.tables["silver"].location == "hdfs://cluster/silver"


@pytest.mark.parametrize(
    ("sound", "flawed", "complaint"),
    [
        ('location = "silver"', "", "silver.location is missing"),
        ("[gold_customer]", "[gold_customers]", r"\[gold_customer\] is missing"),
        ("infer_schema =", "infer_types =", "landing.infer_types is unknown"),
        ("multi_line = false", 'multi_line = "no"', "must be of type bool"),
        ('location = "silver"', 'location = "bronze/"', "of its own"),
        ("sales_silver.order_lines", "order_lines", "schema.table"),
        ('on_missing = "drop"', 'on_missing = "forget"', "forget"),
        ('"dd/MM/yyyy"', '"dd/MM/yy"', "date format"),
        ("max_shrink = 0.2", "max_shrink = 50.0", "share"),
        ("00:00:00Z", "00:00:00", "time zone"),
    ],
)
def test_invalid_settings_are_rejected(sound, flawed, complaint):
    with pytest.raises(SettingsError, match=complaint):
        parse_settings(example_settings().replace(sound, flawed), "/data")


@pytest.fixture
def command(spark, monkeypatch, capsys):
    """Provide a CLI runner that uses the test SparkSession and returns (exit code, stdout + stderr)."""
    monkeypatch.setattr("salestrata.cli.build_session", lambda: spark)

    def run_cli(*args: str) -> tuple[int, str]:
        return main(args), "".join(capsys.readouterr())

    return run_cli


def test_cli_run_and_rollback(spark, command, settings, settings_file):
    exit_code, output = command("run", settings_file, "--run-at", "2024-01-01T07:00")
    assert exit_code == 0 and "gold_sales: edition 1 published" in output
    deliver(settings, [*EXPORT_RECORDS, make_landing_record("C")])
    command("run", settings_file, "--run-at", "2024-01-02T08:00+01:00")
    assert (
        "2\t2024-01-02T07:00:00" in command("editions", settings_file, "gold_sales")[1]
    )
    assert spark.table("sales_gold.order_history").count() == 3

    assert command("rollback", settings_file, "gold_sales", "1")[0] == 0
    assert spark.table("sales_gold.order_history").count() == 2
    assert (
        command("unused", settings_file, "gold_sales", "--keep", "1")[1].count(
            "write_id="
        )
        == 1
    )


def test_updates_propagate_to_silver_and_both_gold_tables(
    spark, command, settings_file, tmp_path
):
    command("run", settings_file, "--run-at", "2024-01-01T07:00")
    for update_id, (city, hour) in enumerate(
        {"Cove": 8, "Dale": 10, "Overtaken": 9}.items(), 1
    ):
        line = dict(
            zip(
                LANDING_COLUMNS,
                make_landing_record("C", order_date="05/03/2024", city=city),
            )
        )
        message = line | {
            "row_id": 9,
            "update_id": update_id,
            "changed_at": utc(2024, 3, 5, hour),
        }
        updates_dir = str(tmp_path / f"updates {update_id}")
        make_df(spark, UPDATE_SCHEMA, [message]).write.parquet(updates_dir)
        assert (
            command(
                "update",
                settings_file,
                updates_dir,
                "--run-at",
                f"2024-04-0{update_id}",
            )[0]
            == 0
        )

    lines_df = spark.table("sales_silver.order_lines").select("order_id", "city")
    initial_rows = [("007", "Alby"), ("007", "Alby"), ("B", "Brook"), (None, None)]
    assert_same_rows(lines_df, [*initial_rows, ("C", "Dale")])
    activity_df = spark.table("sales_gold.customer_activity").select(*ACTIVITY_COUNTS)
    assert_same_rows(activity_df, [(1, 3, 3, 4)])
    history_df = spark.table("sales_gold.order_history").select("city", "is_current")
    assert_same_rows(
        history_df, [("Alby", True), ("Brook", True), ("Cove", False), ("Dale", True)]
    )


def test_cli_lists_paths_and_compacts_table_by_location(spark, command, tmp_path):
    table = Table(spark, str(tmp_path / "stock"), ["shelf"])
    for row_id in range(3):
        table.append(make_df(spark, "id int, shelf int", [(row_id, 1), (row_id, 2)]))
    table.replace_partitions(make_df(spark, "id int, shelf int", [(9, 2)]), [(2,)])
    paths = command("paths", table.location)[1].splitlines()
    with duckdb.connect() as db:
        relation = db.read_parquet(
            [f"{path}/*.parquet" for path in paths], hive_partitioning=True
        )
        assert sorted(relation.select("id", "shelf").fetchall()) == [
            (0, 1),
            (1, 1),
            (2, 1),
            (9, 2),
        ]
    assert "2 files in place of 4" in command("compact", table.location)[1]
    assert command("paths", str(tmp_path / "absent"))[0] == 2


def test_cli_adopt_rejects_invalid_schema_and_repeat_import(
    spark, command, settings_file, data_root
):
    exit_code, output = command(
        "adopt", settings_file, f"{data_root}/sf0.001/bronze_lines.parquet"
    )
    assert (
        exit_code == 2
        and "lacks the columns is_current, start_date, end_date" in output
    )
    history_path = f"{data_root}/sf0.001/order_history.parquet"
    expected_output = f"adopted {spark.read.parquet(history_path).count()} versions\n"
    assert command("adopt", settings_file, history_path) == (0, expected_output)
    assert command("adopt", settings_file, history_path)[0] == 2


def test_cli_reports_errors_on_one_line(command, tmp_path):
    assert command("job", "nonsense", str(tmp_path)) == (
        2,
        "salestrata: there is no job nonsense; the command `jobs` lists them\n",
    )
    assert command("run", str(tmp_path / "absent.toml"))[0] == 2
