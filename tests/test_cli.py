"""End-to-end CLI tests, from loading existing history through collection to reporting."""

import json

import pandas as pd
import pytest

from fareloom.cli import main
from fareloom.plans import get_all_plans
from fareloom.sources.commits import PublishedTableSet
from fareloom.sources.schemas import FARES, ROUTES
from fareloom.sources.store import FareStore
from fareloom.sources.tables import Tables
from tests.builders import (
    attempt,
    entry,
    fare,
    log_row,
    response,
    values,
    write_file,
    write_tables,
)
from tests.disturbances import damage


@pytest.fixture
def run(spark):
    return lambda *args: main([str(arg) for arg in args], spark)


@pytest.fixture
def data(tmp_path):
    return write_tables(
        tmp_path / "data",
        fares=[fare(100)],
        fetch_log=[log_row("success")],
        routes=[entry("HUB-AAA")],
        responses=[response(1, attempt("local", "CHF 100", "$1"), on=1)],
    )


def test_list_prints_every_query_with_description(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == sorted(get_all_plans())
    assert all(line.endswith(".") for line in lines)


def test_load_collect_follow_and_query_end_to_end(spark, run, data, tmp_path, capsys):
    store_dir, dashboard_dir, output_dir = (
        tmp_path / name for name in ("store", "board", "saved")
    )
    run("load", data, store_dir)
    run("load", data, store_dir)
    run("follow", store_dir, dashboard_dir, "latest-fares")
    assert "100.0" in capsys.readouterr().out

    run("collect", data, store_dir, "--max-offers", 1, "--fallback-rate", "CHF=1.25")
    run("follow", store_dir, dashboard_dir, "latest-fares")
    assert "125.0" in capsys.readouterr().out

    run("query", store_dir, "dataset_overview", "--save", output_dir)
    assert values(spark.read.parquet(str(output_dir))) == [(2, 1, 2)]


def test_validates_and_ingests_json_lines(spark, run, data, tmp_path):
    dates = {"fetched_at": "2024-01-01T10:00:00", "departure_date": "2024-01-31"}
    line = json.dumps(response(7, attempt("local", "EUR 100")) | dates)
    (tmp_path / "lines.jsonl").write_text(f"{line}\nnot JSON\n{line}\n")
    run("validate", data, tmp_path / "checked", "--lines", tmp_path / "lines.jsonl")
    quarantine_df = spark.read.parquet(str(tmp_path / "checked" / "quarantine.parquet"))
    assert values(quarantine_df, "verdict") == ["malformed", "repeat"]

    run("ingest", data, tmp_path / "store", tmp_path / "checked" / "responses.parquet")
    assert values(Tables(spark, str(tmp_path / "store")).fares, "price_total") == [108]


def test_ingest_waits_for_success_marker(spark, frames, run, data, tmp_path):
    for request_id, write_marker, expected in (
        (1, True, [1]),
        (2, False, [1]),
        (3, True, [1, 2, 3]),
    ):
        responses_df = frames(
            "responses", [response(request_id, attempt("local", f"${request_id}"))]
        )
        writer = responses_df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", write_marker
        )
        writer.parquet(str(tmp_path / "landing" / "run"), mode="append")
        run(
            "ingest",
            data,
            tmp_path / "store",
            tmp_path / "landing",
            "--marker",
            "_SUCCESS",
        )
        assert (
            values(Tables(spark, str(tmp_path / "store")).fares, "price_total")
            == expected
        )


@pytest.mark.parametrize("file_format", ["csv", "json"])
def test_imports_database_dump_from_text_files(spark, run, data, tmp_path, file_format):
    dates = {"fetched_at": "2023-12-31T23:00:00", "departure_date": "2024-01-30"}
    row = fare(
        99.5, id=4, airline='Two\nlines, "quoted"', raw_offer='{"a": "\\n"}', **dates
    )
    dump_pdf = pd.DataFrame([row], columns=FARES.names)
    dump_path = tmp_path / "dump"
    if file_format == "csv":
        dump_pdf.to_csv(dump_path, index=False)
    else:
        dump_pdf.to_json(dump_path, orient="records", lines=True)
    run(
        "import", data, tmp_path / "store", "--dump", dump_path, "--format", file_format
    )
    columns = ("id", "price_total", "stops", "airline", "raw_offer")
    stored_df = Tables(spark, str(tmp_path / "store")).fares
    assert values(stored_df, *columns) == [tuple(row[name] for name in columns)]


# Command -> (output table, column to check, expected values).
JOBS = {
    "daily": ("fares.parquet", "price_total", [1, 100]),
    "worklist": ("current/worklist.parquet", "days_ahead", [7, 90]),
    "report": ("current/route_summary.parquet", "avg_t30", [100]),
    "dashboard": ("current/region.parquet", "item", ["North"]),
    "routes": ("", "region", ["North"]),
    "summary": ("", "sum_cents", [10_000]),
    "dedupe": ("current/fares.parquet", "n_copies", [1]),
    "reprice": ("current/fares.parquet", "repriced", [False]),
    "coverage": ("current/sketches.parquet", "region", ["North"]),
    "train": ("current/network.parquet", "weight", [1]),
}


@pytest.mark.parametrize("command", JOBS)
def test_each_job_writes_expected_output(spark, run, data, tmp_path, command):
    table, column, expected = JOBS[command]
    run(command, data, tmp_path / "output")
    assert (
        values(spark.read.parquet(str(tmp_path / "output" / table)), column) == expected
    )


def test_export_prints_output_path(spark, run, data, tmp_path, capsys):
    run("export", data, tmp_path / "output")
    exported_df = spark.read.csv(capsys.readouterr().out.strip(), header=True)
    assert values(exported_df, "region", "price_total") == [("North", "100.0")]


@pytest.mark.parametrize(
    "command, average", [("dedupe", 55), ("reprice", 40), ("clean", 60)]
)
def test_report_reads_cleaned_history(spark, run, tmp_path, command, average):
    fares = [fare(0), fare(0), fare(110, raw_offer='{"price_raw": "$120"}')]
    data_dir = write_tables(tmp_path / "data", fares=fares, routes=[entry("HUB-AAA")])
    run(command, data_dir, tmp_path / "clean")
    run("report", f"{tmp_path}/clean/current,{data_dir}", tmp_path / "report")
    summary_df = PublishedTableSet(spark, str(tmp_path / "report")).read(
        "route_summary"
    )
    assert values(summary_df, "region", "avg_t30") == [("North", average)]


@pytest.mark.parametrize("command", ["report", "dashboard"])
def test_output_from_stored_summary_matches_direct_output(
    spark, run, awkward_folder, tmp_path, command
):
    run(command, awkward_folder, tmp_path / "direct")
    run(command, awkward_folder, tmp_path / "summed", "--summary", tmp_path / "summary")
    for expected_path in (tmp_path / "direct" / "current").glob("*.parquet"):
        actual_path = tmp_path / "summed" / "current" / expected_path.name
        assert values(spark.read.parquet(str(actual_path))) == values(
            spark.read.parquet(str(expected_path))
        )


def test_refresh_and_charts_do_not_reread_processed_fares(
    spark, frames, run, data, tmp_path, capsys
):
    store_dir = tmp_path / "store"
    dashboard_dir = tmp_path / "board"
    for row, region in ((fare(100, id=50), "North"), (fare(300, id=3), "South")):
        processed_files = list(store_dir.rglob("part-*.parquet"))
        FareStore(spark, str(store_dir)).append_fares(frames("fares", [row]))
        damage(processed_files)
        write_file(
            tmp_path / "data" / "routes.parquet", [entry("HUB-AAA", region)], ROUTES
        )
        run("refresh", f"{store_dir},{data}", dashboard_dir)
    regions_df = PublishedTableSet(spark, str(dashboard_dir)).read("region")
    assert values(regions_df, "item", "avg_price") == [("South", 200)]

    capsys.readouterr()
    damage(store_dir.rglob("part-*.parquet"))
    run(
        "charts",
        f"{store_dir},{data}",
        dashboard_dir,
        "--region",
        "South",
        "--routes",
        "HUB-AAA",
    )
    assert capsys.readouterr().out.count("200.0") == 3


def test_query_accepts_dashboard_filters(spark, run, tmp_path):
    fares = [
        fare(1),
        fare(2, ahead=7),
        fare(3, "HUB-BBB", ahead=7),
        fare(4, "HUB-CCC", ahead=7),
    ]
    data_dir = write_tables(
        tmp_path / "data", fares=fares, routes=[entry("HUB-AAA"), entry("HUB-BBB")]
    )
    filter_args = (
        "--horizon",
        7,
        "--region",
        "North",
        "--routes",
        "HUB-AAA",
        "HUB-CCC",
    )
    run(
        "query", data_dir, "route_daily_avg", "--save", tmp_path / "saved", *filter_args
    )
    assert values(spark.read.parquet(str(tmp_path / "saved")), "avg_price") == [2]
    with pytest.raises(SystemExit, match="takes no --horizon"):
        run("query", data_dir, "route_detail", *filter_args)
