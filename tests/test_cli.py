"""The command-line entry point drives the same jobs."""

from __future__ import annotations

from stationflow import cli


def test_query_command_writes_a_result(spark, small_dir, scratch_dir):
    args = cli.build_parser().parse_args(
        ["query", "mean_tmp_by_year", "--tables", small_dir, "--out", f"{scratch_dir}/out"])
    cli.run(args, spark)
    assert spark.read.parquet(f"{scratch_dir}/out").columns == ["year", "mean_tmp"]


def test_publish_and_streaming_commands(spark, small_dir, scratch_dir):
    cli.run(cli.build_parser().parse_args(
        ["publish", "--tables", small_dir, "--results", f"{scratch_dir}/results"]), spark)
    assert spark.read.parquet(f"{scratch_dir}/results/mean_temperatures_by_month").count() > 0
    from stationflow.sources.tables import read_feed_messages
    read_feed_messages(spark, small_dir).write.parquet(f"{scratch_dir}/raw/0")
    cli.run(cli.build_parser().parse_args(
        ["hourly-stream", "--raw", f"{scratch_dir}/raw", "--agg", f"{scratch_dir}/agg",
         "--checkpoint", f"{scratch_dir}/ck1", "--once"]), spark)
    cli.run(cli.build_parser().parse_args(
        ["hourly-upsert", "--agg", f"{scratch_dir}/agg", "--table", f"{scratch_dir}/table",
         "--checkpoint", f"{scratch_dir}/ck2", "--once"]), spark)
    from stationflow.streaming.upsert import hourly_table
    from stationflow import queries
    windows = queries.hourly_stream(spark, small_dir).count()
    assert hourly_table(spark, f"{scratch_dir}/table").count() == windows


def test_every_job_is_offered(spark):
    names = cli._query_names()
    assert "publish_rollups" in names and "report_city" in names and "speed_layer_end_to_end" in names


def test_publish_to_a_database_needs_a_work_folder():
    import pytest
    args = cli.build_parser().parse_args(
        ["publish", "--tables", "t", "--jdbc-url", "jdbc:postgresql://db/x", "--jdbc-property", "user=u",
         "--jdbc-property", "password=p=q"])
    assert args.jdbc_url and dict(i.split("=", 1) for i in args.jdbc_property) == {"user": "u", "password": "p=q"}
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args(["publish", "--tables", "t"])
