"""The command-line jobs, run in-process on the small tables."""

import pytest

from deckscope import cli
from deckscope.operators import decks as D
from deckscope.operators import battles as B
from deckscope.plans import incremental as I
from deckscope.sources.inputs import DataDir
from deckscope.workspace import new_run_dir
from tests.compare import assert_same_rows, spark_rows


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.001"


def test_report_job_writes_the_report(spark, small):
    out = new_run_dir(spark, "cli-report")
    cli.main(["report", "deck_stats", "--input", small, "--out", f"{out}/deck_stats"], spark=spark)
    expected = D.deck_stats(B.battles_from_log(DataDir(spark, small).battle_log()))
    assert_same_rows(spark_rows(spark.read.parquet(f"{out}/deck_stats")), spark_rows(expected))


def test_nightly_job_writes_a_snapshot(spark, small):
    wh = new_run_dir(spark, "cli-nightly")
    cli.main(["nightly", "--input", small, "--warehouse", wh, "--snapshot", f"{wh}/snapshot"], spark=spark)
    cells = spark.read.parquet(f"{wh}/snapshot")
    columns = {r.column for r in cells.select("column").distinct().collect()}
    assert {"stats:win_rate", "rel:top_synergy_1", "rec:deck1"} <= columns


def test_incremental_job_is_safe_to_rerun(spark, small):
    wh = new_run_dir(spark, "cli-incremental")
    args = ["incremental", "--input", small, "--warehouse", wh]
    cli.main(args, spark=spark)
    cli.main(args, spark=spark)
    stored = spark.read.parquet(I.BattleTables(f"{wh}/incremental").battles)
    assert stored.count() == B.battles_from_log(DataDir(spark, small).battle_log()).count()


def test_input_bytes_sizes_the_session(spark, small):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    out = new_run_dir(spark, "cli-sized")
    try:
        cli.main(["report", "ingest_lag_report", "--input", small, "--out", f"{out}/lag",
                  "--input-bytes", str(1024 ** 4)], spark=spark)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "4096"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def _file_source(small):
    return ["--source", "parquet", "--source-path", small, "--option", "pathGlobFilter=match_messages.parquet"]


def test_malformed_source_option_is_a_usage_error():
    with pytest.raises(SystemExit):
        cli.parser().parse_args(["consume", "--input", "x", "--out", "y", "--option", "no-equals-sign"])
    args = cli.parser().parse_args(["consume", "--input", "x", "--out", "y", "--option", "a=b=c"])
    assert args.option == [("a", "b=c")]
