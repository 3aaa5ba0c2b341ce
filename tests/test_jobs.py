"""Table-writing jobs: reruns, round trips, incremental windows, publishing."""

import datetime as dt
import json

from pyspark.sql import functions as F

from deckscope.operators import battles as B
from deckscope.operators import serving as V
from deckscope.operators.trends import new_card_adoption
from deckscope.plans import battle_queries as BQ
from deckscope.plans import incremental as I
from deckscope.plans import job_queries as Q
from deckscope.plans import jobs as J
from deckscope.sources import files
from deckscope.sources.files import BattleColumns, read_battles_csv, read_catalog_json_array, save_table
from deckscope.sources.inputs import DataDir
from deckscope.workspace import new_run_dir, table_name
from tests.builders import GOLDEN, T0, battle_log, battle_row
from tests.compare import assert_same_rows, spark_rows


def test_ingest_rerun_replaces(spark, sf001):
    wh = J.Warehouse.fresh(new_run_dir(spark, "t-ingest"))
    log = DataDir(spark, sf001).battle_log()
    J.ingest_battles(log, wh)
    again = J.ingest_battles(log, wh)
    assert again.count() == again.select("battle_id").distinct().count() == log.select("battle_id").distinct().count()


def test_orc_round_trip(spark, sf001):
    got = Q.orc_table_write(spark, sf001)
    assert_same_rows(spark_rows(got), spark_rows(BQ._battles(spark, sf001)))


def test_incremental_equals_full(spark, sf001):
    assert_same_rows(spark_rows(Q.card_stats_incremental(spark, sf001)),
                     spark_rows(BQ.card_stats_assemble(spark, sf001)))
    assert_same_rows(spark_rows(Q.battle_ingest_incremental(spark, sf001)),
                     spark_rows(BQ._battles(spark, sf001)))


def assert_tables_hold(spark, tables, log):
    full = B.battles_from_log(log)
    assert_same_rows(spark_rows(spark.read.parquet(tables.battles).select(*B.BATTLE_COLUMNS)), spark_rows(full))
    assert_same_rows(spark_rows(spark.read.parquet(tables.card_stats)), spark_rows(BQ.S.card_stats(full)))


def test_incremental_resumes_where_it_ended(spark):
    log = battle_log(spark, GOLDEN)
    tables = I.BattleTables(new_run_dir(spark, "t-restart"))
    assert I.merged_until(spark, tables) is None
    I.merge_window(spark, log.where(F.col("battle_id") < 3), tables)
    assert I.merged_until(spark, tables) == GOLDEN[1][2]
    I.merge_window(spark, log, tables)
    I.merge_window(spark, log, tables)
    I.merge_window(spark, log.limit(0), tables)
    assert_tables_hold(spark, tables, log)


def test_an_older_window_that_runs_again_moves_nothing_back(spark, sf001):
    log = DataDir(spark, sf001).battle_log()
    tables = I.BattleTables(new_run_dir(spark, "t-rerun"))
    cutoff = I.ingest_midpoint(log)
    I.merge_window(spark, log, tables, high=cutoff)
    I.merge_window(spark, log, tables)
    end = I.merged_until(spark, tables)
    I.merge_window(spark, log, tables, low=cutoff - dt.timedelta(days=3), high=cutoff)
    assert I.merged_until(spark, tables) == end
    assert_tables_hold(spark, tables, log)


def test_late_copy_fills_gaps_of_a_stored_battle(spark):
    # Made up for the test: the first copy of battle 4 misses a winning card and the loser's elixir.
    first = battle_row(4, [1, 2, 3, 4, 5, 6, 7], 3.0, [9, 10, 11, 12, 13, 14, 15, 16], None)
    late = battle_row(4, [1, 2, 3, 4, 5, 6, 7, 8], 3.0, [9, 10, 11, 12, 13, 14, 15, 16], 4.0, ingested=T0 + dt.timedelta(days=2))
    tables = I.BattleTables(new_run_dir(spark, "t-late-copy"))
    day = T0 + dt.timedelta(days=1)
    log = battle_log(spark, [*GOLDEN, first, late])
    I.merge_window(spark, log, tables, high=day)
    for _ in range(2):
        I.merge_window(spark, log, tables, low=day)
        assert_tables_hold(spark, tables, log)


def test_readers_follow_the_pointer(spark):
    snapshots = J.Snapshots(new_run_dir(spark, "t-pointer"))
    for value in ("old", "new"):
        target = snapshots.new_folder()
        J.publish_cells(spark.createDataFrame([("1", value)], "row_key string, value string"), target)
        if value == "old":
            snapshots.make_current(spark, target)
    assert snapshots.current(spark).first()["value"] == "old"
    snapshots.make_current(spark, target)
    assert snapshots.current(spark).first()["value"] == "new"


def test_totals_recommend_the_same_decks(spark, sf001):
    totals = BQ.S.battle_sums(BQ._battles(spark, sf001))
    assert_same_rows(spark_rows(J.recommend_from_totals(totals)), spark_rows(BQ.recommended_decks(spark, sf001)))


def test_stats_pages(spark, sf001):
    pages = Q.stats_page_job(spark, sf001).collect()
    stats = {str(r.card_id): r for r in BQ.card_stats_assemble(spark, sf001).collect()}
    asked = DataDir(spark, sf001).lookup_requests().where("page = 'stats'").count()
    assert len(pages) == asked
    for r in pages:
        assert (r.status == "missing_id") == (not r.card_id)
        if r.card_id in stats:
            assert r.status == "ok" and r.usage == stats[r.card_id].total_appearances and len(r.partners) <= 3


def test_new_card_adoption_by_hand(spark):
    # Made up for the test: card 8 comes out an hour after noon, between the second and third battle.
    released = T0 + dt.timedelta(minutes=60)
    log = battle_log(spark, [
        battle_row(1, [1, 2], 3.0, [8], 3.0, time=T0),
        battle_row(2, [8, 8, None], 3.0, [8], 3.0, time=released),
        battle_row(3, [1], 3.0, [8], 3.0, time=released + dt.timedelta(hours=23)),
        battle_row(4, [1], 3.0, [2], 3.0, time=released + dt.timedelta(hours=24))])
    catalog = spark.createDataFrame([(8, T0, T0), (8, released, released), (1, T0 - dt.timedelta(days=9), T0)],
                                    "card_id int, released_at timestamp, updated_at timestamp")
    rows = sorted(map(tuple, new_card_adoption(B.battles_from_log(log), catalog).collect()))
    assert rows == [(8, 0, 2, 3, 1, 0.75, 1 / 3), (8, 1, 1, 0, 0, 0.0, None)]


def test_recommender_reads_bucketed_events_without_shuffle(spark, sf001):
    wh = J.Warehouse.fresh(new_run_dir(spark, "t-bucket"))
    battles = J.ingest_battles(DataDir(spark, sf001).battle_log(), wh)
    J.write_card_events(battles, wh, buckets=8)
    from deckscope.operators import decks as D
    decks = D.winning_decks_from_events(spark.table(wh.card_events))
    plan = decks._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    recs = J.recommend_from_events(spark.table(wh.card_events))
    assert_same_rows(spark_rows(recs), spark_rows(BQ.recommended_decks(spark, sf001)))


def test_deck_publish_upserts(spark, sf001):
    snap = Q.deck_publish(spark, sf001)
    old = DataDir(spark, sf001).serving_cells()
    recs = {str(r.card_id): json.dumps(r.recommended, separators=(",", ":"))
            for r in BQ.recommended_decks(spark, sf001).collect()}
    got = {(r.row_key, r.column): bytes(r.value).decode("utf-8", "replace") for r in snap.collect()}
    for r in old.collect():
        key = (r.row_key, r.column)
        if r.column == "rec:deck1" and r.row_key in recs:
            continue
        assert got[key] == bytes(r.value).decode("utf-8", "replace")
    for k, v in recs.items():
        assert got[(k, "rec:deck1")] == v
    assert len(got) == snap.count()


def test_nightly_replaces_stats_families_only_for_cards_in_run(spark, sf001):
    snap = Q.nightly_serving_job(spark, sf001)
    stats = {str(r.card_id) for r in BQ.card_stats_assemble(spark, sf001).collect()}
    old = DataDir(spark, sf001).serving_cells().collect()
    got = {(r.row_key, r.column) for r in snap.collect()}
    for r in old:
        fam = r.column.split(":")[0]
        if r.row_key not in stats or fam not in ("stats", "rel", "rec"):
            assert (r.row_key, r.column) in got
    new_cells = {(r.row_key, r.column) for r in V.stats_cells(BQ.card_stats_assemble(spark, sf001)).collect()}
    stale = {(r.row_key, r.column) for r in old if r.row_key in stats and r.column.split(":")[0] in ("stats", "rel")}
    assert new_cells <= got and not ((stale - new_cells) & got)


def test_csv_reader_maps_columns(spark, tmp_path):
    # A tiny CSV with renamed columns and empty fields, made up for the test.
    header = ["id", "when"] + [f"w{i}" for i in range(1, 9)] + ["we"] + [f"l{i}" for i in range(1, 9)] + ["le"]
    lines = [",".join(header),
             "7,2026-03-02T10:00:00.123456Z,1,2,3,4,5,6,7,8,3.5,9,10,,12,13,14,15,16,",
             "7,2026-03-02T10:00:00.123456Z,1,2,3,4,5,6,7,8,3.5,9,10,,12,13,14,15,16,"]
    (tmp_path / "b.csv").write_text("\n".join(lines) + "\n")
    from pyspark.sql import types as T
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("when", T.TimestampType())]
                          + [T.StructField(f"w{i}", T.IntegerType()) for i in range(1, 9)]
                          + [T.StructField("we", T.DoubleType())]
                          + [T.StructField(f"l{i}", T.IntegerType()) for i in range(1, 9)]
                          + [T.StructField("le", T.DoubleType())])
    mapping = BattleColumns("id", "when", tuple(f"w{i}" for i in range(1, 9)), "we",
                            tuple(f"l{i}" for i in range(1, 9)), "le")
    rows = read_battles_csv(spark, str(tmp_path), mapping, schema).collect()
    assert len(rows) == 2
    r = rows[0]
    assert r.loser_cards == [9, 10, None, 12, 13, 14, 15, 16] and r.loser_elixir is None
    assert r.battle_time.microsecond == 123456


def test_json_catalog_last_object_wins(spark, tmp_path):
    # A made-up catalog file: a repeated id, an extra field and a missing name.
    (tmp_path / "cards.json").write_text(
        '[\n {"id": 1, "name": " One "},\n {"id": 2, "name": "Two", "extra": [1, 2]},\n'
        ' {"id": 1, "name": "Uno"},\n {"id": 3}\n]\n')
    got = {r.card_id: r.card_name for r in read_catalog_json_array(spark, str(tmp_path)).collect()}
    assert got == {1: "Uno", 2: "Two", 3: None}


def test_save_table_by_name(spark, tmp_path):
    name = table_name("t")
    df = spark.createDataFrame([(1, [1, None])], "a int, b array<int>")
    save_table(df, name, str(tmp_path / name))
    again = save_table(df, name, str(tmp_path / name))
    assert spark.table(name).collect() == again.collect() == df.collect()


def test_more_battles_make_more_buckets_of_card_events(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(files, "BATTLES_PER_BUCKET", 50)
    battles = spark.range(1000).selectExpr(
        "id AS battle_id", "array(1, 2, 3, 4, 5, 6, 7, 8) AS winner_cards", "3.5D AS winner_elixir",
        "array(1, 2, 3, 4, 5, 6, 7, 9) AS loser_cards", "4.0D AS loser_elixir")
    events = J.write_card_events(battles, J.Warehouse.fresh(str(tmp_path)))
    assert events.count() == 16_000
    assert len(events.inputFiles()) == 20
