"""The keyed serving store: publish statistics and decks as text cells, read them back.

A snapshot is a table of (row_key, column, value) cells, ``column`` being
``family:qualifier`` and ``value`` UTF-8 bytes. Statistics go to the
``stats`` family, relation slots to ``rel`` and recommended decks to
``rec:deck1``. All lookups answer every request in one join instead of one
keyed read per request; the serving side has one row per card, so Spark's
runtime size check broadcasts it and hot request keys cause no skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deckscope.functions.text import finite_number, fraction_to_percent, name_or, utf8_text
from deckscope.operators.catalog import UNKNOWN_CARD

STATS_NUMBERS = [
    "total_appearances",
    "wins",
    "losses",
    "win_rate",
    "avg_elixir_win",
    "avg_elixir_loss",
    "avg_elixir",
]
REL_SLOTS = [f"top_synergy_{i}" for i in (1, 2, 3)] + [f"top_counter_{i}" for i in (1, 2, 3)]
SYNERGY_SLOTS = REL_SLOTS[:3]
COUNTER_SLOTS = REL_SLOTS[3:]
DECK_COLUMN = "rec:deck1"
REPLACED_BY_STATS = ["stats", "rel"]

DECODED_SCHEMA = T.StructType(
    [T.StructField("row_key", T.StringType())]
    + [T.StructField(c, T.DoubleType()) for c in STATS_NUMBERS]
    + [T.StructField(c, T.StringType()) for c in REL_SLOTS]
    + [T.StructField("other", T.MapType(T.StringType(), T.StringType()))]
)


def stats_cells(card_stats: DataFrame) -> DataFrame:
    """Cells of a card statistics table; a null value gives no cell."""
    # Casting to text writes integers in plain decimal and doubles as the
    # shortest text that parses back to the same double.
    entries = [
        F.struct(F.lit(f"stats:{c}").alias("column"), F.col(c).cast("string").alias("text"))
        for c in STATS_NUMBERS
    ] + [
        F.struct(F.lit(f"rel:{c}").alias("column"), F.col(c).cast("string").alias("text"))
        for c in REL_SLOTS
    ]
    cells = card_stats.select(
        F.col("card_id").cast("string").alias("row_key"), F.inline(F.array(*entries))
    )
    return cells.where(F.col("text").isNotNull()).select(
        "row_key", "column", F.col("text").cast("binary").alias("value")
    )


def deck_cells(recommendations: DataFrame) -> DataFrame:
    """``rec:deck1`` cells: the recommended ids as JSON text without spaces."""
    return recommendations.select(
        F.col("card_id").cast("string").alias("row_key"),
        F.lit(DECK_COLUMN).alias("column"),
        F.to_json("recommended").cast("binary").alias("value"),
    )


def upsert_cells(old: DataFrame, new: DataFrame) -> DataFrame:
    """New cells replace old cells of the same (row_key, column); all others stay."""
    kept = old.join(new.select("row_key", "column"), ["row_key", "column"], "left_anti")
    return kept.unionByName(new)


def replace_card_families(old: DataFrame, new: DataFrame, keys: DataFrame,
                          families: list[str] = REPLACED_BY_STATS) -> DataFrame:
    """Drop the old cells of ``families`` for every key in ``keys``, then add ``new``.

    A key in the run loses its old statistics cells even where its new value
    is null; keys not in the run and other families keep their cells.
    """
    family = F.substring_index(F.col("column"), ":", 1)
    keyed = old.withColumn("_family", family)
    doomed = keys.select(F.col("row_key").alias("_rk")).distinct()
    stale = (keyed["row_key"] == doomed["_rk"]) & keyed["_family"].isin(families)
    kept = keyed.join(doomed, stale, "left_anti").drop("_family")
    return kept.unionByName(new)


def decode_cells(cells: DataFrame) -> DataFrame:
    """One typed row per row_key from a table of cells.

    ``stats:`` cells become numbers (0 for text that is not a finite decimal
    number, null when the cell is absent), ``rel:`` cells stay text, and every
    other cell lands in ``other`` under its full column name.
    """
    text = cells.select("row_key", "column", utf8_text(F.col("value")).alias("text"))
    known = [f"stats:{c}" for c in STATS_NUMBERS] + [f"rel:{c}" for c in REL_SLOTS]

    def cell(name: str) -> Column:
        return F.max(F.when(F.col("column") == name, F.col("text")))

    other_entry = F.when(~F.col("column").isin(known), F.struct("column", "text"))
    folded = text.groupBy("row_key").agg(
        *[cell(f"stats:{c}").alias(f"_s_{c}") for c in STATS_NUMBERS],
        *[cell(f"rel:{c}").alias(c) for c in REL_SLOTS],
        F.collect_list(other_entry).alias("_other"),
    )
    return folded.select(
        "row_key",
        *[finite_number(F.col(f"_s_{c}")).alias(c) for c in STATS_NUMBERS],
        *REL_SLOTS,
        F.map_from_entries(_largest_per_column(F.col("_other"))).alias("other"),
    )


def _largest_per_column(entries: Column) -> Column:
    """Keep one (column, text) entry per column, the largest text, as ``max`` does for known cells.

    A repeated cell would otherwise give the map a duplicate key. Sorted by
    (column, text), the last entry of each column run is its largest.
    """
    ordered = F.array_sort(entries)
    last = F.size(ordered) - 1
    return F.filter(
        ordered, lambda x, i: (i == last) | (ordered[i + 1]["column"] != x["column"])
    )


def request_status(card_id: Column, found: Column) -> Column:
    """missing_id for a null or empty id, not_found when no row matched, else ok."""
    return (
        F.when(card_id.isNull() | (card_id == ""), F.lit("missing_id"))
        .when(~found, F.lit("not_found"))
        .otherwise(F.lit("ok"))
    )


def stats_lookup(requests: DataFrame, decoded: DataFrame) -> DataFrame:
    """Statistics for every request at once, with a status per request.

    Ids match the row key exactly: no trimming, so ' 1 ' or '1.0' is not 1.
    """
    rows = decoded.select(
        F.col("row_key").alias("_rk"), F.lit(True).alias("_found"), "total_appearances", "win_rate"
    )
    joined = requests.join(rows, requests["card_id"] == rows["_rk"], "left")
    status = request_status(F.col("card_id"), F.coalesce(F.col("_found"), F.lit(False)))
    ok = status == "ok"
    return joined.select(
        "request_id",
        "card_id",
        status.alias("status"),
        F.when(ok, F.col("total_appearances")).alias("total_appearances"),
        F.when(ok, F.col("win_rate")).alias("win_rate"),
    )


def parse_int_array(text: Column) -> Column:
    """A JSON array of integers, or null for anything else (objects, broken text, nulls inside)."""
    arr = F.from_json(text, T.ArrayType(T.IntegerType()))
    whole = r"\A\[\s*+(?:-?[0-9]++\s*+(?:,\s*+-?[0-9]++\s*+)*+)?+\]\z"
    valid = F.regexp_like(text, F.lit(whole)) & ~F.exists(arr, lambda x: x.isNull())
    return F.when(valid, arr)


def named_decks(decoded: DataFrame, names: DataFrame) -> DataFrame:
    """(row_key, deck_ids, deck_names) for every stored row with a usable deck.

    Computed once per stored row, not per request, so the work is bounded by
    the size of the store however many requests arrive.
    """
    decks = decoded.select("row_key", parse_int_array(F.col("other")[DECK_COLUMN]).alias("ids"))
    usable = decks.where(F.size("ids") > 0)
    slots = usable.select("row_key", F.posexplode("ids").alias("pos", "id"))
    named = slots.join(
        names.select(F.col("card_id").alias("id"), F.col("card_name").alias("_name")), "id", "left"
    ).withColumn("name", name_or(F.col("_name"), F.col("id").cast("string")))
    return named.groupBy("row_key").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("pos", "name"))), lambda x: x["name"]).alias(
            "deck"
        )
    )


def deck_lookup(requests: DataFrame, decoded: DataFrame, names: DataFrame) -> DataFrame:
    """Each request's stored deck by card name, with a status.

    missing_id and not_found as for statistics; empty when the stored row has
    no usable deck (absent, not a JSON array of integers, or empty); else ok.
    """
    decks = named_decks(decoded, names)
    rows = decoded.select(F.col("row_key").alias("_rk"), F.lit(True).alias("_found"))
    subject = names.select(F.col("card_id").cast("string").alias("_sid"), F.col("card_name").alias("_sname"))
    joined = (
        requests.join(rows, requests["card_id"] == rows["_rk"], "left")
        .join(decks, F.col("card_id") == decks["row_key"], "left")
        .join(subject, F.col("card_id") == subject["_sid"], "left")
    )
    found = F.coalesce(F.col("_found"), F.lit(False))
    base = request_status(F.col("card_id"), found)
    status = F.when((base == "ok") & F.col("deck").isNull(), F.lit("empty")).otherwise(base)
    answered = status.isin("ok", "empty")
    return joined.select(
        "request_id",
        "card_id",
        F.when(answered, name_or(F.col("_sname"), F.lit(UNKNOWN_CARD))).alias("card_name"),
        F.when(status == "ok", F.col("deck")).otherwise(F.array().cast("array<string>")).alias("deck"),
        status.alias("status"),
    )


def _slot_names(decoded: DataFrame, names: DataFrame) -> DataFrame:
    """(row_key, synergy_list, counter_list): names of a row's non-empty relation slots."""
    entries = [
        F.struct(F.lit(kind).alias("kind"), F.lit(i).alias("slot"), F.col(c).alias("id"))
        for kind, cols in (("synergy", SYNERGY_SLOTS), ("counter", COUNTER_SLOTS))
        for i, c in enumerate(cols, start=1)
    ]
    slots = decoded.select("row_key", F.inline(F.array(*entries))).where(
        F.col("id").isNotNull() & (F.col("id") != "")
    )
    subject = names.select(F.col("card_id").cast("string").alias("id"), F.col("card_name").alias("_n"))
    named = slots.join(subject, "id", "left").withColumn("name", name_or(F.col("_n"), F.col("id")))

    def names_of(kind: str) -> Column:
        picked = F.when(F.col("kind") == kind, F.struct("slot", "name"))
        return F.transform(F.sort_array(F.collect_list(picked)), lambda x: x["name"])

    lists = named.groupBy("row_key").agg(
        names_of("synergy").alias("synergy_list"), names_of("counter").alias("counter_list")
    )
    empty = F.array().cast("array<string>")
    return decoded.select("row_key").join(lists, "row_key", "left").select(
        "row_key",
        F.coalesce("synergy_list", empty).alias("synergy_list"),
        F.coalesce("counter_list", empty).alias("counter_list"),
    )


def expand_related(decoded: DataFrame, names: DataFrame, kind: str) -> DataFrame:
    """Up to 3 related cards per stored row, two hops out.

    For each non-empty slot of ``kind`` ('synergy' or 'counter') whose text is
    a stored row key: the related card's name, win rate as a percentage and
    the names of its own synergy and counter slots. Slots pointing at cards
    without a stored row drop out.
    """
    cols = SYNERGY_SLOTS if kind == "synergy" else COUNTER_SLOTS
    entries = [F.struct(F.lit(i).alias("slot"), F.col(c).alias("id")) for i, c in enumerate(cols, 1)]
    slots = decoded.select(F.col("row_key").alias("card_id"), F.inline(F.array(*entries))).where(
        F.col("id").isNotNull() & (F.col("id") != "")
    )
    related = decoded.select(
        F.col("row_key").alias("id"), fraction_to_percent(F.col("win_rate")).alias("win_rate_pct")
    ).join(_slot_names(decoded, names).withColumnRenamed("row_key", "id"), "id")
    subject = names.select(F.col("card_id").cast("string").alias("id"), F.col("card_name").alias("_n"))
    return (
        slots.join(related, "id")
        .join(subject, "id", "left")
        .select(
            "card_id",
            F.col("slot").cast("int").alias("slot"),
            "id",
            name_or(F.col("_n"), F.col("id")).alias("name"),
            "win_rate_pct",
            "synergy_list",
            "counter_list",
        )
    )


def card_profiles(decoded: DataFrame, names: DataFrame) -> DataFrame:
    """One nested record per stored row: name, usage, win rate, partners, opponents."""
    related_fields = ["slot", "id", "name", "win_rate_pct", "synergy_list", "counter_list"]

    def nested(kind: str, out: str) -> DataFrame:
        rel = expand_related(decoded, names, kind)
        return rel.groupBy("card_id").agg(
            F.sort_array(F.collect_list(F.struct(*related_fields))).alias(out)
        )

    subject = names.select(F.col("card_id").cast("string").alias("_sid"), F.col("card_name").alias("_n"))
    empty = F.array().cast(
        "array<struct<slot:int,id:string,name:string,win_rate_pct:decimal(5,2),"
        "synergy_list:array<string>,counter_list:array<string>>>"
    )
    base = decoded.select(
        F.col("row_key").alias("card_id"),
        F.col("total_appearances").alias("usage"),
        fraction_to_percent(F.col("win_rate")).alias("win_rate_pct"),
    )
    return (
        base.join(subject, base["card_id"] == subject["_sid"], "left")
        .join(nested("synergy", "partners"), "card_id", "left")
        .join(nested("counter", "opponents"), "card_id", "left")
        .select(
            "card_id",
            name_or(F.col("_n"), F.lit(UNKNOWN_CARD)).alias("card_name"),
            "usage",
            "win_rate_pct",
            F.coalesce("partners", empty).alias("partners"),
            F.coalesce("opponents", empty).alias("opponents"),
        )
    )


def stats_pages(requests: DataFrame, decoded: DataFrame, names: DataFrame) -> DataFrame:
    """The whole statistics page of every request, with a status; null columns unless it is ``ok``.

    Pages are built once per stored card, so a card that many ask for costs no more.
    """
    pages = card_profiles(decoded, names).withColumnRenamed("card_id", "_rk")
    joined = requests.join(pages, requests["card_id"] == pages["_rk"], "left")
    status = request_status(F.col("card_id"), F.col("_rk").isNotNull())
    return joined.select("request_id", "card_id", status.alias("status"), *[
        F.when(status == "ok", F.col(c)).alias(c)
        for c in ("card_name", "usage", "win_rate_pct", "partners", "opponents")])
