"""Battles as plain Python, for brute-force checks."""

import os
from typing import NamedTuple

import duckdb


class Battle(NamedTuple):
    battle_id: int
    time: object
    winner_tag: str | None
    loser_tag: str | None
    winner: list
    loser: list


def plain_battles(data_dir):
    """One battle per id, the copies merged slot by slot."""
    slots = [f"{side}_card{i}" for side in ("winner", "loser") for i in range(1, 9)]
    columns = ", ".join(["timezone('UTC', max(battle_time))", *(f"max({c})" for c in ["winner_tag", "loser_tag", *slots])])
    path = os.path.join(data_dir, "battle_log.parquet")
    rows = duckdb.connect().execute(f"SELECT battle_id, {columns} FROM '{path}' GROUP BY battle_id").fetchall()
    return [Battle(*r[:4], list(r[4:12]), list(r[12:])) for r in rows]


def deck(cards):
    """The ascending ids of a complete deck, or None."""
    ids = sorted(set(cards) - {None})
    return tuple(ids) if len(ids) == 8 else None
