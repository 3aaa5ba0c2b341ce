"""deckscope: card-game battle analytics on Apache Spark.

The library turns a raw battle log into per-card statistics (usage, win
rate, deck elixir averages, top synergies and counters), recommends decks
from co-occurrence in winning decks, publishes both as keyed serving cells,
validates submitted and streamed match results, and keeps statistics
current from the match stream. Reports break card usage down by date, game
mode and arena, and summarise decks, players and ingestion lag.

Batch and stream jobs run from ``deckscope.cli``; ``deckscope.tuning`` sizes
a session's partitions for the input it reads.

Every job is a composition of DataFrame operations, so Catalyst plans it
and the same code runs on a laptop or on a large cluster.
"""

__version__ = "0.1.0"
