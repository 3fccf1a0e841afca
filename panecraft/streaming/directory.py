"""One current record per player, kept up to date from the battle messages."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..plans.feeds import BATTLE_ROW_COLS, parsed_battle_messages, rejected_rows, valid_rows
from ..session import join_path, new_run_dir
from ..sources.bucketed import BucketedTable
from ..sources.sinks import write_batch
from ..sources.streams import Feed, read_message_stream
from ..sources.tables import table_path
from .runner import finish, with_trigger

#: A row for each name a player has had. ``latest`` sorts appearances under that name by time.
NAME_SCHEMA = ("player_id string, player_name string, first_seen timestamp, last_seen timestamp, latest struct<"
               "publish_ts: timestamp, seq: bigint, msg_id: string, won: boolean, team_id: string, team_name: string>")


def seen_names(battles: DataFrame) -> DataFrame:
    """Each battle as an appearance of its winner and one of its loser, in the columns of the names table."""
    def side(name: str):
        latest = F.struct("publish_ts", "seq", "msg_id", F.lit(name == "winner").alias("won"),
                          F.col(f"{name}_team_id").alias("team_id"), F.col(f"{name}_team_name").alias("team_name"))
        return F.struct(F.col(f"{name}_id").alias("player_id"), F.col(f"{name}_name").alias("player_name"),
                        F.col("publish_ts").alias("first_seen"), F.col("publish_ts").alias("last_seen"),
                        latest.alias("latest"))
    return battles.select(F.inline(F.array(side("winner"), side("loser"))))


def merged_names(rows: DataFrame) -> DataFrame:
    """One row per player and name; merging a row again or in another order gives the same."""
    return rows.groupBy("bucket", "player_id", "player_name").agg(
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"), F.max("latest").alias("latest"))


def names_table(spark: SparkSession, run_dir: str) -> BucketedTable:
    return BucketedTable(spark, join_path(run_dir, "names"), "player_id", NAME_SCHEMA, merged_names)


def player_directory(names: DataFrame) -> DataFrame:
    """One row per player: name and team of the latest appearance, first and last time seen, number of names.

    A player on both sides of the latest battle has the winner's name and team.
    """
    return (names.groupBy("player_id")
            .agg(F.max(F.struct("latest", "player_name")).alias("now"), F.min("first_seen").alias("first_seen"),
                 F.max("last_seen").alias("last_seen"), F.count(F.lit(1)).alias("n_names"))
            .select("player_id", "now.player_name", "now.latest.team_id", "now.latest.team_name",
                    "first_seen", "last_seen", "n_names"))


def start_player_directory(spark: SparkSession, source: Feed | str, run_dir: str, trigger: str | None = "available_now",
                           max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Merge battle messages into the names table below ``run_dir``; rejected lines go to its ``rejects`` folder."""
    names = names_table(spark, run_dir)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = parsed_battle_messages(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write_batch(rejected_rows(parsed), join_path(run_dir, "rejects"), batch_id)
            names.merge(seen_names(valid_rows(parsed, BATTLE_ROW_COLS)), batch_id)
        finally:
            parsed.unpersist()

    stream = read_message_stream(spark, source, max_files_per_trigger=max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(merge_batch).option("checkpointLocation", join_path(run_dir, "checkpoint"))
    return with_trigger(writer, trigger).start()


def player_directory_feed(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """The current record of every player in the battle messages; with a ``run_dir``, goes on from an earlier run."""
    run = run_dir or new_run_dir(spark, "player_directory_feed")
    finish(start_player_directory(spark, table_path(data_dir, "game_feed"), run))
    return player_directory(names_table(spark, run).read())
