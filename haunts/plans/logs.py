"""Jobs that ingest raw log lines; see ``haunts.sources.logs`` for the format."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haunts.operators.graph import Graph, build_graph, union_all
from haunts.operators.profiles import build_profiles_with_stats
from haunts.operators.scoring import friend_candidates
from haunts.plans.graph import get_graph_tables
from haunts.session import run_concurrently
from haunts.sources import logs
from haunts.sources.network import Network
from haunts.sources.tables import OutputFolder


def load_checkin_log(
    spark: SparkSession,
    log_dir: str,
    output_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Load a directory of check-in logs into the ``checkins`` table, without deduplicating visits.

    Malformed lines are written verbatim to ``rejected_checkins``. With ``strict`` they also fail
    the job, leaving the check-in table unchanged.
    """
    output = OutputFolder(spark, output_dir)
    checkins = logs.read_checkins(
        spark, log_dir, output.table("rejected_checkins"), strict
    )
    return output.table("checkins").write(checkins)


def load_friendship_list(
    spark: SparkSession,
    log_dir: str,
    output_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Load a directory of friendship files into the ``friendships`` table, keeping edges as is.

    Malformed lines are written verbatim to ``rejected_friendships``. With ``strict`` they also fail
    the job, leaving the friendship table unchanged.
    """
    output = OutputFolder(spark, output_dir)
    friendships = logs.read_friendships(
        spark, log_dir, output.table("rejected_friendships"), strict
    )
    return output.table("friendships").write(friendships)


def _read_checkins_and_friendships(
    spark: SparkSession, checkin_dir: str, friendship_dir: str, output: OutputFolder
) -> list[DataFrame]:
    return run_concurrently(
        spark,
        lambda: logs.read_checkins(
            spark, checkin_dir, output.table("rejected_checkins")
        ),
        lambda: logs.read_friendships(
            spark, friendship_dir, output.table("rejected_friendships")
        ),
    )


def build_graph_from_logs(
    spark: SparkSession,
    checkin_dir: str,
    friendship_dir: str,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the graph built from check-in and friendship logs; return its vertices with degrees.

    Users and locations are derived from the accepted lines; rejected lines are quarantined.
    """
    output = OutputFolder(spark, output_dir)
    graph = build_graph(
        *_read_checkins_and_friendships(spark, checkin_dir, friendship_dir, output)
    )
    vertices_table, edges_table = get_graph_tables(output)
    return vertices_table.write(
        Graph(graph.vertices, edges_table.write(graph.edges)).degrees()
    )


def recommend_from_logs(
    spark: SparkSession,
    checkin_dir: str,
    friendship_dir: str,
    output_dir: str | None = None,
) -> DataFrame:
    """Build the ``friend_recommendations`` table from check-in and friendship logs in one job."""
    output = OutputFolder(spark, output_dir)
    checkins, friendships = _read_checkins_and_friendships(
        spark, checkin_dir, friendship_dir, output
    )
    profiles, profile_stats = build_profiles_with_stats(checkins)
    candidates = friend_candidates(profiles, friendships, profile_stats)
    return output.table("friend_recommendations").write(candidates.ranked())


def quarantine_log_lines(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the archived log lines and write those that a load would reject to ``quarantine``.

    The ``line_counts`` table reports the number of accepted and rejected lines per file.
    """
    network = Network(spark, input_dir)
    parsed_by_source = {
        "checkins": logs.parse_lines(network.checkin_lines, logs.CHECKIN_PARSERS),
        "friendships": logs.parse_lines(
            network.friendship_lines, logs.FRIENDSHIP_PARSERS
        ),
    }
    lines = union_all(
        [
            parsed.selectExpr(
                f"'{source}' AS source", "line_id", "file_name", "reason", "raw_line"
            )
            for source, parsed in parsed_by_source.items()
        ]
    )
    output = OutputFolder(spark, output_dir)
    output.table("line_counts").write(
        lines.groupBy("source", "file_name").agg(
            F.expr("count_if(reason IS NULL) AS accepted"),
            F.expr("count(reason) AS rejected"),
        )
    )
    return output.table("quarantine").write(lines.filter("reason IS NOT NULL"))
