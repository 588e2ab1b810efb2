"""The access review kept current while membership rows arrive as a stream.

Membership rows stream in; employees and the group roster are static tables
joined to each batch (stream-static joins keep no state). The review rows are
appended to a Parquet table, so after all rows have arrived the table holds
exactly the batch review over the whole membership table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dossier.plans.access import DEFAULT_AS_OF, access_review
from dossier.session import scratch_path
from dossier.streaming.common import run_to_table, table_stream
from dossier.tables import read_table


def review_stream(members: DataFrame, employees: DataFrame, roster: DataFrame, as_of) -> DataFrame:
    """The streaming review: same rows as :func:`dossier.plans.access.access_review`."""
    return access_review(members, employees, roster, as_of)


def run_review_stream(spark: SparkSession, members: DataFrame, employees: DataFrame, roster: DataFrame, as_of,
                      sink_dir: str, checkpoint: str) -> DataFrame:
    """Process the available membership rows and return the review table so far."""
    run_to_table(review_stream(members, employees, roster, as_of), sink_dir, checkpoint)
    return spark.read.parquet(sink_dir)


def membership_escalation_stream_job(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF,
                                     work_dir: str | None = None) -> DataFrame:
    """Stream the membership table through the review into a fresh table below the checkpoint folder."""
    work = work_dir or scratch_path(spark, "membership-review")
    members = table_stream(spark, base_dir, "group_members")
    return run_review_stream(spark, members, read_table(spark, base_dir, "employees"),
                             read_table(spark, base_dir, "group_roster"), as_of,
                             f"{work}/review", f"{work}/checkpoint")
