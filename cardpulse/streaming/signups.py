"""Daily sign-ups per channel kept current as user rows stream in.

User rows arrive as files; client apps and consents are read as current
tables. Each (channel, day, consent state, identity) enters the state once,
so the running count per (channel, day) is the sum over consent states of
distinct identities, as in the daily user summary, for every day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardpulse.config import ReportConfig
from cardpulse.functions import day_of, is_tester
from cardpulse.operators.users import consenting_user_ids, identity_columns, with_channel


def signups_by_day_stream(users: DataFrame, client_apps: DataFrame, consents: DataFrame, config: ReportConfig) -> DataFrame:
    """Distinct counted identities per (channel, creation_date), NULL channel left out."""
    people = users.filter(F.col("date_joined").isNotNull() & ~is_tester("email", config.tester_patterns))
    people = with_channel(people, client_apps).filter(F.col("channel").isNotNull())
    people = people.join(consenting_user_ids(consents), people["id"] == F.col("user_id"), "left").withColumn(
        "has_consent", F.coalesce(F.col("has_consent"), F.lit(False))
    )
    identity, consented = identity_columns(config)
    firsts = people.select(
        "channel",
        day_of("date_joined").alias("creation_date"),
        consented.alias("consented"),
        identity.alias("identity"),
    ).dropDuplicates(["channel", "creation_date", "consented", "identity"])
    return firsts.groupBy("channel", "creation_date").agg(F.count("identity").alias("user_count"))
