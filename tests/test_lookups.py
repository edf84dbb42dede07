"""Tests that enriching wide events avoids unnecessary work."""

from unittest import mock

from pyspark.sql import functions as F

from cartwake.operators import dimensions
from cartwake.operators.agents import with_agent_attributes
from cartwake.operators.joins import with_lookups
from cartwake.queries import inputs
from cartwake.streaming.enrich import start_enrichment
from tests.building import (
    NEW_YEAR_EPOCH,
    item,
    make_message,
    order,
    timed,
    write_data_folder,
)
from tests.comparing import to_multiset


def test_lookups_see_only_join_keys_and_preserve_other_columns(spark):
    events_df = timed(spark, [order(1, item(), ip="a"), {}])
    joined_df = with_lookups(
        events_df, ["ip"], lambda df: df.withColumn("seen", F.lit(len(df.columns)))
    )
    assert joined_df.columns == [*events_df.columns, "seen"]
    assert joined_df.collect() == events_df.withColumn("seen", F.lit(2)).collect()


def test_streaming_enrichment_classifies_each_user_agent_once_per_batch(
    spark, lake, tmp_path
):
    classified = []

    def classify_spy(agents_df, overrides):
        classified.extend(agents_df.collect())
        return with_agent_attributes(agents_df, overrides)

    # The user agent is synthetic test data.
    user_agents = ["Examplebot/1.0", None] * 20
    messages = [
        make_message(offset, {"time_stamp": NEW_YEAR_EPOCH, "user_agent": agent})
        for offset, agent in enumerate(user_agents)
    ]
    data_dir = write_data_folder(tmp_path / "data", {"topic_messages": messages})
    with mock.patch.object(dimensions, "with_agent_attributes", classify_spy):
        start_enrichment(
            inputs.topic(spark, data_dir), lake, lookups=data_dir
        ).awaitTermination()
    assert to_multiset(classified) == to_multiset([("Examplebot/1.0",)])
    silver_df = lake["live_silver_events"].read().select("is_bot", "device_class")
    assert to_multiset(silver_df) == to_multiset([(True, "bot"), (False, "other")] * 20)
