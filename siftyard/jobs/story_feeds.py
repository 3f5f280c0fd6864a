"""Jobs that build story feeds from the authors each member follows."""

from pyspark.sql import DataFrame, SparkSession

from siftyard.operators.relations import (
    filter_by_terms_lookup,
    get_latest_items_per_owner,
)
from siftyard.sources.tables import read_table


def followed_stories_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's 10 latest stories by followed authors, with the total feed size."""
    members = read_table(spark, data_dir, "members")
    stories = read_table(spark, data_dir, "stories").withColumnRenamed(
        "user_id", "author_id"
    )
    feeds = get_latest_items_per_owner(
        members, "user_id", "following", stories, "author_id", "story_id"
    )
    return feeds.withColumnRenamed("total", "feed_size")


def stories_with_followers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stories whose author has at least one follower."""
    members, stories = (
        read_table(spark, data_dir, name) for name in ("members", "stories")
    )
    return filter_by_terms_lookup(stories, "user_id", members, "following", "story_id")
