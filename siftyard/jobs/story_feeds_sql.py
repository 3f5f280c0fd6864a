"""DuckDB SQL equivalents of the story feed jobs."""

FOLLOWED_STORIES_FEED = """
SELECT reader AS user_id,
       row_number() OVER (PARTITION BY reader ORDER BY story_id DESC)::INT AS rank,
       story_id, author_id, count(*) OVER (PARTITION BY reader) AS feed_size
FROM (SELECT DISTINCT user_id AS reader, unnest(following) AS author_id FROM members)
JOIN stories ON stories.user_id = author_id QUALIFY rank <= 10
"""

STORIES_WITH_FOLLOWERS = """
SELECT * FROM stories WHERE user_id IN (SELECT unnest(following) FROM members)
"""
