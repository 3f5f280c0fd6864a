from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import current_timestamp

from siftyard.sources.files import TemporaryFolder
from siftyard.streaming import topics
from siftyard.streaming.runner import (
    StreamSettings,
    append_batch,
    append_to_table,
    for_each_batch,
    read_output,
)
from siftyard.streaming.topics import FolderTopic, KafkaTopic, open_topic
from tests.support import assert_rows, publish_payloads


def test_latest_starting_offset_is_pinned_on_first_run(spark, settings, tmp_path):
    topic = FolderTopic(f"{tmp_path}/topic")
    latest_settings = replace(settings, start="latest")
    for message_id in (1, 2, 3):
        publish_payloads(spark, topic, {message_id: "text"})
        append_to_table(
            topic.subscribe(spark, latest_settings), f"{tmp_path}/out", latest_settings
        ).awaitTermination()
    assert_rows(read_output(spark, f"{tmp_path}/out", "message_id long"), [(2,), (3,)])


def test_running_query_consumes_only_subscribed_topic(spark, settings, tmp_path):
    subscribed_topic, other_topic = (
        FolderTopic(f"{tmp_path}/topics", name) for name in ("mine", "other")
    )
    publish_payloads(spark, other_topic, {1: "text"})
    interval_settings = replace(settings, interval="100 milliseconds")
    query = append_to_table(
        subscribed_topic.subscribe(spark, interval_settings),
        f"{tmp_path}/out",
        interval_settings,
    )
    publish_payloads(spark, subscribed_topic, {2: "text"})
    query.processAllAvailable()
    query.stop()
    assert_rows(read_output(spark, f"{tmp_path}/out", "message_id long"), [(2,)])


def test_two_streams_can_share_a_topic_but_not_a_table(spark, tmp_path):
    source = FolderTopic(f"{tmp_path}/in")
    sink = FolderTopic(f"{tmp_path}/out")
    publish_payloads(spark, source, {1: "text"})

    def run_stream(checkpoint_name):
        def process_batch(batch_df, batch_id):
            sink.publish(batch_df, batch_id)
            append_batch(batch_df, f"{tmp_path}/table", batch_id)

        settings = StreamSettings(f"{tmp_path}/{checkpoint_name}")
        for_each_batch(
            source.subscribe(spark, settings), process_batch, settings
        ).awaitTermination()

    run_stream("first")
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        run_stream("second")
    assert sink.read(spark).count() == 2


@pytest.mark.parametrize("stops_before_showing", [True, False])
def test_subscriber_receives_replayed_batch_exactly_once(
    spark, settings, tmp_path, monkeypatch, stops_before_showing
):
    topic = FolderTopic(f"{tmp_path}/topic")
    original_publish = TemporaryFolder.publish
    batch_df = spark.range(1).selectExpr(
        "id AS message_id", "'k' AS msg_key", "'text' AS payload"
    )

    def interrupt_publish(temp_folder, path):
        if not stops_before_showing:
            original_publish(temp_folder, path)
        raise InterruptedError

    def consume():
        stream_df = topic.subscribe(spark, settings)
        append_to_table(stream_df, f"{tmp_path}/out", settings).awaitTermination()
        return read_output(spark, f"{tmp_path}/out", "message_id long").count()

    with monkeypatch.context() as patcher, pytest.raises(InterruptedError):
        patcher.setattr(TemporaryFolder, "publish", interrupt_publish)
        topic.publish(batch_df, 0)
    assert consume() == (0 if stops_before_showing else 1)
    topic.publish(batch_df, 0)
    assert consume() == topic.read(spark).count() == 1


def test_kafka_record_conversion_round_trip(spark):
    rows = [(None, "crème"), ("key", None)]
    records_df = topics.to_kafka_records(
        spark.createDataFrame(rows, "msg_key string, payload string")
    )
    received_df = records_df.selectExpr(
        "*", "'t' topic", "int(isnull(key)) partition", "5L offset"
    )
    messages_df = topics.from_kafka_records(
        received_df.withColumn("timestamp", current_timestamp())
    )
    assert_rows(messages_df.select("msg_key", "payload"), rows)
    assert messages_df.select("message_id").distinct().count() == 2


def test_open_topic_parses_kafka_and_folder_addresses():
    assert open_topic("kafka://a.example:1,b.example:1/t") == KafkaTopic(
        "a.example:1,b.example:1", "t"
    )
    assert open_topic("/messages#queries") == FolderTopic("/messages", "queries")


def test_invalid_starting_offset_is_rejected():
    with pytest.raises(ValueError, match="earliest"):
        StreamSettings("checkpoint", start="first")
