"""Tests for the messaging and feedback jobs. All prompts, queries and chat turns are synthetic."""

import json
from datetime import datetime

from siftyard.jobs import feedback, messaging
from siftyard.sources.versions import read_current
from siftyard.streaming.relay import read_failures
from siftyard.streaming.runner import StreamSettings
from siftyard.streaming.topics import FolderTopic
from tests.brute_force import parse_json_object
from tests.support import (
    assert_rows,
    assert_same_rows,
    publish_payloads,
    delete_last_commit,
    fetch_sql_rows,
    make_table,
)


def read_payloads(data_dir, topic):
    sql = f"SELECT message_id, payload FROM topic_messages WHERE topic = '{topic}'"
    return dict(fetch_sql_rows(data_dir, sql))


def test_inference_worker_returns_one_result_per_request(spark, data_dir):
    requests = read_payloads(data_dir, "inference-requests")
    results = messaging.inference_worker(spark, data_dir).collect()
    assert sorted(row.message_id for row in results) == sorted(requests)
    responses = {row.query: row.response for row in results}
    for message_id, status, query, response, answered_at in results:
        prompt = (parse_json_object(requests[message_id]) or {}).get("prompt")
        if isinstance(prompt, str):
            assert (status, query, response) == ("ok", prompt, responses[prompt])
            assert response.startswith(prompt) and datetime.fromisoformat(answered_at)
        else:
            assert (status, query, response, answered_at) == (
                "failed",
                None,
                None,
                None,
            )


def test_text_responder_returns_one_line_per_query(spark, data_dir):
    results = messaging.text_query_responder(spark, data_dir).collect()
    queries = [
        item
        for item in read_payloads(data_dir, "queries").items()
        if item[1] is not None
    ]
    assert_same_rows([row[:2] for row in results], queries)
    for _, query, response, answered_at, line in results:
        assert line == f"{answered_at} | Query: {query} | Response: {response}"
        assert (
            response.startswith(query)
            and len(response.removeprefix(query).split()) <= 50
        )


def test_chat_batch_returns_one_reply_per_user_turn(spark, data_dir):
    replies = messaging.chat_batch_reply(spark, data_dir).collect()
    turns = fetch_sql_rows(
        data_dir, "SELECT conv_id, turn, text FROM conversations WHERE role = 'user'"
    )
    assert_same_rows([row[:3] for row in replies], turns)
    assert len({row[2:] for row in replies}) == len({row.query for row in replies})
    for row in replies:
        assert (row.query is None) == (row.status == "failed") == (row.reply is None)
        assert len((row.reply or "").split()) <= 50


def test_nul_character_in_prompt_does_not_drop_other_responses(spark, tmp_path):
    texts = ["hi\0x", "hi"]
    sent = [("queries", t) for t in texts]
    sent += [("inference-requests", json.dumps({"prompt": t})) for t in texts]
    rows = (
        dict(message_id=n, topic=topic, payload=text)
        for n, (topic, text) in enumerate(sent)
    )
    turns = (
        dict(conv_id=1, turn=n, role="user", text=text) for n, text in enumerate(texts)
    )
    for name, records in (("topic_messages", rows), ("conversations", turns)):
        make_table(spark, name, *records).coalesce(1).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    for query, response_col in (
        (messaging.inference_worker, "response"),
        (messaging.text_query_responder, "response"),
        (messaging.chat_batch_reply, "reply"),
    ):
        responses_df = query(spark, str(tmp_path)).dropna(subset=response_col)
        assert_rows(responses_df.select("query"), [(text,) for text in texts])


def test_worker_handles_invalid_requests_model_errors_and_restarts(
    spark, settings, tmp_path
):
    source = FolderTopic(f"{tmp_path}/in")
    sink = FolderTopic(f"{tmp_path}/out")

    def load_model():
        return lambda prompts, _: [f"={12 // int(prompt)}" for prompt in prompts]

    def run_stream():
        messaging.start_inference_worker(
            spark, source, sink, f"{tmp_path}/outcomes", settings, load_model
        ).awaitTermination()

    publish_payloads(
        spark,
        source,
        {1: {"prompt": "3"}, 2: {"prompt": "0"}, 3: {"prompt": 4}, 4: None},
    )
    run_stream()
    delete_last_commit(settings)
    publish_payloads(spark, source, {5: {"prompt": "3"}})
    run_stream()
    published = sink.read(spark).select("message_id", "payload").collect()
    responses = [
        (message_id, json.loads(payload)["response"])
        for message_id, payload in published
    ]
    assert sorted(responses) == [(1, "3=4"), (5, "3=4")]
    failures_df = read_failures(spark, f"{tmp_path}/outcomes")
    errors = {
        2: "ZeroDivisionError",
        3: "prompt must be a string",
        4: "not a JSON object",
    }
    assert_rows(
        failures_df.selectExpr("message_id", "split(error, ':')[0]"), errors.items()
    )


def test_invalid_notifications_are_reported_and_not_published(
    spark, settings, tmp_path
):
    source = FolderTopic(f"{tmp_path}/in")
    sink = FolderTopic(f"{tmp_path}/out")
    publish_payloads(
        spark, source, {1: {"message": "", "priority": " HÖG"}, 2: {"message": "hello"}}
    )
    query = messaging.start_notification_relay(
        spark, source, sink, f"{tmp_path}/log", settings
    )
    query.awaitTermination()
    (notification,) = (json.loads(row.payload) for row in sink.read(spark).collect())
    assert datetime.strptime(notification.pop("timestamp"), "%Y-%m-%d %H:%M:%S")
    assert notification == {"message": "", "priority": " hög"}
    failures_df = read_failures(spark, f"{tmp_path}/log").select("payload", "error")
    assert_rows(failures_df, [('{"message": "hello"}', "priority must be a string")])


def test_topic_archive_reads_only_new_messages(spark, settings, tmp_path):
    topic = FolderTopic(f"{tmp_path}/topic", "news")
    input_row_counts = []
    for batch in ({1: "é", 2: None}, {3: "é"}):
        publish_payloads(spark, topic, batch)
        query = messaging.start_topic_archive(
            spark, topic, f"{tmp_path}/archive", settings
        )
        query.awaitTermination()
        input_row_counts.append(
            sum(progress.numInputRows for progress in query.recentProgress)
        )
    assert input_row_counts == [2, 1]
    summary_df = messaging.summarize_archive(spark, f"{tmp_path}/archive")
    assert_rows(summary_df, [("news", 0, 3, 0, 4, 1, 3)])


def test_results_feed_and_throughput_monitor_consume_topic_incrementally(
    spark, tmp_path
):
    topic = FolderTopic(f"{tmp_path}/topic", "results")
    jobs = {
        "feed": messaging.start_results_feed,
        "figures": messaging.start_throughput_monitor,
    }
    for message_id, time in enumerate(["2024-05-06T07:08:09", "soon", None], 1):
        publish_payloads(
            spark, topic, {message_id: {"time": time, "query": "q", "response": "r"}}
        )
        for name, start_job in jobs.items():
            settings = StreamSettings(f"{tmp_path}/{name}-checkpoint")
            start_job(spark, topic, f"{tmp_path}/{name}", settings).awaitTermination()
        assert (
            read_current(spark, f"{tmp_path}/figures").first().total_messages
            == message_id
        )
    feed_df = spark.read.parquet(f"{tmp_path}/feed").select(
        "message_id", "minute_second"
    )
    assert_rows(feed_df, [(1, "08:09"), (2, messaging.INVALID_TIME_MESSAGE)])


def test_feedback_append_creates_missing_log_and_is_idempotent(spark, tmp_path):
    entry = {"query": " Crème?\n", "response": "", "feedback": "Good"}
    payloads = [entry | {"extra": 1}, entry | {"feedback": None}, entry]
    rows = [
        {"message_id": key, "payload": json.dumps(body)}
        for key, body in enumerate(payloads)
    ]
    for batch in (rows[:2], rows):
        messages_df = make_table(spark, "topic_messages", *batch)
        log_df = feedback.run_feedback_append(spark, messages_df, f"{tmp_path}/log")
    assert_rows(log_df, [(0, *entry.values()), (2, *entry.values())])
    records = [
        json.loads(path.read_text()) for path in (tmp_path / "log").glob("part-*")
    ]
    assert len(records) == 2 and [{"message_id": 0} | entry] in records
