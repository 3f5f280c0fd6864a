"""Small test tables, mostly edge cases. All text, chat turns and corrupt records are synthetic."""

import json
from datetime import UTC, datetime
from math import inf, nan

from siftyard.sources.tables import table_path
from tests.support import make_table

NOON = datetime(2024, 11, 20, 12, tzinfo=UTC)
LARGE_ID = 2**53 + 1
INVALID_PAYLOADS = [None, "", "[]", "7", '{"cut": "off', '{"a": 1} and more']


def write_small_tables(spark, output_dir):
    generators = (products, bulk_lines, employee_records, raw_documents, topic_messages)
    for generator in (*generators, conversations, stories, named_vectors):
        make_table(spark, generator.__name__, *generator()).write.parquet(
            table_path(output_dir, generator.__name__)
        )


def as_json(values):
    return [json.dumps(value) if isinstance(value, dict) else value for value in values]


def products():
    texts = [
        ("Live LOBSTER, lobster!", "We LOVE working;<b>enjoyed</b> works."),
        ("lobstre lvoe", "The firm's companies love love\nwork"),
        ("l0bster🦞 love lvie", "lovely worker, workings and joy"),
        ("ilve", "Crème brûlée"),
        ("", " "),
        (None, None),
    ]
    for product_id, (name, description) in enumerate(texts, LARGE_ID):
        yield dict(
            product_id=product_id,
            name=name,
            description=description,
            tags=[None],
            seq_no=0,
        )


def bulk_lines():
    files = {
        "a.json": [
            *(
                {"update": {"_id": str(LARGE_ID)}},
                " ",
                {"name": None, "price": "9", "tags": []},
            ),
            *({"delete": {"_id": LARGE_ID + 1}}, {}),
            *({"create": {"_id": 1}}, {"name": "first"}) * 2,
            *INVALID_PAYLOADS[1:],
            {"delete": {"_id": 1}},
        ],
        "b.json": [
            *({"update": {"_id": LARGE_ID + 1}}, {"price": 1}),
            *({"create": {"_id": LARGE_ID + 1}}, {"in_stock": 2}),
            *({"index": {"_id": LARGE_ID + 2, "_index": "other"}}, {}),
        ],
    }
    for file_name, lines in files.items():
        for line_no, line in enumerate(as_json(lines), 1):
            yield dict(file_name=file_name, line_no=line_no, line=line)


def employee_records():
    yield from [dict(record_id="copy", name=' "Zoë",\nZ\\ ', phone="", salary=0)] * 3
    yield dict(record_id="empty")


def raw_documents():
    ratings = {"awful": 1, "fair": 3, "superb": 4.5, "unrated": "5"}
    reviews = [
        {"content": f"It was {word}.", "rating": rating}
        for word, rating in ratings.items()
    ]
    for request_id, body in enumerate(
        as_json(reviews * 3 + INVALID_PAYLOADS), LARGE_ID
    ):
        doc_id = [None, "a", "A", "", "a"][request_id % 5]
        yield dict(
            request_id=request_id,
            index_name="reviews",
            doc_id=doc_id,
            received_at=NOON,
            body=body,
        )


def topic_messages():
    labels = {"Awful!": "negative", "fair": "neutral", "so superb": "positive"}
    feedback = [
        {"query": q, "response": str([[{"label": label}]])}
        for q, label in labels.items()
    ]
    topics = {
        "inference-requests": [
            {"prompt": prompt} for prompt in ("Tea?", "Tea?", "", "é\n", 7, None)
        ],
        "queries": ["Tea?", "Tea?", " ", "a | Response: b\nc"],
        "feedback": [*feedback, {"query": ""}, {"query": ["listed"]}],
    }
    messages = [
        (topic, payload)
        for topic in topics
        for payload in as_json(topics[topic] + INVALID_PAYLOADS)
    ]
    for message_id, (topic, payload) in enumerate(messages, LARGE_ID):
        yield dict(
            message_id=message_id,
            topic=topic,
            sent_at=NOON,
            received_at=NOON,
            payload=payload,
        )


def conversations():
    turns = [
        ("user", text) for text in ("Hello", "Hello", "", None, "many words " * 99)
    ]
    for role, text in [*turns, ("User", "Hello"), ("assistant", "Hello"), (None, None)]:
        yield dict(conv_id=LARGE_ID, role=role, text=text)


def stories():
    contents = ["Rain again, said the gardener."] * 60 + [
        None,
        "",
        "?!",
        "É é z",
        "a b " * 99,
    ]
    for story_id, content in enumerate(contents, LARGE_ID):
        yield dict(story_id=story_id, content=content)


def named_vectors():
    valid_rows = [
        ("pets", "Cc"[n % 2], [n % 2 - 0.5] * 25 + [n / 32] * 25) for n in range(21)
    ]
    incomplete_rows = [
        ("pets", None, [1.0] * 50),
        (None, "c", [1.0] * 50),
        ("unlabelled", None, [2.0] * 50),
    ]
    invalid_vectors = [
        None,
        [],
        [1.0] * 49,
        [0.0] * 50,
        *([1.0] * 49 + [value] for value in (None, nan, inf)),
    ]
    rows = (
        valid_rows
        + incomplete_rows
        + [("pets", "bad", vector) for vector in invalid_vectors]
    )
    for vector_id, (dataset, label, vector) in enumerate(rows, LARGE_ID):
        yield dict(vector_id=vector_id, dataset=dataset, label=label, vector=vector)
