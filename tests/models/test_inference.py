"""All prompts and chat turns in this module are synthetic test data."""

from siftyard.models.inference import chat, generate
from tests.support import assert_rows


def make_prompts(spark, *texts):
    return spark.createDataFrame([(text,) for text in texts], "text string").coalesce(1)


def test_prompt_error_does_not_fail_batch(spark):
    def load_model():
        return lambda texts, max_tokens: [
            str(max_tokens // int(text)) for text in texts
        ]

    responses_df = generate(
        make_prompts(spark, "2", "0", None, "2"), "text", load_model, max_tokens=8
    )
    expected = [
        ("2", "4", False),
        ("2", "4", False),
        ("0", None, True),
        (None, None, True),
    ]
    assert_rows(
        responses_df.selectExpr("text", "output", "error IS NOT NULL"), expected
    )


def test_distinguishes_prompts_that_differ_only_after_nul(spark):
    def load_model():
        return lambda texts, max_tokens: [str(len(text)) for text in texts]

    responses_df = generate(make_prompts(spark, "hi\0x", "hi"), "text", load_model)
    assert_rows(responses_df, [("hi\0x", "4", None), ("hi", "2", None)])


def test_loads_model_once_per_task(spark, configure, tmp_path):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "2")

    def load_model():
        with open(tmp_path / "loads", "a") as log:
            log.write("x")
        return lambda texts, _: texts

    assert (
        len(
            generate(make_prompts(spark, *"abcdefg"), "text", load_model)
            .dropna("all")
            .collect()
        )
        == 7
    )
    assert (tmp_path / "loads").read_text() == "x"


def test_chat_returns_only_assistant_turn(spark):
    def respond(turns):
        (turn,) = turns
        return (
            [turn, {"role": "assistant", "content": turn["role"]}]
            if turn["content"]
            else turns
        )

    responses_df = chat(
        make_prompts(spark, "Hello", ""),
        "text",
        lambda: lambda chats, _: map(respond, chats),
    )
    assert_rows(responses_df.drop("error"), [("Hello", "user"), ("", None)])
