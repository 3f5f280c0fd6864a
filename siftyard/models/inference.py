"""Batch inference on a column with a user-supplied text or chat model.

Models are passed as loader functions that run once per task, so the weights are never serialized
with the job.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import batched

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import pandas_udf

from siftyard.functions.columns import ColumnOrName

MAX_TOKENS = 50
PROMPTS_PER_CALL = 32

# Takes prompts and a token limit; returns each prompt's completion.
TextModel = Callable[[Sequence[str], int], Sequence[str]]
# A list of {"role": ..., "content": ...} messages.
Conversation = list[dict[str, str]]
# Takes conversations and a token limit; returns each one with the assistant's turn appended.
ChatModel = Callable[[Sequence[Conversation], int], Sequence[Conversation]]


def generate(
    df: DataFrame,
    prompt: ColumnOrName,
    load_model: Callable[[], TextModel],
    max_tokens: int = MAX_TOKENS,
) -> DataFrame:
    """Add the model's ``output``, or an ``error`` if the prompt is null or inference fails."""

    @pandas_udf("output string, error string")
    def run_model(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = load_model()
        for prompts in batches:
            results_by_prompt = {}
            for chunk in batched(dict.fromkeys(prompts.dropna()), PROMPTS_PER_CALL):
                results_by_prompt.update(
                    zip(chunk, _call_model(model, chunk, max_tokens))
                )
            results = [
                (None, "no prompt") if pd.isna(text) else results_by_prompt[text]
                for text in prompts
            ]
            yield pd.DataFrame(results, columns=["output", "error"])

    # Mark the UDF as nondeterministic so the optimizer never calls the model twice for one row.
    result_df = df.withColumn("_answer", run_model.asNondeterministic()(prompt))
    return result_df.select(*df.columns, "_answer.*")


def chat(
    df: DataFrame,
    message: ColumnOrName,
    load_model: Callable[[], ChatModel],
    max_tokens: int = MAX_TOKENS,
) -> DataFrame:
    """Like ``generate``, but send each text as a single user turn; ``output`` is the reply."""

    def load_chat_adapter() -> TextModel:
        model = load_model()

        def generate_replies(texts: Sequence[str], token_limit: int) -> list[str]:
            conversations = model(
                [[{"role": "user", "content": text}] for text in texts], token_limit
            )
            return [
                _get_assistant_reply(conversation) for conversation in conversations
            ]

        return generate_replies

    return generate(df, message, load_chat_adapter, max_tokens)


def _get_assistant_reply(conversation: Conversation) -> str:
    for turn in reversed(conversation):
        if turn["role"] == "assistant":
            return turn["content"]
    raise ValueError("the model added no assistant turn")


def _call_model(
    model: TextModel, prompts: Sequence[str], max_tokens: int
) -> list[tuple]:
    """Return ``(output, error)`` for each prompt.

    A failed batch is retried one prompt at a time to isolate the failure.
    """
    try:
        outputs = list(model(list(prompts), max_tokens))
        if len(outputs) != len(prompts) or not all(
            isinstance(text, str) for text in outputs
        ):
            raise ValueError("the model must return one text per prompt")
    except Exception as error:
        if len(prompts) == 1:
            return [(None, f"{type(error).__name__}: {error}")]
        return [
            result
            for text in prompts
            for result in _call_model(model, [text], max_tokens)
        ]
    return [(text, None) for text in outputs]
