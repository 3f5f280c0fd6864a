"""Deterministic language model stubs for testing a job without model weights."""

import zlib
from collections.abc import Sequence

from siftyard.models.inference import ChatModel, Conversation, TextModel

_OPENERS = ("Noted:", "Regarding", "More on", "Let us look at")
_ECHOED_WORDS = 8


def load_text_stand_in() -> TextModel:
    """Return a stub text model that echoes the longest words of each prompt."""

    def generate_completions(prompts: Sequence[str], max_tokens: int) -> list[str]:
        return [f" {_generate_echo_response(prompt, max_tokens)}" for prompt in prompts]

    return generate_completions


def load_chat_stand_in() -> ChatModel:
    """Return a stub chat model that echoes the longest words of the last turn."""

    def append_replies(
        conversations: Sequence[Conversation], max_tokens: int
    ) -> list[Conversation]:
        return [
            [
                *turns,
                {
                    "role": "assistant",
                    "content": _generate_echo_response(
                        turns[-1]["content"], max_tokens
                    ),
                },
            ]
            for turns in conversations
        ]

    return append_replies


def _generate_echo_response(prompt: str, max_tokens: int) -> str:
    opener = _OPENERS[zlib.crc32(prompt.encode()) % len(_OPENERS)]
    longest_words = sorted(dict.fromkeys(prompt.split()), key=len, reverse=True)[
        :_ECHOED_WORDS
    ]
    return " ".join([*opener.split(), *longest_words][:max_tokens])
