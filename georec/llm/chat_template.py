"""Chat template: special tokens that delimit turns, and escaping to prevent token injection."""

import base64
import os
import re
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import tiktoken

# Special tokens. Turns with any other role are formatted as [ROLE]name[TEXT]text[/ROLE].
BOS_TOKEN = "<s>"
TURN_DELIMITERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}
ROLE_NAME = "[ROLE]"
ROLE_TEXT = "[TEXT]"
ROLE_END = "[/ROLE]"
SPECIAL_TOKENS = (
    BOS_TOKEN,
    *sum(TURN_DELIMITERS.values(), ()),
    ROLE_NAME,
    ROLE_TEXT,
    ROLE_END,
)

# Matches the first character of a special token, even if backslashes already follow it.
ESCAPE_PATTERN = "|".join(
    rf"{re.escape(token[0])}(?=\\*{re.escape(token[1:])})" for token in SPECIAL_TOKENS
)
# Pre-tokenization regex that byte-level BPE applies before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# BPE merging is slow on very long words, so encode in chunks, split before a word where possible.
TEXT_CHUNK_PATTERN = r"(?s).{1,8192}(?= \S|\Z)|.{8192}"
DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"


def escape(text: str) -> str:
    r"""Escape special tokens by inserting a backslash, as in ``<\/s>``; other text is unchanged.

    Already escaped tokens get an additional backslash, which makes the escaping reversible.
    """
    return re.sub(ESCAPE_PATTERN, r"\g<0>\\", text)


def unescape(text: str) -> str:
    """Reverse ``escape``."""
    return re.sub(rf"({ESCAPE_PATTERN})\\", r"\1", text)


def read_vocabulary(path: str | None = None) -> dict[bytes, int]:
    """Load BPE merge ranks from a ``.tiktoken`` file, by default the one in ``$TOKENIZER_DIR``."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("pass the path of a vocabulary file or set TOKENIZER_DIR")
    vocab_file = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
    entries = map(bytes.split, vocab_file.read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in entries}


class ChatCodec:
    """Byte-level BPE tokenizer that appends one reserved ID per special token to the vocabulary."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.first_reserved = max(ranks.values()) + 1
        self.reserved = {
            token: self.first_reserved + i for i, token in enumerate(SPECIAL_TOKENS)
        }
        self.encoding = tiktoken.Encoding(
            "chat",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=self.reserved,
        )

    def encode_turn(self, role: str, text: str) -> list[int]:
        """Encode the role and text separately and wrap them in special token IDs.

        Tokens never cross segment boundaries, and input text can never produce a special token ID.
        """
        start_token, end_token = TURN_DELIMITERS.get(role, (ROLE_TEXT, ROLE_END))
        role_ids = (
            []
            if role in TURN_DELIMITERS
            else [self.reserved[ROLE_NAME], *self._encode(role)]
        )
        return [
            *role_ids,
            self.reserved[start_token],
            *self._encode(text),
            self.reserved[end_token],
        ]

    def loss_mask(self, ids: np.ndarray, learn_to_stop: bool) -> np.ndarray:
        """Return a mask selecting assistant text, including end tokens if ``learn_to_stop``."""
        is_start, is_end = (
            ids == self.reserved[token] for token in TURN_DELIMITERS["assistant"]
        )
        in_reply = np.cumsum(is_start) - is_start > np.cumsum(is_end)
        return in_reply | (is_end & learn_to_stop)

    def render(self, ids: Sequence[int] | np.ndarray) -> str:
        """Decode token IDs to text, including special tokens."""
        return self.encoding.decode(np.asarray(ids).tolist())

    def decode_turns(self, ids: np.ndarray) -> list[tuple[str, str]]:
        """Return the role and original unescaped text of each turn."""
        role_by_token = {
            start_token: role for role, (start_token, _) in TURN_DELIMITERS.items()
        }
        turns = []
        for segment in np.split(ids, np.flatnonzero(ids >= self.first_reserved))[1:]:
            special_token = SPECIAL_TOKENS[segment[0] - self.first_reserved]
            text = unescape(self.render(segment[1:]))
            if special_token == ROLE_NAME:
                role_by_token[ROLE_TEXT] = text
            elif special_token in role_by_token:
                turns.append((role_by_token[special_token], text))
        return turns

    def _encode(self, text: str) -> list[int]:
        chunks = re.findall(TEXT_CHUNK_PATTERN, escape(text))
        return [
            token for chunk in chunks for token in self.encoding.encode_ordinary(chunk)
        ]
