"""Tokenizing whole texts with a public byte-level vocabulary."""

from __future__ import annotations

import functools
import json
import os
import sys
from array import array
from collections.abc import Callable

#: The pieces into which this vocabulary family cuts a text before it looks up tokens.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def tokenizer_file(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """Path of a vocabulary file; ``folder`` defaults to the environment's TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_tokenizer(path: str) -> str:
    """The vocabulary file's content, which is sent to the tasks: a few MB, whatever the corpus."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def token_ranks(content: str) -> dict[bytes, int]:
    """Token ids by the bytes they stand for.

    The file writes each byte as a visible character: printable Latin-1 characters stand for
    themselves, the other bytes for the characters from U+0100 on. Special tokens are left
    out; see :func:`special_tokens`.
    """
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = sorted(set(range(256)) - set(own))
    byte_of = {chr(byte): byte for byte in own} | {chr(256 + k): byte for k, byte in enumerate(others)}
    parsed = json.loads(content)
    special = {token["content"] for token in parsed["added_tokens"]}
    return {bytes(map(byte_of.get, token)): number for token, number in parsed["model"]["vocab"].items() if token not in special}


def special_tokens(content: str) -> dict[str, int]:
    """Ids of the tokens that stand for a name in the text, such as ``<|endoftext|>``, and not for its letters."""
    return {token["content"]: token["id"] for token in json.loads(content)["added_tokens"]}


@functools.lru_cache(maxsize=2)
def encoder(content: str) -> Callable[[str], array]:
    """A function from a text to its token ids; built once per Python worker and vocabulary."""
    import tiktoken

    encoding = tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=token_ranks(content), special_tokens=special_tokens(content))
    return lambda text: array("I", encoding.encode(text, allowed_special="all"))


def packed(ids: array) -> bytes:
    """Ids as little-endian unsigned 32-bit numbers."""
    if sys.byteorder == "big":
        ids = array("I", ids)
        ids.byteswap()
    return ids.tobytes()
