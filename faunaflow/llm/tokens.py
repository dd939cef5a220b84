"""Encode text to token ids using a `tokenizers` JSON file."""

import json
import os
from functools import cached_property
from pathlib import Path

import numpy as np
import tiktoken
from tokenizers import Tokenizer

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"

# The ByteLevel pre-tokenizer's split pattern, and the bytes that it maps to themselves.
_BYTE_LEVEL_SPLIT_REGEX = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


class Encoder:
    """Text encoder that stores the tokenizer JSON, so executors do not need access to the file.

    Plain byte-level BPE vocabularies use `tiktoken`, which produces the same ids five times
    faster. Other vocabularies, and texts that `tiktoken` rejects, fall back to `tokenizers`.
    """

    def __init__(self, path: str | None = None):
        tokenizer_path = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
        )
        self._definition = tokenizer_path.read_text(encoding="utf-8")

    def encode(self, text: str) -> np.ndarray:
        """Return the token ids of the full text, without adding special tokens."""
        if self._fast:
            try:
                return self._fast.encode_to_numpy(text)
            except ValueError:
                pass  # The text contains a special token or a million consecutive whitespace characters.
        return np.array(
            self._general.encode(text, add_special_tokens=False).ids, np.uint32
        )

    def largest_id(self) -> int:
        """Return the highest token id in the vocabulary."""
        return max(Tokenizer.from_str(self._definition).get_vocab().values())

    @cached_property
    def _general(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _fast(self) -> tiktoken.Encoding | None:
        definition = json.loads(self._definition)
        if not _is_plain_byte_bpe(definition):
            return None
        non_printable_bytes = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
        code_point_to_byte = dict(enumerate(non_printable_bytes, 256))
        special_tokens = {
            token["content"]: token["id"] for token in definition["added_tokens"]
        }
        ranks = {
            token.translate(code_point_to_byte).encode("latin-1"): rank
            for token, rank in definition["model"]["vocab"].items()
            if token not in special_tokens
        }
        return tiktoken.Encoding(
            "byte_bpe",
            pat_str=_BYTE_LEVEL_SPLIT_REGEX,
            mergeable_ranks=ranks,
            special_tokens=special_tokens,
        )


def _is_plain_byte_bpe(definition: dict) -> bool:
    """Check for BPE with only standard ByteLevel pre-tokenization and ids ascending in merge order."""
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    settings = [
        pre_tokenizer.get(key) for key in ("type", "use_regex", "add_prefix_space")
    ]
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    if definition["normalizer"] or settings != ["ByteLevel", True, False]:
        return False
    if model.get("type") != "BPE" or any(model.get(key) for key in unsupported_options):
        return False
    merge_ids = [
        model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]
    ]
    return merge_ids == sorted(set(merge_ids))
