"""Encode text as token ids using a ``tokenizers`` vocabulary file."""

import json
import os
import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache
from pathlib import Path

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# Pre-tokenization pattern that a byte-level tokenizer applies before BPE merges.
_BYTE_LEVEL_SPLIT = (
    r"(?:'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"
)

# tiktoken's regex engine overflows its stack on whitespace runs much longer than this.
_MAX_SPACES = 100_000


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a tokenizer file, serialized with each task so executors need no access to the file."""

    definition: str
    added_tokens: tuple[str, ...]
    merge_ranks: dict[bytes, int] | None

    @classmethod
    def load(cls, file: str, folder: str | None = None) -> "Vocabulary":
        """Load a tokenizer file. Relative paths resolve against ``folder``, which defaults to ``$TOKENIZER_DIR``."""
        path = (
            Path(file)
            if os.path.isabs(file)
            else Path(folder or os.environ["TOKENIZER_DIR"], file)
        )
        definition = path.read_text(encoding="utf-8")
        config = json.loads(definition)
        return cls(
            definition,
            tuple(token["content"] for token in config["added_tokens"]),
            _merge_ranks(config),
        )

    def encoder(self) -> Callable[[str], np.ndarray]:
        """Return a function that encodes text as token ids, without truncating or adding special tokens.

        Plain byte-level vocabularies use tiktoken, which produces the same ids about four times as fast. Other
        vocabularies, and the rare texts on which the two libraries could differ, fall back to ``tokenizers``.
        """

        @cache
        def get_tokenizer() -> Tokenizer:
            tokenizer = Tokenizer.from_str(self.definition)
            tokenizer.no_truncation()
            tokenizer.no_padding()
            return tokenizer

        def encode_with_tokenizers(text: str) -> np.ndarray:
            return np.array(
                get_tokenizer().encode(text, add_special_tokens=False).ids, np.uint32
            )

        if self.merge_ranks is None:
            return encode_with_tokenizers
        bpe = tiktoken.Encoding(
            "bpe",
            pat_str=_BYTE_LEVEL_SPLIT,
            mergeable_ranks=self.merge_ranks,
            special_tokens={},
        )
        long_whitespace_pattern = re.compile(rf"(?<!\s)\s{{{_MAX_SPACES}}}")

        def encode(text: str) -> np.ndarray:
            if any(
                token in text for token in self.added_tokens
            ) or long_whitespace_pattern.search(text):
                return encode_with_tokenizers(text)
            return bpe.encode_to_numpy(text, disallowed_special=())

        return encode


def _merge_ranks(config: dict) -> dict[bytes, int] | None:
    """Map token bytes to ids for a plain byte-level BPE whose ids follow merge order; otherwise return None."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_plain_bpe = (
        model.get("type") == "BPE"
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )
    if not is_plain_bpe:
        return None
    # Byte-level BPE maps printable bytes to themselves and all other bytes to code points starting at U+0100.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = sorted(set(range(0x100)) - set(printable))
    byte_decoder = dict(zip(printable, printable)) | dict(
        enumerate(non_printable, 0x100)
    )
    vocab = model["vocab"]
    merged = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    tokens = [*map(chr, byte_decoder), *merged]
    if not all(token in vocab for token in tokens) or any(
        vocab[a] >= vocab[b] for a, b in zip(merged, merged[1:])
    ):
        return None
    return {
        token.translate(byte_decoder).encode("latin-1"): vocab[token]
        for token in tokens
    }
