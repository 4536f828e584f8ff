"""Word splitting and subword encoding using a published byte-level BPE tokenizer's rank file."""

from __future__ import annotations

import base64
import os
from collections.abc import Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

from thermoload.llm.tokens import prefix_sums

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_TOKENIZER_FILE = "byte_bpe_multi_50k.tiktoken"
# End-of-text token. Words are never empty, so it can't collide with one.
END = ""
# BPE merging takes quadratic time, so very long words are encoded in chunks.
CHUNK_PATTERN = r" [^ ]{0,64}|[^ ]{1,64}"


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the ASCII-lowercased words, with :data:`END` after each text, and per-text offsets."""
    terminated_texts = pc.binary_join_element_wise(
        pc.ascii_lower(texts.cast(pa.string())), END, " "
    )
    tokens = pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(terminated_texts))
    return tokens.flatten(), prefix_sums(tokens.value_lengths().to_numpy())


def dictionary_encode_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Encode the output of :func:`split_words` as a dictionary, indices and per-text offsets."""
    words, offsets = split_words(texts)
    encoded = words.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy(), offsets


def join_words(words: pa.Array, offsets: Sequence[int]) -> pa.Array:
    """Join the words between consecutive ``offsets`` into space-separated strings."""
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets, words.cast(pa.string())), " "
    )


@dataclass(frozen=True)
class SubwordTokenizer:
    """A tokenizer that encodes each word with a leading space, and :data:`END` as a reserved id."""

    encoding: tiktoken.Encoding
    opens_word: np.ndarray

    @classmethod
    def load(cls, path: str | None = None) -> SubwordTokenizer:
        """Load a rank file, defaulting to ``byte_bpe_multi_50k.tiktoken`` in ``$TOKENIZER_DIR``.

        The file only needs to exist on the submitting machine.
        """
        if path is None and TOKENIZER_DIR_ENV_VAR not in os.environ:
            raise ValueError(
                f"Name a tokenizer's rank file, or its folder in {TOKENIZER_DIR_ENV_VAR}."
            )
        rank_file = (
            Path(path)
            if path
            else Path(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_TOKENIZER_FILE)
        )
        entries = (line.split() for line in rank_file.read_bytes().splitlines() if line)
        ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        is_word_start = np.zeros(max(ranks.values()) + 1, bool)
        is_word_start[
            [rank for token, rank in ranks.items() if token.startswith(b" ")]
        ] = True
        encoding = tiktoken.Encoding(
            rank_file.stem,
            pat_str=CHUNK_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        return cls(encoding, is_word_start)

    @property
    def end_id(self) -> int:
        """The id of :data:`END`, which is the largest token id."""
        return len(self.opens_word)

    def spell(self, words: pa.Array) -> pa.ListArray:
        """Encode each word as a list of subword ids."""
        text = f" {join_words(words, [0, len(words)])[0].as_py()}" if len(words) else ""
        ids = self.encoding.encode_to_numpy(text)
        starts = np.flatnonzero(self.opens_word[ids])
        ids = ids.astype(np.min_scalar_type(self.end_id))
        ids[starts[pc.equal(words, END).to_numpy(zero_copy_only=False)]] = self.end_id
        return pa.ListArray.from_arrays(np.append(starts, len(ids)), ids)
