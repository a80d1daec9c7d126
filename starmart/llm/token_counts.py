"""Exact BPE token counting using vectorized merges over ragged arrays.

A batch's pre-tokens are concatenated into one symbol array. Each iteration merges the lowest-ranked
pair of every pre-token in a few vectorized operations. A pre-token with no merges left is removed
from the active set, and its remaining symbols are its tokens. No shuffle is required.
"""

import json
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starmart.llm.arrays import lengths_to_offsets, run_heads, segment_sums
from starmart.llm.documents import text_or_empty
from starmart.llm.tasks import make_text_udf
from starmart.llm.texts import Texts
from starmart.llm.tokenizing import (
    FragmentCache,
    split_into_fragments,
    broadcast_tokenizer,
)

_UNSUPPORTED_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)


def with_token_counts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` for each ``text``, using a byte-level BPE tokenizer file.

    Counts match the ``tokenizers`` library with ``add_special_tokens=False``; a special token that
    appears in the text counts as one token. Null and empty texts count as zero, and texts are never
    truncated. Each row is counted independently, including duplicates. Existing ``n_bytes`` and
    ``n_tokens`` columns are overwritten.
    """
    tokenizer_bc = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    count_udf = make_text_udf(
        docs.sparkSession, lambda: TokenCounter(tokenizer_bc.value), "long"
    )
    n_bytes = F.octet_length(text_or_empty()).cast("long")
    return docs.withColumns({"n_bytes": n_bytes, "n_tokens": count_udf(F.col("text"))})


class TokenCounter:
    """Counts tokens per text, using ``tokenizers`` only for normalization and pre-tokenization."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        tokenizer = Tokenizer.from_str(tokenizer_json)
        self._merges = MergeTable(config["model"])
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]), key=len
        )
        self._special = re.compile(
            "|".join(map(re.escape, reversed(special_tokens))) or "(?!)"
        )
        self._memo = FragmentCache(pa.int64())

    def __call__(self, texts: Texts) -> pa.Array:
        fragments = split_into_fragments(texts)
        counts = self._memo.results(fragments.values, self._count).to_numpy()
        return pa.array(segment_sums(counts, fragments.offsets))

    def _count(self, fragments: list[str]) -> list[int]:
        pre_tokens, offsets, special_counts = [], [0], []
        for fragment in fragments:
            parts = self._special.split(fragment)
            for part in parts:
                pre_tokens += [
                    token for token, _ in self._pre_tokenize(self._normalize(part))
                ]
            offsets.append(len(pre_tokens))
            special_counts.append(len(parts) - 1)
        counts = segment_sums(
            self._merges.surviving_symbols(pre_tokens), np.array(offsets)
        )
        return (counts + np.array(special_counts, np.int64)).tolist()


class MergeTable:
    """The ranked merge rules of a trained byte-level BPE model, stored as arrays."""

    def __init__(self, model: dict):
        if model["type"] != "BPE" or any(
            model.get(option) for option in _UNSUPPORTED_OPTIONS
        ):
            raise ValueError(
                f"Only BPE models without {', '.join(_UNSUPPORTED_OPTIONS)} are supported"
            )
        vocab = model["vocab"]
        word_suffix = model.get("end_of_word_suffix") or ""
        alphabet = [token for token in vocab if len(token) == 1]
        self._letter_ids = np.zeros((2, max(map(ord, alphabet)) + 1), np.int64)
        for char in alphabet:
            self._letter_ids[:, ord(char)] = vocab[char], vocab[char + word_suffix]
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        pair_keys = np.array(
            [vocab[left] << 32 | vocab[right] for left, right in merges], np.int64
        )
        self._ranks = np.argsort(pair_keys).astype(np.int32)
        self._pairs = pair_keys[self._ranks]
        self._merged = np.array(
            [vocab[left + right] for left, right in merges], np.int64
        )
        self._never = len(merges)

    def surviving_symbols(self, pre_tokens: list[str]) -> np.ndarray:
        """Apply all BPE merges to non-empty pre-tokens and return the token count of each."""
        lengths = np.fromiter(map(len, pre_tokens), np.int64, len(pre_tokens))
        code_points = np.frombuffer("".join(pre_tokens).encode("utf-32-le"), np.uint32)
        is_last = np.zeros(len(code_points), bool)
        is_last[lengths_to_offsets(lengths)[1:] - 1] = True
        symbols = self._letter_ids[is_last.view(np.uint8), code_points]
        ranks = np.full(len(symbols), self._never, np.int32)
        self._rank_pairs(symbols, ranks, np.flatnonzero(~is_last))

        token_counts = lengths.copy()
        active = np.arange(len(lengths))
        while len(active):
            offsets = lengths_to_offsets(lengths)
            min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
            target_ranks = np.repeat(min_ranks, lengths)
            keep_mask = target_ranks < self._never
            merge_idx = _drop_overlaps(
                np.flatnonzero(keep_mask & (ranks == target_ranks))
            )
            symbols[merge_idx], is_last[merge_idx], ranks[merge_idx] = (
                self._merged[ranks[merge_idx]],
                is_last[merge_idx + 1],
                self._never,
            )
            keep_mask[merge_idx + 1] = False
            is_stale = np.zeros(len(symbols), bool)
            is_stale[merge_idx] = is_stale[merge_idx - 1] = True

            lengths = lengths - np.diff(np.searchsorted(merge_idx, offsets))
            token_counts[active] = lengths
            active = active[min_ranks < self._never]
            lengths = lengths[min_ranks < self._never]
            symbols = symbols[keep_mask]
            ranks = ranks[keep_mask]
            is_last = is_last[keep_mask]
            self._rank_pairs(
                symbols, ranks, np.flatnonzero(is_stale[keep_mask] & ~is_last)
            )
        return token_counts

    def _rank_pairs(
        self, symbols: np.ndarray, ranks: np.ndarray, starts: np.ndarray
    ) -> None:
        """Update ``ranks`` in place for the symbol pairs at ``starts``."""
        pair_keys = symbols[starts] << 32 | symbols[starts + 1]
        rule_idx = np.minimum(
            np.searchsorted(self._pairs, pair_keys), len(self._pairs) - 1
        )
        ranks[starts] = np.where(
            self._pairs[rule_idx] == pair_keys, self._ranks[rule_idx], self._never
        )


def _drop_overlaps(positions: np.ndarray) -> np.ndarray:
    """Drop overlapping merges, as in ``aaaa``, keeping the first, third, etc. of each run."""
    indices = np.arange(len(positions))
    run_start = np.maximum.accumulate(
        np.where(run_heads(positions - indices), indices, 0)
    )
    return positions[(indices - run_start) % 2 == 0]
