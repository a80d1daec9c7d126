"""Tokenizer loading and fragment caching shared by token counting and encoding.

Both rely on a property of BPE tokenizers that split on spaces: no token extends from a word into
the following whitespace or punctuation. Texts can be split at those boundaries, and identical
fragments produce identical tokens, so the results can be cached.
"""

import json
import os
from collections.abc import Callable, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from tokenizers import AddedToken, Tokenizer

from starmart.llm.tasks import make_text_udf
from starmart.llm.texts import Texts, Words

MAX_TOKENIZER_BYTES = 1 << 26
ID_BYTES = 4

_CACHE_BYTES = 128 << 20
_CACHE_ENTRY_BYTES = 130
_FRAGMENTS_PER_CALL = 512

# The second-to-last UTF-8 byte of every non-ASCII whitespace character is one of these.
_WIDE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)

# Classify each byte as a letter, punctuation, whitespace or other.
_PUNCTUATION = b".,;:!?#$%&*"
_BYTE_CLASSES = bytes(
    ord(
        "a"
        if byte.isalpha()
        else "." if byte in _PUNCTUATION else " " if byte.isspace() else "?"
    )
    for byte in map(bytes, zip(range(256)))
)

# Delimits fragments encoded in one call. No fragment can contain it, as it splits at the space.
_SEPARATOR = "\x00 \x01"

_PROBE_TEXT = "It's 42 words,  or\tso.\n\nDone?\n Yes   ok.go "


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a ``tokenizers`` file's JSON. Relative paths resolve against ``$TOKENIZER_DIR``.

    Raises ``ValueError`` if the file is too large or if splitting a probe text changes its tokens.
    """
    file = Path(os.environ.get("TOKENIZER_DIR", ""), path)
    if file.stat().st_size > MAX_TOKENIZER_BYTES:
        raise ValueError(f"{file} is larger than {MAX_TOKENIZER_BYTES} bytes")
    tokenizer_json = file.read_text(encoding="utf-8")
    encoder = Encoder(tokenizer_json)
    probe = _PROBE_TEXT + " ".join(
        token["content"] for token in json.loads(tokenizer_json)["added_tokens"]
    )
    if encoder(Texts.of(pa.array([probe]))).to_pylist() != encoder.encode([probe]):
        raise ValueError(f"{file} has tokens that reach beyond the end of a word")
    return spark.sparkContext.broadcast(tokenizer_json)


def split_into_fragments(texts: Texts) -> Words:
    """Split texts between a letter and punctuation, and before each run of ASCII whitespace.

    A split is skipped if the preceding character could be non-ASCII whitespace.
    """
    byte_classes = texts.translated(_BYTE_CLASSES).data
    before = byte_classes[:-1]
    after = byte_classes[1:]
    is_boundary = np.zeros(len(byte_classes), bool)
    is_boundary[1:] = (before != after) & (after == ord(" ")) | (before == ord("a")) & (
        after == ord(".")
    )
    multibyte_idx = np.flatnonzero(is_boundary[2:] & (texts.data[1:-1] >= 0x80))
    is_boundary[
        multibyte_idx[np.isin(texts.data[multibyte_idx], _WIDE_SPACE_BYTES)] + 2
    ] = False
    is_boundary[texts.offsets[:-1][texts.lengths > 0]] = True
    starts = np.flatnonzero(is_boundary)
    fragments = Texts(texts.data, np.append(starts, len(texts.data)))
    return Words(fragments.to_arrow(), np.searchsorted(starts, texts.offsets))


class FragmentCache:
    """Caches one result per distinct fragment, evicting all entries when full."""

    def __init__(self, result_type: pa.DataType):
        self._type = result_type
        self._known = {}
        self._bytes = 0

    def results(
        self, fragments: pa.Array, compute: Callable[[list[str]], Sequence]
    ) -> pa.Array:
        """Return one result per fragment, computing only the cache misses."""
        if self._bytes > _CACHE_BYTES:
            self._known, self._bytes = {}, 0
        encoded = fragments.dictionary_encode()
        keys = encoded.dictionary.to_numpy(zero_copy_only=False)
        misses = [fragment for fragment in keys if fragment not in self._known]
        self._known.update(
            zip(misses, compute([raw.decode(errors="replace") for raw in misses]))
        )
        self._bytes += _CACHE_ENTRY_BYTES * len(misses) + ID_BYTES * sum(
            map(len, misses)
        )
        return pa.array(list(map(self._known.get, keys)), self._type).take(
            encoded.indices
        )


class Encoder:
    """Encodes texts as token ids, packed as little-endian unsigned 32-bit integers."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.add_special_tokens([AddedToken(_SEPARATOR, normalized=False)])
        self._separator = self._tokenizer.token_to_id(_SEPARATOR)
        self._memo = FragmentCache(pa.large_binary())

    def __call__(self, texts: Texts) -> pa.Array:
        fragments = split_into_fragments(texts)
        ids = Texts.of(self._memo.results(fragments.values, self.encode))
        return (
            Texts(ids.data, ids.offsets[fragments.offsets]).to_arrow().cast(pa.binary())
        )

    def encode(self, fragments: list[str]) -> list[bytes]:
        """Encode each fragment independently, without adding special tokens."""
        results = []
        for offset in range(0, len(fragments), _FRAGMENTS_PER_CALL):
            joined = _SEPARATOR.join(
                [*fragments[offset : offset + _FRAGMENTS_PER_CALL], ""]
            )
            [encoding] = self._tokenizer.encode_batch_fast(
                [joined], add_special_tokens=False
            )
            ids = np.array(encoding.ids, "<u4")
            ends = ID_BYTES * np.flatnonzero(ids == self._separator)
            spans, raw = (
                zip([0, *(ends + ID_BYTES).tolist()], ends.tolist()),
                ids.tobytes(),
            )
            results += [raw[start:end] for start, end in spans]
        return results


def token_ids(spark: SparkSession, text: Column, tokenizer_path: str) -> Column:
    """Return a binary column of token ids, packed as little-endian unsigned 32-bit integers."""
    tokenizer_bc = broadcast_tokenizer(spark, tokenizer_path)
    return make_text_udf(spark, lambda: Encoder(tokenizer_bc.value), "binary")(text)
