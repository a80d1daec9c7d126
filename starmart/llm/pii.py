"""Detect and redact PII using four regex patterns and a conditional random field (CRF).

The patterns match emails, IP addresses, card numbers and international phone numbers. The CRF tags
tokens using word shapes and neighboring tokens, and adds any PII kinds in its training data.
Texts are tagged in batches within their input partitions, without a shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.arrays import lengths_to_offsets, run_heads
from starmart.llm.crf import ChainModel
from starmart.llm.documents import text_or_empty
from starmart.llm.pii_examples import SPANS_TYPE
from starmart.llm.tasks import make_text_udf
from starmart.llm.texts import Texts, byte_set
from starmart.llm.word_shapes import FeatureIndex, Tokens


class Span(NamedTuple):
    """A half-open range of code points."""

    kind: str
    start: int
    end: int


def _is_ip(found: str) -> bool:
    octets = (octet.lstrip("0") for octet in found.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(found: str) -> bool:
    digits = [int(character) for character in reversed(found) if character.isdigit()]
    luhn = sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return 16 <= len(digits) <= 19 and luhn % 10 == 0


def _is_phone(found: str) -> bool:
    return 8 <= sum(map(str.isdigit, found)) <= 15


# The regex and match validator for each PII kind. The lookbehinds do not affect what matches; they
# prevent a long run of letters or digits from being rescanned from every position.
PATTERNS = {
    "email": (
        regex.compile(
            r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
        ),
        bool,
    ),
    "ip": (regex.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"), _is_ip),
    "card": (regex.compile(r"[0-9](?:[ -]?[0-9]++)++"), _is_card),
    "phone": (regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone),
}

_PREFILTER_BYTES = byte_set(b"0123456789@")
_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})


@dataclass(frozen=True)
class PiiTagger:
    """A fitted CRF tagger. Label 0 is non-PII text, and label ``i`` is ``kinds[i - 1]``."""

    kinds: tuple[str, ...]
    index: FeatureIndex
    model: ChainModel

    def spans(self, texts: Texts) -> Iterator[tuple[int, Span]]:
        """Yield the text index and span of each run of tokens with the same PII label in a line."""
        tokens = Tokens.of(texts)
        labels = self.model.decode(self.index.features(tokens), tokens.line_lengths)
        is_run_start = run_heads(labels)
        is_run_start[lengths_to_offsets(tokens.line_lengths)[:-1]] = True
        first_tokens, last_tokens = (
            np.flatnonzero(mask & (labels > 0))
            for mask in (is_run_start, np.roll(is_run_start, -1))
        )
        text_indices, starts, ends = _to_code_point_offsets(
            texts, tokens.starts[first_tokens], tokens.ends[last_tokens]
        )
        kinds = (self.kinds[label - 1] for label in labels[first_tokens])
        return zip(
            text_indices.tolist(), map(Span, kinds, starts.tolist(), ends.tolist())
        )


def fit_tagger(labelled: DataFrame, max_bytes: int = 1 << 22) -> PiiTagger:
    """Train on a small table of ``text`` and ``spans`` (kind, start and end in code points).

    Raises ``ValueError`` if the table exceeds ``max_bytes``, which also bounds the model size. Null
    texts and spans are treated as empty. A table without spans gives a tagger that detects nothing.
    """
    valid_spans = F.filter(
        "spans", lambda span: span["kind"].isNotNull() & (span["start"] < span["end"])
    )
    examples = labelled.select(
        text_or_empty().alias("text"), F.coalesce(valid_spans, F.array()).alias("spans")
    )
    size = examples.agg(F.sum(F.octet_length("text") + F.size("spans") + 1)).first()[0]
    if (size or 0) > max_bytes:
        raise ValueError(f"The labelled table has {size} bytes, more than {max_bytes}")
    rows = sorted(examples.collect())
    texts = Texts.of(pa.array([row.text for row in rows], pa.string()))
    tokens = Tokens.of(texts)
    text_indices, starts, ends = _to_code_point_offsets(
        texts, tokens.starts, tokens.ends
    )

    kinds = sorted({span.kind for row in rows for span in row.spans})
    labels = np.zeros(len(text_indices), np.int64)
    for text_index, row in enumerate(rows):
        token_slice = slice(
            *np.searchsorted(text_indices, [text_index, text_index + 1])
        )
        for span in row.spans:
            overlaps_span = (starts[token_slice] < span.end) & (
                ends[token_slice] > span.start
            )
            labels[token_slice][overlaps_span] = 1 + kinds.index(span.kind)
    index = FeatureIndex.of(tokens)
    features = list(index.features(tokens))
    shape = (index.size, 1 + len(kinds))
    return PiiTagger(
        tuple(kinds),
        index,
        ChainModel.fit(features, labels, tokens.line_lengths, shape),
    )


def with_pii_spans(docs: DataFrame, tagger: PiiTagger) -> DataFrame:
    """Add ``spans``: the kind, start and end in code points of all PII detected in each text.

    Spans are sorted by kind (``PATTERNS`` kinds first), then by start. Each pattern's matches are
    leftmost and non-overlapping, and those that fail validation are dropped. All valid matches are
    kept, and a CRF span is added unless they fully cover it. Null and empty texts have no spans,
    there is no length limit, and rows are processed independently. An existing ``spans`` column is
    replaced.
    """
    return docs.withColumn("spans", _detect_pii(docs, tagger)["spans"])


def redact_pii(docs: DataFrame, tagger: PiiTagger) -> DataFrame:
    """Replace the spans from ``with_pii_spans`` in ``text`` with placeholders such as ``[EMAIL]``.

    Overlapping spans are merged and use the first span's placeholder. Null texts and all other
    columns are unchanged.
    """
    return docs.withColumn(
        "text", F.coalesce(_detect_pii(docs, tagger)["redacted"], "text")
    )


def find_pattern_spans(text: str) -> list[Span]:
    """Return the valid matches of ``PATTERNS``, ordered by kind and start."""
    return [
        Span(kind, *match.span())
        for kind, (pattern, is_valid) in PATTERNS.items()
        if kind != "email" or "@" in text
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]


def _detect_pii(docs: DataFrame, tagger: PiiTagger) -> Column:
    broadcast_tagger = docs.sparkSession.sparkContext.broadcast(tagger)
    return_type = f"struct<spans: {SPANS_TYPE}, redacted: string>"
    detect_udf = make_text_udf(
        docs.sparkSession,
        lambda: partial(_detect_pii_batch, tagger=broadcast_tagger.value),
        return_type,
    )
    return detect_udf(F.col("text"))


def _detect_pii_batch(texts: Texts, tagger: PiiTagger) -> pa.Array:
    """Return each text's PII spans and its redacted text, which is null if there are no spans."""
    prefilter_hits = np.flatnonzero(texts.translated(_PREFILTER_BYTES).data.view(bool))
    candidates = np.flatnonzero(np.diff(np.searchsorted(prefilter_hits, texts.offsets)))
    crf_spans_by_text = {text_index: [] for text_index in candidates.tolist()}
    for text_index, span in tagger.spans(texts):
        crf_spans_by_text.setdefault(text_index, []).append(span)

    kinds = [*PATTERNS, *tagger.kinds]
    text_array = texts.to_arrow()
    spans = [[]] * len(texts)
    redacted = [None] * len(texts)
    for text_index, crf_spans in crf_spans_by_text.items():
        text = text_array[text_index].as_py().decode(errors="replace")
        text_spans = find_pattern_spans(text)
        matched = np.zeros(len(text), bool)
        for span in text_spans:
            matched[span.start : span.end] = True
        text_spans += [
            span for span in crf_spans if not matched[span.start : span.end].all()
        ]
        spans[text_index] = sorted(
            text_spans, key=lambda span: (kinds.index(span.kind), span.start)
        )
        redacted[text_index] = _mask_spans(text, text_spans) if text_spans else None
    columns = [pa.array(spans, pa.list_(_SPAN_TYPE)), pa.array(redacted, pa.string())]
    return pa.StructArray.from_arrays(columns, ["spans", "redacted"])


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:]


def _to_code_point_offsets(
    texts: Texts, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Convert byte ranges in a batch to text indices and code point offsets within each text."""
    text_indices = np.searchsorted(texts.offsets, starts, side="right") - 1
    offsets = np.stack([texts.offsets[text_indices], starts, ends])
    offsets -= np.searchsorted(np.flatnonzero(texts.data & 0xC0 == 0x80), offsets)
    return text_indices, offsets[1] - offsets[0], offsets[2] - offsets[0]
