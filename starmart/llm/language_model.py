"""Score documents with a hierarchical Pitman-Yor bigram language model trained on the corpus.

In the Chinese restaurant process representation, each context has a restaurant whose customers are
the words that follow it. Each of its tables adds a customer to the shared root restaurant, whose
base distribution is uniform over the training vocabulary plus one unknown word. The model is never
pruned or collected to the driver.

Each Gibbs sweep is one Spark job. Grid cells resample their bigram table counts and shuffle them
to hash ranges, keyed by context and by word. Each range aggregates the counts, resamples the root
tables, samples the rates and root probabilities for the next sweep, and replies to the cells. Only
four aggregates are collected. The root's own rate and normalizer are derived from those
aggregates, so its rate lags by one sweep.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.frames import create_literal_df, union_all
from starmart.llm.arrays import (
    factorize,
    iter_group_indices,
    lengths_to_offsets,
    pack,
    segment_sums,
    unpack,
)
from starmart.llm.documents import has_unique_ids, text_or_empty, text_version
from starmart.llm.seating import PitmanYor
from starmart.llm.tasks import map_batches
from starmart.llm.word_pairs import (
    BOUNDARY,
    Grid,
    Pairs,
    count_pairs,
    route_tokens,
    unpack_pairs,
)
from starmart.operators.joins import skew_safe_join
from starmart.storage.files import Folder, OwnedFolder
from starmart.storage.scratch import materialize, releasing_shuffles, scratch_folder

# Maximum number of skewed cells to split for scoring, largest first. Does not affect results.
MAX_SPLIT_CELLS = 100_000

_BY_CONTEXT, _BY_WORD, _BY_PAIR = range(3)
_SUM_COLUMNS = ("ends", "n_tokens", "n_known", "log_counts", "score")


@dataclass(frozen=True)
class SamplerConfig:
    """Model priors, and the number of Gibbs sweeps to discard as burn-in and to average."""

    contexts: PitmanYor = PitmanYor(discount=0.8, concentration=1.0)
    root: PitmanYor = PitmanYor(discount=0.7, concentration=10.0)
    burn_in: int = 2
    samples: int = 3
    seed: int = 0

    def random(self, *keys: int) -> np.random.Generator:
        """Return a generator seeded by ``keys``, so that task retries are deterministic."""
        return np.random.default_rng([self.seed, len(keys), *keys])


class RootStats(NamedTuple):
    """Training token count, vocabulary size, and the root's customer and table counts."""

    tokens: int
    vocabulary: int
    customers: int
    tables: int


class GibbsSample(NamedTuple):
    """Sampler state after one sweep: the range-to-cell replies and the root statistics."""

    number: int
    replies: DataFrame
    root: RootStats
    folder: OwnedFolder


def score_documents(
    docs: DataFrame,
    training: Column,
    config: SamplerConfig = SamplerConfig(),
    cell_bytes: int = 6 << 20,
    waves: int = 2,
) -> DataFrame:
    """Train on the rows where ``training`` is true, then score the full text of every row.

    Text is split on ASCII whitespace, A to Z are lowercased, and an end token is appended.
    Returns ``doc_id``, ``training``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``unigram_score`` (log10 probability with add-one smoothing), ``score`` (log10
    probability under the model, with predictions averaged over the samples) and ``perplexity``.

    Null or empty text yields only the end token, and a null ``training`` is treated as false. Rows
    with null or duplicate ids are counted and scored independently. With no training rows, every
    token is unknown and scores are 0. Extra columns are ignored.

    ``cell_bytes`` is the amount of text per grid cell. Documents are scored in ``waves`` passes to
    reduce peak shuffle disk usage. ``docs`` must be materialized or sorted, so that a retried task
    reads its rows in the same order.
    """
    texts = docs.select(
        "doc_id",
        F.coalesce(F.col("doc_id"), F.lit(0)).cast("long").alias("id"),
        text_version(has_unique_ids(docs)).alias("version"),
        F.coalesce(training, F.lit(False)).alias("training"),
        text_or_empty().alias("text"),
    )
    grid = Grid.sized_for(texts, cell_bytes)
    folder = scratch_folder(docs.sparkSession, "model")
    with releasing_shuffles(docs.sparkSession):
        cells = materialize(count_pairs(texts, grid), folder)
        samples = _run_gibbs_sampler(cells, grid, config, folder)
        slice_counts = _plan_skew_splits(cells, cell_bytes // 4)
        model = _partition_model(cells, samples, slice_counts)
        wave = F.pmod(F.xxhash64("id"), F.lit(waves))
        routed = (
            route_tokens(texts.where(wave == i), grid, slice_counts)
            for i in range(waves)
        )
        sums = union_all(
            materialize(_score_tokens(tokens, model, samples, config))
            for tokens in routed
        )
    folder.discard()

    # Duplicate rows share a join key and each adds one end token, so divide by the end token count.
    n_tokens, n_known, log_counts, score = (
        F.col(name) / F.col("ends") for name in _SUM_COLUMNS[1:]
    )
    root = samples[0].root
    unigram_score = log_counts - n_tokens * math.log10(
        root.tokens + root.vocabulary + 1
    )
    return skew_safe_join(texts.drop("text"), sums, ["id", "version"]).select(
        "doc_id",
        "training",
        n_tokens.cast("long").alias("n_tokens"),
        n_known.cast("long").alias("n_known"),
        F.lit(root.tokens).cast("long").alias("train_tokens"),
        unigram_score.alias("unigram_score"),
        score.alias("score"),
        F.pow(10.0, -score / n_tokens).alias("perplexity"),
    )


def _run_gibbs_sampler(
    cells: DataFrame, grid: Grid, config: SamplerConfig, parent_folder: Folder
) -> list[GibbsSample]:
    """Run the sampler from one table per word in each restaurant; return post-burn-in samples."""
    if config.burn_in < 0 or config.samples < 1:
        raise ValueError("The sampler needs a sample, and no negative burn-in")
    samples, state = [], None
    for sweep in range(1 + config.burn_in + config.samples):
        folder = OwnedFolder(parent_folder, "sweep")
        messages = _resample_pair_tables(cells, grid, config, state)
        replies = materialize(
            _resample_root_tables(messages, config, sweep, state and state.root), folder
        )
        sums = replies.agg(*(F.sum(name) for name in RootStats._fields)).first()
        if state and state.number <= config.burn_in:
            state.folder.discard()
        state = GibbsSample(
            sweep, replies, RootStats(*(value or 0 for value in sums)), folder
        )
        if sweep > config.burn_in:
            samples.append(state)
    return samples


def _resample_pair_tables(
    cells: DataFrame, grid: Grid, config: SamplerConfig, state: GibbsSample | None
) -> DataFrame:
    """Resample each cell's bigram tables and emit customer and table counts per hash range."""
    schema = "side long, range long, cell long, parcel binary"
    sweep, root = (state.number, state.root) if state else (None, None)

    def initialize_tables(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for cell, payload in zip(batch["cell"].to_pylist(), batch["parcel"]):
                pairs, counts = unpack_pairs(payload)
                yield from _build_messages(
                    grid, cell, pairs, counts, np.minimum(counts, 1)
                ).to_batches()

    def resample_cell(cell_data: pa.Table, replies: pa.Table) -> pa.Table:
        cell, (pairs, counts) = cell_data["cell"][0].as_py(), unpack_pairs(
            cell_data["parcel"][0]
        )
        [rates], [masses], _ = _merge_replies(replies)
        parent_probs = config.root.predict(
            masses, 0, root.customers, root.tables, _uniform_probability(root)
        )
        new_table_weights = (
            rates.astype(float)[pairs.context_of] * parent_probs[pairs.word_of]
        )
        tables = config.contexts.draw_tables(
            counts, new_table_weights, config.random(sweep, cell)
        )
        return _build_messages(grid, cell, pairs, counts, tables)

    if state is None:
        return map_batches(cells, initialize_tables, schema)
    draws = state.replies.selectExpr("cell", "side", "range", "draws AS parcel")
    return (
        cells.groupBy("cell")
        .cogroup(draws.groupBy("cell"))
        .applyInArrow(resample_cell, schema)
    )


def _build_messages(
    grid: Grid, cell: int, pairs: Pairs, counts: np.ndarray, tables: np.ndarray
) -> pa.Table:
    sides = {
        _BY_CONTEXT: (pairs.contexts, pairs.context_of),
        _BY_WORD: (pairs.words, pairs.word_of),
    }
    # Route the cell's table counts back to it, so that they are materialized with the replies.
    messages = [{"side": _BY_PAIR, "range": cell, "cell": cell, "parcel": pack(tables)}]
    for side, (hashes, indices) in sides.items():
        # Only bigrams with a count above 1 have multiple possible table counts and need sampling.
        needs_draw = np.zeros(len(hashes), bool)
        needs_draw[indices[counts > 1]] = True
        columns = (
            hashes,
            _sum_by_index(indices, counts),
            _sum_by_index(indices, tables),
            needs_draw,
        )
        for range_id, rows in iter_group_indices(grid.ranges(hashes)):
            payload = pack(*(column[rows] for column in columns))
            messages.append(
                {"side": side, "range": range_id, "cell": cell, "parcel": payload}
            )
    return pa.Table.from_pylist(messages)


def _resample_root_tables(
    messages: DataFrame,
    config: SamplerConfig,
    sweep: int,
    previous_root: RootStats | None,
) -> DataFrame:
    """Aggregate messages by hash range and reply to each with ``totals`` and ``draws``.

    ``totals`` holds customer and table counts, plus root table counts for words.
    """
    new_table_weight = 0.0
    if previous_root:
        new_table_weight = config.root.draw_rates(
            previous_root.tables, config.random(sweep)
        ) * _uniform_probability(previous_root)

    def aggregate_range(group: pa.Table) -> pa.Table:
        side = group["side"][0].as_py()
        range_id = group["range"][0].as_py()
        payloads = group["parcel"].to_pylist()
        sums = np.zeros((4, len(group)), np.int64)
        replies = {"totals": payloads, "draws": [pack()]}
        if side != _BY_PAIR:
            rng = config.random(sweep, side, range_id)
            replies, sums[:, 0] = _build_replies(
                payloads, side, config, new_table_weight, rng
            )
        key_columns = {name: group[name] for name in ("cell", "side", "range")}
        return pa.table(
            {**key_columns, **replies, **dict(zip(RootStats._fields, sums))}
        )

    stats_schema = ", ".join(f"{name} long" for name in RootStats._fields)
    schema = (
        f"cell long, side long, range long, totals binary, draws binary, {stats_schema}"
    )
    return messages.groupBy("side", "range").applyInArrow(aggregate_range, schema)


def _build_replies(
    payloads: list[bytes],
    side: int,
    config: SamplerConfig,
    new_table_weight: float,
    rng: np.random.Generator,
) -> tuple[dict[str, list[bytes]], RootStats]:
    """Return one hash range's replies and its contribution to the root statistics."""
    hashes, *partial_counts, draw_masks = zip(*map(unpack, payloads))
    _, indices = factorize(np.concatenate(hashes))
    customers, tables = totals = [
        _sum_by_index(indices, np.concatenate(part)) for part in partial_counts
    ]
    if side == _BY_CONTEXT:
        draws, stats = config.contexts.draw_rates(tables, rng), RootStats(0, 0, 0, 0)
    else:
        root_tables = config.root.draw_tables(
            tables, np.full(len(tables), new_table_weight), rng
        )
        totals.append(root_tables)
        draws = config.root.draw_masses(tables, root_tables, rng)
        stats = RootStats(
            customers.sum(),
            np.count_nonzero(customers),
            tables.sum(),
            root_tables.sum(),
        )
    indices_by_cell, draws = np.split(
        indices, lengths_to_offsets(list(map(len, hashes)))[1:-1]
    ), np.float32(draws)
    replies = {
        "totals": [
            pack(*(total[rows] for total in totals)) for rows in indices_by_cell
        ],
        "draws": [
            pack(draws[rows] * mask) for rows, mask in zip(indices_by_cell, draw_masks)
        ],
    }
    return replies, stats


def _plan_skew_splits(cells: DataFrame, max_tokens: int) -> dict[int, int]:
    """Return the number of slices to split each skewed cell into."""
    skewed_cells = cells.where(F.col("tokens") > max_tokens).orderBy(F.desc("tokens"))
    slice_counts = skewed_cells.limit(MAX_SPLIT_CELLS).select(
        "cell", F.ceil(F.col("tokens") / max_tokens)
    )
    return dict(slice_counts.collect())


def _partition_model(
    cells: DataFrame, samples: list[GibbsSample], slice_counts: dict[int, int]
) -> DataFrame:
    """Replicate each cell's bigrams (sample 0) and sampled totals (samples 1+) to its slices."""
    totals = (
        sample.replies.selectExpr(
            "cell", f"{sample_id} AS sample", "totals AS parcel", "side", "range"
        )
        for sample_id, sample in enumerate(samples, 1)
    )
    model_parts = union_all(
        [cells.selectExpr("cell", "0 AS sample", "parcel"), *totals]
    )
    skewed_cells = create_literal_df(
        cells.sparkSession, list(slice_counts.items()), "cell long, ways long"
    )
    slice_ids = F.expr("explode(sequence(0, coalesce(ways, 1) - 1))")
    return model_parts.join(F.broadcast(skewed_cells), "cell", "left").withColumn(
        "slice", slice_ids
    )


def _score_tokens(
    tokens: DataFrame,
    model: DataFrame,
    samples: list[GibbsSample],
    config: SamplerConfig,
) -> DataFrame:
    """Look up each token in its cell and aggregate ``_SUM_COLUMNS`` per text.

    On a large grid, one row per text and cell would approach one row per corpus token. Instead,
    each cell emits one packed result per input payload, and the results are regrouped by block.
    """
    roots = [sample.root for sample in samples]

    def score_slice(routed: pa.Table, model_parts: pa.Table) -> pa.Table:
        pairs, terms = _compute_score_terms(model_parts, roots, config)
        results = []
        for payload in routed["parcel"]:
            token_pairs, ids, versions, run_lengths = unpack_pairs(payload)
            sums = segment_sums(
                terms.take(pairs.places_of(token_pairs), axis=0),
                lengths_to_offsets(run_lengths),
            )
            results.append(pack(ids, versions, *sums.T))
        return pa.table(
            {"block": routed["block"], "parcel": pa.array(results, pa.binary())}
        )

    def aggregate_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["id", "version", *_SUM_COLUMNS]
        for batch in batches:
            columns = map(
                np.concatenate, zip(*map(unpack, sorted(batch["parcel"].to_pylist())))
            )
            by_text = pa.table(list(columns), names=names).group_by(
                names[:2], use_threads=False
            )
            sums = by_text.aggregate([(name, "sum") for name in _SUM_COLUMNS])
            yield from sums.rename_columns(
                {f"{name}_sum": name for name in _SUM_COLUMNS}
            ).to_batches()

    cogrouped = tokens.groupBy("cell", "slice").cogroup(model.groupBy("cell", "slice"))
    partial_scores = cogrouped.applyInArrow(score_slice, "block long, parcel binary")
    sums_schema = ", ".join(f"{name} double" for name in _SUM_COLUMNS)
    per_block = partial_scores.groupBy("block").applyInArrow(
        aggregate_block, f"id long, version long, {sums_schema}"
    )
    return per_block.groupBy("id", "version").agg(
        *(F.sum(name).alias(name) for name in _SUM_COLUMNS)
    )


def _compute_score_terms(
    model_parts: pa.Table, roots: list[RootStats], config: SamplerConfig
) -> tuple[Pairs, np.ndarray]:
    """Return a cell's bigrams and their per-occurrence contributions to ``_SUM_COLUMNS``."""
    cell_data, *sample_replies = (
        model_parts.take(rows)
        for _, rows in iter_group_indices(model_parts["sample"].to_numpy())
    )
    pairs, counts = unpack_pairs(cell_data["parcel"][0])
    prob_sums = np.zeros(len(counts))
    for replies, root in zip(sample_replies, roots):
        context_totals, (word_counts, *root_counts), [tables] = _merge_replies(replies)
        parent_probs = config.root.predict(
            *root_counts, root.customers, root.tables, _uniform_probability(root)
        )
        pair_context_totals = (totals[pairs.context_of] for totals in context_totals)
        prob_sums += config.contexts.predict(
            counts, tables, *pair_context_totals, parent_probs[pairs.word_of]
        )
    is_end = pairs.words == BOUNDARY
    ones = np.ones(len(pairs.words))
    word_terms = np.column_stack(
        [is_end, ones, word_counts > 0, np.log10(word_counts + 1)]
    )
    return pairs, np.column_stack(
        [word_terms[pairs.word_of], np.log10(prob_sums / len(roots))]
    )


def _merge_replies(replies: pa.Table) -> list[list[np.ndarray]]:
    """Concatenate one cell's replies into per-context, per-word and per-bigram arrays."""
    replies = replies.sort_by("range")
    by_side = (
        replies["parcel"].take(rows)
        for _, rows in iter_group_indices(replies["side"].to_numpy())
    )
    return [
        list(map(np.concatenate, zip(*map(unpack, side.to_pylist()))))
        for side in by_side
    ]


def _sum_by_index(indices: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return np.bincount(indices, counts).astype(np.int64)


def _uniform_probability(root: RootStats) -> float:
    return 1 / (root.vocabulary + 1)
