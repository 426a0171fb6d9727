"""Score documents with a hierarchical Pitman-Yor n-gram model trained on the corpus itself.

The model uses the Chinese restaurant process representation. Each context length is a *level* of
restaurants, hash-partitioned into shards. A table in a restaurant is a customer of its parent, the
context without its oldest word. Each sampling round resamples the levels from the longest contexts
to the root, propagating table counts up, and then propagates the parents' probabilities down.
Shards see each other's state as of the last exchange, as in the distributed Gibbs sampler of
Newman et al. (2009).

Tokens are shuffled once and scored in the shards that hold their restaurants. The vocabulary is
never collected or broadcast; the driver only collects totals for the few hot keys that are split
across shards. Messages use RDDs because, unlike DataFrames, they reuse shuffle output across jobs
without a second copy of the tokens in memory or on disk.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark import RDD
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from roundcast.llm.arrays import factorize, groups, concat_ranges, compute_start_offsets
from roundcast.llm.documents import text_bytes
from roundcast.llm.messages import RoutedMessage, Inbox, Message, pack
from roundcast.llm.restaurants import (
    ShardLayout,
    Restaurants,
    Totals,
    hash_sequences,
    sum_by,
)
from roundcast.operators.workers import prepare_worker
from roundcast.sources.scratch import stage
from roundcast.sources.shipping import ship_package

# Additive smoothing constant for the unigram baseline.
SMOOTHING = 0.1

_START, _END = np.uint64(0), np.uint64(1)
_NO_ID = -(2**63)
_BLOCK_BYTES = 12 * 1024 * 1024
_BYTES_PER_ROW = 100
_MIN_SHARDS = 16
_SAMPLED_TOKENS_PER_SHARD = 20_000
_PIECES_PER_SHARD = 32
# Caps the number of hot keys per key length, which bounds driver memory.
_MAX_HOT_KEYS = 1_000_000

_SCORES_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, unigram_score double, score double"
)


@dataclass(frozen=True)
class PitmanYor:
    """Model and sampler settings. Predictions are averaged over the last ``n_samples`` rounds."""

    order: int = 2
    discount: float = 0.8
    strength: float = 10.0
    burn_in_rounds: int = 1
    n_samples: int = 3
    sweeps_per_round: int = 5
    seed: int = 42
    tokens_per_shard: int = 2_000_000

    def __post_init__(self) -> None:
        if self.order < 2 or self.n_samples < 1 or self.burn_in_rounds < 0:
            raise ValueError(
                "the model needs an order of two or more, and at least one sample"
            )
        if not 0 < self.discount < 1 or self.strength <= 0:
            raise ValueError(
                "the discount must lie between 0 and 1, and the strength above 0"
            )

    @property
    def sampled_rounds(self) -> range:
        """The post-burn-in rounds used for prediction. Round 0 initialises one table per dish."""
        return range(self.burn_in_rounds + 1, self.burn_in_rounds + self.n_samples + 1)


DEFAULT_MODEL = PitmanYor()


def _extract_ngrams(
    texts: Iterable[bytes], order: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the n-gram ending at each token as word-hash columns, and each text's token count."""
    start_padding = np.full(order - 1, _START)
    end_padding = np.array([_END])
    tokenized = (text.lower().split() for text in texts)
    hashes = [
        np.fromiter(map(xxh3_64_intdigest, words), np.uint64) for words in tokenized
    ]
    padded = np.concatenate(
        [part for words in hashes for part in (start_padding, words, end_padding)]
    )
    token_counts = np.array([len(words) + 1 for words in hashes])
    positions = concat_ranges(
        compute_start_offsets(token_counts + order - 1), token_counts
    )
    return [padded[shift:][positions] for shift in range(order)], token_counts


def _scatter(
    shards: np.ndarray, level: int, topic: str, sender: int, *columns: np.ndarray
) -> Iterator[RoutedMessage]:
    """Partition the rows of ``columns`` by destination shard and yield one message per shard."""
    for shard, rows in groups(shards):
        yield shard, Message(
            level, topic, sender, pack(*(column.take(rows) for column in columns))
        )


def _iter_blocks(docs: Iterable[Row]) -> Iterator[list[Row]]:
    block, n_bytes = [], 0
    for doc in docs:
        block.append(doc)
        n_bytes += len(doc.text) + _BYTES_PER_ROW
        if n_bytes >= _BLOCK_BYTES:
            yield block
            block, n_bytes = [], 0
    if block:
        yield block


def _route_tokens(
    order: int, layout: ShardLayout, block: list[Row]
) -> Iterator[RoutedMessage]:
    """Route each token's n-gram, training flag and document id to its top-level shard."""
    prepare_worker()
    doc_ids, is_training, texts = zip(*block, strict=True)
    words, token_counts = _extract_ngrams(texts, order)
    doc_ids = np.repeat(doc_ids, token_counts)
    is_training = np.repeat(np.array(is_training, np.int8), token_counts)
    return _scatter(
        layout.shards_of(words, doc_ids),
        order - 1,
        "grams",
        0,
        *words,
        is_training,
        doc_ids,
    )


def _sum_by_key(
    level: int, topic: str, delivered: Iterable[RoutedMessage]
) -> Iterator[tuple]:
    """Group a topic's rows by the first column and sum the remaining columns."""
    if topic in (inbox := Inbox(delivered, level)):
        keys, *columns = inbox.read(topic)
        unique_rows, codes = factorize(keys)
        sums = (
            np.bincount(codes, column).astype(column.dtype).tolist()
            for column in columns
        )
        yield from zip(keys[unique_rows].tolist(), *sums, strict=True)


def _count_ngrams(
    order: int, n_tasks: int, block: list[Row]
) -> Iterator[RoutedMessage]:
    """Count the occurrences of each n-gram and each context in a block."""
    words, _ = _extract_ngrams((doc.text for doc in block), order)
    for sequence in (words, *(words[start:-1] for start in range(order))):
        keys, counts = np.unique(
            hash_sequences(sequence, len(words[0])), return_counts=True
        )
        yield from _scatter(keys % n_tasks, 0, "sample", 0, keys, counts)


def _plan_shard_layout(docs: DataFrame, model: PitmanYor) -> ShardLayout:
    """Choose the shard count and find hot keys. A sample suffices, as it only affects placement."""
    downsample_factor = max(1, model.tokens_per_shard // _SAMPLED_TOKENS_PER_SHARD)
    sample = docs.filter(
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(downsample_factor)) == 0
    ).rdd
    n_tasks = _MIN_SHARDS + sample.getNumPartitions() // _MIN_SHARDS
    messages = sample.mapPartitions(_iter_blocks).flatMap(
        partial(_count_ngrams, model.order, n_tasks)
    )
    counts = messages.partitionBy(n_tasks, int).mapPartitions(
        partial(_sum_by_key, 0, "sample")
    )
    # Every token has the empty context, so the maximum count is the number of sampled tokens.
    n_sampled = counts.values().fold(1, max)
    n_shards = max(
        _MIN_SHARDS, math.ceil(n_sampled * downsample_factor / model.tokens_per_shard)
    )
    # Each split of a cell has at least one table, so splits must be large to keep the bias small.
    split_size = max(
        model.tokens_per_shard / downsample_factor / _PIECES_PER_SHARD,
        n_sampled / _MAX_HOT_KEYS,
    )
    hot_keys = counts.filter(lambda kv: kv[1] > split_size).collect()
    splits_by_key = {key: math.ceil(n / split_size) for key, n in hot_keys}
    splits_by_key[hash_sequences([], 1).item()] = n_shards
    return ShardLayout(
        n_shards, *np.array(sorted(splits_by_key.items()), np.uint64).T.copy()
    )


@dataclass(frozen=True)
class _SharedState:
    """State shared by all shards. ``totals`` maps (level, round) to the totals of split keys."""

    model: PitmanYor
    layout: ShardLayout
    totals: dict[tuple[int, int], Totals]

    @property
    def corpus_size(self) -> tuple[int, int]:
        """Total and distinct training token counts (the root's customers and tables in round 0)."""
        zeros = np.zeros(1, np.int64)
        root = Totals(hash_sequences([], 1), zeros, zeros).completed_by(
            self.totals[0, 0]
        )
        return root.customers.item(), root.tables.item()


class _Shard:
    """Executor-side state for one shard of one level. Public methods yield outgoing messages.

    The top level is sampled from its stored cells. It only reads its tokens for initialisation
    and scoring.
    """

    def __init__(
        self, state: _SharedState, level: int, shard_id: int, inbox: Inbox
    ) -> None:
        self._known = state
        self._level = level
        self._number = shard_id
        self._inbox = inbox
        self._is_top = level == state.model.order - 1
        if "grams" not in inbox:
            self._counts, *cell_columns = inbox.read("cells")
            self._cells = Restaurants(*cell_columns)
            return
        columns = inbox.read("grams")
        words = columns[: level + 1]
        counts = columns[level + 1]
        self._doc_ids = columns[-1]
        result = Restaurants.of(words, state.layout, splits_cells=self._is_top)
        self._cells, self._cell_of, self._parent_words = result
        self._counts = sum_by(self._cell_of, counts)

    def _customers(self, round_: int) -> np.ndarray:
        if self._is_top:
            return self._counts
        return sum_by(self._cell_of, *self._inbox.read(f"customers {round_}"))

    def _tables(self, round_: int) -> np.ndarray:
        return (
            self._inbox.read(f"tables {round_}")[0]
            if round_
            else np.minimum(self._counts, 1)
        )

    def _word_counts(self) -> np.ndarray:
        return self._from_parents("counts") if self._level else self._counts

    def _from_parents(self, topic: str) -> np.ndarray:
        return self._inbox.read(topic)[0].take(self._cells.parent_of)

    def _parent_probability(self, round_: int) -> np.ndarray:
        """Return parent probabilities. The root uses a uniform; others use unigrams in round 0."""
        n_tokens, vocab_size = self._known.corpus_size
        if self._level == 0:
            return np.full(len(self._counts), 1 / (vocab_size + 1))
        if round_ == 0:
            return (self._word_counts() + SMOOTHING) / (
                n_tokens + SMOOTHING * (vocab_size + 1)
            )
        return self._from_parents(f"parent {round_}").astype(float)

    def _seating(self, customers: np.ndarray, round_: int) -> tuple:
        model = self._known.model
        totals = self._known.totals[self._level, round_]
        tables = self._tables(round_)
        parent_probs = self._parent_probability(round_)
        return customers, tables, totals, parent_probs, model.discount, model.strength

    def _probability(self, round_: int) -> np.ndarray:
        return self._cells.predict(*self._seating(self._customers(round_), round_))

    def _to_parents(
        self, topic: str, counts: np.ndarray, *words: np.ndarray
    ) -> Iterator[RoutedMessage]:
        if self._level:
            shards = self._cells.parent_shards
            sums = sum_by(self._cells.parent_of, counts)
            yield from _scatter(
                shards, self._level - 1, topic, self._number, *words, sums
            )

    def _to_self(self, topic: str, *columns: np.ndarray) -> RoutedMessage:
        return self._number, Message(self._level, topic, self._number, pack(*columns))

    def _to_children(self, topic: str, values: np.ndarray) -> Iterator[RoutedMessage]:
        for shard, part in self._inbox.replies("grams", values[self._cell_of]):
            yield shard, Message(self._level + 1, topic, self._number, pack(part))

    def _to_be_summed(
        self, topic: str, keys: np.ndarray, *sums: np.ndarray
    ) -> Iterator[RoutedMessage]:
        shards = (
            hash_sequences([keys.view(np.uint64)], len(keys))
            % self._known.layout.n_shards
        )
        return _scatter(shards, self._level, topic, self._number, keys, *sums)

    def introduce(self) -> Iterator[RoutedMessage]:
        """Send parent shards the n-grams this shard depends on, with their occurrence counts."""
        yield from self._to_parents("grams", self._counts, *self._parent_words)
        if self._is_top:
            yield self._to_self("cells", self._counts, *self._cells)
        totals = self._cells.shared_totals(self._counts, self._tables(0))
        yield from self._to_be_summed("totals", *totals)

    def pass_counts(self) -> Iterator[RoutedMessage]:
        """Send child shards the counts of their words across the whole training corpus."""
        return self._to_children("counts", self._word_counts())

    def reseat(self, round_: int) -> Iterator[RoutedMessage]:
        """Resample this round's table counts, store them, and send them to parents as customers."""
        model = self._known.model
        customers = self._customers(round_)
        rng = np.random.default_rng([model.seed, self._level, self._number, round_])
        prev_seating = self._seating(customers, round_ - 1)
        tables = self._cells.reseat(*prev_seating, model.sweeps_per_round, rng)
        yield self._to_self(f"tables {round_}", tables)
        yield from self._to_parents(f"customers {round_}", tables)
        yield from self._to_be_summed(
            "totals", *self._cells.shared_totals(customers, tables)
        )

    def pass_probabilities(self, round_: int) -> Iterator[RoutedMessage]:
        """Send this round's predictive probabilities to the child shards."""
        return self._to_children(
            f"parent {round_}", self._probability(round_).astype(np.float32)
        )

    def score(self) -> Iterator[RoutedMessage]:
        """Emit this shard's partial token count, known-token count and both scores per document."""
        rounds = self._known.model.sampled_rounds
        unique_rows, doc_codes = factorize(self._doc_ids)

        def sum_by_document(cell_values: np.ndarray) -> np.ndarray:
            return np.bincount(doc_codes, cell_values.take(self._cell_of))

        return self._to_be_summed(
            "scores",
            self._doc_ids[unique_rows],
            np.bincount(doc_codes),
            sum_by_document(self._word_counts() > 0).astype(np.int64),
            sum_by_document(np.log10(self._parent_probability(0))),
            sum_by_document(
                np.log10(sum(map(self._probability, rounds)) / len(rounds))
            ),
        )


class _Hierarchy:
    """Driver-side coordinator that tracks message RDDs by round and source or destination level.

    Sampling is seeded by shard and round, so Spark recomputes identical messages after an
    executor is lost.
    """

    def __init__(self, docs: DataFrame, model: PitmanYor) -> None:
        layout = _plan_shard_layout(docs, model)
        self.known = _SharedState(model, layout, {})
        self._top = model.order - 1
        blocks = docs.rdd.mapPartitions(_iter_blocks)
        tokens = blocks.flatMap(partial(_route_tokens, model.order, layout))
        self._seatings = {(model.order, 0): self._deliver(tokens)}
        self._replies: dict[tuple[int, int], RDD] = {}

    def _deliver(self, messages: RDD) -> RDD:
        return messages.partitionBy(self.known.layout.n_shards, int)

    def _visit(
        self,
        level: int,
        shard_fn: Callable[[_Shard], Iterator[RoutedMessage]],
        *rounds: int,
        from_cells: bool = False,
    ) -> RDD:
        """Run ``shard_fn`` on a level's shards, given n-grams or cells and the rounds' messages."""
        state, input_rdds = self.known, [
            self._seatings[level if from_cells else level + 1, 0]
        ]
        for round_ in rounds:
            input_rdds.append(self._replies.get((level, round_)))
            if round_:
                input_rdds += [
                    self._seatings.get((sender, round_))
                    for sender in (level, level + 1)
                ]

        def process_partition(
            shard_id: int, delivered: Iterable[RoutedMessage]
        ) -> Iterator[RoutedMessage]:
            prepare_worker()
            inbox = Inbox(delivered, level)
            if "grams" in inbox or "cells" in inbox:
                yield from shard_fn(_Shard(state, level, shard_id, inbox))

        # The RDDs share a partitioner, so the union combines their partitions without a shuffle.
        union_rdd = input_rdds[0].context.union(
            [rdd for rdd in input_rdds if rdd is not None]
        )
        return self._deliver(union_rdd.mapPartitionsWithIndex(process_partition))

    def _sum_totals(self, messages: RDD, level: int) -> Totals:
        rows = sorted(
            messages.mapPartitions(partial(_sum_by_key, level, "totals")).collect()
        )
        keys, *counts = np.array(rows, np.uint64).reshape(-1, 3).T.copy()
        return Totals(keys, *(column.astype(np.int64) for column in counts))

    def run_round(self, round_: int) -> None:
        """Run an upward and a downward pass. Round 0 builds the lower levels and counts words."""
        upward_fn = _Shard.introduce
        downward_fn = _Shard.pass_counts
        if round_:
            upward_fn = partial(_Shard.reseat, round_=round_)
            downward_fn = partial(_Shard.pass_probabilities, round_=round_)
        for level in range(self._top, -1, -1):
            from_cells = round_ > 0 and level == self._top
            messages = self._visit(
                level, upward_fn, round_ - 1, round_, from_cells=from_cells
            )
            self._seatings[level, round_] = messages
            self.known.totals[level, round_] = self._sum_totals(messages, level)
        for level in range(self._top):
            self._replies[level + 1, round_] = self._visit(level, downward_fn, round_)

    def scores(self) -> RDD:
        """Aggregate the shards' partial scores into one row per document."""
        partial_scores = self._visit(
            self._top, _Shard.score, 0, *self.known.model.sampled_rounds
        )
        return partial_scores.mapPartitions(partial(_sum_by_key, self._top, "scores"))


def score_documents(
    docs: DataFrame, is_training: Column, model: PitmanYor = DEFAULT_MODEL
) -> DataFrame:
    """Train on the rows for which ``is_training`` is true, and score every document.

    Text is split on ASCII whitespace, with A-Z lowercased, and words are identified by 64-bit
    hashes. An end token is appended, so a null or empty text has one token. Output columns:

    - ``n_tokens``, ``n_known``: the document's token count, and how many were seen in training;
    - ``train_tokens``: the total number of training tokens;
    - ``score``, ``perplexity``: the text's log10 probability and per-token perplexity;
    - ``unigram_score``: a unigram baseline with additive smoothing (`SMOOTHING`).

    Returns one row per ``doc_id``. Rows with the same id, including null, are summed as one
    document. All out-of-vocabulary words are treated as a single word, so every score is 0 if
    there are no training rows.
    """
    ship_package(docs.sparkSession)
    input_df = docs.select(
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_NO_ID)).alias("doc_id"),
        F.coalesce(is_training, F.lit(False)).alias("trains"),
        text_bytes().alias("text"),
    )
    score_rows, n_train_tokens = [], 0
    if not docs.isEmpty():
        hierarchy = _Hierarchy(input_df, model)
        for round_ in range(model.sampled_rounds.stop):
            hierarchy.run_round(round_)
        score_rows, (n_train_tokens, _) = (
            hierarchy.scores(),
            hierarchy.known.corpus_size,
        )
    scores_df = docs.sparkSession.createDataFrame(
        score_rows, _SCORES_SCHEMA, verifySchema=False
    )
    staged_df = stage(scores_df, "scores")
    return staged_df.withColumns(
        {
            "doc_id": F.nullif("doc_id", F.lit(_NO_ID)),
            "train_tokens": F.lit(n_train_tokens).cast("bigint"),
            "perplexity": F.pow(10, -F.col("score") / F.col("n_tokens")),
        }
    )
