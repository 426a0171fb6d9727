"""Per-shard Chinese restaurant processes for a hierarchical Pitman-Yor language model (Teh, 2006).

A restaurant is a context, a dish is the next word, and a *cell* is a (restaurant, dish) pair.
Predictions depend only on each cell's customer and table counts, so the Gibbs sampler draws the
table counts and marginalises out the seating arrangements.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import numpy as np

from roundcast.llm.arrays import factorize, lookup_sorted_keys, groups, concat_ranges

MAX_TABULATED_CUSTOMERS = 128

_FEW_TABLES = 100
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def hash_sequences(words: Sequence[np.ndarray], n_rows: int) -> np.ndarray:
    """Return a 64-bit key for each row's sequence of word hashes, which may be empty."""
    keys = np.ones(n_rows, np.uint64)
    for column in words:
        keys += column
        keys *= _HASH_MULTIPLIER
        keys ^= keys >> np.uint64(32)
    return keys


@cache
def log_seatings(discount: float, max_customers: int) -> np.ndarray:
    """Tabulate log generalised Stirling numbers: the total weight of c customers at t tables."""
    log_stirling = np.full((max_customers + 1,) * 2, -np.inf)
    log_stirling[1, 1] = 0
    for n_seated in range(1, max_customers):
        existing_table_term = log_stirling[n_seated, : n_seated + 1] + np.log(
            n_seated - discount * np.arange(n_seated + 1)
        )
        log_stirling[n_seated + 1, 1:] = log_stirling[n_seated, :-1]
        log_stirling[n_seated + 1, : n_seated + 1] = np.logaddexp(
            log_stirling[n_seated + 1, : n_seated + 1], existing_table_term
        )
    return log_stirling


def _sample_approx_table_counts(
    customers: np.ndarray,
    weights: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample table counts from a binomial with the mean and variance at the Stirling saddle point."""
    max_trials = customers - 1
    low = np.full(len(weights), -200.0)
    high = np.full(len(weights), 40.0)
    for _ in range(40):
        mid = (low + high) / 2
        log_complement = -np.logaddexp(0, -mid)
        saddle_point = 1 / (1 + np.exp(mid))
        is_low = (
            weights * saddle_point * np.exp((discount - 1) * log_complement)
            > max_trials
        )
        low = np.where(is_low, mid, low)
        high = np.where(is_low, high, mid)
    mean = -weights * np.expm1(discount * log_complement) / discount
    variance_deficit = (
        max_trials * np.exp(log_complement) / (1 - discount * saddle_point)
    )
    trials = np.clip(np.ceil(mean**2 / variance_deficit), 1, max_trials).astype(
        np.int64
    )
    return 1 + rng.binomial(trials, np.minimum(mean / trials, 1))


def sample_table_counts(
    customers: np.ndarray,
    weights: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample table counts for cells with at least two customers.

    The probability of t tables is proportional to the generalised Stirling number times weight ** t.
    """
    tables = np.empty(len(customers), np.int64)
    log_stirling = log_seatings(discount, MAX_TABULATED_CUSTOMERS)
    for size, rows in groups(np.minimum(customers, MAX_TABULATED_CUSTOMERS + 1)):
        if size > MAX_TABULATED_CUSTOMERS:
            tables[rows] = _sample_approx_table_counts(
                customers[rows], weights[rows], discount, rng
            )
            continue
        mass = log_stirling[size, 1 : size + 1, None] + np.outer(
            np.arange(size), np.log(weights[rows])
        )
        mass = np.exp(mass - mass.max(axis=0)).cumsum(axis=0)
        tables[rows] = 1 + (mass < mass[-1] * rng.random(len(rows))).sum(axis=0)
    return tables


@dataclass(frozen=True)
class ShardLayout:
    """Assignment of keys to shards. Each of the sorted ``hot_keys`` is split into ``pieces``."""

    n_shards: int
    hot_keys: np.ndarray
    pieces: np.ndarray

    def shards_of(
        self, words: Sequence[np.ndarray], doc_keys: np.ndarray | None = None
    ) -> np.ndarray:
        """Shard n-grams by context, salting hot contexts by word and hot n-grams by ``doc_keys``."""
        context_keys = hash_sequences(words[:-1], len(words[0]))
        shards = context_keys % self.n_shards
        rows, key_indices = lookup_sorted_keys(self.hot_keys, context_keys)
        ngram_keys = hash_sequences([column[rows] for column in words], len(rows))
        shard_offsets = ngram_keys % self.pieces[key_indices]
        if doc_keys is not None:
            hot_ngrams, key_indices = lookup_sorted_keys(self.hot_keys, ngram_keys)
            salts = hash_sequences(
                [doc_keys[rows[hot_ngrams]].view(np.uint64)], len(hot_ngrams)
            )
            shard_offsets[hot_ngrams] += salts % self.pieces[key_indices]
        shards[rows] = (shards[rows] + shard_offsets) % self.n_shards
        return shards.astype(np.int32)


class Totals(NamedTuple):
    """Customer and table counts, keyed by restaurant or cell."""

    keys: np.ndarray
    customers: np.ndarray
    tables: np.ndarray

    def completed_by(self, global_totals: "Totals") -> "Totals":
        """Return a copy with split keys' counts taken from the key-sorted ``global_totals``."""
        rows, global_rows = lookup_sorted_keys(global_totals.keys, self.keys)
        customers = self.customers.copy()
        tables = self.tables.copy()
        customers[rows], tables[rows] = (
            global_totals.customers[global_rows],
            global_totals.tables[global_rows],
        )
        return Totals(self.keys, customers, tables)


def sum_by(labels: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum the counts by zero-based integer label."""
    return np.bincount(labels, counts).astype(np.int64)


class Restaurants(NamedTuple):
    """The cells for a set of same-length n-grams, in an order determined only by their keys.

    ``parent_of`` indexes the parent cells, which are ordered by ``parent_shards``. Keys are stored
    only for the restaurants and cells that are split across shards.
    """

    restaurant_of: np.ndarray
    parent_of: np.ndarray
    parent_shards: np.ndarray
    hot_restaurants: np.ndarray
    hot_restaurant_keys: np.ndarray
    hot_cells: np.ndarray
    hot_cell_keys: np.ndarray

    @classmethod
    def of(
        cls,
        words: Sequence[np.ndarray],
        layout: ShardLayout,
        splits_cells: bool = False,
    ) -> tuple["Restaurants", np.ndarray, list[np.ndarray]]:
        """Return the restaurants, each n-gram's cell index, and the words of the parent cells."""
        context_rows, restaurant_ids = factorize(
            hash_sequences(words[:-1], len(words[0]))
        )
        context_keys = hash_sequences(
            [column[context_rows] for column in words[:-1]], len(context_rows)
        )
        # Within a restaurant, the parent cell identifies the dish. The root uses the dish itself.
        backoff_words = words[1:] or words
        parent_rows, parent_ids = factorize(
            hash_sequences(backoff_words, len(words[0]))
        )
        rows, cell_of = factorize(
            restaurant_ids * np.int64(len(parent_rows)) + parent_ids
        )
        restaurant_of = restaurant_ids.take(rows).astype(np.intp)

        shards = layout.shards_of([column[parent_rows] for column in backoff_words])
        order, ranks = factorize(
            shards * np.int64(len(shards)) + np.arange(len(shards))
        )
        parent_fields = ranks.take(parent_ids.take(rows)), shards[order]

        # A hot cell can only be in a hot restaurant, whose cells are contiguous.
        hot_restaurants, _ = lookup_sorted_keys(layout.hot_keys, context_keys)
        starts, ends = np.searchsorted(
            restaurant_of, [hot_restaurants, hot_restaurants + 1]
        )
        cells = concat_ranges(starts, (ends - starts) * splits_cells)
        cell_keys = hash_sequences(
            [column[rows[cells]] for column in words], len(cells)
        )
        hot_indices, _ = lookup_sorted_keys(layout.hot_keys, cell_keys)
        hot_fields = (
            hot_restaurants,
            context_keys[hot_restaurants],
            cells[hot_indices],
            cell_keys[hot_indices],
        )
        parent_words = [column[parent_rows[order]] for column in backoff_words]
        return cls(restaurant_of, *parent_fields, *hot_fields), cell_of, parent_words

    def _hot_totals(
        self, customers: np.ndarray, tables: np.ndarray
    ) -> tuple[Totals, Totals]:
        """Return this shard's partial totals for the split restaurants and the split cells."""
        bounds = np.searchsorted(
            self.restaurant_of, self.hot_restaurants[:, None] + [0, 1]
        )
        sums = (
            np.array([counts[start:end].sum() for start, end in bounds], np.int64)
            for counts in (customers, tables)
        )
        cell_totals = Totals(
            self.hot_cell_keys, customers[self.hot_cells], tables[self.hot_cells]
        )
        return Totals(self.hot_restaurant_keys, *sums), cell_totals

    def shared_totals(self, customers: np.ndarray, tables: np.ndarray) -> Totals:
        """Return the partial totals that must be shared with other shards."""
        return Totals(*map(np.append, *self._hot_totals(customers, tables)))

    def reseat(
        self,
        customers: np.ndarray,
        tables: np.ndarray,
        global_totals: Totals,
        parent_probs: np.ndarray,
        discount: float,
        strength: float,
        n_sweeps: int,
        rng: np.random.Generator,
    ) -> np.ndarray:
        """Resample ``tables`` with Gibbs sweeps, given each dish's parent probability.

        An auxiliary gamma variable per restaurant makes its cells independent, so all are sampled
        at once. A split restaurant's table counts on other shards are assumed to grow at the local
        rate, if the local count is large enough to estimate it. A split cell is sampled as a whole,
        and each shard takes a proportional share.
        """
        local_totals, local_cell_totals = self._hot_totals(customers, tables)
        global_customers = customers.copy()
        global_customers[self.hot_cells] = local_cell_totals.completed_by(
            global_totals
        ).customers
        remote_tables = (
            local_totals.completed_by(global_totals).tables - local_totals.tables
        )

        # A cell with one customer always has one table, so it needs no sampling.
        free_cells = np.flatnonzero(global_customers > 1)
        restaurant_ids = self.restaurant_of[free_cells]
        base_weights = discount * parent_probs[free_cells]
        sizes = global_customers[free_cells]
        local_shares = customers[free_cells] / global_customers[free_cells]
        n_fixed = sum_by(self.restaurant_of, customers * (global_customers == 1))
        tables = np.minimum(tables, customers)
        for _ in range(n_sweeps):
            n_tables = n_fixed + np.bincount(
                restaurant_ids, tables[free_cells], len(n_fixed)
            ).astype(float)
            growth = (n_tables[self.hot_restaurants] + _FEW_TABLES) / (
                local_totals.tables + _FEW_TABLES
            )
            n_tables[self.hot_restaurants] += remote_tables * growth
            auxiliary = rng.gamma(strength / discount + n_tables)
            sampled = sample_table_counts(
                sizes, auxiliary[restaurant_ids] * base_weights, discount, rng
            )
            tables[free_cells] = np.floor(
                sampled * local_shares + rng.random(len(free_cells), np.float32)
            )
        return np.where(global_customers == 1, customers, tables)

    def predict(
        self,
        customers: np.ndarray,
        tables: np.ndarray,
        global_totals: Totals,
        parent_probs: np.ndarray,
        discount: float,
        strength: float,
    ) -> np.ndarray:
        """Return the predictive probability of each cell's word given its context."""
        restaurant_totals, cell_totals = (
            local.completed_by(global_totals)
            for local in self._hot_totals(customers, tables)
        )
        n_customers, n_tables = (
            sum_by(self.restaurant_of, counts) for counts in (customers, tables)
        )
        n_customers[self.hot_restaurants] = restaurant_totals.customers
        n_tables[self.hot_restaurants] = restaurant_totals.tables
        mass = customers - discount * tables
        mass[self.hot_cells] = cell_totals.customers - discount * cell_totals.tables
        mass += (strength + discount * n_tables).take(self.restaurant_of) * parent_probs
        return mass / (strength + n_customers).take(self.restaurant_of)
