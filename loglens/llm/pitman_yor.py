"""Score documents with a hierarchical Pitman-Yor language model (Teh, 2006) trained on the corpus.

Each word is the context of a Chinese restaurant process, whose customers are the tokens that follow
it. Each table contributes one customer to a parent restaurant shared by all contexts, which in turn
draws from a uniform base distribution. A blocked Gibbs sampler draws the table counts at both
levels, and a token's probability is its predictive probability averaged over several samples.

The model covers every word and word pair (bigram) in the corpus, so its state is partitioned:

- A *chunk* holds a few megabytes of tokenized text.
- A *ledger* is a vocabulary shard. For the words in one hash range, it holds their restaurants'
  totals and their table counts in the parent.
- A *block* is a bigram shard. It holds the pairs and table counts for one cell of a context-by-word
  grid, which spreads the pairs of a frequent word over a whole row or column.

A chunk looks up each distinct word and pair once, regardless of frequency. In each sweep, the
ledgers sample the parent's table counts and the auxiliary variables that make pairs conditionally
independent. The blocks then resample the table counts of pairs that occur more than once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.llm.arrays import (
    lengths_to_offsets,
    hash_words,
    split_lowercase_words,
    hash_bucket,
)
from loglens.llm.columns import limit_arrow_batch_size, sanitize_text
from loglens.llm.parcels import (
    MESSAGE_SCHEMA,
    Inbox,
    Router,
    to_arrow_table,
    at_their_addresses,
    split_by_sender,
    deliver,
    concat_pieces,
    chunk_batches,
    downcast,
    filter_by_kind,
    make_message,
    reply,
    scatter,
    unpack,
)
from loglens.llm.seating import sample_table_counts
from loglens.session import materialize

# Hash of the end-of-text token, which is also the context of a text's first token.
_END_TOKEN = 0
_SUBTOTAL_GROUPS = 64
_SCORES_SCHEMA = """
    id bigint, learned boolean, n_tokens bigint, n_known bigint, base_score double, score double
"""


class _Grid(NamedTuple):
    """Side length of the block grid, and the router for its blocks or an equal number of ledgers."""

    side: int
    route: Router


class _CorpusStats(NamedTuple):
    """Training token count, vocabulary size, and the discount for each level of the model."""

    tokens: int
    types: int
    discount: float
    parent_discount: float


class _ParentRestaurant(NamedTuple):
    """The parent restaurant's total customers, tables and sampled weight after a sweep."""

    customers: float
    tables: float
    weight: float


@dataclass(frozen=True)
class PitmanYor:
    """A bigram model that averages ``samples`` Gibbs samples after ``burn_in`` sweeps.

    Each level's discount is estimated from its counts, as in Kneser-Ney smoothing, and both levels
    share the same ``strength``. ``chunk_bytes`` is the approximate size of the text whose tokens or
    pairs a task holds in memory. ``fan_out`` is how many ledgers or blocks it writes to directly.
    """

    strength: float = 10.0
    burn_in: int = 2
    samples: int = 3
    seed: int = 0
    chunk_bytes: int = 8 << 20
    fan_out: int = 4096

    def __post_init__(self) -> None:
        if self.strength <= 0 or self.samples < 1 or self.burn_in < 0:
            raise ValueError("the strength and the number of samples must be positive")

    def score(
        self, docs: DataFrame, learn: Column, doc_id: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Train on the rows where ``learn`` is true, then score all rows.

        Text is split on ASCII whitespace, A to Z are lowercased, and an end token is appended. Each
        output row has its integer id, ``learned`` (whether it was a training row), ``n_tokens``,
        ``n_known`` (tokens seen in training), ``train_tokens``, ``score`` (log10 probability),
        ``perplexity`` and ``base_score`` (log10 unigram probability with add-0.5 smoothing).

        All out-of-vocabulary words count as the same token. Null or empty text yields only the end
        token, and long text is not truncated. Ids are passed through, so they may be null or
        duplicated; rows are not deduplicated for training or scoring. Without training rows, every
        score is 0. Other columns are ignored, and empty input gives empty output. Results are
        reproducible regardless of partitioning.
        """
        limit_arrow_batch_size(docs.sparkSession)
        input_df = docs.select(
            F.col(doc_id).cast("long"), learn.eqNullSafe(True), sanitize_text(text)
        )
        input_df = input_df.toDF("id", "learned", "text")
        total_bytes = input_df.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 1
        side = math.ceil(math.sqrt(total_bytes / self.chunk_bytes))
        grid = _Grid(side, router := Router(side * side, self.fan_out))
        # Sort so that a retried task produces the same chunks.
        sorted_df = input_df.sortWithinPartitions("id", "learned", "text")
        tokenized = sorted_df.mapInArrow(
            partial(_tokenize, self.chunk_bytes, grid), MESSAGE_SCHEMA
        )

        with ExitStack() as stack:

            def persist(messages: DataFrame) -> DataFrame:
                return stack.enter_context(at_their_addresses(messages))

            tokenized = persist(tokenized)
            chunks = filter_by_kind(tokenized, "chunk")
            word_hops = router.forward(
                "words", filter_by_kind(tokenized, "words"), persist
            )
            vocab = materialize(deliver(partial(_assign_word_ids, side), word_hops[-1]))
            word_ids = router.back(
                "numbers", filter_by_kind(vocab, "numbers"), word_hops
            )
            pair_counts = persist(
                deliver(partial(_count_pairs, grid), chunks, word_ids)
            )
            pair_hops = router.forward("pairs", pair_counts, persist)
            restaurants = persist(
                deliver(partial(_init_restaurants, side), pair_hops[-1])
            )

            n_tokens, vocab_size, *count_of_counts = _sum_subtotals(vocab, 4)
            discounts = _estimate_discount(
                *_sum_subtotals(restaurants, 2)
            ), _estimate_discount(*count_of_counts)
            corpus = _CorpusStats(int(n_tokens), int(vocab_size), *discounts)
            parents, word_samples, pair_samples = self._sample(restaurants, corpus)

            word_replies = deliver(
                partial(_reply_word_counts, self.samples), word_hops[-1], word_samples
            )
            pair_replies = deliver(
                partial(_reply_pair_counts, self.samples), pair_hops[-1], pair_samples
            )
            replies = router.back("word answers", word_replies, word_hops)
            replies = replies.union(
                router.back("pair answers", pair_replies, pair_hops)
            )
            score_chunk = partial(self._score_chunk, grid, corpus, parents)
            scores = materialize(deliver(score_chunk, chunks, replies, _SCORES_SCHEMA))
        perplexity = F.pow(10.0, -F.col("score") / F.col("n_tokens"))
        extra_cols = {
            "train_tokens": F.lit(corpus.tokens).cast("long"),
            "perplexity": perplexity,
        }
        return scores.withColumns(extra_cols).withColumnRenamed("id", doc_id)

    def _sample(
        self, restaurants: DataFrame, corpus: _CorpusStats
    ) -> tuple[list[_ParentRestaurant], DataFrame, DataFrame]:
        """Run the Gibbs sampler from one table per dish and return the samples after burn-in."""
        initial_tables = filter_by_kind(restaurants, "menu")
        repeated_pairs = filter_by_kind(restaurants, "crowds")
        parent = _ParentRestaurant(0, corpus.types, 0)
        parents = []
        ledger_sweeps = []
        block_sweeps = []
        for sweep in range(self.burn_in + self.samples + 1):
            if sweep:
                resample = partial(self._seat_pairs, corpus, parent, sweep)
                block_sweeps.append(
                    materialize(
                        deliver(
                            resample,
                            repeated_pairs,
                            filter_by_kind(ledger_sweeps[-1], "draws"),
                        )
                    )
                )
            resample = partial(self._seat_words, corpus, parent, sweep)
            extra_tables = filter_by_kind(block_sweeps[-1], "opened") if sweep else None
            ledger_sweeps.append(
                materialize(deliver(resample, initial_tables, extra_tables))
            )
            parents.append(
                parent := _ParentRestaurant(*_sum_subtotals(ledger_sweeps[-1], 3))
            )

        def union_samples(sweeps: list[DataFrame]) -> DataFrame:
            return filter_by_kind(
                reduce(DataFrame.union, sweeps[-self.samples :]), "seating"
            )

        return (
            parents[-self.samples :],
            union_samples(ledger_sweeps),
            union_samples(block_sweeps),
        )

    def _seat_words(
        self, corpus: _CorpusStats, parent: _ParentRestaurant, sweep: int, ledger: Inbox
    ) -> Iterator[tuple]:
        """Sum a ledger's table counts, then sample its parent tables and auxiliary variables."""
        initial_tables = ledger.open("menu")
        ranks, initial_counts, _ = concat_pieces(initial_tables.values())
        tables = np.column_stack(
            [_sum_by(ranks, column) for column in initial_counts.T]
        )
        repeated_ranks = {
            block: ranks[mask] for block, (ranks, _, mask) in initial_tables.items()
        }
        for block, [extra_tables] in ledger.open("opened").items():
            tables[repeated_ranks[block]] += extra_tables
        context_tables, customers = tables.T

        # The parent restaurant spans all ledgers, so they must all make the same first draw.
        shared_rng = np.random.default_rng([self.seed, sweep, 0])
        discount = corpus.parent_discount
        odds = self._draw_pull(parent.tables, discount, shared_rng) / (corpus.types + 1)
        rng = np.random.default_rng([self.seed, sweep, 1, ledger.address])
        parent_tables = sample_table_counts(
            customers, np.full(len(customers), odds), discount, rng
        )
        weights = rng.gamma(customers - discount * parent_tables)
        table_rates = self._draw_pull(context_tables, corpus.discount, rng)

        for block, ranks in repeated_ranks.items():
            if len(ranks) and sweep < self.burn_in + self.samples:
                draws = table_rates[ranks].astype(np.float32), weights[ranks].astype(
                    np.float32
                )
                yield make_message("draws", block, ledger.address, *draws)
        yield make_message(
            "seating", ledger.address, sweep, context_tables, customers, parent_tables
        )
        yield _make_subtotal_message(
            ledger, customers.sum(), parent_tables.sum(), weights.sum()
        )

    def _draw_pull(
        self, tables: np.ndarray | float, discount: float, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample a restaurant's auxiliary new-table rate, given which its dishes are independent."""
        return discount * rng.gamma(self.strength / discount + tables)

    def _seat_pairs(
        self, corpus: _CorpusStats, parent: _ParentRestaurant, sweep: int, block: Inbox
    ) -> Iterator[tuple]:
        """Resample a block's repeated pairs and report tables beyond the first to the ledgers."""
        ledgers, contexts, targets, customers = block.columns("crowds")
        table_rates, weights = block.answers("draws", ledgers)
        # Distribute the parent's residual mass (not assigned to a table) by its expected value.
        residual_mass = self.strength + corpus.parent_discount * parent.tables
        parent_probs = weights.astype(float) + residual_mass / (corpus.types + 1)
        parent_probs /= parent.weight + residual_mass
        rng = np.random.default_rng([self.seed, sweep, 2, block.address])
        tables = sample_table_counts(
            customers,
            table_rates[contexts] * parent_probs[targets],
            corpus.discount,
            rng,
        )
        extra_tables = [
            _sum_by(words, tables - 1, len(ledgers)) for words in (contexts, targets)
        ]
        yield from scatter(
            "opened", ledgers, block.address, np.column_stack(extra_tables)
        )
        yield make_message("seating", block.address, sweep, tables)

    def _score_chunk(
        self,
        grid: _Grid,
        corpus: _CorpusStats,
        parents: list[_ParentRestaurant],
        chunk: Inbox,
    ) -> pa.Table:
        tokens, ledgers, lengths, is_train, ids, id_is_null = chunk.columns("chunk")
        contexts, targets, blocks, token_to_pair = _extract_chunk_pairs(
            tokens, ledgers, grid.side
        )
        counts, *word_samples = grid.route.answers(chunk, "word answers", ledgers)
        customers, *pair_samples = grid.route.answers(chunk, "pair answers", blocks)
        probs = np.zeros(len(blocks))
        for parent, word_sample, tables in zip(parents, word_samples, pair_samples):
            context_tables, parent_customers, parent_tables = word_sample.T
            uniform = (self.strength + corpus.parent_discount * parent.tables) / (
                corpus.types + 1
            )
            parent_probs = (
                parent_customers - corpus.parent_discount * parent_tables + uniform
            )
            parent_probs /= self.strength + parent.customers
            probs += (self.strength + corpus.discount * context_tables)[
                contexts
            ] * parent_probs[targets]
            probs += customers - corpus.discount * tables
        # Every word is followed by a token, so its count equals its restaurant's customer count.
        probs /= (len(parents) * (self.strength + counts.astype(float)))[contexts]
        unigram_probs = (counts + 0.5) / (corpus.tokens + 0.5 * (corpus.types + 1))
        starts = lengths_to_offsets(lengths)[:-1]
        return pa.table(
            {
                "id": pa.array(ids, mask=id_is_null),
                "learned": is_train,
                "n_tokens": lengths,
                "n_known": np.add.reduceat(
                    (counts > 0)[tokens], starts, dtype=np.int64
                ),
                "base_score": np.add.reduceat(np.log10(unigram_probs)[tokens], starts),
                "score": np.add.reduceat(np.log10(probs)[token_to_pair], starts),
            }
        )


def _tokenize(
    size: int, grid: _Grid, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Tokenize batches into chunks and send each distinct word's training count to its ledger."""

    def hash_batch(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        words, offsets = split_lowercase_words(batch["text"])
        metadata = batch["learned"], batch["id"].fill_null(0), batch["id"].is_null()
        token_hashes = np.insert(hash_words(words), offsets[1:], _END_TOKEN)
        return token_hashes, np.diff(offsets) + 1, *map(np.asarray, metadata)

    for chunk_index, chunk in enumerate(chunk_batches(batches, size)):
        address = TaskContext.get().partitionId() << 24 | chunk_index
        hashes, lengths, is_train, *id_columns = concat_pieces(map(hash_batch, chunk))
        tokens, hashes = pd.factorize(hashes, sort=True)
        counts = np.bincount(
            tokens[np.repeat(is_train, lengths)], minlength=len(hashes)
        )
        ledgers = hash_bucket(hashes, grid.side**2).astype(np.int32)
        chunk_message = make_message(
            "chunk",
            address,
            address,
            downcast(tokens),
            ledgers,
            lengths,
            is_train,
            *id_columns,
        )
        word_messages = grid.route.send("words", ledgers, address, hashes, counts)
        yield from to_arrow_table([chunk_message, *word_messages]).to_batches()


def _merge_words(ledger: Inbox) -> tuple[np.ndarray, dict[int, np.ndarray]]:
    """Return a ledger's word counts in descending order, and the ranks of each chunk's words."""
    requests = ledger.open("words")
    hashes, counts = concat_pieces(requests.values())
    word_indices, _ = pd.factorize(hashes, sort=True)
    counts = _sum_by(word_indices, counts)
    order = np.argsort(-counts, kind="stable")
    return counts[order], split_by_sender(np.argsort(order)[word_indices], requests)


def _assign_word_ids(side: int, ledger: Inbox) -> Iterator[tuple]:
    """Assign each word an id to send in place of its hash. Frequent words get smaller ids."""
    counts, ranks_by_chunk = _merge_words(ledger)
    for chunk, ranks in ranks_by_chunk.items():
        yield make_message(
            "numbers", chunk, ledger.address, ranks * side + ledger.address // side
        )
    yield _make_subtotal_message(
        ledger, counts.sum(), (counts > 0).sum(), *_count_of_counts(counts)
    )


def _extract_chunk_pairs(
    tokens: np.ndarray, ledgers: np.ndarray, side: int
) -> tuple[np.ndarray, ...]:
    """Return each distinct pair's context, target word and block, and each token's pair index."""
    contexts, targets, token_to_pair = _distinct_pairs(np.roll(tokens, 1), tokens)
    grid_coords = ledgers % side
    return (
        contexts,
        targets,
        grid_coords[contexts] * side + grid_coords[targets],
        token_to_pair,
    )


def _count_pairs(grid: _Grid, chunk: Inbox) -> Iterator[tuple]:
    """Send the training counts of a chunk's distinct pairs to their blocks."""
    tokens, ledgers, lengths, is_train, *_ = chunk.columns("chunk")
    word_ids = downcast(grid.route.answers(chunk, "numbers", ledgers)[0])
    contexts, targets, blocks, token_to_pair = _extract_chunk_pairs(
        tokens, ledgers, grid.side
    )
    counts = np.bincount(
        token_to_pair[np.repeat(is_train, lengths)], minlength=len(blocks)
    )
    columns = word_ids[contexts], word_ids[targets], downcast(counts)
    return grid.route.send("pairs", blocks, chunk.address, *columns)


def _merge_pairs(
    block: Inbox,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, dict[int, np.ndarray]]:
    """Return the context, target and count of a block's pairs, and each chunk's pair indices."""
    requests = block.open("pairs")
    contexts, targets, counts = concat_pieces(requests.values())
    contexts, targets, pair_indices = _distinct_pairs(contexts, targets)
    return (
        contexts,
        targets,
        _sum_by(pair_indices, counts),
        split_by_sender(pair_indices, requests),
    )


def _init_restaurants(side: int, block: Inbox) -> Iterator[tuple]:
    """Report one initial table per pair to the ledgers, and emit repeated pairs for resampling."""
    contexts, targets, counts, _ = _merge_pairs(block)
    seen, (row, column) = counts > 0, divmod(block.address, side)
    # Word ids are unique only within a grid row or column. Adding that index gives rank and ledger.
    global_ids = np.stack([contexts[seen], targets[seen]]).astype(np.int64) * side + [
        [row],
        [column],
    ]
    pair_words, global_ids = pd.factorize(global_ids.ravel(), sort=True)
    pair_words, counts, (ranks, ledgers) = (
        pair_words.reshape(2, -1),
        counts[seen],
        divmod(global_ids, side * side),
    )
    tables = np.column_stack(
        [np.bincount(words, minlength=len(global_ids)) for words in pair_words]
    )
    repeated_pairs = pair_words[:, counts > 1]
    in_repeated_pair = (
        np.bincount(repeated_pairs.ravel(), minlength=len(global_ids)) > 0
    )
    yield from scatter("menu", ledgers, block.address, ranks, tables, in_repeated_pair)
    if repeated_pairs.size:
        columns = (
            ledgers[in_repeated_pair],
            *lengths_to_offsets(in_repeated_pair)[repeated_pairs],
            counts[counts > 1],
        )
        yield make_message("crowds", block.address, block.address, *columns)
    yield _make_subtotal_message(block, *_count_of_counts(counts))


def _reply_word_counts(samples: int, ledger: Inbox) -> Iterator[tuple]:
    """Send each chunk its word counts and table counts, which are zero for unseen words."""
    counts, ranks_by_chunk = _merge_words(ledger)
    word_samples = np.zeros((samples, len(counts), 3), np.int64)
    for sample, columns in zip(word_samples, ledger.open("seating").values()):
        sample[: len(columns[0])] = np.column_stack(columns)
    return reply(
        "word answers",
        ledger,
        ranks_by_chunk,
        downcast(counts),
        *downcast(word_samples),
    )


def _reply_pair_counts(samples: int, block: Inbox) -> Iterator[tuple]:
    """Send each chunk its pair counts and table counts, which differ only for repeated pairs."""
    _, _, counts, pairs_by_chunk = _merge_pairs(block)
    pair_samples = np.tile(counts, (samples, 1))
    for sample, [tables] in zip(pair_samples, block.open("seating").values()):
        sample[counts > 1] = tables
    return reply(
        "pair answers", block, pairs_by_chunk, downcast(counts), *downcast(pair_samples)
    )


def _distinct_pairs(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, ...]:
    """Deduplicate pairs of 32-bit integers. Return left values, right values and inverse indices."""
    keys, inverse = np.unique(left.astype(np.uint64) << 32 | right, return_inverse=True)
    return (
        (keys >> 32).astype(np.uint32),
        keys.astype(np.uint32),
        inverse.astype(np.int32),
    )


def _sum_by(groups: np.ndarray, values: np.ndarray, size: int = 0) -> np.ndarray:
    return np.bincount(groups, values, size).astype(np.int64)


def _count_of_counts(counts: np.ndarray) -> tuple[int, int]:
    return (counts == 1).sum(), (counts == 2).sum()


def _estimate_discount(singletons: float, doubletons: float) -> float:
    return min(max((singletons + 1) / (singletons + 2 * doubletons + 2), 0.1), 0.95)


def _make_subtotal_message(inbox: Inbox, *values: float) -> tuple:
    group = inbox.address % _SUBTOTAL_GROUPS
    return make_message("totals", group, inbox.address, np.array([values], float))


def _sum_subtotals(messages: DataFrame, n_values: int) -> list[float]:
    """Sum all subtotals in a deterministic order."""

    def sum_group(group: Inbox) -> Iterator[tuple]:
        yield _make_subtotal_message(group, *group.columns("totals")[0].sum(axis=0))

    group_sums = sorted(
        deliver(sum_group, filter_by_kind(messages, "totals")).collect()
    )
    return sum(
        (unpack(row.body)[0][0] for row in group_sums), np.zeros(n_values)
    ).tolist()
