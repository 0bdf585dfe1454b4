"""Score documents with a distributed backoff n-gram model trained on the corpus.

The model grows with the corpus, so it cannot be broadcast. Instead, each block of documents
shuffles its distinct n-grams and their training counts to shards, which aggregate them across all
blocks. Each block uses those totals to build and traverse only the part of the automaton that its
texts can reach. An n-gram is shuffled once per block regardless of its frequency and is partitioned
by a 64-bit hash, so frequent words cause no skew. The model is not pruned.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from innledger.llm import varints
from innledger.llm.automaton import END_TOKEN, BackoffAutomaton, Ngrams, Smoothing
from innledger.llm.batches import iter_batch_slices, sizes_to_offsets, split_words
from innledger.llm.codepoints import GOLDEN, mix64
from innledger.operators.keys import union_all
from innledger.scratch import materialize

BLOCK_BYTES = 1 << 22
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
SCORE_FIELDS = {
    "n_tokens": "long",
    "n_known": "long",
    "base_score": "double",
    "score": "double",
}


def score_documents(
    documents: DataFrame,
    is_training: Column,
    order: int = 3,
    smoothing: Smoothing = Smoothing(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Score every row with a model trained on the rows where ``is_training`` is true.

    Texts are split on ASCII whitespace, ASCII-lowercased and terminated with an end token. The
    result has ``doc_id``, ``training``, ``n_tokens``, ``n_known`` (tokens seen in training), the
    log10 probabilities ``base_score`` (add-one unigrams) and ``score`` (backoff automaton), and
    the ``train_tokens`` count. ``block_bytes`` bounds task memory and does not affect results.

    A null or empty text contains only the end token. Duplicate rows are each trained on and
    scored, and null ids are passed through. Without training data, all scores are 0.
    """
    if order < 1:
        raise ValueError("order must be positive")
    training = coalesce(is_training, lit(False)).alias("training")
    blocks = materialize(
        _encode_blocks(documents.select("doc_id", training, "text"), block_bytes)
    )
    totals = blocks.agg(F.sum("all_tokens"), F.sum("train_tokens")).first()
    all_tokens, train_tokens = (total or 0 for total in totals)
    num_shards = max(1, ceil(4 * all_tokens / block_bytes))
    with _enable_shuffle_cleanup(documents.sparkSession):
        counts = [
            materialize(_count_corpus_ngrams(blocks, n, num_shards))
            for n in range(order, 0, -1)
        ]
    unigram_total = (
        train_tokens + (counts[-1].agg(F.sum("distinct_seen")).first()[0] or 0) + 1
    )

    def score_block(encoded_block: pa.Table, corpus_counts: pa.Table) -> pa.Table:
        block = TokenBlock(encoded_block.to_batches()[0])
        ngrams = []
        for length, (keys, is_complete) in enumerate(block.ngram_keys(order), 1):
            shard_counts = corpus_counts.filter(pc.field("length") == length).sort_by(
                "shard"
            )
            ending_at = np.full(len(keys), -1, np.int32)
            ending_at[is_complete] = np.unique(keys[is_complete], return_inverse=True)[
                1
            ]
            ngrams.append(
                Ngrams(
                    ending_at,
                    varints.decode(b"".join(shard_counts["counts"].to_pylist())),
                )
            )
        tokens = ngrams[0].ending_at
        unigram_counts = ngrams[0].counts[tokens]
        log_probs = BackoffAutomaton(
            tokens, ngrams, order, unigram_total, smoothing
        ).traverse(tokens)
        per_token = (
            np.sign(unigram_counts),
            np.log10((unigram_counts + 1) / unigram_total),
            log_probs,
        )
        sums = [
            np.add.reduceat(values, sizes_to_offsets(block.sizes)[:-1])
            for values in per_token
        ]
        passthrough = [
            encoded_block[name].combine_chunks().flatten()
            for name in ("doc_ids", "training")
        ]
        return pa.table(
            [*passthrough, block.sizes, *sums], ["doc_id", "training", *SCORE_FIELDS]
        )

    fields = {
        "doc_id": documents.schema["doc_id"].dataType.simpleString(),
        "training": "boolean",
    }
    return (
        blocks.groupBy("block")
        .cogroup(union_all(counts).groupBy("block"))
        .applyInArrow(
            score_block, ", ".join(map(" ".join, (fields | SCORE_FIELDS).items()))
        )
        .withColumn("train_tokens", lit(train_tokens).cast("long"))
    )


class TokenBlock:
    """A block's texts decoded into a stream of word hashes, with an end token after each text."""

    def __init__(self, row: pa.RecordBatch):
        tokens = varints.decode(row["tokens"][0].as_py())
        self.words = np.frombuffer(row["words"][0].as_py(), np.uint64)[tokens]
        self.sizes = np.diff(np.flatnonzero(tokens == END_TOKEN), prepend=-1)

    def ngram_keys(self, order: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield, per length, the hash of the n-gram ending at each token and a completeness mask.

        An n-gram extends back at most to the previous end token, which acts as the start token.
        """
        max_length = (
            np.arange(len(self.words))
            - sizes_to_offsets(self.sizes)[:-1].repeat(self.sizes)
            + 2
        )
        keys = self.words
        for length in range(1, order + 1):
            if length > 1:
                keys = mix64(np.roll(keys, 1) * np.uint64(GOLDEN) + self.words)
            yield keys, max_length >= length


def _encode_blocks(texts: DataFrame, block_bytes: int) -> DataFrame:
    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block_ids = count(TaskContext.get().partitionId() << 32)
        for batch in batches:
            sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
            for row_slice in iter_batch_slices(sizes, block_bytes, len(sizes)):
                yield _encode_block(batch[row_slice], next(block_ids))

    id_type = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(
        encode_partition,
        f"block long, doc_ids array<{id_type}>, training array<boolean>, words binary,"
        " tokens binary, all_tokens long, train_tokens long",
    )


def _encode_block(batch: pa.RecordBatch, block_id: int) -> pa.RecordBatch:
    """Dictionary-encode a batch as one row of word hashes (most frequent first) and token ids."""
    words, offsets = split_words(pc.ascii_lower(batch["text"]))
    words = words.dictionary_encode()
    by_frequency = np.argsort(-np.bincount(words.indices))
    vocabulary = words.dictionary.take(by_frequency).cast(pa.binary()).to_numpy(False)
    # Give the end token the smallest hash so it keeps its id when tokens are renumbered by hash.
    hashes = np.insert(
        np.fromiter(map(xxhash.xxh64_intdigest, vocabulary), np.uint64), END_TOKEN, 0
    )
    tokens = np.insert(
        np.argsort(by_frequency)[words.indices] + 1, offsets[1:], END_TOKEN
    )
    return pa.record_batch(
        {
            "block": [block_id],
            "doc_ids": pa.ListArray.from_arrays([0, len(batch)], batch["doc_id"]),
            "training": pa.ListArray.from_arrays([0, len(batch)], batch["training"]),
            "words": varints.to_binary_array(hashes, [0, len(hashes)]),
            "tokens": varints.encode(tokens, [0, len(tokens)]),
            "all_tokens": [len(tokens)],
            "train_tokens": [
                (np.diff(offsets) + 1) @ batch["training"].to_numpy(False)
            ],
        }
    )


def _count_corpus_ngrams(blocks: DataFrame, length: int, num_shards: int) -> DataFrame:
    """Return corpus-wide n-gram ``counts`` for each ``block`` and ``shard``, ordered by hash."""

    def count_block_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
            block = TokenBlock(row)
            *_, (keys, is_complete) = block.ngram_keys(length)
            held_out = ~row["training"].flatten().to_numpy(False).repeat(block.sizes)
            distinct_keys, counts = np.unique(keys[is_complete], return_counts=True)
            held_out_keys, held_out_counts = np.unique(
                keys[is_complete & held_out], return_counts=True
            )
            counts[np.searchsorted(distinct_keys, held_out_keys)] -= held_out_counts
            shard_ids = ((distinct_keys >> 32) * np.uint64(num_shards) >> 32).astype(
                np.int64
            )
            offsets = np.flatnonzero(np.diff(shard_ids, prepend=-1, append=num_shards))
            yield pa.record_batch(
                {
                    "shard": shard_ids[offsets[:-1]],
                    "block": pa.repeat(row["block"][0], len(offsets) - 1),
                    "keys": varints.to_binary_array(distinct_keys, offsets),
                    "counts": varints.encode(counts, offsets),
                }
            )

    def aggregate_shard(partials: pa.Table) -> pa.Table:
        ngram_ids, _ = pd.factorize(
            np.frombuffer(b"".join(partials["keys"].to_pylist()), np.uint64)
        )
        counts = varints.decode(b"".join(partials["counts"].to_pylist()))
        totals = np.bincount(ngram_ids, counts).astype(np.int64)
        offsets = sizes_to_offsets(pc.binary_length(partials["keys"]).to_numpy() // 8)
        distinct_seen = np.zeros(len(partials), np.int64)
        distinct_seen[0] = np.count_nonzero(totals)
        columns = {
            "counts": varints.encode(totals[ngram_ids], offsets),
            "distinct_seen": distinct_seen,
        }
        return pa.table(
            {"shard": partials["shard"], "block": partials["block"], **columns}
        )

    return (
        blocks.select("block", "training", "words", "tokens")
        .mapInArrow(
            count_block_ngrams, "shard long, block long, keys binary, counts binary"
        )
        .groupBy("shard")
        .applyInArrow(
            aggregate_shard, "shard long, block long, counts binary, distinct_seen long"
        )
        .withColumn("length", lit(length))
    )


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Delete shuffle files as each job ends, so that only one shuffle is on disk at a time."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_KEY)
    spark.conf.set(SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_KEY, previous_value)
