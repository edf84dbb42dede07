"""Text scoring with a causal self-attention language model and a unigram baseline.

Each text is tokenized into ASCII-lowercased words followed by an end-of-sequence (EOS) token. The baseline is a
unigram model of those tokens with add-one smoothing. The attention model takes the words' subword ids and uses a
class-factored softmax: the network predicts the next subword's *class*, and probabilities within a class are
proportional to subword frequency in the training corpus. Subwords are clustered into classes by their predecessors.
This keeps the model normalised over the whole vocabulary and cheap enough to score every token of a corpus.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwake.llm.arrays import Ragged, slice_by_rows
from cartwake.llm.attention import Network, NetworkConfig, Windows
from cartwake.llm.frames import (
    choose_num_buckets,
    top_k_by_count,
    sanitize_text,
    rebatch_by_text_bytes,
)
from cartwake.llm.samples import sample_by_class
from cartwake.llm.subwords import Encoder, Vocabulary
from cartwake.llm.token_classes import (
    cluster_by_predecessor,
    pair_table_indices,
    pair_table_shape,
)
from cartwake.llm.words import WordSpans
from cartwake.operators.joins import lookup_join
from cartwake.session import configured, stored

# Counts and subword ids of the most frequent short words are sent to every task. Other counts are looked up by a join.
COMMON_WORDS = 2**19
COMMON_WORD_BYTES = 32

# Sorting words is expensive, so let AQE use a shuffled hash join when all partitions of one side are small.
_HASH_JOINS = {"spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m"}

# Trainers receive ids rather than text, plus a text prefix of this many bytes to sort by before shuffling.
_OPENING_BYTES = 64

_CHUNK_BYTES = 2**22
_CHUNKS_PER_COUNT = 8
_CHUNKS_PER_SEARCH = 4
_WORDS_AT_ONCE = 2**16
_WORDS_PER_TRAINER = 2**17
_TRAINERS_PER_TASK = 8
_PAIRS_AT_ONCE = 2**22
_FIRST_RATE, _LATER_RATE = 0.03, 0.005
_TERMS_SCHEMA = "place bigint, term double"
_CHANGES_SCHEMA = "place bigint, change double, read double"
_ENCODED_SCHEMA = (
    "row bigint, doc_id bigint, is_learned boolean, text_hash bigint, row_hash int, opening binary,"
    "ids binary, n_tokens bigint, common_known bigint, common_log_counts double, rare_words array<string>"
)


def _build_input_id_map(counts: np.ndarray, inputs: int) -> np.ndarray:
    """Map each subword to one of `inputs` ids by descending frequency. All remaining subwords share the last id."""
    frequency_order = np.argsort(-counts, kind="stable")
    return np.minimum(np.argsort(frequency_order), inputs - 1).astype(
        np.min_scalar_type(inputs)
    )


def _append_eos(ids: Ragged, eos_id: int) -> Ragged:
    return Ragged.of_lengths(
        np.insert(ids.values, ids.offsets[1:], eos_id), ids.lengths + 1
    )


class SubwordMapping:
    """Maps subwords to network input ids and output classes, using subword `counts` and input id `pair_counts`.

    The last subword is the EOS token.
    """

    def __init__(
        self, counts: np.ndarray, pair_counts: np.ndarray, config: NetworkConfig
    ):
        self.shape, self.end = config, len(counts) - 1
        self.inputs = _build_input_id_map(counts, len(pair_counts))
        counts = counts + 0.1
        classes = cluster_by_predecessor(pair_counts, config.outputs)
        self.classes = classes.astype(np.min_scalar_type(config.outputs))[self.inputs]
        self.log_shares = np.log(
            counts / np.bincount(self.classes, counts)[self.classes]
        )

    def ended(self, ids: Ragged) -> Ragged:
        return _append_eos(ids, self.end)

    def windows(self, ids_with_eos: Ragged) -> Windows:
        inputs = Ragged(self.inputs.take(ids_with_eos.values), ids_with_eos.offsets)
        return Windows(
            inputs,
            self.classes.take(ids_with_eos.values),
            self.inputs[self.end],
            self.shape,
        )

    def log10_probabilities(self, network: Network, ids: Ragged) -> np.ndarray:
        """Return the base-10 log-probability of each row of `ids` followed by EOS."""
        ids_with_eos = self.ended(ids)
        windows = self.windows(ids_with_eos)
        class_log_probs = np.bincount(
            windows.text, network.log_probabilities(windows), len(ids)
        )
        return (
            class_log_probs
            + ids_with_eos.sums(self.log_shares.take(ids_with_eos.values))
        ) / math.log(10)


@dataclass(frozen=True)
class CorpusModel:
    """The fitted attention model and unigram baseline.

    `word_counts` is a materialized table of `word` and `count`, and `ends` is the number of EOS tokens (one per text).
    `encoded` caches the subword ids of the `documents` used for fitting, so scoring them skips tokenization.
    """

    vocabulary: Vocabulary
    alphabet: SubwordMapping
    network: Network
    word_counts: DataFrame
    ends: int
    tokens: int
    distinct_tokens: int
    documents: DataFrame
    encoded: DataFrame


def _tokenize_words(
    encoder: Encoder, words: pa.Array, vocabulary: Vocabulary
) -> pa.Array:
    """Return the subword ids of each word, packed into a binary value."""
    ids = encoder.encode(pc.binary_replace_slice(words, 0, 0, " "))
    return Ragged(
        ids.values.astype(np.min_scalar_type(vocabulary.size)), ids.offsets
    ).to_binaries()


def _tokenize_words_batched(words: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    chunks = [
        _tokenize_words(Encoder(vocabulary), words[span], vocabulary)
        for span in slice_by_rows(len(words), _WORDS_AT_ONCE)
    ]
    return pa.chunked_array(chunks, pa.binary()).combine_chunks()


def _unpack_ids(ids: pa.Array, vocabulary: Vocabulary) -> Ragged:
    raw_bytes = Ragged.of_bytes(ids)
    id_type = np.min_scalar_type(vocabulary.size)
    return Ragged(raw_bytes.values.view(id_type), raw_bytes.offsets // id_type.itemsize)


def _gather_subword_ids(
    words: Ragged, packed_ids: pa.Array, vocabulary: Vocabulary
) -> Ragged:
    ids_by_word = _unpack_ids(packed_ids.take(words.values), vocabulary)
    return Ragged(ids_by_word.values, ids_by_word.offsets[words.offsets])


def _dictionary_encode_words(
    chunks: list[pa.Array], common_words: pa.Array
) -> tuple[list[Ragged], pa.Array]:
    """Dictionary-encode the words in `chunks` of texts, returning each chunk's indices and the rare words.

    The dictionary is `common_words` followed by the rare words.
    Arrow rehashes all common words on every lookup, so several chunks are looked up in one call.
    """
    word_arrays, offsets = zip(
        *((words.listed(), words.offsets) for words in map(WordSpans, chunks)),
        strict=True,
    )
    words = pa.chunked_array(word_arrays)
    common_indices = pc.index_in(words, common_words.cast(words.type))
    rare = words.filter(common_indices.is_null()).combine_chunks().dictionary_encode()
    indices = np.asarray(common_indices.fill_null(-1)).copy()
    indices[indices < 0] = len(common_words) + np.asarray(rare.indices)
    indices_by_chunk = Ragged.of_lengths(indices, list(map(len, word_arrays)))
    return list(map(Ragged, indices_by_chunk, offsets)), rare.dictionary.cast(
        pa.string()
    )


def _encode_documents(
    documents: DataFrame,
    word_counts: DataFrame,
    vocabulary: Vocabulary,
    is_training: Column,
) -> DataFrame:
    """Materialize the inputs of both models: each text's subword `ids`, common-word statistics and `rare_words`."""
    common = top_k_by_count(
        word_counts.where(F.octet_length("word") <= COMMON_WORD_BYTES), COMMON_WORDS
    )
    # Sort by frequency so the most accessed words are contiguous and stay in the CPU cache.
    common = common.sort_by([("count", "descending")])
    common_words = common["word"].combine_chunks()
    common_log_counts = np.log10(np.append(common["count"], 0) + 1)
    common_packed_ids = _tokenize_words_batched(common_words, vocabulary)

    def encode_chunks(chunks: tuple[pa.RecordBatch, ...]) -> Iterator[pa.RecordBatch]:
        word_indices, rare_words = _dictionary_encode_words(
            [batch["text"] for batch in chunks], common_words
        )
        packed_ids = pa.concat_arrays(
            [common_packed_ids, _tokenize_words_batched(rare_words, vocabulary)]
        )
        for batch, words in zip(chunks, word_indices, strict=True):
            rare = words.where(words.values >= len(common_words))
            batch_rare_words = rare_words.take(rare.values - len(common_words))
            yield pa.record_batch(
                {
                    **{
                        name: batch[name]
                        for name in batch.schema.names
                        if name != "text"
                    },
                    "opening": pc.binary_slice(
                        batch["text"].cast(pa.binary()), 0, _OPENING_BYTES
                    ),
                    "ids": _gather_subword_ids(
                        words, packed_ids, vocabulary
                    ).to_binaries(),
                    "n_tokens": words.lengths + 1,
                    "common_known": words.lengths - rare.lengths,
                    "common_log_counts": words.sums(
                        common_log_counts.take(words.values, mode="clip")
                    ),
                    "rare_words": pa.ListArray.from_arrays(
                        rare.offsets, batch_rare_words
                    ),
                }
            )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunks in batched(
            rebatch_by_text_bytes(batches, _CHUNK_BYTES), _CHUNKS_PER_SEARCH
        ):
            yield from encode_chunks(chunks)

    texts = documents.select(
        F.monotonically_increasing_id().alias("row"),
        F.col("doc_id").cast("bigint"),
        is_training.alias("is_learned"),
        F.xxhash64(sanitize_text("text")).alias("text_hash"),
        F.hash("doc_id", "text").alias("row_hash"),
        sanitize_text("text").alias("text"),
    )
    return stored(texts.mapInArrow(encode_partition, _ENCODED_SCHEMA))


def _count_words(texts: DataFrame) -> DataFrame:
    def count_chunk(batch: pa.RecordBatch) -> tuple[pa.Array, np.ndarray]:
        words, distinct_words = WordSpans(batch["text"]).numbered()
        return distinct_words, np.bincount(words.values)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for partial_counts in batched(
            map(count_chunk, rebatch_by_text_bytes(batches, _CHUNK_BYTES)),
            _CHUNKS_PER_COUNT,
        ):
            words, counts = zip(*partial_counts, strict=True)
            merged = pa.concat_arrays(words).dictionary_encode()
            totals = np.bincount(merged.indices, np.concatenate(counts)).astype(
                np.int64
            )
            yield from pa.table(
                {"word": merged.dictionary, "count": totals}
            ).to_batches(_WORDS_AT_ONCE)

    return (
        texts.mapInArrow(count_partition, "word string, count bigint")
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )


def _sum_by_index(terms: DataFrame, size: int) -> list[np.ndarray]:
    """Sum each value column of `terms` into a dense vector of length `size`, indexed by the `place` column."""
    indices, *sums = map(
        np.asarray,
        terms.groupBy("place").sum(*terms.drop("place").columns).toArrow().columns,
    )
    return [np.bincount(indices, column, size) for column in sums]


def _count_subwords(encoded: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocabulary.size)
        for batch in batches:
            counts += np.bincount(
                _unpack_ids(batch["ids"], vocabulary).values, minlength=vocabulary.size
            )
        seen_ids = np.flatnonzero(counts)
        yield pa.record_batch({"place": seen_ids, "term": counts[seen_ids]})

    return _sum_by_index(
        encoded.select("ids").mapInArrow(count_partition, _TERMS_SCHEMA),
        vocabulary.size,
    )[0]


def _count_pairs(
    encoded: DataFrame, vocabulary: Vocabulary, counts: np.ndarray, inputs: int
) -> np.ndarray:
    """Count input id bigrams across all `encoded` texts. The table size is bounded by the vocabulary size."""
    input_id_map = _build_input_id_map(counts, inputs)

    def count_chunk(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        ids = _append_eos(_unpack_ids(batch["ids"], vocabulary), vocabulary.size)
        return np.unique(
            pair_table_indices(input_id_map.take(ids.values), inputs),
            return_counts=True,
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for partial_counts in batched(
            map(count_chunk, rebatch_by_text_bytes(batches, _CHUNK_BYTES, "ids")),
            _CHUNKS_PER_COUNT,
        ):
            indices, pair_counts = map(
                np.concatenate, zip(*partial_counts, strict=True)
            )
            merged = pa.array(indices, pa.int64()).dictionary_encode()
            yield pa.record_batch(
                {
                    "place": merged.dictionary,
                    "term": np.bincount(merged.indices, pair_counts),
                }
            )

    terms = encoded.select("ids").mapInArrow(count_partition, _TERMS_SCHEMA)
    totals = stored(terms.groupBy("place").agg(F.sum("term").alias("term")))
    table = np.zeros(pair_table_shape(inputs), np.float32)
    for span in slice_by_rows(table.size, _PAIRS_AT_ONCE):
        entries = totals.where(
            F.col("place").between(span.start, span.stop - 1)
        ).toArrow()
        table.put(np.asarray(entries["place"]), np.asarray(entries["term"]))
    return table


def _train_and_average(
    shards: DataFrame, network: Network, vocabulary: Vocabulary, mapping: SubwordMapping
) -> Network:
    """Train a network replica on each `shard` of texts and average the replicas, weighted by training data size.

    Each parameter is averaged only over the replicas that updated it, so a replica that never saw a subword does not
    affect its embedding. Updates are pre-aggregated within each `task`.
    """
    num_parameters = len(network.parameters)

    def train_replicas(texts: pa.Table) -> pa.Table:
        weighted_deltas, weights = np.zeros((2, num_parameters))
        for shard in np.unique(texts["shard"]):
            shard_texts = texts.filter(pc.equal(texts["shard"], shard))
            ids = shard_texts.sort_by([("opening", "ascending"), ("ids", "ascending")])[
                "ids"
            ].combine_chunks()
            windows = mapping.windows(mapping.ended(_unpack_ids(ids, vocabulary)))
            delta = (
                network.trained(windows, _LATER_RATE).parameters - network.parameters
            )
            weighted_deltas += len(windows) * delta.astype(np.float64)
            weights += len(windows) * (delta != 0)
        updated = np.flatnonzero(weights)
        return pa.table(
            {
                "place": updated,
                "change": weighted_deltas[updated],
                "read": weights[updated],
            }
        )

    weighted_deltas, weights = _sum_by_index(
        shards.groupBy("task").applyInArrow(train_replicas, _CHANGES_SCHEMA),
        num_parameters,
    )
    return Network(
        network.shape,
        (network.parameters + weighted_deltas / np.maximum(weights, 1)).astype(
            np.float32
        ),
    )


def fit_corpus_model(
    documents: DataFrame,
    vocabulary: Vocabulary,
    config: NetworkConfig = NetworkConfig(),
    first_bytes: int = 2**21,
    first_steps: int = 1200,
    trained_share: float = 1.0,
    learn_from: Column | None = None,
) -> CorpusModel:
    """Fit both models on `documents` (`doc_id`, `text`). Null texts are treated as empty, and duplicate rows all count.

    Words, subwords and the bigrams used to cluster subwords are counted over all texts. The network is pretrained for
    `first_steps` on a sample of at most `first_bytes`, so that its replicas share initial weights. The replicas then
    train across the cluster on the fraction `trained_share` of the texts (all by default).

    Unless `config.inputs` is set, each observed subword has its own embedding, and all unseen subwords share one.
    Rows that fail the `learn_from` condition are held out from fitting and only encoded for `score_texts`.
    """
    is_training = F.lit(True) if learn_from is None else learn_from
    training = documents.where(is_training)
    texts = training.select(sanitize_text("text").alias("text"))
    word_counts = stored(_count_words(texts))
    num_texts = texts.count()
    num_words, num_distinct_words = word_counts.selectExpr(
        "coalesce(sum(count), 0)", "count(*)"
    ).first()
    encoded = _encode_documents(documents, word_counts, vocabulary, is_training)
    train_encoded = encoded.where("is_learned")

    sample = sample_by_class(
        training.select("doc_id", "text", F.lit(0).alias("all")), "all", first_bytes
    )
    sample_words, sample_dictionary = WordSpans(sample.texts).numbered()
    sample_ids = _gather_subword_ids(
        sample_words,
        _tokenize_words(Encoder(vocabulary), sample_dictionary, vocabulary),
        vocabulary,
    )
    counts = np.append(_count_subwords(train_encoded, vocabulary), num_texts)
    config = replace(
        config,
        inputs=config.inputs or max(int(np.count_nonzero(counts)) + 1, config.outputs),
    )
    mapping = SubwordMapping(
        counts,
        _count_pairs(
            train_encoded, vocabulary, counts, min(config.inputs, len(counts))
        ),
        config,
    )
    network = Network(config).trained(
        mapping.windows(mapping.ended(sample_ids)), _FIRST_RATE, first_steps
    )

    num_trainers = max(1, math.ceil(num_words * trained_share / _WORDS_PER_TRAINER))
    num_tasks = min(
        num_trainers,
        choose_num_buckets(train_encoded, num_trainers, _TRAINERS_PER_TASK),
    )
    shards = (
        train_encoded.where(F.pmod("text_hash", F.lit(2**32)) < trained_share * 2**32)
        .select(
            "opening", "ids", F.pmod("row_hash", F.lit(num_trainers)).alias("shard")
        )
        .withColumn("task", F.col("shard") % num_tasks)
        .repartitionById(num_tasks, "task")
    )
    network = _train_and_average(shards, network, vocabulary, mapping)
    totals = num_texts, num_words + num_texts, num_distinct_words + (num_texts > 0)
    return CorpusModel(
        vocabulary, mapping, network, word_counts, *totals, documents, encoded
    )


def _score_with_network(encoded: DataFrame, model: CorpusModel) -> DataFrame:
    """Replace the `ids` column of `encoded` with the attention model's `score`."""
    vocabulary = model.vocabulary
    mapping = model.alphabet
    network = model.network

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_bytes(batches, _CHUNK_BYTES, "ids"):
            scores = mapping.log10_probabilities(
                network, _unpack_ids(batch["ids"], vocabulary)
            )
            yield batch.drop_columns("ids").append_column("score", pa.array(scores))

    return encoded.mapInArrow(
        score_partition, f"{encoded.drop('ids').schema.toDDL()}, score double"
    )


def score_texts(documents: DataFrame, model: CorpusModel) -> DataFrame:
    """Return each row's `doc_id` and the base-10 log-probability of its full `text` under both models.

    `score` comes from the attention model. `base_score` sums `log10((c + 1) / (N + V + 1))` over the text's `n_tokens`,
    where `c` is a token's training count, `N` is `train_tokens` and `V` is the number of distinct training tokens.
    `n_known` is the number of the text's tokens that were seen in training.
    A null text is treated as empty and contains only EOS. Rows with null or duplicate ids are scored normally.
    Other columns are ignored, and empty input returns no rows.
    """
    is_cached = documents is model.documents
    encoded = (
        model.encoded
        if is_cached
        else _encode_documents(
            documents, model.word_counts, model.vocabulary, F.lit(False)
        )
    )
    scored = stored(
        _score_with_network(
            encoded.drop("text_hash", "row_hash", "opening", "rare_words"), model
        )
    )
    rare_words = encoded.select("row", F.explode("rare_words").alias("word"))
    rare_stats = (
        lookup_join(rare_words, model.word_counts, ["word"], "inner")
        .groupBy("row")
        .agg(
            F.count("*").alias("rare_known"),
            F.sum(F.log10(F.col("count") + 1)).alias("rare_log_counts"),
        )
    )
    with configured(documents.sparkSession, _HASH_JOINS):
        rare_stats = stored(rare_stats)
    log_counts = (
        F.col("common_log_counts")
        + F.coalesce("rare_log_counts", F.lit(0))
        + math.log10(model.ends + 1)
    )
    return scored.join(rare_stats, "row", "left").select(
        "doc_id",
        "n_tokens",
        (
            F.col("common_known")
            + F.coalesce("rare_known", F.lit(0))
            + int(model.ends > 0)
        ).alias("n_known"),
        F.lit(model.tokens).cast("bigint").alias("train_tokens"),
        (
            log_counts
            - F.col("n_tokens") * math.log10(model.tokens + model.distinct_tokens + 1)
        ).alias("base_score"),
        "score",
    )
