"""Score documents by their surprisal under a context-mixing language model of the corpus.

Text is ASCII-lowercased, split on ASCII whitespace, and terminated with an end token. The model
(see ``context_mixing``) encodes each word followed by a space, and the end token as a line feed.
A unigram model with add-one-half smoothing over the same tokens provides a baseline.

Counts cover all training documents and grow with the corpus (see ``context_counts``). The most
common words are broadcast and scored map-side. The remaining words are shuffled to the tasks that
hold their vocabulary range, so no count is pruned and no hot key is shuffled. Mixer weights are
trained on the executors from all training bytes and then frozen, so a document's score does not
depend on the other documents being scored.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from starmart.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    flatten_bytes,
    to_list_array,
    offsets_to_row_indices,
    chunk_slices,
    find_run_offsets,
)
from starmart.llm.context_counts import (
    SLICE_BITS,
    ExactCounts,
    Lexicon,
    WordPredictors,
    WordRanges,
    build_count_table,
    word_split_count,
)
from starmart.llm.context_mixing import EVENT_DTYPE, Mixer, PaddedWords
from starmart.llm.corpus import settle, select_texts
from starmart.workspace import materialize

MAX_TABLE_BITS = 24
_CHUNK_BYTES = 4 << 20
_EXAMPLES_PER_BLOCK = 1 << 14
_EXAMPLE_DTYPE = np.dtype([("event", EVENT_DTYPE), ("count", "<f4")])
_METRICS_SCHEMA = (
    "doc_id long, n_tokens long, n_bytes long, known long, mass double, bits double, "
    "questions array<struct<range: long, words: string, followers: binary>>"
)
_LOOKUP_RESULT_SCHEMA = pa.schema(
    {"row": "int64", "known": "int64", "mass": "float64", "bits": "float64"}
)


class Tokens:
    """Dictionary-encoded token lists, where ``numbers`` indexes into the distinct ``words``.

    Each link packs a word index (high bits) with the byte after the word's trailing space (low
    byte). Those bytes come from ``next_bytes`` if given, and otherwise from the next token.
    """

    def __init__(self, token_lists: pa.ListArray, next_bytes: np.ndarray | None = None):
        encoded = token_lists.flatten().dictionary_encode()
        self.bounds = token_lists.offsets.to_numpy().astype(np.int64)
        self.words = encoded.dictionary
        self.numbers = encoded.indices.to_numpy()
        flat_bytes, word_offsets = flatten_bytes(
            pc.binary_join_element_wise(self.words, "", "\n")
        )
        if next_bytes is None:
            next_bytes = np.roll(flat_bytes[word_offsets[:-1]][self.numbers], -1)
        self.links = self.numbers.astype(np.int64) << 8 | next_bytes
        self.word_bytes = np.diff(word_offsets)

    @classmethod
    def of_texts(cls, texts: pa.Array) -> "Tokens":
        """Tokenize texts, prepending an empty word that acts as start context and end token."""
        prefixed = pc.binary_join_element_wise("", pc.ascii_lower(texts), " ")
        return cls(pc.ascii_split_whitespace(pc.ascii_rtrim_whitespace(prefixed)))

    def look_up(self, vocab: pa.Table, *column_names: str) -> list[np.ndarray]:
        """Look up the given ``vocab`` columns for each token, using zero for missing words."""
        matched = vocab.select(column_names).take(
            pc.index_in(self.words, vocab["word"])
        )
        return [
            column.fill_null(0).to_numpy()[self.numbers] for column in matched.columns
        ]

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-token ``values`` within each list."""
        return np.add.reduceat(values, self.bounds[:-1])

    def sums(self, counts: np.ndarray, bits: np.ndarray) -> dict[str, np.ndarray]:
        """Aggregate per-token training ``counts`` and bit costs into per-list score components."""
        return {
            "known": self.totals(np.sign(counts)),
            "mass": self.totals(np.log10(2.0 * counts + 1)),
            "bits": self.totals(bits),
        }


def _iter_token_chunks(batches) -> Iterator[tuple[pa.Array, Tokens]]:
    for batch in batches:
        for chunk in chunk_slices(
            pc.binary_length(batch["text"]).to_numpy(), _CHUNK_BYTES
        ):
            yield batch["doc_id"][chunk], Tokens.of_texts(batch["text"][chunk])


def _build_vocabulary(texts: DataFrame) -> DataFrame:
    """Return each ``word`` with its ``count`` and its next-byte counts (at most 256)."""

    def count_links(batches):
        for _, tokens in _iter_token_chunks(batches):
            links, counts = np.unique(tokens.links, return_counts=True)
            offsets = find_run_offsets(links >> 8)
            packed = to_list_array(counts << 8 | links & 0xFF, offsets)
            yield pa.record_batch([tokens.words, packed], ["word", "links"])

    return (
        texts.mapInArrow(count_links, "word string, links array<long>")
        .repartition("word")
        .select("word", F.explode("links").alias("link"))
        .groupBy("word", (F.col("link") % 256).alias("byte"))
        .agg(F.sum(F.shiftright("link", 8)).alias("count"))
        .groupBy("word")
        .agg(
            F.sum("count").alias("count"),
            F.collect_list(F.struct("byte", "count")).alias("next"),
        )
        .sortWithinPartitions("word")
    )


@dataclass(frozen=True)
class CorpusCounts:
    """Corpus statistics: the ``vocabulary`` split into ``ranges``, and the hashed count ``table``."""

    vocabulary: DataFrame
    ranges: WordRanges
    table: Broadcast

    def lessons(self, num_shards: int, max_weight: int) -> DataFrame:
        """Distribute examples for all training bytes evenly and randomly across training shards.

        An example is an event weighted by the number of identical events it represents, up to
        ``max_weight``. ``lesson`` is the shard id and ``exercises`` holds the serialized examples.
        """
        ranges, table = self.ranges, self.table

        def shard_examples(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            lexicon = Lexicon(pa.Table.from_batches(batches))
            range_id, (splits, exact_counts) = (
                lexicon.rows["range"][0].as_py(),
                lexicon.distinct_cuts(),
            )
            predictors = WordPredictors(table.value, ranges, exact_counts)
            counts = np.diff(exact_counts.totals)
            copies = -(-counts // max_weight)
            rng = np.random.default_rng(range_id)
            shuffled_indices = rng.permutation(
                np.arange(len(counts), dtype=np.int32).repeat(copies)
            )
            for offset, shard_id in enumerate(rng.permutation(num_shards).tolist()):
                shard_indices = np.sort(shuffled_indices[offset::num_shards])
                for start in range(0, len(shard_indices), _EXAMPLES_PER_BLOCK):
                    block_indices = shard_indices[start : start + _EXAMPLES_PER_BLOCK]
                    block = np.empty(len(block_indices), _EXAMPLE_DTYPE)
                    block["event"] = predictors.events(
                        lexicon.spellings, splits.take(block_indices)
                    )
                    block["count"] = counts[block_indices] / copies[block_indices]
                    columns = [[shard_id], [range_id << 32 | start], [block.tobytes()]]
                    yield pa.record_batch(columns, ["lesson", "place", "exercises"])

        schema = "lesson long, place long, exercises binary"
        return self.vocabulary.groupBy("range").applyInArrow(shard_examples, schema)

    def taught(self, training_shards: DataFrame) -> Mixer:
        """Train one mixer online per shard and average them, weighted by each shard's byte count."""
        table = self.table

        def train_shard(blocks: pa.Table) -> pa.Table:
            examples = flatten_bytes(blocks.sort_by("place")["exercises"])[0].view(
                _EXAMPLE_DTYPE
            )
            examples = examples.take(
                np.random.default_rng(0).permutation(len(examples))
            )
            shard_mixer = Mixer()
            shard_mixer.learn(table.value, examples["event"], examples["count"])
            params = np.append(shard_mixer.weights, shard_mixer.corrections).astype(
                float
            )
            sizes = np.full_like(params, examples["count"].sum(dtype=float))
            return pa.table(
                {"place": np.arange(len(params)), "value": params, "size": sizes}
            )

        schema = "place long, value double, size double"
        shard_params = training_shards.groupBy("lesson").applyInArrow(
            train_shard, schema
        )
        means = shard_params.groupBy("place").agg(
            F.expr("sum(value * size) / sum(size) AS value")
        )
        mixer = Mixer()
        means = settle(means).toArrow().sort_by("place")
        if len(means):
            params = means["value"].to_numpy().astype(np.float32)
            mixer.weights, mixer.corrections = np.split(params, [len(mixer.weights)])
        return mixer

    def priced(self, mixer: Mixer, condition: Column) -> pa.Table:
        """Collect the vocabulary rows matching ``condition``, with each word's cost in ``bits``."""
        ranges, table = self.ranges, self.table

        def compute_word_costs(vocab: pa.Table) -> pa.Table:
            predictors = WordPredictors(
                table.value, ranges, Lexicon(vocab).all_counted()
            )
            selected = vocab.filter(vocab["wanted"])
            bits = predictors.spelling_costs(
                mixer, PaddedWords(selected["word"])
            ).astype(float)
            return selected.select(["word", "count", "next"]).append_column(
                "bits", [bits]
            )

        flagged = self.vocabulary.withColumn("wanted", condition)
        schema = flagged.select(
            "word", "count", "next", F.lit(0.0).alias("bits")
        ).schema
        return (
            flagged.groupBy("range")
            .applyInArrow(compute_word_costs, schema)
            .toArrow()
            .combine_chunks()
        )

    def answers(self, mixer: Mixer, requests: DataFrame, party_bytes: int) -> DataFrame:
        """Compute ``Tokens.sums`` for each lookup request.

        Requests for a range are salted into buckets of about ``party_bytes``, and the range is
        replicated to each bucket. This avoids skew from words common only in the scored documents.
        """
        ranges, table = self.ranges, self.table

        def score_requests(bucket: pa.Table, vocab: pa.Table) -> pa.Table:
            predictors = WordPredictors(
                table.value, ranges, Lexicon(vocab).all_counted()
            )
            results = [_LOOKUP_RESULT_SCHEMA.empty_table()]
            for chunk in chunk_slices(
                pc.binary_length(bucket["words"]).to_numpy() + 1, _CHUNK_BYTES
            ):
                words = pc.split_pattern(bucket["words"][chunk].combine_chunks(), " ")
                tokens = Tokens(words, flatten_bytes(bucket["followers"][chunk])[0])
                padded_words = PaddedWords(tokens.words)
                bits = predictors.link_costs(mixer, padded_words, tokens.links)
                bits += predictors.spelling_costs(mixer, padded_words)[tokens.numbers]
                sums = tokens.sums(*tokens.look_up(vocab, "count"), bits)
                results.append(
                    pa.table(
                        {"row": bucket["row"][chunk], **sums}, _LOOKUP_RESULT_SCHEMA
                    )
                )
            return pa.concat_tables(results)

        num_buckets = F.ceil(
            F.sum(F.octet_length("words") + F.lit(32).cast("long")) / party_bytes
        )
        bucket_counts = materialize(
            requests.groupBy("range").agg(num_buckets.alias("party"))
        )
        salt = F.pmod(F.xxhash64("row"), "party")
        all_salts = F.explode(F.sequence(F.lit(0), F.col("party") - 1))
        salted_requests = requests.join(bucket_counts, "range").withColumn(
            "party", salt
        )
        replicated_vocab = self.vocabulary.join(bucket_counts, "range").withColumn(
            "party", all_salts
        )
        grouped = salted_requests.groupBy("range", "party").cogroup(
            replicated_vocab.groupBy("range", "party")
        )
        return grouped.applyInArrow(
            score_requests, from_arrow_schema(_LOOKUP_RESULT_SCHEMA)
        )


def _build_lookup_requests(
    tokens: Tokens, rare_indices: np.ndarray, ranges: WordRanges
) -> pa.Array:
    """Group each text's rare words and their next bytes into one request per vocabulary range."""
    keys = (
        offsets_to_row_indices(tokens.bounds)[rare_indices] << 32
        | ranges.of(tokens.words)[tokens.numbers[rare_indices]]
    )
    order = np.argsort(keys)
    keys = keys[order]
    links = tokens.links[rare_indices[order]]
    offsets = find_run_offsets(keys)
    text_indices, range_ids = divmod(keys[offsets[:-1]], 1 << 32)
    words = pc.binary_join(to_list_array(tokens.words.take(links >> 8), offsets), " ")
    columns = [range_ids, words, to_binary_array(links.astype(np.uint8), offsets)]
    requests = pa.StructArray.from_arrays(columns, ["range", "words", "followers"])
    return to_list_array(
        requests, np.searchsorted(text_indices, np.arange(len(tokens.bounds)))
    )


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model. ``common`` holds the common words with their bit costs and link counts."""

    counts: CorpusCounts
    mixer: Mixer
    common: Broadcast
    train_tokens: int
    distinct_tokens: int

    def score(self, docs: DataFrame, party_bytes: int = 32 << 20) -> DataFrame:
        """Score every row of ``docs``, including duplicates and rows with a null id.

        Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
        the log10 probabilities ``base_score`` (unigrams) and ``score`` (context mixing), and the
        latter as ``total_bits`` and ``bits_per_byte``. Null or empty text has only the end token.
        Each task scores about ``party_bytes`` of rare words; this setting does not affect results.
        """
        metrics = materialize(self._measured(docs))
        requests = metrics.select("row", F.inline("questions"))
        sum_columns = ("known", "mass", "bits")
        rare_metrics = self.counts.answers(self.mixer, requests, party_bytes).groupBy(
            "row"
        )
        rare_metrics = rare_metrics.agg(
            *(F.sum(name).alias(f"rare_{name}") for name in sum_columns)
        )
        known, mass, bits = (
            F.col(name) + F.zeroifnull(f"rare_{name}") for name in sum_columns
        )
        # (c + 0.5) / (N + 0.5 * (V + 1)) = (2c + 1) / (2N + V + 1), so unseen words add 0 to `mass`.
        log_denominator = math.log10(2 * self.train_tokens + self.distinct_tokens + 1)
        return metrics.join(rare_metrics, "row", "left").select(
            "doc_id",
            "n_tokens",
            known.alias("n_known"),
            F.lit(self.train_tokens).cast("long").alias("train_tokens"),
            (mass - log_denominator * F.col("n_tokens")).alias("base_score"),
            (-math.log10(2) * bits).alias("score"),
            bits.alias("total_bits"),
            (bits / F.col("n_bytes")).alias("bits_per_byte"),
        )

    def _measured(self, docs: DataFrame) -> DataFrame:
        """Score each row's common tokens and build lookup requests (``questions``) for the rest."""
        mixer, common = self.mixer, self.common
        ranges = self.counts.ranges
        table = self.counts.table

        def compute_metrics(batches):
            common_vocab, *link_counts = common.value
            predictors = WordPredictors(table.value, ranges, ExactCounts(*link_counts))
            for doc_ids, tokens in _iter_token_chunks(batches):
                counts, bits = tokens.look_up(common_vocab, "count", "bits")
                is_common = counts > 0
                padded_words = PaddedWords(tokens.words)
                bits[is_common] += predictors.link_costs(
                    mixer, padded_words, tokens.links[is_common]
                )
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids,
                        "n_tokens": np.diff(tokens.bounds),
                        "n_bytes": tokens.totals(tokens.word_bytes[tokens.numbers]),
                        **tokens.sums(counts, bits),
                        "questions": _build_lookup_requests(
                            tokens, np.flatnonzero(~is_common), ranges
                        ),
                    }
                )

        metrics = select_texts(docs).mapInArrow(compute_metrics, _METRICS_SCHEMA)
        return metrics.withColumn("row", F.monotonically_increasing_id())


def fit_language_model(
    docs: DataFrame,
    mixer_bytes: int = 1 << 20,
    broadcast_cuts: int = 1 << 21,
    range_cuts: int = 1 << 21,
) -> LanguageModel:
    """Build the corpus counts and train the mixer on all of ``docs``.

    Identical bytes in identical contexts are merged into count-weighted examples. Each task trains
    online on about ``mixer_bytes`` examples, and the resulting parameters are averaged.

    Sizes are measured in word splits ("cuts") of about 16 bytes each: a word has one per byte and
    one per distinct next byte. The most common words are broadcast up to ``broadcast_cuts``, which
    does not affect scores, and each task holds ``range_cuts`` of the vocabulary. Short contexts
    that collide in one of the hash table's 2^24 slots share their counts. With no training
    documents, every bit has probability 0.5.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast
    vocabulary = settle(_build_vocabulary(select_texts(docs)))
    # Bucket words by log frequency, four buckets per doubling, which gives fewer than 256 buckets.
    freq_bucket = F.floor(4 * F.log2("count"))
    sum_exprs = (
        F.lit(1),
        "count",
        (F.octet_length("word") + 1) * F.col("count"),
        word_split_count(),
    )
    histogram = vocabulary.groupBy(freq_bucket).agg(*map(F.sum, sum_exprs)).collect()
    histogram = np.array(sorted(histogram, reverse=True), np.int64).reshape(
        -1, 1 + len(sum_exprs)
    )
    vocab_size, total_tokens, total_bytes, total_splits = (
        histogram[:, 1:].sum(axis=0).tolist()
    )
    max_rare_bucket = (
        histogram[np.cumsum(histogram[:, -1]) > broadcast_cuts, 0]
        .max(initial=-1)
        .item()
    )

    ranges = WordRanges.dividing(vocabulary, range_cuts)
    table_bits = min(max((128 * total_splits).bit_length(), SLICE_BITS), MAX_TABLE_BITS)
    table = build_count_table(vocabulary, ranges, table_bits)
    counts = CorpusCounts(ranges.label(vocabulary), ranges, broadcast(table))
    # Words with common prefixes share about half of their splits. Frequent events are divided into
    # enough examples to reach every shard without outnumbering the other examples.
    num_shards = max(math.ceil(total_splits / 2 / mixer_bytes), 1)
    max_weight = max(math.ceil(total_bytes / max(mixer_bytes, total_splits / 8)), 1)
    mixer = counts.taught(counts.lessons(num_shards, max_weight))
    common = Lexicon(counts.priced(mixer, freq_bucket > max_rare_bucket))
    common_broadcast = broadcast(
        (common.rows.drop_columns("next"), *common.counted(*common.links()))
    )
    return LanguageModel(counts, mixer, common_broadcast, total_tokens, vocab_size)
