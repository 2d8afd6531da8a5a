"""A hidden Markov language model over words, trained and applied by Spark.

A few latent states follow each other from word to word, and each state gives
every word its own probability.  For the frequent words these form a matrix of
fixed size, which Baum-Welch trains in rounds: the expected counts of all
partitions are summed.  There the other words count as one.  A last pass over the
training texts counts how often each of those was said in which state, in a
distributed table that grows with the corpus:

    P(w | state) = P(rare | state) (share of w in the state's rare words + MIXED (n(w) + 1) / R) / (1 + MIXED)

R is the sum of n(w) + 1 over all rare words and one unknown word, so that the
probabilities of a state add up to one.

Training takes the texts in windows that together cover them.  A window also reads
the words around it, so that its states follow from what came before; only its own
words and the moves to them count.  A text's score is exact: the scaled forward
recursion runs over all its words, with the probabilities of its rare words joined to it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from odocheck.llm.tables import read_table, saved
from odocheck.llm.words import hash_words, text_bytes

#: Words that Baum-Welch tells apart in its rounds: symbols of two bytes, less one for the other words and one for the end of a text.
FREQUENT = 65_534
#: Latent states; the shares of six fit in 64 bits.
STATES = 6
ROUNDS = 6
#: Words of a window, and words read before and after it.
WINDOW, AROUND = 192, 32
#: Windows trained on at once.
BATCH_WINDOWS = 2048
#: Tokens of the texts that are scored together.
CHUNK_TOKENS = 8_000_000
#: Bits for a state's share in an expected count, when a task passes it on.
SHARE_BITS = 10
#: Weight of a rare word's overall frequency beside its frequency in a state.
MIXED = 1.0
#: Distinct words a task counts before it passes their counts on.
PENDING_WORDS = 1_000_000
#: Words of average text that each state is taken to have seen before training.
PRIOR = 100.0
SEED = 20250301


@dataclass
class Vocabulary:
    """The frequent words by hash, their counts, and the totals of the training texts."""

    words: np.ndarray
    counts: np.ndarray
    texts: int
    tokens: int
    distinct: int
    frequent: int

    @property
    def rare(self) -> int:
        """The symbol of all words that aren't frequent."""
        return self.frequent

    @property
    def end(self) -> int:
        """The symbol of a text's end."""
        return self.frequent + 1

    def rare_total(self) -> int:
        """Tokens and distinct words outside the frequent ones, and one for what is unknown."""
        return (self.tokens - self.texts - int(self.counts.sum())) + (self.distinct - len(self.words) - (self.texts > 0)) + 1


@dataclass
class Model:
    """Probabilities of the first state, of the next state, and per symbol of each state."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray

    def usual(self) -> np.ndarray:
        """How often each state occurs in the long run."""
        return np.linalg.matrix_power(self.move, 1024)[0]


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words and their counts, summed within the task as far as memory is bounded."""
    words, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    for batch in batches:
        new, times = np.unique(hash_words(batch["text"])[0], return_counts=True)
        words, places = np.unique(np.concatenate([words, new]), return_inverse=True)
        counts = np.bincount(places, np.concatenate([counts, times]), len(words)).astype(np.int64)
        if len(words) > PENDING_WORDS:
            yield pa.record_batch([words.view(np.int64), counts], ["word", "n"])
            words, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    yield pa.record_batch([words.view(np.int64), counts], ["word", "n"])


def count_words(texts: DataFrame) -> DataFrame:
    """The count of every distinct word of the column ``text``."""
    return saved(texts.select("text").mapInArrow(_counted, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "word-counts")


def vocabulary(counts: DataFrame, texts: int, frequent: int = FREQUENT) -> Vocabulary:
    """The frequent words and the totals; each text ends with one more token."""
    top = counts.orderBy(F.desc("n"), "word").limit(frequent).toArrow()
    words, n = top["word"].to_numpy().view(np.uint64), top["n"].to_numpy()
    order = np.argsort(words)
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("v")).first()
    return Vocabulary(words[order], n[order], texts, total["n"] + texts, total["v"] + (texts > 0), frequent)


def encode(docs: DataFrame, vocab: Vocabulary) -> DataFrame:
    """Texts as symbols of two bytes, the end included, and the hashes of their rare words; saved for all later passes.

    ``chunk`` numbers texts of about ``CHUNK_TOKENS`` tokens together.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.append(vocab.words, np.uint64(0))
        for batch in batches:
            words, bounds = hash_words(batch["text"])
            place = np.searchsorted(vocab.words, words)
            rare = (known[place] != words) | (place == len(vocab.words))
            symbols = np.insert(np.where(rare, vocab.rare, place).astype(np.uint16), bounds[1:], vocab.end)
            ends = bounds + np.arange(len(bounds))
            rare_ends = np.concatenate([[0], np.cumsum(rare)])[bounds]
            yield pa.record_batch([
                pa.array(batch["row"].to_numpy()[0] + ends[:-1] // CHUNK_TOKENS), batch["doc_id"], batch["held_out"],
                pa.Array.from_buffers(pa.binary(), len(batch), [None, pa.py_buffer((2 * ends).astype(np.int32)), pa.py_buffer(symbols)]),
                pa.ListArray.from_arrays(pa.array(rare_ends.astype(np.int32)), pa.array(words[rare].view(np.int64)))],
                ["chunk", "doc_id", "held_out", "symbols", "rare"])

    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "held_out", "text")
    return saved(rows.mapInArrow(work, "chunk long, doc_id long, held_out boolean, symbols binary, rare array<long>"), "encoded-texts")


def _symbols(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = text_bytes(column)
    return np.frombuffer(data.tobytes(), np.uint16), offsets // 2


@dataclass
class Windows:
    """Stretches of symbols: where each starts, its size, which of its places are its own, and whether a text starts with it."""

    starts: np.ndarray
    sizes: np.ndarray
    own_from: np.ndarray
    own_to: np.ndarray
    opens: np.ndarray

    def __getitem__(self, at) -> Windows:
        return Windows(self.starts[at], self.sizes[at], self.own_from[at], self.own_to[at], self.opens[at])


def windows(ends: np.ndarray, size: int = WINDOW, around: int = AROUND) -> Windows:
    """Windows whose own places cover each text once."""
    per_text = -(-np.diff(ends) // size)
    text = np.repeat(np.arange(len(per_text)), per_text)
    own = ends[text] + size * (np.arange(len(text)) - np.repeat(np.cumsum(per_text) - per_text, per_text))
    starts, own_end = np.maximum(ends[text], own - around), np.minimum(ends[text + 1], own + size)
    return Windows(starts, np.minimum(ends[text + 1], own_end + around) - starts, own - starts, own_end - starts, own == ends[text])


def expected_counts(model: Model, symbols: np.ndarray, at: Windows) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Expected first states and moves of windows, and their own places with the chances of each state there.

    The forward and backward recursion runs over all windows at once.
    """
    at = at[np.argsort(-at.sizes, kind="stable")]
    active = [int(np.searchsorted(-at.sizes, -t, "left")) for t in range(int(at.sizes[0]))]  # windows longer than t
    states = len(model.start)
    moves = np.zeros((states, states))
    forward, seen = [], []
    for t, n in enumerate(active):
        emit = model.emit[symbols[at.starts[:n] + t]]
        now = emit * (forward[-1][:n] @ model.move if t else np.where(at.opens[:, None], model.start, model.usual()))
        scale = now.sum(axis=1, keepdims=True)
        forward.append(now / scale)
        seen.append(emit / scale)
    after = np.ones((0, states))
    places, chances = [], []
    for t in range(len(active) - 1, -1, -1):
        here = np.ones((active[t], states))
        if len(after):
            n = len(after)
            ahead = after * seen[t + 1]
            here[:n] = ahead @ model.move.T
            into_own = (t + 1 >= at.own_from[:n]) & (t + 1 < at.own_to[:n])
            moves += forward[t][:n].T @ (ahead * into_own[:, None]) * model.move
        own = np.flatnonzero((t >= at.own_from[:active[t]]) & (t < at.own_to[:active[t]]))
        chances.append(forward[t][own] * here[own])
        places.append(at.starts[own] + t)
        after = here
    first = (forward[0] * after)[at.opens].sum(axis=0)
    return first, moves, np.concatenate(places), np.concatenate(chances)


def _packed(chances: np.ndarray) -> np.ndarray:
    """Each row's shares of its sum, rounded to ``SHARE_BITS`` and side by side in one number."""
    most = (1 << SHARE_BITS) - 1
    shares = np.rint(chances / np.maximum(chances.sum(axis=1, keepdims=True), 1e-300) * most).astype(np.int64)
    return (shares << (SHARE_BITS * np.arange(chances.shape[1]))).sum(axis=1)


def _unpacked(shares: np.ndarray, states: int) -> np.ndarray:
    parts = shares[:, None] >> (SHARE_BITS * np.arange(states)) & ((1 << SHARE_BITS) - 1)
    return parts / parts.sum(axis=1, keepdims=True).clip(1)


def _summed(parts: DataFrame, key: str, states: int) -> DataFrame:
    """Expected counts per key and state, from each task's ``n`` and ``shares``, which are shuffled as they are."""
    share = [F.shiftright("shares", SHARE_BITS * s).bitwiseAND((1 << SHARE_BITS) - 1) for s in range(states)]
    return (parts.repartition(key).groupBy(key)
            .agg(F.sum("n").alias("n"), *[F.sum(F.col("n") * x / sum(share)).alias(f"s{s}") for s, x in enumerate(share)]))


def train(encoded: DataFrame, vocab: Vocabulary, states: int = STATES, rounds: int = ROUNDS) -> Model:
    """Baum-Welch on all texts that are not held out; the same input in the same partitions gives the same model."""
    average = np.ones(vocab.frequent + 2)
    average[:len(vocab.counts)] += vocab.counts
    average[vocab.rare] += vocab.tokens - vocab.texts - vocab.counts.sum()
    average[vocab.end] += vocab.texts
    average /= average.sum()
    noise = np.exp(np.random.default_rng(SEED).normal(size=(len(average), states)))
    emit = average[:, None] * noise
    model = Model(np.full(states, 1 / states), np.full((states, states), 0.1 / states) + 0.9 * np.eye(states), emit / emit.sum(axis=0))
    texts, singles = encoded.where("NOT held_out").select("symbols"), states * (states + 1)
    for _ in range(rounds):
        def expect(batches: Iterator[pa.RecordBatch], model: Model = model) -> Iterator[pa.RecordBatch]:
            moved, emitted = np.zeros((1 + states, states)), np.zeros(model.emit.shape)
            for batch in batches:
                symbols, ends = _symbols(batch["symbols"])
                every = windows(ends)
                for i in range(0, len(every.starts), BATCH_WINDOWS):
                    first, moves, places, chances = expected_counts(model, symbols, every[i:i + BATCH_WINDOWS])
                    moved += np.concatenate([first[None], moves])
                    for s in range(states):
                        emitted[:, s] += np.bincount(symbols[places], chances[:, s], len(model.emit))
            used = np.flatnonzero(emitted.any(axis=1))
            # First states and moves go one by one, as if they were all in the first state.
            yield pa.record_batch([pa.array(np.concatenate([np.arange(singles), singles + used]), pa.int32()),
                                   pa.array(np.concatenate([moved.ravel(), emitted[used].sum(axis=1)])),
                                   pa.array(np.concatenate([np.ones(singles, np.int64), _packed(emitted[used])]))], ["at", "n", "shares"])

        sums = _summed(texts.mapInArrow(expect, "at int, n double, shares long"), "at", states).toArrow()
        total = np.zeros((singles + len(average), states))
        total[sums["at"].to_numpy()] = np.stack([sums[f"s{s}"].to_numpy() for s in range(states)], axis=1)
        moved = total[:singles, 0].reshape(1 + states, states) + 1
        emit = total[singles:] + PRIOR * average[:, None]
        model = Model(moved[0] / moved[0].sum(), moved[1:] / moved[1:].sum(axis=1, keepdims=True), emit / emit.sum(axis=0))
    return model


def rare_words(encoded: DataFrame, vocab: Vocabulary, model: Model) -> DataFrame:
    """Every rare word of the training texts with its count ``n`` and the ``shares`` of it that were said in each state."""
    states = len(model.start)

    def record(words: np.ndarray, sums: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch([pa.array(words), pa.array(np.rint(sums.sum(axis=1)).astype(np.int64)), pa.array(_packed(sums))], ["word", "n", "shares"])

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, sums = np.zeros(0, np.int64), np.zeros((0, states))
        for batch in batches:
            symbols, ends = _symbols(batch["symbols"])
            hashes, number = batch["rare"].flatten().to_numpy(), np.cumsum(symbols == vocab.rare) - 1
            every = windows(ends)
            new = [(words, sums)]
            for i in range(0, len(every.starts), BATCH_WINDOWS):
                _, _, places, chances = expected_counts(model, symbols, every[i:i + BATCH_WINDOWS])
                rare = symbols[places] == vocab.rare
                new.append((hashes[number[places[rare]]], chances[rare]))
            words, at = np.unique(np.concatenate([w for w, _ in new]), return_inverse=True)
            chances = np.concatenate([c for _, c in new])
            sums = np.stack([np.bincount(at, chances[:, s], len(words)) for s in range(states)], axis=1)
            if len(words) > PENDING_WORDS:
                yield record(words, sums)
                words, sums = words[:0], sums[:0]
        yield record(words, sums)

    found = _summed(encoded.where("NOT held_out").select("symbols", "rare").mapInArrow(expect, "word long, n long, shares long"), "word", states)
    most = (1 << SHARE_BITS) - 1
    packed = sum((F.shiftleft(F.round(F.col(f"s{s}") / F.col("n") * most).cast("long"), SHARE_BITS * s) for s in range(states)), F.lit(0).cast("long"))
    return saved(found.select("word", "n", packed.alias("shares")), "rare-words")


def state_totals(words: DataFrame, states: int) -> np.ndarray:
    """How many rare words were said in each state."""
    share = [F.shiftright("shares", SHARE_BITS * s).bitwiseAND((1 << SHARE_BITS) - 1) for s in range(states)]
    return np.array([x or 0.0 for x in words.agg(*[F.sum(F.col("n") * x / sum(share)) for x in share]).first()])


def among_rare(n: np.ndarray, shares: np.ndarray, totals: np.ndarray, vocab: Vocabulary) -> np.ndarray:
    """The probability of rare words among all rare ones of each state; an unknown word has a count of 0."""
    own = n[:, None] * _unpacked(shares, len(totals)) / np.maximum(totals, 1e-300)
    return (own + MIXED * (n[:, None] + 1) / vocab.rare_total()) / (1 + MIXED)


def log10_likelihood(model: Model, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The exact probability of each whole sequence, by the scaled forward recursion over all sequences at once."""
    sizes = np.diff(ends)
    order = np.argsort(-sizes, kind="stable")
    starts, ordered = ends[:-1][order], -sizes[order]
    total, state = np.zeros(len(sizes)), None
    for t in range(int(sizes.max(initial=0))):
        n = int(np.searchsorted(ordered, -t, "left"))
        now = model.emit[symbols[starts[:n] + t]] * (model.start if state is None else state[:n] @ model.move)
        scale = now.sum(axis=1)
        total[:n] += np.log10(scale)
        state = now / scale[:, None]
    out = np.zeros(len(sizes))
    out[order] = total
    return out


def _looked_up(encoded: DataFrame, words: DataFrame) -> DataFrame:
    """Per chunk of texts the rare words it holds, with their probabilities."""

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunks, hashes = batch["chunk"].to_numpy(), batch["rare"].flatten().to_numpy()
            ends = np.searchsorted(np.repeat(np.arange(len(chunks)), batch["rare"].value_lengths().to_numpy()), np.arange(len(chunks) + 1))
            for chunk in np.unique(chunks):
                mine = np.flatnonzero(chunks == chunk)
                own = np.unique(hashes[ends[mine[0]]:ends[mine[-1] + 1]])  # texts of a chunk stand together
                yield pa.record_batch([pa.array(np.full(len(own), chunk)), pa.array(own)], ["chunk", "word"])

    return encoded.select("chunk", "rare").mapInArrow(distinct, "chunk long, word long").join(words, "word")


def language_model_scores(docs: DataFrame, frequent: int = FREQUENT) -> DataFrame:
    """Score every text by a model of those that are not held out.

    ``docs`` needs ``doc_id``, ``text`` and the boolean ``held_out`` (NULL: false);
    other columns are ignored.  A token is a word or a text's end, so a NULL or
    empty text has one.  Returns one row per row: ``doc_id``, ``held_out``,
    ``n_tokens``, ``n_known`` (tokens that the training texts have),
    ``train_tokens``, ``base_score`` (word frequencies with one added) and
    ``score`` (the hidden Markov model), both log10 probabilities of the text.
    Without training texts, every text is equally unknown.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce("held_out", F.lit(False)).alias("held_out"))
    seen = docs.where("NOT held_out")
    counts = count_words(seen)
    vocab = vocabulary(counts, seen.count(), frequent)
    encoded = encode(docs, vocab)
    model = train(encoded, vocab)
    words = rare_words(encoded, vocab, model)
    totals = state_totals(words, len(model.start))
    everything = vocab.tokens + vocab.distinct + 1

    def score(texts: pa.Table, known: pa.Table) -> pa.Table:
        texts = texts.combine_chunks()
        known = known.sort_by("word")
        hashes = known["word"].to_numpy()
        n = np.append(known["n"].to_numpy(), 0)  # the last is for unknown words
        emit = np.concatenate([model.emit, model.emit[vocab.rare] * among_rare(n, np.append(known["shares"].to_numpy(), 0), totals, vocab)])
        logs = np.zeros(len(model.emit))
        logs[:len(vocab.counts)] = np.log10(vocab.counts + 1)
        logs[vocab.end] = np.log10(vocab.texts + 1)
        logs = np.concatenate([logs, np.log10(n + 1)])
        symbols, ends = _symbols(texts["symbols"].chunk(0))
        symbols, rare = symbols.astype(np.int64), symbols == vocab.rare
        words = texts["rare"].chunk(0).flatten().to_numpy()
        place = np.searchsorted(hashes, words)
        place[np.append(hashes, 0)[place] != words] = len(hashes)
        symbols[rare] = len(model.emit) + place
        unknown = symbols == len(emit) - 1
        if not vocab.texts:
            unknown |= symbols == vocab.end
        sizes = np.diff(ends)
        return pa.table({
            "doc_id": texts["doc_id"], "held_out": texts["held_out"], "n_tokens": sizes,
            "n_known": sizes - np.add.reduceat(unknown, ends[:-1], dtype=np.int64), "train_tokens": np.full(len(sizes), vocab.tokens),
            "base_score": np.add.reduceat(logs[symbols], ends[:-1]) - sizes * np.log10(everything),
            "score": log10_likelihood(Model(model.start, model.move, emit), symbols, ends)})

    return (encoded.groupBy("chunk").cogroup(_looked_up(encoded, words).groupBy("chunk")).applyInArrow(
        score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"))


def document_language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all documents; a seventh of them, by a checksum of their ids, is held out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return language_model_scores(read_table(spark, tables_dir, "documents").withColumn("held_out", held_out))
