"""A recurrent language model over words, scored for whole documents.

Word counts come from all training documents. The most frequent words form classes of equal size;
the others are spread over further classes by their endings and have, inside their class, the
share that their count gives them. A gated recurrent unit predicts the class of the next word and,
for frequent words, the word within its class. It is trained on all words of all training documents,
by backpropagation that is cut off after a window of words. Training has a fixed number of rounds,
each with its share of the documents: these form parts of about equal size, every part goes on from the same
weights, and the weights of all parts are averaged by the number of words behind them. Hashes decide which
documents form a part and in what order, so the model doesn't depend on how a table is cut into files.

Scoring keeps the unit's state from window to window, so a document counts as a whole. The counts of
the most frequent words travel with the model; those of the remaining words, however many the corpus
has, are joined to the documents afterwards.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from copy import deepcopy
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vulntrail.llm.tables import stored

CARRIED_WORDS = 131_072  # words whose counts travel with the model
FREQUENT_CLASSES, CLASS_WORDS = 32, 64
RARE_CLASSES = 32
HIDDEN = 16
WINDOW = 20  # words after which backpropagation is cut off
TRAINING_LANES, SCORING_LANES = 512, 512
FEWER_LANES, LANE_WORDS = 64, 2_000  # above the first number, a lane is only added for so many words
SCORED_STEPS = 50  # words of each lane whose probabilities are worked out together
ROUNDS = 8  # of training, after each of which the weights are averaged
TRAINED_WORDS = 1_000_000  # words, in whole documents, that a task lays out in lanes at a time
PART_WORDS = 2_000_000  # words, on average, of a round's documents that one copy of the weights learns from
AVERAGED_PARTS = 8  # parts whose weights a task averages
COUNTED_WORDS = 3_000_000  # words that a task counts before it passes the counts on
PART_BYTES = 8_000_000  # of text that a task scores at a time
END = ""  # stands for the end of a document


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts, parted by ASCII white space with A-Z as a-z, and how many each text has. Null counts as empty."""
    parts = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    flat, owner = parts.flatten(), pc.list_parent_indices(parts)
    filled = pc.not_equal(flat, "")
    return flat.filter(filled), np.bincount(owner.filter(filled).to_numpy(), minlength=len(texts))


def rare_classes(found: pa.Array) -> np.ndarray:
    """The class of each word outside the frequent ones, from its last two characters."""
    endings = pc.utf8_slice_codeunits(found, -2).dictionary_encode()
    classes = np.array([crc32(e.encode()) % RARE_CLASSES for e in endings.dictionary.to_pylist()], dtype=np.int64)
    return classes[endings.indices.to_numpy()] if len(classes) else classes


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    waiting, size = [], 0

    def passed_on() -> pa.RecordBatch:
        counts = pa.chunked_array(waiting, pa.string()).value_counts()
        return pa.RecordBatch.from_arrays([counts.field("values"), counts.field("counts")], names=["word", "n"])

    for batch in batches:
        waiting += [split_words(batch.column(0))[0], pa.repeat(pa.scalar(END), len(batch))]
        size += len(waiting[-2])
        if size > COUNTED_WORDS:
            yield passed_on()
            waiting, size = [], 0
    yield passed_on()


def word_counts(docs: DataFrame) -> DataFrame:
    """How often each word occurs in all of ``docs``: ``word, n``. The end of a document is the empty word."""
    return docs.select("text").mapInArrow(_counted, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def _class_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = np.zeros((RARE_CLASSES, 2), np.int64)
    for batch in batches:
        classes = rare_classes(batch.column("word"))
        totals[:, 0] += np.bincount(classes, batch.column("n").to_numpy(), RARE_CLASSES).astype(np.int64)
        totals[:, 1] += np.bincount(classes, minlength=RARE_CLASSES)
    yield pa.RecordBatch.from_arrays([pa.array(range(RARE_CLASSES), pa.int32()), pa.array(totals[:, 0]), pa.array(totals[:, 1])], names=["class", "n", "v"])


class Encoded(NamedTuple):
    """Documents as codes, laid end to end, and for each document the sums that need no model."""

    codes: np.ndarray
    sizes: np.ndarray
    known: np.ndarray  # tokens that the lexicon carries
    log_counts: np.ndarray  # sum of log10(count + 1) over those
    log_shares: np.ndarray  # log10 of the shares of rare words in their classes, without the counts of words left
    left: pa.Array  # words that the lexicon doesn't carry


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _log_softmax(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Log shares, and the exponentials and their sums behind them."""
    powers = np.exp(x)  # states are between -1 and 1, so x stays small
    sums = powers @ np.ones((x.shape[1], 1), x.dtype)
    return x - np.log(sums), powers, sums


class Lexicon:
    """Codes of words: a place among the frequent words, or after those a rare class.

    ``carried``: the most frequent words and their counts, the end of a document first.
    ``totals``: for each rare class, all tokens and distinct words whose endings belong there.
    """

    def __init__(self, carried: pa.Array, counts: np.ndarray, totals: np.ndarray):
        self.carried, self.tokens, self.distinct = carried, int(totals[:, 0].sum()), int(totals[:, 1].sum())
        self.frequent = min(len(carried), FREQUENT_CLASSES * CLASS_WORDS)
        self.counts = counts[: self.frequent].astype(np.float64)
        classes = rare_classes(carried)
        rare = totals.astype(np.float64)
        rare[:, 0] -= np.bincount(classes[: self.frequent], self.counts, RARE_CLASSES)
        rare[:, 1] -= np.bincount(classes[: self.frequent], minlength=RARE_CLASSES)
        self.rare_tokens = rare[:, 0]
        self.codes = np.concatenate([np.arange(self.frequent), self.frequent + classes[self.frequent :]]).astype(np.int64)
        # A rare word has the share (count + 1) / (tokens + words + 1) of its class, a frequent one is predicted itself.
        self.log_count = np.log10(counts + 1.0)
        self.log_share = np.where(np.arange(len(counts)) < self.frequent, 0.0, self.log_count)
        self.log_size = np.concatenate([np.zeros(self.frequent), np.log10(rare.sum(axis=1) + 1)])

    def encode(self, texts: pa.Array) -> Encoded:
        """All texts of a batch at once."""
        found, sizes = split_words(texts)
        places = pc.index_in(found, value_set=self.carried).fill_null(-1).to_numpy()
        missing = places < 0
        others = found.filter(pa.array(missing))
        codes = np.empty(len(places), np.int64)
        codes[~missing] = self.codes[places[~missing]]
        codes[missing] = self.frequent + rare_classes(others)
        ends = np.cumsum(sizes)
        left = np.bincount(np.repeat(np.arange(len(sizes)), sizes)[missing], minlength=len(sizes))
        end = 0 if len(self.carried) else -1
        places = np.insert(places, ends, end)
        codes = np.insert(codes, ends, self.codes[0] if len(self.codes) else self.frequent + rare_classes(pa.array([END]))[0])
        sizes = sizes + 1
        starts = np.cumsum(sizes) - sizes
        sums = lambda values: np.add.reduceat(np.where(places < 0, 0.0, values[places]) if len(values) else np.zeros(len(places)), starts)
        words_left = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(left))), pa.int32()), others)
        known = np.add.reduceat((places >= 0).astype(np.int64), starts)
        return Encoded(codes, sizes, known, sums(self.log_count), sums(self.log_share) - np.add.reduceat(self.log_size[codes], starts), words_left)


class RecurrentModel:
    """A gated recurrent unit whose inputs and outputs are the codes of a lexicon."""

    def __init__(self, lexicon: Lexicon, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.frequent = lexicon.frequent
        self.start = self.frequent + RARE_CLASSES  # the input at the beginning of a document
        spread = lambda *shape: (rng.standard_normal(shape) * 0.1).astype(np.float32)
        shares = np.zeros(FREQUENT_CLASSES * CLASS_WORDS)
        shares[: self.frequent] = lexicon.counts
        shares = shares.reshape(FREQUENT_CLASSES, CLASS_WORDS)
        of_classes = np.concatenate([shares.sum(axis=1), lexicon.rare_tokens]) + 1
        present = np.arange(shares.size).reshape(shares.shape) < self.frequent
        in_class = np.where(present, np.log((shares + 1) / (shares + 1).sum(axis=1, keepdims=True)), -30.0)
        self.weights = {
            "input": spread(self.start + 1, 3 * HIDDEN),
            "state": spread(HIDDEN, 3 * HIDDEN) * 3,
            "classes": spread(HIDDEN, FREQUENT_CLASSES + RARE_CLASSES) * 0.1,
            "class_bias": np.log(of_classes / of_classes.sum()).astype(np.float32),
            "words": spread(FREQUENT_CLASSES, HIDDEN, CLASS_WORDS) * 0.1,
            "word_bias": in_class.astype(np.float32),
        }

    def class_of(self, codes: np.ndarray) -> np.ndarray:
        return np.where(codes < self.frequent, codes // CLASS_WORDS, codes - self.frequent + FREQUENT_CLASSES)

    def step(self, given: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, tuple]:
        """The next state, and what the gradient needs. ``given``: the input's weights."""
        pull = state @ self.weights["state"]
        gates = _sigmoid(given[:, : 2 * HIDDEN] + pull[:, : 2 * HIDDEN])
        keep, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
        fresh = np.tanh(given[:, 2 * HIDDEN :] + reset * pull[:, 2 * HIDDEN :])
        return fresh + keep * (state - fresh), (state, keep, reset, fresh, pull[:, 2 * HIDDEN :])

    def log_likelihood(self, states: np.ndarray, codes: np.ndarray, slopes: dict[str, np.ndarray] | None = None):
        """Natural log probability of each code after its state; for rare words, that of the class.

        With ``slopes``, the gradients of the output weights are added there and that of the states is returned too.
        """
        w, classes = self.weights, self.class_of(codes)
        rows = np.arange(len(codes))
        shares, powers, sums = _log_softmax(states @ w["classes"] + w["class_bias"])
        out = shares[rows, classes]
        if slopes is not None:
            missed = powers / -sums
            missed[rows, classes] += 1
            slopes["classes"] += states.T @ missed
            slopes["class_bias"] += missed.sum(axis=0)
            pulled = missed @ w["classes"].T
        order = np.argsort(classes, kind="stable")
        bounds = np.searchsorted(classes[order], np.arange(FREQUENT_CLASSES + 1))
        for c in np.flatnonzero(np.diff(bounds)).tolist():
            at = order[bounds[c] : bounds[c + 1]]
            inside, powers, sums = _log_softmax(states[at] @ w["words"][c] + w["word_bias"][c])
            place = codes[at] - c * CLASS_WORDS
            out[at] += inside[np.arange(len(at)), place]
            if slopes is not None:
                missed = powers / -sums
                missed[np.arange(len(at)), place] += 1
                slopes["words"][c] += states[at].T @ missed
                slopes["word_bias"][c] += missed.sum(axis=0)
                pulled[at] += missed @ w["words"][c].T
        return out if slopes is None else (out, pulled)

    def window(self, codes: np.ndarray, given: np.ndarray, first: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        w, kept, states = self.weights, [], []
        for t in range(codes.shape[1]):
            state, memory = self.step(w["input"][given[:, t]], np.where(first[:, t, None], 0, state))
            kept.append(memory)
            states.append(state)
        slopes = {k: np.zeros_like(v) for k, v in w.items()}
        _, pulled = self.log_likelihood(np.concatenate(states), codes.T.ravel(), slopes)
        pulled = pulled.reshape(len(states), *state.shape)
        back, inputs = np.zeros_like(state), np.empty((len(states), len(state), 3 * HIDDEN), np.float32)
        for t in range(len(states) - 1, -1, -1):
            before, keep, reset, fresh, pull = kept[t]
            back = back + pulled[t]
            d_fresh = back * (1 - keep) * (1 - fresh * fresh)
            d_keep = back * (before - fresh) * keep * (1 - keep)
            d_reset = d_fresh * pull * reset * (1 - reset)
            inputs[t] = np.concatenate([d_keep, d_reset, d_fresh], axis=1)
            d_pull = np.concatenate([d_keep, d_reset, d_fresh * reset], axis=1)
            slopes["state"] += before.T @ d_pull
            back = np.where(first[:, t, None], 0, back * keep + d_pull @ w["state"].T)
        order = np.argsort(given.T, axis=None, kind="stable")
        found, starts = np.unique(given.T.ravel()[order], return_index=True)
        slopes["input"][found] = np.add.reduceat(inputs.reshape(-1, 3 * HIDDEN)[order], starts)
        return state, slopes

    def score(self, codes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Natural log probability of each document, its state carried to its end.

        ``codes``: those of all documents, end to end. The documents are laid out anew in lanes of
        about equal length, which advance together.
        """
        starts = np.cumsum(sizes) - sizes
        lanes = [(0, i) for i in range(min(SCORING_LANES, len(sizes)))]
        members: list[list[int]] = [[] for _ in lanes]
        for d in np.argsort(-sizes, kind="stable").tolist():
            length, lane = heapq.heappop(lanes)
            members[lane].append(d)
            heapq.heappush(lanes, (length + int(sizes[d]), lane))
        lengths = np.array([sum(sizes[m]) for m in members])
        members = [members[i] for i in np.argsort(-lengths, kind="stable")]
        order = [d for m in members for d in m]
        lengths = np.sort(lengths)[::-1]
        begins = np.cumsum(lengths) - lengths
        codes, owner = np.concatenate([codes[starts[d] : starts[d] + sizes[d]] for d in order]), np.repeat(order, sizes[order])
        first = np.concatenate(([True], owner[1:] != owner[:-1]))
        given = np.where(first, self.start, np.concatenate(([self.start], codes[:-1])))
        total = np.zeros(len(sizes))
        state = np.zeros((len(lengths), HIDDEN), np.float32)
        for at in range(0, int(lengths[0]), SCORED_STEPS):
            states, places = [], []
            for t in range(at, min(at + SCORED_STEPS, int(lengths[0]))):
                active = int(np.searchsorted(-lengths, -t))
                place = begins[:active] + t
                state, _ = self.step(self.weights["input"][given[place]], np.where(first[place, None], 0, state[:active]))
                states.append(state)
                places.append(place)
            place = np.concatenate(places)
            total += np.bincount(owner[place], self.log_likelihood(np.concatenate(states), codes[place]), len(total))
        return total


class Training:
    """A model in training, with the running means of its gradients and of their squares."""

    def __init__(self, model: RecurrentModel):
        self.model = model
        self.mean, self.square = ({k: np.zeros_like(v) for k, v in model.weights.items()} for _ in range(2))
        self.filled = np.zeros(2, np.float32)  # how far both running means have left their zeros at the start

    def _arrays(self) -> list[np.ndarray]:
        return [*self.model.weights.values(), *self.mean.values(), *self.square.values(), self.filled]

    def packed(self) -> np.ndarray:
        """All numbers of the training in one array, which can be averaged with those of others."""
        return np.concatenate([a.ravel() for a in self._arrays()])

    def resume(self, packed: np.ndarray) -> None:
        """Go on from an array like that of ``packed``."""
        arrays = self._arrays()
        for a, part in zip(arrays, np.split(packed, np.cumsum([a.size for a in arrays])[:-1])):
            a[...] = part.reshape(a.shape)

    def learn(self, documents: list[np.ndarray], rate: float) -> None:
        """Train on the codes of documents, laid end to end in lanes that are read side by side.

        Every word is read once. Lanes differ by one word at most; where one begins inside a
        document, the state starts anew.
        """
        codes = np.concatenate(documents).astype(np.int64)
        first = np.zeros(len(codes), bool)
        first[np.cumsum([0, *map(len, documents[:-1])])] = True
        given = np.where(first, self.model.start, np.concatenate(([self.model.start], codes[:-1])))
        lanes = min(TRAINING_LANES, max(FEWER_LANES, len(codes) // LANE_WORDS), max(1, len(codes) // WINDOW))
        length, longer = divmod(len(codes), lanes)
        begins = np.arange(lanes) * length + np.minimum(np.arange(lanes), longer)
        state = np.zeros((lanes, HIDDEN), np.float32)
        for at in range(0, length, WINDOW):
            place = begins[:, None] + np.arange(at, min(at + WINDOW, length))
            state, slopes = self.model.window(codes[place], given[place], first[place], state)
            self._follow(slopes, lanes * WINDOW, rate)
        if longer:
            place = begins[:longer, None] + length
            self._follow(self.model.window(codes[place], given[place], first[place], state[:longer])[1], lanes * WINDOW, rate)

    def _follow(self, slopes: dict[str, np.ndarray], words: int, rate: float) -> None:
        self.filled += np.array([0.1, 0.01], np.float32) * (1 - self.filled)
        for k, slope in slopes.items():
            slope /= words
            self.mean[k] += 0.1 * (slope - self.mean[k])
            self.square[k] += 0.01 * (slope * slope - self.square[k])
            self.model.weights[k] += rate * (self.mean[k] / self.filled[0]) / (np.sqrt(self.square[k] / self.filled[1]) + 1e-6)


def _most_frequent(counts: DataFrame) -> pd.DataFrame:
    """At most ``CARRIED_WORDS`` words, the end of a document first, then by frequency.

    Counts are first graded by their logarithm; whole grades are taken as long as they fit.
    """
    grade = F.floor(8 * F.log2("n"))
    left, least = CARRIED_WORDS - 1, float("inf")
    for r in sorted(counts.groupBy(grade.alias("grade")).count().collect(), reverse=True):
        left -= r["count"]
        if left < 0:
            break
        least = r["grade"]
    found = counts.filter((F.col("word") == END) | (grade >= least)).toPandas()
    return found.assign(other=found["word"] != END, rank=-found["n"]).sort_values(["other", "rank", "word"], ignore_index=True)


def _coded(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """The codes of each document as 16-bit integers, and a hash of it that decides when it is read: ``key, codes``."""
    carried = docs.sparkSession.sparkContext.broadcast(lexicon)

    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _parts(batch):
                found = carried.value.encode(part.column("text"))
                documents = np.split(found.codes.astype(np.int16), np.cumsum(found.sizes)[:-1])
                yield pa.RecordBatch.from_arrays([part.column("key"), pa.array([d.tobytes() for d in documents], pa.binary())], names=["key", "codes"])

    return docs.select(F.xxhash64("doc_id", "text").alias("key"), "text").mapInArrow(codes, "key bigint, codes binary")


_WEIGHTS = "part int, words bigint, packed binary"  # what a part made of the weights, and its number of words


def _weights(part: int, words: int, packed: np.ndarray) -> pa.RecordBatch:
    numbers = pa.array([packed.astype(np.float32).tobytes()], pa.binary())
    return pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([words]), numbers], names=["part", "words", "packed"])


def _averaged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    part, words, total = 0, 0, np.zeros(1)
    for batch in batches:
        for part, n, packed in zip(batch.column("part").to_pylist(), batch.column("words").to_pylist(), batch.column("packed")):
            words, total = words + n, total + n * np.frombuffer(packed.as_buffer(), np.float32).astype(np.float64)
    if words:
        yield _weights(part, words, total / words)


def _train_round(coded: DataFrame, parts: int, training: Training, rate: float) -> None:
    """Go on with the average of what all parts make of ``training``, each with its own documents.

    ``coded``: ``part, key, codes``. The weights are averaged in a tree, always in the same order.
    """
    carried = coded.sparkSession.sparkContext.broadcast(training)

    def learnt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, part, words, waiting, size = deepcopy(carried.value), 0, 0, [], 0
        for batch in batches:
            for part, codes in zip(batch.column("part").to_pylist(), batch.column("codes")):
                waiting.append(np.frombuffer(codes.as_buffer(), np.int16))
                size += len(waiting[-1])
                if size >= TRAINED_WORDS:
                    own.learn(waiting, rate)
                    words, waiting, size = words + size, [], 0
        if waiting:
            own.learn(waiting, rate)
            words += size
        if words:
            yield _weights(part, words, own.packed())

    weights = coded.repartitionById(parts, F.col("part")).sortWithinPartitions("key", "codes").mapInArrow(learnt, _WEIGHTS)
    while parts > 1:
        parts = -(-parts // AVERAGED_PARTS)
        placed = weights.withColumnRenamed("part", "place").withColumn("part", F.floor(F.col("place") / AVERAGED_PARTS).cast("int"))
        weights = placed.repartitionById(parts, F.col("part")).sortWithinPartitions("place").mapInArrow(_averaged, _WEIGHTS)
    for r in weights.collect():  # one row, or none without documents
        training.resume(np.frombuffer(r["packed"], np.float32))


def fit_language_model(docs: DataFrame, counts: DataFrame) -> tuple[Lexicon, RecurrentModel]:
    """The lexicon of ``counts`` (``word, n``, of all training documents) and a unit trained on all of ``docs``."""
    carried = _most_frequent(counts)
    by_class = counts.mapInArrow(_class_totals, "class int, n bigint, v bigint").groupBy("class").agg(F.sum("n").alias("n"), F.sum("v").alias("v"))
    totals = np.zeros((RARE_CLASSES, 2), np.int64)
    for r in by_class.collect():
        totals[r["class"]] = r["n"], r["v"]
    lexicon = Lexicon(pa.array(carried["word"], pa.string()), carried["n"].to_numpy(np.int64), totals)
    parts = max(1, round(lexicon.tokens / (ROUNDS * PART_WORDS)))
    places = {"round": F.pmod("key", F.lit(ROUNDS)).cast("int"), "part": F.pmod(F.shiftright("key", 8), F.lit(parts)).cast("int")}
    coded, training = stored(_coded(docs, lexicon).withColumns(places), "coded", ["round"]), Training(RecurrentModel(lexicon))
    for turn in range(ROUNDS):
        _train_round(coded.filter(F.col("round") == turn).drop("round"), parts, training, 0.01 * (1 - 0.9 * turn / ROUNDS))
    return lexicon, training.model


def scored_documents(docs: DataFrame, counts: DataFrame, lexicon: Lexicon, model: RecurrentModel) -> DataFrame:
    """Each row of ``docs`` with its log10 probabilities: ``doc_id, n_tokens, n_known, base_score, score``.

    ``base_score`` is that of a unigram model with one added to every count, ``score`` that of the
    recurrent model. ``n_known`` are the tokens that occur in ``counts``. Repeated rows stay.
    """
    carried = docs.sparkSession.sparkContext.broadcast((lexicon, model))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon, model = carried.value
        for batch in batches:
            for part in _parts(batch):
                x = lexicon.encode(part.column("text"))
                likely = model.score(x.codes, x.sizes) / np.log(10) + x.log_shares
                columns = [part.column("doc_id"), *map(pa.array, (x.sizes, x.known, x.log_counts, likely)), x.left]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_tokens", "known", "log_counts", "likely", "left"])

    schema = "doc_id bigint, n_tokens bigint, known bigint, log_counts double, likely double, left array<string>"
    rows = stored(docs.select("doc_id", "text").mapInArrow(scored, schema).withColumn("row", F.monotonically_increasing_id()), "scored")
    left = rows.select("row", F.explode("left").alias("word")).join(counts, "word")
    sums = left.groupBy("row").agg(F.count("n").alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("log_more"))
    log_more = F.coalesce("log_more", F.lit(0.0))
    return rows.drop("left").join(sums, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        (F.col("log_counts") + log_more - F.col("n_tokens") * float(np.log10(lexicon.tokens + lexicon.distinct + 1))).alias("base_score"),
        (F.col("likely") + log_more).alias("score"),
    )


def _parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch in parts of about ``PART_BYTES`` of text, or one longer text."""
    ends = np.cumsum(pc.binary_length(batch.column("text")).fill_null(0).to_numpy()) // PART_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(ends)) + 1).tolist(), len(batch)]
    for start, end in zip(cuts, cuts[1:]):
        if end > start:
            yield batch.slice(start, end - start)
