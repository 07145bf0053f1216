"""A hidden Markov language model of words: training by Baum-Welch, and exact scores of whole texts.

Tokens are words between ASCII white space, A-Z counting as a-z, and one end
token for each text. Word counts cover all training texts. The model's latent
states emit symbols. Words with at least one in `COUNT_SHARE` of all occurrences
have a symbol of their own, and the tasks know their counts. Rarer ones are dealt to
`SHARED` symbols by their hashes; inside such a symbol, a word's probability
follows its count, which a join finds, as the vocabulary grows with the corpus.

Each round of Baum-Welch goes over all training texts: tasks sum the expected
counts of what they read, and Spark adds them up. Long texts are cut into runs
of `RUN` tokens, which bounds the memory. The runs' transfer matrices tell what
the states are at the cuts, so the counts are those of whole texts.

A text's score is the scaled forward recursion over its whole sequence, plus
the parts of its rarer words.

Defined results: null text counts as empty and has only its end token; words
never seen have the probability of a count of 0.1; without training texts all
tokens count as unseen; repeated rows are scored each; an empty table gives an
empty result; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.llm.common import WordHasher, not_white_space, slices, stored

STATES, ROUNDS = 8, 6
#: Words with at least one in so many of all occurrences are sent to the tasks with their counts, and have their own symbols.
COUNT_SHARE = 1 << 21
#: Symbols of the other words, a power of two.
SHARED = 1 << 12
RUN = 1024
#: Tokens that a task trains on at a time (or those of its longest text).
HELD = 1 << 19
END = np.uint64(1)
SMALL = 0.1


class Counts(NamedTuple):
    """Word counts of the training texts: sums, the most frequent words sorted by hash, and what the shared symbols hold."""

    total: int
    distinct: int
    names: np.ndarray
    times: np.ndarray
    shared_times: np.ndarray
    shared_words: np.ndarray

    @property
    def unit(self) -> float:
        """What a count is divided by to give a smoothed probability."""
        return self.total + SMALL * (self.distinct + 1)

    @property
    def shared_units(self) -> np.ndarray:
        """The same among the words of each shared symbol."""
        return self.shared_times + SMALL * (self.shared_words + 1)

    @property
    def symbol_times(self) -> np.ndarray:
        return np.concatenate([self.shared_times, self.times])


class Model(NamedTuple):
    start: np.ndarray
    moves: np.ndarray
    emits: np.ndarray  # a row for each symbol


def count_words(texts: DataFrame) -> DataFrame:
    """Rows (word, n) of `texts` (text); words are named by 64-bit hashes."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, waiting, held = WordHasher(not_white_space()), [], 0

        def summed() -> pa.RecordBatch:
            words, n = np.unique(np.concatenate(waiting), return_counts=True)
            return pa.RecordBatch.from_pydict({"word": words.view(np.int64), "n": n.astype(np.int64)})

        for batch in batches:
            for first, end, data, offsets in slices(batch.column("text")):
                waiting += [hasher(data, offsets)[0], np.full(end - first, END)]
                held += len(waiting[-2]) + end - first
                if held > 4_000_000:
                    yield summed()
                    waiting.clear()
                    held = 0
        if waiting:
            yield summed()

    return texts.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def summarise_counts(counts: DataFrame) -> Counts:
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    is_frequent = F.col("n") * COUNT_SHARE >= total
    top = counts.where(is_frequent).toArrow()
    names, times = top.column("word").to_numpy().view(np.uint64), top.column("n").to_numpy()
    order = np.argsort(names)
    shared = np.zeros((2, SHARED), np.int64)
    for symbol, n, words in counts.where(~is_frequent).groupBy(F.pmod("word", F.lit(SHARED))).agg(F.sum("n"), F.count("*")).toLocalIterator():
        shared[:, symbol] = n, words
    return Counts(total, distinct, names[order], times[order], *shared)


def _encoded(docs: DataFrame, shared) -> DataFrame:
    """Each text's symbols, the sums over its frequent words and over its other words' symbols, and these other words."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, counts = WordHasher(not_white_space()), shared.value
        logs, units = np.log10(counts.times + SMALL), np.log10(counts.shared_units)
        for batch in batches:
            for first, end, data, offsets in slices(batch.column("text")):
                words, ends = hasher(data, offsets)
                words = np.insert(words, ends[1:], END)
                ends = ends + np.arange(len(ends))
                at = np.minimum(np.searchsorted(counts.names, words), max(len(counts.names) - 1, 0))
                known = counts.names[at] == words if len(counts.names) else np.zeros(len(words), bool)
                place = (words % np.uint64(SHARED)).astype(np.int64)
                symbols = np.where(known, at + SHARED, place).astype(np.uint32)
                log = np.where(known, logs[at], 0.0) if len(counts.names) else np.zeros(len(words))
                sums = lambda x: np.add.reduceat(x, ends[:-1])
                cut = lambda x: pa.array([x[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:], strict=True)], pa.binary())
                others = [words[a:b][~known[a:b]].tobytes() for a, b in zip(ends[:-1], ends[1:], strict=True)]
                part = batch.slice(first, end - first)
                yield pa.RecordBatch.from_arrays(
                    [part.column("row"), part.column("id"), part.column("train"), np.diff(ends),
                     sums(known.astype(np.int64)), sums(log), sums(np.where(known, 0.0, units[place])), cut(symbols), pa.array(others, pa.binary())],
                    ["row", "id", "train", "n_tokens", "n_known", "log_sum", "shared_units", "symbols", "others"])

    id_type = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(encode, (
        f"row long, id {id_type}, train boolean, n_tokens long, n_known long, log_sum double, shared_units double, "
        "symbols binary, others binary"))


def first_model(counts: Counts, states: int = STATES) -> Model:
    """States that last, with the words' overall frequencies, each weighed by a fixed random factor."""
    rng = np.random.default_rng(7)
    emits = (counts.symbol_times + SMALL)[:, None] * rng.uniform(0.2, 1.8, (len(counts.symbol_times), states))
    moves = np.full((states, states), 0.1 / states) + 0.9 * np.eye(states)
    return Model(np.full(states, 1 / states), moves, emits / emits.sum(0))


def _table(runs: list[np.ndarray]) -> tuple[np.ndarray, list[int]]:
    """Runs as columns, the longest first, and how many of them are longer than each place."""
    sizes = np.array([len(r) for r in runs])
    table = np.zeros((sizes[0], len(runs)), np.int64)
    for k, r in enumerate(runs):
        table[: len(r), k] = r
    return table, [int(np.searchsorted(-sizes, -t, "left")) for t in range(sizes[0])]


def _transfers(runs: list[np.ndarray], model: Model) -> np.ndarray:
    """For each run (the longest first): the weight of all paths from each state at its first token to each at its last, scaled."""
    table, alive = _table(runs)
    now = np.eye(len(model.start), dtype=model.emits.dtype) * model.emits[table[0]][:, None]
    for t, n in enumerate(alive[1:], 1):
        step = now[:n] @ model.moves * model.emits[table[t, :n]][:, None]
        now[:n] = step / step.sum((1, 2), keepdims=True)
    return now


def _at_cuts(runs: list[np.ndarray], is_first: np.ndarray, model: Model) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For runs that follow each other in their texts: chances of the states before each run, weights of what comes after it, and moves at the cuts."""
    states, n = len(model.start), len(runs)
    before, after, moves = np.tile(model.start, (n, 1)), np.ones((n, states), model.start.dtype), np.zeros_like(model.moves)
    is_last = np.append(is_first[1:], True)
    cut = np.flatnonzero(~(is_first & is_last))
    cut = cut[np.argsort([-len(runs[k]) for k in cut], kind="stable")]
    transfer, ends = {}, {}
    for a in range(0, len(cut), HELD // RUN):
        part = cut[a : a + HELD // RUN]
        transfer |= zip(part.tolist(), _transfers([runs[k] for k in part], model), strict=True)
    for k in sorted(transfer):
        if not is_first[k]:
            before[k] = ends[k - 1] @ model.moves
        end = before[k] @ transfer[k]
        ends[k] = end / end.sum()
    for k in sorted(transfer, reverse=True):
        if not is_first[k]:
            enter = transfer[k] @ after[k]
            enter = enter / (ends[k - 1] @ model.moves @ enter)
            after[k - 1] = model.moves @ enter
            moves += np.outer(ends[k - 1], enter)
    return before, after, moves


def expected_counts(texts: list[np.ndarray], model: Model) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Baum-Welch counts of starts, moves and emissions over whole sequences of symbols, all at once."""
    runs = [text[a : a + RUN] for text in texts for a in range(0, len(text), RUN)]
    is_first = np.array([a == 0 for text in texts for a in range(0, len(text), RUN)])
    before, after, cut_moves = _at_cuts(runs, is_first, model)
    order = sorted(range(len(runs)), key=lambda k: -len(runs[k]))
    starts, moves, emits = np.zeros(len(model.start)), cut_moves * model.moves, np.zeros(model.emits.shape)
    at = 0
    while at < len(order):
        part = order[at : at + max(1, HELD // len(runs[order[at]]))]
        at += len(part)
        first, inner, symbols, weights = _run_counts([runs[k] for k in part], before[part], after[part], model)
        starts += first[is_first[part]].sum(0)
        moves += inner
        emits += np.stack([np.bincount(symbols, weights[:, k], len(emits)) for k in range(len(starts))], 1)
    return starts, moves, emits


def _run_counts(runs: list[np.ndarray], before: np.ndarray, after: np.ndarray, model: Model) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For runs, the longest first: chances of the states at their first tokens, moves inside them, and all symbols with the chances of their states."""
    table, alive = _table(runs)
    forward, scale, now = [], [], before
    for t, n in enumerate(alive):
        now = (now[:n] @ model.moves if t else now[:n]) * model.emits[table[t, :n]]
        scale.append(now.sum(1, keepdims=True))
        now = now / scale[-1]
        forward.append(now)
    moves, weights = np.zeros_like(model.moves), [np.zeros(0)] * len(alive)
    later = np.zeros((0, len(model.start)), before.dtype)
    for t in range(len(alive) - 1, -1, -1):
        back = after[: alive[t]].copy()
        if len(later):
            back[: len(later)] = later @ model.moves.T
            moves += forward[t][: len(later)].T @ later
        weights[t] = forward[t] * back
        later = back * model.emits[table[t, : alive[t]]] / scale[t]
    return weights[0], moves * model.moves, np.concatenate([table[t, :n] for t, n in enumerate(alive)]), np.concatenate(weights)


def train_round(encoded: DataFrame, model: Model) -> Model:
    """The model after one round of Baum-Welch over all training texts."""
    shared, states = encoded.sparkSession.sparkContext.broadcast(model), len(model.start)
    names = [f"s{k}" for k in range(states)]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        own = Model(*(x.astype(np.float32) for x in own))
        sums = [np.zeros(states), np.zeros((states, states)), np.zeros((len(own.emits), states))]
        texts: list[np.ndarray] = []

        def add() -> None:
            for total, part in zip(sums, expected_counts(texts, own), strict=True):
                total += part
            texts.clear()

        held = 0
        for batch in batches:
            for x in batch.column("symbols"):
                texts.append(np.frombuffer(x.as_buffer(), np.uint32))
                held += len(texts[-1])
                if held >= HELD:
                    add()
                    held = 0
        if texts:
            add()
        # Starts and moves go as rows below 0.
        rows = np.concatenate([sums[0][None], sums[1], sums[2]])
        index = np.arange(len(rows)) - states - 1
        used = rows.any(1)
        yield pa.RecordBatch.from_arrays([pa.array(index[used]), *(pa.array(rows[used, k].astype(np.float32)) for k in range(states))], ["symbol", *names])

    parts = encoded.where("train").select("symbols").mapInArrow(count, "symbol long, " + ", ".join(f"{n} float" for n in names))
    total = parts.groupBy("symbol").agg(*(F.sum(n).alias(n) for n in names)).toArrow()
    sums = np.zeros((states + 1 + len(model.emits), states))
    sums[total.column("symbol").to_numpy() + states + 1] = np.stack([total.column(n).to_numpy() for n in names], 1)
    start, moves, emits = sums[0] + 1, sums[1 : states + 1] + 1, sums[states + 1 :]
    overall = emits.sum(1) + SMALL
    emits = emits + overall[:, None] / overall.sum() * 100 + SMALL / states
    return Model(start / start.sum(), moves / moves.sum(1, keepdims=True), emits / emits.sum(0))


def log_likelihoods(sequences: list[np.ndarray], model: Model) -> np.ndarray:
    """log10 of the exact probability of each whole sequence, by the scaled forward recursion."""
    order = sorted(range(len(sequences)), key=lambda k: -len(sequences[k]))
    sizes = np.array([len(sequences[k]) for k in order])
    flat, starts = np.concatenate([sequences[k] for k in order]), np.cumsum(sizes) - sizes
    out, now, n = np.zeros(len(order)), np.broadcast_to(model.start, (len(order), len(model.start))), len(order)
    for t in range(int(sizes[0])):
        while sizes[n - 1] <= t:
            n -= 1
        now = (now[:n] @ model.moves if t else now[:n]) * model.emits[flat[starts[:n] + t]]
        scale = now.sum(1)
        out[:n] += np.log10(scale)
        now = now / scale[:, None]
    back = np.empty_like(out)
    back[order] = out
    return back


def _scored(encoded: DataFrame, model: Model) -> DataFrame:
    shared = encoded.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = log_likelihoods([np.frombuffer(x.as_buffer(), np.uint32) for x in batch.column("symbols")], shared.value) if batch.num_rows else []
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(found, pa.float64())], [*batch.schema.names[:-1], "symbol_score"])

    rest = encoded.drop("others", "symbols")
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rest.schema)
    return encoded.select(*rest.columns, "symbols").mapInArrow(score, f"{fields}, symbol_score double")


def _other_words(encoded: DataFrame) -> DataFrame:
    """Rows (row, word, times) for the words whose counts the tasks don't have."""

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(np.frombuffer(x.as_buffer(), np.int64), return_counts=True) for x in batch.column("others")]
            if found:
                yield pa.RecordBatch.from_pydict({
                    "row": np.repeat(batch.column("row").to_numpy(), [len(w) for w, _ in found]),
                    "word": np.concatenate([w for w, _ in found]), "times": np.concatenate([n for _, n in found]).astype(np.int32)})

    return encoded.select("row", "others").mapInArrow(explode, "row long, word long, times int")


def score_texts(docs: DataFrame, train_col: str, id_col: str = "doc_id", text_col: str = "text", rounds: int = ROUNDS, states: int = STATES) -> DataFrame:
    """Scores all of `docs` with a model of those for which `train_col` is true.

    Returns the id, n_tokens, n_known (tokens seen in training), train_tokens,
    base_score (log10 probability by word counts alone) and score (by the model).
    """
    texts = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.coalesce(F.col(train_col), F.lit(False)).alias("train"), F.col(text_col).alias("text"))
    words = stored(count_words(texts.where("train")))
    counts = summarise_counts(words)
    encoded = stored(_encoded(texts, docs.sparkSession.sparkContext.broadcast(counts)))
    model = first_model(counts, states)
    for _ in range(rounds):
        model = train_round(encoded, model)

    rare = words.where(F.col("n") * COUNT_SHARE < counts.total)
    log = F.log10(F.coalesce("n", F.lit(0)) + F.lit(SMALL))
    others = (
        _other_words(encoded).join(rare, "word", "left")
        .groupBy("row").agg(F.sum(F.col("times") * log).alias("other_log_sum"), F.sum(F.when(F.col("n").isNotNull(), F.col("times"))).alias("other_known")))
    more = F.coalesce("other_log_sum", F.lit(0.0))
    return _scored(encoded, model).join(others, "row", "left").select(
        F.col("id").alias(id_col), "n_tokens", (F.col("n_known") + F.coalesce("other_known", F.lit(0))).alias("n_known"),
        F.lit(counts.total).cast("long").alias("train_tokens"),
        (F.col("log_sum") + more - F.col("n_tokens") * F.lit(float(np.log10(counts.unit)))).alias("base_score"),
        (F.col("symbol_score") + more - F.col("shared_units")).alias("score"))
