"""Log-likelihood of whole documents under a recurrent language model learned from the corpus.

Two things are learned from the training documents.  Word counts cover every word of every
one of them.  A gated recurrent network tells how the text so far shifts the chances: it
predicts frequent words one by one, and of the others only the group.  It learns from every
document too: all tasks go on from the same first weights, each with its own documents, and the
mean of what they learned is kept.
Within a group a word has its share of the counts, and the group of the rarest words keeps a
share for words never seen, so the probabilities of all possible next words sum to 1.

Frequent words are looked up in a dictionary of bounded size that every task holds.  The
remaining words of each document are joined to the counts, so the vocabulary may outgrow any
single machine.
"""

from __future__ import annotations

import copy
import pickle
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.recurrent import GatedNetwork
from quarry.llm.storage import stored
from quarry.sources.tables import read_table

END = b""  # stands for the end of a document, which is counted and predicted like a word
# Different words a task counts before it hands its counts on.
_HELD_WORDS = 300_000
# Bytes of text that are read together.  The network reads many documents side by side, and the
# longest of few would leave it only a few at a time.
_CHUNK_BYTES = 20_000_000
# Parts in which the weights of all tasks are averaged.
_WEIGHT_PARTS = 64
# Longer words are never held in the dictionary, which bounds its size in bytes.
_LONGEST_HELD = 64
# Groups of the words that are not predicted by themselves; the last holds those outside the dictionary.
_GROUPS = 4


def document_tokens(text: str | None) -> list[bytes]:
    """Words between ASCII white space with A-Z in lower case, and the end."""
    words = (text or "").encode().lower().split()
    words.append(END)
    return words


def all_tokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The ``document_tokens`` of every text, one after the other, and where those of each text end."""
    lower = pc.ascii_lower(pc.fill_null(texts, ""))
    # Nothing follows the last white space, which is what stands for the end.
    parts = pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(pc.binary_join_element_wise(lower, "", " ")))
    return pc.list_flatten(parts).cast(pa.binary()), np.cumsum(pc.list_value_length(parts).to_numpy())


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` (as UTF-8) and its number of occurrences ``n``, ends included."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = pa.table({"word": pa.array([], pa.binary()), "n": pa.array([], pa.int64())})
        for batch in batches:
            for chunk in _chunks(batch.column(0)):
                words, n = pc.value_counts(all_tokens(batch.column(0).slice(int(chunk[0]), len(chunk)))[0]).flatten()
                both = pa.concat_tables([held, pa.table({"word": words, "n": n})])
                held = both.group_by("word", use_threads=False).aggregate([("n", "sum")]).rename_columns(["word", "n"])
                if len(held) > _HELD_WORDS:
                    yield from held.to_batches()
                    held = held.slice(0, 0)
        yield from held.to_batches()

    return docs.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _frequent_words(counts: DataFrame, at_most: int) -> tuple[list[bytes], np.ndarray]:
    """All words above some count, which is as low as ``at_most`` words allow, and their counts.

    Words that occur once are left out: how often they come up tells how often new ones will.
    """
    size = F.floor(F.log2("n") * 8).cast("int")
    short = counts.filter((F.octet_length("word") <= _LONGEST_HELD) & (F.col("n") > 1))
    sizes = sorted((r[0], r[1]) for r in short.groupBy(size).count().collect())  # some hundred rows
    total, least = 0, None
    for level, n in reversed(sizes):
        total += n
        if total > at_most:
            break
        least = level
    if least is None:
        return [], np.empty(0)
    found = short.filter(size >= least).toArrow()
    words, n = found.column(0).to_pylist(), found.column(1).to_numpy()
    order = sorted(range(len(words)), key=lambda i: (-n[i], words[i]))
    return [words[i] for i in order], n[order].astype(float)


class DocumentModel:
    """What every task needs to score documents, of bounded size."""

    def __init__(self, words: list[bytes], counts: np.ndarray, n_words: int, n_tokens: int, predicted: int):
        """``words`` are the frequent ones with their ``counts``; ``n_words`` and ``n_tokens``
        are the different words and all tokens of the training documents."""
        self.words = pa.array(words, pa.binary())
        self.n_words, self.n_tokens = n_words, n_tokens
        predicted = min(predicted, len(words))
        rank = np.arange(len(words))
        beyond = np.log2(np.maximum(rank, 1) / max(predicted, 1)) // 2
        # The last symbol stands for all words outside the dictionary.
        self.symbol = np.append(np.where(rank < predicted, rank, predicted + np.clip(beyond, 0, _GROUPS - 2)),
                                predicted + _GROUPS - 1).astype(np.int32)
        rare = (n_tokens - counts.sum(), n_words - len(words))
        self.rare_total = float(sum(rare) + 1)
        totals = np.bincount(self.symbol[:-1], counts, predicted + _GROUPS)
        # Log10 of a held word's share of its group; a predicted word is all of its group.
        self.share = np.append(np.log10(counts / totals[self.symbol[:-1]]), 0.0)
        self.log_counts = np.append(np.log10(counts + 1), 0.0)
        totals[-1] = rare[0] + 1
        self.network = GatedNetwork(totals, _GROUPS, hidden=24)

    @property
    def number(self) -> dict[bytes, int]:
        """The number of each word of the dictionary."""
        return {word: i for i, word in enumerate(self.words.to_pylist())}

    def numbers(self, tokens: list[bytes] | pa.Array) -> np.ndarray:
        """The dictionary number of each token, the last one for words outside."""
        tokens = pa.array(tokens, pa.binary()) if isinstance(tokens, list) else tokens
        return pc.fill_null(pc.index_in(tokens, value_set=self.words), len(self.words)).to_numpy()

    def symbols(self, texts: pa.Array) -> list[np.ndarray]:
        """What the network reads of each text."""
        tokens, ends = all_tokens(texts)
        return np.split(self.symbol[self.numbers(tokens)], ends[:-1]) if len(texts) else []

    def fit(self, texts: list[str | None], tokens: int = 1_500_000) -> None:
        """Train on ``texts``, up to five times over if they have fewer than ``tokens`` tokens."""
        symbols = self.symbols(pa.array(texts, pa.string()))
        for _ in range(min(5, tokens // max(sum(map(len, symbols)), 1)) or 1 if symbols else 0):
            self.network.fit(symbols)

    def score(self, texts: list[str | None] | pa.Array) -> Iterator[tuple]:
        """Per text: tokens, known ones, sum of log10(count + 1), log10 probability, and the words
        outside the dictionary with their occurrences, which are missing from the sums."""
        tokens, ends = all_tokens(pa.array(texts, pa.string()) if isinstance(texts, list) else texts)
        found = self.numbers(tokens)
        is_outside = found == len(self.words)
        words = tokens.filter(pa.array(is_outside)).to_pylist()
        starts = np.append(0, ends[:-1])
        known, share = (np.add.reduceat(x[found], starts) for x in (self.log_counts, self.share))
        logs = self.network.log_probabilities(np.split(self.symbol[found], ends[:-1])) / np.log(10) + share
        n_outside = np.add.reduceat(is_outside, starts, dtype=np.int64)
        logs -= n_outside * np.log10(self.rare_total)
        at = 0
        for n, more, counts, log in zip((ends - starts).tolist(), n_outside.tolist(), known.tolist(), logs.tolist()):
            yield n, n - more, counts, log, list(Counter(words[at:at + more]).items())
            at += more


def _sample(docs: DataFrame, n_docs: int, size: int, longest: int) -> DataFrame:
    """About ``size`` whole texts of at most ``longest`` characters, chosen by a hash of id and text."""
    share = F.lit(min(1.0, size / max(n_docs, 1)))
    chosen = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) < share * (1 << 30)
    return docs.filter(chosen & (F.length(F.coalesce("text", F.lit(""))) <= longest)).select("text")


def _chunks(texts: pa.Array) -> Iterator[np.ndarray]:
    """Positions of neighbouring texts, in parts of about equal size that can be held as words."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy().astype(np.int64))
    total = int(ends[-1]) if len(ends) else 0
    border = np.flatnonzero(np.diff(ends * -(-total // _CHUNK_BYTES) // (total + 1))) + 1
    return (chunk for chunk in np.split(np.arange(len(ends)), border) if len(chunk))


def _learn_from_all(docs: DataFrame, model: DocumentModel) -> None:
    """Go on training the network with every one of ``docs``, each in the task that reads it."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network, n_tokens = copy.deepcopy(shared.value.network), 0
        for batch in batches:
            for chunk in _chunks(batch.column(0)):
                symbols = shared.value.symbols(batch.column(0).slice(int(chunk[0]), len(chunk)))
                network.fit(symbols, lanes=256)
                n_tokens += sum(map(len, symbols))
        if n_tokens:
            parts = np.array_split(network.flat(), _WEIGHT_PARTS)
            yield pa.RecordBatch.from_pydict({"part": pa.array(range(_WEIGHT_PARTS), pa.int32()),
                                              "n_tokens": pa.array([n_tokens] * _WEIGHT_PARTS, pa.int64()),
                                              "weights": pa.array(parts, pa.list_(pa.float32()))})

    def mean(tasks: pa.Table) -> pa.Table:
        weights = np.stack(tasks["weights"].to_numpy())
        found = np.average(weights, axis=0, weights=tasks["n_tokens"].to_numpy()).astype(np.float32)
        return pa.table({"part": tasks["part"][:1], "weights": pa.array([found], pa.list_(pa.float32()))})

    learned = (docs.select("text").mapInArrow(learn, "part int, n_tokens long, weights array<float>")
               .groupBy("part").applyInArrow(mean, "part int, weights array<float>").toArrow().sort_by("part"))
    if len(learned):
        model.network.set_flat(pc.list_flatten(learned["weights"]).to_numpy())


def fit_document_model(docs: DataFrame, counts: DataFrame, held_words: int = 200_000, predicted: int = 2048,
                       sample: int = 3000, longest: int = 100_000) -> DocumentModel:
    """Fit the model on ``docs``, whose word counts are ``counts``.

    Counts and network cover all documents.  The network's first weights, from which every task
    goes on, come from about ``sample`` documents of at most ``longest`` characters each.
    """
    ends = F.when(F.octet_length("word") == 0, F.col("n"))
    n_words, n_tokens, n_docs = counts.agg(F.count(F.lit(1)), *(
        F.coalesce(F.sum(x), F.lit(0)) for x in (F.col("n"), ends))).first()
    words, frequencies = _frequent_words(counts, held_words)
    model = DocumentModel(words, frequencies, n_words, n_tokens, predicted)

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = sorted(t or "" for batch in batches for t in batch.column(0).to_pylist())
        np.random.default_rng(1).shuffle(texts)
        model.fit(texts)
        yield pa.RecordBatch.from_pydict({"network": [pickle.dumps(model.network)]})

    fitted = _sample(docs, n_docs, sample, longest).repartition(1).mapInArrow(fit, "network binary").first()
    if fitted:
        model.network = pickle.loads(fitted[0])
    _learn_from_all(docs, model)
    return model


_SCORED = ("row long, doc_id long, held_out boolean, n_tokens long, n_known long, log_counts double, "
           "score double, outside array<struct<word: binary, n: long>>")


def _scored(docs: DataFrame, model: DocumentModel) -> DataFrame:
    """Sums over the words of the dictionary, and the other words, of every row."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    outside = pa.list_(pa.struct([("word", pa.binary()), ("n", pa.int64())]))
    kinds = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), outside]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in _chunks(batch.column(3)):
                part = batch.slice(int(chunk[0]), len(chunk))
                columns = zip(*shared.value.score(part.column(3)))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:3], *(pa.array(list(c), k) for c, k in zip(columns, kinds))],
                    names=["row", "doc_id", "held_out", "n_tokens", "n_known", "log_counts", "score", "outside"])

    numbered = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "held_out", "text")
    return numbered.mapInArrow(score, _SCORED)


def score_documents(docs: DataFrame, held_out: Column, **fitting) -> DataFrame:
    """Every row's log10 probability under a model of the rows where ``held_out`` is false.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (the same under plain word counts with one added to each)
    and ``score``.  A null text is an empty one, which still has its end to predict.  Rows that
    repeat a ``doc_id`` are scored each by itself.  Without training rows only the unknown word
    is possible, and every score is 0.
    """
    rows = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    training = rows.filter("NOT held_out")
    counts = stored(word_counts(training), "word-counts")
    model = fit_document_model(training, counts, **fitting)
    scored = stored(_scored(rows, model), "scored-documents")
    outside = scored.select("row", F.explode("outside").alias("x")).select("row", "x.word", F.col("x.n").alias("times"))
    # Both sides grow with the corpus, so neither is ever broadcast.
    found = outside.join(counts.hint("merge"), "word").groupBy("row").agg(
        F.sum("times").alias("more_known"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("more_counts"))
    whole = scored.drop("outside").join(found.hint("merge"), "row", "left").fillna(0, ["more_known", "more_counts"])
    base = F.col("log_counts") + F.col("more_counts") - F.col("n_tokens") * float(
        np.log10(model.n_tokens + model.n_words + 1))
    return whole.select("doc_id", "held_out", "n_tokens", (F.col("n_known") + F.col("more_known")).alias("n_known"),
                        F.lit(model.n_tokens).cast("long").alias("train_tokens"), base.alias("base_score"),
                        (F.col("score") + F.col("more_counts")).alias("score"))


def document_likelihoods(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log-likelihood of every document; a seventh of them, by id, is kept out of the training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return score_documents(read_table(spark, base_dir, "documents"), held_out)
