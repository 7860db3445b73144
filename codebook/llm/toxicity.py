"""Toxicity scores: boosted trees over dense features of whole texts, calibrated by isotonic regression.

The lexicon is learned: words that labelled toxic documents hold far more often
than chance explains.  Features are the density of lexicon words, plain and
disguised (``1d10t``), how many stand near a second-person word, and rates of
capitals, punctuation and disguised words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codebook.llm import trees
from codebook.llm.flat_text import ASCII_LOWER, SpanHasher, covered, runs, slices
from codebook.llm.quality import SAMPLE_ROWS, CAPITAL, byte_table, sums_between, labelled_sample
from codebook.llm.tables import map_batches

SECOND_PERSON = ["you", "your", "yours", "u", "du", "dich", "dir", "dein", "ihr", "euch", "tu", "te", "toi", "vous", "votre",
                 "tú", "ti", "usted", "ustedes", "vosotros"]
#: Characters that stand for letters in disguised words.
DISGUISES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i"}
LEXICON_WORDS = 300
NEAR_WORDS = 5

_LETTER = np.zeros(256, bool)
_LETTER[[*range(97, 123), *range(128, 256)]] = True
_PLAIN = ASCII_LOWER.copy()
_CLEAR = ASCII_LOWER.copy()
for _sign, _letter in DISGUISES.items():
    _CLEAR[ord(_sign)] = ord(_letter)
_PUNCTUATION = byte_table(b"!?.,;:*#")


class ToxicityModel(NamedTuple):
    """Hashes of the lexicon, the trees, and the steps of the calibration (raw scores and chances, both rising)."""

    lexicon: np.ndarray
    forest: trees.Forest
    raw: np.ndarray
    chance: np.ndarray

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Calibrated chance of label 1."""
        return np.interp(self.forest.scores(features), self.raw, self.chance)


def word_hashes(words: list[str]) -> np.ndarray:
    """Hashes of lower-case words as ``features`` computes them."""
    data = np.frombuffer("".join(words).encode(), np.uint8)
    edges = np.cumsum([0, *(len(w.encode()) for w in words)])
    return np.sort(SpanHasher(data)(edges[:-1], edges[1:]))


_YOU = word_hashes(SECOND_PERSON)


def spoken(text: str = "text") -> Column:
    """A text in lower case, with spaces for all beyond ASCII that isn't a letter: what words are taken from."""
    return F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\x00-\x7F]+", " ").alias("spoken")


def measured(batch: pa.RecordBatch, lexicon: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
    """Features of runs of rows with the columns text and spoken: first row, end row and a row of features for each."""
    for first, last, data, offsets in slices(batch.column("text")):
        (_, _, words, edges), = slices(batch.column("spoken").slice(first, last - first), 1 << 62)
        yield first, last, features(data, offsets, words, edges, lexicon)


def features(written: np.ndarray, edges: np.ndarray, data: np.ndarray, offsets: np.ndarray, lexicon: np.ndarray) -> np.ndarray:
    """One row of features for every text: its UTF-8 bytes as written, and those that words are taken from."""
    def found(table: np.ndarray):
        text = table[data]
        words = runs(_LETTER[text], offsets)
        return words, SpanHasher(text)(words.starts, words.ends)

    (plain, plain_hash), (clear, clear_hash) = found(_PLAIN), found(_CLEAR)
    hits = np.isin(plain_hash, lexicon)
    near = hits & covered(np.maximum(np.flatnonzero(np.isin(plain_hash, _YOU)) - NEAR_WORDS, 0), 2 * NEAR_WORDS + 1, len(hits))
    signs = np.concatenate([[0], np.cumsum(_CLEAR[data] != _PLAIN[data])])
    letters = np.concatenate([[0], np.cumsum(_LETTER[_PLAIN[data]])])
    mixed = (signs[clear.ends] > signs[clear.starts]) & (letters[clear.ends] > letters[clear.starts])
    hidden = mixed & np.isin(clear_hash, lexicon)
    words, size = np.maximum(np.diff(plain.first), 1), np.maximum(np.diff(edges), 1)
    n_hits, n_hidden = sums_between(hits, plain.first), sums_between(hidden, clear.first)
    return np.stack([
        np.log1p(n_hits), n_hits / words, np.log1p(n_hidden), sums_between(near, plain.first) / words,
        sums_between(CAPITAL[written], edges) / size, sums_between(_PUNCTUATION[written], edges) / size,
        sums_between(mixed, clear.first) / words, np.log1p(words)], axis=1)


def isotonic(scores: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rising step function from scores to label shares that fits best, as interpolation points."""
    order = np.argsort(scores, kind="stable")
    blocks: list[list[float]] = []
    for score, label in zip(scores[order], labels[order]):
        blocks.append([score, score, label, 1])
        while len(blocks) > 1 and blocks[-2][2] * blocks[-1][3] >= blocks[-1][2] * blocks[-2][3]:
            _, high, total, count = blocks.pop()
            blocks[-1] = [blocks[-1][0], high, blocks[-1][2] + total, blocks[-1][3] + count]
    low, high, total, count = np.array(blocks).T
    share = (total + 0.5) / (count + 1)
    return np.stack([low, high], axis=1).ravel(), np.maximum.accumulate(np.repeat(share, 2))


def learn_lexicon(sample: DataFrame, words: int = LEXICON_WORDS, least_z: float = 5.0) -> list[str]:
    """Words whose documents are toxic far more often than documents are on the whole (at most ``words``)."""
    toxic, total = sample.select(F.sum("label"), F.count("*")).first()
    if not toxic or toxic == total:
        return []
    rate = toxic / total
    counts = (sample.select("label", F.explode(F.array_distinct(F.split(spoken(), r"[^\p{L}]+"))).alias("word"))
              .where("word <> ''").groupBy("word").agg(F.sum("label").alias("toxic"), F.count("*").alias("n")))
    z = (F.col("toxic") - F.col("n") * rate) / F.sqrt(F.col("n") * rate * (1 - rate))
    return [r.word for r in counts.select("word", z.alias("z")).where(F.col("z") >= least_z)
            .orderBy(F.desc("z"), "word").limit(words).collect()]


def fit_toxicity(documents: DataFrame, labels: DataFrame, limit: int = SAMPLE_ROWS) -> ToxicityModel:
    """Learns lexicon and trees from at most ``limit`` labelled documents; a fifth of them calibrates the scores.

    Only ``doc_id`` (to find labels), ``text`` and label ``toxic`` are read.
    Without labels every score is one half.
    """
    sample = labelled_sample(documents, labels, "toxic", limit).persist()
    lexicon = np.sort(word_hashes(learn_lexicon(sample)))

    def labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, found in measured(batch, lexicon):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(found)), batch.column("label").slice(first, last - first)],
                    ["features", "label"])

    rows = sample.select("text", spoken(), "label").transform(map_batches, labelled, "features array<double>, label int").toArrow()
    sample.unpersist()
    if not rows.num_rows:
        return ToxicityModel(lexicon, trees.fit(np.zeros((0, 8)), np.zeros(0)), np.zeros(1), np.full(1, 0.5))
    table = np.array(sorted([*f, y] for f, y in zip(rows["features"].to_pylist(), rows["label"].to_pylist())))
    table = table[np.random.default_rng(0).permutation(len(table))]
    held = max(1, len(table) // 5)
    forest = trees.fit(table[held:, :-1], table[held:, -1], {0: 1, 2: 1})
    return ToxicityModel(lexicon, forest, *isotonic(forest.scores(table[:held, :-1]), table[:held, -1]))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and score (0 to 1) for every document; null texts count as empty."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, found in measured(batch, shared.value.lexicon):
                score = shared.value.scores(found)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, last - first), pa.array(score)], ["doc_id", "score"])

    rows = documents.select("doc_id", "text", spoken())
    return rows.transform(map_batches, scored, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double")
