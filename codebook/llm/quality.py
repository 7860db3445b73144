"""Quality rules: boosted trees over document statistics, scored in numpy on the executors.

Statistics cover whole texts.  The model learns from labelled documents; for
features that can only speak against a document, such as symbols or repetition,
a constraint keeps more of them from ever raising its score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from codebook.llm import trees
from codebook.llm.flat_text import SpanHasher, covered, grams, lines, mix, repeated, slices, words
from codebook.llm.tables import map_batches

SYMBOLS = b"#*$%&|<>"
#: Statistics a document is judged by, all but the first two as shares; -1: more may only lower the score.
FEATURES = {"log_words": 0, "word_length": 0, "symbols": -1, "repeat_words": -1, "dup_lines": -1, "capitals": -1,
            "exclamations": -1, "digits": 0, "stops": 0, "distinct_words": 0, "blank_lines": 0}
#: Labelled documents that a model learns from at most, drawn by a hash of their id.
SAMPLE_ROWS = 20_000
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def sums_between(marks: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of ``marks`` between consecutive bounds."""
    return np.diff(np.concatenate([[0], np.cumsum(marks, dtype=np.int64)])[bounds])


def byte_table(characters: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters)] = True
    return table


_SYMBOL, _DIGIT, _STOP = byte_table(SYMBOLS), byte_table(b"0123456789"), byte_table(b".?!")
CAPITAL = byte_table(bytes(range(65, 91)))


def statistics(data: np.ndarray, offsets: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Counts and features of every text in a run of UTF-8 bytes.

    n_repeat_words counts words inside five-word windows that occur at least
    twice in the text; n_dup_lines lines with a word that equal an earlier line.
    """
    word, line, hasher = words(data, offsets), lines(data, offsets), SpanHasher(data)
    hashes, owner, texts = hasher(word.starts, word.ends), word.owner(), len(offsets) - 1
    own = mix(np.arange(1, texts + 1, dtype=np.uint64))
    five = np.arange(max(0, len(hashes) - 4))
    five = five[five + 5 <= word.first[owner[five] + 1]]
    twice = five[repeated(grams(hashes, 5)[five] ^ own[owner[five]])]
    again = covered(twice, 5, len(hashes))
    has_word = np.searchsorted(word.starts, line.ends) > np.searchsorted(word.starts, line.starts)
    line_owner = line.owner()[has_word]
    keys = hasher(line.starts[has_word], line.ends[has_word]) ^ own[line_owner]

    def distinct(keys: np.ndarray, owner: np.ndarray) -> np.ndarray:
        return np.bincount(owner[np.unique(keys, return_index=True)[1]], minlength=texts)

    visible = sums_between((data & 0xC0) != 0x80, offsets)
    gaps = sums_between((data <= 0x20) & ((data == 0x20) | (data >= 9) & (data <= 13)), offsets)
    n_words, line_words = np.diff(word.first), np.bincount(line_owner, minlength=texts)
    counts = {"n_words": n_words, "word_chars": visible - gaps, "n_symbols": sums_between(_SYMBOL[data], offsets),
              "n_dup_lines": line_words - distinct(keys, line_owner), "n_repeat_words": sums_between(again, word.first)}
    per_word, per_char, per_line = np.maximum(n_words, 1), np.maximum(visible - gaps, 1), np.diff(line.first)
    features = np.stack([
        np.log1p(n_words), (visible - gaps) / per_word, counts["n_symbols"] / per_char, counts["n_repeat_words"] / per_word,
        counts["n_dup_lines"] / per_line, sums_between(CAPITAL[data], offsets) / per_char, sums_between(data == 33, offsets) / per_char,
        sums_between(_DIGIT[data], offsets) / per_char, sums_between(_STOP[data], offsets) / per_word,
        distinct(hashes ^ own[owner], owner) / per_word, 1 - line_words / per_line], axis=1)
    return counts, features


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, limit: int = SAMPLE_ROWS) -> DataFrame:
    """At most ``limit`` labelled documents (doc_id, text, label), the same ones in every run."""
    known = (labels.select("doc_id", F.col(label).cast("int").alias("label")).where("doc_id is not null and label in (0, 1)")
             .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(limit))
    return documents.select("doc_id", "text").join(F.broadcast(known), "doc_id")


def fit_quality(documents: DataFrame, labels: DataFrame, limit: int = SAMPLE_ROWS) -> trees.Forest:
    """A model of label ``quality``; without labels it is a constant above one half, which keeps every document."""
    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in slices(batch.column("text")):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(statistics(data, offsets)[1])), batch.column("label").slice(first, last - first)],
                    ["features", "label"])

    rows = labelled_sample(documents, labels, "quality", limit).transform(map_batches, measured, "features array<double>, label int").toArrow()
    if not rows.num_rows:
        return trees.fit(np.zeros((1, len(FEATURES))), np.ones(1))
    order = np.argsort([repr(x) for x in rows["features"].to_pylist()])
    features = np.array(rows["features"].to_pylist())[order]
    return trees.fit(features, rows["label"].to_numpy()[order], {i: s for i, s in enumerate(FEATURES.values())})


def judge(documents: DataFrame, model: trees.Forest, threshold: float = 0.5, columns: list[str] | None = None) -> DataFrame:
    """All documents with their columns (or only ``columns``) and a struct ``quality``: the counts, base_failed, score and kept.

    base_failed marks texts with fewer than 10 words or with over a fifth of
    their words in repeated windows.  Others are kept from a score of
    ``threshold`` on.  Null texts have no words and fail.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in slices(batch.column("text")):
                counts, features = statistics(data, offsets)
                failed = (counts["n_words"] < 10) | (100 * counts["n_repeat_words"] > 20 * counts["n_words"])
                score = shared.value.probabilities(features)
                verdict = pa.StructArray.from_arrays(
                    [*(pa.array(counts[c]) for c in COUNTS), pa.array(failed), pa.array(score),
                     pa.array(~failed & (score >= threshold))], [*COUNTS, "base_failed", "score", "kept"])
                rows = batch.slice(first, last - first)
                yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in kept), verdict], [*kept, "quality"])

    kept = [c for c in columns or documents.columns if c != "quality"]
    numbers = ", ".join(f"{c} long" for c in COUNTS)
    verdict_type = T.StructType.fromDDL(f"{numbers}, base_failed boolean, score double, kept boolean")
    schema = T.StructType([*documents.select(*kept).schema, T.StructField("quality", verdict_type)])
    return documents.select(*dict.fromkeys([*kept, "text"])).transform(map_batches, judged, schema)
