"""Finds phrases whose words occur together far more often than chance would have it.

Phrases are counted by Rabin-Karp fingerprints: prefix sums of a polynomial over
the words of a text give the fingerprint of any run of words in one step.  Three
passes count fingerprints of single words, of pairs of frequent words, and of
longer runs made of frequent pairs only.  So most runs are never shuffled.

Every count comes with a pointer to the text with the smallest hash that holds the
phrase.  As these are few texts, a last pass reads frequent phrases from them
alone.  A second, independent fingerprint keeps phrases apart that collide in the
first; texts that disagree on a phrase with both the same stop the job.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from codebook.llm.flat_text import ASCII_LOWER, SpanHasher, mix, runs, slices
from codebook.llm.tables import in_bitmap, map_batches, slot_bitmap, staged

#: Bytes that end a piece of text, and those that also part words.
BREAK, GAP = np.zeros(256, bool), np.zeros(256, bool)
BREAK[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
GAP[:] = BREAK
GAP[[0x20, 0x09]] = True

SLICE_BYTES = 4 << 20
#: Fingerprints that a task adds up before it hands them on.
TALLY_ROWS = 4 << 20
#: Slots of a broadcast bitmap: 64 to 128 per entry, but never more than 32 MB.
MAX_BITMAP_BITS = 28

#: What the last pass gives.
OUT = pa.schema([("lang", pa.string()), ("size", pa.int32()), ("phrase", pa.string()), ("print", pa.int64()), ("check", pa.int16()),
                 ("count", pa.int64())])

Bitmaps = list[np.ndarray]


#: Another letter for each byte, so that words that collide in one hash don't in the other.
_OTHER = np.random.default_rng(11).permutation(256).astype(np.uint8)


_SAME = np.arange(256, dtype=np.uint8)


def text_keys(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A hash of 24 bits of every text, for pointers to texts; it is short as it travels with every count."""
    return (SpanHasher(data)(offsets[:-1], offsets[1:]) >> np.uint64(40)).astype(np.int64)


def occurrence(prints: np.ndarray, pointers: np.ndarray) -> np.ndarray:
    """A hash of a phrase in one text."""
    return mix(prints ^ pointers.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


class Words:
    """The words of a run of texts; phrases of one language have fingerprints of their own."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, seeds: np.ndarray):
        self.data = ASCII_LOWER[data]
        spans = runs(~GAP[self.data], offsets)
        self.starts, self.ends, self.owner = spans.starts, spans.ends, spans.owner()
        self.piece = np.cumsum(BREAK[self.data])[self.starts] + self.owner
        self.seeds, self.pointers = seeds[self.owner], text_keys(data, offsets)[self.owner]
        self.rolling, self.other = (SpanHasher(SpanHasher(table[self.data])(self.starts, self.ends)) for table in (_SAME, _OTHER))

    def grams(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Where runs of ``size`` words within one piece begin, and their fingerprints."""
        count = max(0, len(self.starts) - size + 1)
        at = np.flatnonzero(self.piece[:count] == self.piece[size - 1:size - 1 + count])
        return at, mix(self.rolling(at, at + size) ^ self.seeds[at])

    def candidates(self, size: int, frequent: Bitmaps) -> tuple[np.ndarray, np.ndarray]:
        """Those runs that may be frequent, as all pairs (or for pairs, words) in them are."""
        at, prints = self.grams(size)
        if size > 1:
            part = min(size - 1, 2)
            inner, inner_prints = self.grams(part)
            good = np.zeros(len(self.starts), bool)
            good[inner[in_bitmap(frequent[part - 1], inner_prints)]] = True
            fits = np.logical_and.reduce([good[at + k] for k in range(size - part + 1)])
            at, prints = at[fits], prints[fits]
        return at, prints

    def checks(self, at: np.ndarray, size: int) -> np.ndarray:
        """The second fingerprint, of 15 bits, of runs of ``size`` words."""
        return (self.other(at, at + size) >> np.uint64(49)).astype(np.int16)


def _seeds(languages: list[str]) -> np.ndarray:
    """A number for each text's language."""
    seed = {}
    for name in set(languages):
        data = np.frombuffer(name.encode(), np.uint8)
        seed[name] = SpanHasher(data)(np.array([0]), np.array([len(data)]))[0]
    return np.array([seed[name] for name in languages], np.uint64)


def _tally(sizes: range, frequent: Callable[[], Bitmaps]):
    """Counts the fingerprints of runs of these sizes that may be frequent, each with a pointer to a text."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []

        def added_up() -> pa.RecordBatch:
            prints, checks, pointers = (np.concatenate(x) for x in zip(*held))
            order = np.argsort(prints)
            prints, checks, pointers = prints[order], checks[order], pointers[order]
            new = np.ones(len(prints), bool)
            new[1:] = (prints[1:] != prints[:-1]) | (checks[1:] != checks[:-1])
            first = np.flatnonzero(new)
            least = np.minimum.reduceat(pointers, first) if len(first) else pointers
            return pa.RecordBatch.from_arrays([pa.array(prints[first].view(np.int64)), pa.array(checks[first]), pa.array(least.astype(np.int32)),
                                               pa.array(np.diff(np.append(first, len(prints))))], ["print", "check", "pointer", "count"])

        for batch in batches:
            seeds = _seeds(batch.column("lang").to_pylist())
            for first, last, data, offsets in slices(batch.column("text"), SLICE_BYTES):
                if not len(data):
                    continue
                words = Words(data, offsets, seeds[first:last])
                for size in sizes:
                    at, prints = words.candidates(size, frequent())
                    held.append((prints, words.checks(at, size), words.pointers[at]))
                if sum(len(x[0]) for x in held) > TALLY_ROWS:
                    yield added_up()
                    held = []
        if held:
            yield added_up()

    return count


def _phrases(max_words: int, frequent: Callable[[], Bitmaps]):
    """Reads phrases where pointers lead: lang, size, phrase and both fingerprints; rows of size 0 count all words instead.

    Besides those of each size, ``frequent`` has bitmaps of the texts and of the occurrences that pointers lead to.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: Counter[str] = Counter()

        def written(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows), OUT.types)], names=OUT.names)

        for batch in batches:
            texts, languages = batch.column("text"), batch.column("lang").to_pylist()
            rows, wanted = [], np.zeros(len(languages), bool)
            for first, last, data, offsets in slices(texts, SLICE_BYTES):
                if len(data):
                    for language, count in zip(languages[first:last], np.diff(runs(~GAP[data], offsets).first).tolist()):
                        totals[language] += count
                    wanted[first:last] = in_bitmap(frequent()[-2], text_keys(data, offsets).astype(np.uint64))
            languages = [languages[i] for i in np.flatnonzero(wanted)]
            for first, last, data, offsets in slices(texts.filter(pa.array(wanted)), SLICE_BYTES):
                if not len(data):
                    continue
                words = Words(data, offsets, _seeds(languages[first:last]))
                text = words.data.tobytes()
                for size in range(1, max_words + 1):
                    at, prints = words.candidates(size, frequent())
                    meant = in_bitmap(frequent()[min(size, 3) - 1], prints) & in_bitmap(frequent()[-1], occurrence(prints, words.pointers[at]))
                    at, prints = at[meant], prints[meant]
                    for i, value, check in zip(at.tolist(), prints.view(np.int64).tolist(), words.checks(at, size).tolist()):
                        phrase = b" ".join(text[words.starts[i]:words.ends[i + size - 1]].split())
                        rows.append((languages[first + words.owner[i]], size, phrase.decode(), value, check, 0))
            if rows:
                yield written(list(set(rows)))
        if totals:
            yield written([(language, 0, None, None, None, count) for language, count in totals.items()])

    return read


def frequent_phrases(documents: DataFrame, min_count: int = 100, max_words: int = 5) -> DataFrame:
    """lang, size, phrase and count of all runs of up to ``max_words`` words found ``min_count`` times or more in a language.

    Rows of size 0 give the number of all words of each language.
    """
    spark = documents.sparkSession
    rows = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    bitmaps: list = []

    def frequent() -> Bitmaps:
        return [bitmap.value for bitmap in shared]

    def share(hashes: DataFrame, count: int) -> None:
        bits = max(6, min(MAX_BITMAP_BITS, count.bit_length() + 6))
        bitmaps.append(spark.sparkContext.broadcast(slot_bitmap(hashes, bits)))

    counted = None
    for sizes in (range(1, 2), range(2, 3), range(3, max_words + 1)):
        shared = list(bitmaps)
        tallied = rows.transform(map_batches, _tally(sizes, frequent), "print long, check short, pointer int, count long")
        often = staged(tallied.groupBy("print", "check").agg(F.sum("count").alias("count"), F.min("pointer").alias("pointer"))
                       .where(F.col("count") >= min_count), "frequent-prints")
        share(often.select("print"), often.count())
        counted = often if counted is None else counted.union(often)

    def meant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints, pointers = batch.column("print").to_numpy().view(np.uint64), batch.column("pointer").to_numpy()
            yield pa.RecordBatch.from_arrays([pa.array(occurrence(prints, pointers).view(np.int64))], ["hash"])

    total = counted.count()
    share(counted.select(F.col("pointer").cast("long")), total)
    share(counted.select("print", "pointer").transform(map_batches, meant, "hash long"), total)
    shared = list(bitmaps)
    read = staged(rows.transform(map_batches, _phrases(max_words, frequent), "lang string, size int, phrase string, print long, check short, count long"),
                  "phrase-texts")
    texts = read.where("size > 0").groupBy("print", "check").agg(
        F.min("lang").alias("lang"), F.min("size").alias("size"), F.min("phrase").alias("phrase"), F.max("phrase").alias("other"))
    phrase = F.when(F.col("phrase") == F.col("other"), F.col("phrase")).otherwise(F.raise_error(F.lit("two phrases share both fingerprints")))
    words = read.where("size = 0").groupBy("lang", "size").agg(F.lit("").alias("phrase"), F.sum("count").alias("count"))
    return counted.join(texts, ["print", "check"]).select("lang", "size", phrase.alias("phrase"), "count").unionByName(words)


def collocations(documents: DataFrame, min_count: int = 100, max_words: int = 5, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language by how much more often their parts meet than chance would have it.

    Texts are lower-cased (A-Z) and parted at punctuation and line ends; phrases
    of 2 to ``max_words`` words never reach across.  A phrase found a times, whose
    first words are found l times and the others r times among n words, scores
    1000 * a * n / (l * r), rounded down, at the cut where this is least (then the
    first such cut).  Phrases that occur only within one longer frequent phrase
    are left out.  Columns: lang, rank, phrase, a, l, r, n, score.

    A null language is ``und``; null and empty texts have no words; repeated rows
    count each time; an empty table gives no rows; other columns play no part.
    """
    found = staged(frequent_phrases(documents.select("lang", "text"), min_count, max_words), "frequent-phrases")
    words = found.where("size = 0").select("lang", F.col("count").alias("n"))
    counts = found.where("size > 0").select("lang", "phrase", "count")
    phrases = found.where("size > 1").select("lang", "phrase", "size", F.col("count").alias("a"))

    def part(name: str):
        return counts.select("lang", F.col("phrase").alias(name), F.col("count").alias(name[0]))

    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).withColumns(
        {"left": F.expr("substring_index(phrase, ' ', k)"), "right": F.expr("substring_index(phrase, ' ', k - size)")})
    # Decimals hold the products, which may pass 64 bits.
    score = F.expr("(1000BD * cast(a as decimal(16)) * cast(n as decimal(17))) div (cast(l as decimal(18)) * cast(r as decimal(18)))")
    scored = (cuts.join(part("left"), ["lang", "left"]).join(part("right"), ["lang", "right"]).join(words, "lang")
              .groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")))
    # A phrase inside a longer one that is as frequent is also inside one that is a single word longer.
    inner = F.array(F.expr("substring_index(phrase, ' ', size - 1)"), F.expr("substring_index(phrase, ' ', 1 - size)"))
    within = (phrases.where("size > 2").select("lang", "a", F.explode(inner).alias("phrase")).groupBy("lang", "phrase").agg(F.max("a").alias("a")))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return (scored.join(within, ["lang", "phrase", "a"], "left_anti").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))
