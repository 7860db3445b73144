"""Word language model with Katz backoff, trained and evaluated on whole tables.

The model is a recursion: the chance of a word after another comes from
Good-Turing discounted pair counts; what discounting frees goes to unseen pairs
in proportion to the single-word model, scaled so that each history sums to one.
Every word seen in training counts by itself, as history and after one; all words
never seen share one place.  The ``CLASSES`` most frequent words have a number each.
Tables by number have a fixed size and are broadcast.  Other words go by their hash.
All pairs travel packed, many in a row: those of two numbered words are dealt out by
pair, any others by the word that has no number, so that its own count is known where
its pairs meet.  The number of classes changes what a run costs, not the scores.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codebook.llm.flat_text import ASCII_LOWER, SpanHasher, mix, slices, words
from codebook.llm.tables import map_batches, staged
from codebook.session import new_work_dir, stage

#: Words with a class of their own (fewer than 2**19).
CLASSES = 1 << 18
#: Pair counts up to this one are discounted.
DISCOUNTED = 5
#: Tokens of whole texts whose pairs are counted together before they are dealt out.
GROUP_TOKENS = 1 << 20
#: Rows of a table that a task hands over at once.
BATCH_ROWS = 1 << 16
#: Pairs with at least this share of the training tokens, so at most 2**20 of them, are scored where the texts are.
FREQUENT_SHARE = 2.0 ** -20
#: Set in the hash of every word; as signed numbers hashes are negative and classes are not.
_HASHED = np.uint64(1 << 63)
_END = np.uint64(0x5E0F7E47) | _HASHED
_AFTER = 1 << 20
_CODEC = "zstd"


class Classes(NamedTuple):
    """Hashes of the words that have a class (sorted) with their counts in training, and totals over all training tokens."""

    hashes: np.ndarray
    counts: np.ndarray
    tokens: int
    distinct: int

    @property
    def other(self) -> int:
        """The class of all other words; the one after it is the start of a text."""
        return len(self.hashes)

    def of(self, hashes: np.ndarray) -> np.ndarray:
        """The class of each word."""
        if not len(self.hashes):
            return np.zeros(len(hashes), np.int64)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, at, self.other)

    def other_mass(self) -> int:
        """Tokens and distinct words outside the classes, and one word never seen."""
        return self.tokens - int(self.counts.sum()) + self.distinct - np.count_nonzero(self.counts) + 1

    def chances(self) -> np.ndarray:
        """The single-word model's chance of every class."""
        return np.append(self.counts + 1, self.other_mass()) / (self.tokens + self.distinct + 1)


class Backoff(NamedTuple):
    """Discounts by pair count, and per history its tokens (plus one) and the weight of the single-word model."""

    discount: np.ndarray
    total: np.ndarray
    weight: np.ndarray


class FrequentPairs(NamedTuple):
    """Pairs of classes (sorted) and the log10 chance of each; the first pair is one that no text holds."""

    pairs: np.ndarray
    logs: np.ndarray


def _pair(history: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Both classes, of 19 bits each, as one number."""
    return history.astype(np.int64) << 19 | word


def _classes(pair: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return pair >> 19, pair & (1 << 19) - 1


def _tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of each text with an end token after them, and where each text begins."""
    lowered = ASCII_LOWER[data]
    found = words(lowered, offsets)
    return np.insert(SpanHasher(lowered)(found.starts, found.ends) | _HASHED, found.first[1:], _END), found.first + np.arange(len(offsets))


def _distinct(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order that sorts rows by several keys, and where in it each distinct row begins."""
    order = np.lexsort(keys[::-1])
    new = np.ones(len(order), bool)
    new[1:] = np.logical_or.reduce([key[order[1:]] != key[order[:-1]] for key in keys])
    return order, np.flatnonzero(new)


def _sums(keys: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys, sorted, and the summed weight of each."""
    order = np.argsort(keys)
    keys = keys[order]
    at = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[at], np.add.reduceat(weights[order], at, dtype=np.int64)


def _pack(ascending: np.ndarray, *columns: np.ndarray) -> bytes:
    """Columns of integers below 2**32 as compressed bytes, most significant bytes together; of the first, the steps are kept."""
    steps = np.diff(ascending, prepend=ascending.dtype.type(0))
    planes = b"".join(np.ascontiguousarray(c.astype("<u4").view(np.uint8).reshape(-1, 4).T).tobytes()
                      for c in (*(_halves(steps) if steps.dtype == np.uint64 else [steps]), *columns))
    return pa.compress(planes, codec=_CODEC, asbytes=True) if planes else b""


def _unpack(blob: bytes, rows: int, columns: int, hashed: bool = False) -> list[np.ndarray]:
    """The columns given to ``_pack``; ``hashed`` tells that the first one has 64-bit hashes."""
    if not rows:
        return [np.empty(0, np.uint64 if hashed and not c else np.int64) for c in range(columns)]
    planes = np.frombuffer(pa.decompress(blob, rows * (columns + hashed) * 4, codec=_CODEC, asbytes=True), np.uint8)
    first, *rest = (np.ascontiguousarray(c.T).view("<u4").ravel() for c in planes.reshape(columns + hashed, 4, rows))
    return [np.cumsum(_joined(first, rest.pop(0)) if hashed else first, dtype=np.uint64 if hashed else np.int64), *rest]


def _halves(values: np.ndarray) -> np.ndarray:
    """The lower and the upper 32 bits of 64-bit numbers."""
    return np.ascontiguousarray(values).view("<u4").reshape(-1, 2).T


def _joined(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    return low.astype(np.uint64) | high.astype(np.uint64) << np.uint64(32)


class PairsApart(NamedTuple):
    """Pairs with a word outside the classes: that word (its hash) and its partner.

    Where both words are outside, the partner is the history.  A partner is a class
    or, as a negative number, a hash; ``_AFTER`` is set in a class that comes after.
    """

    word: np.ndarray
    partner: np.ndarray

    @classmethod
    def of(cls, history: np.ndarray, word: np.ndarray) -> PairsApart:
        return cls(np.where(word < 0, word, history).view(np.uint64), np.where(word < 0, history, word | _AFTER))

    @property
    def after(self) -> np.ndarray:
        """Whether the partner comes after the word."""
        return self.partner >= _AFTER

    @property
    def partner_class(self) -> np.ndarray:
        """The partner's class; 0 where it has none."""
        return np.where(self.partner < 0, 0, self.partner & _AFTER - 1)

    def word_counts(self, n: np.ndarray) -> np.ndarray:
        """How often each pair's word occurs, where all its pairs are here and occur n times: it comes second once per occurrence."""
        distinct, place = np.unique(self.word, return_inverse=True)
        return np.bincount(place, n * ~self.after, len(distinct)).astype(np.int64)[place]


def count_words(rows: DataFrame) -> DataFrame:
    """Columns word (hash), n (its tokens in training) and times (in all rows); each text's end is a token."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            training = batch.column("training").to_numpy(zero_copy_only=False)
            for row, last, data, offsets in slices(batch.column("text")):
                word, first = _tokens(data, offsets)
                word, times = np.unique(np.where(np.repeat(training[row:last], np.diff(first)), word, word ^ _HASHED), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array((word | _HASHED).view(np.int64)), pa.array(times * (word >= _HASHED)), pa.array(times)], ["word", "n", "times"])

    return (rows.select("training", "text").transform(map_batches, count, "word long, n long, times long")
            .groupBy("word").agg(F.sum("n").alias("n"), F.sum("times").alias("times")))


def word_classes(counts: DataFrame, limit: int = CLASSES) -> Classes:
    """The ``limit`` most frequent words of all rows, so that any other word has few pairs; ties are decided by hash."""
    tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.when(F.col("n") > 0, 1))).first()
    top = counts.orderBy(F.desc("times"), "word").limit(limit).toArrow()
    hashes = top["word"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    return Classes(hashes[order], top["n"].to_numpy()[order], tokens, distinct)


def good_turing(count_of_counts: np.ndarray, limit: int = DISCOUNTED) -> np.ndarray:
    """Discount factors for pair counts 0 to ``limit`` from how many pairs occur 1 to ``limit`` + 1 times.

    Where the counts are too few or uneven for a factor between 0 and 1, the pair
    keeps r / (r + 1) of its count.
    """
    r, n = np.arange(1, limit + 1), np.maximum(count_of_counts.astype(float), 1e-9)
    common = (limit + 1) * n[limit] / n[0]
    with np.errstate(divide="ignore", invalid="ignore"):
        factor = ((r + 1) * n[1:] / (r * n[:-1]) - common) / (1 - common)
    return np.append(1.0, np.where((factor > 0) & (factor < 1), factor, r / (r + 1)))


def kept_share(discount: np.ndarray) -> Column:
    """What discounting keeps of the count of pairs that occur n times."""
    return F.get(F.array(*map(F.lit, [*discount.tolist(), 1.0])), F.least("n", F.lit(DISCOUNTED + 1)).cast("int"))


def backoff(pairs: DataFrame, classes: Classes, apart: DataFrame | None = None) -> Backoff:
    """Weights from the table of pair counts; what reaches the driver has one row per word class at most.

    ``apart`` sums up the pairs with a word outside the classes: for each history and n
    (all above ``DISCOUNTED`` + 1 together) the pairs that occur n times, their tokens, and
    ``after``, the counts of their second words plus one each.
    """
    counted = pairs.select("n", F.lit(1).alias("pairs"))
    counted = counted if apart is None else counted.union(apart.select("n", "pairs"))
    sizes = {r.n: r.pairs for r in counted.where(F.col("n") <= DISCOUNTED + 1).groupBy("n").agg(F.sum("pairs").alias("pairs")).collect()}
    discount = good_turing(np.array([sizes.get(r, 0) for r in range(1, DISCOUNTED + 2)]))
    chance = pairs.sparkSession.sparkContext.broadcast(classes.chances())

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            history, word, n = (batch.column(c).to_numpy() for c in ("history", "word", "n"))
            kept = n * np.append(discount, 1.0)[np.minimum(n, DISCOUNTED + 1)]
            at, place = np.unique(history, return_inverse=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(at), *(pa.array(np.bincount(place, x, len(at))) for x in (n, kept, chance.value[word]))],
                ["history", "total", "kept", "seen"])

    rows = pairs.select("history", "word", "n").transform(map_batches, sums, "history long, total double, kept double, seen double")
    if apart is not None:
        rows = rows.union(apart.where("history >= 0").select(
            "history", F.col("tokens").cast("double"), F.col("tokens") * kept_share(discount), F.col("after") / float(classes.tokens + classes.distinct + 1)))
    rows = (rows.groupBy("history").agg(*(F.sum(c).alias(c) for c in ("total", "kept", "seen"))).toArrow())
    at, (total, kept, seen) = rows["history"].to_numpy(), (rows[c].to_numpy() for c in ("total", "kept", "seen"))
    totals, weight = np.ones(classes.other + 2), np.ones(classes.other + 2)
    free = 1 - seen > 0.5 / (classes.tokens + classes.distinct + 1)
    totals[at] = np.where(free, total + 1, np.maximum(kept, 1e-9))
    weight[at] = np.where(free, (1 - kept / (total + 1)) / np.where(free, 1 - seen, 1), 0)
    return Backoff(discount, totals, weight)


def pair_chances(history: np.ndarray, word: np.ndarray, n: np.ndarray, model: Backoff, chances: np.ndarray) -> np.ndarray:
    """Chance of each class after each history, given how often the pair occurs in training."""
    seen = n * np.append(model.discount, 1.0)[np.minimum(n, DISCOUNTED + 1)] / model.total[history]
    return np.where(n > 0, seen, model.weight[history] * chances[word])


def frequent_pairs(pairs: DataFrame, classes: Classes, model: Backoff) -> FrequentPairs:
    """The pairs that make up ``FREQUENT_SHARE`` of the training tokens or more; their number has a bound whatever the corpus."""
    rows = pairs.where(F.col("n") >= max(1, classes.tokens * FREQUENT_SHARE)).toArrow()
    history, word, n = (rows[c].to_numpy() for c in ("history", "word", "n"))
    pair, order = _pair(history, word), np.argsort(_pair(history, word))
    logs = np.log10(pair_chances(history, word, n, model, classes.chances()))
    return FrequentPairs(np.append(-1, pair[order]), np.append(0.0, logs[order]))


def histories_apart(apart: DataFrame, discount: np.ndarray, classes: Classes) -> DataFrame:
    """For each history outside the classes, log10 of its weight in ``Backoff`` times its tokens plus one."""
    sums = (apart.where("history < 0").select("history", "after", (F.col("tokens") * (1 - kept_share(discount))).alias("free"))
            .groupBy("history").agg(F.sum("free").alias("free"), F.sum("after").alias("after")))
    return sums.select("history", F.log10((F.col("free") + 1) / (1 - F.col("after") / float(classes.tokens + classes.distinct + 1))).alias("log"))


def score(documents: DataFrame, classes: int = CLASSES) -> DataFrame:
    """Scores whole texts under a model of the training texts.

    ``documents`` has doc_id, text and a boolean ``training`` that tells which
    rows to learn from.  Returns doc_id, n_tokens, n_known (tokens seen in
    training), train_tokens, base_score (add-one model of single words) and score
    (this model), both log10 chances of the text.  Null texts count as empty and
    consist of an end.  A row that repeats another counts again in training.
    ``documents`` must give its rows in the same order when a task is repeated after
    a lost executor, as a stored table does; if not, the job fails with an error.
    """
    rows = documents.select("doc_id", "text", F.coalesce("training", F.lit(False)).alias("training"))
    kind, context = rows.schema["doc_id"].dataType.simpleString(), rows.sparkSession.sparkContext
    path = new_work_dir(rows.sparkSession, "ngram-counts")
    known = word_classes(stage(count_words(rows), f"{path}/words=1"), classes)
    shared, buckets = context.broadcast(known), int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    scale = known.tokens + known.distinct + 1

    def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.StructArray, np.ndarray, np.ndarray, np.ndarray]]:
        """Whole texts with about ``GROUP_TOKENS`` tokens: their rows, and the word before, word and text of every token.

        A word is its class or, as a negative number, its hash.
        """
        texts, parts, count, size = [], [], 0, 0
        for batch in batches:
            for row, last, data, offsets in slices(batch.column("text")):
                hashes, first = _tokens(data, offsets)
                place = shared.value.of(hashes)
                word = np.where(place < shared.value.other, place, hashes.view(np.int64))
                history = np.roll(word, 1)
                history[first[:-1]] = shared.value.other + 1
                parts.append((history, word, np.repeat(np.arange(count, count + last - row, dtype=np.int32), np.diff(first))))
                texts.append(batch.drop_columns(["text"]).take(pa.array(np.arange(row, last))).to_struct_array())
                count, size = count + last - row, size + len(word)
                if size >= GROUP_TOKENS:
                    yield pa.concat_arrays(texts), *map(np.concatenate, zip(*parts))
                    texts, parts, count, size = [], [], 0, 0
        if parts:
            yield pa.concat_arrays(texts), *map(np.concatenate, zip(*parts))

    def dealt(keys: np.ndarray) -> dict[int, np.ndarray]:
        """Each bucket and the rows that go there, by their keys."""
        bucket = (mix(keys.astype(np.uint64)) % np.uint64(buckets)).astype(np.min_scalar_type(buckets))
        order = np.argsort(bucket, kind="stable")
        parts = np.split(order, np.searchsorted(bucket[order], np.arange(1, buckets)))
        return {at: part for at, part in enumerate(parts) if len(part)}

    def packed(pair: np.ndarray, columns: list[np.ndarray], apart: PairsApart, others: list[np.ndarray]) -> Iterator[tuple[int, int, bytes, int, bytes]]:
        """Pairs of classes and pairs apart, both sorted, with further columns: a row for each bucket."""
        history, word = _classes(pair)
        near, far, none = dealt(pair), dealt(apart.word), np.empty(0, np.int64)
        for at in sorted(near.keys() | far.keys()):
            a, b = near.get(at, none), far.get(at, none)
            yield (at, len(a), _pack(history[a], word[a], *(c[a] for c in columns)),
                   len(b), _pack(apart.word[b], *_halves(apart.partner[b]), *(c[b] for c in others)))

    def training_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, history, word, _ in groups(batches):
            own = (history >= 0) & (word >= 0)
            pair, n = np.unique(_pair(history[own], word[own]), return_counts=True)
            apart = PairsApart.of(history[~own], word[~own])
            order, new = _distinct(*apart)
            apart = PairsApart(*(c[order[new]] for c in apart))
            found = packed(pair, [n], apart, [np.diff(np.append(new, len(order)))])
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], ["bucket", "size", "pairs", "size_apart", "apart"])

    def table(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Adds up the counts of a partition's pairs; those of pairs apart are summed up by history, for ``backoff``."""
        parts, others = [], []
        for batch in batches:
            for _, size, blob, size_apart, apart in zip(*(c.to_pylist() for c in batch.columns)):
                history, word, n = _unpack(blob, size, 3)
                parts.append((_pair(history, word), n))
                others.append(_unpack(apart, size_apart, 4, hashed=True))
        if not parts:
            return
        names = ["history", "word", "n", "pairs", "tokens", "after"]
        pair, n = (np.concatenate(c) for c in zip(*parts))
        del parts
        if len(n):
            pair, n = _sums(pair, n)
            for at in range(0, len(n), BATCH_ROWS):
                some = slice(at, at + BATCH_ROWS)
                yield pa.RecordBatch.from_arrays([*map(pa.array, _classes(pair[some])), pa.array(n[some]), *[pa.nulls(len(n[some]), pa.int64())] * 3], names)
        del pair
        word, low, high, n = (np.concatenate(c) for c in zip(*others))
        if len(n):
            apart = PairsApart(word, _joined(low, high).view(np.int64))
            order, new = _distinct(*apart)
            apart, n = PairsApart(*(c[order[new]] for c in apart)), np.add.reduceat(n[order].astype(np.int64), new)
            history = np.where(apart.after, apart.word.view(np.int64), apart.partner)
            after = apart.word_counts(n) + 1
            after[apart.after] = shared.value.counts[apart.partner_class[apart.after]] + 1
            often = np.minimum(n, DISCOUNTED + 2)
            order, new = _distinct(history, often)
            yield pa.RecordBatch.from_arrays(
                [pa.array(history[order[new]]), pa.nulls(len(new), pa.int64()), pa.array(often[order[new]]), pa.array(np.diff(np.append(new, len(order)))),
                 *(pa.array(np.add.reduceat(c[order], new)) for c in (n, after))], names)

    def text_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Scores frequent pairs at once and deals out the others; a group's first row has its texts and their sums so far."""
        first = TaskContext.get().partitionId() << 32
        for group, (texts, history, word, text) in enumerate(groups(batches), first):
            own, numbered, often = (history >= 0) & (word >= 0), word >= 0, frequent.value
            trained = text[numbered][shared.value.counts[word[numbered]] > 0]
            pair, place = _pair(history[own], word[own]), text[own]
            at = np.minimum(np.searchsorted(often.pairs, pair), len(often.pairs) - 1)
            scored = often.pairs[at] == pair
            sums = [np.bincount(text, minlength=len(texts)), np.bincount(trained, minlength=len(texts)),
                    np.bincount(text[numbered], np.log10(shared.value.counts + 1)[word[numbered]], len(texts)).astype(float),
                    np.bincount(place[scored], often.logs[at[scored]], len(texts)).astype(float)]
            both, n = np.unique(pair[~scored] << 25 | place[~scored], return_counts=True)
            training = texts.field("training").to_numpy(zero_copy_only=False)
            apart, place = PairsApart.of(history[~own], word[~own]), text[~own]
            order, new = _distinct(*apart, place)
            apart, place = PairsApart(*(c[order[new]] for c in apart)), place[order[new]]
            asked = both & (1 << 25) - 1
            found = [(*row, None, group) for row in packed(both >> 25, [asked * 2 + training[asked], n], apart,
                                                           [place * 2 + training[place], np.diff(np.append(new, len(order)))])]
            home = pa.StructArray.from_arrays([texts.field("doc_id"), *map(pa.array, sums)], ["doc_id", "n_tokens", "n_known", "base", "score"])
            found.insert(0, (group % buckets, -len(found), None, 0, None, home, group))
            bounds = pa.array([0, *[len(home)] * len(found)], pa.int32())
            columns = [*zip(*found)]
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(columns[c], t) for c, t in enumerate((pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.binary()))),
                 pa.ListArray.from_arrays(bounds, home), pa.array(columns[-1], pa.int64())],
                ["bucket", "size", "pairs", "size_apart", "apart", "texts", "group"])

    def evaluate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Scores all pairs of a partition, which also holds all their occurrences in training; one row per group of texts.

        What is not known here is the weight of a history outside the classes.  Texts
        with a pair that needs it, as training has none like it, get a row each time.
        """
        parts, others, asked, types = [], [], [], {}
        for batch in batches:
            types["texts"] = batch["texts"].type
            home = pc.is_null(batch["pairs"])
            homes, away = batch.filter(home), batch.filter(pc.invert(home))
            yield answer(len(homes), types, **{c: homes[c] for c in ("group", "size", "texts")})
            for group, size, blob, size_apart, apart in zip(*(away[c].to_pylist() for c in ("group", "size", "pairs", "size_apart", "apart"))):
                history, word, flags, n = _unpack(blob, size, 4)
                parts.append((_pair(history, word), flags >> 1, n, (flags & 1).astype(bool)))
                word, low, high, flags, n = _unpack(apart, size_apart, 5, hashed=True)
                others.append((word, _joined(low, high).view(np.int64), flags >> 1, n, (flags & 1).astype(bool)))
                asked.append(group)
        if not parts:
            return
        ends, ends_apart = (np.cumsum([0, *(len(part[0]) for part in found)]) for found in (parts, others))
        pair, text, n, train = (np.concatenate(c) for c in zip(*parts))
        del parts
        distinct, place = np.unique(pair, return_inverse=True)
        del pair
        count = np.bincount(place[train], n[train], len(distinct)).astype(np.int64)
        logs = np.log10(pair_chances(*_classes(distinct), count, model.value, chances.value))[place] * n
        word, partner, text_apart, n, train = (np.concatenate(c) for c in zip(*others))
        del others
        apart = PairsApart(word, partner)
        known, base, logs_apart, open_history = scores_apart(apart, n.astype(np.int64), train)
        rows = np.flatnonzero(open_history)
        yield answer(len(rows), types, group=pa.array(np.repeat(asked, np.diff(ends_apart))[rows]),
                     text=pa.array(text_apart[rows].astype(np.int64)), times=pa.array(n[rows].astype(np.int64)), history=pa.array(open_history[rows]))
        found = []
        for k in range(len(asked)):
            near, far = slice(ends[k], ends[k + 1]), slice(ends_apart[k], ends_apart[k + 1])
            used, at = np.unique(np.concatenate([text[near], text_apart[far]]), return_inverse=True)
            here = at[ends[k + 1] - ends[k]:]
            sums = np.bincount(here, base[far], len(used)), np.bincount(at, np.concatenate([logs[near], logs_apart[far]]), len(used))
            found.append((len(used), _pack(used, np.bincount(here, known[far], len(used))), np.concatenate(sums).astype(float).tobytes()))
        size, used, sums = zip(*found)
        yield answer(len(size), types, group=pa.array(asked), size=pa.array(size), used=pa.array(used, pa.binary()), sums=pa.array(sums, pa.binary()))

    def scores_apart(apart: PairsApart, n: np.ndarray, train: np.ndarray) -> tuple[np.ndarray, ...]:
        """For pairs apart that occur n times in a text: its known words, their part in the base, that in the score, and histories still to add.

        Of a history outside the classes, the tokens that its chances are divided by
        count where it is the word: whatever is not the end of a text is a history next.
        """
        order, new = _distinct(*apart)
        place = np.empty(len(order), np.int64)
        place[order] = np.repeat(np.arange(len(new)), np.diff(np.append(new, len(order))))
        count = np.bincount(place, n * train, len(new)).astype(np.int64)[place]
        words, after, partner = apart.word_counts(n * train), apart.after, apart.partner_class
        numbered = ~after & (apart.partner >= 0)
        total, weight = (np.where(numbered, c[partner], 1.0) for c in (model.value.total, model.value.weight))
        chance = np.where(after, chances.value[np.where(after, partner, 0)], (words + 1) / scale)
        kept = count * np.append(model.value.discount, 1.0)[np.minimum(count, DISCOUNTED + 1)]
        base = n * np.log10(words + 1) * ~after
        logs = n * np.log10(np.where(count > 0, kept / total, weight * chance)) - base * (apart.word != _END)
        return n * (~after & (words > 0)), base, logs, np.where((count > 0) | numbered, 0, np.where(after, apart.word.view(np.int64), apart.partner))

    def answer(length: int, types: dict[str, pa.DataType], **columns: pa.Array) -> pa.RecordBatch:
        """Rows of what ``evaluate`` returns; columns not given are null."""
        types = {"used": pa.binary(), "sums": pa.binary()} | types
        names = ["group", "size", "used", "sums", "texts", "text", "times", "history"]
        return pa.RecordBatch.from_arrays([columns[c] if c in columns else pa.nulls(length, types.get(c, pa.int64())) for c in names], names)

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Adds up what the buckets found for each text of a group."""
        homes, found = {}, defaultdict(list)
        for batch in batches:
            for group, size, used, sums, texts in zip(*batch.columns):
                if texts.is_valid:
                    homes[group.as_py()] = -size.as_py(), texts.values
                else:
                    found[group.as_py()].append((size.as_py(), used.as_py(), sums.as_py()))
        if found.keys() - homes.keys() or any(len(found[group]) != asked for group, (asked, _) in homes.items()):
            raise RuntimeError("the rows of documents changed their order when a task was repeated; store them as a table first")
        for group, (_, texts) in homes.items():
            ids, tokens, *total = texts.flatten()
            known, base, logs = (c.to_numpy().copy() for c in total)
            for size, used, sums in found.pop(group):
                at, more = _unpack(used, size, 2)
                known[at] += more
                base[at] += np.frombuffer(sums)[:size]
                logs[at] += np.frombuffer(sums)[size:]
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), group)), pa.array(np.arange(len(ids))), ids, tokens, *map(pa.array, (known, base, logs))],
                                             ["group", "text", "doc_id", "n_tokens", "n_known", "base", "score"])

    dealt_out = "bucket long, size long, pairs binary, size_apart long, apart binary"
    counted = stage(rows.where("training").select("training", "text").transform(map_batches, training_pairs, dealt_out).repartition(buckets, "bucket")
                    .transform(map_batches, table, "history long, word long, n long, pairs long, tokens long, after long"), f"{path}/words=2")
    pairs, apart = counted.where("word is not null").select("history", "word", "n"), counted.where("word is null").drop("word")
    weights = backoff(pairs, known, apart)
    model, chances = context.broadcast(weights), context.broadcast(known.chances())
    frequent = context.broadcast(frequent_pairs(pairs, known, weights))
    texts = f"texts array<struct<doc_id:{kind},n_tokens:long,n_known:long,base:double,score:double>>"
    found = staged(rows.transform(map_batches, text_pairs, f"{dealt_out}, {texts}, group long").repartition(buckets, "bucket").transform(
        map_batches, evaluate, f"group long, size long, used binary, sums binary, {texts}, text long, times long, history long"), "text-scores")
    scored = (found.where("history is null").select("group", "size", "used", "sums", "texts").repartition(buckets, "group")
              .transform(map_batches, assemble, f"group long, text long, doc_id {kind}, n_tokens long, n_known long, base double, score double"))
    more = (found.where("history is not null").join(histories_apart(apart, weights.discount, known), "history")
            .groupBy("group", "text").agg(F.sum(F.col("times") * F.col("log")).alias("more")))
    return scored.join(more, ["group", "text"], "left").select(
        "doc_id", "n_tokens", "n_known", F.lit(known.tokens).cast("long").alias("train_tokens"),
        (F.col("base") - F.col("n_tokens") * float(np.log10(scale))).alias("base_score"), (F.col("score") + F.coalesce("more", F.lit(0.0))).alias("score"))
