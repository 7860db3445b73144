"""Language of web pages by Bayesian fusion of text, declared markup language, address and host.

Text speaks through byte trigrams counted over all documents of known language.
What a page declares counts as often as declarations agree with texts on the
whole.  Hosts have priors from grouped aggregation, smoothed towards those of
their address suffix, which are smoothed towards the overall shares.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from codebook.llm.flat_text import ASCII_LOWER, slices
from codebook.llm.tables import map_batches, staged
from codebook.llm.url_filters import url_host

#: Slots that byte trigrams are hashed into.
SLOTS = 1 << 14
#: Languages that a task counts at a time, before it hands their counts on.
HELD_LANGUAGES = 1000
#: Pages that an upper level counts as when it smooths the one below.
SMOOTHING = 20.0
#: How much one trigram counts against independent evidence; trigrams overlap and repeat.
TEXT_WEIGHT = 0.2


def _trigrams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slots of all byte trigrams that lie within one text, and the text each belongs to."""
    text = ASCII_LOWER[data].astype(np.uint32)
    slot = ((text[:-2] * 961 + text[1:-1] * 31 + text[2:]) * np.uint32(2654435761) >> np.uint32(18)) if len(text) > 2 else text[:0]
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    whole = owner[:len(slot)] == owner[2:]
    return slot[whole].astype(np.int64), owner[:len(slot)][whole]


def language_profiles(documents: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages and, for each, the log share of every trigram slot, from all documents with a language.

    Profiles take 64 kB per language, however many documents there are, and are broadcast.
    """
    known = documents.where("lang is not null").select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}

        def held() -> pa.RecordBatch:
            some = [np.flatnonzero(total) for total in totals.values()]
            return pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(np.array(list(totals), object), [len(x) for x in some]), pa.string()), pa.array(np.concatenate(some)),
                 pa.array(np.concatenate([total[x] for total, x in zip(totals.values(), some)]))], ["lang", "slot", "n"])

        for batch in batches:
            languages = np.array(batch.column("lang").to_pylist(), object)
            for first, last, data, offsets in slices(batch.column("text")):
                slot, owner = _trigrams(data, offsets)
                for name in set(languages[first:last]):
                    mine = (languages[first:last] == name)[owner]
                    totals[name] = totals.get(name, 0) + np.bincount(slot[mine], minlength=SLOTS)
            if len(totals) > HELD_LANGUAGES:
                yield held()
                totals = {}
        if totals:
            yield held()

    counts = known.transform(map_batches, count, "lang string, slot long, n long").groupBy("lang", "slot").agg(F.sum("n").alias("n"))
    profiles = {}
    for row in counts.groupBy("lang").agg(F.collect_list("slot").alias("slots"), F.collect_list("n").alias("counts")).toLocalIterator():
        shares = np.full(SLOTS, 0.5)
        shares[row.slots] += row.counts
        profiles[row.lang] = np.log(shares / shares.sum()).astype(np.float32)
    names = sorted(profiles)
    return names, np.array([profiles[name] for name in names])


def page_languages(pages: DataFrame, documents: DataFrame) -> DataFrame:
    """page_id, language, confidence and declared (the markup language) for every page.

    Tags, scripts and styles are not read.  A page without text or address falls
    back on the other evidence, and without any on the overall shares.  Equal
    languages are decided by name.  Without documents of known language the
    language is null.
    """
    names, profiles = language_profiles(documents)
    if not names:
        return pages.select("page_id", F.lit(None).cast("string").alias("language"), F.lit(None).cast("double").alias("confidence"),
                            F.lit(None).cast("string").alias("declared"))
    shared = pages.sparkSession.sparkContext.broadcast(profiles)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in slices(batch.column("text")):
                slot, owner = _trigrams(data, offsets)
                score = np.stack([np.bincount(owner, row[slot], last - first) for row in shared.value], axis=1) * TEXT_WEIGHT
                rows = batch.slice(first, last - first)
                yield pa.RecordBatch.from_arrays(
                    [*(rows.column(c) for c in kept), pa.array(list(score - score.max(axis=1, keepdims=True)))], [*kept, "text"])

    kept = ["page_id", "row", "host", "suffix", "declared"]
    host = url_host(F.col("url"))
    text = F.regexp_replace(F.coalesce("html", F.lit("")), r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>", " ")
    declared = F.lower(F.regexp_extract("html", r"(?is)<html\b[^>]*?\blang\s*=\s*[\"']?([a-z]+)", 1))
    source = pages.select("page_id", F.monotonically_increasing_id().alias("row"), host.alias("host"),
                          F.regexp_extract(host, r"([^.]*)$", 1).alias("suffix"), F.coalesce(declared, F.lit("")).alias("declared"),
                          text.alias("text"))
    kind = source.schema["page_id"].dataType.simpleString()
    scored = staged(source.transform(
        map_batches,
        read, f"page_id {kind}, row long, host string, suffix string, declared string, text array<double>"), "page-evidence")

    languages = F.array(*map(F.lit, names))
    share = F.transform("text", lambda x: F.exp(x) / F.aggregate("text", F.lit(0.0), lambda s, y: s + F.exp(y)))
    rows = scored.select("page_id", "row", "host", "suffix", "declared", F.inline(F.arrays_zip(
        languages.alias("language"), F.col("text").alias("text"), share.alias("share"))))
    overall, agreed = {}, (0.0, 0.0)
    for language, total in rows.groupBy("language").agg(F.sum("share")).collect():
        overall[language] = total
    known = rows.where(F.col("declared").isin(names))
    agreed = known.agg(F.sum(F.when(F.col("declared") == F.col("language"), F.col("share"))), F.sum("share")).first()
    trust = ((agreed[0] or 0) + 1) / ((agreed[1] or 0) + 2)
    pages_total = max(sum(overall.values()), 1.0)
    base = F.create_map(*(F.lit(x) for name in names for x in (name, (overall.get(name, 0) + 1) / (pages_total + len(names)))))

    def level(keys: list[str], name: str) -> DataFrame:
        return rows.groupBy(*keys, "language").agg(F.sum("share").alias(name))

    per_suffix = level(["suffix"], "here").withColumn("all", F.sum("here").over(Window.partitionBy("suffix"))).select(
        "suffix", "language", ((F.col("here") + SMOOTHING * base[F.col("language")]) / (F.col("all") + SMOOTHING)).alias("upper"))
    per_host = level(["suffix", "host"], "here").withColumn("all", F.sum("here").over(Window.partitionBy("suffix", "host")))
    priors = per_host.join(per_suffix, ["suffix", "language"]).select(
        "host", "language", F.log((F.col("here") + SMOOTHING * F.col("upper")) / (F.col("all") + SMOOTHING)).alias("prior"))
    other = (1 - trust) / max(len(names) - 1, 1)
    said = F.when(~F.col("declared").isin(names), 0.0).when(
        F.col("declared") == F.col("language"), float(np.log(trust))).otherwise(float(np.log(max(other, 1e-9))))
    fused = rows.join(priors, ["host", "language"]).withColumn("score", F.col("text") + F.col("prior") + said)
    best = fused.groupBy("row").agg(
        F.first("page_id").alias("page_id"), F.max(F.struct("score", "language")).alias("best"), F.sum(F.exp("score")).alias("total"),
        F.first("declared").alias("declared"))
    return best.select("page_id", "best.language", (F.exp("best.score") / F.col("total")).alias("confidence"), "declared")
