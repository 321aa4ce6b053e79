"""Personal data in texts, by patterns and by the contexts that they reveal.

Email addresses, IP addresses, card numbers and phone numbers have forms of
their own.  They are the seeds for finding other identifiers, such as customer
numbers: the two words before a seed are a context, and contexts that mostly
introduce personal data introduce more of it.

Contexts and the values found in them form a graph.  Scores move over it in
rounds: a context scores by the mean over all places where its two words stand
before another word, a value that is no seed by half the mean of its contexts.
Every round changes scores by half as much as the one before, so they settle.
Other words score nothing, so common word pairs stay low however many seeds happen to
follow them.  Values in contexts that score high, and that several different
seeds support, are reported as ``id``.  Texts are read twice, for their values
and to count word pairs; the graph holds only values with digits and their
contexts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from math import log
from zlib import crc32

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.spans import SPAN_TYPE
from shopflow.runtime import checkpointed

KINDS = ("email", "ip", "card", "phone", "id")

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)*")
DIGITS = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: A value that may be an identifier: a run of letters, digits and joints with four digits or more.
VALUE = re.compile(r"[A-Za-z0-9][A-Za-z0-9._/-]*[A-Za-z0-9]")
WORD = re.compile(r"\w+")

#: Least score of a context that reveals identifiers, and least number of different seeds in it.
LEAST_SCORE, LEAST_SEEDS = 0.8, 3
#: What a value takes over from its contexts' scores, and the change below which scores are settled.
PASSED_ON, SETTLED = 0.5, 0.001
#: Characters before a value that are searched first for its two context words.
REACH = 80
#: Different word pairs that are counted in memory before their counts are passed on.
PAIRS_HELD = 200_000
#: Bits that mark which word pairs may be contexts (8 MB at any size), and how many of them Spark keeps in one bitmap.
MARKS, BITMAP = 1 << 26, 1 << 15


def _emails(text: str) -> list[tuple[int, int]]:
    found, free = [], 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL_PART:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            found.append((start, free))
        at = text.find("@", max(at + 1, free))
    return found


def _ips(text: str) -> list[tuple[int, int]]:
    """Four dotted numbers up to 255; a longer chain is read four at a time."""
    found = []
    for chain in DOTTED.finditer(text):
        parts, at = chain.group().split("."), chain.start()
        for i in range(0, len(parts) - 3, 4):
            four = parts[i : i + 4]
            end = at + len(".".join(four))
            if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in four):
                found.append((at, end))
            at = end + 1
    return found


def _luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _cards(text: str) -> list[tuple[int, int]]:
    found = []
    for m in DIGITS.finditer(text):
        if m.end() - m.start() >= 12:
            digits = m.group().replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and _luhn(digits):
                found.append(m.span())
    return found


def _phones(text: str) -> list[tuple[int, int]]:
    return [m.span() for m in PHONE.finditer(text) if 9 <= sum(c in "0123456789" for c in m.group()) <= 15]


FINDERS = (_emails, _ips, _cards, _phones)


def seeds(text: str | None) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of all personal data with a form of its own."""
    return sorted((start, rank, end) for rank, find in enumerate(FINDERS) for start, end in find(text or ""))


def _context(text: str, start: int) -> str | None:
    """The two words before a value, None if it has fewer."""
    reach = REACH
    while True:
        low = max(0, start - reach)
        # The first word found may be the end of a longer one.
        before = WORD.findall(text, low, start)[1 if low else 0 :]
        if len(before) >= 2 or not low:
            return " ".join(before[-2:]).lower() if len(before) >= 2 else None
        reach *= 4


def values(text: str | None, found: list[tuple[int, int, int]]) -> list[tuple[int, int, str, str, bool]]:
    """(start, end, context, value, whether a seed) of seeds and other values that have a context."""
    text = text or ""
    out = [(start, end, _context(text, start), text[start:end], True) for start, _, end in found]
    seen = iter(found)
    nearest = next(seen, None)
    reached = 0
    for m in VALUE.finditer(text) if any(c in text for c in "0123456789") else ():
        if sum(c in "0123456789" for c in m.group()) < 4:
            continue
        while nearest and nearest[0] < m.end():
            reached, nearest = max(reached, nearest[2]), next(seen, None)
        if m.start() >= reached:
            out.append((m.start(), m.end(), _context(text, m.start()), m.group(), False))
    return [v for v in out if v[2]]


def _marks(contexts: DataFrame) -> bytes:
    """``MARKS`` bits, those at the checksums of ``contexts`` (context) set."""
    bit = F.crc32(F.col("context").cast("binary")) % MARKS
    marks = bytearray(MARKS // 8)
    parts = contexts.groupBy(F.floor(bit / BITMAP).alias("part")).agg(F.bitmap_construct_agg(bit % BITMAP).alias("bits"))
    for part, bits in parts.collect():
        marks[part * BITMAP // 8 : (part + 1) * BITMAP // 8] = bits
    return bytes(marks)


def _pair_counter(marks: bytes) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Counts (context, places) of marked word pairs that stand before another word.

    A pair may come several times, and some pairs may be marked by chance.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = Counter()
        for batch in batches:
            for text in batch["text"]:
                words = WORD.findall(text)
                for pair in map(" ".join, zip(words, words[1:-1], strict=False)):
                    context = pair.lower()
                    bit = crc32(context.encode()) % MARKS
                    if marks[bit >> 3] >> (bit & 7) & 1:
                        held[context] += 1
                if len(held) >= PAIRS_HELD:
                    yield pd.DataFrame({"context": list(held), "places": list(held.values())})
                    held.clear()
        if held:
            yield pd.DataFrame({"context": list(held), "places": list(held.values())})

    return count


def _good_contexts(found: DataFrame, texts: DataFrame) -> DataFrame:
    """(context) that introduce personal data, from ``found`` (context, value, seed) in ``texts`` (text)."""
    edges = checkpointed(
        found.groupBy("context", "value").agg(F.max("seed").alias("seed"), F.count(F.lit(1)).alias("times"))
    )
    contexts = checkpointed(edges.groupBy("context").agg(F.sum("times").alias("_times")))
    pairs = (
        texts.where("text IS NOT NULL")
        .mapInPandas(_pair_counter(_marks(contexts)), "context string, places bigint")
        .groupBy("context")
        .agg(F.sum("places").alias("places"))
    )
    # A value that starts within a word has a context that may be no pair of whole words.
    places = checkpointed(
        contexts.join(pairs, "context", "left").select("context", F.greatest("places", "_times").alias("places"))
    )
    score = edges.withColumn("score", F.col("seed").cast("double"))
    settled = places.select("context", F.lit(0.0).alias("before"))
    for _ in range(2 - round(log(SETTLED, 1 / PASSED_ON))):
        # Half a place without personal data is added, so that few places can't make a context certain.
        contexts = checkpointed(
            score.groupBy("context")
            .agg(F.sum(F.col("score") * F.col("times")).alias("_sum"), F.count_if("seed").alias("seeds"))
            .join(places, "context")
            .select("context", (F.col("_sum") / (F.col("places") + 0.5)).alias("context_score"), "seeds")
        )
        change = contexts.join(settled, "context").agg(F.max(F.abs(F.col("context_score") - F.col("before")))).first()[0]
        if (change or 0) < SETTLED:
            break
        settled = contexts.select("context", F.col("context_score").alias("before"))
        others = (
            edges.where("NOT seed").join(contexts, "context").groupBy("value").agg((PASSED_ON * F.avg("context_score")).alias("mean"))
        )
        score = edges.join(checkpointed(others), "value", "left").select(
            "context",
            "value",
            "seed",
            "times",
            F.when(F.col("seed"), 1.0).otherwise(F.coalesce("mean", F.lit(0.0))).alias("score"),
        )
    else:
        raise RuntimeError("the scores of contexts do not settle")
    return contexts.where((F.col("context_score") >= LEAST_SCORE) & (F.col("seeds") >= LEAST_SEEDS)).select("context")


def find_pii(docs: DataFrame) -> DataFrame:
    """(doc_id, base, spans) for every row of ``docs`` (doc_id, text).

    ``base`` holds the spans with a form of their own, ``spans`` those and the
    identifiers that their contexts reveal (kind ``id``).  Offsets count code
    points, ends are exclusive.  NULL and empty texts have no spans.  Repeated
    rows each keep their spans.  Other columns are ignored.
    """

    @F.pandas_udf(
        "base array<struct<start:int,rank:int,end:int,kind:string>>,"
        " around array<struct<start:int,end:int,context:string,value:string,seed:boolean>>"
    )
    def read(text: pd.Series) -> pd.DataFrame:
        base, around = [], []
        for t in text:
            found = seeds(t)
            base.append([{"start": s, "rank": r, "end": e, "kind": KINDS[r]} for s, r, e in found])
            names = ("start", "end", "context", "value", "seed")
            around.append([dict(zip(names, v, strict=True)) for v in values(t, found)])
        return pd.DataFrame({"base": pd.Series(base, dtype=object), "around": pd.Series(around, dtype=object)})

    marked = checkpointed(
        docs.select("doc_id", F.xxhash64("doc_id", "text").alias("_row"), read("text").alias("_found")).select(
            "doc_id", "_row", "_found.*"
        )
    )
    places = marked.select("_row", F.explode("around").alias("_v")).select("_row", "_v.*")
    good = checkpointed(
        _good_contexts(places.select("context", F.xxhash64("value").alias("value"), "seed"), docs.select("text"))
    )
    more = (
        places.where("NOT seed")
        .join(good, "context")
        .groupBy("_row")
        .agg(F.collect_set(F.struct("start", F.lit(len(KINDS) - 1).alias("rank"), "end", F.lit("id").alias("kind"))).alias("_more"))
    )
    return marked.join(more, "_row", "left").select(
        "doc_id",
        F.col("base").cast(SPAN_TYPE).alias("base"),
        F.concat("base", F.coalesce("_more", F.array().cast(SPAN_TYPE))).cast(SPAN_TYPE).alias("spans"),
    )
