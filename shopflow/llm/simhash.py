"""Near-duplicate documents by SimHash, found over the anchors of a covering code.

A fingerprint has 64 bits, one vote per word shingle.  Documents whose
fingerprints differ in at most ``max_bits`` bits are linked, and linked
documents form groups.

Candidate pairs come from a covering code.  The anchors are the codewords of
a Hamming code on bits 0 to 62, with bit 63 free, so every 64-bit value lies
within one bit of an anchor (covering radius 1).  Two fingerprints at most t
bits apart have a value between them that is within t/2 (rounded up) of both.
Each fingerprint is therefore copied to the nearest anchor of every value that
close to it: two linked fingerprints always meet at an anchor, and all copies
lie within the covering radius plus half the threshold.  For two bits that is
about 33 copies of 16 bytes for each distinct fingerprint.  An anchor can hold
2,081 distinct fingerprints at most (the values within two bits of it), so no
group grows with the data, however many copies a document has.
"""

from __future__ import annotations

from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.operators.graphs import connected_components
from shopflow.runtime import checkpointed

HASH_SEED = 42
#: Shingles whose 64 votes are counted at once; bounds memory on long texts.
VOTE_BLOCK = 1 << 16
#: Fingerprints expanded to anchors at once.
ANCHOR_BLOCK = 1 << 10


def simhash(text: bytes | None, shingle_words: int) -> int:
    """Fingerprint of one UTF-8 text: a bit is set if over half the shingle hashes set it.

    Words are runs of anything but ASCII whitespace, with A-Z in lower case.
    A text with fewer words than a shingle is one shingle; one without words
    has fingerprint zero.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends[:-1]]
    last = min(shingle_words, len(words)) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.array(
        [digest(joined[a : b - 1], HASH_SEED) for a, b in zip(starts, ends[last:], strict=False)], dtype="<u8"
    )
    votes = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), VOTE_BLOCK):
        block = hashes[i : i + VOTE_BLOCK].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, fingerprint) of every row; the 64 bits are held in a signed long."""

    @F.pandas_udf("bigint")
    def fingerprint(text: pd.Series) -> pd.Series:
        bits = np.array([simhash(t, shingle_words) for t in text], dtype=np.uint64)
        return pd.Series(bits.view(np.int64))

    return docs.select("doc_id", fingerprint(F.col("text").cast("binary")).alias("fingerprint"))


def _flips(most: int) -> np.ndarray:
    """Every 64-bit value with at most ``most`` bits set."""
    return np.array(
        [sum(1 << b for b in bits) for n in range(most + 1) for bits in combinations(range(64), n)], dtype=np.uint64
    )


def _syndromes(values: np.ndarray) -> np.ndarray:
    """XOR of the 1-based positions of the bits set among bits 0 to 62."""
    out = np.zeros(values.shape, dtype=np.uint64)
    for j in range(6):
        mask = np.uint64(sum(1 << (p - 1) for p in range(1, 64) if p >> j & 1))
        out |= (np.bitwise_count(values & mask).astype(np.uint64) & np.uint64(1)) << np.uint64(j)
    return out


def anchors(values: np.ndarray, max_bits: int) -> list[np.ndarray]:
    """For each fingerprint, the distinct anchors that it is copied to."""
    flips = _flips((max_bits + 1) // 2)
    flip_syndromes = _syndromes(flips)
    # The bit to correct for each syndrome; 0 means that the value is an anchor.
    correct = np.array([0] + [1 << p for p in range(63)], dtype=np.uint64)
    found = []
    for i in range(0, len(values), ANCHOR_BLOCK):
        block = values[i : i + ANCHOR_BLOCK]
        at = block[:, None] ^ flips ^ correct[_syndromes(block)[:, None] ^ flip_syndromes]
        found += [np.unique(row) for row in at]
    return found


def _local_links(prints: np.ndarray, max_bits: int) -> list[dict]:
    """Links that connect the fingerprints of one anchor as all close pairs would."""
    bits = prints.view(np.uint64)
    close = np.bitwise_count(bits[:, None] ^ bits) <= max_bits
    label = np.arange(len(bits))
    while True:
        lower = np.where(close, label, len(bits)).min(axis=1)
        if (lower == label).all():
            break
        label = lower
    return [{"src": int(prints[i]), "dst": int(prints[j])} for i, j in enumerate(label) if i != j]


def _groups(distinct: DataFrame, max_bits: int) -> DataFrame:
    """``distinct``, which has a row for each fingerprint, with the ``group`` that it belongs to.

    A group is named by the smallest of its linked fingerprints.
    """

    @F.pandas_udf("array<bigint>")
    def anchors_of(fingerprint: pd.Series) -> pd.Series:
        found = anchors(fingerprint.to_numpy(np.int64).view(np.uint64), max_bits)
        return pd.Series([a.view(np.int64) for a in found], dtype=object)

    @F.pandas_udf("array<struct<src:bigint,dst:bigint>>")
    def links_of(members: pd.Series) -> pd.Series:
        return pd.Series([_local_links(np.asarray(m, np.int64), max_bits) for m in members], dtype=object)

    met = (
        distinct.select("fingerprint", F.explode(anchors_of("fingerprint")).alias("anchor"))
        .groupBy("anchor")
        .agg(F.collect_list("fingerprint").alias("members"))
        .where(F.size("members") > 1)
    )
    links = met.select(F.explode(links_of("members")).alias("link")).select("link.*")
    components = connected_components(links).select(F.col("node").alias("fingerprint"), F.col("component_id").alias("group"))
    return distinct.join(components, "fingerprint", "left").withColumn("group", F.coalesce("group", "fingerprint"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs`` (doc_id long, text).

    ``component_id`` is the smallest doc_id reachable over links, the row's
    own included.  NULL and empty texts have fingerprint zero and link like
    any other, as do rows without a doc_id; it is NULL where no row of the
    group has one.  Other columns are ignored.
    """
    marked = checkpointed(fingerprints(docs, shingle_words))
    first = checkpointed(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    grouped = checkpointed(_groups(first, max_bits))
    named = grouped.groupBy("group").agg(F.min("first_id").alias("component_id"))
    components = checkpointed(grouped.join(named, "group").select("fingerprint", "component_id"))
    return marked.join(components, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """One row of ``docs`` for each group of near-duplicates.

    The row with the smallest doc_id stays; rows without a doc_id stay only
    where no row of their group has one.  Rows that share a doc_id are told
    apart by all that they hold, and of equal rows one stays.
    """
    key = F.struct(F.col("doc_id").isNull(), F.col("doc_id"), F.xxhash64(*docs.columns).alias("row"))
    marked = checkpointed(fingerprints(docs.select(key.alias("doc_id"), "text"), shingle_words))
    first = checkpointed(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("key")))
    kept = checkpointed(_groups(first, max_bits).groupBy("group").agg(F.min("key").alias("key")).select("key.doc_id", "key.row"))
    rows = docs.select(F.struct("*").alias("_row"), F.xxhash64(*docs.columns).alias("_hash"))
    stay = rows.join(
        kept.select(F.col("doc_id").alias("_id"), F.col("row").alias("_kept")),
        (F.col("_hash") == F.col("_kept")) & F.col("_row.doc_id").eqNullSafe(F.col("_id")),
        "left_semi",
    )
    repeated = marked.groupBy("doc_id").count().where("count > 1").select(F.col("doc_id.row").alias("_hash"))
    if repeated.isEmpty():
        return stay.select("_row.*")
    again = stay.join(repeated, "_hash", "left_semi").dropDuplicates(["_hash"])
    return stay.join(repeated, "_hash", "left_anti").select("_row.*").unionByName(again.select("_row.*"))
