"""Secrets in texts, judged by how many repositories and owners share them.

A credential that many repositories or many owners carry is an example copied
from documentation; one that only few have looks live, even if a mirror or a
near copy took it to another owner.  Every candidate is hashed, and hashes are
counted over the whole corpus by distinct repositories and owners.

Candidates are assignments to names such as ``password``, access key ids and
long hexadecimal numbers, which are always reported, and other long mixed
strings (``opaque``), which are reported only where they look live.
Everything is Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.llm.spans import SPAN_TYPE, sums_before
from shopflow.runtime import checkpointed

#: Pattern of each kind, the group that holds the secret, and its least length.
KINDS = {
    "assign": (
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": (r"AKIA[A-Z0-9]{14,}", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
    "opaque": (r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{24,}", 0, 24),
}
#: Kinds that are reported only where they look live.
EXTRA = ("opaque",)

def _matches(text: Column, kind: str, rank: int) -> Column:
    """Leftmost non-overlapping matches of one kind as (start, rank, end, kind, secret)."""
    pattern, group, least = KINDS[kind]
    # Text between matches and the matches themselves alternate, so their lengths give the places.
    pairs = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit")
    )

    pairs = F.filter(pairs, lambda p: p["hit"].isNotNull())
    before = sums_before(F.transform(pairs, lambda p: F.length(p["gap"]) + F.length(p["hit"])))

    def place(pair: Column, at: Column) -> Column:
        start = at + F.length(pair["gap"])
        return F.struct(start.alias("start"), (start + F.length(pair["hit"])).alias("end"), pair["hit"].alias("hit"))

    placed = F.zip_with(pairs, before, place)

    def secret(hit: Column) -> Column:
        return F.regexp_extract(hit, pattern, group) if group else hit

    # Opaque strings mix digits with upper and lower case; other long words are prose or paths.
    mixed = ("[0-9]", "[a-z]", "[A-Z]") if kind in EXTRA else ()

    def long_enough(m: Column) -> Column:
        ok = F.length(secret(m["hit"])) >= least
        for pattern in mixed:
            ok = ok & m["hit"].rlike(pattern)
        return ok

    found = F.transform(
        F.filter(placed, long_enough),
        lambda m: F.struct(
            m["start"].alias("start"),
            F.lit(rank).alias("rank"),
            m["end"].alias("end"),
            F.lit(kind).alias("kind"),
            F.xxhash64(secret(m["hit"])).alias("secret"),
        ),
    )
    empty = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string,secret:bigint>>")
    return F.when(text.rlike(pattern), found).otherwise(empty)


def find_secrets(
    docs: DataFrame, repository: str = "doc_id", owner: str = "source", most_repositories: int = 20, most_owners: int = 10
) -> DataFrame:
    """(doc_id, base, spans, n_live, n_copied) for every row of ``docs`` (doc_id, text, ...).

    ``repository`` and ``owner`` name the columns that tell where a text comes
    from.  ``base`` holds the spans of all kinds but ``opaque``, ``spans``
    those and the opaque strings that look live.  A secret looks live if at most
    ``most_repositories`` repositories and ``most_owners`` owners have it; a NULL
    owner or repository is one like any other.  Owners act on their own, so
    fewer of them are enough, while one owner may mirror a live secret.  Both are
    absolute numbers: in a larger corpus the same secret may turn out to be
    copied, so choose them for the corpus.  ``n_live`` and ``n_copied`` count the document's spans of each
    sort.  Offsets count code points, ends are exclusive.  NULL and empty
    texts have no spans.  Repeated rows each keep their spans and count once as
    holders of a secret.  Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    marked = checkpointed(
        docs.select(
            "doc_id",
            F.coalesce(F.col(repository).cast("string"), F.lit("")).alias("_repository"),
            F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("_owner"),
            F.xxhash64("doc_id", text).alias("_row"),
            text.alias("_text"),
        ).select(
            "doc_id",
            "_repository",
            "_owner",
            "_row",
            F.concat(*[_matches(F.col("_text"), kind, rank) for rank, kind in enumerate(KINDS)]).alias("_found"),
        )
    )
    places = marked.select("_row", "_repository", "_owner", F.explode("_found").alias("_span")).withColumn(
        "secret", F.col("_span.secret")
    )
    # Copies within a repository and owner are merged first, so a secret that
    # a large part of the corpus has stays cheap to count.
    owners = checkpointed(
        places.groupBy("secret", "_owner", "_repository")
        .agg(F.lit(1))
        .groupBy("secret", "_owner")
        .agg(F.count(F.lit(1)).alias("repositories"))
        .groupBy("secret")
        .agg(F.count(F.lit(1)).alias("owners"), F.sum("repositories").alias("repositories"))
    )
    live = (F.col("repositories") <= most_repositories) & (F.col("owners") <= most_owners)
    judged = (
        places.select("_row", "_span", "secret")
        .distinct()
        .join(owners, "secret")
        .groupBy("_row")
        .agg(
            F.collect_list(F.when(live & F.col("_span.kind").isin(*EXTRA), F.col("_span"))).alias("_more"),
            F.count_if(live).alias("n_live"),
            F.count_if(~live & ~F.col("_span.kind").isin(*EXTRA)).alias("n_copied"),
        )
    )

    def plain(spans: Column) -> Column:
        return F.transform(spans, lambda s: s.dropFields("secret")).cast(SPAN_TYPE)

    base = F.filter("_found", lambda s: ~s["kind"].isin(*EXTRA))
    # An opaque string that a base span holds is no further secret.
    more = F.filter(
        F.coalesce("_more", F.array().cast("array<struct<start:int,rank:int,end:int,kind:string,secret:bigint>>")),
        lambda m: ~F.exists(base, lambda b: (b["start"] < m["end"]) & (m["start"] < b["end"])),
    )
    return marked.join(judged, "_row", "left").select(
        "doc_id",
        plain(base).alias("base"),
        plain(F.concat(base, more)).alias("spans"),
        F.coalesce("n_live", F.lit(0)).alias("n_live"),
        F.coalesce("n_copied", F.lit(0)).alias("n_copied"),
    )
