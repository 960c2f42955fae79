"""Reports of spans found in texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def span_report(found: DataFrame, base: tuple[str, ...], more: tuple[str, ...]) -> DataFrame:
    """Per document: counts of the base kinds, a digest of their spans, and all spans as text.

    ``found``: doc_id and spans, array of (start, end, kind). Spans are written kind:start:end by
    start, then in the order of the kinds.
    """
    rank = F.create_map(*[F.lit(x) for i, k in enumerate(base + more) for x in (k, i)])
    ordered = F.array_sort(F.transform("spans", lambda s: F.struct(
        s["start"].alias("start"), rank[s["kind"]].alias("rank"), s["end"].alias("end"), s["kind"].alias("kind"))))

    def text(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    known = F.filter("spans", lambda s: rank[s["kind"]] < len(base))
    return (found.select("doc_id", ordered.alias("spans"))
            .select("doc_id", *map(count, base), F.sha2(text(known).cast("binary"), 256).alias("base_sha256"), text(F.col("spans")).alias("spans")))
