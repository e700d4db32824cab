"""Which pages share their visitors: the "who also viewed" question for all pages at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.sources.store import checkpointed


def _shared_by_busy(pages: DataFrame, k: int) -> DataFrame:
    """For each page, partners that it may share busy visitors with only.

    Pages with the same busy visitors form a class. Within a class, fewer
    visitors mean a higher similarity to any given page, so only the first
    k + 1 of each class can be among its best k (one may be the page itself).
    """
    classes = pages.filter(F.size("busy") > 0)
    in_class = Window.partitionBy("busy").orderBy("visitors", "pageid")
    first = classes.withColumn("_place", F.row_number().over(in_class)).filter(F.col("_place") <= k + 1)
    member = classes.select("busy").distinct().select("busy", F.explode("busy").alias("visitorid"))
    other = member.select(F.col("busy").alias("_other"), "visitorid")
    linked = member.join(other, "visitorid").select("busy", "_other").distinct()
    partners = linked.join(first.select(F.col("busy").alias("_other"), F.col("pageid").alias("related_pageid")), "_other")
    return classes.select("pageid", "busy").join(partners, "busy").filter("pageid != related_pageid").select(
        "pageid", "related_pageid", F.lit(0).cast("long").alias("quiet"))


def related_pages(records: DataFrame, k: int = 10, busy: int = 200) -> DataFrame:
    """The ``k`` pages most similar to each page, by shared visitors over all visitors of both.

    Visitors of up to ``busy`` pages are counted pair by pair. Those of more
    pages, such as crawlers, would give a square of pairs; they are kept as a
    list with each page instead and compared by class. The result is exact
    either way. Similarities are ordered as fractions, exact for pages with up
    to 10^9 visitors. Empty visitor ids identify nobody.
    """
    seen = checkpointed(records.select("pageid", "visitorid").filter("pageid is not null and visitorid != ''").distinct())
    many = seen.groupBy("visitorid").agg(F.count("*").alias("_pages")).filter(F.col("_pages") > busy)
    marked = seen.join(many, "visitorid", "left")
    pages = checkpointed(marked.groupBy("pageid").agg(
        F.count("*").alias("visitors"),
        F.sort_array(F.collect_list(F.when(F.col("_pages").isNotNull(), F.col("visitorid")))).alias("busy")))
    quiet = marked.filter("_pages is null").select("visitorid", "pageid")
    pairs = quiet.join(quiet.withColumnRenamed("pageid", "related_pageid"), "visitorid").filter("pageid < related_pageid").groupBy(
        "pageid", "related_pageid").agg(F.count("*").alias("quiet"))
    both_ways = F.inline(F.array(
        F.struct("pageid", "related_pageid", "quiet"),
        F.struct(F.col("related_pageid").alias("pageid"), F.col("pageid").alias("related_pageid"), "quiet")))
    candidates = pairs.select(both_ways).unionByName(_shared_by_busy(pages, k)).groupBy(
        "pageid", "related_pageid").agg(F.max("quiet").alias("quiet"))
    related = pages.select(F.col("pageid").alias("related_pageid"), F.col("visitors").alias("_visitors"), F.col("busy").alias("_busy"))
    compared = (
        candidates.join(pages, "pageid").join(related, "related_pageid")
        .withColumn("common_visitors", F.col("quiet") + F.size(F.array_intersect("busy", "_busy")))
        .withColumn("_all", F.col("visitors") + F.col("_visitors") - F.col("common_visitors"))
    )
    exact = F.expr("cast(common_visitors as decimal(19,0)) * 1000000000000000000BD div _all")
    best = Window.partitionBy("pageid").orderBy(exact.desc(), "related_pageid")
    return compared.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select(
        "pageid", "rank", "related_pageid", "common_visitors", (F.col("common_visitors") / F.col("_all")).alias("similarity"))
