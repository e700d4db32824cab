"""Seeded, distributed generator of synthetic access logs.

Every value is a pure function of the row id, the seed and a per-column
salt (``xxhash64``), so the same seed gives the same rows under any
partitioning and the job scales with ``spark.range``. The traffic rules:

* status: ``i % U(1,100)`` is 0 -> 500, 1 -> 404, 2 -> 403, 3 -> 201, else 200,
  where ``i`` is the 1-based line number in its file;
* level: the level the status implies, DEBUG instead of INFO when
  ``i % U(1,3) == 1``;
* version: ``i % U(1,3)`` is 0 -> HTTP/1.0, 1 -> HTTP/1.1, else HTTP/2.0;
* method: 201 is PUT; 200 draws ``i % U(1,6)``: 1 HEAD, 2 DELETE, else GET;
  other codes draw ``i % U(1,10)``: 1 HEAD, 2 DELETE, 3 PATCH, 4 POST,
  5 PUT, else GET;
* visitor: ``Visitor-N`` with N uniform in [0, visitors);
* page: a uniform entry of the page list (repeated entries weigh more);
* ip: first octet U(1,255); for visitors 6..249 the other three lie within
  5 of N, otherwise each is U(lo, hi) with lo = U(1,125), hi = U(125,250).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions import derived_level
from loglens.operators.scan import number_rows
from loglens.schema import LOG_COLUMNS


def _uniform(row_id: Column, seed: int, salt: int, lo: int | Column, hi: int | Column) -> Column:
    """Integer uniform in [lo, hi] derived from (row id, seed, salt)."""
    lo_c = lo if isinstance(lo, Column) else F.lit(lo)
    hi_c = hi if isinstance(hi, Column) else F.lit(hi)
    h = F.xxhash64(row_id, F.lit(int(seed)), F.lit(int(salt)))
    return lo_c + F.pmod(h, (hi_c - lo_c + 1).cast("long"))


def synth_logs(
    spark: SparkSession,
    pages: DataFrame,
    files: int = 50,
    records: int = 1000,
    visitors: int = 1000,
    seed: int = 0,
    start: int = 1_772_323_200_000,
    step_ms: int = 4,
) -> DataFrame:
    """``files * records`` generated rows with file_no, line_no and the log columns.

    ``pages`` holds the page list (``pageid``, optionally ``entry_no`` to fix
    its order). Timestamps start at ``start`` and advance ``step_ms`` per row.
    """
    order = ["entry_no", "pageid"] if "entry_no" in pages.columns else ["pageid"]
    numbered = number_rows(pages.select(*order), order, "_entry").select("_entry", "pageid")
    n_pages = numbered.count()
    if n_pages == 0:
        raise ValueError("empty page list")

    rid = F.col("id")
    i = F.col("line_no").cast("long")

    def u(salt: int, lo: int | Column, hi: int | Column) -> Column:
        return _uniform(rid, seed, salt, lo, hi)

    rows = spark.range(int(files) * int(records)).select(
        rid,
        (rid / F.lit(int(records))).cast("int").alias("file_no"),
        (F.pmod(rid, F.lit(int(records))) + 1).cast("int").alias("line_no"),
    )
    status_draw = F.pmod(i, u(1, 1, 100))
    status = (F.when(status_draw == 0, 500).when(status_draw == 1, 404)
              .when(status_draw == 2, 403).when(status_draw == 3, 201).otherwise(200))
    version_draw = F.pmod(i, u(3, 1, 3))
    version = (F.when(version_draw == 0, "HTTP/1.0").when(version_draw == 1, "HTTP/1.1")
               .otherwise("HTTP/2.0"))
    ok_draw = F.pmod(i, u(4, 1, 6))
    other_draw = F.pmod(i, u(5, 1, 10))
    s = F.col("statuscode")
    method = (
        F.when(s == 201, "PUT")
        .when(s == 200, F.when(ok_draw == 1, "HEAD").when(ok_draw == 2, "DELETE").otherwise("GET"))
        .otherwise(F.when(other_draw == 1, "HEAD").when(other_draw == 2, "DELETE")
                   .when(other_draw == 3, "PATCH").when(other_draw == 4, "POST")
                   .when(other_draw == 5, "PUT").otherwise("GET"))
    )
    n = F.col("_visitor")
    near = n.between(6, 249)
    lo = F.when(near, n - 5).otherwise(u(12, 1, 125))
    hi = F.when(near, n + 5).otherwise(u(13, 125, 250))
    ip = F.concat_ws(".", u(8, 1, 255), u(9, lo, hi), u(10, lo, hi), u(11, lo, hi))

    drawn = (
        rows.withColumn("statuscode", status.cast("int"))
        .withColumn("_visitor", u(6, 0, int(visitors) - 1))
        .withColumn("_entry", u(7, 1, n_pages).cast("long"))
        .select(
            "file_no", "line_no",
            (F.lit(int(start)) + rid * F.lit(int(step_ms))).alias("timestamp"),
            "_entry",
            F.concat(F.lit("Visitor-"), n.cast("string")).alias("visitorid"),
            ip.alias("ip"),
            derived_level(s, F.pmod(i, u(2, 1, 3)) == 1).alias("loglevel"),
            method.alias("httpmethod"),
            version.alias("httpversion"),
            "statuscode",
        )
    )
    joined = drawn.join(numbered, "_entry")
    return joined.select("file_no", "line_no", *LOG_COLUMNS)
