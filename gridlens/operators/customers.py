"""Customer table upkeep and customer queries.

* the daily readings export is validated into customer daily facts, with rejected
  rows set aside with a reason;
* customer uploads are merged into the customer table: new keys are inserted and, for
  known keys, only fields the upload supplies overwrite stored values;
* totals and segment ids are copied onto customers from facts and stored assignments;
* search, map points, segment labels and coverage counts are served from the table.

Customer ids are text with thousands commas and stay text throughout.  Joins between
facts and per-customer rows run with adaptive execution, which splits the partition
of a customer holding a large share of all facts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from gridlens.functions.dates import parse_lenient_date, parse_strict_date
from gridlens.functions.labels import segment_label
from gridlens.functions.numbers import nan_to_null, plain_number, round2
from gridlens.functions.text import blank_to_null, contains_like, strip_ws
from gridlens.schema import USER_COLUMNS, USER_IMPORT_TEXT

# ---------------------------------------------------------------- daily facts


def _daily_reason(raw: DataFrame) -> Column:
    key = strip_ws("yc_id")
    date = parse_strict_date(strip_ws("data_date"))
    return (F.when(key.isNull() | (key == ""), F.lit("missing_key"))
            .when(date.isNull(), F.lit("bad_date")))


def validate_daily(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the raw daily export into accepted facts and rejected rows.

    A row is rejected as ``missing_key`` when its trimmed ``yc_id`` is NULL or empty,
    else as ``bad_date`` when its trimmed ``data_date`` is not a real ``yyyy/M/d`` or
    ``yyyy-M-d`` date.  Accepted rows keep repeats; measures keep NULLs, NaN as NULL.
    """
    tagged = raw.withColumn("reason", _daily_reason(raw))
    facts = tagged.filter(F.col("reason").isNull()).select(
        strip_ws("yc_id").alias("yc_id"),
        parse_strict_date(strip_ws("data_date")).alias("data_date"),
        nan_to_null("pap_r").alias("pap_r"),
        nan_to_null("pap_r1").alias("pap_r1"),
        nan_to_null("pap_r2").alias("pap_r2"))
    rejects = tagged.filter(F.col("reason").isNotNull()).select("yc_id", "data_date", "reason")
    return facts, rejects


def export_daily(df: DataFrame) -> DataFrame:
    """The daily fact columns a customer daily export carries, those of them ``df`` has."""
    wanted = ["yc_id", "data_date", "pap_r", "pap_r1", "pap_r2"]
    return df.select(*[c for c in wanted if c in df.columns])


def daily_load_report(raw: DataFrame) -> DataFrame:
    """Rows read, accepted and rejected by the daily load, in one pass."""
    reason = _daily_reason(raw)
    return raw.agg(F.count(F.lit(1)).alias("total"),
                   F.count_if(reason.isNull()).alias("success_count"),
                   F.count_if(reason.isNotNull()).alias("error_count"))


# ---------------------------------------------------------------- segment assignments


def latest_assignments(user_cluster: DataFrame) -> DataFrame:
    """The newest valid segment id per customer from a stored assignment file.

    Valid rows have a non-empty trimmed ``yc_id`` and a trimmed ``cluster`` of ASCII
    digits only.  Per customer the valid row with the largest ``row_no`` wins.
    """
    key = strip_ws("yc_id")
    seg = strip_ws("cluster")
    valid = user_cluster.filter(key.isNotNull() & (key != "") & seg.rlike("^[0-9]+$"))
    return (valid.groupBy(key.alias("yc_id"))
            .agg(F.max_by(seg.try_cast("int"), F.col("row_no")).alias("cluster")))


# ---------------------------------------------------------------- backfills


def backfill_total_value(users: DataFrame, facts: DataFrame) -> DataFrame:
    """Each customer's ``total_value`` = sum of its non-NULL ``pap_r`` over all facts.

    Customers without any non-NULL reading keep their stored value; facts of unknown
    customers are ignored.  Facts are aggregated per customer (partially, per task)
    before they meet the customer table, so the join is one row per customer.
    """
    totals = facts.groupBy("yc_id").agg(F.sum("pap_r").alias("_sum"), F.count("pap_r").alias("_n"))
    joined = users.join(totals, "yc_id", "left")
    return joined.withColumn(
        "total_value", F.when(F.col("_n") > 0, F.col("_sum")).otherwise(F.col("total_value"))
    ).select(*users.columns)


def backfill_cluster_type(users: DataFrame, assignments: DataFrame) -> DataFrame:
    """Set ``cluster_type`` from the winning assignment; other customers keep theirs."""
    joined = users.join(assignments, "yc_id", "left")
    return joined.withColumn("cluster_type", F.coalesce(F.col("cluster"), F.col("cluster_type"))) \
        .select(*users.columns)


def coverage_report(users: DataFrame, facts: DataFrame) -> DataFrame:
    """One row of counts: customers, those with a longitude, a segment and a total, facts."""
    counts = users.agg(F.count(F.lit(1)).alias("users"),
                       F.count("userpoint_x").alias("with_coords"),
                       F.count("cluster_type").alias("with_cluster"),
                       F.count("total_value").alias("with_total"))
    daily_rows = facts.select(F.count(F.lit(1))).scalar()
    return counts.withColumn("daily_rows", daily_rows)


def reading_counts(facts: DataFrame, assignments: DataFrame) -> DataFrame:
    """Each fact with its customer's count of non-NULL readings and its stored segment.

    The per-customer count and segment are computed once per customer and joined back,
    rather than as a window over all facts, so a customer with a third of all rows is
    split across tasks by adaptive skew handling instead of landing in one.
    """
    per_customer = (facts.groupBy("yc_id").agg(F.count("pap_r").cast("int").alias("sum"))
                    .join(assignments, "yc_id", "left"))
    return facts.join(per_customer, "yc_id", "left").select(
        "yc_id", "data_date", "pap_r", "pap_r1", "pap_r2", "sum", "cluster")


def peak_valley(facts: DataFrame, assignments: DataFrame) -> DataFrame:
    """Monthly peak and valley usage per segment; customers without a segment are one of their own.

    Only facts with both measures count.  They are summed per customer and month before they
    meet the segments, so a customer with many facts costs no more than any other.
    """
    both = facts.filter(F.col("pap_r1").isNotNull() & F.col("pap_r2").isNotNull())
    monthly = (both.groupBy("yc_id", F.trunc("data_date", "month").cast("date").alias("month"))
               .agg(F.sum("pap_r1").alias("peak"), F.sum("pap_r2").alias("valley")))
    total = F.col("peak") + F.col("valley")
    return (monthly.join(assignments, "yc_id", "left").groupBy("cluster", "month")
            .agg(F.count(F.lit(1)).alias("customers"), F.sum("peak").alias("peak"), F.sum("valley").alias("valley"))
            .withColumn("peak_percent", F.when(total != 0, 100 * F.col("peak") / total)))


# ---------------------------------------------------------------- labels and stats


def label_segments(users: DataFrame) -> DataFrame:
    """``yc_id``, stored ``cluster_type`` and its display label."""
    return users.select("yc_id", "cluster_type", segment_label("cluster_type").alias("type"))


def segment_stats(users: DataFrame) -> DataFrame:
    """Customers and their share per stored segment id; NULL is its own row."""
    counts = users.groupBy("cluster_type").agg(F.count(F.lit(1)).alias("count"))
    total = counts.select(F.sum("count")).scalar()
    return counts.select("cluster_type", segment_label("cluster_type").alias("type"), "count",
                         (F.col("count") * 100.0 / total).alias("percent"))


# ---------------------------------------------------------------- serving


def map_points(users: DataFrame, limit: int = 1000, cluster_type: int | None = None,
               bbox: tuple[float | None, float | None, float | None, float | None] | None = None) -> DataFrame:
    """Customer points for the map, first ``limit`` by ``yc_id``.

    Customers need both coordinates.  ``cluster_type`` filters one segment (0 is a
    valid value).  ``bbox = (min_lng, max_lng, min_lat, max_lat)`` is inclusive and is
    applied only when all four bounds are given.  Ordering plus limit plans as a top-k.
    """
    cond = F.col("userpoint_x").isNotNull() & F.col("userpoint_y").isNotNull()
    if cluster_type is not None:
        cond &= F.col("cluster_type") == cluster_type
    if bbox is not None and all(b is not None for b in bbox):
        min_lng, max_lng, min_lat, max_lat = bbox
        cond &= F.col("userpoint_x").between(min_lng, max_lng) & F.col("userpoint_y").between(min_lat, max_lat)
    return (users.filter(cond).orderBy("yc_id").limit(limit)
            .select("yc_id", F.col("userpoint_x").alias("lng"), F.col("userpoint_y").alias("lat"),
                    "cluster_type", segment_label("cluster_type").alias("type"),
                    round2("total_value").alias("value")))


def _matches(users: DataFrame, keyword: str | None, page: int, page_size: int) -> DataFrame:
    if page < 1:
        raise ValueError("page must be at least 1")
    if not 1 <= page_size <= 100:
        raise ValueError("page_size must be between 1 and 100")
    return users.filter(contains_like("yc_id", keyword) | contains_like("meter_id", keyword)) if keyword else users


def _page(matches: DataFrame, skip: int, start: int, page_size: int, total: Column) -> DataFrame:
    """``page_size`` matches after the first ``skip`` in order, numbered from ``start`` + 1."""
    rows = matches.orderBy("yc_id").offset(skip).limit(page_size)
    rows = rows.withColumn("id", (F.row_number().over(Window.orderBy("yc_id")) + start).cast("int"))
    return rows.select("id", *USER_COLUMNS, total.alias("total"),
                       F.ceil(total / F.lit(page_size)).cast("int").alias("total_pages"))


def search_page(users: DataFrame, keyword: str | None = None, page: int = 1,
                page_size: int = 10) -> DataFrame:
    """One page of customers whose ``yc_id`` or ``meter_id`` contains ``keyword``.

    Matches are ordered by ``yc_id`` and numbered from 1; the page carries ``total``
    matches and ``total_pages``.  Only the page is sorted and numbered (a top-k with
    offset); the total is a separate count, not a window over all matches.
    """
    matches = _matches(users, keyword, page, page_size)
    start = (page - 1) * page_size
    return _page(matches, start, start, page_size, matches.select(F.count(F.lit(1))).scalar())


def write_sorted_users(users: DataFrame, path: str, parts: int | None = None) -> None:
    """Write the customers in ranges of ``yc_id``, one folder per range (``part`` 0, 1, ...).

    Spark chooses the number of ranges by size unless ``parts`` is given.
    """
    ranges = users.repartitionByRange(parts, "yc_id") if parts else users.repartitionByRange("yc_id")
    (ranges.withColumn("part", F.spark_partition_id())
     .write.mode("overwrite").partitionBy("part").parquet(path))


def search_sorted_page(users: DataFrame, keyword: str | None = None, page: int = 1, page_size: int = 10) -> DataFrame:
    """The same page as :func:`search_page`, from a table written by :func:`write_sorted_users`.

    The matches of each range are counted without sorting them, so that only the ranges that
    hold the page are read and sorted: a late page costs no more than the first.
    """
    matches = _matches(users, keyword, page, page_size)
    start = (page - 1) * page_size
    counts = matches.groupBy("part").count().orderBy("part").collect()
    parts, total, skip = [], 0, 0
    for part, n in counts:
        if total < start + page_size and total + n > start:
            skip = skip if parts else start - total
            parts.append(part)
        total += n
    return _page(matches.filter(F.col("part").isin(parts)), skip, start, page_size, F.lit(total).cast("bigint"))


# ---------------------------------------------------------------- customer upload


def _import_reason(rows: DataFrame) -> Column:
    key = F.col("yc_id")
    bad_number = None
    for c in ("contract_cap", "userpoint_x", "userpoint_y"):
        bad = F.col(c).isNotNull() & ~plain_number(F.col(c))
        bad_number = bad if bad_number is None else bad_number | bad
    return (F.when(key.isNull() | (F.lower(key) == "nan"), F.lit("missing_key"))
            .when(bad_number, F.lit("bad_number")))


def normalize_upload(upload: DataFrame) -> DataFrame:
    """Trim every text field of an upload, empty text as NULL, and tag a reject reason.

    ``missing_key``: ``yc_id`` NULL or ``nan`` in any case.  ``bad_number``: a
    numeric field present but not a plain decimal number.  Accepted rows get typed
    numbers and a ``build_date`` parsed from ``yyyy-M-d`` or ``yyyy/M/d`` with an
    optional time part (other text becomes NULL).
    """
    trimmed = upload.select("row_no", F.col("yc_id").alias("raw_yc_id"),
                            *[blank_to_null(c).alias(c) for c in USER_IMPORT_TEXT])
    return trimmed.withColumn("reason", _import_reason(trimmed))


def upload_rejects(normalized: DataFrame) -> DataFrame:
    """Rejected upload rows: ``row_no``, ``yc_id`` as uploaded and the reason."""
    return normalized.filter(F.col("reason").isNotNull()).select(
        "row_no", F.col("raw_yc_id").alias("yc_id"), "reason")


def accepted_upload(normalized: DataFrame) -> DataFrame:
    ok = normalized.filter(F.col("reason").isNull())
    return ok.select(
        "row_no", "yc_id", "meter_id", parse_lenient_date("build_date").alias("build_date"),
        "trade_code", "elec_type_code", "cons_sort_code", "volt_code",
        *[F.col(c).try_cast("double").alias(c) for c in ("contract_cap", "userpoint_x", "userpoint_y")])


MERGED_FIELDS = ["meter_id", "build_date", "trade_code", "elec_type_code", "cons_sort_code",
                 "volt_code", "contract_cap", "userpoint_x", "userpoint_y"]


def merge_users(users: DataFrame, accepted: DataFrame) -> DataFrame:
    """Insert new customers and update known ones from accepted upload rows.

    Per customer, each field takes the value of the latest upload row (largest
    ``row_no``) that supplies it, else the stored value.  ``cluster_type`` and
    ``total_value`` keep stored values and are NULL for new customers.  Merging the
    same upload twice gives the same table.
    """
    latest = accepted.groupBy("yc_id").agg(*[
        F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("row_no"))).alias(f"_new_{c}")
        for c in MERGED_FIELDS])
    merged = users.join(latest, "yc_id", "full")
    out = [F.col("yc_id")]
    for c in USER_COLUMNS[1:]:
        if c in MERGED_FIELDS:
            out.append(F.coalesce(F.col(f"_new_{c}"), F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return merged.select(*out)


def upload_changes(users: DataFrame, accepted: DataFrame, merged: DataFrame) -> DataFrame:
    """What a merge did to every customer of the upload.

    ``action`` is ``inserted`` for a customer that ``users`` lacks, else ``updated`` or
    ``unchanged``.  ``changed`` lists the fields whose value is another one in ``merged``,
    in column order; for a new customer those that have a value.  ``last_row`` is the
    row of the customer's last accepted line.
    """
    fields = [c for c in USER_COLUMNS if c in MERGED_FIELDS]
    uploaded = accepted.groupBy("yc_id").agg(F.max("row_no").alias("last_row"))
    before = users.select("yc_id", F.struct(*fields).alias("old"))
    after = merged.select("yc_id", F.struct(*fields).alias("new"))
    names = [F.when(~F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")), F.lit(c)) for c in fields]
    rows = uploaded.join(after, "yc_id").join(before, "yc_id", "left").withColumn("changed", F.array_compact(F.array(*names)))
    action = (F.when(F.col("old").isNull(), "inserted").when(F.size("changed") > 0, "updated").otherwise("unchanged"))
    return rows.select("yc_id", action.alias("action"), "changed", "last_row")


def upsert_report(users: DataFrame, normalized: DataFrame) -> DataFrame:
    """Counts of an upload merge, with the first ten rejected ``row_no`` values."""
    counts = normalized.agg(F.count(F.lit(1)).alias("total"),
                            F.count_if(F.col("reason").isNotNull()).alias("error_count"))
    keys = normalized.filter(F.col("reason").isNull()).select("yc_id").distinct()
    known = keys.join(users.select("yc_id", F.lit(True).alias("_known")), "yc_id", "left")
    inserted = known.select(F.count_if(F.col("_known").isNull())).scalar()
    updated = known.select(F.count_if(F.col("_known").isNotNull())).scalar()
    first = (normalized.filter(F.col("reason").isNotNull()).select("row_no").orderBy("row_no").limit(10)
             .agg(F.sort_array(F.collect_list("row_no")).alias("first_errors")))
    return counts.select(
        "total", (F.col("total") - F.col("error_count")).alias("success_count"), "error_count",
        inserted.alias("inserted"), updated.alias("updated"),
        first.select("first_errors").scalar().alias("first_errors"))


# ---------------------------------------------------------------- map tiles

FIRST_ZOOM, LAST_ZOOM = 3, 18


def map_tiles(users: DataFrame) -> DataFrame:
    """Customers, their total consumption and mean place per web map tile, zoom level and segment.

    Customers are summed once, per tile of the deepest level; each level above adds up those tiles.
    Customers without a place on the map (latitudes within 85 degrees) are left out.
    """
    lng, lat = F.col("userpoint_x"), F.radians("userpoint_y")
    width = 1 << LAST_ZOOM
    x = F.floor((lng + 180) / 360 * width)
    y = F.floor((1 - F.log(F.tan(lat) + 1 / F.cos(lat)) / F.pi()) / 2 * width)
    deepest = (users.where((lng >= -180) & (lng < 180) & F.col("userpoint_y").between(-85, 85))
               .groupBy(x.cast("int").alias("x"), y.cast("int").alias("y"), "cluster_type")
               .agg(F.count("*").alias("customers"), F.sum(F.coalesce("total_value", F.lit(0.0))).alias("value"),
                    F.sum("userpoint_x").alias("lng"), F.sum("userpoint_y").alias("lat")))
    levels = deepest.withColumn("zoom", F.explode(F.sequence(F.lit(FIRST_ZOOM), F.lit(LAST_ZOOM))))
    above = F.expr(f"cast(power(2, {LAST_ZOOM} - zoom) as int)")
    return (levels.groupBy("zoom", F.floor(F.col("x") / above).cast("int").alias("x"),
                           F.floor(F.col("y") / above).cast("int").alias("y"), "cluster_type")
            .agg(F.sum("customers").alias("customers"), F.sum("value").alias("value"),
                 (F.sum("lng") / F.sum("customers")).alias("lng"), (F.sum("lat") / F.sum("customers")).alias("lat")))
