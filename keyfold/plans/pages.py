"""Page views: qualifying views per page, per user, per minute, and the
page-count changelog and its downstream table.

A view record is keyed by user id; the value is JSON ``{"userId", "page",
"duration"}`` bound by name.  A null value is a tombstone, a value that is not
a JSON object is ``bad_json``.  ``page`` is kept exactly (case and spaces),
``duration`` is 0 when missing or null.  A view qualifies when its duration is
strictly above 10 ms and it names a page.

The page-count changelog (``count_updates``) carries the running count per
page as 8-byte big-endian values; a null value deletes the page and any other
value is rejected.

Plans: decoding happens before the dedupe shuffle; counts are map-side
combined (the top page and the hot user collapse before the shuffle);
distinct visitors use HyperLogLog++ sketches; the changelog is the chunked
running scan over (page, offset chunk).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.codecs import bytes_to_long, long_to_bytes, text_to_bytes
from ..functions.json import as_long, as_text, field, with_object
from ..operators.aggregates import latest_per_key, running_aggregate, time_chunks
from ..session import run_dir
from ..sources.sinks import publish_topic, write_table
from ..sources.topics import LOG_ORDER, distinct_records, read_topic, topic_path, utf8_text

TOPIC = "page_views"
COUNT_TOPIC = "count_updates"

# Views last strictly longer than this many milliseconds to count.
MIN_DURATION_MS = 10


def decode_views(records: DataFrame, dedupe: bool = True) -> DataFrame:
    """One row per record: partition, offset, user_key, user_id, page,
    duration, ts, reason (``tombstone``, ``bad_json`` or null); plus ``raw``."""
    # Staged projections, as in the bank decoder: each step is a column.
    rows = records.select("partition", "offset", utf8_text("key").alias("user_key"),
                          F.col("timestamp").alias("ts"), F.col("value").alias("raw"),
                          utf8_text("value").alias("_text"))
    rows = with_object(rows, "_text", "_obj")
    obj = F.col("_obj")
    ok = obj.isNotNull()
    reason = (F.when(F.col("raw").isNull(), "tombstone")
              .when(~ok, "bad_json"))
    decoded = rows.select(
        "partition", "offset", "user_key",
        F.when(ok, as_text(field(obj, "userId"))).alias("user_id"),
        F.when(ok, as_text(field(obj, "page"))).alias("page"),
        F.when(ok, F.coalesce(as_long(field(obj, "duration")), F.lit(0))).cast("bigint").alias("duration"),
        "ts", reason.alias("reason"), "raw")
    return distinct_records(decoded) if dedupe else decoded


def qualifying(decoded: DataFrame, min_duration: int = MIN_DURATION_MS) -> DataFrame:
    """Accepted views longer than ``min_duration`` that name a page."""
    return decoded.where(F.col("reason").isNull() & (F.col("duration") > min_duration)
                         & F.col("page").isNotNull())


def quarantine(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("reason").isNotNull()) \
        .select("partition", "offset", "user_key", "ts", "reason", "raw")


def count_pages(views: DataFrame) -> DataFrame:
    """page, count of qualifying views."""
    return views.groupBy("page").agg(F.count(F.lit(1)).alias("count"))


def views_by_user(views: DataFrame) -> DataFrame:
    """user_id, views, pages (distinct page texts) per payload user."""
    return (views.where(F.col("user_id").isNotNull()).groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("views"), F.countDistinct("page").alias("pages")))


def visitor_estimate(views: DataFrame, lg_k: int = 14) -> DataFrame:
    """page, visitors (HyperLogLog estimate, relative standard error about
    0.8%, well within 5%), views (exact).

    The sketches start small (a list of hashes) and grow with a page's
    visitors, so the long tail of rarely seen pages costs little aggregation
    memory; a hot page combines map-side like any aggregate.
    """
    return (views.groupBy("page")
            .agg(F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), "user_id"), lg_k)), F.lit(0))
                 .cast("double").alias("visitors"),
                 F.count(F.lit(1)).alias("views")))


def tumbling_counts(views: DataFrame, width: str = "60 seconds") -> DataFrame:
    """page, window_start, window_end, count in epoch-aligned windows of the
    record timestamp.  Late records count in their own window."""
    w = F.window("ts", width)
    return (views.groupBy("page", w.alias("w")).agg(F.count(F.lit(1)).alias("count"))
            .select("page", F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), "count"))


def page_changelog(views: DataFrame, chunk_offsets: int | None = None) -> DataFrame:
    """partition, offset, page, count: the page's running count after each
    qualifying view in log order."""
    opts = {} if chunk_offsets is None else {"chunk_offsets": chunk_offsets}
    run = running_aggregate(views.select("partition", "offset", "page"), ["page"], LOG_ORDER,
                            {"count": ("sum", F.lit(1))}, **opts)
    return run.select("partition", "offset", "page", F.col("count").cast("bigint"))


def count_update_records(changes: DataFrame) -> DataFrame:
    """Changelog rows as records keyed by page with 8-byte counts."""
    return changes.select("partition", "offset", text_to_bytes(F.col("page")).alias("key"),
                          long_to_bytes(F.col("count")).alias("value"))


def view_records(decoded: DataFrame) -> DataFrame:
    """Accepted views as clean records: key = user_id bytes, value = JSON
    ``{"userId","page","duration"}`` with nulls written out."""
    ok = decoded.where(F.col("reason").isNull())
    body = F.to_json(F.struct(F.col("user_id").alias("userId"), "page", "duration"),
                     {"ignoreNullFields": "false"})
    return ok.select("partition", "offset", text_to_bytes(F.col("user_id")).alias("key"),
                     F.encode(body, "UTF-8").alias("value"))


# --- the downstream page-count table --------------------------------------

def decode_count_updates(records: DataFrame, dedupe: bool = True) -> DataFrame:
    """count_updates records with a key, once each: page, partition, offset,
    count (null for a delete), status (``update``, ``delete``, ``rejected``),
    ts (record time), raw."""
    rows = records.where(F.col("key").isNotNull())
    rows = distinct_records(rows) if dedupe else rows
    status = (F.when(F.col("value").isNull(), "delete")
              .when(F.octet_length("value") == 8, "update")
              .otherwise("rejected"))
    return rows.select(utf8_text("key").alias("page"), "partition", "offset",
                       bytes_to_long(F.col("value")).alias("count"),
                       status.alias("status"), F.col("timestamp").alias("ts"), F.col("value").alias("raw"))


def latest_counts(updates: DataFrame) -> DataFrame:
    """page, count: each page's last non-rejected update, deletes applied."""
    valid = updates.where(F.col("status") != "rejected")
    last = latest_per_key(valid, ["page"], ["count", "status"])
    return last.where(F.col("status") == "update").select("page", "count")


# --- views and counts by time ----------------------------------------------

def views_with_count(views: DataFrame, updates: DataFrame, chunk: Column) -> DataFrame:
    """Each view with the count its page had upstream at that moment.

    Of the updates stamped at or before the view, the one last in the log counts;
    if it is a delete, or there is none, ``upstream_count`` is null. Views and
    updates run through one scan in time order that keeps the last update so far,
    so no view meets more than one update and each has exactly one row.
    """
    update = F.struct("offset", "partition", "count")
    changes = updates.where(F.col("status") != "rejected").select(
        "page", "ts", F.lit(0).alias("_view"), update.alias("_update"))
    asked = views.select("page", "ts", F.lit(1).alias("_view"), "partition", "offset", "user_id", "duration")
    run = running_aggregate(changes.unionByName(asked, allowMissingColumns=True), ["page"], ["ts", "_view"],
                            {"_last": ("max", F.col("_update"))}, chunk=chunk)
    return run.where("_view = 1").select("partition", "offset", "user_id", "page", "duration", "ts",
                                         F.col("_last")["count"].alias("upstream_count"))


def sessions(views: DataFrame, chunk: Column, gap: str = "30 minutes") -> DataFrame:
    """Each user's views as visits: a view more than ``gap`` after the user's
    previous one starts a new visit.

    Columns: user_id, session_start, session_end, views, pages (distinct),
    entry_page, exit_page. Views without a user are left out.
    """
    order = ["ts", *LOG_ORDER]
    rows = views.where(F.col("user_id").isNotNull()).select("user_id", "page", *order)
    before = running_aggregate(rows, ["user_id"], order, {"_before": ("max", F.col("ts"))}, inclusive=False, chunk=chunk)
    starts = F.col("_before").isNull() | (F.col("ts") > F.col("_before") + F.expr(f"interval {gap}"))
    marked = running_aggregate(before, ["user_id"], order, {"session_start": ("max", F.when(starts, F.col("ts")))}, chunk=chunk)
    return (marked.groupBy("user_id", "session_start")
            .agg(F.max("ts").alias("session_end"), F.count(F.lit(1)).alias("views"), F.countDistinct("page").alias("pages"),
                 F.min(F.struct(*order, "page")).alias("_first"), F.max(F.struct(*order, "page")).alias("_last"))
            .select("user_id", "session_start", "session_end", "views", "pages",
                    F.col("_first")["page"].alias("entry_page"), F.col("_last")["page"].alias("exit_page")))


def reconcile_counts(views: DataFrame, updates: DataFrame) -> DataFrame:
    """Computed counts of qualifying ``views`` beside the published ones, page by page.

    ``status`` is equal, different, computed_only or published_only. ``last_view`` and
    ``published_at`` (record times) tell a real difference from a topic that lags.
    """
    computed = views.groupBy("page").agg(F.count(F.lit(1)).alias("computed"), F.max("ts").alias("last_view"))
    valid = updates.where(F.col("status") != "rejected")
    last = latest_per_key(valid, ["page"], ["count", "status", "ts"]).where(F.col("status") == "update")
    both = computed.join(last.select("page", F.col("count").alias("published"), F.col("ts").alias("published_at")), "page", "full")
    status = (F.when(F.col("published").isNull(), "computed_only").when(F.col("computed").isNull(), "published_only")
              .when(F.col("computed") == F.col("published"), "equal").otherwise("different"))
    return both.select("page", "computed", "published", status.alias("status"), "last_view", "published_at")


def window_count_records(counts: DataFrame) -> DataFrame:
    """Window counts as records: key = the page's bytes and the window's start in
    milliseconds as 8 big-endian bytes, value = the count as 8 big-endian bytes."""
    return counts.select(F.concat(text_to_bytes(F.col("page")), long_to_bytes(F.unix_millis("window_start"))).alias("key"),
                         long_to_bytes(F.col("count")).alias("value"))


# --- queries over a data folder -------------------------------------------

def _decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_views(read_topic(spark, topic_path(data_dir, TOPIC)))


def page_views_decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page-view record typed, with ``tombstone``/``bad_json`` rejections."""
    return _decoded(spark, data_dir).drop("raw")


def page_view_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views longer than 10 ms per page."""
    return count_pages(qualifying(_decoded(spark, data_dir)))


def page_views_with_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every accepted view with its page's upstream count at that moment."""
    records = read_topic(spark, topic_path(data_dir, TOPIC))
    updates = decode_count_updates(read_topic(spark, topic_path(data_dir, COUNT_TOPIC)))
    return views_with_count(decode_views(records).where(F.col("reason").isNull()), updates, time_chunks(records))


def page_view_sessions(spark: SparkSession, data_dir: str, gap: str = "30 minutes") -> DataFrame:
    """Visits: each user's views without a pause longer than ``gap``."""
    records = read_topic(spark, topic_path(data_dir, TOPIC))
    return sessions(decode_views(records).where(F.col("reason").isNull()), time_chunks(records), gap)


def page_count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Computed and published page counts compared page by page."""
    return reconcile_counts(qualifying(_decoded(spark, data_dir)),
                            decode_count_updates(read_topic(spark, topic_path(data_dir, COUNT_TOPIC))))


def page_views_tumbling_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 60-second window counts as the records that are published."""
    path = run_dir(spark, "page_views_tumbling_topic")
    publish_topic(window_count_records(tumbling_counts(qualifying(_decoded(spark, data_dir)))), path)
    return read_topic(spark, path).select("key", "value")


def page_views_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Qualifying views and distinct pages per payload user."""
    return views_by_user(qualifying(_decoded(spark, data_dir)))


def approx_page_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct visitors and exact views per page."""
    return visitor_estimate(qualifying(_decoded(spark, data_dir)))


def page_views_tumbling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Qualifying views per page in 60-second windows of record time."""
    return tumbling_counts(qualifying(_decoded(spark, data_dir)))


def page_count_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The running count of a page after each qualifying view, in log order."""
    return page_changelog(qualifying(_decoded(spark, data_dir)))


def republish_page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted views as clean records keyed by user id."""
    return view_records(_decoded(spark, data_dir))


def page_count_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest count per page from the upstream count changelog topic."""
    return latest_counts(decode_count_updates(read_topic(spark, topic_path(data_dir, COUNT_TOPIC))))


def run_page_views(spark: SparkSession, source: str, out_dir: str) -> None:
    """The batch page-view job: quarantine, count table keyed by page, the
    count changelog published keyed by page with 8-byte counts, and the clean
    re-published views."""
    decoded = decode_views(read_topic(spark, source))
    write_table(quarantine(decoded), f"{out_dir}/quarantine")
    write_table(decoded.drop("raw"), f"{out_dir}/decoded")
    clean = spark.read.parquet(f"{out_dir}/decoded")
    write_table(count_pages(qualifying(clean)), f"{out_dir}/counts")
    publish_topic(count_update_records(page_changelog(qualifying(clean))), f"{out_dir}/count_topic")
    publish_topic(view_records(clean), f"{out_dir}/views_topic")


def run_page_count_table(spark: SparkSession, source: str, out_dir: str) -> None:
    """Maintain the page-count table from the changelog topic: rejected
    values set aside with their raw bytes, the table written keyed by page."""
    updates = decode_count_updates(read_topic(spark, source))
    write_table(updates.where(F.col("status") == "rejected"), f"{out_dir}/rejects")
    write_table(latest_counts(updates), f"{out_dir}/table")


# Oracle in DuckDB SQL: every page-view record once with its decoded fields
# (partition, offset, ts, user_id, page, duration, ok), then the qualifying
# views.
PAGE_VIEWS_SQL = r"""
WITH rec AS (
  SELECT DISTINCT ON (partition, "offset") partition, "offset", "timestamp" AS ts,
         decode(value) AS v FROM page_views
), obj AS (
  SELECT partition, "offset", ts, v, (v IS NOT NULL AND json_valid(v) AND json_type(v) = 'OBJECT') AS ok
  FROM rec
), dec AS (
  SELECT partition, "offset", ts, ok,
         CASE WHEN ok THEN json_extract_string(v, '$.userId') END AS user_id,
         CASE WHEN ok THEN json_extract_string(v, '$.page') END AS page,
         CASE WHEN ok THEN coalesce(CAST(trunc(TRY_CAST(json_extract_string(v, '$.duration') AS DOUBLE)) AS BIGINT), 0)
         END AS duration
  FROM obj
), views AS (
  SELECT * FROM dec WHERE ok AND duration > 10 AND page IS NOT NULL
)
"""

# Oracle in DuckDB SQL: qualifying views per page.
PAGE_VIEW_COUNTS_SQL = PAGE_VIEWS_SQL + """
SELECT page, count(*) AS count FROM views GROUP BY page
"""

# Oracle in DuckDB SQL: qualifying views and distinct pages per user.
PAGE_VIEWS_BY_USER_SQL = PAGE_VIEWS_SQL + """
SELECT user_id, count(*) AS views, count(DISTINCT page) AS pages
FROM views WHERE user_id IS NOT NULL GROUP BY user_id
"""

# Oracle in DuckDB SQL: qualifying views per page and 60-second window.
PAGE_VIEWS_TUMBLING_SQL = PAGE_VIEWS_SQL + """
SELECT page, make_timestamptz(w * 60000000) AS window_start, make_timestamptz((w + 1) * 60000000) AS window_end,
       count(*) AS count
FROM (SELECT page, CAST(floor(epoch_us(ts) / 60000000.0) AS BIGINT) AS w FROM views)
GROUP BY page, w
"""

# Oracle in DuckDB SQL: the running count per page after each qualifying view.
PAGE_COUNT_CHANGELOG_SQL = PAGE_VIEWS_SQL + """
SELECT partition, "offset", page,
       count(*) OVER (PARTITION BY page ORDER BY "offset", partition
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS count
FROM views
"""

# Oracle in DuckDB SQL: latest count per page from the changelog topic.
PAGE_COUNT_TABLE_SQL = r"""
WITH rec AS (
  SELECT DISTINCT ON (partition, "offset") decode(key) AS page, value, partition, "offset"
  FROM count_updates WHERE key IS NOT NULL
), valid AS (
  SELECT * FROM rec WHERE value IS NULL OR octet_length(value) = 8
), last AS (
  SELECT page, arg_max(value, ("offset", partition)) AS value, bool_or(value IS NULL) AS any_delete,
         max(("offset", partition)) AS pos
  FROM valid GROUP BY page
)
SELECT l.page, CAST(CAST(('0x' || hex(v.value)) AS UBIGINT) AS BIGINT) AS count
FROM last l JOIN valid v ON v.page = l.page AND ("offset", partition) = l.pos
WHERE v.value IS NOT NULL
"""
