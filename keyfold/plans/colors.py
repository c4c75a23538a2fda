"""Favourite colours: users per current colour when users change colour.

Raw votes are ``user,colour`` text.  Parsing follows Java's ``split(",")``:
split on every comma and drop trailing empty fields; fewer than two fields is
a rejected record, a value without a comma is dropped, and only colours on an
allow-list (by default green, red and yellow) are kept.  Fields are untrimmed
and case-sensitive; the empty user is a valid user.

A user's colour is that of their last kept vote in log order
``(offset, partition)``; a disallowed vote leaves it unchanged.  Counting
users per current colour is the regrouping of a table: a move subtracts from
the old colour and adds to the new one, so a colour that loses its last user
keeps a row with count 0.

Plans: the latest vote per user is a map-side-combined aggregation, and the
count per colour is one weighted aggregation (see ``regroup_count``).  The
changelog uses the chunked running scan, so neither a hot user nor a hot
colour is processed in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.codecs import long_to_bytes, text_to_bytes
from ..operators.aggregates import latest_per_key, regroup_count, running_aggregate, signed_deltas, time_chunks
from ..sources.sinks import publish_topic, write_table
from ..sources.topics import LOG_ORDER, distinct_records, read_topic, topic_path, utf8_text

VOTES = "color_votes"
USER_COLORS = "user_colors"

# The allow-list the application's code applies.
ALLOWED_COLORS = ("green", "red", "yellow")
# The allow-list its documentation describes.
DOCUMENTED_COLORS = ("green", "red", "blue")

DEFAULT_CUTOFF = "2026-03-15T00:00:00Z"


def parse_votes(records: DataFrame, allowed: tuple[str, ...] = ALLOWED_COLORS,
                dedupe: bool = True) -> DataFrame:
    """Every vote record once, with its fate.

    Columns: partition, offset, timestamp, raw (the value bytes), user, color
    and status -- ``kept``, ``disallowed`` (colour not allowed), ``dropped``
    (no comma) or ``rejected`` (null value, or fewer than two fields).
    """
    votes = records.select("partition", "offset", "timestamp", "value")
    votes = distinct_records(votes) if dedupe else votes
    text = utf8_text("value")
    fields = F.split(F.rtrim(text, F.lit(",")), ",")
    status = (F.when(F.col("value").isNull(), "rejected")
              .when(~text.contains(","), "dropped")
              .when(F.size(fields) < 2, "rejected")
              .when(fields[1].isin(*allowed), "kept")
              .otherwise("disallowed"))
    ok = status.isin("kept", "disallowed")
    return votes.select(
        "partition", "offset", "timestamp", F.col("value").alias("raw"),
        F.when(ok, fields[0]).alias("user"),
        F.when(ok, fields[1]).alias("color"),
        status.alias("status"))


def kept_votes(votes: DataFrame) -> DataFrame:
    """partition, offset, user, color of the kept votes."""
    return votes.where(F.col("status") == "kept").select("partition", "offset", "user", "color")


def rejected_votes(votes: DataFrame) -> DataFrame:
    """Rejected votes with their raw value, set aside."""
    return votes.where(F.col("status") == "rejected").select("partition", "offset", "timestamp", "raw")


def user_color_records(kept: DataFrame) -> DataFrame:
    """Kept votes as the re-keyed user-to-colour topic: key = user bytes,
    value = colour bytes."""
    return kept.select("partition", "offset",
                       text_to_bytes(F.col("user")).alias("key"),
                       text_to_bytes(F.col("color")).alias("value"))


def count_colors(kept: DataFrame) -> DataFrame:
    """color, count of users whose last kept vote has that colour; every
    colour that ever received a kept vote has a row."""
    current = latest_per_key(kept, ["user"], ["color"])
    return regroup_count(kept.select("color"), current.select("color"), "color")


def vote_deltas(kept: DataFrame, users: DataFrame | None = None, **opts) -> DataFrame:
    """Each kept vote as signed steps: -1 for the user's colour before it, if
    any (step 0), and +1 for the new one (step 1).

    ``users`` has the users' last votes before these ones (user, offset,
    partition, color); an older vote than that is an error.
    """
    last = F.struct(*[F.col(c) for c in LOG_ORDER], F.col("color"))
    moves = running_aggregate(kept, ["user"], LOG_ORDER, {"_prev": ("max", last)}, inclusive=False, **opts)
    previous = F.col("_prev")["color"]
    if users is not None:
        moves = moves.join(users.select(F.col("user").alias("_user"), last.alias("_held")), F.col("user") == F.col("_user"), "left")
        back = F.struct(*LOG_ORDER, "color") < F.col("_held")
        message = F.concat(F.lit("vote at offset "), F.col("offset"), F.lit(" arrived after a later one of its user"))
        previous = F.when(back, F.raise_error(message).cast("string")).otherwise(
            F.coalesce(previous, F.col("_held")["color"]))
    return signed_deltas(moves.withColumn("previous", previous), "color", "previous", LOG_ORDER)


def color_changelog(kept: DataFrame, chunk_offsets: int | None = None) -> DataFrame:
    """Every colour-count update, uncoalesced, in log order.

    Each kept vote of a user who already has a colour emits the old colour's
    count after removing the user (step 0), then the new colour's count after
    adding the user (step 1); a first vote emits only step 1.
    """
    opts = {} if chunk_offsets is None else {"chunk_offsets": chunk_offsets}
    counted = running_aggregate(vote_deltas(kept, **opts), ["color"], LOG_ORDER + ["step"],
                                {"count": ("sum", F.col("delta"))}, **opts)
    return counted.select("partition", "offset", F.col("step").cast("int"), "color",
                          F.col("count").cast("bigint"))


def color_count_records(counts: DataFrame) -> DataFrame:
    """Colour counts as topic records with 8-byte big-endian values. The place
    of an update in the log (partition, offset, step) is kept where rows carry it."""
    return counts.select(*[c for c in ("partition", "offset", "step") if c in counts.columns],
                         text_to_bytes(F.col("color")).alias("key"),
                         long_to_bytes(F.col("count")).alias("value"))


def _before(records: DataFrame, cutoff: str) -> DataFrame:
    return records.where(F.col("timestamp") <= F.to_timestamp(F.lit(cutoff)))


# --- the compacted user-to-colour topic -----------------------------------

def user_color_table(records: DataFrame) -> DataFrame:
    """The compacted topic reduced to one row per user: the last record in
    log order, as user, value text (null for a delete), partition, offset."""
    rows = distinct_records(records.where(F.col("key").isNotNull())
                            .select("key", "value", "partition", "offset"))
    rows = rows.select(utf8_text("key").alias("user"), utf8_text("value").alias("color"),
                       "partition", "offset")
    return latest_per_key(rows, ["user"], ["color"])


def current_user_colors(records: DataFrame) -> DataFrame:
    """user, color, partition, offset of users not deleted."""
    return user_color_table(records).where(F.col("color").isNotNull()) \
        .select("user", "color", "partition", "offset")


def count_table_colors(records: DataFrame) -> DataFrame:
    """color, count of users per current colour of the compacted topic; every
    value some user ever held has a row (count may be 0)."""
    rows = distinct_records(records.where(F.col("key").isNotNull())
                            .select("partition", "offset", "value"))
    history = rows.where(F.col("value").isNotNull()).select(utf8_text("value").alias("color"))
    current = current_user_colors(records).select("color")
    return regroup_count(history, current, "color")


def color_history(records: DataFrame, chunk: Column) -> DataFrame:
    """user, color, valid_from, valid_to: who had which colour from when until when.

    At any moment a user has the colour of the record last in the log among those
    stamped until then; a delete leaves none. Repeating a colour does not split a
    stretch, and a record that is current at no moment leaves no trace. ``chunk``
    cuts record time (column ``ts``) for the scans.
    """
    rows = distinct_records(records.where(F.col("key").isNotNull()).select("key", "value", "partition", "offset", "timestamp"))
    value = F.struct("offset", "partition", utf8_text("value").alias("color"))
    moments = rows.groupBy(utf8_text("key").alias("user"), F.col("timestamp").alias("ts")).agg(F.max(value).alias("_value"))
    now = running_aggregate(moments, ["user"], ["ts"], {"_now": ("max", F.col("_value"))}, chunk=chunk)
    both = running_aggregate(now, ["user"], ["ts"], {"_before": ("max", F.col("_value"))}, inclusive=False, chunk=chunk)
    color = F.col("_now")["color"]
    changes = both.where(~color.eqNullSafe(F.col("_before")["color"])).select(
        "user", color.alias("color"), "ts", (-F.unix_micros("ts")).alias("_back"))
    # backwards, the smallest time so far is that of the next change
    ended = running_aggregate(changes, ["user"], ["_back"], {"valid_to": ("min", F.col("ts"))}, inclusive=False, chunk=-chunk)
    return ended.where(F.col("color").isNotNull()).select("user", "color", F.col("ts").alias("valid_from"), "valid_to")


# --- queries over a data folder -------------------------------------------

def _votes(spark: SparkSession, data_dir: str, allowed=ALLOWED_COLORS,
           cutoff: str | None = None) -> DataFrame:
    records = read_topic(spark, topic_path(data_dir, VOTES))
    if cutoff is not None:
        records = _before(records, cutoff)
    return parse_votes(records, allowed)


def favorite_color(spark: SparkSession, data_dir: str) -> DataFrame:
    """color, count of users per current favourite colour."""
    return count_colors(kept_votes(_votes(spark, data_dir)))


def favorite_color_documented(spark: SparkSession, data_dir: str) -> DataFrame:
    """Favourite colours with the documented allow-list green, red, blue."""
    return count_colors(kept_votes(_votes(spark, data_dir, DOCUMENTED_COLORS)))


def favorite_color_as_of(spark: SparkSession, data_dir: str,
                         cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Favourite-colour counts over records with timestamp <= cutoff."""
    return count_colors(kept_votes(_votes(spark, data_dir, cutoff=cutoff)))


def favorite_color_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """partition, offset, step, color, count of every count update."""
    return color_changelog(kept_votes(_votes(spark, data_dir)))


def favorite_color_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """key, value records of the colour counts: colour bytes and the count
    as 8 big-endian bytes, as the application publishes them."""
    return color_count_records(count_colors(kept_votes(_votes(spark, data_dir))))


def user_color_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """partition, offset, user, color of every kept vote."""
    return kept_votes(_votes(spark, data_dir))


def latest_user_color(spark: SparkSession, data_dir: str) -> DataFrame:
    """user, color, partition, offset from the compacted user-colour topic."""
    return current_user_colors(read_topic(spark, topic_path(data_dir, USER_COLORS)))


def user_color_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's colours over time, from the compacted user-colour topic."""
    records = read_topic(spark, topic_path(data_dir, USER_COLORS))
    return color_history(records, time_chunks(records))


def color_count_from_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """color, count from the compacted user-colour topic, deletes honoured."""
    return count_table_colors(read_topic(spark, topic_path(data_dir, USER_COLORS)))


def run_favorite_color(spark: SparkSession, source: str, out_dir: str,
                       allowed: tuple[str, ...] = ALLOWED_COLORS) -> None:
    """The batch favourite-colour job: set rejected votes aside, write the
    intermediate user-to-colour topic, then the colour count table, and
    publish the counts keyed by colour with 8-byte values."""
    votes = parse_votes(read_topic(spark, source), allowed)
    write_table(rejected_votes(votes), f"{out_dir}/rejects")
    publish_topic(user_color_records(kept_votes(votes)), f"{out_dir}/user_colors")
    write_table(kept_votes(votes), f"{out_dir}/kept")
    kept = spark.read.parquet(f"{out_dir}/kept")
    write_table(count_colors(kept), f"{out_dir}/counts")
    publish_topic(color_count_records(spark.read.parquet(f"{out_dir}/counts")), f"{out_dir}/topic")


# Oracle in DuckDB SQL: kept votes (partition, offset, user, color, ts)
# before the allow-list, and then with the default allow-list.
VOTES_SQL = r"""
WITH rec AS (
  SELECT DISTINCT ON (partition, "offset") partition, "offset", "timestamp" AS ts, decode(value) AS v
  FROM color_votes WHERE value IS NOT NULL
), parsed AS (
  SELECT partition, "offset", ts, string_split(regexp_replace(v, ',+$', ''), ',') AS f
  FROM rec WHERE contains(v, ',')
), votes AS (
  SELECT partition, "offset", ts, f[1] AS "user", f[2] AS color FROM parsed WHERE len(f) >= 2
)
"""


def _kept_sql(colors: tuple[str, ...], cutoff: str | None = None) -> str:
    allowed = ", ".join(f"'{c}'" for c in colors)
    when = f" AND ts <= TIMESTAMPTZ '{cutoff}'" if cutoff else ""
    return VOTES_SQL + f""", kept AS (
  SELECT partition, "offset", "user", color FROM votes WHERE color IN ({allowed}){when}
)
"""


_COUNT_KEPT_SQL = """, cur AS (
  SELECT "user", arg_max(color, ("offset", partition)) AS color FROM kept GROUP BY "user"
)
SELECT c.color, count(cur."user") AS count
FROM (SELECT DISTINCT color FROM kept) c LEFT JOIN cur ON cur.color = c.color
GROUP BY c.color
"""

# Oracle in DuckDB SQL: users per current colour, allow-list green, red, yellow.
FAVORITE_COLOR_SQL = _kept_sql(ALLOWED_COLORS).rstrip() + _COUNT_KEPT_SQL

# Oracle in DuckDB SQL: users per current colour, allow-list green, red, blue.
FAVORITE_COLOR_DOCUMENTED_SQL = _kept_sql(DOCUMENTED_COLORS).rstrip() + _COUNT_KEPT_SQL

# Oracle in DuckDB SQL: users per colour over records stamped by the cutoff.
FAVORITE_COLOR_AS_OF_SQL = _kept_sql(ALLOWED_COLORS, "2026-03-15 00:00:00+00").rstrip() + _COUNT_KEPT_SQL

# Oracle in DuckDB SQL: the kept votes as the user-to-colour topic.
USER_COLOR_TOPIC_SQL = _kept_sql(ALLOWED_COLORS) + """
SELECT partition, "offset", "user", color FROM kept
"""

# Oracle in DuckDB SQL: every colour-count update in log order.
FAVORITE_COLOR_CHANGELOG_SQL = _kept_sql(ALLOWED_COLORS).rstrip() + """, moves AS (
  SELECT *, lag(color) OVER (PARTITION BY "user" ORDER BY "offset", partition) AS previous FROM kept
), deltas AS (
  SELECT partition, "offset", 0 AS step, previous AS color, -1 AS delta FROM moves WHERE previous IS NOT NULL
  UNION ALL
  SELECT partition, "offset", 1 AS step, color, 1 AS delta FROM moves
)
SELECT partition, "offset", step, color,
       sum(delta) OVER (PARTITION BY color ORDER BY "offset", partition, step
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS count
FROM deltas
"""

# Oracle in DuckDB SQL: the compacted user-to-colour topic, latest per user.
USER_TABLE_SQL = r"""
WITH rec AS (
  SELECT DISTINCT ON (partition, "offset") decode(key) AS "user", decode(value) AS color, partition, "offset"
  FROM user_colors WHERE key IS NOT NULL
), last AS (
  SELECT "user", max(("offset", partition)) AS pos FROM rec GROUP BY "user"
), cur AS (
  SELECT r.* FROM rec r JOIN last l ON r."user" = l."user" AND ("offset", partition) = l.pos
  WHERE r.color IS NOT NULL
)
"""

# Oracle in DuckDB SQL: each user's current colour.
LATEST_USER_COLOR_SQL = USER_TABLE_SQL + """
SELECT "user", color, partition, "offset" FROM cur
"""

# Oracle in DuckDB SQL: users per current colour of the compacted topic.
COLOR_COUNT_FROM_TABLE_SQL = USER_TABLE_SQL + """
SELECT c.color, count(cur."user") AS count
FROM (SELECT DISTINCT color FROM rec WHERE color IS NOT NULL) c LEFT JOIN cur ON cur.color = c.color
GROUP BY c.color
"""
