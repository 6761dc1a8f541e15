"""Phone sensor readings: loading, and per user sessions, unusual traffic, clusters, meetings.

One user may own a large share of all readings, so no step gathers a user's
readings in one task.  They are cut into slices of time or of sorted values,
and only what is left of each slice meets the user's other slices.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skein.functions.sizing import broadcast_written
from skein.operators.numbering import number_within
from skein.session import path_exists, scratch_path

SLICE_MICROS = 6 * 3600 * 1_000_000

PROFILE_MEASURES = ["cpu_total", "battery_level", "battery_temp", "memory_free"]
# k-means stops when no centre moves further than this, in standard deviations.
CENTRE_TOLERANCE = 1e-6
MAX_ITERATIONS = 300
MAX_STARTS = 10


def distinct_readings(readings: DataFrame, *columns: str) -> DataFrame:
    """``uuid`` and ``columns`` of the readings that name a user, copies counted once."""
    return readings.where(F.col("user_id").isNotNull()).select("uuid", *columns).dropDuplicates(["uuid"])


def _time_slice(moment: str) -> Column:
    return F.floor(F.unix_micros(F.col(moment)) / F.lit(SLICE_MICROS))


def _join_spans(spans: DataFrame, keys: list[str], gap: dt.timedelta, *more: Column) -> DataFrame:
    """Spans of each ``keys`` group with those at most ``gap`` apart made one; ``more`` are further aggregates."""
    in_time = Window.partitionBy(*keys).orderBy("started_at", "ended_at")
    pause = F.unix_micros("started_at") - F.unix_micros(F.lag("ended_at").over(in_time))
    opens = F.when(pause > F.lit(gap // dt.timedelta(microseconds=1)), 1).otherwise(0)
    so_far = in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        spans.withColumn("_opens", opens)
        .withColumn("_session", F.sum("_opens").over(so_far))
        .groupBy(*keys, "_session")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("readings").alias("readings"),
            F.sum("traffic_rx").alias("traffic_rx"),
            *more,
        )
        .drop("_session")
    )


def screen_sessions(readings: DataFrame, gap: dt.timedelta = dt.timedelta(minutes=30)) -> DataFrame:
    """Screen-on readings of each user in sessions with pauses of at most ``gap``.

    Sessions form inside slices of time first; a user then has at most a few
    spans per slice left, which are joined across slice borders.
    """
    return _screen_sessions(readings, gap)


def _screen_sessions(readings: DataFrame, gap: dt.timedelta, with_apps: bool = False) -> DataFrame:
    apps = [F.array_compact(F.array("app_label")).alias("apps")] if with_apps else []
    more = [F.array_distinct(F.flatten(F.collect_list("apps"))).alias("apps")] if with_apps else []
    columns = ["user_id", "time_stemp", "traffic_rx", *["app_label"] * with_apps]
    points = distinct_readings(readings.where(F.col("screen_on")), *columns).select(
        "user_id",
        _time_slice("time_stemp").alias("slice"),
        F.col("time_stemp").alias("started_at"),
        F.col("time_stemp").alias("ended_at"),
        F.lit(1).cast("bigint").alias("readings"),
        "traffic_rx",
        *apps,
    )
    within = _join_spans(points, ["user_id", "slice"], gap, *more).drop("slice")
    return _join_spans(within, ["user_id"], gap, *more)


def apps_used_together(
    readings: DataFrame, min_share: float = 0.001, gap: dt.timedelta = dt.timedelta(minutes=30)
) -> DataFrame:
    """Sets of two or more apps that occur in at least ``min_share`` of the screen sessions.

    ``lift`` compares a set's share of the sessions with what its apps' single
    shares would give by chance.  Sessions without an app are left out.
    """
    spark = readings.sparkSession
    path = scratch_path(spark, "session-apps")
    _screen_sessions(readings, gap, with_apps=True).where(F.size("apps") > 0).select("apps").write.parquet(path)
    sessions = spark.read.parquet(path)
    n = sessions.count()
    if not n:
        return spark.createDataFrame([], "apps array<string>, sessions bigint, lift double")
    # A share that falls just on a whole number of sessions must not round up.
    growth = FPGrowth(itemsCol="apps", minSupport=min_share * (1 - 1e-9))
    path = scratch_path(spark, "app-sets")
    growth.fit(sessions).freqItemsets.select(F.array_sort("items").alias("apps"), F.col("freq").alias("sessions")).write.parquet(path)
    sets = spark.read.parquet(path)
    single = sets.where(F.size("apps") == 1).select(F.col("apps")[0].alias("app"), (F.col("sessions") / n).alias("share"))
    return (
        sets.where(F.size("apps") > 1)
        .select("*", F.explode("apps").alias("app"))
        .join(single, "app")
        .groupBy("apps", "sessions")
        .agg(F.product("share").alias("by_chance"))
        .select("apps", "sessions", (F.col("sessions") / n / F.col("by_chance")).alias("lift"))
    )


def _start_of(seconds: int) -> Column:
    return F.timestamp_seconds(F.floor(F.unix_seconds("start") / seconds) * seconds)


def active_users(readings: DataFrame, precision: int = 15) -> DataFrame:
    """Estimated number of users with a reading in each UTC hour, day and month.

    Each hour is summed up once in a sketch of at most 2 ** ``precision`` small
    registers, written as a table; days and months merge the sketches of their
    hours.  The standard error is under 1 % at the default precision.
    """
    spark = readings.sparkSession
    path = scratch_path(spark, "hourly-users")
    named = readings.where(F.col("user_id").isNotNull()).select("user_id", F.col("time_stemp").alias("start"))
    hourly = named.groupBy(_start_of(3600).alias("start")).agg(F.hll_sketch_agg("user_id", precision).alias("users"))
    hourly.write.parquet(path)
    hours = spark.read.parquet(path)
    day = F.date_from_unix_date(F.floor(F.unix_seconds("start") / 86400).cast("int"))
    month = F.timestamp_seconds(F.unix_date(F.trunc(day, "month")).cast("long") * 86400)
    longer = [
        hours.groupBy(F.lit(name).alias("period"), start.alias("start")).agg(F.hll_union_agg("users").alias("users"))
        for name, start in [("day", _start_of(86400)), ("month", month)]
    ]
    periods = hours.select(F.lit("hour").alias("period"), "start", "users").union(longer[0]).union(longer[1])
    return periods.withColumn("users", F.hll_sketch_estimate("users").cast("double"))


def wifi_encounters(readings: DataFrame, window: dt.timedelta = dt.timedelta(minutes=10)) -> DataFrame:
    """Pairs of users with readings on the same Wi-Fi network at most ``window`` apart.

    Readings meet only inside slices of time twice as long as the window.  Each
    later reading of a pair waits in its own slice; the earlier one goes to every
    slice that the window after it touches, which is one or two.
    """
    micros = window // dt.timedelta(microseconds=1)
    seen = distinct_readings(readings.where(F.trim("wifi_ssid") != ""), "user_id", "wifi_ssid", "time_stemp")
    at, length = F.unix_micros("time_stemp"), F.lit(max(2 * micros, 1))
    own, last = F.floor(at / length), F.floor((at + micros) / length)
    later = seen.select("wifi_ssid", own.alias("part"), F.col("user_id").alias("later_user"), F.col("time_stemp").alias("later_at"))
    earlier = seen.select(
        "wifi_ssid",
        F.explode(F.sequence(own, last)).alias("part"),
        F.col("user_id").alias("earlier_user"),
        F.col("time_stemp").alias("earlier_at"),
    )
    apart = F.unix_micros("later_at") - F.unix_micros("earlier_at")
    # Of two readings at the same moment, the one of the smaller user id counts as the earlier.
    in_order = (apart > 0) | (F.col("earlier_user") < F.col("later_user"))
    return (
        later.join(earlier, ["wifi_ssid", "part"])
        .where(apart.between(0, micros) & (F.col("earlier_user") != F.col("later_user")) & in_order)
        .groupBy(
            F.least("earlier_user", "later_user").alias("user_a"),
            F.greatest("earlier_user", "later_user").alias("user_b"),
        )
        .agg(
            F.count(F.lit(1)).alias("encounters"),
            F.count_distinct("wifi_ssid").alias("networks"),
            F.min("earlier_at").alias("first_at"),
            F.max("later_at").alias("last_at"),
        )
    )


def load_readings(batch: DataFrame, path: str) -> None:
    """Add a batch of readings to the table at ``path``, partitioned by UTC day of measurement.

    Only readings whose uuid the table lacks are appended, so copies count once,
    days without new readings stay untouched, and a repeated or resumed run adds
    only what is missing.  Copies of a reading are measured on the same day, so
    just the days of the batch are looked through.
    """
    spark = batch.sparkSession
    day = F.date_from_unix_date(F.floor(F.unix_seconds("time_stemp") / 86400).cast("int"))
    new = batch.withColumn("measured_on", day).dropDuplicates(["uuid"])
    if path_exists(spark, path):
        days = [r["measured_on"] for r in new.select("measured_on").distinct().collect()]
        known = spark.read.schema(new.schema).parquet(path).where(F.col("measured_on").isin(days))
        new = new.join(known.select("uuid"), "uuid", "left_anti").select(new.columns)
    # A long day is cut into several files, a short one shares its task with others.
    new.hint("rebalance", F.col("measured_on")).write.mode("append").partitionBy("measured_on").parquet(path)


def _medians(ranked: DataFrame, value: str, out: str) -> DataFrame:
    """(user_id, out): the exact median of ``value``, whose rows are numbered in ``rank``."""
    sizes = ranked.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    middle = (F.col("rank") == F.floor((F.col("n") - 1) / 2)) | (F.col("rank") == F.floor(F.col("n") / 2))
    return (
        ranked.select("user_id", "rank", value)
        .join(broadcast_written(sizes, "readings-per-user"), "user_id")
        .where(middle)
        .groupBy("user_id")
        .agg(F.avg(value).alias(out))
    )


def traffic_anomalies(readings: DataFrame, k: float = 50) -> DataFrame:
    """Readings whose traffic exceeds the user's median by over ``k`` median deviations.

    Both medians are exact: rows are sorted and numbered across tasks, and the
    middle ones are picked by number.
    """
    rows = distinct_readings(readings, "user_id", "time_stemp", "traffic_rx")
    by_traffic = number_within(rows, ["user_id"], ["traffic_rx", "uuid"], "rank")
    usual = broadcast_written(_medians(by_traffic, "traffic_rx", "usual"), "usual-traffic")
    compared = by_traffic.drop("rank").join(usual, "user_id")
    compared = compared.withColumn("deviation", F.abs(F.col("traffic_rx") - F.col("usual")))
    by_deviation = number_within(compared, ["user_id"], ["deviation", "uuid"], "rank")
    spread = broadcast_written(_medians(by_deviation, "deviation", "spread"), "traffic-spread")
    above = F.col("traffic_rx") - F.col("usual")
    return (
        by_deviation.join(spread, "user_id")
        .where(F.col("traffic_rx") > F.col("usual") + F.lit(float(k)) * F.col("spread"))
        .select("uuid", "user_id", "time_stemp", "traffic_rx", "usual",
                (above / F.nullif("spread", F.lit(0.0))).alias("score"))
    )


def user_profiles(readings: DataFrame) -> DataFrame:
    """(user_id, measures): each user's mean measures, scaled to mean 0 and deviation 1.

    Users lacking a measure are left out; a measure that is the same for all is 0.
    """
    rows = distinct_readings(readings, "user_id", *PROFILE_MEASURES)
    means = rows.groupBy("user_id").agg(*[F.avg(m).alias(m) for m in PROFILE_MEASURES])
    path = scratch_path(readings.sparkSession, "user-profiles")
    means.dropna(subset=PROFILE_MEASURES).write.parquet(path)
    profiles = readings.sparkSession.read.schema(means.schema).parquet(path)
    stats = profiles.agg(
        *[f(m).alias(f"{name}_{m}") for m in PROFILE_MEASURES
          for name, f in [("mean", F.avg), ("deviation", F.stddev_pop), ("low", F.min), ("high", F.max)]]
    ).first()

    def scaled(m: str) -> Column:
        if stats[f"low_{m}"] == stats[f"high_{m}"]:
            return F.lit(0.0).alias(m)
        return ((F.col(m) - F.lit(stats[f"mean_{m}"])) / F.lit(stats[f"deviation_{m}"])).alias(m)

    return profiles.select("user_id", *[scaled(m) for m in PROFILE_MEASURES])


def device_clusters(readings: DataFrame, k: int = 5, seed: int = 1) -> DataFrame:
    """Users in ``k`` clusters of similar profiles, with the distance to the cluster's centre.

    k-means starts anew with another seed when a cluster ends up empty.  With
    at most ``k`` different profiles, each is a cluster of its own.
    """
    spark = readings.sparkSession
    profiles = user_profiles(readings)
    different = profiles.select(*PROFILE_MEASURES).distinct().limit(k + 1).collect()
    if len(different) <= k:
        schema = "cluster int, " + ", ".join(f"{m} double" for m in PROFILE_MEASURES)
        own = spark.createDataFrame([(i, *profile) for i, profile in enumerate(different)], schema)
        return profiles.join(F.broadcast(own), PROFILE_MEASURES).select("user_id", "cluster", F.lit(0.0).alias("distance"))
    vectors = VectorAssembler(inputCols=PROFILE_MEASURES, outputCol="features").transform(profiles)
    for start in range(MAX_STARTS):
        means = KMeans(k=k, seed=seed + start, maxIter=MAX_ITERATIONS, tol=CENTRE_TOLERANCE, predictionCol="cluster")
        assigned = means.fit(vectors).transform(vectors).drop("features")
        centres = assigned.groupBy("cluster").agg(*[F.avg(m).alias(f"centre_{m}") for m in PROFILE_MEASURES]).collect()
        if len(centres) == k:
            break
    schema = "cluster int, " + ", ".join(f"centre_{m} double" for m in PROFILE_MEASURES)
    squares = [(F.col(m) - F.col(f"centre_{m}")) ** 2 for m in PROFILE_MEASURES]
    return assigned.join(F.broadcast(spark.createDataFrame(centres, schema)), "cluster").select(
        "user_id", "cluster", F.sqrt(sum(squares[1:], squares[0])).alias("distance")
    )


def with_latest_reading(moments: DataFrame, readings: DataFrame) -> DataFrame:
    """``moments`` (line_id, user_id, date) with the user's last reading up to each date.

    Readings and moments meet inside slices of time.  The last reading of every
    slice is handed on to the user's next slices, so one of any age is found.
    """
    state = F.struct("time_stemp", "uuid", "app_label", "battery_level", "screen_on").alias("state")
    seen = readings.where(F.col("user_id").isNotNull()).select("user_id", _time_slice("time_stemp").alias("slice"), state)
    asked = moments.select("user_id", _time_slice("date").alias("slice"), F.col("date").alias("at"), "line_id")
    slices = (
        seen.select("*", F.lit(False).alias("asks"))
        .unionByName(asked.select("user_id", "slice", F.lit(True).alias("asks")), allowMissingColumns=True)
        .groupBy("user_id", "slice")
        .agg(F.max("state").alias("state"), F.max("asks").alias("asks"))
    )
    before = Window.partitionBy("user_id").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    handed_on = slices.select("user_id", "slice", F.max("state").over(before).alias("state"), "asks").where("asks")
    events = (
        seen.unionByName(handed_on.drop("asks"))
        .select("*", F.col("state.time_stemp").alias("at"))
        .unionByName(asked, allowMissingColumns=True)
    )
    # A reading at the very moment comes first: rows without a line sort before those with one.
    up_to = (
        Window.partitionBy("user_id", "slice")
        .orderBy("at", F.col("line_id").asc_nulls_first())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        events.withColumn("state", F.max("state").over(up_to))
        .where(F.col("line_id").isNotNull())
        .select("line_id", "user_id", F.col("at").alias("date"), F.col("state.uuid").alias("reading_uuid"),
                "state.time_stemp", "state.app_label", "state.battery_level", "state.screen_on")
    )
