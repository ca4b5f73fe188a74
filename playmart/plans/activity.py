"""Analytics over the parsed activity log (``play_log``).

Shared definitions:

* a *known user* has a non-empty ``userId`` (logged-out rows carry ``''``);
* *events* are log rows with exact repeats (all columns but ``src_file``) removed;
* *plays* are ``NextSong`` rows, one per distinct (ts, userId, level, sessionId,
  location, userAgent, song, artist); a play's length is the largest length among its
  copies (copies are exact, so in practice the only one).

Every per-key count is a ``groupBy`` with partial aggregation before the shuffle, so
a hot user or song costs one pre-aggregated row per map task. Ordered logic within a
user (sessions, level periods) goes through :mod:`playmart.operators.sequence`, which
windows per (user, hour) rather than per user.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playmart import schemas
from playmart.functions.text import agent_family
from playmart.functions.time import hour_of_day, utc_date, utc_day_number, week_start, weekday_sunday0
from playmart.operators.ranking import dealt_by, top_k, top_k_per_group
from playmart.operators.sequence import hour_bucket, previous_row, running_count
from playmart.sources import tables

SESSION_GAP_MS = 1_800_000
DAY_MS = 86_400_000


# ---------------------------------------------------------------- shared definitions

def known_user() -> Column:
    return F.col("userId").isNotNull() & (F.col("userId") != F.lit(""))


def user_int() -> Column:
    return F.col("userId").cast("int")


def distinct_listeners(name: str = "listeners") -> Column:
    return F.countDistinct(F.when(known_user(), F.col("userId"))).alias(name)


def log_events(play_log: DataFrame) -> DataFrame:
    """Log rows with exact repeats over all columns but src_file removed."""
    return play_log.drop("src_file").distinct()


def log_plays(play_log: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per distinct play, with its length (and any ``extra`` per-play minimum)."""
    aggs = [F.max("length").alias("length")] + [F.min(c).alias(c) for c in extra]
    return play_log.where(F.col("page") == "NextSong").groupBy(*schemas.PLAY_KEY).agg(*aggs)


# ---------------------------------------------------------------- traffic

def agent_family_errors(play_log: DataFrame) -> DataFrame:
    ev = log_events(play_log).withColumn("family", agent_family("userAgent"))
    return ev.groupBy("family").agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("status") == 404, 1)).alias("errors"),
        distinct_listeners("users"))


def page_counts(play_log: DataFrame) -> DataFrame:
    ev = log_events(play_log)
    return ev.groupBy("page").agg(
        F.count(F.lit(1)).alias("events"), distinct_listeners("users"),
        F.count(F.when(~known_user(), 1)).alias("guest_events"))


def daily_plays_by_level(play_log: DataFrame) -> DataFrame:
    plays = log_plays(play_log).where(F.col("ts").isNotNull()).withColumn("day", utc_date("ts"))
    return plays.groupBy("day", "level").agg(
        F.count(F.lit(1)).alias("plays"), distinct_listeners(),
        F.sum("length").cast("double").alias("seconds"))


def plays_per_weekday_hour(play_log: DataFrame) -> DataFrame:
    plays = log_plays(play_log).where(F.col("ts").isNotNull())
    return plays.groupBy(weekday_sunday0("ts").alias("weekday"), hour_of_day("ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("plays"), distinct_listeners())


def weekly_active_users(play_log: DataFrame) -> DataFrame:
    ev = play_log.where(known_user() & F.col("ts").isNotNull()).select(
        week_start(utc_date("ts")).alias("week_start"), "userId", "level", "page")
    return ev.groupBy("week_start").agg(
        F.countDistinct("userId").alias("active_users"),
        F.countDistinct(F.when(F.col("level") == "paid", F.col("userId"))).alias("paying_users"),
        F.countDistinct(F.when(F.col("page") == "NextSong", F.col("userId"))).alias("listeners"))


def top_artists(play_log: DataFrame, k: int = 20) -> DataFrame:
    plays = log_plays(play_log).where(F.col("artist").isNotNull())
    counts = plays.groupBy("artist").agg(F.count(F.lit(1)).alias("plays"), distinct_listeners())
    ranked = top_k(counts, [F.col("plays").desc(), F.col("artist").asc()], k, rank_name="rank")
    return ranked.select(F.col("rank").cast("int"), "artist", "plays", "listeners")


def top_songs_per_week(play_log: DataFrame, k: int = 5) -> DataFrame:
    plays = log_plays(play_log).where(F.col("artist").isNotNull() & F.col("song").isNotNull()
                                      & F.col("ts").isNotNull())
    counts = plays.groupBy(week_start(utc_date("ts")).alias("week_start"), "song", "artist").agg(
        F.count(F.lit(1)).alias("plays"))
    ranked = top_k_per_group(counts, ["week_start"], [F.col("plays").desc(), F.col("song"), F.col("artist")], k)
    return ranked.select("week_start", F.col("rank").cast("int"), "song", "artist", "plays")


def song_weekly_trend(play_log: DataFrame) -> DataFrame:
    plays = log_plays(play_log).where(F.col("song").isNotNull() & F.col("artist").isNotNull()
                                      & F.col("ts").isNotNull())
    weekly = plays.groupBy("song", "artist", week_start(utc_date("ts")).alias("week_start")).agg(
        F.count(F.lit(1)).alias("plays"))
    prev = weekly.select("song", "artist", F.date_add("week_start", 7).alias("week_start"),
                         F.col("plays").alias("prev_plays"))
    return (weekly.join(prev, ["song", "artist", "week_start"], "left")
            .select("song", "artist", "week_start", "plays",
                    F.coalesce("prev_plays", F.lit(0)).cast("long").alias("prev_plays")))


# ---------------------------------------------------------------- users

def user_listening_summary(play_log: DataFrame) -> DataFrame:
    known = play_log.where(known_user())
    ev = log_events(known).groupBy("userId").agg(
        F.count(F.lit(1)).alias("events"), F.countDistinct("sessionId").alias("sessions"))
    plays = log_plays(known).groupBy("userId").agg(
        F.count(F.lit(1)).alias("plays"),
        F.countDistinct(F.when(F.col("song").isNotNull() & F.col("artist").isNotNull(),
                               F.struct("song", "artist"))).alias("distinct_songs"),
        F.sum("length").alias("seconds"), F.min("ts").alias("first_play"), F.max("ts").alias("last_play"))
    j = ev.join(plays, "userId", "left")
    return j.select(
        user_int().alias("user_id"), "events", F.coalesce("plays", F.lit(0)).cast("long").alias("plays"),
        F.coalesce("distinct_songs", F.lit(0)).cast("long").alias("distinct_songs"),
        F.coalesce("seconds", F.lit(0.0)).cast("double").alias("seconds"), "sessions", "first_play", "last_play")


def session_summary(play_log: DataFrame) -> DataFrame:
    ev = log_events(play_log.where(F.col("sessionId").isNotNull() & F.col("ts").isNotNull()))
    is_play = F.col("page") == "NextSong"
    return ev.groupBy("sessionId", "userId").agg(
        F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"), F.count(F.lit(1)).alias("events"),
        F.count(F.when(is_play, 1)).alias("plays"),
        F.coalesce(F.sum(F.when(is_play, F.col("length"))), F.lit(0.0)).cast("double").alias("seconds"),
    ).select(F.col("sessionId").cast("long").alias("session_id"), F.col("userId").alias("user_id"), "start_ts",
             "end_ts", (F.col("end_ts") - F.col("start_ts")).alias("duration_ms"), "events", "plays", "seconds")


def _user_plays_before(play_log: DataFrame, cutoffs: DataFrame, cutoff_col: str, strict: bool) -> DataFrame:
    """Distinct plays (per user, repeats removed on the other seven play columns) before a per-user cutoff."""
    cols = [c for c in schemas.PLAY_KEY if c != "userId"]
    plays = play_log.where(known_user() & (F.col("page") == "NextSong")).select("userId", *cols).distinct()
    j = plays.join(cutoffs.select("userId", cutoff_col), "userId", "inner")
    if strict:
        j = j.where(F.col("ts") < F.col(cutoff_col))
    return j.groupBy("userId").agg(F.count(F.lit(1)).alias("plays"), F.max("ts").alias("last_play"))


def upgrade_conversions(play_log: DataFrame) -> DataFrame:
    ev = play_log.where(known_user() & F.col("ts").isNotNull())
    per_user = ev.groupBy("userId").agg(
        F.min("ts").alias("first_event"),
        F.min(F.when(F.col("page") == "Submit Upgrade", F.col("ts"))).alias("upgrade_ts"),
    ).where(F.col("upgrade_ts").isNotNull())
    before = _user_plays_before(ev, per_user, "upgrade_ts", strict=True)
    j = per_user.join(before, "userId", "left")
    return j.select(
        user_int().alias("user_id"), "first_event", "upgrade_ts",
        F.floor((F.col("upgrade_ts") - F.col("first_event")) / F.lit(DAY_MS)).cast("long").alias("days_to_upgrade"),
        F.coalesce("plays", F.lit(0)).cast("long").alias("plays_before"))


def churned_users(play_log: DataFrame) -> DataFrame:
    known = play_log.where(known_user())
    cancels = known.where((F.col("page") == "Cancellation Confirmation") & F.col("ts").isNotNull())
    first = cancels.groupBy("userId").agg(F.min("ts").alias("cancel_ts"))
    level = (cancels.join(first, "userId").where(F.col("ts") == F.col("cancel_ts"))
             .groupBy("userId").agg(F.min("level").alias("level_at_cancel")))
    plays = _user_plays_before(known, first, "cancel_ts", strict=False)
    j = first.join(level, "userId", "left").join(plays, "userId", "left")
    return j.select(user_int().alias("user_id"), "cancel_ts", "level_at_cancel",
                    F.coalesce("plays", F.lit(0)).cast("long").alias("plays"), "last_play")


def registrations_per_week(play_log: DataFrame) -> DataFrame:
    reg = play_log.where(known_user()).groupBy("userId").agg(F.min("registration").alias("reg")) \
        .where(F.col("reg").isNotNull())
    ms = F.col("reg").cast("long")
    return reg.groupBy(week_start(utc_date(ms)).alias("week_start")).agg(F.count(F.lit(1)).alias("users"))


def repeat_listens(play_log: DataFrame, min_plays: int = 3) -> DataFrame:
    plays = log_plays(play_log.where(known_user())).where(F.col("song").isNotNull() & F.col("artist").isNotNull())
    g = plays.groupBy("userId", "song", "artist").agg(
        F.count(F.lit(1)).alias("plays"), F.countDistinct(utc_day_number("ts")).alias("days"))
    return g.where(F.col("plays") >= min_plays).select(user_int().alias("user_id"), "song", "artist", "plays", "days")


def weekly_retention_cohorts(play_log: DataFrame) -> DataFrame:
    ev = play_log.where(known_user() & F.col("ts").isNotNull())
    active = ev.select("userId", week_start(utc_date("ts")).alias("week")).distinct()
    cohort = active.groupBy("userId").agg(F.min("week").alias("cohort_week"))
    sizes = cohort.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    j = active.join(cohort, "userId").withColumn(
        "weeks_after", (F.datediff("week", "cohort_week") / F.lit(7)).cast("int"))
    act = j.groupBy("cohort_week", "weeks_after").agg(F.count(F.lit(1)).alias("active"))
    return act.join(sizes, "cohort_week").select("cohort_week", "weeks_after", "cohort_size", "active")


def listening_streaks(play_log: DataFrame) -> DataFrame:
    days = (play_log.where(known_user() & F.col("ts").isNotNull() & (F.col("page") == "NextSong"))
            .select("userId", utc_day_number("ts").alias("d")).distinct())
    # Consecutive days share d - row_number; one user has at most one row per calendar day.
    w = Window.partitionBy("userId").orderBy("d")
    runs = days.withColumn("grp", F.col("d") - F.row_number().over(w)) \
        .groupBy("userId", "grp").agg(F.count(F.lit(1)).alias("len"), F.min("d").alias("start"))
    best = runs.groupBy("userId").agg(
        F.sum("len").alias("play_days"),
        F.min(F.struct((-F.col("len")).alias("neg_len"), F.col("start"))).alias("b"))
    return best.select(user_int().alias("user_id"), F.col("play_days").cast("long"),
                       (-F.col("b.neg_len")).cast("int").alias("longest_streak"),
                       F.date_from_unix_date(F.col("b.start")).alias("streak_start"))


def sessionize_by_inactivity(play_log: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    ev = log_events(play_log.where(known_user() & F.col("ts").isNotNull()))
    ev = ev.select("userId", "ts", "page", "sessionId", F.xxhash64(*[c for c in ev.columns]).alias("_row"))
    order = ["ts", "_row"]
    withprev = previous_row(ev, ["userId"], hour_bucket("ts"), order, ["ts"])
    starts = withprev.withColumn(
        "_start", F.col("prev_ts").isNull() | ((F.col("ts") - F.col("prev_ts")) > F.lit(gap_ms)))
    numbered = running_count(starts, ["userId"], hour_bucket("ts"), order, "_start", "session_no")
    return numbered.groupBy("userId", "session_no").agg(
        F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"), F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("page") == "NextSong", 1)).alias("plays"),
        F.countDistinct("sessionId").alias("source_sessions"),
    ).select(user_int().alias("user_id"), F.col("session_no").cast("int"), "start_ts", "end_ts", "events", "plays",
             "source_sessions")


def _level_periods(play_log: DataFrame) -> DataFrame:
    """Events of known users with a ts and a level, numbered into runs of one level (``period``)."""
    ev = log_events(play_log.where(known_user() & F.col("ts").isNotNull() & F.col("level").isNotNull()))
    ev = ev.select("userId", "ts", "level")
    order = ["ts", "level"]
    withprev = previous_row(ev, ["userId"], hour_bucket("ts"), order, ["level"])
    starts = withprev.withColumn("_start", F.col("prev_level").isNull() | (F.col("level") != F.col("prev_level")))
    return running_count(starts, ["userId"], hour_bucket("ts"), order, "_start", "period")


def user_level_history(play_log: DataFrame) -> DataFrame:
    periods = _level_periods(play_log).groupBy("userId", "period").agg(
        F.first("level").alias("level"), F.min("ts").alias("valid_from"), F.count(F.lit(1)).alias("events"))
    periods = periods.checkpoint(eager=True)
    # Periods are numbered 1, 2, ... per user, so the next one is an equi-join away.
    following = periods.select("userId", (F.col("period") - 1).alias("period"), F.col("valid_from").alias("valid_to"))
    return periods.join(following, ["userId", "period"], "left").select(
        user_int().alias("user_id"), "level", "valid_from", "valid_to", "events")


def user_level_as_of(play_log: DataFrame, instant_ms: int) -> DataFrame:
    """Each user's level at ``instant_ms`` and since when it has held without a break."""
    # Repeats and other columns don't matter here, so only these three are kept.
    upto = play_log.where(F.col("ts") <= F.lit(instant_ms)).select("userId", "ts", "level")
    periods = _level_periods(upto).groupBy("userId", "period").agg(
        F.first("level").alias("level"), F.min("ts").alias("level_since"), F.max("ts").alias("last_ts"))
    latest = periods.groupBy("userId").agg(F.min(F.struct((-F.col("last_ts")).alias("last"), "level", "period", "level_since")).alias("c"))
    return latest.select(user_int().alias("user_id"), "c.level", "c.level_since")


def user_profile_changes(play_log: DataFrame) -> DataFrame:
    known = play_log.where(known_user())
    counts = known.groupBy("userId").agg(
        F.countDistinct("firstName").alias("first_names"), F.countDistinct("lastName").alias("last_names"),
        F.countDistinct("gender").alias("genders"), F.countDistinct("location").alias("locations"))
    named = known.where(F.col("lastName").isNotNull())
    latest = named.groupBy("userId").agg(F.max("ts").alias("_lt"))
    now = (named.join(latest, "userId").where(F.col("ts").eqNullSafe(F.col("_lt")))
           .groupBy("userId").agg(F.min("lastName").alias("last_name_now")))
    changed = counts.where((F.col("first_names") >= 2) | (F.col("last_names") >= 2) | (F.col("genders") >= 2)
                           | (F.col("locations") >= 2))
    return changed.join(now, "userId", "left").select(
        user_int().alias("user_id"), "first_names", "last_names", "genders", "locations", "last_name_now")


# ---------------------------------------------------------------- data quality of the log

def file_date(path_col: str = "src_file") -> Column:
    return F.to_date(F.regexp_extract(F.col(path_col), r"(\d{4}-\d{2}-\d{2})", 1))


def duplicate_log_records(play_log: DataFrame) -> DataFrame:
    """One pass: copies per (file, record), then per file and record the first file holding it.

    The log is dealt by record, once, which serves both.
    """
    record = [c for c in play_log.columns if c != "src_file"]
    copies = dealt_by(play_log, record).groupBy("src_file", *record).agg(F.count(F.lit(1)).alias("_n"))
    flagged = copies.withColumn("_first_file", F.min("src_file").over(Window.partitionBy(*record)))
    per_file = flagged.groupBy("src_file").agg(
        F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"),
        F.count(F.when(F.col("_first_file") < F.col("src_file"), 1)).alias("redelivered"))
    return per_file.select("src_file", "rows", (F.col("rows") - F.col("distinct_rows")).alias("repeats"),
                           "redelivered")


def late_arrivals_per_file(play_log: DataFrame) -> DataFrame:
    d = play_log.select("src_file", file_date().alias("fd"), utc_date("ts").alias("td"))
    late = F.col("td").isNotNull() & (F.col("td") < F.col("fd"))
    return d.groupBy("src_file").agg(
        F.count(F.lit(1)).alias("rows"), F.count(F.when(late, 1)).alias("late_rows"),
        F.coalesce(F.max(F.when(late, F.datediff("fd", "td"))), F.lit(0)).cast("int").alias("max_days_late"))


# ---------------------------------------------------------------- jobs over a data folder

def _on_log(fn):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return fn(tables.play_log(spark, data_dir))
    job.__name__ = f"run_{fn.__name__}"
    job.__doc__ = f"{fn.__name__} over the play_log of a data folder."
    return job


run_agent_family_errors = _on_log(agent_family_errors)
run_page_counts = _on_log(page_counts)
run_daily_plays_by_level = _on_log(daily_plays_by_level)
run_plays_per_weekday_hour = _on_log(plays_per_weekday_hour)
run_weekly_active_users = _on_log(weekly_active_users)
run_top_artists = _on_log(top_artists)
run_top_songs_per_week = _on_log(top_songs_per_week)
run_song_weekly_trend = _on_log(song_weekly_trend)
run_user_listening_summary = _on_log(user_listening_summary)
run_session_summary = _on_log(session_summary)
run_upgrade_conversions = _on_log(upgrade_conversions)
run_churned_users = _on_log(churned_users)
run_registrations_per_week = _on_log(registrations_per_week)
run_repeat_listens = _on_log(repeat_listens)
run_weekly_retention_cohorts = _on_log(weekly_retention_cohorts)
run_listening_streaks = _on_log(listening_streaks)
run_sessionize_by_inactivity = _on_log(sessionize_by_inactivity)
run_user_level_history = _on_log(user_level_history)
run_user_profile_changes = _on_log(user_profile_changes)
run_duplicate_log_records = _on_log(duplicate_log_records)
run_late_arrivals_per_file = _on_log(late_arrivals_per_file)

def run_user_level_as_of(spark: SparkSession, data_dir: str, instant_ms: int) -> DataFrame:
    return user_level_as_of(tables.play_log(spark, data_dir), instant_ms)
