"""Activity, retention and lifecycle metrics.

Window functions run over one player's distinct days or one cohort's weeks, after the logs have been
aggregated to that grain. Partition size is bounded by the date range, regardless of a player's row count.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtrace.functions.numbers import from_cents, ratio
from playtrace.functions.times import enclosing_periods, month_of, week_of
from playtrace.operators.players import enrich_country, player_days, valid_signons
from playtrace.session import checkpoint

ROLLING_DAYS = (1, 7, 30)
PLAYTIME_QUANTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}

# 2**15 registers give a standard error of about 0.6% and use at most 32 KB per sketch.
SKETCH_BITS = 15


def approx_active_players(
    signons: DataFrame, players: DataFrame, sketch_bits: int = SKETCH_BITS
) -> DataFrame:
    """Estimate distinct signed-on players by home country for each day, week and month.

    One HyperLogLog sketch is built per day and country. Weekly and monthly estimates union the
    daily sketches, which avoids another pass over the players.
    """
    # Hash IDs first because the sketch ignores empty strings.
    daily_sketches = (
        enrich_country(valid_signons(signons), players)
        .groupBy("signon_date", "country")
        .agg(F.hll_sketch_agg(F.xxhash64("player_id"), sketch_bits).alias("sketch"))
    )
    return (
        daily_sketches.select("country", "sketch", enclosing_periods("signon_date"))
        .groupBy("grain", "period_start", "country")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_players"))
    )


def approx_playtime_quantiles(facts: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Estimate session length quantiles per country and month, with relative rank error ``1 / accuracy``."""
    session_length = F.col("event_length_seconds").cast("long")
    quantiles = (
        facts.filter((session_length >= 0) & F.col("event_datetime").isNotNull())
        .groupBy("country", month_of("event_datetime").alias("year_month"))
        .agg(
            F.count("*").alias("sessions_count"),
            F.percentile_approx(
                session_length, list(PLAYTIME_QUANTILES.values()), accuracy
            ).alias("found"),
        )
    )
    quantile_cols = {
        name: F.col("found")[index] for index, name in enumerate(PLAYTIME_QUANTILES)
    }
    return quantiles.withColumns(quantile_cols).drop("found")


def _active_weeks(signons: DataFrame) -> DataFrame:
    return (
        valid_signons(signons)
        .select("player_id", week_of("signon_date").alias("week"))
        .distinct()
    )


def retention_cohorts(signons: DataFrame) -> DataFrame:
    """Compute weekly retention rates for cohorts defined by first sign-on week."""
    cohort_week = F.min("week").over(Window.partitionBy("player_id"))
    weeks_since = (F.datediff("week", "cohort_week") / 7).cast("long")
    retained = (
        _active_weeks(signons)
        .withColumn("cohort_week", cohort_week)
        .groupBy("cohort_week", weeks_since.alias("weeks_since"))
        .agg(F.count("*").alias("retained_players"))
    )
    # Every player is active in their first week, so the maximum count is the cohort size.
    cohort_size = F.max("retained_players").over(Window.partitionBy("cohort_week"))
    return retained.select(
        "cohort_week",
        "weeks_since",
        cohort_size.alias("cohort_size"),
        "retained_players",
    ).withColumn("retention_rate", ratio("retained_players", "cohort_size"))


def player_growth_weekly(signons: DataFrame) -> DataFrame:
    """Split weekly active players into new, retained and returned, and count week-over-week churn.

    Weeks with no sign-ons are included if they fall between the first and last active weeks.
    """
    prev_active_week = F.lag("week").over(
        Window.partitionBy("player_id").orderBy("week")
    )
    days_away = F.col("days_away")
    weekly = checkpoint(
        _active_weeks(signons)
        .withColumn("days_away", F.datediff("week", prev_active_week))
        .groupBy(F.col("week").alias("year_week"))
        .agg(
            F.count("*").alias("active_players"),
            F.count_if(days_away.isNull()).alias("new_players"),
            F.count_if(days_away == 7).alias("retained_players"),
            F.count_if(days_away > 7).alias("returned_players"),
        )
    )
    week_starts = F.sequence(
        F.min("year_week"), F.max("year_week"), F.expr("interval 7 days")
    )
    date_spine = weekly.agg(week_starts.alias("mondays")).select(
        F.explode("mondays").alias("year_week")
    )
    prev_week = weekly.select(
        F.date_add("year_week", 7).alias("year_week"),
        F.col("active_players").alias("active_before"),
    )
    return (
        date_spine.join(weekly, "year_week", "left")
        .join(prev_week, "year_week", "left")
        .fillna(0)
        .select(
            *weekly.columns,
            (F.col("active_before") - F.col("retained_players")).alias(
                "churned_players"
            ),
        )
    )


def rolling_active_players(
    signons: DataFrame, window_days: tuple[int, ...] = ROLLING_DAYS
) -> DataFrame:
    """Compute exact distinct player counts over rolling windows, and stickiness (shortest / longest).

    Each player is counted once per day, using their latest sign-on. Sign-ons are aggregated by date
    and days until the next sign-on, so only that small aggregate is exploded into daily rows.
    """
    day, age = F.col("signon_date"), F.col("age")
    next_signon = F.lead(day).over(Window.partitionBy("player_id").orderBy(day))
    signon_counts = (
        valid_signons(signons)
        .distinct()
        .withColumn(
            "days_latest",
            F.least(F.datediff(next_signon, day), F.lit(max(window_days))),
        )
        .groupBy(day, "days_latest")
        .count()
    )
    player_counts = [
        F.sum(F.when(age < days, F.col("count"))).alias(f"players_{days}d")
        for days in window_days
    ]
    return (
        signon_counts.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.col("days_latest") - 1))
        )
        .groupBy(F.date_add(day, age).alias("calendar_date"))
        .agg(*player_counts, F.bool_or(age == 0).alias("has_signon"))
        .filter("has_signon")
        .drop("has_signon")
        .withColumn(
            "stickiness",
            ratio(f"players_{min(window_days)}d", f"players_{max(window_days)}d"),
        )
    )


def signon_funnel_daily(events: DataFrame) -> DataFrame:
    """Count each day's signed-on players and how many of them played, purchased, and purchased after playing."""
    return (
        player_days(events)
        .filter(F.col("signed_on") & F.col("day").isNotNull())
        .groupBy(F.col("day").alias("calendar_date"))
        .agg(
            F.count("*").alias("signed_on"),
            F.count_if(F.col("sessions") > 0).alias("played"),
            F.count_if(F.col("purchases") > 0).alias("bought"),
            F.count_if(F.col("last_purchase") > F.col("first_session_end")).alias(
                "bought_after_play"
            ),
        )
    )


def _running_streak_length() -> Column:
    """Return the number of consecutive play days ending on each of a player's play days."""
    player_window = Window.partitionBy("player_id").orderBy("day")
    play_day = F.when(F.col("sessions") > 0, F.col("day"))
    continues_streak = (
        F.lag(play_day).over(player_window).eqNullSafe(F.date_sub("day", 1))
    )
    streak_start = F.max(F.when(~continues_streak, play_day)).over(player_window)
    return F.datediff(play_day, streak_start) + 1


def player_lifecycle(events: DataFrame, players: DataFrame) -> DataFrame:
    """Return one row per registered player with sign-ons, sessions, longest streak, score and revenue."""
    signon_day = F.when(F.col("signed_on"), F.col("day"))
    lifetime_stats = (
        player_days(events)
        .withColumn("streak", _running_streak_length())
        .groupBy("player_id")
        .agg(
            F.min(signon_day).alias("first_signon"),
            F.max(signon_day).alias("last_signon"),
            F.count(signon_day).alias("signon_days"),
            F.sum("sessions").alias("sessions_count"),
            F.sum("kills").alias("total_kills"),
            F.sum("deaths").alias("total_deaths"),
            F.try_divide(F.zeroifnull(F.sum("kills")), F.sum("deaths")).alias(
                "kill_death_ratio"
            ),
            F.max("streak").cast("long").alias("longest_streak"),
            F.sum("purchases").alias("purchase_count"),
            from_cents(F.sum("cents")).alias("total_revenue"),
        )
    )
    zero_fill_cols = [
        name for name in lifetime_stats.columns if name != "kill_death_ratio"
    ]
    return players.join(lifetime_stats, "player_id", "left").fillna(0, zero_fill_cols)


def country_engagement_monthly(events: DataFrame, players: DataFrame) -> DataFrame:
    """Aggregate active, playing and paying players, play time and revenue per home country and month."""
    player_months = (
        events.filter(F.col("day").isNotNull())
        .groupBy("player_id", month_of("day").alias("year_month"))
        .agg(
            F.bool_or(F.col("kind") == "session").alias("played"),
            F.bool_or(F.col("kind") == "purchase").alias("paid"),
            F.sum("event_length_seconds").alias("seconds"),
            F.sum("cents").alias("cents"),
        )
    )
    return (
        enrich_country(player_months, players)
        .groupBy("country", "year_month")
        .agg(
            F.count("*").alias("active_players"),
            F.count_if("played").alias("playing_players"),
            F.count_if("paid").alias("paying_players"),
            F.zeroifnull(F.sum("seconds")).alias("total_play_time_seconds"),
            from_cents(F.zeroifnull(F.sum("cents"))).alias("total_revenue"),
        )
        .withColumn(
            "revenue_per_active_player", ratio("total_revenue", "active_players")
        )
    )
