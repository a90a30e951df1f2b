"""Billing rules, spend tiers, product revenue and subscriptions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtrace.functions.numbers import from_cents, sum_money, to_cents
from playtrace.functions.times import day_of, month_of
from playtrace.operators.players import valid_signons

CURRENCY = "USD"
RECURRING_TYPE = "battlepass"
CYCLE_MONTHS = {"M": 1, "Y": 12}

# Maximum daily purchase count and maximum price per purchase for the minnow tier.
MINNOW_MAX_PURCHASES = 2
MINNOW_MAX_PRICE = 10.0


def _with_product(
    purchases: DataFrame, products: DataFrame, *attributes: str
) -> DataFrame:
    """Enrich each purchase with its product id and the given product attributes.

    The catalogue is maintained manually and may contain duplicate SKUs; the highest product id is kept.
    Spark broadcasts the catalogue automatically while its measured size is below the threshold.
    """
    products_by_sku = products.groupBy(F.col("product_sku").alias("purchase_item")).agg(
        F.max(F.struct("product_id", *attributes)).alias("product")
    )
    return purchases.join(
        products_by_sku.select("purchase_item", "product.*"), "purchase_item", "left"
    )


def normalize_billing(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """Set each purchase's type from its product. Only battle passes keep the recurring flag and billing cycle."""
    purchase_columns = ["transaction_id", "player_id", "purchase_item"]
    purchases = _with_product(
        transactions.select(*purchase_columns, "purchase_price"),
        products,
        "transaction_type",
        "is_recurring",
        "billing_cycle",
    )
    is_battle_pass = F.lower("transaction_type") == RECURRING_TYPE
    return purchases.select(
        *purchase_columns,
        "product_id",
        "purchase_price",
        F.lit(CURRENCY).alias("currency"),
        F.when(is_battle_pass, F.col("is_recurring"))
        .otherwise(False)
        .alias("is_recurring"),
        F.when(is_battle_pass, F.col("billing_cycle"))
        .otherwise("")
        .alias("billing_cycle"),
        "transaction_type",
    )


def spend_tiers(signons: DataFrame, transactions: DataFrame) -> DataFrame:
    """Classify each signed-on player-day as ``no_purchase``, ``minnow`` or ``whale``."""
    join_key = ["player_id", "signon_date"]
    daily_spend = transactions.groupBy(
        "player_id", day_of("event_datetime").alias("signon_date")
    ).agg(
        F.count("*").alias("purchase_count"),
        sum_money("purchase_price").alias("total_spend"),
        F.count_if(F.col("purchase_price") > MINNOW_MAX_PRICE).alias("costly"),
    )
    purchase_count = F.col("purchase_count")
    tier = (
        F.when(purchase_count.isNull(), "no_purchase")
        .when(
            (purchase_count <= MINNOW_MAX_PURCHASES) & (F.col("costly") == 0), "minnow"
        )
        .otherwise("whale")
    )
    return (
        valid_signons(signons)
        .distinct()
        .join(daily_spend, join_key, "left")
        .select(*join_key, "purchase_count", "total_spend", tier.alias("tier"))
        .fillna(0)
    )


def product_revenue_monthly(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """Rank products by revenue in each month. Purchases of unknown items are grouped under a null product."""
    purchases = transactions.select(
        month_of("event_datetime").alias("year_month"),
        "purchase_item",
        "player_id",
        F.zeroifnull(to_cents("purchase_price")).alias("cents"),
    )
    totals = (
        _with_product(purchases, products, "transaction_type", "tier")
        .groupBy("year_month", "product_id", "transaction_type", "tier")
        .agg(
            F.count("*").alias("purchase_count"),
            F.count_distinct("player_id").alias("buyer_count"),
            from_cents(F.sum("cents")).alias("total_revenue"),
        )
        .filter(F.col("year_month").isNotNull())
    )
    month_window = Window.partitionBy("year_month").orderBy(F.desc("total_revenue"))
    return totals.withColumn("revenue_rank", F.rank().over(month_window).cast("long"))


def active_subscriptions_daily(transactions: DataFrame) -> DataFrame:
    """Count active passes and distinct subscribers per day and billing cycle, up to the latest purchase date.

    A recurring purchase is active for one billing cycle from its date and does not renew. Instead of
    being exploded into days, each pass emits a positive delta at its start and a negative delta at its
    end, and a running sum by date gives the daily counts.
    """
    months_by_cycle = F.create_map(
        *(F.lit(item) for pair in CYCLE_MONTHS.items() for item in pair)
    )
    subscriptions = (
        transactions.filter(
            F.col("is_recurring") & F.col("billing_cycle").isin(*CYCLE_MONTHS)
        )
        .groupBy("player_id", "billing_cycle", day_of("event_datetime").alias("start"))
        .agg(F.count("*").alias("passes"))
        .dropna()
        .withColumn(
            "end", F.add_months("start", months_by_cycle[F.col("billing_cycle")])
        )
    )
    # A later pass never ends earlier, so count each player only under their most recent pass.
    next_start = F.lead("start").over(
        Window.partitionBy("player_id", "billing_cycle").orderBy("start")
    )

    def build_delta(date_column: str, pass_delta: Column, player_delta: int) -> Column:
        return F.struct(
            F.col(date_column).alias("day"),
            pass_delta.alias("passes"),
            F.lit(player_delta).alias("players"),
        )

    pass_count = F.col("passes")
    deltas = F.array(
        build_delta("start", pass_count, 1),
        build_delta("end", -pass_count, 0),
        build_delta("handover", F.lit(0), -1),
    )
    daily_deltas = (
        subscriptions.withColumn("handover", F.least("end", next_start))
        .select("billing_cycle", F.inline(deltas))
        .groupBy("billing_cycle", "day")
        .agg(F.sum("passes").alias("passes"), F.sum("players").alias("players"))
    )

    cycle_window = Window.partitionBy("billing_cycle").orderBy("day")
    running_totals = daily_deltas.select(
        "billing_cycle",
        "day",
        F.lead("day").over(cycle_window).alias("next_change"),
        F.sum("passes").over(cycle_window).alias("active_passes"),
        F.sum("players").over(cycle_window).alias("subscribers"),
    ).filter(F.col("active_passes") > 0)
    days = F.explode(F.sequence("day", F.date_sub("next_change", 1)))
    latest_day = transactions.agg(F.max(day_of("event_datetime"))).scalar()
    return running_totals.select(
        days.alias("calendar_date"), "billing_cycle", "active_passes", "subscribers"
    ).filter(F.col("calendar_date") <= latest_day)
