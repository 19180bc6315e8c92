"""Customer purchases, order amounts and spend totals."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfpick.functions.columns import midnight, null_or_before
from shelfpick.operators.joins import lookup_join
from shelfpick.sources.scratch import materialize

MONEY_TYPE = "decimal(38,2)"


def money_or_zero(amount: Column | str) -> Column:
    """Cast ``amount`` to the decimal money type, replacing null with 0."""
    return F.coalesce(amount, F.lit(0)).cast(MONEY_TYPE)


def ordered_goods(order_items: DataFrame, orders: DataFrame) -> DataFrame:
    """Return ``good_id`` and the order's columns for each line of ``orders`` with a product id."""
    lines = order_items.select("ord_id", "good_id").dropna()
    return lookup_join(lines, orders, "ord_id")


def owned_goods(order_items: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the distinct customer-product pairs in ``orders``, regardless of quantity."""
    customer_orders = orders.select("ord_id", "cust_id").filter("cust_id IS NOT NULL")
    return (
        ordered_goods(order_items, customer_orders)
        .select("cust_id", "good_id")
        .distinct()
    )


def daily_purchases(order_items: DataFrame, orders: DataFrame) -> DataFrame:
    """Return ``cust_id``, ``good_id`` and ``day`` for each purchase line of a timestamped order.

    Returns and lines with a null or zero quantity are excluded. Guests have a null ``cust_id``.
    """
    dated_orders = orders.selectExpr(
        "ord_id", "cust_id", "date(ord_time) AS day"
    ).dropna(subset="day")
    purchase_lines = order_items.filter("buy_num > 0")
    return ordered_goods(purchase_lines, dated_orders).select(
        "cust_id", "good_id", "day"
    )


def get_customer_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return ``ord_id`` and ``cust_id`` for the orders placed by ``customers``."""
    customer_orders = orders.select("ord_id", "cust_id").filter("cust_id IS NOT NULL")
    return lookup_join(
        customer_orders, customers.select("cust_id"), "cust_id", "left_semi"
    )


def get_order_lines(order_items: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the order lines that belong to ``orders``."""
    lines = order_items.filter("ord_id IS NOT NULL")
    return lookup_join(lines, orders.select("ord_id"), "ord_id", "left_semi")


def order_amounts(order_items: DataFrame, goods: DataFrame) -> DataFrame:
    """Sum the exact ``amount`` per ``ord_id`` over lines matching ``goods``, at current prices."""
    lines = lookup_join(
        order_items.dropna(), goods.select("good_id", "price"), "good_id"
    )
    return lines.groupBy("ord_id").agg(F.expr("sum(buy_num * price) AS amount"))


def _join_order_amounts(
    orders: DataFrame, order_items: DataFrame, goods: DataFrame
) -> DataFrame:
    # Pre-aggregate the lines so both join sides have one row per order, regardless of order size.
    amounts = order_amounts(order_items, goods)
    return orders.filter("cust_id IS NOT NULL").join(amounts, "ord_id", "left")


def compute_purchase_totals(
    orders: DataFrame, order_items: DataFrame, goods: DataFrame
) -> DataFrame:
    """Compute each buyer's order count (``buycount``) and total spend on ``goods`` (``pay``)."""
    return (
        _join_order_amounts(orders, order_items, goods)
        .groupBy("cust_id")
        .agg(
            F.count("*").alias("buycount"), money_or_zero(F.sum("amount")).alias("pay")
        )
    )


def with_purchase_totals(customers: DataFrame, totals: DataFrame) -> DataFrame:
    """Add ``buycount`` and ``pay`` to every customer, defaulting to 0 for those with no orders."""
    return customers.join(totals, "cust_id", "left").withColumns(
        {"buycount": F.zeroifnull("buycount"), "pay": money_or_zero("pay")}
    )


def compute_totals_as_of(
    days: Sequence[date],
    customers: DataFrame,
    orders: DataFrame,
    order_items: DataFrame,
    goods: DataFrame,
) -> list[DataFrame]:
    """Compute purchase totals as of the start of each day, for the customers registered by then.

    A single pass over the orders materializes one column per day; each result reads only its own.
    """

    def totals_as_of(day: date) -> Column:
        is_before_cutoff = F.col("ord_time") < midnight(day)
        spend = F.sum(F.when(is_before_cutoff, F.col("amount")))
        return F.struct(
            F.count_if(is_before_cutoff).alias("buycount"), spend.alias("pay")
        ).alias(str(day))

    priced_orders = _join_order_amounts(orders, order_items, goods)
    totals = priced_orders.groupBy("cust_id").agg(*map(totals_as_of, days))
    history = materialize(
        customers.select("cust_id", "create_at").join(totals, "cust_id", "left")
    )
    return [
        history.filter(null_or_before("create_at", day)).select(
            "cust_id",
            F.zeroifnull(f"`{day}`.buycount").alias("buycount"),
            money_or_zero(f"`{day}`.pay").alias("pay"),
        )
        for day in days
    ]
