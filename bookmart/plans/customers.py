"""Customer reports: lifetime value, cohort retention, identity resolution and rebookings."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    first,
    grouping,
    lit,
    months_between,
    struct,
    trim,
    trunc,
    when,
    zeroifnull,
)

from bookmart.functions import measures
from bookmart.functions.predicates import all_not_null
from bookmart.operators.graph import resolve_chain_ends, connected_components
from bookmart.operators.joins import lookup
from bookmart.operators.timeline import Timeline, running_min
from bookmart.scratch import materialize

# An email or phone shared by more customers than this is treated as a placeholder value.
MAX_CUSTOMERS_PER_CONTACT = 10
REBOOKING_WINDOW = timedelta(hours=24)

_BOOKING_STRUCT = "struct(booking_id, status)"


def lifetime_summary(customers: DataFrame, fact: DataFrame) -> DataFrame:
    """Summarize bookings, revenue, first and last request, cities and top channel per customer."""
    subtotals = (
        fact.where(all_not_null("customer_id"))
        .groupingSets(
            [["customer_id", "city"], ["customer_id", "channel"]],
            "customer_id",
            "city",
            "channel",
        )
        .agg(
            (grouping("city") == 1).alias("by_channel"),
            *measures.outcome_counts(),
            measures.revenue(),
            F.min("requested_at").alias("first_requested_at"),
            F.max("requested_at").alias("last_requested_at"),
        )
    )

    def sum_over_channels(name: str) -> Column:
        return F.sum(when(col("by_channel"), col(name))).alias(name)

    channel_sort_key = when(
        all_not_null("channel"), struct(-col("bookings_total"), "channel")
    )
    summaries = subtotals.groupBy("customer_id").agg(
        *map(sum_over_channels, [*measures.OUTCOME_COUNT_COLUMNS, "revenue"]),
        F.min("first_requested_at").alias("first_requested_at"),
        F.max("last_requested_at").alias("last_requested_at"),
        count("city").alias("cities_booked"),
        F.min(channel_sort_key)["channel"].alias("usual_channel"),
    )
    valid_customers = customers.where(all_not_null("customer_id")).select(
        "customer_id", "city"
    )
    return valid_customers.join(summaries, "customer_id", "left").withColumns(
        {
            **{
                name: zeroifnull(name)
                for name in [*measures.OUTCOME_COUNT_COLUMNS, "cities_booked"]
            },
            "revenue": measures.to_money(col("revenue")),
        }
    )


def cohort_retention(fact: DataFrame) -> DataFrame:
    """Compute monthly customer retention by first booking month and acquisition channel."""
    customer_months = (
        fact.where(all_not_null("customer_id", "requested_at"))
        .groupBy("customer_id", trunc("requested_date", "month").alias("month"))
        .agg(
            count("*").alias("bookings"),
            F.min(struct("requested_at", "booking_id", "channel"))["channel"].alias(
                "channel"
            ),
        )
    )
    customer_window = Window.partitionBy("customer_id").orderBy("month")
    cohort_members = customer_months.withColumns(
        {
            "cohort_month": first("month").over(customer_window),
            "first_channel": first("channel").over(customer_window),
        }
    )
    cohort_keys = ["cohort_month", "first_channel"]
    months_since = (
        months_between("month", "cohort_month").cast("int").alias("months_since")
    )
    activity = cohort_members.groupBy(*cohort_keys, months_since).agg(
        count("*").alias("active_customers"), F.sum("bookings").alias("bookings_total")
    )
    cohort_size = first("active_customers").over(
        Window.partitionBy(*cohort_keys).orderBy("months_since")
    )
    return activity.select(
        *cohort_keys,
        "months_since",
        cohort_size.alias("cohort_size"),
        "active_customers",
        "bookings_total",
        (100 * col("active_customers") / cohort_size).alias("retention_pct"),
    )


def identity_groups(
    customers: DataFrame, max_holders: int = MAX_CUSTOMERS_PER_CONTACT
) -> DataFrame:
    """Group customer ids that share an email or a phone, directly or transitively.

    Customers link only to the smallest id per contact, so the edge count is linear in customers.
    """
    valid_customers = materialize(
        customers.where(all_not_null("customer_id")).select(
            "customer_id", trim("email").alias("email"), "phone"
        )
    )
    contacts = valid_customers.unpivot(
        "customer_id", ["email", "phone"], "kind", "contact"
    ).where(col("contact") != "")
    shared_contacts = (
        contacts.groupBy("kind", "contact")
        .agg(count("*").alias("holders"), F.min("customer_id").alias("other"))
        .where(col("holders").between(2, max_holders))
    )
    edges = lookup(contacts, shared_contacts, ["kind", "contact"], how="inner")
    components = connected_components(
        edges.select(col("customer_id").alias("node"), "other")
    )
    components = components.toDF("customer_id", "group_id")
    components_with_size = lookup(
        components, components.groupBy("group_id").count(), ["group_id"]
    )
    return lookup(valid_customers, components_with_size, ["customer_id"]).select(
        "customer_id",
        coalesce("group_id", "customer_id").alias("group_id"),
        coalesce("count", lit(1)).alias("group_size"),
    )


def rebooking_chains(
    fact: DataFrame, within: timedelta = REBOOKING_WINDOW
) -> DataFrame:
    """Resolve each canceled booking to the final booking in its rebooking chain."""
    canceled = materialize(_with_next_booking(fact, within))
    edges = canceled.where(all_not_null("next")).selectExpr(
        f"{_BOOKING_STRUCT} AS node",
        "next",
        "next.status IS DISTINCT FROM 'canceled' AS is_last",
    )
    chain_ends = resolve_chain_ends(edges).select("node.booking_id", "end", "hops")
    return lookup(canceled, chain_ends, ["booking_id"]).selectExpr(
        "booking_id",
        "customer_id",
        "next.booking_id AS next_booking_id",
        f"coalesce(`end`, {_BOOKING_STRUCT}).booking_id AS final_booking_id",
        f"coalesce(`end`, {_BOOKING_STRUCT}).status AS final_status",
        "zeroifnull(hops) AS hops",
    )


def _with_next_booking(fact: DataFrame, within: timedelta) -> DataFrame:
    """Return canceled bookings with the customer's `next` booking in the rebooking window.

    Requests and cancellations share one timeline, sorted newest first, where a running minimum
    finds the earliest request after each cancellation. This avoids a per-customer self-join.
    """
    cancel_time_sql = "if(is_canceled = 1, greatest(requested_at, canceled_at), NULL)"
    events = fact.where(
        all_not_null("booking_id", "customer_id", "requested_at")
    ).selectExpr(
        "customer_id",
        "booking_id",
        "status",
        "canceled_at",
        f"stack(2, false, requested_at, true, {cancel_time_sql}) AS (is_cancellation, moment)",
    )
    newest_first = [desc("moment"), desc("is_cancellation"), "booking_id"]
    timeline = Timeline.of(
        events.where(all_not_null("moment")), ["customer_id"], newest_first
    )
    next_request = running_min(
        f"if(is_cancellation, NULL, struct(moment, {_BOOKING_STRUCT} AS booking))"
    )
    cancellations = timeline.with_earlier(request=next_request).rows.where(
        "is_cancellation"
    )
    is_within_window = col("request.moment") <= col("canceled_at") + lit(within)
    next_booking = when(is_within_window, col("request.booking")).alias("next")
    return cancellations.select("booking_id", "status", "customer_id", next_booking)
