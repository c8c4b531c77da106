"""Request jobs that quote, issue and discount maintenance fees."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    desc_nulls_last,
    get,
    isnotnull,
    isnull,
    least,
    lit,
    posexplode_outer,
    sort_array,
    struct,
    when,
)

from bankspark.functions.columns import (
    any_null,
    first_matching_label,
    is_true,
    alias_columns,
    nullify_unless,
)
from bankspark.functions.dates import truncate_to_day
from bankspark.functions.money import zero_if_null, percent, round_to_cents
from bankspark.functions.pricing import BASIC_DISCOUNT, banded_price, apply_discount
from bankspark.model.schemas import MONEY
from bankspark.operators.changes import build_table_rows, assign_sequential_ids
from bankspark.operators.claims import get_earliest_claims
from bankspark.operators.joins import join_aggregate, flag_matches
from bankspark.operators.ranking import top_k_per_group
from bankspark.plans.relations import get_card_tiers, get_granted_discounts
from bankspark.plans.requests.intake import RequestRun
from bankspark.sources.bank import Bank, Source


def fee_quotes(spark: SparkSession, source: Source) -> DataFrame:
    """Quote the fee for each requested card type and opening amount. Nothing is written.

    The amount determines the interest band; if bands overlap, the one with the lowest code is used.
    """
    bank = Bank.open(spark, source)
    bands = bank.codes("band", "min_amount", "max_amount", "rate")
    sorted_bands = bands.agg(sort_array(collect_list(struct(*bands.columns)))).scalar()
    matching_bands = F.filter(
        "tariff",
        lambda band: col("amount").between(band["min_amount"], band["max_amount"]),
    )
    products = bank.codes("card_type", product_rate="rate", known_type=lit(True))
    return (
        bank.requests("quote", "card_type", "amount")
        .join(products, "card_type", "left")
        .withColumn("tariff", sorted_bands)
        .withColumn("band", get(matching_bands, 0))
        .select(
            "request_id",
            first_matching_label(
                unknown_type=isnull("known_type"),
                no_band=isnull("band"),
                otherwise="quoted",
            ).alias("outcome"),
            "band.band_code",
            when(
                col("known_type"), banded_price("amount", "band.rate", "product_rate")
            ).alias("quoted_amount"),
        )
        .withColumns(nullify_unless(col("outcome") == "quoted", "band_code"))
    )


def record_quotes(
    spark: SparkSession, source: str, target: str, *, strict: bool = False
) -> None:
    """Store the ``fee_quotes`` results as receipts, so that later rate changes don't affect existing quotes."""
    run = RequestRun(spark, source, target, "quote", strict)
    run.decide(
        run.not_yet_in(run.receipts_table, fee_quotes(spark, run.bank), "request_id"),
        "quoted",
    )
    run.commit()


def issue_fees_with_tier_discount(
    spark: SparkSession, source: str, target: str | None = None, *, strict: bool = False
) -> DataFrame:
    """Issue the requested fees with a discount based on the cardholder, card level and product.

    A fee is stored at its gross amount, and any positive discount is logged in the same row.
    """
    run = RequestRun(spark, source, target, "tier_fee", strict)
    requests = run.open_requests("requested_at", "card_id", "amount", "due_on")
    requests = assign_sequential_ids(requests, "request_id", run.bank.used_ids("fees"))
    issued = run.decide(price_by_tier(run.bank, requests), "issued")
    discounts = when(
        col("discount_amount") > 0, array(_discount_entry("discount_code"))
    ).otherwise(array())
    run.append(
        "fees",
        _build_fee_rows(issued, total_amount="amount", applied_discounts=discounts),
    )
    return run.finish(
        "outcome", "fee_id", "discount_code", "discount_amount", "net_amount"
    )


def price_by_tier(bank: Bank, requests: DataFrame) -> DataFrame:
    """Return a receipt for each tier fee request. Discounts are capped at the amount; inactive ones count as 0."""
    discounts = bank.codes("discount", "fixed_amount", "rate", "active").filter(
        "active"
    )
    amount = col("amount")
    discount = least(
        zero_if_null(coalesce("fixed_amount", round_to_cents(amount * col("rate")))),
        amount,
    )
    outcome = first_matching_label(
        unknown_card=isnull("customer_id"),
        missing_value=any_null("amount", "due_on"),
        otherwise="issued",
    )
    return (
        requests.join(get_card_tiers(bank), "card_id", "left")
        .join(discounts, "discount_code", "left")
        .select(
            *requests.columns,
            "customer_id",
            "discount_code",
            *alias_columns(
                outcome=outcome,
                discount_amount=discount,
                net_amount=(amount - discount).cast(MONEY),
            ),
        )
        .withColumns(
            nullify_unless(
                col("outcome") == "issued",
                "fee_id",
                "discount_code",
                "discount_amount",
                "net_amount",
            )
        )
    )


def issue_fees_with_dated_discount(
    spark: SparkSession, source: str, target: str | None = None, *, strict: bool = False
) -> DataFrame:
    """Issue the requested fees as pending, net of the card's discount in effect on the request date."""
    run = RequestRun(spark, source, target, "dated_fee", strict)
    requests = run.open_requests("requested_at", "card_id", "amount", "due_on")
    requests = assign_sequential_ids(requests, "request_id", run.bank.used_ids("fees"))
    issued = run.decide(price_by_date(run.bank, requests), "issued")
    run.append("fees", _build_fee_rows(issued, total_amount="total_amount"))
    return run.finish(
        "outcome", "fee_id", "discount_code", "valid_from", "total_amount"
    )


def price_by_date(bank: Bank, requests: DataFrame) -> DataFrame:
    """Return a receipt for each dated fee request. Zero and negative amounts get no special handling."""
    dated_requests = requests.withColumn("day", truncate_to_day("requested_at"))
    discounts = _get_effective_discounts(
        bank, dated_requests.select("card_id", "day").distinct()
    )
    outcome = first_matching_label(
        missing_value=any_null("card_id", "amount", "due_on"),
        unknown_card=isnull("customer_id"),
        otherwise="issued",
    )
    return (
        join_aggregate(dated_requests, discounts, ["card_id", "day"])
        .select(
            *requests.columns,
            "customer_id",
            "discount_code",
            "valid_from",
            outcome.alias("outcome"),
            coalesce(apply_discount("amount", "rate"), "amount").alias("total_amount"),
        )
        .withColumns(
            nullify_unless(
                col("outcome") == "issued",
                "fee_id",
                "discount_code",
                "valid_from",
                "total_amount",
            )
        )
    )


def _get_effective_discounts(bank: Bank, card_days: DataFrame) -> DataFrame:
    """Return the cardholder and the effective percentage discount, if any, for each known card and day.

    If periods overlap, the one with the latest start date is used. Ties go to the one listed first.
    """
    day = col("day")
    is_effective = isnotnull("rate") & day.between(
        col("valid_from"), coalesce("valid_to", day)
    )
    periods = (
        card_days.join(bank.cards("customer_id", "discount_periods"), "card_id")
        .select("card_id", "day", "customer_id", posexplode_outer("discount_periods"))
        .select("card_id", "day", "customer_id", "pos", "col.*")
        .join(bank.codes("discount", "rate"), "discount_code", "left")
        .withColumns(
            nullify_unless(is_effective, "discount_code", "valid_from", "rate")
        )
    )
    return top_k_per_group(
        periods, ["card_id", "day"], 1, desc_nulls_last("valid_from"), "pos"
    )


def apply_fixed_discounts(
    spark: SparkSession, source: str, target: str | None = None, *, strict: bool = False
) -> DataFrame:
    """Grant the requested fixed discounts, at most one per card per day.

    Each is logged on its fee under the basic discount code; the fee's amounts are unchanged.
    """
    run = RequestRun(spark, source, target, "fixed_discount", strict)
    requests = run.open_requests("requested_at", "fee_id", "amount")
    granted = run.decide(
        validate_fixed_discounts(run.bank, requests), "applied", "waived"
    )
    run.rewrite(
        "fees",
        affected=lambda fees: fees.join(granted, "fee_id", "semi"),
        change=lambda fees: _append_discount_entries(fees, granted),
    )
    return run.finish(
        "outcome", "card_id", "discount_amount", "net_amount", "percent_off"
    )


def validate_fixed_discounts(bank: Bank, requests: DataFrame) -> DataFrame:
    """Return a receipt for each fixed discount request. A discount of at least the base amount waives the fee."""
    amount = col("amount")
    base_amount = col("base_amount")
    requests = requests.join(
        bank.fees("card_id", "base_amount", where=col("active")), "fee_id", "left"
    )
    eligible = requests.filter((amount > 0) & base_amount.isNotNull()).withColumn(
        "day", truncate_to_day("requested_at")
    )
    existing = get_granted_discounts(bank, "card_id").select(
        "card_id", truncate_to_day("applied_at").alias("day")
    )
    outcome = first_matching_label(
        bad_amount=~is_true(amount > 0),
        no_active_fee=base_amount.isNull(),
        already_discounted=~col("is_first"),
        waived=amount >= base_amount,
        otherwise="applied",
    )
    discount = when(col("is_first"), least(amount, base_amount))
    return flag_matches(
        requests, get_earliest_claims(eligible, existing, "request_id"), "is_first"
    ).select(
        "request_id",
        "requested_at",
        "fee_id",
        outcome.alias("outcome"),
        when(col("is_first"), col("card_id")).alias("card_id"),
        discount.alias("discount_amount"),
        (base_amount - discount).cast(MONEY).alias("net_amount"),
        percent(discount, base_amount).alias("percent_off"),
    )


def _append_discount_entries(fees: DataFrame, granted: DataFrame) -> DataFrame:
    """Append to ``applied_discounts`` in request order. The daily limit per card keeps the collected arrays small."""
    entry = struct("request_id", _discount_entry(lit(BASIC_DISCOUNT)).alias("entry"))
    new_entries = granted.groupBy("fee_id").agg(
        sort_array(collect_list(entry))["entry"].alias("additions")
    )
    all_entries = concat("applied_discounts", coalesce("additions", array()))
    return (
        fees.join(new_entries, "fee_id", "left")
        .withColumn("applied_discounts", all_entries)
        .select(fees.columns)
    )


def _discount_entry(code: Column | str) -> Column:
    return struct(
        *alias_columns(
            discount_code=code, amount="discount_amount", applied_at="requested_at"
        )
    )


def _build_fee_rows(issued: DataFrame, **values: Column | str) -> DataFrame:
    fee_columns = ["fee_id", "card_id", "customer_id", "discount_code", "due_on"]
    return build_table_rows(
        "fees",
        issued,
        *fee_columns,
        base_amount="amount",
        created_at="requested_at",
        **values,
    )
