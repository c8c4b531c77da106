"""Recurring card maintenance jobs."""

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, datediff, isnull, lit

from bankspark.functions.columns import alias_columns
from bankspark.functions.dates import BUSINESS_DATE, date_range
from bankspark.operators.changes import apply_rules
from bankspark.plans.maintenance import policies
from bankspark.plans.maintenance.sweeps import update_statuses, update_card_statuses
from bankspark.sources.run import Run

RENEWALS = "card_renewals"
NOTICES = "card_notices"


def daily_card_maintenance(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    as_of: date = BUSINESS_DATE,
) -> DataFrame:
    """Block delinquent and overdrawn cards, expire those past their expiry date, and list those that need a PIN.

    No PINs are generated; the worklist is for contacting cardholders. Returns all cards, including unchanged ones.
    """
    run = Run(spark, source, target)
    cards = update_card_statuses(run, as_of)
    needs_pin = isnull("pin_set_on")
    run.replace("pin_worklist", run.bank.cards("customer_id", where=needs_pin))
    run.commit()
    return cards.select(
        "card_id",
        "old_status",
        "new_status",
        "overdue_fees",
        needs_pin.alias("needs_pin"),
    )


def block_delinquent_cards(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    max_overdue: int = policies.MAX_OVERDUE_FEES,
) -> DataFrame:
    """Block cards with more than ``max_overdue`` overdue fees and return the newly blocked cards."""
    run = Run(spark, source, target)
    rule = policies.delinquent_card_rule(max_overdue)
    cards = update_statuses(
        run, "cards", rule, prepare=partial(policies.with_overdue_fees, run.bank)
    )
    run.commit()
    return cards.filter(rule.name).select(
        "card_id", "old_status", "new_status", "overdue_fees"
    )


def block_negative_cards(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Block active cards with a negative balance and return them."""
    run = Run(spark, source, target)
    rule = policies.overdrawn_card_rule()
    cards = update_statuses(run, "cards", rule)
    run.commit()
    return cards.filter(rule.name).select(
        "card_id", "old_status", "new_status", "balance"
    )


def expire_cards(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    as_of: date = BUSINESS_DATE,
    inclusive: bool = False,
) -> DataFrame:
    """Expire cards past their expiry date, without renewing any, and return them.

    ``inclusive`` applies the monthly rule, which also matches cards that expire on ``as_of`` or have a null status.
    """
    run = Run(spark, source, target)
    rule = (
        policies.monthly_expiry_rule(as_of)
        if inclusive
        else policies.daily_expiry_rule(as_of)
    )
    cards = update_statuses(run, "cards", rule)
    run.commit()
    return cards.filter(rule.name).select(
        "card_id", "old_status", "new_status", "expires_on"
    )


def renew_and_expire_cards(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    as_of: date = BUSINESS_DATE,
) -> DataFrame:
    """Extend cards that expire within three months by three years, then expire those still out of date.

    Renewal does not reactivate cards and runs once per ``as_of``. Returns the renewals for that date.
    """
    run = Run(spark, source, target)
    if run.begin(f"renewal {as_of}"):
        cards = apply_rules(
            policies.apply_card_renewals(run.bank.table("cards"), as_of),
            policies.monthly_expiry_rule(as_of),
        )
        renewals = cards.filter("renew").select(
            "card_id",
            "old_expires_on",
            *alias_columns(new_expires_on="expires_on"),
            "old_status",
            *alias_columns(new_status="status", run_on=lit(as_of)),
        )
        run.merge(
            "cards",
            renewals,
            "card_id",
            expires_on="new_expires_on",
            status="new_status",
        )
        run.append(RENEWALS, renewals)
        run.commit()
    return run.bank.table(RENEWALS).filter(col("run_on") == as_of).drop("run_on")


def refresh_card_dormancy(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    as_of: date = BUSINESS_DATE,
) -> DataFrame:
    """Deactivate cards with no payment in the last six months, reactivate those with one, and return the changes."""
    run = Run(spark, source, target)
    cards = policies.with_last_payment(run.bank, run.bank.cards("status"))
    changed_df = apply_rules(cards, *policies.dormancy_rules(as_of)).filter(
        "deactivate OR reactivate"
    )
    changed_df = changed_df.select(
        "card_id", "old_status", *alias_columns(new_status="status"), "last_paid_at"
    )
    changed_df = run.record("dormancy_changes", changed_df)
    run.merge("cards", changed_df, "card_id", status="new_status")
    run.commit()
    return changed_df


def card_expiry_notices(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    first_day: date = BUSINESS_DATE - timedelta(weeks=1),
    last_day: date = BUSINESS_DATE,
    notice_days: int = 90,
) -> DataFrame:
    """Append a weekly notice, starting on ``first_day``, for each card expired or expiring within ``notice_days``.

    Weeks that have already been processed are skipped. Returns all notices.
    """
    run = Run(spark, source, target)
    for day in date_range(first_day, last_day, step=7):
        if run.begin(f"notices {day}"):
            notice_columns = alias_columns(
                notice_on=lit(day), days_left=datediff("expires_on", lit(day))
            )
            run.append(
                NOTICES,
                run.bank.cards(
                    *notice_columns,
                    where=col("expires_on") <= day + timedelta(notice_days),
                ),
            )
            run.commit()
    return run.bank.table(NOTICES)
