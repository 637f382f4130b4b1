"""Non-farm income from jobs, businesses and other sources."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hearthstat.functions.arithmetic import array_sum, row_sum
from hearthstat.functions.expressions import (
    case_when,
    with_columns,
    explode_cases,
    literal,
    alias_columns,
    is_in,
)
from hearthstat.measures.geography import HOUSEHOLD_KEYS
from hearthstat.operators.relational import join_modules
from hearthstat.rules import STANDARD, Rules

# Assumes a work week of six ten-hour days. Any other pay period is treated as weekly.
PAY_PERIODS_PER_WEEK = {"Hour": 60.0, "Day": 6.0, "Month": 0.25}


def compute_job_wages(person_records: DataFrame, rules: Rules = STANDARD) -> DataFrame:
    """Compute the weekly pay and annual wage for each person's main and second job."""
    periods_per_week = {
        period: literal(count) for period, count in PAY_PERIODS_PER_WEEK.items()
    }

    def build_job_exprs(job: int) -> tuple[str, str, str]:
        periods = case_when(rules.pay_period_columns[job - 1], periods_per_week, "1")
        return (
            f"(coalesce(cash{job}, 0) + coalesce(inkind{job}, 0)) * {periods}",
            f"coalesce({rules.per_wave(lambda w: w.assumed_weeks[job - 1])}, weeks{job})",
            f"coalesce({rules.per_wave(lambda w: w.assumed_months[job - 1])}, months{job})",
        )

    jobs = explode_cases(
        ["job", "weekly_pay", "weeks", "months"],
        {job: build_job_exprs(job) for job in (1, 2)},
    )
    return (
        person_records.filter("form = 'jobs'")
        .select("row_id", *HOUSEHOLD_KEYS, jobs)
        .selectExpr(
            "row_id",
            "job",
            *HOUSEHOLD_KEYS,
            "weekly_pay",
            "weekly_pay * weeks * months AS annual_wage",
        )
    )


def compute_wage_income(
    person_records: DataFrame, rules: Rules = STANDARD
) -> DataFrame:
    """Sum annual wages per household."""
    total_wages = "coalesce(sum(annual_wage), 0)"
    is_missing = f"{total_wages} = 0 AND {rules.in_waves(lambda wave: wave.zero_wage_is_missing)}"
    by_household = compute_job_wages(person_records, rules).groupBy(*HOUSEHOLD_KEYS)
    return by_household.agg(
        *alias_columns(wage_total=f"if({is_missing}, NULL, {total_wages})")
    )


def compute_business_income(hh_records: DataFrame) -> DataFrame:
    """Sum annual business revenue and profit per household; losses are kept and 0 becomes null."""
    firms = with_columns(hh_records.filter("form = 'firm'"), cost=array_sum("costs"))
    return firms.groupBy(*HOUSEHOLD_KEYS).agg(
        *alias_columns(
            bs_revenue="nullif(sum(revenue * months), 0)",
            bs_profit="nullif(sum((coalesce(revenue, 0) - cost) * months), 0)",
        )
    )


def other_income(hh_records: DataFrame, rules: Rules = STANDARD) -> DataFrame:
    """Sum household income not covered by another account, and the portion from remittances.

    Households that only report sources counted elsewhere are kept with null amounts.
    """
    exclusions_by_wave = {
        w.year: is_in("code", w.excluded_income_codes) for w in rules.waves
    }
    is_included = f"NOT {case_when('wave', exclusions_by_wave)}"
    sources = hh_records.filter("form = 'other_income'")
    remittance_amount = f"if({is_in('code', rules.remittance_codes)}, amount, 0)"
    asks_remittances = rules.in_waves(lambda wave: wave.asks_remittances)
    by_household = with_columns(sources, amount=row_sum("amount1", "amount2")).groupBy(
        *HOUSEHOLD_KEYS
    )
    return by_household.agg(
        *alias_columns(
            other_inc=f"sum(amount) FILTER (WHERE {is_included})",
            remittances=f"sum({remittance_amount}) FILTER (WHERE {is_included} AND {asks_remittances})",
        )
    )


def nonfarm_income(
    person_records: DataFrame, hh_records: DataFrame, rules: Rules = STANDARD
) -> DataFrame:
    """Outer-join wage, business and other income by household."""
    accounts = [
        compute_wage_income(person_records, rules),
        compute_business_income(hh_records),
        other_income(hh_records, rules),
    ]
    return join_modules(accounts, HOUSEHOLD_KEYS)
