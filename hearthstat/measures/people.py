"""Household characteristics derived from person-level survey forms."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import DataFrame

from hearthstat.functions.aggregates import total
from hearthstat.functions.arithmetic import recode
from hearthstat.functions.expressions import with_columns, literal, alias_columns
from hearthstat.measures.geography import HOUSEHOLD_KEYS
from hearthstat.operators.relational import keep_first
from hearthstat.operators.skew import order_keys_ids_first, join_ids_first, join_lookup
from hearthstat.rules import STANDARD, Rules
from hearthstat.runtime import materialize

PERSON_KEYS = ["wave", "pid"]
HEAD = 1
WAS_ILL = 2
HEAD_COLUMNS_BY_FORM = {
    "background": ("father_educ", "father_ocup", "ethnic", "bednet"),
    "education": ("writeread", "classeduc"),
}
# "Unknown" becomes null; the bed net and literacy questions become yes (1) or no (0).
HEAD_RECODES = {
    "father_educ": {99: None},
    "classeduc": {99: None},
    "bednet": {2: 1, 3: 0, 9: None},
    "writeread": {2: 0, 4: 0, 5: 0},
}


def merge_person_forms(person_records: DataFrame) -> DataFrame:
    """Merge the forms into one row per wave and person in a single shuffle.

    Answers come from the first row of each form, and `has_<form>` flags whether the form exists.
    Health metrics are summed over all health rows.
    """
    aggregations = {}
    for form, columns in {"roster": ("hh", "age"), **HEAD_COLUMNS_BY_FORM}.items():
        form_filter = f"form = {literal(form)}"
        aggregations[f"has_{form}"] = f"bool_or({form_filter})"
        aggregations |= {
            name: f"min_by({name}, row_id) FILTER (WHERE {form_filter})"
            for name in columns
        }
    health_filter = "form = 'health'"
    filtered = person_records.filter("pid IS NOT NULL AND form <> 'jobs'")
    people = filtered.groupBy(*order_keys_ids_first(PERSON_KEYS)).agg(
        *alias_columns(
            **aggregations,
            has_health=f"bool_or({health_filter})",
            ill=f"count_if({health_filter} AND illyes = {WAS_ILL})",
            illdays=total("illdays", health_filter),
            ill_stop_activity=total("ill_stop_activity", health_filter),
        )
    )
    return people.select(*PERSON_KEYS, *people.drop(*PERSON_KEYS).columns)


def compute_household_health(people: DataFrame, rules: Rules = STANDARD) -> DataFrame:
    """Aggregate illness counts and days lost per household, overall and for children and adults.

    `people` is the output of `merge_person_forms`. Household and age come from the roster. People
    of unknown age are included only in the overall totals.
    """
    is_child = f"age < {rules.child_below_age}"
    is_adult = f"age >= {rules.adult_from_age}"
    households = people.filter("has_roster AND has_health").groupBy(
        *order_keys_ids_first(HOUSEHOLD_KEYS)
    )
    health = households.agg(
        *alias_columns(
            ill_members=total("ill"),
            ill_children=total("ill", is_child),
            ill_adults=total("ill", is_adult),
            ill_days=total("illdays"),
            child_ill_days=total("illdays", is_child),
            adult_ill_days=total("illdays", is_adult),
            stopped_days=total("ill_stop_activity"),
        )
    )
    return health.select(*HOUSEHOLD_KEYS, *health.drop(*HOUSEHOLD_KEYS).columns)


def compute_household_demographics(
    person_records: DataFrame, rules: Rules = STANDARD
) -> DataFrame:
    """Compute head attributes, family size and health for households with a complete head record.

    If there are several heads, use the first on the roster with both background and education forms.
    """
    people = materialize(merge_person_forms(person_records))
    roster = person_records.filter("form = 'roster'")
    complete_records = people.filter(
        " AND ".join(f"has_{form}" for form in HEAD_COLUMNS_BY_FORM)
    )
    heads = join_lookup(
        roster.filter(f"hh_member = {HEAD}").select(
            "row_id", *PERSON_KEYS, "hh", "sex", "age"
        ),
        complete_records.select(*PERSON_KEYS, *chain(*HEAD_COLUMNS_BY_FORM.values())),
        PERSON_KEYS,
        "inner",
    )
    head_attributes = with_columns(
        keep_first(heads.drop("pid"), HOUSEHOLD_KEYS).drop("row_id"),
        **{name: recode(name, codes) for name, codes in HEAD_RECODES.items()},
    )
    sizes = roster.groupBy(*order_keys_ids_first(HOUSEHOLD_KEYS)).agg(
        *alias_columns(familysize="count(*)")
    )
    households = join_ids_first(head_attributes, sizes, HOUSEHOLD_KEYS, "inner")
    return join_ids_first(
        households, compute_household_health(people, rules), HOUSEHOLD_KEYS, "left"
    )
