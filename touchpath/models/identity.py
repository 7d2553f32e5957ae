"""Identity resolution at three grains: anonymous visitor, known person and company account."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchpath.functions.times import instant
from touchpath.operators.skew import many_to_many_join, salted_join
from touchpath.sources.schemas import INSTANT, TEXT, struct_schema

PERSON_SCHEMA = struct_schema(
    person_id=TEXT, anon_id=TEXT, email=TEXT, matched_at=INSTANT
)
ACCOUNT_SCHEMA = struct_schema(
    account_id=TEXT, person_id=TEXT, account_name=TEXT, matched_at=INSTANT
)


def _with_normalized_email(df: DataFrame) -> DataFrame:
    """Add the ``address`` join key (trimmed, lowercased ``email``) and drop rows where it is null or empty."""
    return df.selectExpr("*", "lower(trim(email)) as address").where("address != ''")


@dataclass(frozen=True, eq=False)
class CrmTables:
    """Tables that link visitors to companies: form-submitted ``emails``, and CRM ``contacts`` and ``accounts``."""

    emails: DataFrame
    contacts: DataFrame
    accounts: DataFrame

    def people(self) -> DataFrame:
        """Return contacts that have an email, with its normalized ``address``."""
        return _with_normalized_email(
            self.contacts.selectExpr("contact_id as person_id", "email", "account_id")
        )

    def given_addresses(self) -> DataFrame:
        """Return the ``user_pseudo_id`` and ``address`` of each form-submitted email, including duplicates."""
        return (
            _with_normalized_email(self.emails)
            .where("user_pseudo_id is not null")
            .select("user_pseudo_id", "address")
        )

    def addresses_of(self, cookies: DataFrame) -> DataFrame:
        """Join ``cookies`` (one row per cookie) to each distinct ``address`` that the cookie submitted."""
        submitted = self.given_addresses()
        return salted_join(
            submitted.distinct(), cookies, ["user_pseudo_id"], skewed_like=submitted
        )


def visitor_spine(events: DataFrame) -> DataFrame:
    """Return one row per cookie in the staged events, including null, with first and last seen timestamps."""
    aggs = F.min("event_timestamp").alias("first_seen_at"), F.max(
        "event_timestamp"
    ).alias("last_seen_at")
    return (
        events.groupBy("user_pseudo_id")
        .agg(*aggs)
        .selectExpr("user_pseudo_id as anon_id", "*")
    )


def resolve_people(spine: DataFrame, crm: CrmTables, matched_at: datetime) -> DataFrame:
    """Match visitors to CRM contacts on normalized email address."""
    submitted = _with_normalized_email(crm.emails)
    contacts = crm.people().drop("account_id")
    cookies = spine.select("user_pseudo_id", "anon_id")
    visitors = (
        salted_join(submitted, cookies, ["user_pseudo_id"])
        .select("anon_id", "address")
        .distinct()
    )
    matches = many_to_many_join(
        visitors, contacts, ["address"], sized_like=(submitted, contacts)
    )
    return matches.withColumn("matched_at", instant(matched_at)).select(
        *PERSON_SCHEMA.names
    )


def resolve_accounts(
    spine: DataFrame, crm: CrmTables, matched_at: datetime
) -> DataFrame:
    """Return the account of each person matched by ``resolve_people``, where that account exists in the CRM.

    A contact qualifies if any visitor submitted its address, so visitor-contact pairs are never generated.
    """
    contacts = crm.people().where("account_id is not null").drop("email")
    matched = salted_join(
        contacts, crm.addresses_of(spine).select("address").distinct(), ["address"]
    )
    enriched = salted_join(
        matched,
        crm.accounts.select("account_id", "account_name"),
        ["account_id"],
        skewed_like=contacts,
    )
    return enriched.withColumn("matched_at", instant(matched_at)).select(
        *ACCOUNT_SCHEMA.names
    )
