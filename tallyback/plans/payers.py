"""Risks on the paying side: agencies missed by the exclusion list, clients whose default would spread."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyback.functions import expressions as E
from tallyback.operators import versions as V
from tallyback.operators.cohort import COHORT_COLUMNS, listed_domains
from tallyback.policy import Policy
from tallyback.sources.store import stored
from tallyback.sources.tables import Tables

#: The day before which the invoice table was taken.
SNAPSHOT_DAY = "2022-07-01"
OLD_DAYS = 90


def without_a_letter(text: Column) -> Column:
    """The text itself, and with each one of its characters removed.

    Two texts that are at most one edit apart have one of these in common.
    """
    cuts = F.transform(F.sequence(F.lit(1), F.length(text)), lambda k: F.concat(F.substring(text, F.lit(1), k - 1), F.substring(text, k + 1, F.length(text))))
    return F.array_distinct(F.concat(F.array(text), F.when(F.length(text) > 0, cuts).otherwise(F.array().cast("array<string>"))))


def missed_agency_payers(spark: SparkSession, root: str, policy: Policy | None = None) -> DataFrame:
    """Payer domains that look like a listed agency's, though the exact list doesn't remove them.

    Case, outer spaces and all but the last '@' are ignored, and one character may be wrong. A listed
    domain without an ending is compared with the payer's first part. Domains are looked up
    by their spellings with a character removed, so no pair is formed of unlike ones.
    """
    tables, policy = Tables(spark, root), policy or Policy()
    listed = listed_domains(tables.domains, policy.excluded_list)
    current = V.current_versions(tables.requests.select(*COHORT_COLUMNS))
    others = current.withColumn("domain", E.email_domain("payer_email_address")).join(listed, "domain", "left_anti")
    last = F.lower(F.trim(F.substring_index("payer_email_address", "@", -1)))
    payers = others.where(F.contains("payer_email_address", F.lit("@")) & (last != "")).groupBy(last.alias("payer_domain"))
    payers = stored(payers.agg(F.count("*").alias("invoice_count"), E.cents_to_units(F.sum("amount_requested_cent")).alias("amount")))
    agencies = listed.select(F.lower(F.trim("domain")).alias("agency_domain")).where("agency_domain != ''").distinct()
    whole = F.contains("agency_domain", F.lit(".")).alias("whole")
    wanted = agencies.select("agency_domain", whole, F.explode(without_a_letter(F.col("agency_domain"))).alias("spelling"))
    forms = [(True, F.col("payer_domain")), (False, F.substring_index("payer_domain", ".", 1))]
    form = F.explode(F.array(*[F.struct(F.lit(w).alias("whole"), t.alias("text")) for w, t in forms]))
    spelled = payers.select("payer_domain", form.alias("form")).select("payer_domain", "form.*")
    spelled = spelled.withColumn("spelling", F.explode(without_a_letter(F.col("text"))))
    likely = spelled.join(wanted, ["whole", "spelling"]).select("payer_domain", "agency_domain", "text").distinct()
    near = likely.withColumn("distance", F.levenshtein("text", "agency_domain")).where("distance <= 1")
    return near.join(payers, "payer_domain").select("payer_domain", "agency_domain", "distance", "invoice_count", "amount")


def client_default_impact(spark: SparkSession, root: str, policy: Policy | None = None, day: str = SNAPSHOT_DAY) -> DataFrame:
    """For each client with open invoices: the partners that old debt would cut if it stopped paying.

    Only sums by partner and client are joined, so a large client or partner has few rows.
    """
    most = (policy or Policy()).partner_dpc90_max
    cents = F.col("amount_requested_cent")
    old = F.datediff(E.date_literal(day), E.to_day("created_at")) > OLD_DAYS
    current = V.current_versions(Tables(spark, root).requests.select(*COHORT_COLUMNS)).where(E.open_flag())
    pairs = current.groupBy("invoiced_customer_id", "partner_id").agg(F.sum(cents).alias("owed"), F.sum(F.when(old, cents).otherwise(0)).alias("old"))
    pairs = stored(pairs)
    partners = pairs.groupBy("partner_id").agg(F.sum("owed").alias("whole"), F.sum("old").alias("whole_old"))

    def cut(old_cents: Column) -> Column:
        return F.coalesce(E.ratio(old_cents, "whole") > most, F.lit(False))

    spread = cut(F.col("whole_old") - F.col("old") + F.col("owed")) & ~cut(F.col("whole_old"))
    both = pairs.where("invoiced_customer_id is not null").join(partners, "partner_id").withColumn("spread", spread)
    return both.groupBy("invoiced_customer_id").agg(
        E.cents_to_units(F.sum("owed")).alias("outstanding"),
        F.count("*").alias("partner_count"),
        F.count_if("spread").alias("cut_partner_count"),
        E.cents_to_units(F.sum(F.when(F.col("spread"), F.col("whole")).otherwise(0))).alias("cut_partner_outstanding"),
    )
