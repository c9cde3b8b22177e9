"""Feed jobs: adherence payload parsing and care-gap records by plan year."""

from __future__ import annotations

from claimlens.operators import feeds as Fd
from claimlens.operators import members as M
from claimlens.session import job_folder
from claimlens.sources.tables import Tables


def adherence_payload_parse(spark, base_dir, rejects_path: str | None = None):
    """One row per adherence record field; unparseable payloads are written to a rejects table."""
    feed = Tables(spark, base_dir).adherence_feed
    rejects_path = rejects_path or job_folder(spark, "adherence_rejects")
    Fd.adherence_rejects(feed).write.mode("overwrite").parquet(rejects_path)
    return Fd.adherence_fields(feed)


def adherence_by_plan_year(spark, base_dir, month: int = 3, day: int = 1):
    """Per tenant, plan year and member, the adherence feed rows dated within the plan year."""
    t = Tables(spark, base_dir)
    spine = M.member_spine(t.medical_cost, t.rx_drug_and_cost, month, day)
    return Fd.adherence_by_plan_year(spine, t.adherence_feed, month, day)


def caregap_details(spark, base_dir):
    """One repaired care-gap record per tenant, plan year, member and known rule."""
    t = Tables(spark, base_dir)
    return Fd.caregap_details(t.caregap_feed, t.caregap_rules)


def caregaps_by_plan_year(spark, base_dir, month: int = 3, day: int = 1):
    """Per tenant, plan year and member, the care-gap rules whose records fall within the plan year."""
    t = Tables(spark, base_dir)
    spine = M.member_spine(t.medical_cost, t.rx_drug_and_cost, month, day)
    return Fd.caregaps_by_plan_year(spine, Fd.caregap_details(t.caregap_feed, t.caregap_rules), month, day)
