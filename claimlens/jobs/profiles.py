"""Member profile jobs: nested profiles, the left-joined variant and the per-tenant JSON export.

``month`` and ``day`` are the first day of the plan year.
"""

from __future__ import annotations

from claimlens.plans import profiles as P
from claimlens.session import job_folder
from claimlens.sources.tables import Tables


def member_profile(spark, base_dir, output: str | None = None, month: int = 3, day: int = 1):
    """Per tenant, plan year and member: tiers, triggers, utilisation, adherence and care gaps, as JSON per tenant."""
    output = output or job_folder(spark, "member_profile")
    P.write_profiles(P.member_profiles(Tables(spark, base_dir), "inner", month, day), output)
    return P.read_profiles(spark, output)


def member_profile_left(spark, base_dir, month: int = 3, day: int = 1):
    """The member profile with left joins: every spine row keeps a profile, with defaults."""
    return P.member_profiles(Tables(spark, base_dir), "left", month, day)


def member_profile_export(spark, base_dir, output: str | None = None, month: int = 3, day: int = 1):
    """Write the left-joined profiles as JSON Lines, one folder per tenant, replacing earlier tenant output."""
    output = output or job_folder(spark, "member_profile_export")
    P.write_profiles(P.member_profiles(Tables(spark, base_dir), "left", month, day), output)
    return P.read_profiles(spark, output)


def member_profile_flat(spark, base_dir, month: int = 3, day: int = 1):
    """The left-joined member profile flattened to scalar columns, one row per tenant, plan year and member."""
    return P.flat_profiles(P.member_profiles(Tables(spark, base_dir), "left", month, day))
