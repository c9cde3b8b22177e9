"""Access to the reference SQL kept beside the operators.

Each ``.sql`` file states, in DuckDB SQL over views named after the input
tables, what one query returns for its default parameters.  The test suite
runs them against the same tables and compares the results with the Spark
plans.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent


def sql_text(relative: str) -> str:
    """The text of ``claimlens/<relative>``."""
    return (_ROOT / relative).read_text()


def with_relations(sql: str, **relations: str) -> str:
    """Wrap ``sql`` so that it can read each named relation defined by another statement."""
    ctes = ",\n".join(f"{name} AS (\n{body}\n)" for name, body in relations.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{sql}\n)"


def over_cohort_claims(relative: str) -> str:
    """Reference SQL that reads the cohort claims of all 13 dimensions."""
    return with_relations(sql_text(relative), cohort_claims=sql_text("operators/cohort_claims.sql"))


def cohort_dimension(dimension: str) -> str:
    """Reference SQL of one dimension's cohort claims."""
    return (
        "SELECT eg_nid, cohort_name, claim_date, claim_amount FROM (\n"
        + sql_text("operators/cohort_claims.sql")
        + f"\n) WHERE dimension = '{dimension}'"
    )


# Relations that member reference queries may read, in dependency order.
_MEMBER_RELATIONS = (
    "latest_periods",
    "latest_lines",
    "latest_period_diagnoses",
    "member_cost",
    "cost_quantiles",
    "chronic_dictionary_long",
    "chronic_disease_count",
    "trigger_lookup_described",
    "code_prefix_match",
)


def member_query(name: str) -> str:
    """Reference SQL of a member query, with the shared member relations defined before it."""
    relations = {r: sql_text(f"operators/member_sql/{r}.sql") for r in _MEMBER_RELATIONS if r != name}
    return with_relations(sql_text(f"operators/member_sql/{name}.sql"), **relations)


def drivers_query() -> str:
    """Reference SQL of the cost-tier drivers, over cohort claims whose tenant is the text "tenant|member"."""
    claims = sql_text("operators/cohort_claims.sql")
    for table in ("medical_cost", "rx_drug_and_cost"):
        claims = claims.replace(f"FROM {table}", f"FROM (SELECT * REPLACE (eg_nid || '|' || person_id AS eg_nid) FROM {table})")
    relations = {r: sql_text(f"operators/member_sql/{r}.sql") for r in ("latest_periods", "member_cost", "cost_quantiles", "cost_tier")}
    return with_relations(sql_text("operators/member_sql/cost_tier_drivers.sql"), member_cohort_claims=claims, **relations)


def episodes_query() -> str:
    """Reference SQL of the hospital stays, over the current claim lines."""
    current = sql_text("jobs/sql/medical_claim_current.sql").replace("benefit_amount", "benifit_amount")
    return with_relations(sql_text("operators/member_sql/inpatient_episodes.sql"), medical_claim_current=current)


def feed_query(name: str) -> str:
    """Reference SQL of a feed query, with the member spine and care-gap records defined before it."""
    relations = {"member_spine": sql_text("operators/member_sql/member_spine.sql")}
    if name != "caregap_details":
        relations["caregap_details"] = sql_text("operators/feed_sql/caregap_details.sql")
    return with_relations(sql_text(f"operators/feed_sql/{name}.sql"), **relations)


def report_query(name: str) -> str:
    """Reference SQL of a report plan, over the cohort claims ranked under every preset."""
    return with_relations(
        sql_text(f"plans/sql/{name}.sql"),
        cohort_claims=sql_text("operators/cohort_claims.sql"),
        ranked_presets=sql_text("plans/sql/ranked_presets.sql"),
    )


def profile_query(name: str) -> str:
    """Reference SQL of a profile plan, over the member metrics and the feed parts per plan year."""
    relations = {r: sql_text(f"operators/member_sql/{r}.sql") for r in _MEMBER_RELATIONS}
    relations["member_spine"] = sql_text("operators/member_sql/member_spine.sql")
    relations["caregap_details"] = sql_text("operators/feed_sql/caregap_details.sql")
    for feed in ("adherence_by_plan_year", "caregaps_by_plan_year"):
        relations[feed] = sql_text(f"operators/feed_sql/{feed}.sql")
    for metric in ("cost_tier", "trigger_count", "utilization_counts"):
        relations[metric] = sql_text(f"operators/member_sql/{metric}.sql")
    return with_relations(sql_text(f"plans/sql/{name}.sql"), **relations)


def ranked_presets_at(reference_date: str) -> str:
    """The ranked-presets relation with its reference date set to ``reference_date`` (YYYY-MM-DD)."""
    return sql_text("plans/sql/ranked_presets.sql").replace("DATE '2026-03-31'", f"DATE '{reference_date}'")


def mover_query(old_date: str = "2025-12-31", new_date: str = "2026-03-31") -> str:
    """Reference SQL of the top-mover report over the presets ranked at two reference dates."""
    return with_relations(
        sql_text("plans/sql/top_mover_report.sql"),
        cohort_claims=sql_text("operators/cohort_claims.sql"),
        presets_old=ranked_presets_at(old_date),
        presets_new=ranked_presets_at(new_date),
    )


def snapshot_query(run_dates=("2025-09-30", "2025-12-31", "2026-03-31")) -> str:
    """Reference SQL of the snapshot history after the insights report has run at three dates, in order."""
    report = sql_text("plans/sql/cohort_insights_report.sql")
    relations = {"cohort_claims": sql_text("operators/cohort_claims.sql")}
    for i, d in enumerate(run_dates, start=1):
        relations[f"date_{i}"] = f"SELECT DATE '{d}' AS d"
        relations[f"presets_{i}"] = ranked_presets_at(d)
        relations[f"report_{i}"] = report.replace("FROM ranked_presets", f"FROM presets_{i}")
    return with_relations(sql_text("plans/sql/spending_snapshot_history.sql"), **relations)
