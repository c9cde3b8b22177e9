"""claimlens: employer health-plan claim analytics on Spark.

The package turns raw medical and pharmacy claim extracts into cohort spend
rankings (top spending, surging and emerging cohorts with rank trends),
member profiles (cost and chronic-disease tiers, trigger diagnoses,
utilisation, adherence and care gaps) and diagnosis-code dictionaries drawn
from document text.  Every operator is a DataFrame-to-DataFrame function;
tenants, dimensions and reference dates are columns or parameters, never
driver-side loops over data.
"""

__all__ = ["schemas"]
