"""leadflow: lead-funnel analytics on Spark.

Registrations for free seminars, paid-course enrollments, lead profiles and
website page hits are cleaned, joined and reported on as Spark DataFrame
jobs: de-duplication in sheet order, a customer table with a purchase label,
attendance and purchase cross-tabulations with totals, significance tests,
browsing sessions and a comparison of classifiers that predict purchase.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
