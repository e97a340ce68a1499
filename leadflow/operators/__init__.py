"""DataFrame -> DataFrame operators of the funnel: de-duplication in a given
order, value cleaning, joins, profiling, rates, cross-tabulations and
page-hit analytics. Column names and literals are arguments."""
