"""Query plan helpers shared by the operators: staged tables, lookups and running totals."""
