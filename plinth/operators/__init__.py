"""Schema-generic DataFrame operators: audits, quantiles, outliers, profiles, ordering and
least squares."""
