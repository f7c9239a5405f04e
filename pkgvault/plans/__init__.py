"""Entry points (publish, rollback, re-sign, build) and one job per named
query; see :mod:`pkgvault.plans.jobs`."""
