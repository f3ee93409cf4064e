"""Lazy DataFrame operators: staging, engagement, firm and cohort marts,
quality checks and the analyses built on them."""
