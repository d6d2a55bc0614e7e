"""Table builders, reports and audits, and the jobs that run them from a feed folder."""
