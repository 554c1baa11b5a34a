"""Query plans: reports, audits, write paths and analytics over the tables."""
