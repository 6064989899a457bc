"""Row-level operators on readings: projections, filters, lookups and audits."""
