"""Jobs: cleaning, the star schema, reports, audits, publishing and incremental loads."""
