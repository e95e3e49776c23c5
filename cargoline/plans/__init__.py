"""Jobs: staging, the dimensional model, refreshes, quality reports,
replication and the business measures built on the model."""
