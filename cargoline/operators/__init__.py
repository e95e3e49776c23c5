"""Generic relational operators over DataFrames: per-key selection, lookups
that keep unmatched rows, keyed upserts and data-quality checks."""
