"""DataFrame-to-DataFrame operators: decoding, loading, enrichment and reports."""
