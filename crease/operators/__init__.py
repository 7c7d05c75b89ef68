"""DataFrame-to-DataFrame operators: cleaning, indexing, linking, publishing,
quality checks, analytics, approximate summaries and the win model."""
