"""DataFrame-to-DataFrame jobs: cleaning, extraction, reports, history, indicators."""
