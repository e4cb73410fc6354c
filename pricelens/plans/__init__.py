"""End-to-end runs: raw listings to every report output, and the full market run."""
