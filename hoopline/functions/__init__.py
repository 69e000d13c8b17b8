"""Native column expressions (no Python UDFs) for URLs, markup, cell values and model metrics."""
