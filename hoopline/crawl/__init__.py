"""Crawl monitoring: fetched pages, missing pages and page change history."""
