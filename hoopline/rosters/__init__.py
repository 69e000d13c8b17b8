"""Parsing the feed of subsequent roster scrapes into typed rows and tracking player transfers."""
