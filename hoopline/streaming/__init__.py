"""Structured Streaming jobs that incrementally update tables from pages, roster lines and scores.

Rows can arrive days late, duplicated or out of order, and none may be dropped. The jobs therefore
use no watermarks, and results are independent of micro-batch boundaries. State retains every key
indefinitely and holds parsed values, never raw HTML. It is stored in RocksDB unless the session
configures another state store provider.
"""
