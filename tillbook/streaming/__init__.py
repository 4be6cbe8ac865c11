"""Structured Streaming jobs that incrementally update tables from orders and line items arriving in any order."""
