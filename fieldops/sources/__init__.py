"""Readers of landed submissions, stored tables, landed JSON pages and paged form feeds."""
