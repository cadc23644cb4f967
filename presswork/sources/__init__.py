"""Reading raw tables, dumps and snapshots, and writing loaded tables."""
