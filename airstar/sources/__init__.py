"""Data sources and sinks: input tables, the feed service, log files, stored tables and warehouses."""
