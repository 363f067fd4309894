"""Jobs that write a cleaned copy of stored data. The source data is never modified."""
