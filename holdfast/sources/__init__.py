"""Reading the raw tables and publishing results on shared storage."""
