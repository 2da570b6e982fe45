"""Batch jobs that move data from bronze through silver and gold to the reports."""
