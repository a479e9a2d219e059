"""Continuous and incremental jobs: streaming cleaning and report
maintenance, and batch-by-batch merges into stored reports."""
