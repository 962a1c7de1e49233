"""Composed plans: batch serving of logged requests and views, jobs, and
one function per named query taking (spark, data_dir)."""
