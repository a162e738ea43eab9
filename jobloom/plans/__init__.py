"""Batch jobs and reports over listings, crawls, postings and the jobs table."""
