"""Analyses of the job market, computed from staged postings."""
