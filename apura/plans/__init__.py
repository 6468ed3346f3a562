"""Compositions of operators: per-question jobs, load pipelines and the table store."""
