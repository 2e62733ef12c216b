"""End-to-end jobs that take DataFrames, write reports to a folder and return the main report.

Every output is overwritten, so an interrupted job can safely be rerun.
"""
