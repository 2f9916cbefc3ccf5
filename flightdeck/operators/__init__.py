"""DataFrame-to-DataFrame steps of the flight jobs.

Each function takes and returns DataFrames and never touches storage, so the
steps compose into one logical plan per table write and Catalyst can push
filters and prune columns through all of them.
"""
