"""Individual load steps, each run in isolation over a whole feed directory.

Use these to trace where a missing or incorrect row was dropped or changed. They call the same code
as the jobs. Steps that need a warehouse table rebuild it from the rows that arrived on or before
the ``earlier`` date.
"""
