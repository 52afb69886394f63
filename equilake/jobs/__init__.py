"""Load jobs that keep the stored tables up to date.

Each module defines its transformations as DataFrame functions, plus ``run(feeds, warehouse,
as_of)``, which reads the inputs and writes the result. All jobs are idempotent.
"""
