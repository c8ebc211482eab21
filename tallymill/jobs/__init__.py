"""Batch jobs that read input paths, write an output path and return the result as a DataFrame.

Invalid input lines are quarantined in ``<output>/_rejected``. With ``strict``, an invalid line
fails the job instead, before any existing output is modified.
"""
