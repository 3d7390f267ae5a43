"""The jobs, by subject.

A job is a function of a session and a landing folder that returns a DataFrame. One that stores tables
also takes ``output_dir``, and writes to scratch space without it. The work itself is done by a
function beside the job that takes DataFrames, so it runs just as well on tables stored earlier.
"""
