"""Runnable jobs.  Each takes a session and the folder holding the posting
tables, reads only the columns it needs, runs operators and returns the
result as a DataFrame; jobs with an output step also write it under the
session's work root (see ``hiresight.runtime``)."""
