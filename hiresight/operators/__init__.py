"""Operators: pure functions from DataFrames to DataFrames.

They never create a session, name a path or collect rows to the driver, so
the same function serves a batch job, a micro-batch and a test.

- ``counts``: grouped posting counts, open positions, workplace shares, listing health
- ``remote``: remote-work counts and shares (``1.0`` and ``true`` encodings)
- ``salary``: salary means, audits, yearly salaries and pay bands
- ``catalogs``: stacked location and title lists, location mention counts
- ``keywords``: words, keyword rankings, skill tokens, word counts, raw field counts
- ``skills``: demand for the flagged skills, pairs and per-class shares
- ``postings``: the five layouts as one view, normalised role counts, company mentions
- ``columns``: column selection and whole-table transforms
- ``feed``: feed parsing, audits, latest versions, re-scrapes, packing messages
- ``aliases``: company name groups by shared company pages
- ``near_duplicates``: near-copy descriptions by MinHash LSH with exact verification
- ``export_lines``: raw CSV export lines parsed into records
- ``sketches``: distinct-count sketches, quantiles and top words
- ``models``: remote-flag classifier, salary estimator and topic clusters
"""
