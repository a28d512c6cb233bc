"""DataFrame-to-DataFrame operators, grouped by theme.

``scoring``: rankings, scorecards, profiles, dashboards, histories, system figures.
``fleet``: fleet totals, listings, rosters, selection indexes, per-group rankings.
``quality``: dangling keys, rule breaks, plate conflicts, double submissions, namesakes.
``timeline``: monthly trends, per-driver sequences, rankings at past moments, cohorts.
``approx``: sketches and samples (distinct counts, quantiles, heavy hitters, means).
``imports``: workbook header checks and the bulk vehicle import.
``changes``: form submissions, driver edits, deletes, change-log replay, vehicle periods.
``incremental``: per-driver totals merged batch by batch.
``graph``: groups of drivers linked through shared vehicles.
``archive``: the monthly evaluation archive.
"""
