"""Simple views that each apply one transformation to the tables in ``data_dir``.

They expose the rows and subtotals behind the reports, for validating a metric or as a starting point
for ad hoc analysis. Duplicate rows are included unless a view states otherwise.
"""
