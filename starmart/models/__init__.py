"""The mart's 19 models: eight staging views, three intermediate views and eight tables.

All joins are left joins, and no model filters, cleans or deduplicates. Orphan rows are kept with
null parent columns, and duplicate parent keys cause fan-out. The data quality checks detect both.
"""
