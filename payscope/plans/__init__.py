"""Named jobs. Each reads input tables from a data directory and returns a DataFrame.

Jobs that write tables accept a `warehouse`. If it is omitted, they write to a new trial database
in the shared directory, so existing tables are never modified.

Jobs that append a load are incremental: they process only rows that their earlier loads have not.
They can be rerun on a table that has grown without duplicating or skipping rows.
"""
