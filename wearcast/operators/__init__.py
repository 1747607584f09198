"""General table operators written as DataFrame transforms.

They take explicit key and order columns: nothing relies on an implicit row
order. Grouped work is arranged so that no single key is gathered into one
task: positions come from a range-partitioned sort with per-partition
offsets, and per-group top rows are picked in salted partial rounds.
"""
