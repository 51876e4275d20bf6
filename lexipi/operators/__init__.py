"""DataFrame operators that chain with ``DataFrame.transform``.

Column names are parameters; none of these functions triggers a job except
where noted (a size check before a broadcast, a checkpoint for a global rank).
"""
