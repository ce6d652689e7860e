"""One-vs-rest random forests, trained many at a time.

`studies` is the entry point. `training` and `scoring` contain the Spark jobs, `trees` defines the
trained model, and `routing` and `split_search` implement the per-task computation.
"""
