"""Shared test utilities."""

import importlib
import importlib.util
import inspect

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from taglens.cli import find_jobs
from taglens.models.byte_model import ByteModel
from taglens.sources.tables import read_table

# Jobs that depend only on the base tables. All other jobs have dedicated tests.
JOBS = {
    name: job
    for name, job in find_jobs().items()
    if not {"root", "models_dir"} & set(inspect.signature(job).parameters)
    and not job.__module__.endswith(("streams", "network"))
}


def read_job_sql(job_name: str) -> str | None:
    """Return the DuckDB query from the job's sibling `_sql` module, or None if there is none."""
    module_name = f"{JOBS[job_name].__module__}_sql"
    if importlib.util.find_spec(module_name):
        return getattr(importlib.import_module(module_name), job_name.upper(), None)
    return None


def rows_of(frame: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as a sorted list of tuples."""
    return sorted(map(tuple, frame.select(*columns or ["*"]).collect()))


def get_final_plan(frame: DataFrame) -> str:
    """Run the query and return the final physical plan after adaptive query execution."""
    frame.collect()
    return get_initial_plan(frame)


def get_initial_plan(frame: DataFrame) -> str:
    """Return the physical plan without running the query."""
    return frame._jdf.queryExecution().executedPlan().toString()


def shuffled_columns(frame: DataFrame) -> list[str]:
    """Return the columns of every shuffle in the physical plan as `name:type` strings."""
    columns = []
    stack = [frame._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            node = node.executedPlan()
        if node.nodeName() == "Exchange":
            columns += node.schema().catalogString().removeprefix("struct<").split(",")
        children = node.children()
        stack += [children.apply(i) for i in range(children.size())]
    return columns


class CountingModel:
    """Wrapper around a data directory's ByteModel that counts the images it scores."""

    batch_size = 7

    def __init__(self, spark: SparkSession, data_dir: str):
        self.model = ByteModel.from_table(read_table(spark, data_dir, "model_weights"))
        self.n_scored = spark.sparkContext.accumulator(0)

    def load(self):
        score = self.model.load()

        def count_and_score(images):
            self.n_scored.add(len(images))
            return score(images)

        return count_and_score

    def class_ids(self, columns):
        return self.model.class_ids(columns)

    def fingerprint(self):
        return self.model.fingerprint()


class PercentModel:
    """Stub model that reads percentage scores from the bytes between an image's markers."""

    batch_size = 2

    def load(self):
        return (
            lambda images: np.array([list(image[2:-2]) for image in images.to_pylist()])
            / 100
        )

    def class_ids(self, columns):
        return columns

    def fingerprint(self):
        return "percent"
