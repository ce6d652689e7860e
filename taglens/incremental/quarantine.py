"""Idempotent appends to a quarantine table of rejected rows."""

from pyspark.sql import DataFrame

from taglens.sources.store import Store


def append_to_quarantine(quarantine: Store, df: DataFrame, *keys: str) -> None:
    """Append the rows whose keys are not already in the quarantine table."""
    if quarantine.finished():
        df = df.join(
            quarantine.read_all(df.schema).select(*keys), list(keys), "left_anti"
        )
    quarantine.write_part(df)
