"""Input manifests that prevent a restarted job from mixing old and new input."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, md5, struct, when

from taglens.sources.folders import list_files, read_files
from taglens.sources.scratch import materialize
from taglens.sources.store import Store
from taglens.sources.tables import read_table, table_path

FILE_STAT_COLUMNS = ("modified_at", "n_bytes")
MAX_CHANGES_SHOWN = 3


class InputChangedError(ValueError):
    """An output folder contains results computed from input that has since changed."""


def with_content_md5(listing: DataFrame, root: str) -> DataFrame:
    """Add `content_md5` to rows of `list_files` without shuffling file content."""
    return (
        read_files(listing, root)
        .withColumn("content_md5", md5("content"))
        .drop("content")
    )


def diff_manifests(old: DataFrame, new: DataFrame, *compare_columns: str) -> DataFrame:
    """Return (path, change, old, new) for paths that were 'added', 'removed' or 'rewritten'."""
    old = old.select("path", struct(*compare_columns).alias("old"))
    new = new.select("path", struct(*compare_columns).alias("new"))
    change = when(isnull("old"), "added").when(isnull("new"), "removed")
    changed = old.join(new, "path", "full").filter("old IS DISTINCT FROM new")
    return changed.select(
        "path", change.otherwise("rewritten").alias("change"), "old", "new"
    )


def changes_since(
    manifest: DataFrame, root: str, pattern: str = "**", trust_stamps: bool = False
) -> DataFrame:
    """Return (path, change, old_md5, new_md5) for files whose content differs from the manifest.

    `manifest` must have checksums from `with_content_md5`. Every file is read by default. With
    `trust_stamps`, files with an unchanged size and modification time are skipped.
    """
    listing = list_files(manifest.sparkSession, root, pattern)
    if trust_stamps:
        join_keys = ["path", *FILE_STAT_COLUMNS]
        candidates = materialize(listing.join(manifest, join_keys, "left_anti"))
        manifest = manifest.join(listing, join_keys, "left_anti")
        listing = candidates
    return diff_manifests(
        manifest, with_content_md5(listing, root), "content_md5"
    ).selectExpr(
        "path", "change", "old.content_md5 AS old_md5", "new.content_md5 AS new_md5"
    )


def _get_metadata_fingerprint(spark: SparkSession, path: str) -> dict:
    """Fingerprint a file or table by paths, sizes and modification times, reading no content."""
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    digest = "bit_xor(xxhash64(path, length, modificationTime)) AS digest"
    summary = files.selectExpr("count(*) AS n_files", "sum(length) AS n_bytes", digest)
    return summary.first().asDict()


class InputTracker:
    """Records each of a job's inputs in its output folder before the job first reads it.

    On initialization, all inputs recorded by an earlier run are checked against their current
    state, raising `InputChangedError` before stale output can be reused. Files are compared by size
    and modification time. With `by_content`, files in folder trees are compared by checksum.
    """

    def __init__(self, store: Store, by_content: bool = False):
        self.records = store.child("inputs")
        self.spark = store.spark
        self.by_content = by_content
        for name in self.records.topics():
            if changes := self._changes(name):
                raise InputChangedError(
                    f"The input {name} has changed since {store.folder} was begun: {changes}. "
                    "Restore it, or use a new output folder."
                )

    def _changes(self, name: str) -> str:
        record = self.records.settings(name)
        if "stamp" in record:
            fingerprint = _get_metadata_fingerprint(self.spark, record["path"])
            return (
                ""
                if fingerprint == record["stamp"]
                else f"it was {record['stamp']} and is {fingerprint}"
            )
        if not self.records.find(name):
            return ""
        manifest = self.records.read(name)
        if "content_md5" in manifest.columns:
            changed = changes_since(manifest, **record)
        else:
            changed = diff_manifests(
                manifest, list_files(self.spark, **record), *FILE_STAT_COLUMNS
            )
        examples = changed.orderBy("path").limit(MAX_CHANGES_SHOWN).collect()
        return ", ".join(f"{row.path} was {row.change}" for row in examples)

    def path(self, name: str, path: str) -> str:
        """Record a file or stored table as an input and return its path."""
        if name not in self.records.topics():
            self.records.claim(
                {"path": path, "stamp": _get_metadata_fingerprint(self.spark, path)},
                name,
            )
        elif (recorded_path := self.records.settings(name)["path"]) != str(path):
            raise InputChangedError(
                f"The input {name} was {recorded_path}, and is now {path}."
            )
        return path

    def table(self, data_dir: str, name: str) -> DataFrame:
        """Record a table in `data_dir` as an input and read it."""
        self.path(name, table_path(data_dir, name))
        return read_table(self.spark, data_dir, name)

    def tree(self, name: str, root: str, pattern: str) -> DataFrame:
        """Record the files under `root` that match a glob and return their listing."""

        def build_manifest() -> DataFrame:
            listing = list_files(self.spark, root, pattern)
            return with_content_md5(listing, root) if self.by_content else listing

        self.records.claim({"root": root, "pattern": pattern}, name)
        return self.records.resume(name, build_manifest).drop("content_md5")
