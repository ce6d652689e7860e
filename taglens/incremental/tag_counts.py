"""Incrementally maintained tag counts and vocabulary, updated as the tag files change."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taglens.defaults import VOCAB_SIZE
from taglens.functions.files import TAGS, is_kind
from taglens.incremental.file_table import FileTable
from taglens.operators.uploads import tag_lines
from taglens.operators.vocabulary import build_vocabulary, with_tag_ids
from taglens.sources.scratch import broadcast_if_small
from taglens.sources.store import Store
from taglens.sources.versioned import VersionedTable, make_aggregate_merge


class TagCounts:
    """Versioned tables of tag files, tag counts and vocabulary that share version numbers.

    The file table is written first and the other tables are derived from it, so the next run can
    resume an interrupted one. The vocabulary is retained for every version. Tags are raw bytes.
    """

    def __init__(self, store: Store, vocab_size: int = VOCAB_SIZE):
        store.claim({"vocab_size": vocab_size})
        self.files = FileTable(store)
        self.counts = VersionedTable(
            store.child("tag_counts"),
            "tag binary, n bigint",
            make_aggregate_merge(["tag"], {"n": F.sum}),
        )
        self.vocabularies = store.child("vocabulary")
        self.vocab_size = vocab_size

    def _catch_up(self) -> None:
        latest_version = self.files.versions.latest_version()
        for version in range(self.counts.latest_version() + 1, latest_version + 1):
            changed_files = self.files.versions.written_in(version)
            deltas = tag_lines(changed_files).selectExpr("tag", "1 AS n")
            if version:
                changed_paths = broadcast_if_small(changed_files.select("path"))
                previous_files = self.files.read(version - 1).join(
                    changed_paths, "path", "left_semi"
                )
                deltas = deltas.union(
                    tag_lines(previous_files).selectExpr("tag", "-1 AS n")
                )
            self.counts.update(
                deltas.groupBy("tag").agg(F.sum("n").alias("n")), version
            )
        self.vocabulary(latest_version)

    def load_once(self, tag_files: DataFrame) -> None:
        """Run the initial load of tag files and count their tags, unless already done."""
        self.files.load_once(tag_files.filter(is_kind("path", TAGS)))
        self._catch_up()

    def merge(self, changes: DataFrame) -> None:
        """Merge a change log batch, recounting tags only for the changed files."""
        self.files.merge(changes.filter(is_kind("path", TAGS)))
        self._catch_up()

    def vocabulary(self, version: int) -> DataFrame:
        """Return the vocabulary (tag_id, tag, n) as of `version`."""
        return self.vocabularies.resume(
            f"version-{version}",
            lambda: build_vocabulary(
                self.counts.read(version).filter("n > 0"), self.vocab_size
            ),
        )

    def renumbering(self, since: int = 0) -> DataFrame:
        """Return the latest vocabulary with each tag's `old_tag_id` and `old_n` at version `since`."""
        current_vocab = self.vocabulary(self.counts.latest_version())
        old_ids = self.vocabulary(since).selectExpr("tag", "tag_id AS old_tag_id")
        old_counts = with_tag_ids(self.counts.read(since), current_vocab).drop("tag_id")
        return (
            current_vocab.join(old_ids, "tag", "left")
            .join(old_counts.withColumnRenamed("n", "old_n"), "tag", "left")
            .selectExpr(
                "tag_id", "tag", "n", "old_tag_id", "coalesce(old_n, 0) AS old_n"
            )
        )
