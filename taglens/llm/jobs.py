"""Jobs that run each operator on a data directory with the tables defined in `corpus.SCHEMAS`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, expr, lit, sha2

from taglens.llm.chosen_path import near_duplicate_groups
from taglens.llm.class_model import ClassBigramModel
from taglens.llm.corpus import read_optional_table, read_table
from taglens.llm.encoding import encode_documents, token_lengths
from taglens.llm.hyperplanes import near_duplicate_vectors
from taglens.llm.importance import gumbel_top_k, importance_weights
from taglens.llm.line_rules import clean_lines
from taglens.llm.mixing import PowerScaled, get_mixing_attributes, mix_to_targets
from taglens.llm.packing import pack_sequences, pack_tokens
from taglens.llm.periodic import collapse_runs
from taglens.llm.prefix_trie import PrefixTrie
from taglens.llm.sharding import ShardTree, write_shards
from taglens.llm.suffixes import remove_repeats
from taglens.llm.token_files import token_manifest, write_token_files
from taglens.llm.unigram_counts import UnigramModel, count_unigram_tokens
from taglens.sources.scratch import materialize, new_scratch_path

# Downweight large sources and topics relative to small ones, and large languages less strongly.
BALANCED_MIX = {
    "topic": PowerScaled(0.5),
    "lang": PowerScaled(0.7),
    "source": PowerScaled(0.5),
}


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose four-word shingles have a Jaccard similarity of at least 0.8."""
    return near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=4
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a class bigram model trained on a 90% split."""
    docs = read_table(spark, data_dir, "documents")
    held_out = expr("crc32(string(doc_id)) % 10 = 0")
    _, scores = ClassBigramModel.fit_and_score(docs, held_out)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of 100+ bytes, and report per-document counts and checksums."""
    return remove_repeats(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def unigram_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count every document's tokens under a unigram model of the SentencePiece vocabulary."""
    return count_unigram_tokens(
        read_table(spark, data_dir, "documents"), UnigramModel.load()
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vectors within each label that have a cosine similarity of at least 0.93."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def line_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean every document line by line, and report its counts and whether it is kept."""
    cleaned = clean_lines(read_table(spark, data_dir, "documents"))
    return cleaned.withColumn("clean_sha256", sha2("clean_text", 256)).drop(
        "clean_text"
    )


def balanced_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample half of all tokens, rebalancing across sources, languages and topics.

    Uses the `topics` (doc_id, topic) and `token_counts` (doc_id, n_tokens) tables if they exist in
    `data_dir`. Otherwise they are derived from the texts.
    """
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", "source"
    )
    topics, counts = (
        read_optional_table(spark, data_dir, name)
        for name in ("topics", "token_counts")
    )
    return mix_to_targets(get_mixing_attributes(docs, topics, counts), BALANCED_MIX)


def token_file_manifest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all documents as ORC token files and return each document's location and checksum.

    Without `out_dir`, the files go to a scratch directory that lasts until the application exits.
    """
    docs = read_table(spark, data_dir, "documents")
    return token_manifest(write_token_files(docs, out_dir or new_scratch_path(spark)))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 512 to 8,192 tokens, using their token file lengths."""
    return pack_sequences(token_lengths(read_table(spark, data_dir, "documents")))


def training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sequences from `packed_sequences` with their token ids, ready for training."""
    return pack_tokens(
        materialize(encode_documents(read_table(spark, data_dir, "documents")))
    )


def quality_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample documents similar to those labeled high quality, at the positive rate of the labels.

    If there are no quality labels, every document is kept.
    """
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    (positive_rate,) = labels.agg(expr("coalesce(avg(int(quality = 1)), 1)")).first()
    return gumbel_top_k(
        importance_weights(docs, labels.filter("quality = 1")), positive_rate
    )


def collapsed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse four or more consecutive repeats within each document to a single occurrence."""
    return collapse_runs(read_table(spark, data_dir, "documents"))


def shard_manifest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, n_shards: int = 24
) -> DataFrame:
    """Write all documents to shards and return each document's location and checksum.

    `law` names the sharding strategy: placement depends only on the key and the shard count.
    `grown_shard` is the document's shard after adding one shard, either its current shard or the
    new one. Without `out_dir`, the files go to a scratch directory that lasts until the application
    exits.
    """
    docs = read_table(spark, data_dir, "documents")
    sharded_docs = write_shards(
        docs, ShardTree.regular(n_shards), out_dir or new_scratch_path(spark)
    )
    return sharded_docs.select(
        "doc_id",
        "size",
        crc32("text").alias("text_crc32"),
        lit("key").alias("law"),
        "shard",
        "slot",
        ShardTree.regular(n_shards + 1).place("doc_id").shard.alias("grown_shard"),
        "region",
        "rack",
    )


def shared_openings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each conversation prefix trie node with its last turn and prefix-sharing savings."""
    turns = read_table(spark, data_dir, "conversations")
    return PrefixTrie.of(turns).with_texts(turns).drop("turn_digest")
