"""Small synthetic corpora for tests."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col

SYLLABLES = ("ka", "lo", "mi", "ser", "tun", "é", "ßa", "vo", "rin", "de", "pu", "qua")


def words_in(text: str | None, lower: bool = False) -> list[str]:
    """Split text into words on ASCII whitespace."""
    data = (text or "").encode()
    words = re.findall(rb"[^\x20\x09-\x0D]+", data.lower() if lower else data)
    return [word.decode() for word in words]


def random_words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n)]


def generate_prose(seed: int, n_words: int) -> str:
    """Generate random text in lines of up to ten words, each ending with a full stop."""
    words = random_words(random.Random(seed), n_words)
    return "\n".join(
        " ".join(words[start : start + 10]) + "." for start in range(0, n_words, 10)
    )


def replace_random_words(text: str, rng: random.Random, n_edits: int) -> str:
    """Replace `n_edits` randomly chosen words with new random tokens."""
    words = text.split(" ")
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"x{rng.getrandbits(40)}"
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "ONE",
    "Two words",
    "two\twords\n",
    "a b c d",
    "A B C D a b c d",
    "École ÉCOLE école\u00a0x \u2003 \x1c \x85 e\u0301 \u0301a",
    "nul\x00byte \x00 \x00\x00",
    "it's 1234 <|endoftext|> x<|startoftext|>y 漢字 🙂🙂",
    "w" * 5_000,
    "same " * 3_000,
]


def documents(
    spark: SparkSession, texts: list[str | None] | dict[int, str | None]
) -> DataFrame:
    """Create a (doc_id, text) DataFrame with three hash partitions, so it is not in id order."""
    by_id = texts if isinstance(texts, dict) else dict(enumerate(texts))
    table = pa.table(
        {
            "doc_id": pa.array(by_id, pa.int64()),
            "text": pa.array(by_id.values(), pa.string()),
        }
    )
    return spark.createDataFrame(table).repartition(3, "doc_id")


def collect_by_id(df: DataFrame, *columns: str) -> dict[int, tuple]:
    """Collect `columns` into a dict keyed by the first column of `df`, which must be unique."""
    rows = df.select(df.columns[0], *columns).collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: tuple(row[1:]) for row in rows}


def keep_rate_by_quality(labelled_df: DataFrame) -> dict[int, float]:
    """Return the fraction of documents marked `kept` for each `quality` label."""
    return dict(
        labelled_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
