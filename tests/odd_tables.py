"""A small test dataset covering the data quality issues that the input tables may contain.

All names, tags and bytes are synthetic, and some are intentionally corrupted.
"""

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from taglens.sources.tables import SCHEMAS

CLASSES = [0, 1, 2, 5, 7, 330, 364, 900]
EDGE_CASE_TAGS = [
    "",
    " ",
    "Sky",
    "sky ",
    "café",
    "café",
    "\U0001f431",
    "￮",
    "1973",
    "a,b",
]


def at(hours: float) -> datetime:
    """Return a UTC timestamp offset from just before a month boundary, to expose time zone bugs."""
    return datetime(2024, 12, 31, 22, tzinfo=UTC) + timedelta(hours=hours)


def make_fake_jpeg(body: bytes) -> bytes:
    return b"\xff\xd8" + body + b"\xff\xd9"


def make_file_rows(files: dict[str, bytes]) -> list[tuple]:
    return [(path, at(0), len(content), content) for path, content in files.items()]


def make_arrow_table(name: str, rows: list[tuple]) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    """Write every table to `data_dir` as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def write_files(root: Path, rows: list[tuple]) -> str:
    """Write each row of a file table to its own file under `root`."""
    for path, _, _, content in rows:
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(content)
    return str(root)


def _make_upload_tables(rng: random.Random) -> dict[str, list[tuple]]:
    words = [b"sky", b"sea", b"red", b"cat", b"zoo"]
    images = {
        f"a/im{n}.jpg": make_fake_jpeg(rng.randbytes(1) * 9) for n in range(10, 40)
    }
    tags = {
        f"t/tags{n}.txt": b"\r\n".join(rng.choices(words, k=3)) for n in range(12, 42)
    }
    images |= {
        "b/im12.jpg": images["a/im12.jpg"],
        "b/c d/im13.v2.jpg": make_fake_jpeg(b"edit"),
        "im03.jpg": make_fake_jpeg(b""),
        "im.jpg": make_fake_jpeg(b"no id"),
        "a/im1.jpg": b"",
        "a/im2.jpg": b"\xff\xd8cut off",
        "a/im4.jpg": b"\xff",
        "b/im14.jpg": b"no start\xff\xd9",
        "a/IM5.JPG": make_fake_jpeg(b"stray"),
        "im6.jpg/_hidden": b"",
        "a/.im7.jpg": make_fake_jpeg(b"stray"),
    }
    tags |= {
        "u/tags12.v2.txt": b"sea\nsea\n\nsky\r",
        "t/tags3.txt": b"sky\n",
        "t/tags.txt": b"\xef\xbb\xbfsky\r\nsky\n\r",
        "t/tags1.txt": b"caf\xe9\r\ncaf\xe8\r\n\xf0\x9f\x90\r\n\xed\xa0\x80",
        "t/tags2.txt": b"a\x0cb\xc2\x85c\xe2\x80\xa8d\x00\x85",
        "t/tags10.txt": b"",
        "t/tags11.txt": b"\n",
        "t/tags8.txt.tmp": b"stray\n",
    }
    changes = [
        (1, "a/im10.jpg", "put", at(1), make_fake_jpeg(b"new bytes")),
        (2, "a/im11.jpg", "put", at(1), images["a/im11.jpg"]),
        (3, "a/im15.jpg", "put", at(0), make_fake_jpeg(b"as old as the file")),
        (4, "a/im16.jpg", "delete", at(3), b"ignored"),
        (5, "a/im16.jpg", "put", at(2), make_fake_jpeg(b"older than the delete")),
        (6, "a/im17.jpg", "put", at(1), b"now broken"),
        (7, "a/im2.jpg", "put", at(1), make_fake_jpeg(b"mended")),
        (8, "n/im99.jpg", "delete", at(1), None),
        (9, "n/im99.jpg", "put", at(1), make_fake_jpeg(b"wins the tie")),
        (10, "n/im98.jpg", "delete", at(1), None),
        (11, "a/im18.jpg", "PUT", at(1), make_fake_jpeg(b"invalid")),
        (12, "a/im18.jpg", "put", at(1), None),
        (13, "t/tags18.txt", None, at(1), b"invalid"),
        (14, "t/tags1.txt", "delete", at(1), None),
        (15, "t/tags19.txt", "put", at(1), b"new\n" * 40),
        (16, "t/tags77.txt", "put", at(-5), b""),
        (17, "t/notes.md", "put", at(1), b"stray"),
    ]
    return {
        "image_files": make_file_rows(images),
        "tag_files": [
            (p, at(rng.uniform(-1e-3, 1e-3)), len(c), c) for p, c in tags.items()
        ],
        "file_changes": changes + changes[::2],
    }


def _model(rng: random.Random) -> dict[str, list[tuple]]:
    synsets = [
        "n0\tfirst name",
        "n0\tSea Lion, sky,",
        "n1\t",
        "n2\tcat\textra field",
        "n330\t topic330 , CafÉ",
        "n5 no tab",
        "\tno uid",
        "",
    ]
    class_map = ['  target_class_string: "before any class"', "# comment"]
    for class_id, uid in [
        (0, 2),
        (0, 0),
        (1, 1),
        ("02", 2),
        (5, 5),
        (330, 330),
        (900, 2),
        (12, 9),
    ]:
        class_map += [
            "entry {",
            f"  target_class: {class_id}",
            f'  target_class_string: "n{uid}"',
        ]
    class_map += ["   target_class: 7", '  target_class_string: "n8"']
    class_map += ['\ttarget_class_string: "n0"']
    return {
        "model_weights": [
            (class_id, rng.gauss(), [rng.gauss(0, 3) for _ in range(256)])
            for class_id in reversed(CLASSES)
        ],
        "synset_lines": list(enumerate(synsets))[::-1],
        "class_map_lines": [(3 * index, line) for index, line in enumerate(class_map)][
            ::-1
        ],
    }


def _make_archive_tables(rng: random.Random) -> dict[str, list[tuple]]:
    def sample_timestamp() -> datetime | None:
        return rng.choice(
            [None, at(1), at(3), at(24 * 29 + 3), at(24 * 35), at(24 * 100)]
        )

    tags, scores, vectors = [], [], []
    for photo_id in range(-3, 160):
        top_class, *other_classes = rng.sample(CLASSES, rng.choice([1, 3, 5]))
        photo_tags = rng.choices(
            [*EDGE_CASE_TAGS, None, "seaLion", f"rare{photo_id}"], k=rng.randrange(4)
        )
        photo_tags += [
            f"topic{top_class if photo_id % 9 else rng.choice(CLASSES)}"
        ] * rng.choice([0, 1, 1, 1, 2])
        photo_tags += ["hot", f"also{top_class}"][: rng.randrange(3)]
        if photo_id == 50:
            photo_tags += [f"many{n % 60}" for n in range(90)]
        tags += [
            (photo_id, pos, tag, sample_timestamp())
            for pos, tag in enumerate(photo_tags)
        ]
        if photo_id % 8:
            top_score = rng.choice([0.2, 0.5, 0.7, 0.9, 1.0, rng.random()])
            scores.append((photo_id, top_class, top_score, sample_timestamp()))
            scores += [
                (
                    photo_id,
                    c,
                    rng.choice([None, 0.0, 0.1, 0.2, 0.3]),
                    sample_timestamp(),
                )
                for c in other_classes
            ]
        if photo_id < 30:
            vector = rng.choices([None, 0.0, 0.0, 0.25, rng.random()], k=photo_id % 13)
            vectors.append((photo_id, None if photo_id == 7 else vector))
    tags += [
        (2**40, 2**31 - 1, "hot", at(0)),
        (2**40, 5, "x" * 2000, at(0)),
        (999, 0, None, None),
    ]
    scores += [(2**40, 330, 0.6, at(0)), (999, 330, 0.6, at(0)), (998, 364, None, None)]
    tags = tags + rng.choices(tags, k=60)
    scores = scores + rng.choices(scores, k=60)
    rng.shuffle(tags)
    rng.shuffle(scores)
    return {"photo_tags": tags, "photo_scores": scores, "score_vectors": vectors}


def _make_case_rows(rng: random.Random) -> list[tuple]:
    rows = [
        (1, 1.0, 0.9, 1.0, at(0)),
        (2, 0.0, 0.1, 0.0, at(0)),
        (3, None, None, None, None),
    ]
    rows += [(4, 0.0, 0.5, label, at(3)) for label in (0.0, 0.0, 1.0)]
    for _ in range(300):
        label = rng.choice([0.0, 0.0, 1.0, None])
        probability = rng.choice(
            [None, 0.0, 1.0, 0.5 + 1e-9 * (rng.random() + (label or 0) / 2)]
        )
        tested_at = rng.choice([None, at(1), at(3)])
        rows.append((330, rng.choice([0.0, 1.0, label]), probability, label, tested_at))
    return rows + rows[:20]


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Return edge-case rows for every table, keyed by table name."""
    rng = random.Random(7)
    return {
        **_make_upload_tables(rng),
        **_model(rng),
        **_make_archive_tables(rng),
        "scored_labels": _make_case_rows(rng),
    }
