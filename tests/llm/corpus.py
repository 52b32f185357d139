"""Small synthetic text corpora for tests."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "shard start end id count bits word key row others kept n_tokens weight host rule a.b".split()


def create_df(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id bigint, text string"
) -> DataFrame:
    """Create a DataFrame from the rows, with extra columns whose names collide with the operators' internal ones."""
    column_names = [field.split()[0] for field in schema.split(", ")]
    table = (
        pa.Table.from_pylist([dict(zip(column_names, row)) for row in rows])
        if rows
        else []
    )
    extra_columns = [lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES]
    return spark.createDataFrame(table, schema).coalesce(2).select("*", *extra_columns)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def get_texts_by_id(rows: list[tuple]) -> dict[int, str]:
    """Map each non-null ID to its text. For duplicate IDs, keep the text that sorts last in byte order."""
    return dict(
        sorted(
            ((doc_id, text or "") for doc_id, text in rows if doc_id is not None),
            key=lambda row: row[1].encode(),
        )
    )


def generate_text(rng: random.Random, n_words: int) -> str:
    syllables = (
        "ba ce di fo gu hä jé ki lo mu ñe pa qui ro su ta ve wo xi yu zo 語 An".split()
    )
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 5))) for _ in range(n_words)
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split(" ")
    for _ in range(n_edits):
        position = rng.randint(0, len(words))
        words[position : position + rng.randint(0, 1)] = generate_text(
            rng, rng.randint(0, 2)
        ).split()
    return " ".join(words)


def generate_edge_case_corpus(seed: int) -> list[tuple]:
    """Generate a corpus of deduplication edge cases.

    Includes exact and near duplicates, shared and high-frequency passages, repeated tokens, a very long
    document, null and unusual values, and duplicate rows.
    """
    rng = random.Random(seed)
    texts = [generate_text(rng, rng.randint(1, 200)) for _ in range(60)]
    passage = generate_text(rng, 45)
    template = generate_text(rng, 120)
    long_text = generate_text(rng, 40_000)
    texts += [
        apply_random_edits(rng, rng.choice(texts), rng.randint(0, 4)) for _ in range(80)
    ]
    texts += [
        f"{generate_text(rng, rng.randint(0, 2))} {passage}\n{generate_text(rng, rng.randint(0, 2))}"
        for _ in range(600)
    ]
    texts += [apply_random_edits(rng, template, rng.randint(0, 4)) for _ in range(120)]
    texts += [" ".join(rng.choices("ab", weights=[12, 1], k=150)) for _ in range(8)]
    texts += [
        long_text,
        long_text[50_000:51_000],
        texts[0].upper(),
        texts[1].replace(" ", " \t\r\n"),
        f"{texts[2]} {texts[2]}",
    ]
    texts += [
        None,
        None,
        "",
        " \n ",
        "one",
        "ONE",
        "one two",
        "É",
        "é",
        "a b \x00",
        "x" * 5000,
        "x" * 70,
    ]
    texts += ["la " * 3000, "lo " * 35, "li " * 36]
    ids = rng.sample(range(-500, 5000), len(texts) - 2) + [2**63 - 1, -(2**63)]
    rows = list(zip(ids, texts))
    return (
        rows
        + rows[3:6]
        + [(None, texts[7]), (None, None), (ids[8], generate_text(rng, 50))]
    )
