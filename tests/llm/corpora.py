"""Small synthetic corpora for the tests."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "digest",
    "key",
    "row",
    "start",
    "spans",
    "rank",
    "count",
    "score",
    "text_no",
    "part",
)


def words(num_words: int, seed: object, vocabulary: int = 5000) -> list[str]:
    rng = random.Random(str(seed))
    return [f"w{rng.randrange(vocabulary)}" for _ in range(num_words)]


def generate_text(num_words: int, seed: object, vocabulary: int = 5000) -> str:
    return " ".join(words(num_words, seed, vocabulary))


def replace_random_words(text: str, num_edits: int, seed: object) -> str:
    """Replace `num_edits` randomly chosen words in the text with new words."""
    rng = random.Random(str(seed))
    tokens = text.split()
    for index in rng.sample(range(len(tokens)), num_edits):
        tokens[index] = f"x{rng.randrange(10**6)}"
    return " ".join(tokens)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a (`doc_id`, `text`) DataFrame in up to two partitions, plus `CONFLICTING_COLUMNS`."""
    ids, texts = zip(*rows) if rows else ((), ())
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return with_conflicting_columns(spark.createDataFrame(table).coalesce(2))


def sort_rows(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def make_duplicate_rows() -> list[tuple]:
    """Build rows with exact and near duplicates, shared and repeated passages, and edge cases."""
    base = generate_text(160, "base")
    passage = generate_text(70, "passage")
    line = generate_text(20, "line")
    rows = [(100 + n, replace_random_words(base, n % 7, n)) for n in range(24)]
    rows += [
        (200 + n, f"{generate_text(n * 5, n)} {passage} {generate_text(30, -n)}")
        for n in range(12)
    ]
    rows += [
        (300 + n, f"{generate_text(45, n % 3)}\n{line}\n{generate_text(45, n % 4 + 9)}")
        for n in range(14)
    ]
    rows += [(400 + n, generate_text(150, n, vocabulary=2)) for n in range(4)]
    for n, period in enumerate([1, 2, 3, 7, 20, 34, 36, 49] * 3):
        periodic_text = f"{generate_text(period, period)} " * (
            (60 + n * 37 % 200) // period + 1
        )
        rows.append(
            (
                500 + n * 5 % 24,
                f"{generate_text(n % 2 * 9, 'lead')} {periodic_text}{generate_text(n, n)}",
            )
        )
    return rows + [
        (1, None),
        (2, ""),
        (3, " \t\n\v\f\r"),
        (4, "short"),
        (5, "short"),
        (6, "a " * 300),
        (7, "b " + "a " * 200),
        (8, "é€😀\u00a0" * 60 + "\0" * 150),
        (9, "É" + "é€😀\u00a0" * 30 + "\0" * 101),
        (10, f"{passage} {passage}".replace(" ", " \n ")),
        (11, " ".join(words(49, "edge"))),
        (12, " ".join(words(50, "edge"))),
        (13, " ".join(words(51, "edge"))),
        (14, base.upper()),
        (-5, replace_random_words(base, 1, "negative")),
        (15, f"{generate_text(30_000, 'long')} {passage} {'z' * 500}"),
        (16, generate_text(60, "twice")),
        (16, generate_text(60, "twice")),
        (16, f"other {generate_text(60, 'twice')}"),
        (None, generate_text(60, "twice")),
        (None, generate_text(60, "nameless")),
        (None, None),
    ]
