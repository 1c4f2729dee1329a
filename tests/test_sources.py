"""Tests for source files, dumps and JDBC databases. All malformed data is synthetic."""

import csv
import io
import random
from dataclasses import replace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import spark_partition_id

from tests.awkward_tables import card_id
from tests.building import to_sorted_tuples
from vicinage.errors import CorruptDumpError
from vicinage.plans.maintenance import restore
from vicinage.sources.dictionary import read_dictionary
from vicinage.sources.dump import write_dump
from vicinage.sources.jdbc import Database
from vicinage.store import CARDS, WORDS, Snapshot

NAMES = [None, "", r"\N", " \t\\t\\\\n\r\n\\", 'Æ, "quoted" \U0001f701']


@pytest.fixture
def cards(spark):
    rows = [(card_id(i), name, [0.1, -1e-40], None) for i, name in enumerate(NAMES)]
    return Snapshot(
        replace(CARDS, dimension=2), spark.createDataFrame(rows, CARDS.schema)
    )


def random_csv(rng: random.Random) -> str:
    def generate_field() -> str:
        tokens = [
            "a",
            "é",
            " ",
            "\t",
            "\\",
            "#",
            '"',
            ",",
            "\n",
            "\r\n",
            "\r",
            "\uffff",
        ]
        text = "".join(rng.choices(tokens, k=rng.randint(0, 3)))
        should_quote = set(text) & set('",\r\n') or rng.random() < 0.1
        return '"' + text.replace('"', '""') + '"' if should_quote else text

    lines = (
        ",".join(generate_field() for _ in range(rng.randint(0, 5))) for _ in range(8)
    )
    return (
        "".join(line + rng.choice(["\n", "\r\n"]) for line in lines) + generate_field()
    )


def test_read_dictionary_matches_python_csv_module(spark, tmp_path):
    rng, expected = random.Random(0), []
    for file_id in range(300):
        text = random_csv(rng)
        (tmp_path / f"{file_id}.csv").write_bytes(text.encode())
        records = filter(None, csv.reader(io.StringIO(text, newline="")))
        expected += [
            (file_id, i, *[*fields, "", ""][:3]) for i, fields in enumerate(records, 1)
        ]
    assert (
        to_sorted_tuples(read_dictionary(spark, str(tmp_path)).drop("file")) == expected
    )


def test_read_dictionary_preserves_field_values(spark, tmp_path):
    escaped_quotes = '""' * 100_000
    (tmp_path / "1.csv").write_bytes(
        f'a,n.,"x\r"\n"\r"\n\uffff,n.,y\r\nb,,"{escaped_quotes}"'.encode()
    )
    assert to_sorted_tuples(
        read_dictionary(spark, str(tmp_path)).drop("file", "file_id")
    ) == [
        (1, "a", "n.", "x\r"),
        (2, "\r", "", ""),
        (3, "\uffff", "n.", "y"),
        (4, "b", "", '"' * 100_000),
    ]


def test_large_dictionary_is_partitioned_and_preserves_record_order(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "200000")
    rows = [(f"word{i}", "n.", 'a, "b"\r\n\n' * (i % 40)) for i in range(6000)]
    rows[3000] = ("long", "n.", "looks,like,a record\n" * 30_000)
    with (tmp_path / "1.csv").open("w", newline="") as file:
        csv.writer(file).writerows(rows)
    records_df = read_dictionary(session, str(tmp_path))
    assert records_df.select(spark_partition_id()).distinct().count() > 5
    assert to_sorted_tuples(records_df.drop("file")) == [
        (1, i, *row) for i, row in enumerate(rows, 1)
    ]


def test_malformed_dictionary_parsing_is_independent_of_block_size(
    either_spark, tmp_path, monkeypatch
):
    rng = random.Random(0)
    tokens = [
        b"a",
        b",",
        b'"',
        b',"',
        b"\n",
        b"\n",
        b"\r\n",
        b"\r",
        b"\xe9",
        b"\xef\xbb\xbf",
    ]
    for file_id in range(150):
        content = b"".join(rng.choices(tokens, k=rng.randint(0, 70)))
        (tmp_path / f"{file_id}.csv").write_bytes(content)
    unsplit_records = to_sorted_tuples(read_dictionary(either_spark, str(tmp_path)))
    monkeypatch.setattr("vicinage.sources.dictionary._BLOCK_BYTES", 6)
    assert (
        to_sorted_tuples(read_dictionary(either_spark, str(tmp_path)))
        == unsplit_records
    )


def test_malformed_dictionary_file_does_not_affect_other_files(spark, tmp_path):
    contents = [
        b'Open,n.,"never closed\nNext,n.,line\n',
        b"Caf\xe9,n.,not \xff UTF-8\n",
        b"\xef\xbb\xbfMark,n.,starts with a byte order mark\n",
        b"Wide,n.," + b"many," * 300_000 + b"\n",
        b'\x00Nail,n.,a 5" nail\x00\n',
    ]
    for file_id, content in enumerate(contents):
        (tmp_path / f"{file_id}.csv").write_bytes(content)
    records = to_sorted_tuples(
        read_dictionary(spark, str(tmp_path)), "file_id", "word", "definition"
    )
    assert records[-3:] == [
        (2, "Mark", "starts with a byte order mark"),
        (3, "Wide", "many"),
        (4, "\x00Nail", 'a 5" nail\x00'),
    ]


def test_dump_and_restore_round_trip(store, cards, tmp_path):
    assert write_dump(cards, str(tmp_path / "dump")) == len(NAMES)
    restored = restore(store, str(tmp_path / "dump"))
    assert (restored.spec, to_sorted_tuples(restored.read())) == (
        cards.spec,
        to_sorted_tuples(cards.rows),
    )


@pytest.mark.parametrize(
    ("lines", "message"),
    [
        ([f"{card_id(0)}\tA\t[1,2]\t\\N"], "1 rows instead of 5"),
        ([f"{card_id(0)}\tA\t[1,2]\t\\N"] * 5, "comes twice"),
        ([f"{card_id(0)}\tA\t[1,2]"], "wrong_field_count"),
        ([f"{card_id(0)}\tA\t[1,2]\t[1,"], "full_embedding: wrong_length"),
        (["\\N\tA\t[1,2]\t\\N"], "uuid: missing"),
    ],
)
def test_restore_rejects_corrupt_dump(store, cards, tmp_path, lines, message):
    write_dump(cards, str(tmp_path / "intact"))
    corrupt_dir = tmp_path / "damaged"
    (corrupt_dir / "rows").mkdir(parents=True)
    (corrupt_dir / "rows" / "part.txt").write_text("\n".join(lines))
    (corrupt_dir / "manifest").symlink_to(tmp_path / "intact" / "manifest")
    with pytest.raises(CorruptDumpError, match=message):
        restore(store, str(corrupt_dir))
    assert not store.exists()


def test_collection_round_trips_through_jdbc(spark, cards, tmp_path):
    database = replace(
        Database.embedded(spark, str(tmp_path / "database")), connections=4
    )
    database.write(cards, "cards")
    loaded = database.read(spark, cards.spec, "cards")
    assert loaded.rows.rdd.getNumPartitions() == database.connections
    assert to_sorted_tuples(loaded.rows) == to_sorted_tuples(cards.rows)
    with pytest.raises(Py4JJavaError, match="primary key"):
        database.append(cards, "cards")


def test_jdbc_read_partitions_evenly_by_key_range(spark, tmp_path):
    rows = [(word, "fr", None) for word in [*(f"l'{i:02}" for i in range(40)), None]]
    words = Snapshot(WORDS, spark.createDataFrame(rows, WORDS.schema))
    database = Database.embedded(spark, str(tmp_path / "database"))
    database.write(words, "words")
    loaded_df = database.read(spark, WORDS, "words").rows
    assert to_sorted_tuples(loaded_df) == rows
    assert to_sorted_tuples(
        loaded_df.groupBy(spark_partition_id()).count(), "count"
    ) == [(5,)] * 7 + [(6,)]
