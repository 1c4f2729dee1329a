"""Small test tables in which nearly every row is an edge case.

All data, including the corrupt files and malformed model responses, is synthetic.
"""

import io
import json
import zipfile
from datetime import UTC, datetime, timedelta
from itertools import cycle
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from vicinage.queries.tables import SCHEMAS

DIMENSION = 1024

_WORDS = [
    "nan",
    "NA",
    "null",
    "",
    "été",
    "e\u0301te\u0301",
    "Bank",
    "bank",
    "bank ",
    "x" * 30,
]
_WORDS += ["\uff5e", "\U0001f701", *(f"mot{i}" for i in range(30))]
_TEXTS = [
    "Prix du blé",
    "PRIX, du blé!",
    "l'emploi -- ; /* 2025",
    "",
    " \n",
    "?! …",
    None,
]
_TEXTS += ["snake_case ½ ÉTÉ", "blé " * 3000 + "fin", "mot3 mot4 prix", "emploi"]
_NAMES = [
    "Ember",
    "Ember",
    'The "Tide", \\N',
    None,
    "",
    " a\tb\r\nc\\",
    "Æther",
    "n" * 800,
]


def card_id(number: int) -> str:
    return f"00000000-0000-0000-0000-{number:012x}"


def archive(
    members: dict[str, bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as zip_file:
        for name, content in members.items():
            zip_file.writestr(name, content)
    return buffer.getvalue()


def write_tables(output_dir: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    """Write every table in `SCHEMAS` to Parquet, empty if no rows are given for it.

    Requires an active SparkSession.
    """
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = [
            dict(zip(schema.names, row, strict=True))
            for row in rows_by_table.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows[::-1], schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def build_edge_case_rows() -> dict[str, list[tuple]]:
    rng = np.random.default_rng(7)
    page_ids = [f"p{i}" for i in range(40)]
    french_words = [None, *_WORDS[4:], None]
    english_words = [*_WORDS[:35], None]
    languages = ["fr", None, "en"]
    uuids = map(card_id, range(45))
    return {
        "source_files": _source_file_rows(),
        "dictionary_entries": _dictionary_rows(),
        "lexicon_entries": _lexicon_rows(),
        "articles": _article_rows(page_ids),
        "cards": _card_rows(),
        "word_vectors": list(zip(french_words, cycle(languages), _vectors(rng, 40))),
        "definition_vectors": list(
            zip(english_words, cycle(languages), _vectors(rng, 36))
        ),
        "article_vectors": list(
            zip([*page_ids[:20], None, *page_ids[20:32]], _vectors(rng, 33))
        ),
        "card_vectors": list(
            zip(uuids, cycle(_NAMES), _vectors(rng, 45), _vectors(rng, 45)[::-1])
        ),
        "model_responses": _response_rows(rng),
        "saved_searches": _searches(rng),
        "search_requests": _request_rows(),
        "documents": list(
            zip(range(0, 60, 2), cycle(_TEXTS), cycle(languages), cycle(["web", None]))
        ),
        "embeddings": list(
            enumerate([*_vectors(rng, 36, 64), [1.0] * 63, [np.nan] * 64])
        ),
        "benchmark": list(enumerate(_TEXTS)),
    }


def _vectors(rng: np.random.Generator, count: int, dimension: int = DIMENSION) -> list:
    """Generate clustered vectors, a third of which are duplicates.

    Includes a chain of near neighbours, zero vectors, large-magnitude vectors and a null.
    """
    centroids = np.random.default_rng(0).normal(size=(3, dimension))
    matrix = centroids[np.arange(count) % 3] + rng.normal(size=(count, dimension)) * 0.7
    matrix = (
        np.round(matrix / np.linalg.norm(matrix, axis=1, keepdims=True) * 128) / 128
    )
    matrix[-(count // 3) :] = matrix[0]
    matrix[1], matrix[2] = 0.0, -0.0
    matrix[3] = matrix[4] = matrix[3] * 1000
    for step, row in enumerate([9, 6, 11, 7, 10]):
        matrix[row] = matrix[8]
        matrix[row, 0] += 0.5 * (step + 1)
    return [None if row == 5 else vector.tolist() for row, vector in enumerate(matrix)]


def _timestamp_at(hours: float | None) -> datetime | None:
    return (
        None
        if hours is None
        else datetime(2025, 3, 1, tzinfo=UTC) + timedelta(hours=hours)
    )


def _source_file_rows() -> list[tuple]:
    lexicon = "cgram\tlemme\tnombre\tortho\r\n"
    lexicon += 'NOM\tnan\ts\tnan\r\n\r\nNOM\t\ts\nNOM\tchat\ts\t"\tx\n'
    lexicon += (
        f"NOM\t{'y' * 31}\ts\nNOM\tété\ts\nNOM\tchat\ts\nNOM\tchats\tp\n \nNOM\tnull\ts"
    )
    valid_zip = archive(
        {"old/lexicon.tsv": b"lemme\nold", "lexicon.tsv": lexicon.encode()}
    )
    uncompressed_zip = archive({"lexicon.tsv": lexicon.encode()}, zipfile.ZIP_STORED)
    files = [
        (
            "a.csv",
            b'word,pos,definition\r\nRow,n.,"A ""row"", of\r\noars"\r\n\r\nVoid,n.\r\n',
        ),
        (
            "a.csv",
            b"Row,n.,Later\n\n back\\,n., slash \\,extra\n,n.,No word\n \n,,\n#tag,n.,Sign",
        ),
        (
            "../_b.csv",
            f'Long,n.,"{"long " * 30000}end"\n{"z" * 31},n.,Over\nmot39,n.,'.encode(),
        ),
        ("c.csv", b""),
        ("d.csv", None),
        ("e.CSV", b"Upper,n.,Not read"),
        ("f.txt", b"Text,n.,Not read"),
        ("g.tsv", lexicon.encode()),
        ("h.tsv", b"lemme\nalone\n"),
        ("i.zip", valid_zip),
        ("j.zip", valid_zip[:60]),
        ("k.zip", uncompressed_zip.replace(b"chats", b"chien")),
        ("l.zip", archive({"notes.txt": b"nothing"})),
        ("m.zip", None),
    ]
    return [(i - 1, *file) for i, file in enumerate(files)]


def _dictionary_rows() -> list[tuple]:
    words = [*_WORDS, None, "z" * 31, *_WORDS[::2], *["Bank"] * 30]
    pos_tags = cycle(["n.", "n.", "v. t.", "n.", "N.", None, "n."])
    return list(zip(range(len(words)), words, pos_tags, cycle(_TEXTS)))


def _lexicon_rows() -> list[tuple]:
    lemmas = [*_WORDS, None, "z" * 31, "neuf", "vieux", *["nan"] * 25]
    grammar_tags = zip(
        cycle(["NOM"] * 7 + ["nom", None]), cycle(["s"] * 5 + ["p", "s"])
    )
    return [
        (row_no, lemma, lemma, pos_tag, "m", grammatical_number, 1.0)
        for row_no, (lemma, (pos_tag, grammatical_number)) in enumerate(
            zip(lemmas, grammar_tags)
        )
    ]


def _article_rows(page_ids: list[str]) -> list[tuple]:
    ids = [
        *page_ids[3:],
        None,
        None,
        "toolong",
        "toolong",
        "P7",
        "",
        *page_ids[::3],
        *["p35"] * 25,
    ]
    themes = cycle(["prix", "emploi", None, "prix", ""])
    hours = cycle([5, None, 1, 5])
    rows = zip(ids, cycle(_TEXTS), themes, map(_timestamp_at, hours))
    return [
        (row_no, page_id, "Title", *rest)
        for row_no, (page_id, *rest) in enumerate(rows)
    ]


def _card_rows() -> list[tuple]:
    printings = [(card_id(i), _NAMES[i % len(_NAMES)]) for i in range(3, 45)]
    printings += [(card_id(0), "Ember")] * 30
    printings += [(card_id(100 + i), f"New {i % 7}") for i in range(21)]
    texts = cycle(["Burn.", "Burn twice.", "Brûlé ééééé", " ", "", None, "Draw"])
    rows = [(*printing, text) for printing, text in zip(printings, texts)]
    rows += [
        (None, "No id", "Text"),
        (None, "Null id loses", "Text"),
        (card_id(200), "Null id loses", "Text"),
        (card_id(0xABC).upper(), "Upper id", "Text"),
        (card_id(201) + "\n", "Id with a line break", "Text"),
        (card_id(7), "Stored id", "Text"),
        (card_id(202), "Shared id", "Text"),
        (card_id(202), "n" * 801, "Text"),
        (card_id(203), None, "The longest text of a card without a name"),
    ]
    types = cycle(["Creature — Elf", "Instant", None, "creature"])
    costs = cycle(
        [("{R}", 1.0), (None, None), ("{2}{U}", 3.0), ("{½}", 0.5), ("{X}", 1e7)]
    )
    languages = (["English"] * 10 + ["French"]) * 8 + ["English"] * 20
    return [
        (row_no, uuid, name, languages[row_no], next(types), *next(costs), text, "Q0")
        for row_no, (uuid, name, text) in enumerate(rows)
    ]


def _response_rows(rng: np.random.Generator) -> list[tuple]:
    def make_response(*vectors: list) -> str:
        return json.dumps({"embeddings": vectors, "total_duration": 7})

    def make_vector() -> list[float]:
        return (rng.normal(size=DIMENSION) / 32).round(3).tolist()

    valid_vector = make_vector()
    malformed_bodies = [
        None,
        '{"error": "busy"}',
        '{"error": {"code": 1}, "embeddings": "none"}',
        make_response(),
        make_response(valid_vector)[:-1],
        make_response(valid_vector) + " x",
        f"[{make_response(valid_vector)}]",
        make_response(valid_vector[1:], valid_vector),
        make_response([None, *valid_vector[1:]]),
        make_response(valid_vector, [1e39, *valid_vector[1:]]),
        make_response(["text", *valid_vector[1:]], valid_vector),
        make_response(valid_vector).replace('"', "'"),
    ]
    targets = [
        ("words", "neuf", "fr"),
        ("cards", card_id(300), "Fresh"),
        ("articles", "p1", None),
    ]
    responses = [
        (*target, body) for target, body in zip(cycle(targets), malformed_bodies)
    ]
    targets += [
        ("words", word, "fr") for word in [None, None, "z" * 31, "", *_WORDS[12:24]]
    ]
    targets += [("words", "neuf", None)] * 12
    targets += [("words", "vieux", "fra")]
    targets += [("definitions", "neuf", "en"), ("definitions", "Bank", "en")]
    targets += [("articles", "toolong", None), ("articles", "p39", "ignored")]
    targets += [("Cards", "a", None), (None, "a", None)]
    keys = [
        card_id(8),
        card_id(301),
        None,
        "bad",
        card_id(302),
        card_id(303),
        card_id(303),
    ]
    targets += [
        ("cards", key, "Fresh") for key in [*keys, *map(card_id, range(310, 316))]
    ]
    responses += [
        (*target, make_response(make_vector(), make_vector())) for target in targets
    ]
    hours = cycle([3.5, None, 0.2, 3.9, 70])
    models = cycle(["tesselmark-r2"] * 3 + ["tesselmark-r1"])
    rows = [
        (
            i,
            i // 2,
            _timestamp_at(next(hours)),
            collection,
            key,
            detail,
            next(models),
            body,
        )
        for i, (collection, key, detail, body) in enumerate(responses)
    ]
    return rows + rows[10:20] + rows[-1:] * 20


def _searches(rng: np.random.Generator) -> list[tuple]:
    vectors = [
        *_vectors(rng, 18),
        [0.5] * 768,
        [np.nan] * DIMENSION,
        [None] * DIMENSION,
    ]
    literal = json.dumps(vectors[0])
    literals = [
        literal,
        None,
        json.dumps(vectors[6], indent=1),
        literal[:-1],
        "[]",
        "null",
        "",
    ]
    literals += [
        literal + "]",
        json.dumps([1e-5] * DIMENSION),
        json.dumps([1e39] * DIMENSION),
    ]
    return list(
        zip(
            range(len(vectors)),
            cycle(["cards", "articles", "words", "definitions", "Cards", None]),
            cycle(_TEXTS),
            cycle([None, 1, 0, 40, -1, 2**31 - 1, None]),
            cycle([None, "Creature", "", "%", "Instant"]),
            cycle([None, 3.0, None, 0.5]),
            vectors,
            cycle(literals),
        )
    )


def _request_rows() -> list[tuple]:
    collections = cycle(
        ["articles", "cards", "articles", "words", "definitions", None, "other"]
    )
    limits = cycle([None, 2, 0, 99])
    rows = zip(
        range(60), cycle([_timestamp_at(1), None]), collections, cycle(_TEXTS), limits
    )
    return [*rows, *[(60, None, "articles", "prix", None)] * 30]
