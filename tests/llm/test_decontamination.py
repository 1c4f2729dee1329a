import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    documents,
    sort_rows,
    generate_text,
    with_conflicting_columns,
    words,
)
from vicinage.llm.alignment import align
from vicinage.llm.decontamination import (
    ContaminationRules,
    drop_contaminated,
    find_contamination,
)

# The benchmark item and the documents in these tests are synthetic.
BENCHMARK_ITEM = words(30, "item")


def items(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "item_id long, text string")
    )


def reference_alignment_score(item, passage) -> int:
    scores = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, j in np.ndindex(len(item), len(passage)):
        diagonal = scores[i, j] + (2 if item[i] == passage[j] else -1)
        scores[i + 1, j + 1] = max(
            0, diagonal, scores[i, j + 1] - 1, scores[i + 1, j] - 1
        )
    return scores.max()


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.integers(0, 3), max_size=12), st.lists(st.integers(0, 3), max_size=25)
)
def test_alignment_matches_reference_smith_waterman(item, passage):
    score, start, end = align(np.array(item), np.array(passage))
    assert (
        score
        == reference_alignment_score(item, passage)
        == reference_alignment_score(item, passage[start:end])
    )


def test_flags_verbatim_and_edited_copies_but_not_clean_documents(spark):
    copies = {
        1: BENCHMARK_ITEM,
        2: [f"“{word.upper()}”," for word in BENCHMARK_ITEM],
        3: [
            word if position % 4 else "changed"
            for position, word in enumerate(BENCHMARK_ITEM, 1)
        ],
        4: [
            *BENCHMARK_ITEM[:8],
            "an",
            "aside",
            *BENCHMARK_ITEM[8:20],
            *BENCHMARK_ITEM[23:],
        ],
        5: BENCHMARK_ITEM[15:] + BENCHMARK_ITEM[:15],
        6: BENCHMARK_ITEM[5:19],
        None: BENCHMARK_ITEM,
    }
    contaminated = [
        (n, f"{generate_text(40, n)} {' '.join(copy)} {generate_text(40, 0)}")
        for n, copy in copies.items()
    ]
    contaminated += [
        contaminated[0],
        (7, f"{generate_text(100_000, 7)} {' '.join(BENCHMARK_ITEM)}"),
    ]
    contaminated += [(n, " ".join(BENCHMARK_ITEM)) for n in range(1000, 1300)]
    clean = [(n, generate_text(200, n)) for n in range(10, 60)]
    clean += [
        (1, "same id"),
        (8, None),
        (9, ""),
        (None, "no id"),
        (60, " ".join(BENCHMARK_ITEM[:5])),
    ]
    docs_df = documents(spark, contaminated + clean)
    benchmark_df = items(
        spark,
        [(1, " ".join(BENCHMARK_ITEM))] * 2
        + [(2, None), (3, "w1"), (None, generate_text(20, "x"))],
    )

    matches = find_contamination(docs_df, benchmark_df).collect()
    assert sort_rows(row[:2] for row in matches) == sort_rows(
        {(n, 1) for n, _ in contaminated}
    )
    assert {(1, 1, 60, 1.0, 40, 70), (7, 1, 60, 1.0, 100_000, 100_030)} <= set(matches)
    decontaminated = drop_contaminated(docs_df, benchmark_df).collect()
    assert sort_rows(decontaminated) == sort_rows(documents(spark, clean).collect())


@pytest.mark.parametrize(
    ("copy", "variants"),
    [
        (BENCHMARK_ITEM[:15], 1),
        (
            [
                word if position % 4 else "changed"
                for position, word in enumerate(BENCHMARK_ITEM, 1)
            ],
            1000,
        ),
    ],
    ids=["shortened_in_equal_texts", "edited_in_different_texts"],
)
def test_detects_copy_present_in_one_third_of_rows(spark, copy, variants):
    contaminated = [
        (n, f"{generate_text(20, n % variants)} {' '.join(copy)}") for n in range(1000)
    ]
    docs_df = documents(
        spark, contaminated + [(n, generate_text(40, n)) for n in range(1000, 3000)]
    )
    matches = find_contamination(
        docs_df, items(spark, [(1, " ".join(BENCHMARK_ITEM))])
    ).collect()
    assert sorted(row.doc_id for row in matches) == list(range(1000))


def test_detects_copies_with_intact_seed_when_all_words_are_frequent(spark):
    rng = random.Random(0)
    benchmark_items = [words(size, size, vocabulary=60) for size in (3, 7, 16, 40, 260)]
    rows, expected = [], set()
    for n in range(300):
        item = benchmark_items[n % len(benchmark_items)]
        seed_start = rng.randrange(len(item) - 2)
        edits = [rng.choice([[word], [word], [word, "x"], ["x"], []]) for word in item]
        edits[seed_start : seed_start + 3] = [
            [word] for word in item[seed_start : seed_start + 3]
        ]
        text = [
            word
            for edit in edits[max(seed_start - 15, 0) : seed_start + 18]
            for word in edit
        ]
        rows.append((n, " ".join(text)))
        if (
            score := reference_alignment_score(item, text)
        ) >= ContaminationRules().least_score(len(item)):
            expected.add((n, n % len(benchmark_items), score))
    docs_df = documents(
        spark, [*rows, (-1, " ".join(f"w{n} x " * 2000 for n in range(60)))]
    )
    matches_df = find_contamination(
        docs_df, items(spark, list(enumerate(map(" ".join, benchmark_items))))
    )
    assert len(expected) > 100 and expected <= {row[:3] for row in matches_df.collect()}


def test_empty_input_returns_no_matches(spark):
    assert (
        find_contamination(
            documents(spark, []), items(spark, [(1, "a b c d")])
        ).collect()
        == []
    )
    assert (
        find_contamination(
            documents(spark, [(1, "a b c d")]), items(spark, [])
        ).collect()
        == []
    )
