"""Detect test items in training documents, including edited or reworded copies.

The items' word n-grams serve as seeds. They are joined to the corpus n-grams, and the passage
around each hit is aligned with the item. Hits on rare seeds are always aligned; hits on common
seeds are pruned if their context rules out a match. Only candidate passages are shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    desc,
    expr,
    inline,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from vicinage.llm.alignment import GAP, MATCH, MISMATCH, align
from vicinage.llm.arrays import (
    Ragged,
    split_batches_by_text_size,
    run_start_mask,
    concat_ranges,
    slice_by_size,
)
from vicinage.llm.staging import row_key, stage
from vicinage.llm.words import ngram_hashes, split_normalized_words, mix64, split_words
from vicinage.operators.aggregates import sum_batches
from vicinage.operators.ranking import top_k

# Three fixed-size tables are sent to every executor: hashed word counts, a bitmap of seed hashes,
# and one-byte hints (`clues`) that describe each seed's context within its item.
_COUNT_BITS, _FILTER_BITS, _CLUE_BITS = 18, 25, 22
_NO_HINT = 255
_SEED_SCHEMA = "seed long, item long, item_words long, clues array<struct<slot: int, value: short>>"
_KEY_FIELD = "key struct<doc_id: long, version: long>"
_PASSAGE_SCHEMA = f"{_KEY_FIELD}, offset long, text binary, hits array<struct<seed: long, place: long>>"
_ALIGNMENT_SCHEMA = (
    f"{_KEY_FIELD}, item long, score long, similarity double, start long, end long"
)
# An alignment with a positive score is shorter than this multiple of the item's length.
_STRETCH_FACTOR = 3


@dataclass(frozen=True)
class ContaminationRules:
    """Seeding parameters and match thresholds for contamination detection.

    Every n-gram of `seed_words` words in an item is a seed, and a match that preserves one is found
    however common its words are. A seed is rare if its probability at a given position, estimated
    from corpus word frequencies, is below `rarity`. Hits on rare seeds are aligned without
    checking their context first.

    An alignment scores 2 per matching word and -1 per substitution, insertion or deletion. It is a
    match if it scores at least as high as a verbatim `share` of the item. That word count is
    clamped between `least_words` and `enough_words`, then capped at the item's length.
    """

    seed_words: int = 3
    rarity: float = 1e-9
    share: float = 0.4
    least_words: int = 6
    enough_words: int = 13

    def least_score(self, item_words: int) -> float:
        n_words = min(
            max(self.share * item_words, self.least_words),
            self.enough_words,
            item_words,
        )
        return MATCH * n_words


def find_contamination(
    docs: DataFrame, items: DataFrame, rules: ContaminationRules = ContaminationRules()
) -> DataFrame:
    """Return one row per document and test item (`item_id`, `text`) found in it.

    The columns are `doc_id`, `item_id`, the alignment `score`, its `similarity` (1 for a verbatim
    copy of the whole item) and its `start` and `end` word offsets. Words are lowercased runs of
    letters and digits. Of several matches in a document, the best is returned (earliest on ties).

    Null texts, texts without words and items shorter than a seed never match. Duplicate rows are
    reported once. Null ids are reported as null.
    """
    matches = _find_item_matches(docs, items, rules)
    return matches.select("key.doc_id", *matches.columns[1:])


def drop_contaminated(
    docs: DataFrame, items: DataFrame, rules: ContaminationRules = ContaminationRules()
) -> DataFrame:
    """Drop the rows flagged by `find_contamination`, preserving all columns."""
    contaminated_keys = stage(
        _find_item_matches(docs, items, rules).select("key"), "tainted"
    )
    keyed = docs.select(row_key(), struct("*").alias("row"))
    return keyed.join(contaminated_keys, "key", "left_anti").select("row.*")


def _find_item_matches(
    docs: DataFrame, items: DataFrame, rules: ContaminationRules
) -> DataFrame:
    corpus = docs.select(row_key(), "text")
    # Deduplicate items by text so each text is searched for only once.
    items = items.select(
        col("item_id").cast("long"), xxhash64("text").alias("item"), "text"
    )
    item_texts = items.select("item", "text").distinct()

    counts = sum_batches(corpus.select("text"), _count_words, (1 << _COUNT_BITS,))
    surprisal = np.log((counts.sum() + len(counts)) / (counts + 1)).astype(np.float32)
    generate_seeds = partial(_generate_seeds, surprisal, rules)
    seeds = stage(item_texts.mapInArrow(generate_seeds, _SEED_SCHEMA), "seeds")
    reach = _STRETCH_FACTOR * (seeds.agg(F.max("item_words")).first()[0] or 0)
    scan = partial(
        _extract_candidate_passages,
        _build_seed_bitmap(seeds),
        _build_hint_table(seeds),
        rules.seed_words,
        reach,
    )
    passages = stage(corpus.mapInArrow(scan, _PASSAGE_SCHEMA), "passages")
    join_keys = ["key", "offset"]
    hits = passages.select(*join_keys, inline("hits")).join(seeds, "seed")

    by_item = hits.groupBy(*join_keys, "item").agg(collect_set("place").alias("places"))
    items_agg = collect_list(struct("item", "text", "places")).alias("suspicions")
    candidates = stage(
        by_item.join(item_texts, "item").groupBy(join_keys).agg(items_agg), "suspects"
    )
    candidate_passages = passages.drop("hits").join(candidates, join_keys)
    matches = candidate_passages.mapInArrow(
        partial(_align_candidates, rules), _ALIGNMENT_SCHEMA
    )
    best_matches = top_k(
        matches, ["key", "item"], [desc("score"), "end", desc("start")], 1
    )
    with_item_ids = best_matches.join(items.drop("text").distinct(), "item")
    return with_item_ids.select("key", "item_id", "score", "similarity", "start", "end")


def _count_words(batch: pa.RecordBatch) -> np.ndarray:
    counts = np.zeros(1 << _COUNT_BITS)
    for part in split_batches_by_text_size([batch]):
        np.add.at(
            counts,
            _hash_slots(
                split_normalized_words(part["text"]).hashes().values, _COUNT_BITS
            ),
            1.0,
        )
    return counts


def _hash_slots(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (hashes >> 64 - bits).view(np.int64)


def _generate_seeds(
    surprise: np.ndarray, rules: ContaminationRules, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield every n-gram of every item, with the hints used to prune its hits."""
    for batch in split_batches_by_text_size(batches, 1 << 15):
        words = split_normalized_words(batch["text"]).hashes()
        ngrams = ngram_hashes(words, rules.seed_words)
        starts, rows = concat_ranges(words.bounds[:-1], ngrams.sizes), ngrams.rows
        word_surprisal = surprise[_hash_slots(words.values, _COUNT_BITS)].astype(
            np.float64
        )
        seed_surprisal = sum(
            word_surprisal[starts + step] for step in range(rules.seed_words)
        )
        # Distances in a long item do not fit in a byte, so all of its hits are aligned.
        prunable = (seed_surprisal < -np.log(rules.rarity)) & (
            words.sizes[rows] < _NO_HINT
        )
        min_scores = np.array(
            [min(rules.least_score(size), _NO_HINT) for size in words.sizes]
        )
        yield pa.record_batch(
            {
                "seed": ngrams.values.view(np.int64),
                "item": batch["item"].take(rows),
                "item_words": words.sizes[rows],
                "clues": _build_seed_hints(
                    words,
                    ngrams,
                    np.ceil(min_scores[rows]) * prunable,
                    rules.seed_words,
                ),
            }
        )


def _build_seed_hints(
    words: Ragged, seeds: Ragged, min_scores: np.ndarray, seed_words: int
) -> pa.ListArray:
    """Encode each seed's minimum score and, if nonzero, its distance to the item's other words."""
    starts = concat_ranges(words.bounds[:-1], seeds.sizes)
    rows = seeds.rows
    sizes = np.where(min_scores > 0, words.sizes[rows] - seed_words, 0)
    seed_idx = np.repeat(np.arange(len(rows)), sizes)
    word_idx = concat_ranges(words.bounds[rows], sizes)
    is_after = word_idx >= starts[seed_idx]
    context_slots = _word_slots(
        seeds.values[seed_idx], is_after, words.values[word_idx + is_after * seed_words]
    )
    offsets = np.cumsum(sizes) - sizes
    slots = np.insert(context_slots, offsets, _hash_slots(seeds.values, _CLUE_BITS))
    values = np.insert(
        np.abs(word_idx - starts[seed_idx]) + is_after, offsets, min_scores
    )
    hints = pa.record_batch(
        {"slot": slots.astype(np.int32), "value": values.astype(np.int16)}
    )
    bounds = Ragged.of_sizes(slots, sizes + 1).bounds
    return pa.ListArray.from_arrays(bounds.astype(np.int32), hints.to_struct_array())


def _word_slots(
    seeds: np.ndarray, is_after: np.ndarray | bool, words: np.ndarray
) -> np.ndarray:
    return _hash_slots(mix64(seeds + is_after) ^ words, _CLUE_BITS)


def _build_hint_table(seeds: DataFrame) -> np.ndarray:
    """Build a table of the minimum hint per slot, so collisions can only cause false positives."""
    hints = seeds.select(inline("clues"))
    min_hints = hints.groupBy("slot").agg(F.min("value").alias("value")).toArrow()
    table = np.full(1 << _CLUE_BITS, _NO_HINT, np.uint8)
    table[min_hints["slot"].to_numpy()] = min_hints["value"].to_numpy()
    return table


def _build_seed_bitmap(seeds: DataFrame) -> np.ndarray:
    """Build a bitmap of seed hash slots, used only to drop non-matching n-grams before the join."""
    slot = shiftrightunsigned("seed", 64 - _FILTER_BITS).alias("slot")
    bits = expr("bit_or(shiftleft(1L, int(slot % 64)))").alias("bits")
    occupied = (
        seeds.select(slot).groupBy(expr("slot div 64 AS cell")).agg(bits).toArrow()
    )
    bitmap = np.zeros(1 << _FILTER_BITS - 6, np.int64)
    bitmap[occupied["cell"].to_numpy()] = occupied["bits"].to_numpy()
    return bitmap


def _candidate_hit_mask(
    clues: np.ndarray,
    words: Ragged,
    seeds: np.ndarray,
    positions: np.ndarray,
    seed_words: int,
    reach: int,
) -> np.ndarray:
    """Return a mask of hits whose score upper bound meets their seed's minimum score.

    An alignment that extends `r` words past the seed, in the text or the item, can only match words
    within `r` of the seed in both, and is penalised for the rest of those `r` words.
    """
    min_scores = clues[_hash_slots(seeds, _CLUE_BITS)]
    upper_bounds = np.full(len(seeds), MATCH * seed_words)
    unresolved = np.flatnonzero(upper_bounds < min_scores)
    steps = np.arange(1, min(reach, _STRETCH_FACTOR * _NO_HINT) + 1)
    penalty = max(MISMATCH, GAP)
    width = len(steps) + 1
    for part in slice_by_size(np.full(len(unresolved), width), 1 << 16):
        hits = unresolved[part]
        pos = positions[hits, None]
        rows = np.searchsorted(words.bounds, pos, "right") - 1
        for is_after, word_idx in (
            (False, pos - steps),
            (True, pos + seed_words - 1 + steps),
        ):
            context_words = words.values.take(word_idx, mode="clip")
            distances = clues[_word_slots(seeds[hits, None], is_after, context_words)]
            in_bounds = (word_idx >= words.bounds[rows]) & (
                word_idx < words.bounds[rows + 1]
            )
            hit, step = np.nonzero(in_bounds & (distances < min(width, _NO_HINT)))
            radii = np.maximum(distances[hit, step], steps[step])
            match_counts = np.bincount(hit * width + radii, minlength=len(hits) * width)
            gains = (MATCH - penalty) * match_counts.reshape(-1, width).cumsum(axis=1)
            upper_bounds[hits] += (gains + penalty * np.arange(width)).max(axis=1)
    return upper_bounds >= min_scores


def _extract_candidate_passages(
    cells: np.ndarray,
    clues: np.ndarray,
    seed_words: int,
    reach: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the passages within `reach` words of candidate seed hits, along with those hits."""
    for batch in split_batches_by_text_size(batches):
        words = split_normalized_words(batch["text"])
        hashes = words.hashes()
        ngrams = ngram_hashes(hashes, seed_words)
        slots = _hash_slots(ngrams.values, _FILTER_BITS)
        hit_idx = np.flatnonzero(cells[slots >> 6] >> (slots & 63) & 1)
        rows = np.searchsorted(ngrams.bounds, hit_idx, "right") - 1
        positions = hit_idx - ngrams.bounds[rows] + words.bounds[rows]
        mask = _candidate_hit_mask(
            clues, hashes, ngrams.values[hit_idx], positions, seed_words, reach
        )
        hit_idx = hit_idx[mask]
        rows = rows[mask]
        positions = positions[mask]

        is_first_hit = run_start_mask(rows) | (np.diff(positions, prepend=0) > reach)
        bounds = np.append(np.flatnonzero(is_first_hit), len(positions))
        rows = rows[is_first_hit]
        first_idx = np.maximum(positions[is_first_hit] - reach, words.bounds[rows])
        last_idx = (
            np.minimum(positions[bounds[1:] - 1] + reach, words.bounds[rows + 1]) - 1
        )
        positions -= np.repeat(first_idx, np.diff(bounds))
        hits = pa.record_batch(
            {"seed": ngrams.values[hit_idx].view(np.int64), "place": positions}
        )
        yield pa.record_batch(
            {
                "key": batch["key"].take(rows),
                "offset": first_idx - words.bounds[rows],
                "text": pa.array(words.spell(first_idx, last_idx), pa.binary()),
                "hits": pa.ListArray.from_arrays(
                    bounds.astype(np.int32), hits.to_struct_array()
                ),
            }
        )


def _align_candidates(
    rules: ContaminationRules, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_text_size(batches):
        candidates = batch["suspicions"].flatten()
        rows = np.repeat(
            np.arange(len(batch)), pc.list_value_length(batch["suspicions"])
        )
        texts, offsets = (
            split_words(batch["text"]).hashes(),
            batch["offset"].to_numpy()[rows],
        )
        items = split_normalized_words(candidates.field("text")).hashes()
        positions = Ragged.of_lists(candidates.field("places")).sorted()
        best_alignments = [
            _find_best_alignment(items.row(i), texts.row(row), positions.row(i))
            for i, row in enumerate(rows)
        ]
        score, start, end = np.transpose(best_alignments)
        aligned = pa.record_batch(
            {
                "key": batch["key"].take(rows),
                "item": candidates.field("item"),
                "score": score,
                "similarity": score / (MATCH * items.sizes),
                "start": offsets + start,
                "end": offsets + end,
            }
        )
        yield aligned.filter(score >= [rules.least_score(size) for size in items.sizes])


def _find_best_alignment(
    item: np.ndarray, text: np.ndarray, hits: np.ndarray
) -> tuple[int, int, int]:
    """Align the item with the text around its hits and return the best (score, start, end)."""
    reach = _STRETCH_FACTOR * len(item)
    best = (0, 0, 0)
    for first, stop in pairwise(
        [0, *np.flatnonzero(np.diff(hits) > reach) + 1, len(hits)]
    ):
        offset = max(hits[first] - reach, 0)
        score, start, end = align(item, text[offset : hits[stop - 1] + reach])
        if score > best[0]:
            best = score, offset + start, offset + end
    return best
