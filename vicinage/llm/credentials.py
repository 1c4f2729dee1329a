"""Detect and redact credentials using only Spark's built-in functions.

A credential has up to three parts: an identifier, a secret and an endpoint. Strong findings are
always reported. Weak ones, such as a user name or a URL, are harmless alone and are reported only
when a complementary part appears nearby in the same paragraph.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_join,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    floor,
    get,
    greatest,
    inline,
    isnull,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from vicinage.llm.spans import merge_spans, collect_sorted_spans
from vicinage.llm.staging import row_key, stage

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"


@dataclass(frozen=True)
class Detector:
    """A regex rule for one kind of finding. The span is capture `group`, which must end the match.

    A finding is strong if it has at least `strong_from` characters, and always weak if that is None.
    """

    kind: str
    role: str
    pattern: str
    group: int = 0
    strong_from: int | None = None


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_VALUE_PATTERN = r"([A-Za-z0-9+/_.=-]+)"

STRONG_DETECTORS = (
    Detector(
        "assign",
        SECRET,
        rf"(?i:(password|passwd|secret|token|api_?key)){_ASSIGNMENT_PATTERN}{_VALUE_PATTERN}",
        2,
        6,
    ),
    Detector("access", IDENTIFIER, "AKIA[A-Z0-9]{16,}", strong_from=20),
    Detector("hex", SECRET, "[0-9a-f]{24,}", strong_from=24),
)
DETECTORS = (
    *STRONG_DETECTORS,
    Detector(
        "account",
        IDENTIFIER,
        rf"(?i:user(?:_?name)?|login|(?:client|key|account)_?id){_ASSIGNMENT_PATTERN}([A-Za-z0-9_.@-]+)",
        group=1,
    ),
    Detector(
        "passcode",
        SECRET,
        rf"(?i:pwd|pass(?:phrase|code)|access_?key){_ASSIGNMENT_PATTERN}{_VALUE_PATTERN}",
        1,
    ),
    Detector(
        "opaque",
        SECRET,
        r"(?=[A-Za-z0-9+/]{32})(?<![A-Za-z0-9+/])"
        r"(?=[A-Za-z+/]*+[0-9])(?=[a-z0-9+/]*+[A-Z])(?=[A-Z0-9+/]*+[a-z])[A-Za-z0-9+/]++=*",
    ),
    Detector(
        "endpoint",
        ENDPOINT,
        rf"(?:://|(?i:host(?:name)?|server|endpoint){_ASSIGNMENT_PATTERN}(?:[a-z]++://)?)([A-Za-z0-9_.:@%-]+)",
        group=1,
    ),
)
_PARAGRAPH_BREAK = Detector("break", "break", r"\n[\x20\t\r]*+\n")
# Every built-in pattern needs `:`, `=` or a long token, so one cheap scan filters out most prose.
_PREFILTER_PATTERN = r"[:=]|[A-Za-z0-9+/]{20}"


def find_credentials(
    docs: DataFrame, max_gap: int = 200, detectors: Sequence[Detector] = DETECTORS
) -> DataFrame:
    """Return each row's `doc_id` and its `findings`, sorted by start and then by detector order.

    A finding has a `kind`, a `start` and an exclusive `end` in code points, and `strong` and
    `linked` flags. Two parts are linked if exactly one is a secret, they do not overlap, and they
    are at most `max_gap` characters apart in the same paragraph. Matches of the same kind are
    leftmost and non-overlapping. `match_start` is the offset of the full match, including any
    prefix such as `token=` before the value.

    Null and empty texts have no findings. Each row is scanned independently, even if its id is
    null or duplicated.
    """
    finding = struct("start", "order", "kind", "end", "strong", "linked", "match_start")
    findings_agg = collect_list(finding).alias("all")
    findings_by_key = (
        _compute_findings(docs, max_gap, detectors).groupBy("key").agg(findings_agg)
    )
    joined = docs.select(row_key()).join(
        stage(findings_by_key, "findings"), "key", "left"
    )
    findings = transform(
        sort_array(coalesce("all", array())), lambda x: x.dropFields("order")
    )
    return joined.select("key.doc_id", findings.alias("findings"))


def redact_credentials(
    docs: DataFrame,
    mask: str = "[REDACTED]",
    max_gap: int = 200,
    detectors: Sequence[Detector] = DETECTORS,
) -> DataFrame:
    """Replace each merged span of findings in `text` with `mask`, keeping all rows and columns.

    Texts without findings, including nulls, are unchanged.
    """
    spans = (
        merge_spans(_compute_findings(docs, max_gap, detectors), "key")
        .groupBy("key")
        .agg(collect_sorted_spans())
    )
    keyed = docs.select(row_key(), struct("*").alias("row"))
    joined = keyed.join(stage(spans, "redactions"), "key", "left")
    text = col("row.text")
    gaps = zip_with(
        array_prepend("spans.end", lit(0).cast("long")),
        array_append("spans.start", length(text).cast("long")),
        lambda start, end: text.substr(
            (start + 1).cast("int"), (end - start).cast("int")
        ),
    )
    redacted = when(isnull("spans"), text).otherwise(array_join(gaps, mask))
    return joined.select(col("row").withField("text", redacted).alias("row")).select(
        "row.*"
    )


def _compute_findings(
    docs: DataFrame, max_gap: int, detectors: Sequence[Detector]
) -> DataFrame:
    """Return strong matches, plus weak ones linked to a complementary match by a range join.

    The join uses bins of `max_gap` characters. Each bin holds a bounded number of matches, so the
    cost stays linear in the number of matches even for dense texts.
    """
    matches = stage(_extract_match_spans(docs, detectors), "parts")

    def explode_bins(padding: int) -> DataFrame:
        bin_size = max(max_gap, 1)
        first = (col("start") - padding) / bin_size
        last = (col("end") + padding) / bin_size
        return matches.withColumn(
            "stretch", explode(sequence(floor(first), floor(last)))
        )

    join_keys = ["key", "paragraph", "stretch"]
    others = explode_bins(max_gap).select(
        *join_keys, struct("role", "start", "end").alias("other")
    )
    gap = greatest(col("other.start") - col("end"), col("start") - col("other.end"))
    is_complementary = (col("role") == SECRET) != (col("other.role") == SECRET)
    is_linked = count_if(is_complementary & gap.between(0, max_gap)) > 0
    neighbours = explode_bins(0).join(others, join_keys, "left")
    flagged = neighbours.groupBy(matches.columns).agg(is_linked.alias("linked"))
    return flagged.filter("strong OR linked")


def _extract_match_spans(docs: DataFrame, detectors: Sequence[Detector]) -> DataFrame:
    """Return every match with its span and paragraph index.

    Spark has no function that returns all match offsets, so they are computed as running sums of
    the lengths of the matches and the gaps between them.
    """
    if set(detectors) <= set(DETECTORS):
        docs = docs.filter(col("text").rlike(_PREFILTER_PATTERN))
    detectors = [*detectors, _PARAGRAPH_BREAK]
    scans = array_compact(
        array(*(_scan_with_detector(*pair) for pair in enumerate(detectors)))
    )
    matched_scans = F.filter(
        array(scans), lambda x: get(x, 0)["order"] < len(detectors) - 1
    )
    scanned = docs.select(
        row_key(), explode(matched_scans).alias("scans")
    ).dropDuplicates(["key"])
    by_kind = scanned.select("key", inline("scans"))
    matches = by_kind.select(
        "key", "order", posexplode("matches").alias("number", "match")
    )

    def get_detector_field(field: str) -> Column:
        return array(*(lit(getattr(detector, field)) for detector in detectors))[
            col("order")
        ]

    match_window = Window.partitionBy("key", "order").orderBy("number")
    end = F.sum("match.advance").over(match_window)
    is_strong = col("match.length") >= get_detector_field("strong_from")
    spans = matches.select(
        "key",
        "order",
        get_detector_field("kind").alias("kind"),
        get_detector_field("role").alias("role"),
        (end - col("match.length")).alias("start"),
        (end - col("match.whole")).alias("match_start"),
        end.alias("end"),
        coalesce(is_strong, lit(False)).alias("strong"),
    )
    is_break = col("order") == len(detectors) - 1
    paragraph = count_if(is_break).over(Window.partitionBy("key").orderBy("start"))
    return spans.withColumn("paragraph", paragraph).filter(~is_break)


def _scan_with_detector(order: int, detector: Detector) -> Column:
    """Return each match's span length, full length and end offset from the previous match's end.

    The result is null if the pattern does not match.
    """
    pattern = lit(detector.pattern)

    def get_lengths(strings: Column, name: str) -> Column:
        return transform(strings, lambda s: length(s)).alias(name)

    lengths = arrays_zip(
        get_lengths(split("text", pattern), "gap"),
        get_lengths(regexp_extract_all("text", pattern, 0), "whole"),
        get_lengths(regexp_extract_all("text", pattern, detector.group), "span"),
    )
    matches = transform(
        F.filter(lengths, lambda x: x["whole"].isNotNull()),
        lambda x: struct(
            x["span"].alias("length"),
            x["whole"].alias("whole"),
            (x["gap"] + x["whole"]).alias("advance"),
        ),
    )
    result = struct(lit(order).alias("order"), matches.alias("matches"))
    return when(col("text").rlike(detector.pattern), result)
