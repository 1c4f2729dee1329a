"""Read and write collection dumps in SQL's bulk `COPY` text format, with a manifest.

Each row is one line of tab-separated fields. Null is `\\N`; backslashes, tabs and line breaks
are escaped, so the files are splittable. Vectors are serialized as '[0.5,-1.0]'.
"""

import json
from dataclasses import asdict

from pyspark.sql import Column, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat_ws,
    count,
    get,
    lit,
    nullif,
    replace,
    size,
    split,
    transform,
    when,
)

from vicinage.errors import CorruptDumpError
from vicinage.functions.vectors import format_vector, parse_vector
from vicinage.operators.validation import first_failure_reason
from vicinage.runtime import materialize, ensure_parallelism
from vicinage.store import CollectionSpec, Snapshot

_NULL = r"\N"
_BACKSLASH = "\\"
_ESCAPES = {"\t": r"\t", "\n": r"\n", "\r": r"\r"}


def write_dump(collection: Snapshot, dump_dir: str) -> int:
    """Write `rows/` and then `manifest/` to a new directory and return the row count."""
    spec = collection.spec
    fields = [_escape(col(field.name).cast("string")) for field in spec.fields]
    fields += map(format_vector, spec.vectors)
    line = concat_ws("\t", *(coalesce(field, lit(_NULL)) for field in fields))
    observation = Observation()
    lines = (
        ensure_parallelism(collection.rows)
        .select(line)
        .observe(observation, count("*").alias("row_count"))
    )
    lines.write.text(f"{dump_dir}/rows")

    manifest = {"spec": asdict(spec), "schema": spec.schema, **observation.get}
    one_row = collection.rows.sparkSession.range(1, numPartitions=1)
    one_row.select(lit(json.dumps(manifest))).write.text(f"{dump_dir}/manifest")
    return manifest["row_count"]


def read_dump(spark: SparkSession, dump_dir: str) -> Snapshot:
    """Read a dump and validate its row count, fields and vectors against the manifest."""
    manifest = json.loads(spark.read.text(f"{dump_dir}/manifest").first()[0])
    spec = CollectionSpec.from_dict(manifest["spec"])
    raw_values = {
        name: nullif(get("fields", i), lit(_NULL))
        for i, name in enumerate(spec.columns)
    }
    # Unparseable vectors become empty arrays, which then fail the length check.
    vectors = {
        name: when(
            raw_values[name].isNotNull(),
            coalesce(parse_vector(raw_values[name]), array()),
        )
        for name in spec.vectors
    }
    fields = {
        field.name: _unescape(raw_values[field.name]).cast(field.data_type)
        for field in spec.fields
    }
    lines = spark.read.text(f"{dump_dir}/rows").select(
        split("value", "\t").alias("fields")
    )
    parsed = lines.withColumns({**fields, **vectors, "_width": size("fields")}).drop(
        "fields"
    )

    field_count_check = when(col("_width") != len(spec.columns), "wrong_field_count")
    checks = {"line": field_count_check, **spec.field_checks(), **spec.vector_checks()}
    materialized = materialize(parsed, damage=F.max(first_failure_reason(checks)))
    if materialized.metrics["damage"]:
        raise CorruptDumpError(f"{dump_dir}: {materialized.metrics['damage']}")
    if materialized.count != manifest["row_count"]:
        raise CorruptDumpError(
            f"{dump_dir}: {materialized.count} rows instead of {manifest['row_count']}"
        )
    return Snapshot(spec, materialized.rows.drop("_width"))


def _escape(text: Column) -> Column:
    for character, escape in {_BACKSLASH: 2 * _BACKSLASH, **_ESCAPES}.items():
        text = replace(text, lit(character), lit(escape))
    return text


def _unescape(text: Column) -> Column:
    def unescape_segment(segment: Column) -> Column:
        for character, escape in _ESCAPES.items():
            segment = replace(segment, lit(escape), lit(character))
        return segment

    segments = split(text, r"\\\\")
    return array_join(transform(segments, unescape_segment), _BACKSLASH)
